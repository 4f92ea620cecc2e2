"""Schemas for the source datasets and bronze tables."""

from collections.abc import Iterable

# The columns that the shop exports for each dataset, in table order.
SOURCE_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "holidays": ("holiday_date", "holiday_name", "holiday_type", "year"),
}
CSV_DATASETS = ("orders", "customers", "order_items")

FILE_LINEAGE_COLUMNS = ("_ingestion_source_file", "_ingestion_layer")
SERVICE_LINEAGE_COLUMNS = (
    "_ingestion_source",
    "_ingestion_url",
    "_ingestion_layer",
    "_ingestion_timestamp_utc",
)
LOAD_TIME_COLUMN = "_ingestion_time"

LANDED_FILES_SCHEMA = (
    "file_name string, dataset string, arrived_at timestamp_ntz, content string"
)


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a nullable string."""
    return ", ".join(f"{name} string" for name in columns)


def loaded_rows_schema(dataset: str) -> str:
    """Return a CSV dataset's bronze schema, including the load time column."""
    return f"{build_string_schema((*SOURCE_COLUMNS[dataset], *FILE_LINEAGE_COLUMNS))}, {LOAD_TIME_COLUMN} timestamp_ntz"
