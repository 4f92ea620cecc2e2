"""Bronze tables: source records as raw strings, with lineage columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, posexplode, when

from cartlake.functions.json_text import parse_array_elements, parse_object_array
from cartlake.operators.joins import semi_join
from cartlake.sources.csv_files import FILE_NAME_COLUMN
from cartlake.sources.json_service import is_successful_response

HOLIDAY_FIELDS = ("date", "name", "type")
HOLIDAY_SOURCE = "holiday_api"
# Placeholder for a missing field, so that a holiday without a date reaches the silver
# quality gate instead of being dropped for a null key.
MISSING_FIELD = "None"


def with_file_lineage(records: DataFrame) -> DataFrame:
    """Convert parsed CSV records to bronze rows by adding source file and layer lineage."""
    lineage = {
        "_ingestion_source_file": col(FILE_NAME_COLUMN),
        "_ingestion_layer": lit("bronze"),
    }
    return records.withColumns(lineage).drop(FILE_NAME_COLUMN)


def select_orders_with_related_rows(
    orders: DataFrame, customers: DataFrame, order_items: DataFrame
) -> dict[str, DataFrame]:
    """Return the given orders with all their related customer and item rows.

    Sampling each table independently would leave almost no matching join keys.
    """
    return {
        "orders": orders,
        "customers": semi_join(customers, orders, "customer_id"),
        "order_items": semi_join(order_items, orders, "order_id"),
    }


def response_error() -> Column:
    """Return the reason a holiday API response cannot be loaded, or null if it is valid."""
    return (
        when(isnull("http_status"), "no_answer")
        .when(~is_successful_response(), "http_error")
        .when(parse_array_elements("body").isNull(), "not_array")
        .when(parse_object_array("body", HOLIDAY_FIELDS).isNull(), "not_objects")
    )


def explode_holidays(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per holiday, with its 1-based position and ``url``."""
    elements = posexplode(parse_object_array("body", HOLIDAY_FIELDS)).alias(
        "place", "element"
    )
    holiday_columns = [
        coalesce(f"element.{field}", lit(MISSING_FIELD)).alias(f"holiday_{field}")
        for field in HOLIDAY_FIELDS
    ]
    exploded = responses.filter(is_successful_response()).select(
        "request_year", "url", elements
    )
    return exploded.select(
        "request_year", expr("place + 1 AS element_no"), *holiday_columns, "url"
    )


def holidays(responses: DataFrame, run_time: str) -> DataFrame:
    """Build the bronze holidays table for a run at ``run_time``, an ISO timestamp in UTC."""
    lineage = {
        "year": col("request_year").cast("string"),
        "_ingestion_source": lit(HOLIDAY_SOURCE),
        "_ingestion_url": col("url"),
        "_ingestion_layer": lit("bronze"),
        "_ingestion_timestamp_utc": lit(run_time),
    }
    return (
        explode_holidays(responses)
        .withColumns(lineage)
        .drop("request_year", "element_no", "url")
    )
