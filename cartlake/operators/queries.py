"""Individual relational steps of the silver and gold builds, for tracing row lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from cartlake.operators import dedup
from cartlake.operators.joins import semi_join
from cartlake.operators.sampling import take_ordered
from cartlake.operators.shaping import cast_columns_to_string
from cartlake.plans import gold, silver
from cartlake.plans.shop import ShopTables
from cartlake.quality.quarantine import item_error_conditions
from cartlake.quality.rules import ITEM_AMOUNTS_NON_NEGATIVE
from cartlake.sources.inputs import read_bronze
from cartlake.sources.schemas import LOAD_TIME_COLUMN


def cast_all_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column of the typed customer dimension to string."""
    return cast_columns_to_string(
        gold.dim_customer(ShopTables(spark, data_dir).customers)
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project silver orders to the fact table's column names, before any joins."""
    return gold.build_order_timeline(ShopTables(spark, data_dir).orders)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze items where both key columns are non-null."""
    items = read_bronze(spark, data_dir, "order_items")
    return dedup.drop_null_keys(items, silver.ORDER_ITEMS.keys)


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver items that violate the non-negative amounts rule; nulls are not violations."""
    return ShopTables(spark, data_dir).items.filter(
        ITEM_AMOUNTS_NON_NEGATIVE.violated_when
    )


def semi_join_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze customer rows whose ``customer_id`` is referenced by an order."""
    shop = ShopTables(spark, data_dir)
    return semi_join(shop.bronze("customers"), shop.bronze("orders"), "customer_id")


def semi_join_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze item rows that have a matching order, including duplicates."""
    shop = ShopTables(spark, data_dir)
    return semi_join(shop.bronze("order_items"), shop.bronze("orders"), "order_id")


def left_join_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its item totals, defaulting to zero for orders without items."""
    shop = ShopTables(spark, data_dir)
    return gold.with_item_totals(shop.orders.select("order_id"), shop.items)


def left_join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the shopper, state and city of its customer account."""
    shop = ShopTables(spark, data_dir)
    return gold.with_customer(
        shop.orders.select("customer_id", "order_id"), shop.customers
    )


def left_join_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the number of holidays on its purchase date."""
    shop = ShopTables(spark, data_dir)
    purchases = gold.build_order_timeline(shop.orders).select(
        "order_id", "purchase_date_id"
    )
    return gold.with_holiday_count(purchases, "purchase_date_id", shop.holidays)


def left_join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each known date to the names of its holidays."""
    shop = ShopTables(spark, data_dir)
    return gold.with_holiday_names(
        gold.get_known_dates(shop.orders, shop.holidays), shop.holidays
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze item rows."""
    return read_bronze(spark, data_dir, "order_items").agg(
        count("*").alias("row_count")
    )


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze item rows that match each quarantine condition."""
    counts = [
        count_if(condition).alias(error)
        for error, condition in item_error_conditions().items()
    ]
    return read_bronze(spark, data_dir, "order_items").agg(*counts)


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the item count and amounts per order id, exact to the cent."""
    return gold.aggregate_item_totals(ShopTables(spark, data_dir).items, decimals=2)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw status in the bronze orders with its normalized value."""
    raw_statuses = (
        read_bronze(spark, data_dir, "orders").select("order_status").distinct()
    )
    return raw_statuses.withColumn("status_id", silver.ORDERS.value("order_status"))


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row with the latest shipping limit per item key, as raw strings."""
    return silver.ORDER_ITEMS.winners(read_bronze(spark, data_dir, "order_items"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row with the smallest shopper id per customer account, as raw strings."""
    return silver.CUSTOMERS.winners(read_bronze(spark, data_dir, "customers"))


def head_rows(
    spark: SparkSession, data_dir: str, limit: int | None = 2000
) -> DataFrame:
    """Preview the first ``limit`` bronze orders by load time and source file."""
    orders = read_bronze(spark, data_dir, "orders")
    return take_ordered(
        orders, [LOAD_TIME_COLUMN, "_ingestion_source_file", *orders.columns], limit
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates that have a purchase or a holiday."""
    shop = ShopTables(spark, data_dir)
    return gold.get_known_dates(shop.orders, shop.holidays)
