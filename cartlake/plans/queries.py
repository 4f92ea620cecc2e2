"""Build one silver or gold table from the bronze tables in a data directory.

Tables that belong to a layer are published to ``lakehouse`` (by default a new one under the
cluster's shared directory) and read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import gold, silver
from cartlake.plans.shop import ShopTables
from cartlake.sources.inputs import read_bronze
from cartlake.sources.lakehouse import Lakehouse


def _publish_silver(
    spark: SparkSession, data_dir: str, table_name: str, lakehouse: Lakehouse | None
) -> DataFrame:
    df = silver.TABLES[table_name].build(read_bronze(spark, data_dir, table_name))
    return (lakehouse or Lakehouse.fresh(spark)).replace("silver", table_name, df)


def _publish_gold(
    table_name: str, df: DataFrame, lakehouse: Lakehouse | None
) -> DataFrame:
    return (lakehouse or Lakehouse.fresh(df.sparkSession)).replace(
        "gold", table_name, df
    )


def silver_orders(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the latest row per order, with a normalized status and five parsed timestamps."""
    return _publish_silver(spark, data_dir, "orders", lakehouse)


def silver_customers(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish one row per account, with a numeric zip prefix and a normalized city and state."""
    return _publish_silver(spark, data_dir, "customers", lakehouse)


def silver_order_items(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the latest row per order and item ID, with typed amounts and shipping deadline."""
    return _publish_silver(spark, data_dir, "order_items", lakehouse)


def silver_holidays(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish one typed, cleaned row per holiday date and name."""
    return _publish_silver(spark, data_dir, "holidays", lakehouse)


def dim_customer(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the customer dimension, keyed by ``customer_id``."""
    df = gold.dim_customer(ShopTables(spark, data_dir).customers)
    return _publish_gold("dim_customer", df, lakehouse)


def dim_date(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the date dimension of purchase dates and holidays."""
    shop = ShopTables(spark, data_dir)
    return _publish_gold(
        "dim_date", gold.dim_date(shop.orders, shop.holidays), lakehouse
    )


def dim_order_status(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the distinct order statuses with their display labels."""
    df = gold.dim_order_status(ShopTables(spark, data_dir).orders)
    return _publish_gold("dim_order_status", df, lakehouse)


def fact_orders(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the order fact table, which repeats orders placed on dates with several holidays."""
    df = gold.fact_orders(ShopTables(spark, data_dir).order_details)
    return _publish_gold("fact_orders", df, lakehouse)


def fact_orders_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table with exactly one row per order, which is safe to sum."""
    return gold.fact_orders_unique(ShopTables(spark, data_dir).order_details)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit sold, with its order and customer attributes."""
    return gold.fact_order_items(ShopTables(spark, data_dir).item_details)


def dim_date_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date dimension without gaps or duplicate dates, with business days numbered."""
    shop = ShopTables(spark, data_dir)
    return gold.dim_date_dense(shop.orders, shop.holidays)
