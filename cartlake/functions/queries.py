"""Queries that show source and derived values, for inspecting cleaning steps and casts."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions import dates
from cartlake.functions.casts import as_amount, as_date, as_int, as_time
from cartlake.functions.text import lower_trimmed, trimmed, upper_trimmed
from cartlake.functions.values import add_amounts
from cartlake.plans import gold, silver
from cartlake.sources.inputs import read_bronze

_PURCHASED = "order_purchase_timestamp"
_DELIVERED = "order_delivered_customer_date"
_ESTIMATED = "order_estimated_delivery_date"


def _read_typed_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return silver.TABLES[dataset].clean(read_bronze(spark, data_dir, dataset))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's trimmed city, its lowercase form and the uppercase state."""
    return read_bronze(spark, data_dir, "customers").select(
        "customer_id",
        trimmed("customer_city").alias("trimmed_city"),
        lower_trimmed("customer_city").alias("city"),
        upper_trimmed("customer_state").alias("state"),
    )


def try_cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's raw and parsed purchase timestamp."""
    orders = read_bronze(spark, data_dir, "orders")
    return orders.select(
        "order_id", _PURCHASED, as_time(_PURCHASED).alias("purchased_at")
    )


def try_cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's raw and parsed estimated delivery date."""
    orders = read_bronze(spark, data_dir, "orders")
    return orders.select(
        "order_id", _ESTIMATED, as_date(_ESTIMATED).alias("estimated_date")
    )


def try_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's raw zip prefix and its int value, which loses leading zeros."""
    zip_column = "customer_zip_code_prefix"
    customers = read_bronze(spark, data_dir, "customers")
    return customers.select(
        "customer_id", zip_column, as_int(zip_column).alias("zip_prefix")
    )


def try_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item row's raw and parsed price."""
    items = read_bronze(spark, data_dir, "order_items")
    return items.select("order_id", "price", as_amount("price").alias("price_amount"))


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's purchase date."""
    orders = _read_typed_dataset(spark, data_dir, "orders")
    return orders.select("order_id", dates.date_of(_PURCHASED).alias("purchase_date"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's purchase date with its year, month, day and quarter."""
    return timestamp_to_date(spark, data_dir).withColumns(
        dates.calendar_fields("purchase_date")
    )


def iso_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's purchase date, ISO weekday (Monday is 1) and weekend flag."""
    return (
        timestamp_to_date(spark, data_dir)
        .withColumn("iso_weekday", dates.iso_weekday("purchase_date"))
        .withColumn("is_weekend", dates.is_weekend("purchase_date"))
    )


def calendar_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days from purchase to delivery for each order row."""
    days = dates.days_between(_PURCHASED, _DELIVERED).alias("days_to_delivery")
    return _read_typed_dataset(spark, data_dir, "orders").select("order_id", days)


def null_safe_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item row's price, freight and their total, which treats null as 0."""
    total = add_amounts("price", "freight_value").alias("total_value")
    items = _read_typed_dataset(spark, data_dir, "order_items")
    return items.select("order_id", "price", "freight_value", total)


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's cleaned status and its display label."""
    label = gold.status_label("order_status").alias("status_label")
    return _read_typed_dataset(spark, data_dir, "orders").select(
        "order_id", "order_status", label
    )


def boolean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's delivered and late flags, which are false when unknown."""
    timeline = gold.build_order_timeline(_read_typed_dataset(spark, data_dir, "orders"))
    return timeline.select("order_id", "is_delivered", "is_late")
