"""Replay the tables in a data directory through a streaming job and return its output.

The job's output and checkpoints go to ``output`` if given, otherwise to a new directory under the
cluster's shared directory. Each replay stops and restarts the job between batches.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.streaming.wiring import replay_job


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each item landing file into bronze exactly once, as it arrives."""
    return replay_job("bronze_items", spark, data_dir, output)


def stream_silver_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and revised order items into the silver table."""
    return replay_job("silver_items", spark, data_dir, output)


def stream_fact_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the order fact table from orders, customers and items arriving in any order."""
    return replay_job("order_fact", spark, data_dir, output)


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate customer records, emitting each distinct record exactly once."""
    return replay_job("distinct_customers", spark, data_dir, output)


def stream_daily_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count orders and late-arriving orders per purchase date, and flag holidays."""
    return replay_job("daily_orders", spark, data_dir, output)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count invalid item rows per load date."""
    return replay_job("item_quality", spark, data_dir, output)


def stream_order_item_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join items to their order's events loaded within 30 days, keeping unmatched items."""
    return replay_job("item_matches", spark, data_dir, output)


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each order that is still open at its delivery deadline."""
    return replay_job("overdue_orders", spark, data_dir, output)


def stream_purchase_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each account's purchases with an inactivity gap of at most 30 minutes."""
    return replay_job("purchase_sessions", spark, data_dir, output)
