"""Entry points that run a job on the tables in a data directory and return its stored output.

Output is written to ``lakehouse`` or ``output`` if given, otherwise to a new subdirectory of the
cluster's shared directory. The ``landing_files`` archive is first unpacked into a landing zone.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.errors import QualityError
from cartlake.jobs import full_refresh, holidays, ingest, layers, retention, runs
from cartlake.jobs.development_sample import write_development_sample
from cartlake.operators.shaping import union_all
from cartlake.plans import bronze, gold, silver
from cartlake.plans.shop import ShopTables
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import RECORD_NO_COLUMN
from cartlake.sources.inputs import read_bronze_layer, read_table, table_path
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.landing import land_files
from cartlake.sources.schemas import CSV_DATASETS
from cartlake.sources.storage import new_folder_path

# Recorded responses are loaded with a fixed run timestamp so that reloads are deterministic.
RECORDED_RESPONSES_TIME = "2019-01-01T00:00:00+00:00"


def _prepare_landing_zone(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] = CSV_DATASETS
) -> dict[str, str]:
    landing_files = read_table(spark, data_dir, "landing_files")
    return land_files(landing_files, new_folder_path(spark, "landing"), datasets)


def bronze_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage all customer files as all-string Parquet, with normalized column names and lineage."""
    input_dir = _prepare_landing_zone(spark, data_dir, ["customers"])["customers"]
    staged = ingest.stage_csv(
        spark, input_dir, "customers", output or new_folder_path(spark, "staging")
    )
    missing_columns = set(silver.CUSTOMERS.columns).difference(staged.rows.columns)
    null_columns = dict.fromkeys(missing_columns, lit(None).cast("string"))
    return staged.rows.withColumns(null_columns).select(*silver.CUSTOMERS.columns)


def bronze_related_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the first orders with their customers and items, and list the sampled records."""
    inputs = _prepare_landing_zone(spark, data_dir)
    staged = ingest.stage_related(
        spark, inputs, output or new_folder_path(spark, "staging")
    )
    return union_all(
        staged[dataset].rows.select(
            lit(dataset).alias("dataset"),
            col("_ingestion_source_file").alias("file_name"),
            col(RECORD_NO_COLUMN).alias("record_no"),
            *join_keys,
        )
        for dataset, join_keys in ingest.JOIN_KEY_COLUMNS.items()
    )


def register_external_table(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the typed ``orders`` export as the all-string table ``bronze.staged_orders``."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    return ingest.register_staged(
        lakehouse, table_path(data_dir, "orders"), "staged_orders"
    )


def register_staged_table(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the staged item rows as the all-text table ``bronze.order_items``."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    return ingest.register_staged(
        lakehouse, table_path(data_dir, "raw_order_items"), "order_items"
    )


def refresh_bronze(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Load sampled orders with their customers and items into bronze and return the row counts."""
    inputs = _prepare_landing_zone(spark, data_dir)
    check_results = ingest.refresh_bronze(inputs, lakehouse or Lakehouse.fresh(spark))
    return check_results.selectExpr("check_name AS table_name", "row_count")


def json_array_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid holiday API response into one all-string row per array element."""
    return bronze.explode_holidays(
        read_table(spark, data_dir, "holiday_responses")
    ).drop("url")


def api_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lineage columns to each holiday: request year, source, URL, layer and run timestamp."""
    return bronze.holidays(
        read_table(spark, data_dir, "holiday_responses"), RECORDED_RESPONSES_TIME
    )


def bronze_holidays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the recorded holidays for 2016 to 2018 as all-string Parquet, with lineage."""
    responses = read_table(spark, data_dir, "holiday_responses")
    staging_dir = output or new_folder_path(spark, "staging")
    return holidays.stage_holidays(
        spark, responses, staging_dir, run_time=RECORDED_RESPONSES_TIME
    ).rows


def refresh_holidays(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the recorded holidays for 2016 to 2018 as an all-string bronze table."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    responses = read_table(spark, data_dir, "holiday_responses")
    holidays.refresh_holidays(responses, lakehouse, run_time=RECORDED_RESPONSES_TIME)
    return lakehouse.table("bronze", "holidays")


def holiday_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill holidays for every recorded year, quarantining invalid responses."""
    output = output or new_folder_path(spark, "holiday-backfill")
    responses = read_table(spark, data_dir, "holiday_responses")
    return holidays.backfill_holidays(
        responses, f"{output}/holidays", f"{output}/quarantine"
    )


def refresh_silver(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the silver layer and return its check results, even if the checks fail."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    with suppress(QualityError):
        layers.refresh_silver(read_bronze_layer(spark, data_dir), lakehouse)
    return runs.read_report(lakehouse, "silver")


def refresh_gold(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Rebuild silver and then gold, ignoring check failures, and return the gold check results."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    refresh_silver(spark, data_dir, lakehouse)
    with suppress(QualityError):
        layers.refresh_gold(lakehouse, lakehouse)
    return runs.read_report(lakehouse, "gold")


def refresh_all_layers(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Build all layers from the landing files and holiday responses, and return ``fact_orders``."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    inputs = _prepare_landing_zone(spark, data_dir)
    responses = read_table(spark, data_dir, "holiday_responses")
    full_refresh.refresh_all(
        inputs, responses, lakehouse, run_time=RECORDED_RESPONSES_TIME
    )
    return lakehouse.table("gold", "fact_orders")


def resume_refresh(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Refresh through silver, resume from the saved state, and list the tables each attempt wrote."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    inputs = _prepare_landing_zone(spark, data_dir)
    responses = read_table(spark, data_dir, "holiday_responses")
    run_time = RECORDED_RESPONSES_TIME
    full_refresh.refresh_all(
        inputs, responses, lakehouse, run_time=run_time, stop_after="silver"
    )
    full_refresh.refresh_all(
        inputs, responses, lakehouse, run_time=run_time, resume=True
    )
    return full_refresh.list_published_tables(lakehouse)


def erase_inactive_shoppers(
    spark: SparkSession,
    data_dir: str,
    lakehouse: Lakehouse | None = None,
    cutoff: str = "2017-01-01",
) -> DataFrame:
    """Build all layers, then erase and list shoppers whose last purchase was before ``cutoff``."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    bronze_tables = read_bronze_layer(spark, data_dir)
    run_concurrently(
        spark,
        lambda name: lakehouse.replace("bronze", name, bronze_tables[name]),
        bronze_tables,
    )
    for refresh_layer in (layers.refresh_silver, layers.refresh_gold):
        with suppress(QualityError):
            refresh_layer(lakehouse, lakehouse)
    return retention.erase_inactive_shoppers(lakehouse, cutoff)


def stratified_related_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 10% sample of each state's orders with related rows, and list the sampled orders."""
    shop = ShopTables(spark, data_dir)
    path = output or new_folder_path(spark, "development-sample")
    sample = write_development_sample(shop.orders, shop.customers, shop.items, path)
    return gold.with_item_totals(sample["orders"], sample["order_items"]).select(
        "order_id", "customer_id", "customer_state", "item_count"
    )
