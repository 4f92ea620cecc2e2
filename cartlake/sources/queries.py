"""Standalone reads and writes on the tables in a data directory, for smoke testing a deployment."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import gold
from cartlake.plans.bronze import with_file_lineage
from cartlake.plans.shop import ShopTables
from cartlake.quality.rules import check_tables
from cartlake.sources.csv_files import RECORD_NO_COLUMN, CsvFiles, parse_files
from cartlake.sources.inputs import read_bronze, read_table, table_path
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.landing import land_files
from cartlake.sources.schemas import SOURCE_COLUMNS
from cartlake.sources.storage import new_folder_path, read_parquet, store


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed order files as string columns, using each file's own header."""
    files_df = read_table(spark, data_dir, "landing_files")
    orders_dir = land_files(files_df, new_folder_path(spark, "landing"), ["orders"])[
        "orders"
    ]
    return (
        CsvFiles(spark, orders_dir)
        .read(SOURCE_COLUMNS["orders"])
        .select(*SOURCE_COLUMNS["orders"])
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed item records with source file and layer lineage columns."""
    files_df = read_table(spark, data_dir, "landing_files").filter(
        "dataset = 'order_items'"
    )
    return with_file_lineage(parse_files(files_df, SOURCE_COLUMNS["order_items"])).drop(
        RECORD_NO_COLUMN
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged orders, raising an error if they are missing."""
    return read_parquet(spark, table_path(data_dir, "raw_orders"))


def parquet_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the bronze items as Parquet, overwriting any existing output, and read them back."""
    items_df = read_bronze(spark, data_dir, "order_items")
    return store(
        items_df, (output or new_folder_path(spark, "staging")) + "/order_items"
    )


def table_scan(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the bronze customers, and read them through the catalog by layer and name."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    lakehouse.replace("bronze", "customers", read_bronze(spark, data_dir, "customers"))
    return lakehouse.table("bronze", "customers")


def create_layer_schema(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Create the bronze namespace if it is missing, publish the orders to it and count them."""
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    lakehouse.create_namespace("bronze")
    orders_df = lakehouse.replace(
        "bronze", "orders", read_bronze(spark, data_dir, "orders")
    )
    return check_tables("bronze", {"orders": orders_df})


def replace_table_as_select(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Replace ``gold.order_totals`` with the item totals aggregated per order."""
    totals_df = gold.aggregate_item_totals(ShopTables(spark, data_dir).items)
    return (lakehouse or Lakehouse.fresh(spark)).replace(
        "gold", "order_totals", totals_df
    )
