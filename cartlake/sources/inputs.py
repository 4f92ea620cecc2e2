"""Read input tables from a data directory: one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.schemas import SOURCE_COLUMNS


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(table_path(data_dir, table_name))


def raw_name(dataset: str) -> str:
    """Return the name of a dataset's bronze input table."""
    return f"raw_{dataset}"


def read_bronze(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the bronze table for ``orders``, ``customers``, ``order_items`` or ``holidays``."""
    return read_table(spark, data_dir, raw_name(dataset))


def read_bronze_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four bronze tables, keyed by dataset name."""
    return {
        dataset: read_bronze(spark, data_dir, dataset) for dataset in SOURCE_COLUMNS
    }
