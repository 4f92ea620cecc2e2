"""Compaction of a bronze table's small files into a few files per load month."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from cartlake.errors import QualityError
from cartlake.functions.dates import month_label
from cartlake.incremental.silver_store import LOAD_MONTH
from cartlake.session import session_settings
from cartlake.sources import storage
from cartlake.sources.schemas import LOAD_TIME_COLUMN

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Shuffle data is about twice the size of the same rows in Parquet.
_SHUFFLE_TO_PARQUET_RATIO = 2


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write a compacted copy of the table at ``source`` to ``target`` and return it.

    A small month partition becomes one file. A large one is written by multiple tasks, in files of
    about ``target_file_bytes``. The copy's row count is validated; ``source`` is left in place.
    """
    source_prefix, target_prefix = (
        storage.qualify_path(spark, path) + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError("The target must lie apart from the source")
    bronze = storage.read_parquet(spark, source)
    row_count = bronze.count()
    rows_per_file = math.ceil(
        row_count * target_file_bytes / storage.size_in_bytes(spark, source)
    )
    with_load_month = bronze.withColumn(LOAD_MONTH, month_label(LOAD_TIME_COLUMN))
    partition_bytes = str(target_file_bytes * _SHUFFLE_TO_PARQUET_RATIO)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes}
    ):
        writer = storage.static_overwrite_writer(
            with_load_month.hint("rebalance", col(LOAD_MONTH))
        )
        writer.option("maxRecordsPerFile", rows_per_file).partitionBy(
            LOAD_MONTH
        ).parquet(target)
    compacted = storage.read_back(with_load_month, target)
    missing_row_count = row_count - compacted.count()
    if missing_row_count:
        raise QualityError(
            f"The compaction of {source}", {"all_rows_kept": missing_row_count}
        )
    return compacted


def layout(compacted: DataFrame) -> DataFrame:
    """Return row, source file and data file counts and the load time range per load month."""
    return compacted.groupBy(LOAD_MONTH).agg(
        count("*").alias("row_count"),
        count_distinct("_ingestion_source_file").alias("source_file_count"),
        F.min(LOAD_TIME_COLUMN).alias("first_loaded_at"),
        F.max(LOAD_TIME_COLUMN).alias("last_loaded_at"),
        count_distinct("_metadata.file_path").alias("data_file_count"),
    )
