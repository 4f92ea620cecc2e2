"""Replay historical data through a streaming job for backfills or reprocessing."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, spark_partition_id

from cartlake.functions.dates import epoch_seconds
from cartlake.operators.shaping import union_all
from cartlake.session import apply_default_settings, session_settings, run_concurrently
from cartlake.sources import storage
from cartlake.sources.inputs import read_table, table_path
from cartlake.sources.schemas import LOAD_TIME_COLUMN
from cartlake.streaming.job import (
    CHANGELOG_CHECKPOINTING_KEY,
    StreamJob,
    read_parquet_stream,
)

MIN_REPLAY_BATCHES = 3
_BYTES_PER_PARTITION = 16 * 1024 * 1024
# Skip no-data micro-batches: they scan all state, which the next replay batch does anyway.
_NO_EMPTY_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# With changelog checkpointing, each restart would reapply the state changes of all earlier batches.
_SNAPSHOT_SETTINGS = {CHANGELOG_CHECKPOINTING_KEY: "false"}


@dataclass(frozen=True)
class Feed:
    """A streaming source: an input ``table``, its ``schema`` and its arrival time column."""

    table: str
    schema: str
    arrival: str = LOAD_TIME_COLUMN


def get_last_arrival_time(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> str | None:
    """Return the latest arrival time across the feeds in ISO format, or None if they are empty."""
    arrival_dfs = (
        read_table(spark, data_dir, feed.table).select(feed.arrival) for feed in feeds
    )
    (latest,) = (
        union_all(df.toDF("time") for df in arrival_dfs).agg(F.max("time")).first()
    )
    return latest and latest.isoformat()


def _stage_replay_batches(
    spark: SparkSession, data_dir: str, feeds: Mapping[str, Feed], num_batches: int
) -> None:
    """Stage each feed's table in ``num_batches`` partitions with shared arrival time boundaries."""
    dfs_by_path = {
        path: read_table(spark, data_dir, feed.table).withColumn(
            "_arrival", epoch_seconds(feed.arrival).cast("double")
        )
        for path, feed in feeds.items()
    }
    arrivals = union_all(df.select("_arrival") for df in dfs_by_path.values())
    bounds = arrivals.approxQuantile(
        "_arrival", [i / num_batches for i in range(1, num_batches)], 0.1 / num_batches
    )
    bounds_array = lit(bounds).cast("array<double>")
    arrival = col("_arrival")
    num_lower_bounds = size(F.filter(bounds_array, lambda bound: bound < arrival))
    # A load larger than a batch can span several boundaries, so hash it across adjacent batches.
    num_equal_bounds = size(F.filter(bounds_array, lambda bound: bound == arrival))
    batch_index = num_lower_bounds + pmod(
        F.hash("*", spark_partition_id()), num_equal_bounds + 1
    )

    def write_feed(path: str) -> None:
        df = dfs_by_path[path].withColumn("leg", batch_index).drop("_arrival")
        storage.static_overwrite_writer(df).partitionBy("leg").parquet(path)

    run_concurrently(spark, write_feed, feeds)


def _choose_shuffle_partitions(spark: SparkSession, path: str) -> str:
    """Return the session's shuffle partition count, reduced if the input at ``path`` is small.

    Adaptive query execution never coalesces stateful partitions, and each opens a state store.
    """
    size_based_count = storage.size_in_bytes(spark, path) // _BYTES_PER_PARTITION
    target_count = max(size_based_count, spark.sparkContext.defaultParallelism)
    return str(min(target_count, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def replay(
    job: StreamJob, data_dir: str, feeds: Sequence[Feed], batch_bytes: int | None = None
) -> None:
    """Replay tables through ``job`` in arrival order, in batches of up to about ``batch_bytes``.

    All input is first staged under the job's root in batches of similar size, each processed as one
    micro-batch. The job stops after each batch, leaving later ones unread, and restarts from its
    checkpoint. An interrupted replay resumes the same way when it is rerun.
    """
    spark, root = job.spark, f"{job.root}/replay"
    feeds_by_path = {f"{root}/{feed.table}": feed for feed in feeds}
    plan = storage.read_record(spark, f"{root}/plan")
    if plan is None:
        total_bytes = sum(
            storage.size_in_bytes(spark, table_path(data_dir, feed.table))
            for feed in feeds
        )
        num_batches = max(
            math.ceil(total_bytes / (batch_bytes or job.leg_bytes())),
            MIN_REPLAY_BATCHES,
        )
        _stage_replay_batches(spark, data_dir, feeds_by_path, num_batches)
        plan = {
            "legs": num_batches,
            "partitions": _choose_shuffle_partitions(spark, root),
            "last_load": get_last_arrival_time(spark, data_dir, feeds),
        }
        storage.write_record(spark, f"{root}/plan", plan)

    def read_streams(batch_index: int) -> list[DataFrame]:
        # Use a glob so the directory need not exist: a feed may have no rows in this batch.
        partition_glob = f"/leg={{{batch_index}}}"
        return [
            read_parquet_stream(spark, path + partition_glob, feed.schema)
            for path, feed in feeds_by_path.items()
        ]

    *earlier_indices, last_index = range(plan["legs"])
    shuffle_settings = {"spark.sql.shuffle.partitions": plan["partitions"]}
    with session_settings(spark, shuffle_settings), apply_default_settings(
        spark, _SNAPSHOT_SETTINGS
    ):
        with session_settings(spark, _NO_EMPTY_BATCH_SETTINGS):
            for batch_index in earlier_indices:
                job.catch_up(*read_streams(batch_index))
        if plan["last_load"]:
            job.finish(*read_streams(last_index), last_load=plan["last_load"])
        else:
            job.catch_up(*read_streams(last_index))
