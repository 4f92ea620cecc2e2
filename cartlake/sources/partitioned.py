"""Parquet tables that are updated by overwriting only the affected partitions.

Spark stages the new partitions and commits them once all tasks have succeeded, so lost executors
and failed jobs leave the table unchanged. The commit moves each partition separately and is not
atomic across partitions. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from cartlake.operators.joins import semi_join, anti_join
from cartlake.operators.shaping import diff_rows, union_all
from cartlake.operators.sieve import Sieve
from cartlake.sources import storage

# Up to this table size, an extra key-only scan costs more than it saves.
SMALL_TABLE_BYTES = 256 * 1024 * 1024
# Prefiltering the stored keys pays off when a batch is below this fraction of the table's rows.
_SMALL_BATCH_SHARE = 0.25
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with ``schema``, partitioned by the additional string column ``partition``."""

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, with the partition column last. Call again after every write."""
        return storage.read_or_empty(
            self.spark, self.path, f"{self.schema}, {self.partition} string"
        )

    def find(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the stored rows matched by ``filter_fn``, which applies a filter or a semi join.

        For a large table, only the columns that ``filter_fn`` references are scanned in full.
        Complete rows are then read only from the partitions that contain a match.
        """
        stored_df = self.read()
        if self._is_large():
            stored_df = self._rows_in(
                stored_df, self._partitions_of(filter_fn(stored_df))
            )
        return filter_fn(stored_df)

    def _is_large(self) -> bool:
        return (
            self.exists()
            and storage.size_in_bytes(self.spark, self.path) > SMALL_TABLE_BYTES
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def _rows_in(self, stored_df: DataFrame, partitions: Sequence[str]) -> DataFrame:
        return stored_df.filter(col(self.partition).isin(list(partitions)))

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str] = (), gather: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others in ``partitions``.

        If ``gather`` is false, there is no shuffle and each task writes one file per partition
        value in its input.
        """
        self._write(self._balanced(df) if gather else df, partitions)

    def _balanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", col(self.partition))

    def _write(self, df: DataFrame, partitions: Iterable[str]) -> None:
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(self.partition).alias("partitions")
        )
        (
            storage.overwrite_writer(observed_df)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition)
            .parquet(self.path)
        )
        for stale_partition in set(partitions).difference(
            observation.get["partitions"]
        ):
            empty_df = df.drop(self.partition).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.partition}={stale_partition}"
            )


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A partitioned table whose ``keys`` form a unique, non-null primary key.

    An update looks up its keys with ``find``, processes only the matched rows, and rewrites only
    the partitions in which a row actually changed. The other rows in those partitions are separated
    by a ``Sieve`` prefilter and copied without a shuffle. Partition by time, so that old partitions
    stop being rewritten.
    """

    keys: Sequence[str]

    def _swap(
        self,
        matched_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        *passthrough_dfs: DataFrame,
    ) -> None:
        old_df = storage.materialize(matched_df)
        diff_df = storage.materialize(diff_rows(update_fn(old_df), old_df))
        self.change(
            diff_df.filter("sign > 0").drop("sign"),
            diff_df.filter("sign < 0"),
            *passthrough_dfs,
        )

    def revise(
        self, keys_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``update_fn`` to the rows matching ``keys_df`` and replace them with the result."""
        with storage.scratch(self.spark):
            candidates_df = self.find(Sieve.of(keys_df, self.keys).caught)
            self._swap(semi_join(candidates_df, keys_df, self.keys), update_fn)

    def merge(
        self, batch_df: DataFrame, resolve_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``batch_df``. ``resolve_fn`` reduces incoming and matched rows to one per key."""
        if self.exists():
            self.revise(
                batch_df,
                lambda matched_df: resolve_fn(matched_df.unionByName(batch_df)),
            )
        else:
            self.replace_partitions(resolve_fn(batch_df))

    def merge_rivals(
        self, batch_df: DataFrame, resolve_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert like ``merge``, for a ``resolve_fn`` that leaves rows with unique keys unchanged.

        Conflicts are detected by key hash, and only those rows are shuffled and resolved. The rest
        of the batch is written without a shuffle. ``batch_df`` is read several times.
        """
        with storage.scratch(self.spark):
            stored_df = self.read()
            if (
                self._is_large()
                and batch_df.count() < _SMALL_BATCH_SHARE * stored_df.count()
            ):
                stored_df = Sieve.of(batch_df, self.keys).caught(stored_df)
            duplicate_filter = Sieve.of_repeats(batch_df, self.keys, stored_df)
            conflicts_df = duplicate_filter.caught(batch_df)
            unique_df = duplicate_filter.passed(batch_df)
            if self.exists():
                matched_df = self.find(duplicate_filter.caught)
                self._swap(
                    matched_df,
                    lambda old_df: resolve_fn(old_df.unionByName(conflicts_df)),
                    unique_df,
                )
            else:
                self._write(
                    self._balanced(resolve_fn(conflicts_df)).unionByName(unique_df), ()
                )

    def change(
        self, added: DataFrame, removed: DataFrame, *passthrough_dfs: DataFrame
    ) -> None:
        """Delete the ``removed`` rows and insert the ``added`` rows.

        ``removed`` needs only the key and partition columns. The caller supplies each row's
        partition, so no other partitions are scanned. ``passthrough_dfs`` are inserted without a
        shuffle. All inputs are read several times and must not depend on the table, so materialize
        them first.
        """
        partitions_df = union_all(
            df.select(self.partition) for df in (added, removed, *passthrough_dfs)
        )
        if affected_partitions := self._partitions_of(partitions_df):
            with storage.scratch(self.spark):
                stored_df = self._rows_in(self.read(), affected_partitions)
                key_filter = Sieve.of(removed, self.keys)
                retained_dfs = key_filter.passed(stored_df), anti_join(
                    key_filter.caught(stored_df), removed, self.keys
                )
                self._write(
                    union_all([*retained_dfs, self._balanced(added), *passthrough_dfs]),
                    affected_partitions,
                )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with ``schema`` and one partition per micro-batch.

    Writes are idempotent: a batch retried after a failure overwrites its own partition.
    """

    spark: SparkSession
    path: str
    schema: str

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"

    def write(
        self, df: DataFrame, batch_id: int | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one batch, optionally subpartitioned by columns of the schema."""
        writer = storage.static_overwrite_writer(df).option(_SUCCESS_MARKER_KEY, True)
        writer.parquet(self._folder(batch_id), partitionBy=list(partition_by))

    def has(self, batch_id: int | str) -> bool:
        """Return whether a batch has been fully written."""
        return storage.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def read_batch(self, batch_id: int | str) -> DataFrame:
        """Read a single batch."""
        return storage.read_or_empty(self.spark, self._folder(batch_id), self.schema)

    def read(self) -> DataFrame:
        """Read all batches, with the batch ID in the string column ``batch``."""
        return storage.read_or_empty(
            self.spark, self.path, f"{self.schema}, batch string"
        )
