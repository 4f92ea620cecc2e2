"""Streaming jobs that update the bronze, silver and gold tables. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.incremental.fact_store import IncrementalFact
from cartlake.incremental.silver_store import SilverStore
from cartlake.operators.dedup import drop_null_keys, keep_least, drop_local_duplicates
from cartlake.operators.joins import broadcast_if_small, lookup, semi_join, anti_join
from cartlake.operators.shaping import union_all
from cartlake.plans.bronze import with_file_lineage
from cartlake.plans.silver import SilverTableSpec
from cartlake.sources import csv_files
from cartlake.sources.partitioned import BatchLog
from cartlake.sources.schemas import (
    CSV_DATASETS,
    FILE_LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
    build_string_schema,
)
from cartlake.sources.storage import read_or_empty, scratch
from cartlake.streaming.job import StreamJob


class BronzeIngest(StreamJob):
    """Appends one dataset's records to bronze from a stream of landed files.

    Files are deduplicated by name. Files with an invalid header are skipped and logged as rejected.
    """

    def __init__(self, spark: SparkSession, root: str, dataset: str):
        super().__init__(spark, root)
        self.dataset = dataset
        self.columns = (*SOURCE_COLUMNS[dataset], *FILE_LINEAGE_COLUMNS)
        self._rows = BatchLog(spark, f"{root}/rows", build_string_schema(self.columns))
        self._rejected = BatchLog(
            spark, f"{root}/rejected_files", "file_name string, names array<string>"
        )
        self._names = BatchLog(
            spark, f"{root}/file_names", "file_name string, count bigint"
        )

    def _unseen(self, files_df: DataFrame, batch_id: int) -> DataFrame:
        """Return one file per new name. Contents are shuffled only for duplicates in the batch."""
        self._names.write(files_df.groupBy("file_name").count(), batch_id)
        names_df = self._names.read_batch(batch_id)
        seen_names_df = self._names.read().filter(col("batch") != str(batch_id))
        new_names_df = anti_join(
            names_df, semi_join(seen_names_df, names_df, "file_name"), "file_name"
        )
        new_files_df = lookup(
            files_df, broadcast_if_small(new_names_df), "file_name", "inner"
        )
        deduplicated_df = keep_least(
            new_files_df.filter("count > 1"), ["file_name"], ["content"]
        )
        return new_files_df.filter("count = 1").unionByName(deduplicated_df)

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        files_df.persist()
        try:
            with scratch(self.spark):
                new_files_df = self._unseen(files_df, batch_id)
                records_df = csv_files.parse_files(
                    new_files_df, SOURCE_COLUMNS[self.dataset]
                )
                self._rows.write(
                    with_file_lineage(records_df).select(*self.columns), batch_id
                )
                self._rejected.write(
                    csv_files.rejected(csv_files.with_header(new_files_df)), batch_id
                )
        finally:
            files_df.unpersist()

    def _writer(self, files_df: DataFrame) -> DataStreamWriter:
        dataset_files_df = files_df.filter(col("dataset") == self.dataset).select(
            "file_name", "content"
        )
        return dataset_files_df.writeStream.foreachBatch(self._load)

    def read(self) -> DataFrame:
        """Read the bronze table."""
        return self._rows.read().drop("batch")

    def rejected_files(self) -> DataFrame:
        """Return ``file_name`` and normalized column ``names`` for files with an invalid header."""
        return self._rejected.read().drop("batch")


class RecordDeduplicator(StreamJob):
    """Deduplicates a table's source records, regardless of how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, root: str, table: SilverTableSpec):
        super().__init__(spark, root)
        self.table = table

    def _writer(self, bronze_df: DataFrame) -> DataStreamWriter:
        valid_df = drop_null_keys(bronze_df, self.table.required_keys)
        distinct_df = drop_local_duplicates(
            valid_df.select(*self.table.source_columns)
        ).dropDuplicates()
        return distinct_df.writeStream.format("parquet").option(
            "path", f"{self.root}/records"
        )

    def read(self) -> DataFrame:
        """Read the deduplicated records as raw strings."""
        schema = build_string_schema(self.table.source_columns)
        return read_or_empty(self.spark, f"{self.root}/records", schema)


class SilverUpsertJob(StreamJob):
    """Upserts a stream of bronze rows into a silver table."""

    def __init__(self, spark: SparkSession, root: str, table: SilverTableSpec):
        super().__init__(spark, root)
        self.store = SilverStore(spark, f"{root}/{table.name}", table)

    def _writer(self, bronze_df: DataFrame) -> DataStreamWriter:
        return bronze_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store.merge(batch_df)
        )

    def read(self) -> DataFrame:
        """Read the silver table."""
        return self.store.read()


class OrderFactUpsertJob(StreamJob):
    """Updates the order fact from streams of orders, customers and items, passed in that order.

    One query reads all three streams, so the fact table has a single writer and checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, holidays: DataFrame):
        super().__init__(spark, root)
        self.fact = IncrementalFact(spark, root, holidays)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            dfs_by_dataset = {
                name: batch_df.filter(col("dataset") == name) for name in CSV_DATASETS
            }
            self.fact.apply(dfs_by_dataset, batch_id)
        finally:
            batch_df.unpersist()

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        named_streams = zip(CSV_DATASETS, streams, strict=True)
        combined_df = union_all(
            stream.withColumn("dataset", lit(name)) for name, stream in named_streams
        )
        return combined_df.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        """Read the order fact table, which has one row per order."""
        return self.fact.read()
