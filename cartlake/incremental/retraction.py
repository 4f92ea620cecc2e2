"""Rollback of bad loads across the bronze, silver and fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.dates import month_label, time_literal
from cartlake.incremental.fact_store import IncrementalFact
from cartlake.incremental.silver_store import LOAD_MONTH
from cartlake.session import run_concurrently
from cartlake.sources.partitioned import PartitionedTable
from cartlake.sources.schemas import CSV_DATASETS, LOAD_TIME_COLUMN, loaded_rows_schema


class RetractableLayers:
    """Bronze partitioned by load month, plus silver and the order ``fact``, all under ``root``.

    Bronze retains the rows that silver drops during deduplication, so they can be restored.
    """

    def __init__(self, spark: SparkSession, root: str, holidays: DataFrame):
        self.spark = spark
        self.fact = IncrementalFact(spark, root, holidays)
        self.bronze = {
            name: PartitionedTable(
                spark, f"{root}/bronze/{name}", loaded_rows_schema(name), LOAD_MONTH
            )
            for name in CSV_DATASETS
        }

    def load_months(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        """Add whole load months of ``orders``, ``customers`` and ``order_items`` to all layers."""

        def write_bronze(name: str) -> None:
            with_load_month = batch[name].withColumn(
                LOAD_MONTH, month_label(LOAD_TIME_COLUMN)
            )
            self.bronze[name].replace_partitions(with_load_month, gather=False)

        run_concurrently(self.spark, write_bronze, CSV_DATASETS)
        self.fact.apply(batch, batch_id)

    def retract(self, start: str, end: str, batch_id: int) -> None:
        """Roll back the rows loaded in ``[start, end)``, as if they had never been loaded.

        Only affected keys are recomputed, and only changed month partitions are rewritten.
        Rows are deleted from bronze last, so a partially failed run is safe to retry.
        """
        is_retracted = (col(LOAD_TIME_COLUMN) >= time_literal(start)) & (
            col(LOAD_TIME_COLUMN) < time_literal(end)
        )
        stored = {name: table.read() for name, table in self.bronze.items()}
        retracted = {name: df.filter(is_retracted) for name, df in stored.items()}
        remaining = {name: df.filter(~is_retracted) for name, df in stored.items()}
        self.fact.retract(retracted, remaining, batch_id)

        def delete_from_bronze(name: str) -> None:
            months = [
                month
                for (month,) in retracted[name].select(LOAD_MONTH).distinct().collect()
            ]
            if months:
                retained_rows = remaining[name].filter(col(LOAD_MONTH).isin(months))
                self.bronze[name].replace_partitions(
                    retained_rows, months, gather=False
                )

        run_concurrently(self.spark, delete_from_bronze, CSV_DATASETS)
