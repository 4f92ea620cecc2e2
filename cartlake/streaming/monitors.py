"""Streaming daily counts. There is no watermark, because rows are accepted however late."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.dates import date_of, days_between
from cartlake.functions.values import matching_condition_names
from cartlake.operators.dedup import drop_local_duplicates
from cartlake.plans.gold import with_holiday_count
from cartlake.plans.silver import ORDERS
from cartlake.quality.quarantine import item_error_conditions
from cartlake.sources.partitioned import PartitionedTable
from cartlake.sources.schemas import LOAD_TIME_COLUMN
from cartlake.streaming.job import StreamJob


class _DailyReport(StreamJob):
    """A report with one row per day, small enough to rewrite in full after every micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self._stored = PartitionedTable(spark, f"{root}/report", schema, "year")

    @abstractmethod
    def _report(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregate, with the date as its first column."""

    def _store(self, report: DataFrame, _batch_id: int) -> None:
        year = F.year(report.columns[0]).cast("string")
        self._stored.replace_partitions(
            report.withColumn("year", year).repartition("year")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._report(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        """Return the report as of the latest micro-batch."""
        return self._stored.read().drop("year")


class DailyOrders(_DailyReport):
    """Counts distinct orders and late-arriving orders per purchase date."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        holidays: DataFrame,
        late_after_days: int = 30,
    ):
        count_fields = "order_count bigint, late_order_count bigint"
        super().__init__(
            spark, root, f"purchase_date date, {count_fields}, is_holiday boolean"
        )
        self.holidays = holidays
        self.late_after_days = late_after_days

    def _report(self, stream: DataFrame) -> DataFrame:
        # A late order can turn out to be on time, and a stream cannot retract it. Being seen and
        # being on time are permanent, so count both and derive the late count as their difference.
        purchase_date = date_of(ORDERS.value("order_purchase_timestamp")).alias(
            "purchase_date"
        )
        is_on_time = (
            days_between("purchase_date", LOAD_TIME_COLUMN) <= self.late_after_days
        )
        tagged_orders = (
            stream.select("order_id", purchase_date, LOAD_TIME_COLUMN)
            .dropna()
            .withColumn(
                "mark",
                explode(matching_condition_names(seen=lit(True), on_time=is_on_time)),
            )
            .drop(LOAD_TIME_COLUMN)
        )
        seen_count, on_time_count = (
            count_if(col("mark") == tag) for tag in ("seen", "on_time")
        )
        counts = (
            drop_local_duplicates(tagged_orders)
            .dropDuplicates()
            .groupBy("purchase_date")
            .agg(
                seen_count.alias("order_count"),
                (seen_count - on_time_count).alias("late_order_count"),
            )
        )
        enriched = with_holiday_count(counts, "purchase_date", self.holidays)
        return enriched.select(*counts.columns, expr("holiday_count > 0 AS is_holiday"))


class ItemQualityMonitor(_DailyReport):
    """Counts invalid item rows per load date. A date passes if no amount is negative."""

    def __init__(self, spark: SparkSession, root: str):
        error_fields = (
            "null_key_count bigint, unreadable_count bigint, negative_count bigint"
        )
        super().__init__(
            spark,
            root,
            f"load_date date, row_count bigint, {error_fields}, passed boolean",
        )

    def _report(self, stream: DataFrame) -> DataFrame:
        error_conditions = item_error_conditions()
        counts = stream.groupBy(date_of(LOAD_TIME_COLUMN).alias("load_date")).agg(
            count("*").alias("row_count"),
            count_if(error_conditions["null_key"]).alias("null_key_count"),
            count_if(error_conditions["bad_amount"]).alias("unreadable_count"),
            count_if(error_conditions["negative_amount"]).alias("negative_count"),
        )
        return counts.withColumn("passed", col("negative_count") == 0)
