"""Sessionize each account's purchases from an out-of-order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.dates import month_label
from cartlake.operators.dedup import drop_local_duplicates
from cartlake.operators.joins import semi_join
from cartlake.operators.sessions import sessionize
from cartlake.operators.shaping import diff_rows
from cartlake.plans.silver import ORDERS
from cartlake.sources.partitioned import BatchLog, KeyedTable
from cartlake.sources.storage import materialize, scratch
from cartlake.streaming.job import StreamJob

_SCHEMA = (
    "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "purchase_count bigint"
)


class PurchaseSessions(StreamJob):
    """Maintains a table of purchase sessions from a stream of bronze orders.

    A purchase can arrive arbitrarily late and merge two existing sessions. Spark's
    ``session_window`` supports that only by rewriting every session after every micro-batch, so
    streaming state is used only to deduplicate purchases. New purchases are merged into their
    accounts' stored sessions, and month partitions too old to be affected are pruned.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 30 * 60):
        super().__init__(spark, root)
        self.gap_seconds = gap_seconds
        self._changes = BatchLog(spark, f"{root}/changes", f"{_SCHEMA}, sign bigint")
        self._sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            _SCHEMA,
            "end_month",
            ["customer_id", "session_start"],
        )

    def _differences(self, purchases: DataFrame) -> DataFrame:
        """Return the sessions to insert (``sign`` 1) and delete (-1) for the new ``purchases``."""
        min_session_end = expr(
            f"min(purchased_at) - INTERVAL {self.gap_seconds} SECONDS"
        )
        (first_month,) = purchases.agg(month_label(min_session_end)).first()
        candidates = (
            self._sessions.read()
            .filter(col("end_month") >= first_month)
            .drop("end_month")
        )
        old_sessions = semi_join(
            candidates, purchases, "customer_id"
        ).withColumnRenamed("purchase_count", "event_count")
        new_sessions = sessionize(
            purchases, "customer_id", "purchased_at", self.gap_seconds, old_sessions
        )
        return diff_rows(new_sessions, old_sessions).withColumnRenamed(
            "event_count", "purchase_count"
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Write-ahead logging makes retries idempotent: a batch retried after a failure reapplies
        # the logged changes instead of counting its purchases twice.
        with scratch(batch.sparkSession):
            purchases = materialize(batch)
            if not self._changes.has(batch_id):
                self._changes.write(self._differences(purchases), batch_id)
        changes = self._changes.read_batch(batch_id)
        changes = changes.withColumn("end_month", month_label("session_end"))
        self._sessions.change(changes.filter("sign > 0").drop("sign"), removed=changes)

    def _writer(self, bronze: DataFrame) -> DataStreamWriter:
        purchased_at = ORDERS.value("order_purchase_timestamp").alias("purchased_at")
        purchases = bronze.select("customer_id", "order_id", purchased_at).dropna()
        return (
            drop_local_duplicates(purchases)
            .dropDuplicates()
            .writeStream.foreachBatch(self._process)
        )

    def read(self) -> DataFrame:
        """Return all sessions with their first and last purchase times and purchase counts."""
        return self._sessions.read().drop("end_month")
