"""Base class and helpers for watermarked streaming jobs that use load time as event time."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.dates import epoch_micros, time_literal
from cartlake.functions.values import ColumnOrName
from cartlake.session import session_settings
from cartlake.sources import storage
from cartlake.streaming.job import StreamJob, read_parquet_stream

EVENT_TIME_COLUMN = "event_time"
# Watermarks start in 1970 and pandas timestamps end in 2262, so event times are clamped to this
# range. They only determine when a row is emitted; its values come from the exact timestamps.
EVENT_MILLIS_RANGE = (1, 7_000_000_000_000)


def to_event_millis(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to clamped epoch milliseconds, ignoring the session time zone."""
    min_millis, max_millis = map(lit, EVENT_MILLIS_RANGE)
    millis = floor(epoch_micros(timestamp) / 1000)
    return when(isnotnull(timestamp), least(greatest(millis, min_millis), max_millis))


class WatermarkedJob(StreamJob):
    """A job that appends rows of ``schema`` once the watermark has passed them.

    Feeds must arrive in load time order, within ``lateness_seconds``. ``finish`` writes a sentinel
    row to an internal stream, which advances the watermark ``wait_seconds`` past the last load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        lateness_seconds: int,
        wait_seconds: int,
    ):
        if lateness_seconds < 1:
            raise ValueError(
                "lateness_seconds must be positive, since a load may span two batches"
            )
        super().__init__(spark, root)
        self.schema = schema
        self.lateness_seconds = lateness_seconds
        self.wait_seconds = wait_seconds

    @abstractmethod
    def _results(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of rows to append."""

    def _watermarked(self, stream: DataFrame) -> DataFrame:
        """Union in the sentinel row (event time only) and watermark on ``EVENT_TIME_COLUMN``."""
        sentinel_stream = read_parquet_stream(
            self.spark,
            f"{self.root}/closing/*.parquet",
            f"{EVENT_TIME_COLUMN} timestamp",
        )
        return stream.unionByName(
            sentinel_stream, allowMissingColumns=True
        ).withWatermark(EVENT_TIME_COLUMN, f"{self.lateness_seconds} seconds")

    def _last_load(self) -> str | None:
        """Return the last load time recorded by ``finish``, or None if the feeds have not ended."""
        return (storage.read_record(self.spark, f"{self.root}/ended") or {}).get(
            "last_load"
        )

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        # Use UTC so that DST transitions do not affect interval arithmetic on event times.
        with session_settings(self.spark, {"spark.sql.session.timeZone": "UTC"}):
            writer = self._results(*streams).writeStream
        return writer.format("parquet").option("path", f"{self.root}/results")

    def finish(self, *streams: DataFrame, last_load: str) -> None:
        """Process the remaining input, which must fit one micro-batch, and flush pending rows."""
        storage.write_record(self.spark, f"{self.root}/ended", {"last_load": last_load})
        offset_millis = 1000 * (self.wait_seconds + self.lateness_seconds + 1)
        sentinel_time = timestamp_millis(
            to_event_millis(time_literal(last_load)) + offset_millis
        )
        sentinel_df = self.spark.range(1, numPartitions=1).select(
            sentinel_time.alias(EVENT_TIME_COLUMN)
        )
        sentinel_df.write.mode("append").parquet(f"{self.root}/closing")
        self.catch_up(*streams)

    def read(self) -> DataFrame:
        """Return the rows written so far."""
        return storage.read_or_empty(self.spark, f"{self.root}/results", self.schema)
