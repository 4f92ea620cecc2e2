"""Base class and shared utilities for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.errors import BadInputError
from cartlake.session import apply_default_settings

CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State grows with the data, so keep it on disk instead of the heap. Session settings take priority.
STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    # Version 3 uses one join state store per partition instead of four. It requires RocksDB.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    CHANGELOG_CHECKPOINTING_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
_POLL_SECONDS = 10


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default input size limit for a micro-batch: about one split per core."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate. Stop it and raise if the watermark drops any late rows."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        state_operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if any(op.numRowsDroppedByWatermark for op in state_operators):
            query.stop()
            raise BadInputError(
                "Rows came out of load order and were missed; replay the feed"
            )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream with an explicit schema.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    return spark.readStream.schema(schema).options(**options).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer configured with the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def leg_bytes(self) -> int:
        """Return how many bytes of historical data to process per replay step."""
        return default_batch_bytes(self.spark)

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Accepts Spark's ``trigger`` options."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.root}/_progress"
        )
        uses_rocksdb = (
            self.spark.conf.get(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
            == _ROCKSDB_PROVIDER
        )
        with apply_default_settings(self.spark, STATE_SETTINGS if uses_rocksdb else {}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available new data, then stop."""
        await_termination(self.start(*streams, availableNow=True))

    def finish(self, *streams: DataFrame, last_load: str) -> None:
        """Process the remaining data, which must fit in one micro-batch, and finalize the feeds."""
        self.catch_up(*streams)
