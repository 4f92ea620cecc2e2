"""Stream-stream join of order items with orders."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    timestamp_millis,
)

from cartlake.functions.dates import seconds_between
from cartlake.operators.dedup import drop_local_duplicates
from cartlake.sources.schemas import LOAD_TIME_COLUMN
from cartlake.streaming.waiting import (
    EVENT_TIME_COLUMN,
    WatermarkedJob,
    to_event_millis,
)

_SCHEMA = (
    "order_id string, order_item_id string, "
    "item_loaded_at timestamp_ntz, order_loaded_at timestamp_ntz"
)
_MAX_ITEMS_PER_CHUNK = 1000
_BATCHES_AT_ONCE = 50
_REPLAY_BATCH_BYTES_PER_CORE = 8 * 1024 * 1024


def _chunk_items_by_order(items: DataFrame) -> DataFrame:
    """Group item events by order and load time into ``item_ids`` arrays of bounded size.

    Only a limited number of Arrow batches is grouped at once, so a load may yield several chunks.
    """
    keys = ["order_id", LOAD_TIME_COLUMN, EVENT_TIME_COLUMN]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def collect_item_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _BATCHES_AT_ONCE)):
            grouped = pa.Table.from_batches(buffered_batches).group_by(
                keys, use_threads=False
            )
            aggregated = grouped.aggregate([("order_item_id", "list")])
            yield from aggregated.rename_columns([*keys, "item_ids"]).to_batches()

    # Derive the schema from the stream to preserve the event time's watermark metadata.
    schema = items.select(*keys, array("order_item_id").alias("item_ids")).schema
    chunk_starts = (
        f"explode(sequence(1, size(item_ids), {_MAX_ITEMS_PER_CHUNK})) AS start"
    )
    return (
        items.repartition("order_id", LOAD_TIME_COLUMN)
        .mapInArrow(collect_item_ids, schema)
        .selectExpr("*", chunk_starts)
        .selectExpr(
            *keys, f"slice(item_ids, start, {_MAX_ITEMS_PER_CHUNK}) AS item_ids"
        )
    )


class OrderItemStreamJoin(WatermarkedJob):
    """Joins each item event to its order's events loaded up to ``within_hours`` before or after.

    Takes the order stream and the item stream, and uses Spark's watermarked left outer join. A
    match is emitted in the micro-batch that completes it. An unmatched item is emitted with a null
    ``order_loaded_at`` once both streams have advanced past its window, or on ``finish``.

    The join's cost depends on the number of rows in state, so order events are deduplicated and
    items are chunked by order and load time. Joined chunks are repartitioned before they are
    exploded, which spreads the output of a skewed order across many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within_hours: int = 720,
        lateness_seconds: int = 3600,
    ):
        super().__init__(spark, root, _SCHEMA, lateness_seconds, within_hours * 3600)

    def leg_bytes(self) -> int:
        """Return the replay batch size in bytes.

        Batches are small because each stays in state until the next ends, and large state is slow.
        """
        return _REPLAY_BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _arrivals(self, stream: DataFrame, *id_columns: str) -> DataFrame:
        rows = drop_local_duplicates(
            stream.select(*id_columns, LOAD_TIME_COLUMN).dropna()
        )
        events = rows.withColumn(
            EVENT_TIME_COLUMN, timestamp_millis(to_event_millis(LOAD_TIME_COLUMN))
        )
        # Reference the event time, or pushdown would drop the sentinel row before the watermark.
        is_arrival = isnotnull("order_id") | isnull(EVENT_TIME_COLUMN)
        return self._watermarked(events).filter(is_arrival).dropDuplicates()

    def _results(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        item = _chunk_items_by_order(self._arrivals(items, "order_id", "order_item_id"))
        order = self._arrivals(orders, "order_id")
        max_gap = expr(f"INTERVAL {self.wait_seconds} SECONDS")
        gap_seconds = F.abs(
            seconds_between(item[LOAD_TIME_COLUMN], order[LOAD_TIME_COLUMN])
        )
        # Null-safe, or Spark infers null filters that drop the sentinel row before the watermark.
        join_condition = (
            item.order_id.eqNullSafe(order.order_id)
            & order[EVENT_TIME_COLUMN].between(
                item[EVENT_TIME_COLUMN] - max_gap, item[EVENT_TIME_COLUMN] + max_gap
            )
            & (gap_seconds <= self.wait_seconds).eqNullSafe(True)
        )
        joined = item.join(order, join_condition, "left").select(
            item.order_id,
            item.item_ids.alias("order_item_id"),
            item[LOAD_TIME_COLUMN].alias("item_loaded_at"),
            order[LOAD_TIME_COLUMN].alias("order_loaded_at"),
        )
        repartitioned = joined.repartition(*joined.columns)
        return repartitioned.withColumn("order_item_id", explode_outer("order_item_id"))
