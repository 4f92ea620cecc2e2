"""Alerts for orders that are still open at the end of their estimated delivery date."""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartlake.functions.dates import epoch_micros, from_epoch_micros
from cartlake.plans.silver import ORDERS
from cartlake.sources import storage
from cartlake.sources.schemas import LOAD_TIME_COLUMN
from cartlake.streaming.waiting import (
    EVENT_MILLIS_RANGE,
    EVENT_TIME_COLUMN,
    WatermarkedJob,
    to_event_millis,
)

# Statuses in which an order is no longer awaiting delivery.
TERMINAL_STATUSES = ("delivered", "canceled", "unavailable")

# State stores times as epoch microseconds. This value marks an event that has not occurred.
_MAX_TIME_SENTINEL = 2**63 - 1
_TIME_COLUMNS = ("promised_at", "deadline", "closed_at")
_SHARDS_PER_PARTITION = 128


def _make_order_aggregator(max_column: str) -> Callable[[pa.Table], pa.Table]:
    """Build a per-order aggregator: first estimate, first close time and max of ``max_column``."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def aggregate_orders(events: pa.Table) -> pa.Table:
        estimate_columns = ("promised_at", "deadline")
        aggregations = [(name, "first") for name in estimate_columns] + [
            ("closed_at", "min"),
            (max_column, "max"),
        ]
        sorted_events = events.sort_by(
            [(name, "ascending") for name in estimate_columns]
        )
        orders = sorted_events.group_by("order_id", use_threads=False).aggregate(
            aggregations
        )
        return orders.rename_columns(events.schema.names)

    return aggregate_orders


def _preaggregate_order_events(bronze: DataFrame) -> DataFrame:
    """Find each order's first estimate and first close time per Arrow batch, without a shuffle.

    Rows with a null id are kept as an order with no estimate, since they advance the watermark too.
    """
    aggregate_orders = _make_order_aggregator(EVENT_TIME_COLUMN)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from aggregate_orders(pa.table(batch)).to_batches()

    loaded_at = epoch_micros(LOAD_TIME_COLUMN)
    deadline = epoch_micros(expr("order_estimated_delivery_date + INTERVAL 24 HOURS"))
    has_estimate = isnotnull("order_id") & deadline.isNotNull()
    is_delivered = isnotnull("order_delivered_customer_date")
    is_closed = is_delivered | col("order_status").isin(*TERMINAL_STATUSES)
    events = ORDERS.clean(bronze).select(
        "order_id",
        when(has_estimate, loaded_at)
        .otherwise(_MAX_TIME_SENTINEL)
        .alias("promised_at"),
        when(has_estimate, deadline).otherwise(_MAX_TIME_SENTINEL).alias("deadline"),
        when(is_closed, loaded_at).otherwise(_MAX_TIME_SENTINEL).alias("closed_at"),
        timestamp_millis(to_event_millis(LOAD_TIME_COLUMN)).alias(EVENT_TIME_COLUMN),
    )
    return events.mapInArrow(aggregate_batches, events.schema)


def _make_state_update_fn(
    last_load: str | None,
) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the function that handles a shard's new events or timeout and emits overdue orders."""
    ended_at = _MAX_TIME_SENTINEL
    if last_load is not None:
        since_epoch = datetime.fromisoformat(last_load) - datetime(1970, 1, 1)
        ended_at = since_epoch // timedelta(microseconds=1)
    min_millis, max_millis = EVENT_MILLIS_RANGE
    aggregate_orders = _make_order_aggregator("alerted")

    def to_arrow_table(events: pd.DataFrame) -> pa.Table:
        ids = pa.array(events["order_id"], pa.string())
        times = {name: events[name].to_numpy("int64") for name in _TIME_COLUMNS}
        return pa.table(
            {"order_id": ids, **times, "alerted": np.zeros(len(events), bool)}
        )

    def update_state(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        state_tables = (
            [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        )
        orders = aggregate_orders(
            pa.concat_tables([*state_tables, *map(to_arrow_table, batches)])
        )
        promised_at, deadline, closed_at = (
            orders[name].to_numpy() for name in _TIME_COLUMNS
        )
        alerted = orders["alerted"].to_numpy()
        is_candidate = ~alerted & (deadline < np.minimum(closed_at, ended_at))
        # An estimate is not final until its load is complete, since an earlier one may follow.
        due_millis = np.clip(
            np.maximum(deadline, promised_at) // 1000, min_millis, max_millis
        )
        is_overdue = is_candidate & (due_millis < state.getCurrentWatermarkMs())
        orders = orders.drop_columns("alerted").append_column(
            "alerted", pa.array(alerted | is_overdue)
        )
        state_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(state_buffer, orders.schema) as writer:
            writer.write_table(orders)
        state.update((state_buffer.getvalue().to_pybytes(),))
        if (is_pending := is_candidate & ~is_overdue).any():
            state.setTimeoutTimestamp(int(due_millis[is_pending].min()))
        if is_overdue.any():
            overdue_ids = orders["order_id"].filter(is_overdue).to_pylist()
            yield pd.DataFrame(
                {"order_id": overdue_ids, "deadline": deadline[is_overdue]}
            )

    return update_state


class OverdueAlerts(WatermarkedJob):
    """Emits one alert per overdue order from a stream of bronze orders.

    Load time is used as event time. An order's deadline is 24 hours after the first delivery
    estimate loaded for it. The order is overdue once the watermark passes the deadline, unless a
    row that closes it was loaded by the deadline. Alerts are never retracted.

    State holds three timestamps and a flag per order and never expires, since a row can be resent
    at any time. To reduce Python call overhead, orders are hashed into shards. Each shard has one
    state entry and one event-time timeout, which fires when its next order is due.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_seconds: int = 3600):
        schema = "order_id string, deadline timestamp_ntz"
        super().__init__(spark, root, schema, lateness_seconds, wait_seconds=0)

    def _shards(self) -> int:
        """Return the shard count, fixed from the shuffle partition count on the job's first run."""
        path = f"{self.root}/sharding"
        if storage.read_record(self.spark, path) is None:
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            storage.write_record(
                self.spark, path, {"shards": num_partitions * _SHARDS_PER_PARTITION}
            )
        return storage.read_record(self.spark, path)["shards"]

    def _results(self, bronze: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("order_id"), self._shards())
        # Fill the sentinel row's null times, or pandas would cast a shard's times to lossy floats.
        times = {
            name: coalesce(name, lit(_MAX_TIME_SENTINEL)) for name in _TIME_COLUMNS
        }
        orders = self._watermarked(_preaggregate_order_events(bronze)).withColumns(
            {**times, "shard": shard}
        )
        alerts = orders.groupBy("shard").applyInPandasWithState(
            _make_state_update_fn(self._last_load()),
            "order_id string, deadline long",
            "orders binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return alerts.withColumn("deadline", from_epoch_micros("deadline"))
