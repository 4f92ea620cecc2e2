"""Gap-based event sessionization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor

from cartlake.functions.dates import epoch_seconds, seconds_between


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
    ]


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    previous_sessions: DataFrame | None = None,
) -> DataFrame:
    """Return the ``session_start``, ``session_end`` and ``event_count`` of each session per key.

    An inactivity gap longer than ``gap_seconds`` ends a session. For incremental runs,
    ``previous_sessions`` is an earlier result that is extended with the new events, without
    reprocessing its source events.

    Rows that start in the same time bucket of ``gap_seconds`` always share a session, so they are
    pre-aggregated. The window then sees at most one row per key and bucket, even for hot keys.
    """
    intervals = events.selectExpr(
        key,
        f"{time_col} AS session_start",
        f"{time_col} AS session_end",
        "1 AS event_count",
    )
    if previous_sessions is not None:
        intervals = intervals.unionByName(previous_sessions)
    time_bucket = floor(epoch_seconds("session_start") / gap_seconds)
    window = Window.partitionBy(key).orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, time_bucket)
        .agg(*_session_merge_aggregates())
        .withColumn(
            "after_pause", seconds_between(previous_end, "session_start") > gap_seconds
        )
        .withColumn("session_no", count_if("after_pause").over(window))
        .groupBy(key, "session_no")
        .agg(*_session_merge_aggregates())
        .drop("session_no")
    )
