"""Exact order statistics computed without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, floor, isnotnull, log1p, signum

from cartlake.operators.windows import with_running_totals

_BUCKETS_PER_E_FOLD = 64


def compute_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ascending rank range of each distinct numeric value within its group.

    Returns the keys, ``value_col``, ``first_position`` and ``last_position`` (1-based) and
    ``group_size``. Nulls are excluded. Equal values are counted before sorting, and the distinct
    values are bucketed on a logarithmic scale, with each bucket about 1.6% wide.
    """
    counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_E_FOLD)
    return with_running_totals(
        counts, keys, [value_col], bucket, {"position": "count"}
    ).selectExpr(
        *keys,
        value_col,
        "position - count + 1 AS first_position",
        "position AS last_position",
        "position_in_all AS group_size",
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``group_size`` and ``median`` per group, averaging the middle two for even sizes."""
    middle_values = compute_rank_ranges(df, keys, value_col).filter(
        "2 * last_position >= group_size AND 2 * (first_position - 1) <= group_size"
    )
    return middle_values.groupBy(*keys, "group_size").agg(
        avg(value_col).alias("median")
    )
