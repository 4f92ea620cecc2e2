"""Deterministic sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from cartlake.functions.values import ColumnOrName
from cartlake.operators.windows import with_running_totals, with_running_totals_by_range

_BUCKET_BITS = 12
_MERGEABLE_ROWS = 1_000_000


def take_ordered(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows according to ``order_by``, or all rows if ``limit`` is None.

    A few tasks per core each compute a local top-N, and a single task merges the results. If that
    could be too many rows for one task, all rows are numbered with a distributed sort instead.
    """
    if limit is None:
        return df
    num_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    if num_partitions * limit <= _MERGEABLE_ROWS:
        return df.coalesce(num_partitions).orderBy(*order_by).limit(limit)
    ranked = with_running_totals_by_range(df, order_by, {"_place": lit(1)})
    return ranked.filter(col("_place") <= limit).drop("_place", "_place_in_all")


def stratified_sample(
    df: DataFrame, stratum_col: str, row_id: str, fraction: float, seed: int
) -> DataFrame:
    """Randomly sample exactly ``ceil(fraction * n)`` rows from each stratum of n rows.

    Rows are selected by a seeded hash of the unique ``row_id``, so the sample is independent of
    input order and stable across task retries. Null is treated as its own stratum.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    row_hash = xxhash64(lit(seed), row_id)
    ranked = with_running_totals(
        df,
        [stratum_col],
        [row_hash, row_id],
        slice_by=shiftright(row_hash, 64 - _BUCKET_BITS),
        totals={"_drawn": lit(1)},
    )
    sample_size = ceil(col("_drawn_in_all") * lit(Decimal(str(fraction))))
    return ranked.filter(col("_drawn") <= sample_size).select(*df.columns)
