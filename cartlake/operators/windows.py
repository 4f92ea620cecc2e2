"""Window computations over groups that are too large for one task.

A plain window sends each group to a single task. Here a group is split into ordered *buckets*. A
first, small window runs over one aggregate row per bucket and gives each bucket a *seed* row that
summarizes all preceding buckets. The main window then runs within each bucket, seed row first.

Buckets are either natural, such as the week of a timestamp, or come from ``bucket_large_groups``.
They must be non-decreasing in the sort order; a group whose bucket is always null is not split.
Null keys form their own groups.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.dates import seconds_between
from cartlake.functions.values import ColumnOrName, column
from cartlake.operators.dedup import drop_null_keys
from cartlake.operators.joins import semi_join, anti_join
from cartlake.operators.shaping import select_columns, union_all
from cartlake.sources.storage import materialize, materialize_with_count

BUCKET_COLUMN = "_slice"
MAX_UNSPLIT_GROUP_ROWS = 10_000
_SEED_COLUMN = "_seed"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _assign_range_buckets(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Assign evenly sized buckets, materialized because Spark samples the range boundaries."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BUCKET_COLUMN, spark_partition_id())
    )


def bucket_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_unsplit_rows: int = MAX_UNSPLIT_GROUP_ROWS,
) -> DataFrame:
    """Materialize ``df`` with a ``BUCKET_COLUMN`` that splits groups over ``max_unsplit_rows``.

    Boundaries are derived from the data, so buckets are balanced however a group is distributed
    over ``order_by``, which must be unique within the group. If no group is large, the operators
    below cost the same as one plain window.
    """
    materialized = materialize(df)
    hashed = materialized.withColumn("_group", xxhash64(*keys))
    group_sizes = hashed.groupBy("_group").count()
    large_groups, large_group_count = materialize_with_count(
        group_sizes.filter(col("count") > max_unsplit_rows)
    )
    if large_group_count == 0:
        return materialized.withColumn(BUCKET_COLUMN, lit(None).cast("int"))
    bucketed = _assign_range_buckets(
        semi_join(hashed, large_groups, "_group"), [*keys, *order_by]
    )
    return union_all([anti_join(hashed, large_groups, "_group"), bucketed]).drop(
        "_group"
    )


def _group_by_bucket(bucketed: DataFrame, keys: Sequence[str]) -> GroupedData:
    return bucketed.filter(isnotnull(BUCKET_COLUMN)).groupBy(*keys, BUCKET_COLUMN)


def _bucket_window(keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> WindowSpec:
    return Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(
        asc_nulls_last(_SEED_COLUMN), *order_by
    )


def _apply_seeded_window(
    bucketed: DataFrame, seeds: DataFrame, window_exprs: Mapping[str, Column]
) -> DataFrame:
    seeded = union_all([bucketed, seeds.withColumn(_SEED_COLUMN, lit(True))])
    return (
        seeded.withColumns(dict(window_exprs))
        .filter(isnull(_SEED_COLUMN))
        .drop(_SEED_COLUMN)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_by: ColumnOrName,
    totals: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add running sums per group of ``keys``, or over the whole table if ``keys`` is empty.

    For each ``name: value`` in ``totals``, column ``name`` holds the sum up to and including the
    current row, and column ``<name>_in_all`` holds the group total. ``df`` is scanned twice.
    """
    values = {name: column(value) for name, value in totals.items()}
    bucketed = df.withColumns({BUCKET_COLUMN: column(slice_by), **values})
    bucket_totals = _group_by_bucket(bucketed, keys).agg(
        *[F.sum(name).alias(name) for name in totals]
    )
    group_window = Window.partitionBy(*keys).orderBy(BUCKET_COLUMN)
    bucket_window = _bucket_window(keys, order_by)
    seed_exprs, window_exprs = {}, {}
    for name in totals:
        total = F.sum(name)
        group_total_name = f"{name}_in_all"
        seed_exprs[name] = total.over(group_window.rowsBetween(*_PRECEDING_FRAME))
        seed_exprs[group_total_name] = total.over(
            group_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        window_exprs[name] = total.over(bucket_window.rowsBetween(*_CUMULATIVE_FRAME))
        full_bucket = bucket_window.rowsBetween(*_UNBOUNDED_FRAME)
        window_exprs[group_total_name] = coalesce(
            first(group_total_name).over(full_bucket), total.over(full_bucket)
        )
    return _apply_seeded_window(
        bucketed, bucket_totals.withColumns(seed_exprs), window_exprs
    ).drop(BUCKET_COLUMN)


def with_running_totals_by_range(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Apply ``with_running_totals`` to a whole table whose sort order has no natural buckets."""
    return with_running_totals(
        _assign_range_buckets(df, order_by), [], order_by, BUCKET_COLUMN, totals
    )


def _with_nearest_non_null(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    direction: Callable[[str], Column],
    boundary_agg: Callable[[str, Column], Column],
) -> DataFrame:
    """Replace column ``name`` with its last preceding non-null value, sorting in ``direction``."""
    sort_key = when(isnotnull(name), struct(*order_by))
    boundary_values = _group_by_bucket(bucketed, keys).agg(
        boundary_agg(name, sort_key).alias(name)
    )
    group_window = Window.partitionBy(*keys).orderBy(direction(BUCKET_COLUMN))
    bucket_window = _bucket_window(keys, list(map(direction, order_by)))
    last_non_null = last(name, ignorenulls=True)
    seeds = boundary_values.withColumn(
        name, last_non_null.over(group_window.rowsBetween(*_PRECEDING_FRAME))
    )
    return _apply_seeded_window(
        bucketed,
        seeds,
        {name: last_non_null.over(bucket_window.rowsBetween(*_PRECEDING_FRAME))},
    )


def with_previous(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: ColumnOrName,
) -> DataFrame:
    """Add the previous non-null ``value`` as column ``name`` to ``bucket_large_groups`` output."""
    with_value = bucketed.withColumn(name, column(value))
    return _with_nearest_non_null(with_value, keys, order_by, name, asc, max_by)


def with_next(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: ColumnOrName,
) -> DataFrame:
    """Add the next non-null ``value`` as column ``name`` to ``bucket_large_groups`` output."""
    with_value = bucketed.withColumn(name, column(value))
    return _with_nearest_non_null(with_value, keys, order_by, name, desc, min_by)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    No bucketing is needed: for ``n`` up to 1,000, Spark keeps only that many rows per group and
    input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` at or before ``time``.

    Rows and versions are sorted together and each version is forward-filled, which avoids pairing
    a row with every version of its key. A null key or time matches no version.
    """
    value_columns = [name for name in versions.columns if name not in (key, valid_from)]
    version_events = drop_null_keys(versions, [key, valid_from]).select(
        key, col(valid_from).alias(time), struct(*value_columns).alias("_version")
    )
    # Versions have a null row number, so they sort before rows with the same timestamp.
    events = union_all(
        [df.withColumn("_row_no", monotonically_increasing_id()), version_events]
    )
    order_by = [time, "_row_no"]
    filled = with_previous(
        bucket_large_groups(events, [key], order_by),
        [key],
        order_by,
        "_version",
        "_version",
    )
    joined = filled.filter("_row_no IS NOT NULL").select("*", "_version.*")
    return select_columns(joined, [*df.columns, *value_columns])


def find_successors_within(
    df: DataFrame, keys: Sequence[str], time: str, row_id: str, within_seconds: int
) -> DataFrame:
    """Return rows that follow the previous row of their group by at most ``within_seconds``.

    Groups are ordered by ``time``, then ``row_id``. Adds ``previous_<row_id>`` and
    ``seconds_apart``.
    """
    order_by = [time, row_id]
    paired = with_previous(
        bucket_large_groups(df, keys, order_by),
        keys,
        order_by,
        "_before",
        struct(*order_by),
    )
    return paired.select(
        *df.columns,
        col("_before")[row_id].alias(f"previous_{row_id}"),
        seconds_between(col("_before")[time], time).alias("seconds_apart"),
    ).filter(col("seconds_apart") <= within_seconds)
