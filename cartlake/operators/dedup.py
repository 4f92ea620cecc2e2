"""Deduplication to one row per key.

Each key is reduced to one row per input partition before the shuffle, so a heavily duplicated key
costs no more than any other. Nulls sort last, and null is treated as a regular key value.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartlake.functions.values import quoted


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this pushes down to the scan."""
    return rows.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def _other_columns(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in excluded]


def keep_greatest(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest values of ``by``.

    Ties are broken by the remaining columns, ascending and in schema order, so the result does not
    depend on the order or partitioning of the input.
    """
    tiebreakers = _other_columns(rows, *keys, *by)
    order_by = [
        *[f"{quoted(name)} DESC NULLS LAST" for name in by],
        *[f"{quoted(name)} ASC NULLS LAST" for name in tiebreakers],
    ]
    window = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(order_by)}"
    )
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS _place")
    return ranked.filter("_place = 1").drop("_place")


def keep_least(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest values of ``by``.

    Ties are broken as in ``keep_greatest``. Every column sorts ascending, so this can use an
    aggregate. The optimizer then knows that the keys are unique, and eliminates a left join to the
    result when none of its columns is used.
    """
    order_by = [*by, *_other_columns(rows, *keys, *by)]
    sort_key_sql = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, order_by)
    )
    min_per_key = rows.groupBy(*keys).agg(
        expr(f"min(struct({sort_key_sql})) AS _least")
    )
    return min_per_key.selectExpr(
        *[
            quoted(name) if name in keys else f"_least.{quoted(name)}"
            for name in rows.columns
        ]
    )


def drop_local_duplicates(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle.

    Duplicates across batches may remain. Streaming ``dropDuplicates`` sends every copy of a row to
    the same task. Running this first limits a heavily duplicated row to roughly one copy per
    10,000 input rows.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
