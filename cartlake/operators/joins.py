"""Skew-tolerant joins that spread hot keys across many tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, zeroifnull
from pyspark.sql.types import NumericType

from cartlake.functions.values import quoted
from cartlake.operators.shaping import select_columns
from cartlake.sources.storage import materialize

MAX_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024 * 1024


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, possibly skewed on one key (or null), to a ``table`` with few rows per key.

    No join hint is applied: Spark broadcasts ``table`` if it is small enough. Otherwise adaptive
    query execution (AQE) splits the skewed partitions of ``rows``. AQE does this only if neither
    of the join's shuffles is shared with another operator, which rules out a plain join next to an
    aggregation on the same key. Adding the key's hash to the join key prevents that sharing.
    """
    keys = _as_list(on)
    key_hash = expr(f"xxhash64({', '.join(map(quoted, keys))})")
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate row size as eight bytes per field plus the string size of non-numeric fields."""
    length_exprs = [
        f"zeroifnull(octet_length(CAST({quoted(field.name)} AS STRING)))"
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return expr(" + ".join([f"{8 * len(table.columns)}L", *length_exprs]))


def broadcast_if_small(
    table: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Materialize a table and add a broadcast hint if it is within both size limits.

    Use this when one side of a join may exceed Spark's auto-broadcast threshold and the other is
    far too large to shuffle.
    """
    observation = Observation()
    metrics = count("*").alias("rows"), zeroifnull(
        F.sum(_estimate_row_bytes(table))
    ).alias("bytes")
    materialized = materialize(table.observe(observation, *metrics))
    is_small = (
        observation.get["rows"] <= max_rows and observation.get["bytes"] <= max_bytes
    )
    return broadcast(materialized) if is_small else materialized


def _filter_by_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    return select_columns(
        lookup(rows, select_columns(other, _as_list(on)).distinct(), on, how),
        rows.columns,
    )


def semi_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in ``other``, without fan-out. Null keys never match."""
    return _filter_by_join(rows, other, on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return rows with no match in ``other``, the complement of ``semi_join``."""
    return _filter_by_join(rows, other, on, "left_anti")


def semi_join_any(rows: DataFrame, tables_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows that ``semi_join`` would match on at least one key, in a single pass.

    ``tables_by_key`` maps each join key column to the table to match it against.
    """
    flagged = rows
    flag_cols = {key: f"_found_{index}" for index, key in enumerate(tables_by_key)}
    for key, other in tables_by_key.items():
        distinct_keys = other.selectExpr(
            quoted(key), f"true AS {flag_cols[key]}"
        ).distinct()
        flagged = lookup(flagged, distinct_keys, key)
    return select_columns(flagged.filter(" OR ".join(flag_cols.values())), rows.columns)
