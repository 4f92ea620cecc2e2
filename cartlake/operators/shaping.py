"""Helpers for projecting, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from cartlake.functions.values import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def diff_rows(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return rows only in ``new_df`` with ``sign`` 1, and rows only in ``old_df`` with -1."""
    signed = new_df.withColumn("sign", lit(1)).unionByName(
        old_df.withColumn("sign", lit(-1))
    )
    return (
        signed.groupBy(*new_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns in the given order. Unlike ``select``, this treats dots as part of a name."""
    return df.selectExpr(*map(quoted, columns))


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, with a single JVM call per SQL expression."""
    columns = {name: quoted(name) for name in df.columns}
    columns |= {name: f"{sql} AS {quoted(name)}" for name, sql in exprs.items()}
    return df.selectExpr(*columns.values())


def aggregate_to_rows(
    df: DataFrame, columns: str, row_exprs: Sequence[str]
) -> DataFrame:
    """Return one row of ``columns`` per list of SQL aggregates in ``row_exprs``, in one scan."""
    return df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"
    )


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving column names and order."""
    temp_names = [f"c{index}" for index in range(len(df.columns))]
    casts = [f"CAST({name} AS STRING)" for name in temp_names]
    return df.toDF(*temp_names).selectExpr(*casts).toDF(*df.columns)


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest ``date_col``, under the same name."""
    date_range = df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(explode("days").alias(date_col))
