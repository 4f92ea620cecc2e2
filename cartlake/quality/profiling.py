"""Bronze table profiling: column statistics, cast failures, and load freshness and volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    percentile,
    struct,
    weekday,
    when,
)

from cartlake.functions.casts import Cast
from cartlake.functions.dates import date_of, hours_between
from cartlake.functions.values import literal, quoted
from cartlake.operators.shaping import build_date_spine, aggregate_to_rows
from cartlake.plans.silver import ORDERS
from cartlake.sources.schemas import LOAD_TIME_COLUMN
from cartlake.sources.storage import materialize

# Order lifecycle events, in their expected sequence, mapped to their timestamp columns.
MILESTONES = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def _count_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count identical cells, adding a zero count per column so empty tables are still reported."""
    zero_counts = cells.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    return (
        cells.groupBy(*cells.columns)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )


def _count_cells_where(condition: str) -> Column:
    return expr(f"sum(IF({condition}, count, 0))")


def _most_frequent_value() -> Column:
    return expr("min(IF(value IS NULL, NULL, struct(-count, value))).value")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count, exact distinct count, maximum length and mode of string columns.

    All columns share one scan and one shuffle, in which each value is sent once per partition.
    """
    cells = df.unpivot([], list(columns), "column_name", "value")
    return (
        _count_cells(cells, columns)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_cells_where("value IS NULL").alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).cast("long").alias("max_length"),
            _most_frequent_value().alias("top_value"),
            expr("max(IF(value IS NULL, 0, count))").alias("top_count"),
        )
    )


def count_cast_failures(df: DataFrame, casts: Mapping[str, Cast]) -> DataFrame:
    """Count null, valid and invalid values per cast column, with the most frequent invalid value.

    Only values that fail the cast are shuffled; all others are just counted.
    """
    cast_results = [
        struct(
            lit(name).alias("column_name"),
            isnull(name).alias("is_null"),
            when(cast.fails_on(name), col(name)).alias("value"),
        )
        for name, cast in casts.items()
    ]
    return (
        _count_cells(df.select(inline(array(*cast_results))), list(casts))
        .groupBy("column_name")
        .agg(
            _count_cells_where("is_null").alias("null_count"),
            _count_cells_where("NOT is_null AND value IS NULL").alias("readable_count"),
            _count_cells_where("value IS NOT NULL").alias("unreadable_count"),
            _most_frequent_value().alias("top_unreadable"),
        )
    )


def check_column_presence(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Report whether each required column exists, along with its non-null count."""
    row_exprs = [
        (
            f"{literal(name)}, true, count({quoted(name)})"
            if name in df.columns
            else f"{literal(name)}, false, count(NULL)"
        )
        for name in required_columns
    ]
    return aggregate_to_rows(df, "column_name, is_present, filled_count", row_exprs)


def measure_load_freshness(
    bronze_orders: DataFrame, late_after_hours: float = 24
) -> DataFrame:
    """Summarize the lag from each order row's latest milestone to its ingestion, per load date."""
    lag = hours_between(greatest(*MILESTONES.values()), LOAD_TIME_COLUMN)
    return (
        ORDERS.clean(bronze_orders)
        .select(date_of(LOAD_TIME_COLUMN).alias("load_date"), lag.alias("lag_hours"))
        .groupBy("load_date")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("lag_hours")).alias("undated_count"),
            count_if(col("lag_hours") > late_after_hours).alias("late_count"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )


def check_load_volumes(
    bronze: DataFrame, weeks: int = 4, factor: float = 2
) -> DataFrame:
    """Compare each day's row count with the median for that weekday over the previous ``weeks``.

    A day is ``low`` or ``high`` if it deviates by more than a factor of ``factor`` and by more than
    three times the square root of the median, which allows for Poisson noise. Days with no loads
    are included. The first weeks have no baseline and are reported as ``unknown``.
    """
    daily_counts = materialize(
        bronze.groupBy(date_of(LOAD_TIME_COLUMN).alias("load_date")).agg(
            count("*").alias("row_count")
        )
    )
    days = (
        build_date_spine(daily_counts, "load_date")
        .join(daily_counts, "load_date", "left")
        .fillna(0)
    )
    lookback = (
        Window.partitionBy(weekday("load_date"))
        .orderBy("load_date")
        .rowsBetween(-weeks, -1)
    )
    median = when(
        count("*").over(lookback) == weeks, percentile("row_count", 0.5).over(lookback)
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(baseline.isNull(), "unknown")
        .when(
            (row_count - baseline) * (row_count - baseline)
            <= 9 * greatest(baseline, lit(1)),
            "ok",
        )
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return days.withColumn("usual_rows", median).withColumn("verdict", status)
