"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from cartlake.functions.dates import month_of
from cartlake.operators.dedup import drop_null_keys

# 2 ** 14 registers give a standard error of 0.8% in 16 KB.
_HLL_LG_CONFIG_K = 14
_MERGE_PARTITIONS = 512
_GROUP_COLUMNS = ("purchase_month", "customer_state")


def build_shopper_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of shoppers per month and state."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    shopper_sketch = hll_sketch_agg(xxhash64("customer_unique_id"), _HLL_LG_CONFIG_K)
    return (
        drop_null_keys(
            orders, ["purchase_date_id", "customer_state", "customer_unique_id"]
        )
        .withColumn("purchase_month", month_of("purchase_date_id"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(count("*").alias("order_count"), shopper_sketch.alias("shoppers"))
    )


def estimate_distinct_shoppers(shopper_sketches: DataFrame) -> DataFrame:
    """Estimate distinct shoppers per month and state; a null in either column marks a subtotal.

    Sketches merge without double counting, so the orders do not need to be rescanned.
    """
    return shopper_sketches.cube(*_GROUP_COLUMNS).agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("shoppers")).alias("shopper_estimate"),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per state, excluding orders without items.

    Each result is an actual order value with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = percentile_approx("total_value", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.filter("item_count > 0")
        .groupBy("customer_state")
        .agg(count("*").alias("order_count"), quantiles.alias("at"))
        .selectExpr(
            "customer_state",
            "order_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a string column's non-null rows.

    The count error is less than ``max_error`` times the non-null row count, and no value with a
    share below ``min_share - max_error`` is reported. The input is scanned once and only sketches
    are shuffled, regardless of cardinality. They are merged in two stages so that no single task
    receives a sketch from every input partition.
    """
    share_threshold = min_share - max_error / 2
    # A frequent-items sketch tracking n items has a count error below 3.5 / n of its input size.
    max_items_tracked = int(7 / max_error)
    column_sketches = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("column_name", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .withColumn(
            "top", expr(f"approx_top_k_estimate(sketch, {int(2 / share_threshold)})")
        )
    )
    return column_sketches.selectExpr(
        "column_name", "inline(top) AS (key_value, estimated_rows)", "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * share_threshold)
