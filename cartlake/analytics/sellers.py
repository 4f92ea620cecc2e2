"""Seller performance and workload reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, trunc

from cartlake.functions.dates import date_of
from cartlake.functions.values import null_to_zero
from cartlake.operators.dedup import drop_null_keys
from cartlake.operators.windows import with_running_totals


def build_seller_scorecard(items: DataFrame) -> DataFrame:
    """Compute each seller's volume, revenue, customer reach and on-time performance.

    An order counts once per seller. Distinct counts shuffle on both the seller and the counted
    value, which reduces skew from high-volume sellers.
    """
    return (
        drop_null_keys(items, ["seller_id"])
        .groupBy("seller_id")
        .agg(
            count("*").alias("units"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("product_id").alias("product_count"),
            count_distinct("customer_unique_id").alias("shopper_count"),
            F.sum(null_to_zero("price")).alias("goods_value"),
            F.sum(null_to_zero("freight_value")).alias("freight_value"),
            expr("count_if(shipped_late) / count(*)").alias("late_shipping_rate"),
            expr("count(DISTINCT order_id) FILTER (WHERE is_late)").alias(
                "late_orders"
            ),
            expr(
                "count(DISTINCT order_id) FILTER (WHERE status_id = 'canceled')"
            ).alias("canceled_orders"),
        )
    )


def compute_rolling_workload(silver_items: DataFrame) -> DataFrame:
    """Count units due per seller and shipping deadline, with rolling 7-day and cumulative totals.

    Each unit emits +1 at its deadline and -1 after 168 hours. This turns the sliding window sum
    into a running total, which is partitioned by week and computed in parallel.
    """
    deltas = drop_null_keys(
        silver_items, ["seller_id", "shipping_limit_date"]
    ).selectExpr(
        "seller_id",
        """stack(2,
            shipping_limit_date,                      1,
            shipping_limit_date + INTERVAL 168 HOURS, -1
        ) AS (shipping_limit_date, change)""",
    )
    net_deltas = deltas.groupBy("seller_id", "shipping_limit_date").agg(
        count_if(col("change") > 0).alias("units_due"), F.sum("change").alias("change")
    )
    workload = with_running_totals(
        net_deltas,
        ["seller_id"],
        ["shipping_limit_date"],
        slice_by=trunc(date_of("shipping_limit_date"), "week"),
        totals={"units_7d": "change", "units_to_date": "units_due"},
    )
    return workload.filter("units_due > 0").select(
        "seller_id", "shipping_limit_date", "units_due", "units_7d", "units_to_date"
    )
