"""Sales reports by month, day, hour and location.

Each report first aggregates orders to its own grain, so the data size in later steps depends on
the number of dates or locations rather than the number of orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    grouping_id,
    hour,
    lit,
    sequence,
    try_divide,
    when,
    year,
)

from cartlake.functions.dates import iso_weekday, month_of
from cartlake.operators.joins import lookup
from cartlake.operators.shaping import build_date_spine
from cartlake.operators.windows import top_n_per_group
from cartlake.plans.gold import with_holiday_count
from cartlake.sources.storage import materialize


def _sales_aggregates() -> list[Column]:
    return [count("*").alias("order_count"), F.sum("total_value").alias("revenue")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def compute_monthly_kpis(orders: DataFrame) -> DataFrame:
    """Compute monthly sales KPIs, with month-over-month and year-over-year revenue ratios."""
    monthly_sales = (
        orders.filter("purchase_date_id IS NOT NULL")
        .groupBy(month_of("purchase_date_id").alias("purchase_month"))
        .agg(
            count("*").alias("order_count"),
            count_if(col("status_id") == "canceled").alias("canceled_count"),
            count_distinct("customer_unique_id").alias("shopper_count"),
            F.sum("total_value").alias("revenue"),
            F.sum("freight_value").alias("freight_value"),
        )
    )
    # Replicate each month into the window partitions 1 and 12 months later as their baseline.
    replicated = monthly_sales.withColumn("lag", explode(lit([0, 1, 12])))
    comparison_window = Window.partitionBy(add_months("purchase_month", "lag"))

    def revenue_ratio(lag_months: int) -> Column:
        prior_revenue = F.max(when(col("lag") == lag_months, col("revenue"))).over(
            comparison_window
        )
        return try_divide("revenue", prior_revenue)

    ratios = {
        "average_order_value": expr("revenue / order_count"),
        "ratio_to_previous_month": revenue_ratio(1),
        "ratio_to_previous_year": revenue_ratio(12),
    }
    return replicated.withColumns(ratios).filter("lag = 0").drop("lag")


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` and ``revenue`` for every ``date_id`` from first to last purchase."""
    daily_sales = materialize(
        orders.groupBy(col("purchase_date_id").alias("date_id")).agg(
            *_sales_aggregates()
        )
    )
    return (
        build_date_spine(daily_sales, "date_id")
        .join(daily_sales, "date_id", "left")
        .fillna(0)
    )


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Extend ``aggregate_daily_sales`` with rolling 7-day, 28-day and year-to-date revenue."""
    # Partition by year, replicating each year's last 27 days into the next for the rolling sums.
    partition_years = sequence(year("date_id"), year(date_add("date_id", 27)))
    is_in_partition_year = year("date_id") == col("year")
    year_window = Window.partitionBy("year").orderBy("date_id")
    totals = {
        "revenue_7d": F.sum("revenue").over(year_window.rowsBetween(-6, 0)),
        "revenue_28d": F.sum("revenue").over(year_window.rowsBetween(-27, 0)),
        "revenue_ytd": F.sum(when(is_in_partition_year, col("revenue"))).over(
            year_window
        ),
    }
    daily_sales = aggregate_daily_sales(orders).withColumn(
        "year", explode(partition_years)
    )
    return daily_sales.withColumns(totals).filter(is_in_partition_year).drop("year")


def cube(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, late orders, items and revenue over month, state and status.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (month = 4, state = 2, status = 1)
    that distinguishes subtotals from nulls in the data. Subtotals are computed from rows
    pre-aggregated at the finest grain rather than from individual orders.
    """
    dimensions = ("purchase_month", "customer_state", "status_id")
    measures = ("order_count", "late_count", "item_count", "revenue")
    late_count = count_if("is_late").alias("late_count")
    base_aggregates = (
        orders.withColumn("purchase_month", month_of("purchase_date_id"))
        .groupBy(*dimensions)
        .agg(*_sales_aggregates(), *_sum_columns("item_count"), late_count)
    )
    grouping_level = grouping_id().cast("int").alias("grouping_level")
    totals = base_aggregates.cube(*dimensions).agg(
        grouping_level, *_sum_columns(*measures)
    )
    return totals.select("grouping_level", *dimensions, *measures)


def compute_holiday_effect(
    daily_sales: DataFrame, holidays: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compare each holiday's sales with the mean of nearby non-holidays on the same weekday.

    ``daily_sales`` is the output of ``aggregate_daily_sales``. Baseline days fall within its date
    range, up to ``weeks`` weeks before or after the holiday.
    """
    sales_with_holidays = with_holiday_count(daily_sales, "date_id", holidays)
    day_offsets = explode(sequence(lit(-7 * weeks), lit(7 * weeks), lit(7)))
    comparison = (
        sales_with_holidays.withColumn("offset", day_offsets)
        .filter("(offset = 0) = (holiday_count > 0)")
        .groupBy(date_add("date_id", "offset").alias("holiday_date"))
        .agg(
            expr("max(order_count) FILTER (WHERE offset = 0)").alias("order_count"),
            expr("max(revenue) FILTER (WHERE offset = 0)").alias("revenue"),
            expr("count_if(offset != 0)").alias("baseline_days"),
            expr("avg(order_count) FILTER (WHERE offset != 0)").alias(
                "baseline_orders"
            ),
            expr("avg(revenue) FILTER (WHERE offset != 0)").alias("baseline_revenue"),
        )
    )
    return comparison.filter("order_count IS NOT NULL").withColumn(
        "revenue_ratio", try_divide("revenue", "baseline_revenue")
    )


def aggregate_weekday_hour_demand(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue for all 168 hours of the week, split by holiday flag."""
    group_keys = ("on_holiday", "iso_weekday", "hour_of_day")
    hour_spine = orders.sparkSession.range(2 * 7 * 24, numPartitions=1).selectExpr(
        "id >= 168 AS on_holiday",
        "id DIV 24 % 7 + 1 AS iso_weekday",
        "id % 24 AS hour_of_day",
        "0 AS order_count",
        "0D AS revenue",
    )
    purchases = orders.filter("purchased_at IS NOT NULL").select(
        "purchased_on_holiday",
        iso_weekday("purchase_date_id"),
        hour("purchased_at"),
        lit(1),
        "total_value",
    )
    hourly_sales = (
        hour_spine.union(purchases)
        .groupBy(*group_keys)
        .agg(*_sum_columns("order_count", "revenue"))
    )
    total_orders = F.sum("order_count").over(Window.partitionBy("on_holiday"))
    return hourly_sales.withColumn(
        "order_share", try_divide("order_count", total_orders)
    )


def rank_top_cities(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each state's ``top_n`` cities by revenue, with their share of state revenue."""
    city_sales = materialize(
        orders.dropna(subset=["customer_state", "customer_city"])
        .groupBy("customer_state", "customer_city")
        .agg(*_sales_aggregates())
        .withColumn("revenue", F.round("revenue", 2))
    )
    state_totals = city_sales.groupBy("customer_state").agg(
        F.round(F.sum("revenue"), 2).alias("in_state")
    )
    sort_order = [desc("revenue"), "customer_city"]
    top_cities = top_n_per_group(
        city_sales, ["customer_state"], sort_order, top_n, "city_rank"
    )
    return lookup(top_cities, state_totals, "customer_state").select(
        "customer_state",
        "city_rank",
        "customer_city",
        "order_count",
        "revenue",
        try_divide("revenue", "in_state").alias("state_share"),
    )
