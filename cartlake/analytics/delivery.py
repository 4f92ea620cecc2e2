"""Delivery time, on-time performance and backlog reports."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    isnull,
    lead,
    least,
    sequence,
    when,
    year,
)

from cartlake.functions.dates import (
    date_of,
    hours_between,
    is_weekend,
    month_of,
    weekday_ordinal,
)
from cartlake.functions.values import null_to_zero
from cartlake.operators.shaping import build_date_spine
from cartlake.operators.windows import with_running_totals
from cartlake.plans.gold import with_holiday_count
from cartlake.sources.storage import materialize

# Statuses of orders that will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_metrics_by_state(orders: DataFrame) -> DataFrame:
    """Compute the late delivery rate and the mean, median and p90 days to delivery per state.

    Percentiles are exact, derived from a per-state histogram of days to delivery.
    """
    histogram = (
        orders.filter("is_delivered")
        .groupBy("customer_state", col("days_to_delivery").alias("days"))
        .agg(
            count("*").alias("delivered"),
            count_if("is_late").alias("late"),
            count("days_to_delivery").alias("timed"),
        )
    )
    state_window = Window.partitionBy("customer_state")
    cumulative_counts = histogram.withColumns(
        {
            "timed_so_far": F.sum("timed").over(state_window.orderBy("days")),
            "timed_in_all": F.sum("timed").over(state_window),
        }
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(days) FILTER (WHERE timed_so_far * 100 >= timed_in_all * {percent})"
        )

    return cumulative_counts.groupBy("customer_state").agg(
        F.sum("delivered").alias("delivered_count"),
        F.sum("late").alias("late_count"),
        expr("sum(late) / sum(delivered)").alias("late_rate"),
        F.sum("timed").alias("timed_count"),
        expr("try_divide(sum(days * timed), sum(timed))").alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def build_order_funnel(orders: DataFrame) -> DataFrame:
    """Compute order counts per milestone and mean hours per stage for each purchase month.

    Negative durations are data errors and are excluded from the mean.
    """
    milestones = ("purchased", "approved", "shipped", "delivered")
    milestone_counts = [
        count(f"{name}_at").alias(f"{name}_count") for name in milestones[1:]
    ]
    mean_durations = []
    for stage, (start, end) in zip(
        ("approval", "handling", "transit"), pairwise(milestones)
    ):
        hours = hours_between(f"{start}_at", f"{end}_at")
        mean_durations.append(avg(when(hours >= 0, hours)).alias(f"{stage}_hours"))
    return (
        orders.filter("purchased_at IS NOT NULL")
        .groupBy(month_of("purchased_at").alias("purchase_month"))
        .agg(count("*").alias("order_count"), *milestone_counts, *mean_durations)
    )


def _cumulative_weekday_holidays(holidays: DataFrame) -> DataFrame:
    """Return the running count of weekday holidays through each ``day`` in the holiday range."""
    date_spine = build_date_spine(holidays.selectExpr("holiday_date AS day"), "day")
    is_weekday_holiday = (col("holiday_count") > 0) & ~is_weekend("day")
    calendar = with_holiday_count(date_spine, "day", holidays)
    cumulative = with_running_totals(
        calendar, [], ["day"], year("day"), {"days_off": is_weekday_holiday.cast("int")}
    )
    return materialize(cumulative.select("day", "days_off"))


def business_days(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute each delivered order's delivery time and delay in business days.

    Each date is mapped to a business-day ordinal, so an interval of any length takes a single
    subtraction. The broadcast table has at most one narrow row per calendar day.
    """
    holiday_counts = _cumulative_weekday_holidays(holidays)
    last_holiday_date = holiday_counts.agg(F.max("day")).scalar()
    delivered_orders = orders.filter(
        "purchased_at IS NOT NULL AND delivered_at IS NOT NULL"
    )
    for event in ("purchased", "delivered", "estimated_delivery"):
        event_date = date_of(f"{event}_at")
        delivered_orders = (
            delivered_orders.withColumn("day", least(event_date, last_holiday_date))
            .join(broadcast(holiday_counts), "day", "left")
            .withColumn(
                f"{event}_no", weekday_ordinal(event_date) - null_to_zero("days_off")
            )
            .drop("day", "days_off")
        )
    is_chronological = date_of("delivered_at") >= date_of("purchased_at")
    delay = col("delivered_no") - col("estimated_delivery_no")
    return delivered_orders.select(
        "order_id",
        when(is_chronological, expr("delivered_no - purchased_no")).alias(
            "business_days"
        ),
        when(delay < 0, 0).otherwise(delay).alias("business_days_late"),
    )


def _daily_backlog_deltas(orders: DataFrame) -> DataFrame:
    """Sum purchases and deltas in open orders, overdue orders and open items per state and day."""
    purchase_date = col("purchase_date_id")
    delivery_date = col("arrived")
    overdue_date = date_add(date_of("estimated_delivery_at"), 1)
    intervals = orders.withColumns(
        {
            "arrived": when(
                date_of("delivered_at") < purchase_date, purchase_date
            ).otherwise(date_of("delivered_at")),
            "overdue_from": when(overdue_date < purchase_date, purchase_date).otherwise(
                overdue_date
            ),
        }
    ).withColumn(
        "gets_overdue", expr("int(overdue_from < coalesce(arrived, overdue_from + 1))")
    )
    events = intervals.selectExpr(
        "customer_state",
        """stack(3,
            purchase_date_id, 1,  1, 0,             item_count,
            overdue_from,     0,  0, gets_overdue,  0L,
            arrived,          0, -1, -gets_overdue, -item_count
        ) AS (day, purchases, open_orders, overdue_orders, open_items)""",
    ).filter("day IS NOT NULL")
    delta_sums = [null_to_zero(F.sum(name)).alias(name) for name in events.columns[2:]]
    return events.groupBy("customer_state", "day").agg(*delta_sums)


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of open and overdue orders per day and state.

    To avoid exploding each order into one row per open day, an order emits deltas when it enters
    and leaves the backlog. A running sum per state then gives the daily totals.
    """
    deliverable_orders = orders.filter("purchase_date_id IS NOT NULL").filter(
        isnull("status_id") | ~col("status_id").isin(*ABANDONED_STATUSES)
    )
    deltas = materialize(_daily_backlog_deltas(deliverable_orders))
    last_purchase_date = deltas.filter("purchases > 0").agg(F.max("day")).scalar()
    measures = ("open_orders", "overdue_orders", "open_items")
    state_window = Window.partitionBy("customer_state").orderBy("day")
    backlog = deltas.filter(col("day") <= last_purchase_date).select(
        "customer_state",
        "day",
        coalesce(lead("day").over(state_window) - 1, last_purchase_date).alias("until"),
        *[F.sum(name).over(state_window).alias(name) for name in measures],
    )
    return backlog.filter("open_orders > 0").select(
        explode(sequence("day", "until")).alias("date_id"), "customer_state", *measures
    )
