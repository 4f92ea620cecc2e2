"""Forecast daily order counts per state.

The model is multiplicative: a shop-wide level with trend, a weekday factor, a holiday factor and
the state's share of orders. Most states have too few orders to estimate their own trend or
seasonality, so only the share is fitted per state.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from cartlake.operators.dedup import drop_null_keys
from cartlake.plans.gold import with_holiday_count
from cartlake.sources.storage import materialize

_TREND_HALF_LIFE_DAYS = 8 * 7
# The slope is halved when the weighted standard deviation of the training dates is this many days,
# and shrinks towards zero for shorter histories.
_SLOPE_PRIOR_DAYS = 16
# A holiday's baseline is the mean of non-holidays on the same weekday within this many days.
_HOLIDAY_WINDOW_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 365


@dataclass(frozen=True)
class DemandModel:
    """Parameters fitted on orders before ``start``. Day indices are relative to that date."""

    start: date
    holidays: DataFrame
    state_shares: DataFrame
    weekday_factors: tuple[float, ...]
    holiday_factor: float
    level: float
    slope: float

    def forecast(self, days: int) -> DataFrame:
        """Return daily ``forecast_orders`` per ``customer_state`` for the next ``days`` days."""
        horizon = sequence(lit(self.start), lit(self.start + timedelta(days - 1)))
        state_dates = self.state_shares.withColumn("date_id", explode(horizon))
        level = greatest(self.level + self.slope * _day_index(self.start), lit(0))
        orders = (
            level
            * _day_factor(self.weekday_factors, self.holiday_factor)
            * col("share")
        )
        return with_holiday_count(state_dates, "date_id", self.holidays).select(
            "customer_state", "date_id", orders.alias("forecast_orders")
        )


def _day_index(start: date) -> Column:
    return datediff("date_id", lit(start))


def _day_factor(weekday_factors: tuple[float, ...], holiday_factor: float) -> Column:
    weekday_factor = get(lit(list(weekday_factors)), weekday("date_id"))
    return weekday_factor * when(col("holiday_count") > 0, holiday_factor).otherwise(
        1.0
    )


def _ratio_or_one(ratio: Column) -> Column:
    return coalesce(ratio, lit(1.0))


def _fit_trend(
    daily_df: DataFrame, day_index: Column, day_factor: Column
) -> tuple[float, float]:
    """Fit the level at day 0 and the slope on the full history, with exponential time decay."""
    weight = F.pow(2.0, day_index / _TREND_HALF_LIFE_DAYS) * day_factor
    day = day_index.cast("double")
    adjusted_orders = try_divide("orders", day_factor)
    weighted_means = [
        coalesce(try_divide(F.sum(weight * value), F.sum(weight)), lit(0.0))
        for value in (day, adjusted_orders, day * day, day * adjusted_orders)
    ]
    mean_day, mean_orders, mean_square, mean_product = daily_df.agg(
        *weighted_means
    ).first()
    variance = mean_square - mean_day**2
    slope = (mean_product - mean_day * mean_orders) / (variance + _SLOPE_PRIOR_DAYS**2)
    return mean_orders - slope * mean_day, slope


def daily_orders(orders: DataFrame) -> DataFrame:
    """Count ``actual_orders`` for each ``customer_state`` and ``date_id`` that has orders."""
    return materialize(
        drop_null_keys(orders, ["customer_state", "purchase_date_id"])
        .groupBy("customer_state", col("purchase_date_id").alias("date_id"))
        .agg(count("*").alias("actual_orders"))
    )


def fit(counts: DataFrame, holidays: DataFrame, start: date) -> DemandModel:
    """Fit the model on the ``daily_orders`` counts before ``start``, ignoring all later rows."""
    history = counts.filter(col("date_id") < start)
    calendar = history.agg(F.min("date_id").alias("first")).select(
        explode(sequence("first", lit(start - timedelta(1)))).alias("date_id")
    )
    totals = history.groupBy("date_id").agg(F.sum("actual_orders").alias("orders"))
    daily_df = materialize(
        with_holiday_count(
            calendar.join(totals, "date_id", "left").fillna(0), "date_id", holidays
        )
    )

    orders = col("orders")
    is_holiday = col("holiday_count") > 0
    non_holiday_mean = avg(when(~is_holiday, orders))
    weekday_means = [
        avg(when(~is_holiday & (weekday("date_id") == day), orders)) for day in range(7)
    ]
    weekday_factors = tuple(
        daily_df.agg(
            *[
                _ratio_or_one(try_divide(mean, non_holiday_mean))
                for mean in weekday_means
            ]
        ).first()
    )
    day_index = _day_index(start)
    weekday_window = Window.partitionBy(weekday("date_id")).orderBy(day_index)
    baseline_window = weekday_window.rangeBetween(
        -_HOLIDAY_WINDOW_DAYS, _HOLIDAY_WINDOW_DAYS
    )
    (holiday_factor,) = (
        daily_df.withColumn("usual", non_holiday_mean.over(baseline_window))
        .filter(is_holiday & isnotnull("usual"))
        .agg(_ratio_or_one(try_divide(F.sum(orders), F.sum("usual"))))
        .first()
    )
    level, slope = _fit_trend(
        daily_df, day_index, _day_factor(weekday_factors, holiday_factor)
    )

    weight = F.sum(col("actual_orders") * F.pow(2.0, day_index / _SHARE_HALF_LIFE_DAYS))
    state_weights = history.groupBy("customer_state").agg(weight.alias("weight"))
    share = coalesce(try_divide("weight", history.agg(weight).scalar()), lit(0.0))
    shares = state_weights.select("customer_state", share.alias("share"))
    return DemandModel(
        start, holidays, shares, weekday_factors, holiday_factor, level, slope
    )


def backtest(
    orders: DataFrame, holidays: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual order counts for ``days`` days from ``start``."""
    counts = daily_orders(orders)
    forecast = fit(counts, holidays, start).forecast(days)
    joined = forecast.join(counts, ["customer_state", "date_id"], "left").fillna(0)
    return joined.select(
        "customer_state", "date_id", "actual_orders", "forecast_orders"
    )
