"""Predict an order's delivery time and late-delivery risk at purchase time.

Delivery time is modeled as transit time to the customer's state, plus seasonal congestion, plus the
handling time of the order's slowest seller. These delays are aggregated into lookup tables, so the
model scales to any number of sellers. A small linear model then weights them.

Bad dates can be off by centuries, and real delivery times have no upper bound. Instead of a fixed
outlier threshold, fitting uses medians and Huber loss, with scales estimated from the data.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    month,
    percentile_approx,
)

from cartlake.functions.dates import hours_between, time_literal
from cartlake.functions.values import null_to_zero
from cartlake.operators.joins import lookup
from cartlake.operators.quantiles import exact_median
from cartlake.sources.storage import materialize

FEATURES = (
    "state_delay",
    "season_delay",
    "slowest_seller_delay",
    "mean_seller_delay",
    "log_sellers",
    "promise",
)
# Shrink each delay towards zero as if its group had this many extra orders with zero residual.
_PRIOR_ORDERS = 3
# Quantile of the absolute deviations used as the scale; values within it are inliers.
_INLIER_FRACTION = 0.9
_IRLS_ITERATIONS = 3


def purchases(orders: DataFrame) -> DataFrame:
    """Materialize the purchase-time attributes and outcomes of orders with a purchase timestamp."""
    promised_days = hours_between("purchased_at", "estimated_delivery_at") / 24
    return materialize(
        orders.filter("purchased_at IS NOT NULL").select(
            "order_id",
            "purchased_at",
            "customer_state",
            month("purchased_at").alias("season"),
            promised_days.alias("promised_days"),
            "estimated_delivery_at",
            "delivered_at",
            "days_to_delivery",
            "is_late",
        )
    )


def get_order_sellers(silver_items: DataFrame) -> DataFrame:
    """Return the distinct sellers of each order, materialized for reuse."""
    return materialize(silver_items.select("order_id", "seller_id").dropna().distinct())


def split_train_test(orders: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split orders into those completed before ``cutoff`` and those purchased at or after it."""
    cutoff_ts = time_literal(cutoff)
    is_completed = (col("purchased_at") < cutoff_ts) & (col("delivered_at") < cutoff_ts)
    return orders.filter(is_completed), orders.filter(col("purchased_at") >= cutoff_ts)


def _estimate_center_and_scale(df: DataFrame, column: str) -> tuple[float, float]:
    """Return the approximate median and robust scale (at least 1) of a column measured in days."""
    center = float(df.agg(percentile_approx(column, 0.5)).first()[0] or 0)
    (scale,) = df.agg(
        percentile_approx(F.abs(col(column) - center), _INLIER_FRACTION)
    ).first()
    return center, max(scale or 0.0, 1.0)


def _huber_weight(residual: Column, scale: float) -> Column:
    return 1 / greatest(F.abs(residual) / scale, lit(1))


def _fit_median_delays(
    residuals: DataFrame, key: str, delay_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the delay per ``key``, and the orders with that delay subtracted from the residual."""
    delay_expr = f"median * group_size / (group_size + {_PRIOR_ORDERS}) AS {delay_col}"
    delays = materialize(
        exact_median(residuals, [key], "residual").selectExpr(key, delay_expr)
    )
    updated_residual = col("residual") - null_to_zero(delay_col)
    return delays, lookup(residuals, delays, key).withColumn(
        "residual", updated_residual
    )


@dataclass(frozen=True)
class Delays:
    """The days that each state, month of the year and seller adds to the median delivery time."""

    median_days: float
    residual_scale: float
    median_promise: float
    promise_scale: float
    states: DataFrame
    seasons: DataFrame
    sellers: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, sellers: DataFrame) -> "Delays":
        """Fit the delay tables in sequence, each on the residuals of the previous ones."""
        valid_df = train_df.filter("days_to_delivery >= 0")
        median_days, _ = _estimate_center_and_scale(valid_df, "days_to_delivery")
        residuals = valid_df.withColumn(
            "residual", col("days_to_delivery") - median_days
        )
        state_delays, residuals = _fit_median_delays(
            residuals, "customer_state", "state_delay"
        )
        season_delays, residuals = _fit_median_delays(
            residuals, "season", "season_delay"
        )
        residuals = materialize(residuals.select("order_id", "residual"))
        _, scale = _estimate_center_and_scale(residuals, "residual")
        # Down-weight multi-seller orders, which are less informative about any one seller.
        with_seller_count = residuals.join(
            sellers.groupBy("order_id").count(), "order_id"
        )
        residual = col("residual")
        share = F.pow("count", -0.5)
        weight = share * _huber_weight(residual, scale)
        delay = F.sum(weight * residual) / (F.sum(weight * share) + _PRIOR_ORDERS)
        by_seller = lookup(sellers, with_seller_count, "order_id", "inner").groupBy(
            "seller_id"
        )
        seller_delays = materialize(by_seller.agg(delay.alias("seller_delay")))
        promise_stats = _estimate_center_and_scale(valid_df, "promised_days")
        return cls(
            median_days,
            scale,
            *promise_stats,
            state_delays,
            season_delays,
            seller_delays,
        )

    def features(self, orders: DataFrame, sellers: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns to ``orders``, imputing missing values as 0 (average)."""
        seller_features = (
            lookup(sellers, self.sellers, "seller_id")
            .groupBy("order_id")
            .agg(
                F.max(null_to_zero("seller_delay")).alias("slowest_seller_delay"),
                avg(null_to_zero("seller_delay")).alias("mean_seller_delay"),
                log(count("*")).alias("log_sellers"),
            )
        )
        joined = orders.join(seller_features, "order_id", "left")
        joined = lookup(
            lookup(joined, self.states, "customer_state"), self.seasons, "season"
        )
        # asinh is nearly linear for typical promised delivery times and logarithmic for outliers.
        promise = asinh(
            (col("promised_days") - self.median_promise) / self.promise_scale
        )
        return joined.withColumn("promise", promise).fillna(
            dict.fromkeys(FEATURES, 0.0)
        )


@dataclass(frozen=True)
class DeliveryModel:
    """Fitted delay tables and the linear coefficients that combine the features into a score."""

    delays: Delays
    intercept: float
    weights: tuple[float, ...] = ()

    def weighted_sum(self) -> Column:
        """Return the linear predictor over the ``FEATURES`` columns."""
        terms = [col(name) * weight for name, weight in zip(FEATURES, self.weights)]
        return sum(terms, lit(self.intercept))

    def score(self, orders: DataFrame, sellers: DataFrame) -> DataFrame:
        """Add a ``score`` column: days for ``fit_delivery_days``, log odds for ``fit_lateness``."""
        return self.delays.features(orders, sellers).withColumn(
            "score", self.weighted_sum()
        )


def _build_training_examples(
    delays: Delays, train_df: DataFrame, sellers: DataFrame, label: Column
) -> DataFrame:
    examples = materialize(
        delays.features(train_df, sellers).select(
            *FEATURES, label.cast("double").alias("label")
        )
    )
    return examples.withColumn("features", array_to_vector(array(*FEATURES)))


def fit_delivery_days(train_df: DataFrame, sellers: DataFrame) -> DeliveryModel:
    """Fit days to delivery with Huber loss, using iteratively reweighted least squares (IRLS)."""
    train_df = train_df.filter("days_to_delivery >= 0")
    delays = Delays.fit(train_df, sellers)
    examples = _build_training_examples(
        delays, train_df, sellers, col("days_to_delivery")
    )
    model = DeliveryModel(delays, delays.median_days, weights=(1.0, 1.0, 1.0))
    if not examples.selectExpr("min(label) < max(label)").first()[0]:
        return model
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    for _ in range(_IRLS_ITERATIONS):
        weight = _huber_weight(
            col("label") - model.weighted_sum(), delays.residual_scale
        )
        fitted = regression.fit(examples.withColumn("weight", weight))
        model = DeliveryModel(
            delays, fitted.intercept, tuple(map(float, fitted.coefficients))
        )
    return model


def fit_lateness(train_df: DataFrame, sellers: DataFrame) -> DeliveryModel:
    """Fit the log odds of a late delivery by logistic regression."""
    delays = Delays.fit(train_df, sellers)
    examples = _build_training_examples(delays, train_df, sellers, col("is_late"))
    num_late, num_on_time = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (num_late and num_on_time):
        return DeliveryModel(delays, math.log((num_late + 1) / (num_on_time + 1)))
    fitted = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(examples)
    return DeliveryModel(
        delays, fitted.intercept, tuple(fitted.coefficients.toArray().tolist())
    )


def estimate_days(orders: DataFrame, silver_items: DataFrame, cutoff: str) -> DataFrame:
    """Train on orders delivered before ``cutoff``; return ``predicted_days`` for later orders."""
    sellers = get_order_sellers(silver_items)
    train_df, test_df = split_train_test(purchases(orders), cutoff)
    scored = fit_delivery_days(train_df, sellers).score(test_df, sellers)
    return scored.selectExpr(
        "order_id", "days_to_delivery", "greatest(score, 0) AS predicted_days"
    )


def estimate_risk(orders: DataFrame, silver_items: DataFrame, cutoff: str) -> DataFrame:
    """Train on orders delivered before ``cutoff``; return ``risk`` for later, delivered orders."""
    sellers = get_order_sellers(silver_items)
    labeled_df = orders.filter(
        "delivered_at IS NOT NULL AND estimated_delivery_at IS NOT NULL"
    )
    train_df, test_df = split_train_test(purchases(labeled_df), cutoff)
    scored = fit_lateness(train_df, sellers).score(test_df, sellers)
    return scored.selectExpr("order_id", "is_late", "1 / (1 + exp(-score)) AS risk")
