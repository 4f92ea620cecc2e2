"""Score orders for anomalies, to catch problems that explicit rules do not cover.

Each feature of an order is binned, and the rarer its bin is relative to that feature's most common
bin, the more it contributes. See Goldstein and Dengel, "Histogram-based Outlier Score", 2012.
Fitting is a single aggregation, scoring needs no shuffle, and every score is explainable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_arrays,
    signum,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cartlake.functions.dates import hours_between
from cartlake.sources.storage import materialize

# Bins are logarithmic, so fewer than 3,000 cover the full range of a double.
_BINS_PER_E_FOLD = 2

# Maps each feature to its histogram: the order count for each non-empty bin.
AnomalyModel = dict[str, dict[float, int]]


def _feature_columns() -> dict[str, Column]:
    return {
        "item_count": col("item_count"),
        "unit_price": try_divide("goods_value", "item_count"),
        "unit_freight": try_divide("freight_value", "item_count"),
        "hours_to_approval": hours_between("purchased_at", "approved_at"),
        "hours_to_carrier": hours_between("approved_at", "shipped_at"),
        "hours_in_transit": hours_between("shipped_at", "delivered_at"),
        "hours_promised": hours_between("purchased_at", "estimated_delivery_at"),
    }


def _bin_features() -> dict[str, Column]:
    """Return the bin index expression for each feature; null where the feature is null."""
    bins = {
        name: F.round(signum(value) * log1p(F.abs(value)) * _BINS_PER_E_FOLD)
        for name, value in _feature_columns().items()
    }
    # The set of recorded milestones is also a feature, e.g. to catch delivered but never shipped.
    time_cols = (
        "purchased_at",
        "approved_at",
        "shipped_at",
        "delivered_at",
        "estimated_delivery_at",
    )
    flags = [col("is_delivered"), *map(isnotnull, time_cols)]
    bins["recorded_milestones"] = sum(
        flag.cast("int") * 2**bit for bit, flag in enumerate(flags)
    )
    return bins


def fit(orders: DataFrame) -> AnomalyModel:
    """Build a histogram of order counts for each feature."""
    bins = _bin_features()
    histograms = {name: {} for name in bins}
    binned = orders.withColumns(bins).unpivot([], list(bins), "measure", "bin").dropna()
    for feature, bin_index, count in binned.groupBy("measure", "bin").count().collect():
        histograms[feature][bin_index] = count
    return histograms


def _rarity_score(bin_index: Column, histogram: dict[float, int]) -> Column:
    counts = map_from_arrays(lit(list(histogram)), lit(list(histogram.values())))
    count = try_element_at(counts.cast("map<double, bigint>"), bin_index.cast("double"))
    rarity = log((max(histogram.values(), default=0) + 1) / (zeroifnull(count) + 1))
    return when(bin_index.isNotNull(), rarity).otherwise(0.0)


def score(orders: DataFrame, model: AnomalyModel) -> DataFrame:
    """Return each order's ``anomaly_score`` (0 if typical) and its top contributing feature.

    Feature scores are combined by L2 norm, so one extreme value outweighs several mildly rare ones.
    """
    scores = {
        name: _rarity_score(bin_index, model[name])
        for name, bin_index in _bin_features().items()
    }
    top_feature = greatest(
        *[
            struct(col(name).alias("part"), lit(name).alias("measure"))
            for name in scores
        ]
    )
    return orders.withColumns(scores).select(
        "order_id",
        sqrt(sum(col(name) * col(name) for name in scores)).alias("anomaly_score"),
        when(top_feature["part"] > 0, top_feature["measure"]).alias("oddest_measure"),
    )


def compute_anomaly_scores(orders: DataFrame) -> DataFrame:
    """Fit the model on all orders, then score them."""
    materialized = materialize(
        orders.drop("customer_id", "customer_unique_id", "customer_city")
    )
    return score(materialized, fit(materialized))
