"""Shopper segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from cartlake.analytics.shoppers import RFM_MEASURES


def segment(shoppers: DataFrame, num_segments: int = 5, seed: int = 42) -> DataFrame:
    """Add a zero-based k-means ``segment`` column to the output of ``rfm_measures``.

    The measures are long-tailed and use different units, so they are log-transformed and
    standardized first. Constant measures are excluded.
    """
    log_cols = [log1p(greatest(name, lit(0))) for name in RFM_MEASURES]
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in log_cols
    ]
    stats = shoppers.agg(*stat_exprs).first()
    scaled_cols = [
        (col - mean) / std
        for col, (mean, std, varies) in zip(log_cols, stats)
        if varies
    ]
    if not scaled_cols:
        return shoppers.withColumn("segment", lit(0))
    features_df = shoppers.withColumn("features", array_to_vector(array(*scaled_cols)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
