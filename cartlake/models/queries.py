"""Train and apply models using the bronze tables in a data directory.

Predictive models are trained only on data available at ``cutoff``, so their predictions can be
evaluated against later outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cartlake.models import anomalies, delivery, demand, segments
from cartlake.plans.shop import ShopTables

CUTOFF = "2018-07-01"


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each post-cutoff order's probability of late delivery, as of purchase time."""
    shop = ShopTables(spark, data_dir)
    return delivery.estimate_risk(shop.order_details, shop.items, cutoff)


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each post-cutoff order's days to delivery, as of purchase time."""
    shop = ShopTables(spark, data_dir)
    return delivery.estimate_days(shop.order_details, shop.items, cutoff)


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2018-10-01"
) -> DataFrame:
    """Return forecast and actual daily orders per state for four weeks from the cutoff."""
    shop = ShopTables(spark, data_dir)
    return demand.backtest(
        shop.order_details, shop.holidays, date.fromisoformat(cutoff)
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score and its top contributing feature."""
    return anomalies.compute_anomaly_scores(ShopTables(spark, data_dir).order_details)
