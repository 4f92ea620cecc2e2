"""Test that models beat baselines on held-out orders, avoid data leakage, and handle edge cases."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile, when
from cartlake.models import anomalies, delivery, demand, queries
from cartlake.operators.shaping import with_sql_columns
from cartlake.plans import gold
from cartlake.plans.shop import ShopTables
from cartlake.sources.storage import materialize
from tests.compare import assert_same_rows

CUTOFF = date.fromisoformat(queries.CUTOFF)


@pytest.fixture(scope="module")
def shop(spark, data_root):
    """Load the largest dataset, since measuring accuracy requires many orders."""
    tables = ShopTables(spark, f"{data_root}/sf0.1")
    for table_name in ("orders", "customers", "items", "holidays", "order_details"):
        setattr(tables, table_name, materialize(getattr(tables, table_name)))
    return tables


def test_risk_score_separates_late_from_on_time_orders(shop):
    scored = delivery.estimate_risk(
        shop.order_details, shop.items, queries.CUTOFF
    ).toPandas()
    is_late = scored.is_late
    assert (
        scored.risk.between(0, 1).all() and min(is_late.sum(), (~is_late).sum()) >= 500
    )
    roc_auc = (scored.risk.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert roc_auc >= 0.7


# Synthetic perturbations: a slow carrier, and a few dates that are off by centuries.
DELAYED_DELIVERY_EXPRS = {
    "delivered_at": "delivered_at + INTERVAL 130 DAYS",
    "estimated_delivery_at": "estimated_delivery_at + INTERVAL 130 DAYS",
    "days_to_delivery": "days_to_delivery + 130",
}
_MISDATED_CONDITION = "hash(order_id) % 100 = 0 AND year(purchased_at) = 2017"
MISDATED_ORDER_EXPRS = {
    "purchased_at": f"IF({_MISDATED_CONDITION}, purchased_at - INTERVAL 70000 DAYS, purchased_at)",
    "days_to_delivery": f"days_to_delivery + IF({_MISDATED_CONDITION}, 70000, 0)",
}


@pytest.mark.parametrize(
    "changes",
    [{}, DELAYED_DELIVERY_EXPRS, MISDATED_ORDER_EXPRS],
    ids=["as is", "slow", "misdated"],
)
def test_estimated_days_beat_median_baseline(shop, changes):
    orders = with_sql_columns(shop.order_details, changes)
    scored = delivery.estimate_days(orders, shop.items, queries.CUTOFF).toPandas()
    labeled_orders = orders.where("days_to_delivery >= 0")
    train_df, _ = delivery.split_train_test(labeled_orders, queries.CUTOFF)
    (median,) = train_df.agg(F.median("days_to_delivery")).first()
    eval_pdf = scored[scored.days_to_delivery >= 0]
    mae = (eval_pdf.predicted_days - eval_pdf.days_to_delivery).abs().mean()
    assert mae <= 0.8 * (median - eval_pdf.days_to_delivery).abs().mean()


@pytest.mark.parametrize("estimate", [delivery.estimate_days, delivery.estimate_risk])
def test_delivery_predictions_have_no_target_leakage(spark, awkward_dir, estimate):
    shop = ShopTables(spark, awkward_dir)
    is_scored = col("order_purchase_timestamp").cast("date") >= CUTOFF
    delivered_at = col("order_delivered_customer_date")
    perturbed_orders = shop.orders.withColumns(
        {
            "order_delivered_customer_date": when(
                is_scored, delivered_at - expr("INTERVAL 400 DAYS")
            ).otherwise(delivered_at),
            "order_status": when(is_scored, "canceled").otherwise(col("order_status")),
        }
    )

    def get_predictions(orders):
        details = gold.order_details(orders, shop.customers, shop.items, shop.holidays)
        scored = estimate(details, shop.items, queries.CUTOFF).collect()
        return [(order_id, prediction) for order_id, _, prediction in scored]

    original = get_predictions(shop.orders)
    assert original and all(
        math.isfinite(value) and value >= 0 for _, value in original
    )
    assert_same_rows(get_predictions(perturbed_orders), original)


def split_purchases_at_cutoff(items):
    purchases = items.select(
        "customer_unique_id", "product_id", "purchase_date_id"
    ).dropna()
    history = defaultdict(set)
    holdout = defaultdict(set)
    for shopper, product, purchase_date in purchases.collect():
        (history if purchase_date < CUTOFF else holdout)[shopper].add(product)
    return history, holdout


def get_validated_recommendations(rows, history):
    """Return each shopper's recommendations, asserting they are in the catalog, unpurchased and ranked."""
    catalog = set().union(*history.values())
    recs = defaultdict(dict)
    for shopper, rank, product in rows:
        recs[shopper][rank] = product
    for shopper, purchased in history.items():
        products = set(recs[shopper].values())
        assert sorted(recs[shopper]) == list(
            range(1, min(10, len(catalog) - len(purchased)) + 1)
        )
        assert (
            len(products) == len(recs[shopper])
            and products <= catalog
            and not products & purchased
        )
    assert set(recs) == set(history)
    return {shopper: set(products.values()) for shopper, products in recs.items()}


@pytest.mark.parametrize("misdated", [0, 1])
def test_forecast_beats_seasonal_naive_baseline_without_leakage(shop, misdated):
    start = date(2018, 10, 1)
    purchases = shop.order_details.select("customer_state", "purchase_date_id")
    purchases = purchases.union(
        purchases.selectExpr("max(customer_state)", "date'1970'").limit(misdated)
    )
    counts = demand.daily_orders(purchases)
    actual = defaultdict(
        int, {(state, day): orders for state, day, orders in counts.collect()}
    )
    rows = demand.backtest(purchases, shop.holidays, start).collect()
    assert len(rows) == 28 * len({state for state, day in actual if day < start})
    model_sse = baseline_sse = 0
    for state, day, orders, forecast in rows:
        assert orders == actual[state, day] and forecast >= 0
        model_sse += (forecast - orders) ** 2
        baseline_sse += (
            actual[state, start - timedelta(7 - day.weekday())] - orders
        ) ** 2
    assert math.sqrt(model_sse) <= 0.9 * math.sqrt(baseline_sse)
    total = sum(row.actual_orders for row in rows)
    assert sum(row.forecast_orders for row in rows) == pytest.approx(total, rel=0.2)
    train_only_forecast = demand.fit(
        counts.where(col("date_id") < start), shop.holidays, start
    ).forecast(28)
    assert_same_rows(
        train_only_forecast.collect(),
        [(state, day, forecast) for state, day, _, forecast in rows],
    )


def test_injected_anomalies_score_high_and_are_attributed_to_correct_feature(shop):
    model = anomalies.fit(shop.order_details)
    normal_orders = shop.order_details.where(
        "is_delivered AND item_count > 0 AND shipped_at IS NOT NULL"
    )
    (p95_score,) = (
        anomalies.score(normal_orders, model)
        .agg(percentile("anomaly_score", 0.95))
        .first()
    )
    injected_anomalies = {
        "unit_price": ("goods_value", "goods_value * 1000"),
        "hours_in_transit": ("delivered_at", "shipped_at - INTERVAL 200 DAYS"),
    }
    for feature, (column, anomaly_expr) in injected_anomalies.items():
        scored = anomalies.score(
            normal_orders.withColumn(column, expr(anomaly_expr)), model
        ).toPandas()
        assert (scored.anomaly_score > p95_score).mean() > 0.95
        assert (scored.oddest_measure == feature).mean() > 0.9


def test_forecasts_and_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    forecasts = queries.daily_demand_forecast(spark, awkward_dir).select(
        "forecast_orders"
    )
    scores = queries.order_anomaly_scores(spark, awkward_dir).select("anomaly_score")
    values = forecasts.union(scores).collect()
    assert all(math.isfinite(value) and value >= 0 for (value,) in values)
