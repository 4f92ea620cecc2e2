"""Tests for sketch error bounds, using synthetic data large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from cartlake.analytics import queries, sketches
from cartlake.plans.shop import ShopTables


def assert_distinct_shoppers_are_close(estimates, orders):
    groups = defaultdict(list)
    for day, state, shopper in orders:
        if None not in (day, state, shopper):
            for month in (day.replace(day=1), None):
                groups[month, state].append(shopper)
                groups[month, None].append(shopper)
    assert len(estimates) == len(groups)
    for month, state, order_count, estimate in estimates:
        shoppers = groups[month, state]
        exact_count = len(set(shoppers))
        assert order_count == len(shoppers)
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def assert_quantiles_are_close(estimates, orders):
    values_by_state = defaultdict(list)
    for state, item_count, value in orders:
        if item_count:
            values_by_state[state].append(round(value, 6))
    assert len(estimates) == len(values_by_state)
    for state, count, *quantiles in estimates:
        sorted_values = sorted(values_by_state[state])
        assert count == len(sorted_values) and quantiles == sorted(quantiles)
        for probability, value in zip(
            (0.5, 0.9, 0.99), (round(value, 6) for value in quantiles)
        ):
            ranks = range(
                bisect_left(sorted_values, value) + 1,
                bisect_right(sorted_values, value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def assert_heavy_hitters_are_close(estimates, rows, columns):
    for column in columns:
        counts = Counter(row[column] for row in rows if row[column] is not None)
        total = counts.total()
        reported = {
            row.key_value: row for row in estimates if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.004 * total and row.total_rows == total
            assert abs(row.estimated_rows - counts[value]) <= 0.001 * total


def test_distinct_shoppers_are_not_double_counted_in_rollups(spark):
    orders_df = spark.range(90_000, numPartitions=6).selectExpr(
        "date_add(date'2018-01-01', int(id % 80)) AS purchase_date_id",
        "IF(id % 7 = 0, NULL, string(id % 2)) AS customer_state",
        "IF(id % 3 = 0, 'guest', string(id % 40009)) AS customer_unique_id",
    )
    estimates_df = sketches.estimate_distinct_shoppers(
        sketches.build_shopper_sketches(orders_df)
    )
    assert_distinct_shoppers_are_close(estimates_df.collect(), orders_df.collect())


def test_quantiles_with_many_ties(spark):
    orders_df = spark.range(90_000, numPartitions=6).selectExpr(
        "IF(id % 7 = 0, NULL, 'AA') AS customer_state",
        "id % 11 AS item_count",
        "double(IF(id % 3 = 0, 5, hash(id) % 100000)) AS total_value",
    )
    assert_quantiles_are_close(
        sketches.estimate_order_value_quantiles(orders_df).collect(),
        orders_df.collect(),
    )


def test_heavy_hitters_with_long_tail_distribution(spark):
    df = spark.range(150_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 3 = 0 THEN '' WHEN id % 300 IN (1, 2) THEN 'above'
            WHEN id % 300 = 4 THEN 'below' WHEN id % 300 != 5 THEN string(id) END AS key"""
    )
    estimates = sketches.find_heavy_hitters(df, ["key"]).collect()
    assert {row.key_value for row in estimates} == {"", "above"}
    assert_heavy_hitters_are_close(estimates, df.collect(), ["key"])


def test_estimates_on_edge_case_dataset(spark, awkward_dir):
    shop = ShopTables(spark, awkward_dir)
    orders = shop.order_details.collect()
    assert_distinct_shoppers_are_close(
        queries.approx_distinct_shoppers(spark, awkward_dir).collect(),
        [
            (row.purchase_date_id, row.customer_state, row.customer_unique_id)
            for row in orders
        ],
    )
    assert_quantiles_are_close(
        queries.approx_order_value_quantiles(spark, awkward_dir).collect(),
        [(row.customer_state, row.item_count, row.total_value) for row in orders],
    )
    assert_heavy_hitters_are_close(
        queries.approx_heavy_hitters(spark, awkward_dir).collect(),
        shop.bronze("order_items").collect(),
        ["seller_id", "product_id"],
    )
