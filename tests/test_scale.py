"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit, spark_partition_id

from cartlake.analytics import history
from cartlake.analytics import queries as analytics
from cartlake.jobs.development_sample import write_development_sample
from cartlake.jobs.queries import refresh_silver
from cartlake.operators import dedup, joins, spelling, windows
from cartlake.operators.spelling import with_typo_patterns
from cartlake.plans import gold
from cartlake.plans import queries as tables
from cartlake.plans.shop import ShopTables
from cartlake.quality import queries as quality
from cartlake.session import session_settings
from cartlake.sources import partitioned
from cartlake.sources.lakehouse import Lakehouse
from tests.compare import assert_same_rows

NUM_ROWS = 60_000
# Disable auto-broadcast and lower the AQE thresholds so small inputs are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id", "sha2(string(id), 256) AS payload"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_rows(df):
    """Return the row count of the largest partition in the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_lookup_splits_hot_key_when_other_side_is_grouped_by_join_key(large, skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert (
        get_max_partition_rows(skewed.join(key_counts_df, "key", "left"))
        >= NUM_ROWS / 3
    )
    assert (
        get_max_partition_rows(joins.lookup(skewed, key_counts_df, "key"))
        < NUM_ROWS / 10
    )


def test_running_totals_split_hot_key_across_partitions(large, skewed):
    totals_df = windows.with_running_totals(
        skewed, ["key"], ["id"], expr("id DIV 500"), {"n": lit(1)}
    )
    assert get_max_partition_rows(totals_df) < NUM_ROWS / 10


def test_with_previous_splits_hot_key_across_partitions(large, skewed):
    window_cols = ["key"], ["id"]
    lagged_df = windows.with_previous(
        windows.bucket_large_groups(skewed, *window_cols), *window_cols, "before", "id"
    )
    assert get_max_partition_rows(lagged_df) < NUM_ROWS / 8
    assert lagged_df.filter("before = id - 3").count() == NUM_ROWS / 3 - 1


def test_as_of_join_splits_hot_key_with_identical_timestamps(large, skewed):
    versions_df = skewed.selectExpr("key", "id AS start", "id AS version")
    events_df = skewed.withColumn("time", lit(7))
    joined_df = windows.as_of_join(events_df, versions_df, "key", "time", "start")
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 8
    assert joined_df.filter("version = 6").count() == NUM_ROWS / 3


def test_address_history_numbers_hot_key_versions_across_partitions(large, skewed):
    customers_df = skewed.selectExpr(
        "string(key) AS customer_id",
        "'u' AS customer_unique_id",
        "string(id DIV 6) AS customer_zip_code_prefix",
        "sha2(string(id DIV 6), 256) AS customer_city",
        "'AA' AS customer_state",
        "timestamp_ntz'2018-01-01' + make_dt_interval(0, 0, 0, id / 1000) AS _ingestion_time",
    )
    versions_df = history.build_address_history(customers_df)
    assert get_max_partition_rows(versions_df) < NUM_ROWS / 12
    hot_key_rows = (
        versions_df.filter("customer_id = '0'").orderBy("version_no").collect()
    )
    assert [(row.version_no, row.zip_prefix) for row in hot_key_rows] == list(
        enumerate(range(NUM_ROWS // 6), 1)
    )
    assert [row.valid_to for row in hot_key_rows] == [
        *[row.valid_from for row in hot_key_rows[1:]],
        None,
    ]


def test_chained_windows_share_one_shuffle_without_skew(spark, data_dir, plan_of):
    plan = plan_of(
        history.build_address_history(ShopTables(spark, data_dir).bronze("customers"))
    )
    assert plan.count("Exchange") == 1


def test_broadcast_if_small_respects_byte_limit(spark, large, skewed, plan_of):
    wide_df = spark.range(10).selectExpr(
        "id", "array(repeat('x', 1000)) AS `a.b`", "string(NULL)"
    )
    for limit, is_broadcast in ((11_000, True), (10_000, False)):
        joined_df = skewed.join(
            joins.broadcast_if_small(wide_df, max_bytes=limit), "id"
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_find_prunes_large_table_to_partitions_with_matching_keys(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(partitioned, "SMALL_TABLE_BYTES", 0)
    table = partitioned.PartitionedTable(
        spark, str(tmp_path / "t"), "id long, note long", "part"
    )

    def filter_by_keys(stored_df):
        return joins.semi_join(stored_df, spark.range(11, 13), "id")

    assert table.find(filter_by_keys).collect() == []
    df = spark.range(30).selectExpr("id", "-id AS note", "'p' || (id DIV 10) AS part")
    table.replace_partitions(df)
    matched_df = table.find(filter_by_keys)
    assert_same_rows(matched_df.collect(), [(11, -11, "p1"), (12, -12, "p1")])
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ = p1", plan_of(matched_df))
    assert table.find(lambda stored_df: stored_df.filter("id < 0")).collect() == []


def test_broadcast_if_small_respects_row_limit(spark, large, skewed, plan_of):
    for limit, is_broadcast in ((10, True), (9, False)):
        joined_df = skewed.join(joins.broadcast_if_small(spark.range(10), limit), "id")
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_deduplication_reduces_rows_before_shuffle(skewed, plan_of):
    for deduplicate, partial_marker in (
        (dedup.keep_greatest, "Partial"),
        (dedup.keep_least, "partial_min"),
    ):
        _, before_shuffle = plan_of(deduplicate(skewed, ["key"], ["id"])).split(
            "Exchange"
        )
        assert partial_marker in before_shuffle


def test_heavy_hitter_sketches_are_merged_in_two_levels(spark, data_dir, plan_of):
    plan = plan_of(analytics.approx_heavy_hitters(spark, data_dir))
    last_shuffle, first_shuffle = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan
    )
    assert "merger" in first_shuffle and "merger" not in last_shuffle


def test_typo_patterns_use_python_udf_only_for_accent_folding(skewed, plan_of):
    plan = plan_of(with_typo_patterns(skewed, "payload"))
    assert re.findall(r"(\w+Python) \[(\w+)", plan) == [("ArrowEvalPython", "fold")]


def test_only_date_dimension_is_broadcast_by_hint(spark, data_dir, large, plan_of):
    plan = plan_of(tables.fact_orders_unique(spark, data_dir))
    assert re.findall(r"BroadcastHashJoin \[([a-z_]+)", plan) == ["purchase_date_id"]
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_item_id)]" in plan
    assert "_ingestion" not in plan and "Python" not in plan


def test_bucketed_orders_join_item_totals_without_shuffle(
    spark, lakehouse, awkward_dir, large, plan_of
):
    bucketed_lakehouse = Lakehouse(
        spark, lakehouse.root, lakehouse.prefix, bucketed=True
    )
    refresh_silver(spark, awkward_dir, bucketed_lakehouse)
    shuffle_counts, results = [], []
    for reader in (bucketed_lakehouse, lakehouse):
        orders_df = reader.read("silver", "orders")
        items_df = reader.read("silver", "order_items")
        joined_df = gold.with_item_totals(
            gold.build_order_timeline(orders_df), items_df
        )
        orders_plan, _ = plan_of(joined_df).split("FileScan", 1)
        shuffle_counts.append(orders_plan.count("Exchange"))
        results.append(joined_df.collect())
    assert shuffle_counts == [0, 1]
    assert_same_rows(*results)


def test_report_does_not_scan_unused_tables(spark, data_dir, plan_of):
    plan = plan_of(analytics.delivery_performance_by_state(spark, data_dir))
    assert plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "report",
    [
        analytics.monthly_sales_kpis,
        analytics.orders_address_as_of,
        analytics.order_status_transitions,
        analytics.product_price_history,
        analytics.seller_scorecard,
        analytics.seller_trailing_load,
        analytics.weekday_hour_demand,
        quality.duplicate_key_audit,
        quality.duplicate_order_suspects,
        quality.price_outliers,
        quality.referential_integrity_audit,
        tables.fact_order_items,
    ],
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, data_dir, plan_of, report
):
    plan = plan_of(report(spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


def test_random_sample_is_deterministic_across_task_retries(
    spark, awkward_dir, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    shop = ShopTables(spark, awkward_dir)
    stable_dfs = (shop.orders, shop.customers, shop.items)
    flaky_dfs = [df.mapInArrow(fail_first_attempt, df.schema) for df in stable_dfs]
    expected = write_development_sample(*stable_dfs, f"{tmp_path}/steady")
    for name, sample_df in write_development_sample(
        *flaky_dfs, f"{tmp_path}/flaky"
    ).items():
        assert_same_rows(sample_df.collect(), expected[name].collect())


def test_typo_patterns_from_single_partition_are_spread_across_tasks(
    spark, monkeypatch
):
    max_partition_sizes = []

    def spy_typo_patterns(*args):
        max_partition_sizes.append(
            get_max_partition_rows(with_typo_patterns(*args).select("pattern"))
        )
        return with_typo_patterns(*args)

    monkeypatch.setattr(spelling, "PATTERNS_PER_TASK", 10_000, raising=False)
    monkeypatch.setattr(spelling, "with_typo_patterns", spy_typo_patterns)
    cities_df = spark.range(1000, numPartitions=1).selectExpr(
        "'AA' AS state", "sha2(string(id DIV 2), 256) || (id % 2) AS city", "id AS rank"
    )
    matches_df = spelling.find_best_fuzzy_match(cities_df, ["state"], "city", "rank")
    assert_same_rows(
        matches_df.collect(), [(rank + 1, rank) for rank in range(0, 1000, 2)]
    )
    assert max(max_partition_sizes) < 20_000
