"""Tests that incremental updates match a full rebuild and rewrite only changed partitions."""

from collections import Counter

import pytest

from cartlake.incremental import compaction
from cartlake.incremental.fact_store import IncrementalFact, MonthlyFact
from cartlake.incremental.publishing import AuditedTable
from cartlake.incremental.retraction import RetractableLayers
from cartlake.incremental.silver_store import CurrentOrders, SilverStore
from cartlake.jobs.queries import stratified_related_sample
from cartlake.plans import gold, silver
from cartlake.plans.shop import ShopTables
from cartlake.quality.quarantine import split_items
from cartlake.quality.rules import Rule
from cartlake.sources import partitioned
from cartlake.sources.inputs import read_bronze, table_path
from cartlake.sources.partitioned import KeyedTable
from tests.compare import assert_same_rows
from tests.rows import at, bronze, customer, get_parquet_mtimes, item, order
from tests.test_layers import write_small_dataset


@pytest.fixture(params=[partitioned.SMALL_TABLE_BYTES, 0], ids=["small", "large"])
def any_table_size(request, monkeypatch):
    monkeypatch.setattr(partitioned, "SMALL_TABLE_BYTES", request.param)


def test_merge_rewrites_only_superseded_rows_and_their_partitions(
    spark, tmp_path, any_table_size
):
    table = SilverStore(spark, str(tmp_path / "orders"), silver.ORDERS)
    first_batch = [
        order("kept", purchased="sem data", loaded="2017-01-01"),
        order("beaten", purchased="2017-02-01", loaded="2017-02-01"),
        order("at rest", loaded="2017-03-01"),
    ]
    second_batch = [
        order(order_id, "c2", purchased="2018-01-01")
        for order_id in ("kept", "beaten", "new")
    ]
    table.merge(bronze(spark, "orders", first_batch))
    january_mtimes = get_parquet_mtimes(tmp_path / "orders" / "load_month=2017-01")
    march_mtimes = get_parquet_mtimes(tmp_path / "orders" / "load_month=2017-03")
    table.merge(bronze(spark, "orders", second_batch))
    merged_mtimes = get_parquet_mtimes(tmp_path / "orders")
    for replayed_batch in ([], second_batch, first_batch):
        table.merge(bronze(spark, "orders", replayed_batch))
    assert get_parquet_mtimes(tmp_path / "orders") == merged_mtimes
    assert (
        get_parquet_mtimes(tmp_path / "orders" / "load_month=2017-01") == january_mtimes
    )
    expected = [("kept", "c1"), ("beaten", "c2"), ("at rest", "c1"), ("new", "c2")]
    assert_same_rows(table.read().select("order_id", "customer_id").collect(), expected)
    assert (
        get_parquet_mtimes(tmp_path / "orders" / "load_month=2017-03") == march_mtimes
    )


def test_merge_resolves_only_keys_in_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id bigint", "part", ["id"])
    resolved_ids = []

    def resolve(candidates_df):
        resolved_ids.extend(row.id for row in candidates_df.collect())
        return candidates_df.distinct()

    table.replace_partitions(spark.range(100).selectExpr("id", "'a' AS part"))
    table.merge(spark.range(99, 101).selectExpr("id", "'a' AS part"), resolve)
    assert sorted(resolved_ids) == [99, 99, 100] and table.read().count() == 101


def test_retraction_restores_superseded_rows(spark, tmp_path):
    bad_load_date = "2018-06-15"
    rows_by_dataset = {
        "orders": [
            order("gone", loaded=bad_load_date),
            order("amended", loaded="2018-06-01"),
            order(
                "amended",
                status="canceled",
                purchased="2018-06-01",
                loaded=bad_load_date,
            ),
            *[
                order("resent", loaded=load_date)
                for load_date in (bad_load_date, "2018-06-20")
            ],
            order("located", "c2"),
            order("at rest", purchased="2017-01-01"),
        ],
        "customers": [
            customer("c1"),
            customer("c2", loaded=bad_load_date),
            customer(None, loaded=bad_load_date),
        ],
        "order_items": [
            item("amended"),
            item("amended", ship_by="2019", price="9", loaded=bad_load_date),
        ],
    }
    empty_holidays_df = silver.HOLIDAYS.build(bronze(spark, "holidays", []))
    layers = RetractableLayers(spark, str(tmp_path), empty_holidays_df)
    layers.load_months(
        {name: bronze(spark, name, rows) for name, rows in rows_by_dataset.items()}, 0
    )
    unaffected_mtimes = get_parquet_mtimes(
        tmp_path / "fact_orders" / "purchase_month=2017-01"
    )
    layers.retract(bad_load_date, "2018-06-20", 1)
    expected = [
        ("gone", None, None, None, "deleted"),
        ("amended", "delivered", "AA", 11.0, "updated"),
        ("resent", "delivered", "AA", 0.0, "unchanged"),
        ("located", "delivered", None, 0.0, "updated"),
        ("at rest", "delivered", "AA", 0.0, "unchanged"),
    ]
    columns = ("order_id", "status_id", "customer_state", "total_value", "change")
    assert_same_rows(
        layers.fact.read_with_changes(1).select(*columns).collect(), expected
    )
    for name, rows in rows_by_dataset.items():
        remaining_rows = [row for row in rows if row[-1] != at(bad_load_date)]
        assert_same_rows(
            layers.bronze[name].read().drop("load_month").collect(), remaining_rows
        )
    assert (
        get_parquet_mtimes(tmp_path / "fact_orders" / "purchase_month=2017-01")
        == unaffected_mtimes
    )
    mtimes_after_retraction = get_parquet_mtimes(tmp_path)
    layers.retract(bad_load_date, "2018-06-20", 1)
    assert get_parquet_mtimes(tmp_path) == mtimes_after_retraction


def test_out_of_order_upsert_does_not_overwrite_newer_record(spark, tmp_path):
    table = CurrentOrders(spark, str(tmp_path / "orders"))
    table.upsert(
        bronze(spark, "orders", [order("o", status=None, loaded="2018-05-01")])
    )
    table.upsert(
        bronze(
            spark, "orders", [order("o", purchased="2019-01-01", loaded="2018-01-01")]
        )
    )
    actual = (
        table.read()
        .select("order_status", "first_loaded_at", "last_loaded_at")
        .collect()
    )
    assert actual == [(None, at("2018-01-01"), at("2018-05-01"))]


def test_late_arriving_items_and_customers_update_fact_table(
    spark, tmp_path, any_table_size
):
    empty_holidays_df = silver.HOLIDAYS.build(bronze(spark, "holidays", []))
    fact = IncrementalFact(spark, str(tmp_path), empty_holidays_df)
    first_batch = {
        "orders": [
            order("resent"),
            order("revised"),
            order("located", "c2"),
            order("moved", purchased="2016-01-01"),
            order("at rest", purchased="2017-01-01"),
        ],
        "customers": [customer("c1")],
        "order_items": [item("resent"), item("revised"), item("early")],
    }
    second_batch = {
        "orders": [order("resent"), order("early"), order("moved")],
        "customers": [customer("c2", state="BB")],
        "order_items": [
            item("revised", ship_by="2018-04-01", price="20"),
            item("orphan"),
        ],
    }

    def apply_batch(batch, batch_id):
        fact.apply(
            {name: bronze(spark, name, rows) for name, rows in batch.items()}, batch_id
        )

    apply_batch(first_batch, 0)
    unaffected_mtimes = get_parquet_mtimes(
        tmp_path / "fact_orders" / "purchase_month=2017-01"
    )
    apply_batch(second_batch, 1)
    apply_batch(second_batch, 1)
    expected = [
        ("resent", "AA", 11.0, "unchanged"),
        ("revised", "AA", 21.0, "updated"),
        ("located", "BB", 0.0, "updated"),
        ("moved", "AA", 0.0, "updated"),
        ("at rest", "AA", 0.0, "unchanged"),
        ("early", "AA", 11.0, "inserted"),
    ]
    actual_df = fact.read_with_changes(1).select(
        "order_id", "customer_state", "total_value", "change"
    )
    assert_same_rows(actual_df.collect(), expected)
    assert (
        get_parquet_mtimes(tmp_path / "fact_orders" / "purchase_month=2017-01")
        == unaffected_mtimes
    )


def test_empty_backfill_clears_only_target_partition(spark, tmp_path):
    fact_df = gold.fact_orders_unique(
        ShopTables(spark, write_small_dataset(tmp_path / "data")).order_details
    )
    table = MonthlyFact(spark, str(tmp_path / "fact"))
    table.write(fact_df)
    undated_mtimes = get_parquet_mtimes(tmp_path / "fact" / "purchase_month=undated")
    table.backfill(fact_df.limit(0), "2018-01")
    expected = [("o3", "undated"), ("o4", "2000-04")]
    assert_same_rows(
        table.read().select("order_id", "purchase_month").collect(), expected
    )
    assert (
        get_parquet_mtimes(tmp_path / "fact" / "purchase_month=undated")
        == undated_mtimes
    )
    with pytest.raises(ValueError):
        table.backfill(fact_df, "../2018-01")


def test_readers_see_only_versions_that_passed_audit(spark, tmp_path):
    table = AuditedTable(
        spark, str(tmp_path), "id bigint", [Rule("positive", "t", "id < 0")]
    )
    assert not table.submit(spark.range(0)).passed and table.read().isEmpty()
    assert table.submit(spark.range(2)).passed
    snapshot_df = table.read()
    assert table.submit(spark.range(-2, 5)).violations == 2
    with pytest.raises(Exception, match="stopped"):
        table.submit(
            spark.range(3).selectExpr("IF(id = 2, raise_error('stopped'), id) AS id")
        )
    assert table.read().count() == 2
    assert table.submit(spark.range(4)).passed
    assert (table.read().count(), snapshot_df.count()) == (4, 2)


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, awkward_dir, tmp_path
):
    source = table_path(awkward_dir, "raw_order_items")
    target = str(tmp_path / "compacted")
    rows = spark.read.parquet(source).collect()
    counts_by_month = Counter(f"{row._ingestion_time:%Y-%m}" for row in rows)
    for target_bytes, expected_max_files in ((1000, range(2, 30)), (2**28, [1])):
        compacted_df = compaction.compact(spark, source, target, target_bytes)
        assert_same_rows(compacted_df.drop("load_month").collect(), rows)
        layout = compaction.layout(compacted_df).collect()
        assert {
            partition.load_month: partition.row_count for partition in layout
        } == counts_by_month
        assert sum(partition.data_file_count for partition in layout) == len(
            get_parquet_mtimes(target)
        )
        assert (
            max(partition.data_file_count for partition in layout) in expected_max_files
        )
    with pytest.raises(ValueError, match="apart"):
        compaction.compact(spark, target, f"{target}/inside")


def test_every_item_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    items_df = read_bronze(spark, awkward_dir, "order_items")
    accepted_df, quarantined_df = split_items(items_df, str(tmp_path / "judged"))
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")).collect(), items_df.collect()
    )


def test_dev_sample_is_stratified_and_preserves_referential_integrity(
    spark, awkward_dir, tmp_path
):
    shop = ShopTables(spark, awkward_dir)
    sampled_orders = stratified_related_sample(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    orders = shop.order_details.select(
        "order_id", "customer_id", "customer_state", "item_count"
    )
    orders = orders.collect()
    assert set(sampled_orders) <= set(orders)
    stratum_sizes = Counter(row.customer_state for row in orders)
    expected_sizes = {state: -(-size // 10) for state, size in stratum_sizes.items()}
    assert Counter(row.customer_state for row in sampled_orders) == expected_sizes
    related_tables = (
        ("customers", shop.customers, "customer_id"),
        ("order_items", shop.items, "order_id"),
    )
    for name, full_df, join_key in related_tables:
        sampled_keys = {row[join_key] for row in sampled_orders}
        expected = [row for row in full_df.collect() if row[join_key] in sampled_keys]
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}").collect(), expected)
