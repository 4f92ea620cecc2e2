"""Tests that updates to stored tables shuffle little more than the affected rows."""

import pytest

from cartlake.incremental.fact_store import IncrementalFact
from cartlake.incremental.retraction import RetractableLayers
from cartlake.incremental.silver_store import SilverStore
from cartlake.jobs.layers import refresh_gold, refresh_silver
from cartlake.jobs.retention import erase_inactive_shoppers
from cartlake.operators import joins, sieve
from cartlake.operators.sieve import Sieve
from cartlake.plans import silver
from tests.compare import assert_same_rows
from tests.rows import bronze, customer, holiday, item, order

IDS = [f"k{n}" for n in range(2000)]
FEW_ROWS_THRESHOLD = len(IDS) / 10


@pytest.fixture
def shuffled(monkeypatch):
    """Record the input row counts of filtering joins and deduplication."""
    row_counts = []
    original_lookup = joins.lookup
    original_winners = silver.SilverTableSpec.winners

    def track_row_count(df):
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(
        joins, "lookup", lambda df, *args: original_lookup(track_row_count(df), *args)
    )
    monkeypatch.setattr(
        silver.SilverTableSpec,
        "winners",
        lambda self, df: original_winners(self, track_row_count(df)),
    )
    return row_counts


@pytest.mark.parametrize(
    ("words", "most_caught"), [(sieve.MAX_WORDS, 1300), (20, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    bloom_filter = Sieve.of(
        spark.range(1000).selectExpr("int(nullif(id, 0)) AS id"), ["id"]
    )
    candidates = bloom_filter.caught(df).collect()
    unmatched = bloom_filter.passed(df).collect()
    assert {None, *range(1, 1000)} <= {row.id for row in candidates} and len(
        candidates
    ) <= most_caught
    assert_same_rows(candidates + unmatched, df.collect())


def test_merge_shuffles_only_conflicting_keys(spark, tmp_path, shuffled):
    table = SilverStore(spark, str(tmp_path / "orders"), silver.ORDERS)
    first_batch = [*map(order, IDS), order("k1", purchased="2019-01-01"), order(None)]
    second_batch = [
        *[order(f"new {key}") for key in IDS],
        order("k2", purchased="2019-01-01"),
    ]
    for batch in (first_batch, second_batch):
        table.merge(bronze(spark, "orders", batch))
    assert max(shuffled) < FEW_ROWS_THRESHOLD
    rebuilt_df = silver.ORDERS.build(
        bronze(spark, "orders", first_batch + second_batch)
    )
    assert_same_rows(table.read().collect(), rebuilt_df.collect())


def create_shop_tables(spark, ids, price="10", **options):
    """Create one bronze order, customer and item per ID. Higher-priced items win deduplication."""
    rows_by_table = {
        "orders": [order(key, key, **options) for key in ids],
        "customers": [customer(key, key, **options) for key in ids],
        "order_items": [
            item(key, ship_by=f"20{price}", price=price, **options) for key in ids
        ],
    }
    return {name: bronze(spark, name, rows) for name, rows in rows_by_table.items()}


def collect_batch_changes(fact, batch_id):
    changed_df = fact.read_with_changes(batch_id).filter("change != 'unchanged'")
    return changed_df.select("order_id", "goods_value", "change").collect()


def test_small_batch_avoids_full_table_shuffle(spark, tmp_path, shuffled):
    empty_holidays_df = silver.HOLIDAYS.build(bronze(spark, "holidays", []))
    fact = IncrementalFact(spark, str(tmp_path), empty_holidays_df)
    fact.apply(create_shop_tables(spark, IDS), 0)
    shuffled.clear()
    fact.apply(create_shop_tables(spark, ["k1", "new"], price="20"), 1)
    assert max(shuffled) < FEW_ROWS_THRESHOLD
    assert_same_rows(
        collect_batch_changes(fact, 1),
        [("k1", 20.0, "updated"), ("new", 20.0, "inserted")],
    )


def test_small_retraction_avoids_full_table_shuffle(spark, tmp_path, shuffled):
    empty_holidays_df = silver.HOLIDAYS.build(bronze(spark, "holidays", []))
    layers = RetractableLayers(spark, str(tmp_path), empty_holidays_df)
    good_load = create_shop_tables(spark, IDS)
    bad_load = create_shop_tables(spark, ["k1", "new"], price="20", loaded="2018-06-15")
    layers.load_months(
        {name: good_load[name].union(bad_load[name]) for name in good_load}, 0
    )
    shuffled.clear()
    layers.retract("2018-06-01", "2018-07-01", 1)
    assert max(shuffled) < FEW_ROWS_THRESHOLD
    expected = [("k1", 10.0, "updated"), ("new", None, "deleted")]
    assert_same_rows(collect_batch_changes(layers.fact, 1), expected)


def test_silver_refresh_and_erasure_shuffle_only_duplicate_and_erased_keys(
    spark, lakehouse, shuffled
):
    bronze_tables = {
        **create_shop_tables(spark, IDS),
        "holidays": bronze(spark, "holidays", [holiday("2018-01-01")]),
    }
    inactive_rows = {
        "orders": [order("old", "old", purchased="2016-01-01")],
        "customers": [customer("old")],
    }
    for name, df in bronze_tables.items():
        lakehouse.replace(
            "bronze",
            name,
            df.union(bronze(spark, name, inactive_rows.get(name, []) * 2)),
        )
    refresh_silver(lakehouse, lakehouse)
    refresh_gold(lakehouse, lakehouse)
    erased_df = erase_inactive_shoppers(lakehouse, "2017-01-01")
    assert erased_df.drop("last_purchase_date").collect() == [("old", 2, 1)]
    assert lakehouse.read("bronze", "customers").count() == len(IDS)
    assert max(shuffled) < FEW_ROWS_THRESHOLD
