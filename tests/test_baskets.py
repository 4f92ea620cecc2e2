"""Tests for basket analysis against brute-force pair counts, with two very large baskets."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from cartlake.operators.baskets import Baskets
from cartlake.operators.joins import lookup
from tests.compare import assert_same_rows
from tests.rows import create_dataframe

_rng = random.Random(2)
BASKET_CONTENTS = [
    *[set(_rng.sample(range(12), _rng.randint(1, 5))) for _ in range(60)],
    *[{2, 3, 5, 7, 9, 11}] * 2,
    set(range(600)),
    set(range(-300, 8)),
    {9000},
]
PAIR_COUNTS = Counter(
    pair for basket in BASKET_CONTENTS for pair in permutations(basket, 2)
)


@pytest.fixture(scope="module")
def baskets(spark):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(BASKET_CONTENTS)
        for item in basket
    ]
    rows += [*rows[:30], (0, None), (None, 1)]
    return Baskets(
        create_dataframe(spark, rows, "basket int, item int"), "basket", "item"
    )


def test_pair_counts_match_brute_force(baskets):
    support = Counter(item for basket in BASKET_CONTENTS for item in basket)
    expected = [
        (a, b, n, support[a], support[b]) for (a, b), n in PAIR_COUNTS.items() if n >= 2
    ]
    assert baskets.count == len(BASKET_CONTENTS)
    assert_same_rows(baskets.pairs(2).collect(), expected)


def test_frequent_itemsets_have_no_size_limit(baskets):
    itemsets = (
        items for size in range(2, 13) for items in combinations(range(12), size)
    )
    counts = {
        items: sum(basket.issuperset(items) for basket in BASKET_CONTENTS)
        for items in itemsets
    }
    expected = [(list(items), count) for items, count in counts.items() if count >= 3]
    assert max(len(items) for items, _ in expected) >= 5
    assert_same_rows(baskets.frequent_sets(3).collect(), expected)


def test_neighbor_counts_match_brute_force(baskets):
    assert_same_rows(
        baskets.neighbor_counts().collect(), Counter(a for a, _ in PAIR_COUNTS).items()
    )


def test_neighbor_counts_with_overlapping_large_baskets(spark):
    item_ranges = ((0, 300), (200, 500), (450, 750), (0, 300), (700, 1000))
    contents = [range(*bounds) for bounds in item_ranges] + [
        (0, 250, 600, 5000),
        (250, 460),
        (999, 5000),
    ]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(contents)
        for item in basket
    ]
    edges = {pair for basket in contents for pair in permutations(basket, 2)}
    actual_df = Baskets(
        create_dataframe(spark, rows, "basket int, item int"), "basket", "item"
    ).neighbor_counts()
    assert_same_rows(actual_df.collect(), Counter(a for a, _ in edges).items())


def test_neighbor_counts_avoid_pair_explosion_for_large_baskets(spark):
    df = spark.range(200_002).selectExpr(
        "id % 2 AS basket", "id DIV 2 + id % 2 AS item"
    )
    counts_df = (
        Baskets(df, "basket", "item")
        .neighbor_counts()
        .groupBy("neighbor_count")
        .count()
    )
    assert_same_rows(counts_df.collect(), [(100_000, 2), (100_001, 100_000)])


def test_pagerank_matches_reference_power_iteration(baskets):
    out_weights = Counter()
    for (item, _), weight in PAIR_COUNTS.items():
        out_weights[item] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(3):
        next_scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (source, target), weight in PAIR_COUNTS.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    assert_same_rows(baskets.pagerank(3, 0.85).collect(), scores.items())


def test_pagerank_does_not_shuffle_small_baskets_every_iteration(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id DIV 3 AS basket", "id % 50 AS item")
    ring_baskets = Baskets(df, "basket", "item")
    shuffled_row_counts = []

    def lookup_spy(input_df, *args):
        shuffled_row_counts.append(input_df.count())
        return lookup(input_df, *args)

    monkeypatch.setattr("cartlake.operators.baskets.lookup", lookup_spy)
    assert_same_rows(
        ring_baskets.pagerank(3, 0.85).collect(), [(item, 1 / 50) for item in range(50)]
    )
    assert sum(shuffled_row_counts) < 3000


def test_pagerank_is_unchanged_above_broadcast_threshold(baskets, monkeypatch):
    expected = baskets.pagerank(2, 0.85).collect()
    monkeypatch.setattr("cartlake.operators.baskets.BROADCAST_BYTES", 0)
    assert_same_rows(baskets.pagerank(2, 0.85).collect(), expected)
