"""Test generic operators against brute-force references on data with nulls, ties and a hot key."""

import random
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import desc, expr, lit

from cartlake.operators import dedup, joins, sampling, windows
from cartlake.operators.components import connected_components
from cartlake.operators.quantiles import exact_median
from cartlake.operators.sampling import take_ordered, stratified_sample
from cartlake.operators.sessions import sessionize
from cartlake.operators.shaping import cast_columns_to_string, build_date_spine
from cartlake.operators.spelling import find_best_fuzzy_match
from cartlake.session import session_settings
from tests.compare import assert_same_rows
from tests.rows import at, create_dataframe

KEYS = ("hot", "hot", "hot", "a", "b", "c", "", "é", None)
EVENTS_SCHEMA = "key string, time timestamp_ntz, id int"


@pytest.fixture
def dice():
    return random.Random(1)


def generate_random_events(rng, count):
    """Generate random events on a five-minute grid around midnight on three consecutive nights."""
    start = at("2017-10-13 23:00")
    return [
        (
            rng.choice(KEYS),
            start + timedelta(rng.randrange(3), 300 * rng.randrange(24)),
            event_id,
        )
        for event_id in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def nulls_last_key(value):
    return (value is None, value or 0)


@pytest.mark.parametrize(
    "keep, sign", [(dedup.keep_greatest, -1), (dedup.keep_least, 1)]
)
def test_dedup_does_not_depend_on_order_or_partitioning(spark, dice, keep, sign):
    values = (1, 2, 3, None)
    rows = [
        (dice.choice(KEYS), dice.choice(values), dice.choice(values)) for _ in range(60)
    ]
    rows += [("only nulls", None, None)] * 2

    def sort_key(row):
        return nulls_last_key(row[0] and sign * row[0]), nulls_last_key(row[1])

    expected = [
        (key, *min(group, key=sort_key)) for key, group in group_by_key(rows).items()
    ]
    for num_partitions in (1, 5):
        dice.shuffle(rows)
        df = create_dataframe(spark, rows, "key string, rank int, tie int").repartition(
            num_partitions
        )
        assert_same_rows(keep(df, ["key"], ["rank"]).collect(), expected)


def test_drop_local_duplicates_preserves_distinct_rows(spark):
    rows = [("a", None)] * 50 + [("a", ""), (None, None), (None, None)]
    deduplicated = dedup.drop_local_duplicates(
        create_dataframe(spark, rows, "x string, y string").coalesce(1)
    ).collect()
    assert set(deduplicated) == set(rows) and len(deduplicated) < len(rows) / 2


def test_semi_and_anti_joins_do_not_duplicate_rows_or_match_null_keys(spark):
    left_df = create_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 2), ("A", 3), (None, 4)], "key string, id int"
    )
    right_df = create_dataframe(
        spark, [("a", 2), ("a", 2), (None, None)], "key string, id int"
    )
    assert_same_rows(
        joins.semi_join(left_df, right_df, "key").collect(), [("a", 1)] * 2
    )
    unmatched = joins.anti_join(left_df, right_df, "key")
    assert_same_rows(unmatched.collect(), [("b", 2), ("A", 3), (None, 4)])
    matched_any = joins.semi_join_any(left_df, {"key": right_df, "id": right_df})
    assert_same_rows(matched_any.collect(), [("a", 1), ("a", 1), ("b", 2)])


def test_running_totals_span_buckets(spark, dice):
    rows = [
        (dice.choice(KEYS), position, dice.randint(-5, 5)) for position in range(150)
    ]
    expected = [
        (
            key,
            position,
            value,
            sum(v for p, v in group if p <= position),
            sum(v for _, v in group),
        )
        for key, group in group_by_key(rows).items()
        for position, value in group
    ]
    df = create_dataframe(spark, rows, "key string, place int, value int")
    bucket = expr("place DIV 7")
    totals = windows.with_running_totals(
        df, ["key"], ["place"], bucket, {"sum": "value"}
    )
    assert_same_rows(totals.collect(), expected)


def test_running_totals_over_ranges(spark):
    df = spark.range(300, numPartitions=4)
    ranked = windows.with_running_totals_by_range(df, [desc("id")], {"rank": lit(1)})
    assert_same_rows(ranked.collect(), [(n, 300 - n, 300) for n in range(300)])


@pytest.mark.parametrize(
    "whole_rows", [0, 25, 1000], ids=["all cut", "some cut", "none cut"]
)
def test_lag_lead_and_running_totals_span_buckets(spark, dice, whole_rows):
    values = (None,) * 20 + (1, 2, 3, 4)
    rows = [
        (dice.choice(KEYS), position, dice.choice(values)) for position in range(200)
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        for row_number, (position, value) in enumerate(group, 1):
            preceding = [v for p, v in group if p < position and v is not None] or [
                None
            ]
            following = [v for p, v in group if p > position and v is not None] or [
                None
            ]
            expected.append(
                (
                    key,
                    position,
                    value,
                    preceding[-1],
                    following[0],
                    row_number,
                    len(group),
                )
            )
    window_args = ["key"], ["place"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = create_dataframe(spark, rows, "key string, place int, value int")
        df = windows.bucket_large_groups(df, *window_args, whole_rows)
    hot_key_bucket_count = (
        df.filter("key = 'hot'").select(windows.BUCKET_COLUMN).distinct().count()
    )
    assert (hot_key_bucket_count > 1) == (whole_rows < 1000)
    df = windows.with_previous(df, *window_args, "before", "value")
    df = windows.with_next(df, *window_args, "after", "value")
    df = windows.with_running_totals(
        df, *window_args, windows.BUCKET_COLUMN, {"number": lit(1)}
    )
    assert_same_rows(df.collect(), expected)


def test_top_n_per_group(spark, dice):
    rows = [(dice.choice(KEYS), value) for value in range(40)]
    expected = [
        (key, value, rank)
        for key, group in group_by_key(rows).items()
        for rank, (value,) in enumerate(sorted(group, reverse=True)[:3], 1)
    ]
    df = create_dataframe(spark, rows, "key string, n int")
    actual = windows.top_n_per_group(df, ["key"], [desc("n")], 3, "no")
    assert_same_rows(actual.collect(), expected)


def test_as_of_join(spark, dice):
    rows = [*generate_random_events(dice, 120), ("hot", None, -1)]
    versions = {
        (key, time): version for key, time, version in generate_random_events(dice, 25)
    }

    def get_version_as_of(key, time):
        start_times = [
            start
            for version_key, start in versions
            if version_key == key and time and start <= time
        ]
        return (
            versions[key, max(start_times)] if start_times and key is not None else None
        )

    versions_df = create_dataframe(
        spark,
        [(*key_and_start, version) for key_and_start, version in versions.items()],
        "key string, start timestamp_ntz, version int",
    )
    joined = windows.as_of_join(
        create_dataframe(spark, rows, EVENTS_SCHEMA),
        versions_df,
        "key",
        "time",
        "start",
    )
    assert_same_rows(
        joined.collect(), [(*row, get_version_as_of(*row[:2])) for row in rows]
    )


def test_find_successors_within_matches_across_midnight(spark, dice):
    rows = generate_random_events(dice, 150)
    expected = [
        (later[1], earlier[1], (later[0] - earlier[0]).total_seconds())
        for group in map(sorted, group_by_key(rows).values())
        for earlier, later in zip(group, group[1:])
        if later[0] - earlier[0] <= timedelta(0, 600)
    ]
    actual = windows.find_successors_within(
        create_dataframe(spark, rows, EVENTS_SCHEMA), ["key"], "time", "id", 600
    )
    assert_same_rows(
        actual.select("id", "previous_id", "seconds_apart").collect(), expected
    )


def test_sessions_end_only_when_gap_exceeds_timeout(spark, dice):
    rows = generate_random_events(dice, 150)
    expected = []
    for key, group in group_by_key(rows).items():
        sessions = []
        for time, _ in sorted(group):
            if not sessions or time - sessions[-1][-1] > timedelta(0, 600):
                sessions.append([])
            sessions[-1].append(time)
        expected += [(key, times[0], times[-1], len(times)) for times in sessions]
    assert_same_rows(
        sessionize(
            create_dataframe(spark, rows, EVENTS_SCHEMA), "key", "time", 600
        ).collect(),
        expected,
    )
    initial_sessions = sessionize(
        create_dataframe(spark, rows[:100], EVENTS_SCHEMA), "key", "time", 600
    )
    merged_sessions = sessionize(
        create_dataframe(spark, rows[100:], EVENTS_SCHEMA),
        "key",
        "time",
        600,
        initial_sessions,
    )
    assert_same_rows(merged_sessions.collect(), expected)


def test_exact_median(spark, dice):
    values = (-3.0, 0.0, 0.5, 10.0, 10.01, 10.02, 1e9, None)
    rows = [(dice.choice(KEYS), dice.choice(values)) for _ in range(90)] + [
        ("one", 4.0)
    ]
    non_null_groups = group_by_key(row for row in rows if row[1] is not None)
    expected = [
        (key, len(g), statistics.median(v for (v,) in g))
        for key, g in non_null_groups.items()
    ]
    actual = exact_median(
        create_dataframe(spark, rows, "key string, value double"), ["key"], "value"
    )
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("mergeable", [0, 10**6], ids=["numbered", "merged"])
def test_take_ordered(spark, monkeypatch, mergeable):
    monkeypatch.setattr(sampling, "_MERGEABLE_ROWS", mergeable)
    df = spark.range(100, numPartitions=50)
    assert [n for (n,) in take_ordered(df, [desc("id")], 3).collect()] == [99, 98, 97]
    assert take_ordered(df, ["id"], None) is df


def test_stratified_sample_is_exact_and_deterministic(spark):
    sizes = {"a": 30, "b": 31, "c": 1, None: 700}
    rows = [(key, f"{key}{n}") for key, size in sizes.items() for n in range(size)]

    def draw_sample(rows, seed):
        df = create_dataframe(spark, rows, "stratum string, id string")
        return set(stratified_sample(df, "stratum", "id", 0.1, seed).collect())

    sample = draw_sample(rows, 1)
    assert Counter(key for key, _ in sample) == {"a": 3, "b": 4, "c": 1, None: 70}
    assert sample == draw_sample(rows[::-1], 1) != draw_sample(rows, 2)


def test_fuzzy_match_finds_typo_anywhere_in_long_string(spark):
    text = "".join(map(str, range(1000)))
    variants = [
        text[:n] + "é" + text[n + num_replaced :]
        for n in (0, 1023, 1024, 2890)
        for num_replaced in (0, 1)
    ]
    rows = [
        ("AA", spelling, rank)
        for rank, spelling in enumerate([text, *variants, f"x{text}x"])
    ]
    df = create_dataframe(spark, rows, "state string, city string, rank int")
    actual = find_best_fuzzy_match(df, ["state"], "city", "rank")
    assert_same_rows(actual.collect(), [(rank, 0) for rank in range(1, 9)])


def test_cast_columns_to_string_handles_special_characters_in_names(spark):
    df = spark.range(1).selectExpr(
        "-5 AS `a.b`", "CAST(NULL AS INT) AS `c d`", "true AS `e``f`"
    )
    actual = cast_columns_to_string(df)
    assert actual.columns == df.columns and actual.collect() == [("-5", None, "true")]


def test_date_spine_is_empty_when_all_dates_are_null(spark):
    assert build_date_spine(
        create_dataframe(spark, [(None,)], "day date"), "day"
    ).isEmpty()


def test_connected_components_on_long_chain_star_and_cycle(spark, dice):
    chain = dice.sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, n) for n in range(200, 299)],
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    edges += [(7, 7), (8, None), (2, 1)]
    expected = [(n, n // 100 * 100) for n in range(100, 300)] + [(1, 1), (2, 1), (3, 1)]
    actual = connected_components(
        create_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(actual.collect(), expected)


def test_fuzzy_match_returns_best_rank_within_one_edit(spark, dice):
    words = {
        "".join(dice.choices("abé\U0001f600", k=dice.randrange(5))) for _ in range(90)
    }
    words = dice.sample(
        sorted(words | {"e\u0301", "x" * 3000, "x" * 2999 + "y"}), len(words) + 3
    )

    def strip_accents(word):
        decomposed = unicodedata.normalize("NFD", word)
        return "".join(char for char in decomposed if not unicodedata.combining(char))

    def is_within_one_edit(first, second):
        short, long = sorted((strip_accents(first), strip_accents(second)), key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) <= 1
        return any(long[:n] + long[n + 1 :] == short for n in range(len(long)))

    rows = [(rank % 2, word, rank) for rank, word in enumerate(words)]
    best_ranks = {
        r: min(r2 for g2, w2, r2 in rows if g == g2 and is_within_one_edit(w, w2))
        for g, w, r in rows
    }
    df = create_dataframe(spark, rows, "key int, word string, rank int")
    actual = find_best_fuzzy_match(df, ["key"], "word", "rank").collect()
    assert_same_rows(
        actual,
        [
            (rank, best_rank)
            for rank, best_rank in best_ranks.items()
            if best_rank < rank
        ],
    )
