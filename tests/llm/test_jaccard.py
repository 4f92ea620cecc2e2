import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cartlake.llm import jaccard
from cartlake.llm.arrays import lengths_to_offsets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
)


def shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(rows, shingle_size, threshold):
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x
        and y
        and len(x & y) >= Fraction(str(threshold)) * (len(x) + len(y) - len(x & y))
    }


def brute_force_groups(rows, shingle_size, threshold):
    components = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in brute_force_similar_pairs(rows, shingle_size, threshold):
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return Counter(
        (doc_id, len(shingles(text, shingle_size)), components[doc_id])
        for doc_id, text in rows
    )


def generate_near_duplicates(n_groups, n_copies):
    """Generate chains of near-duplicates by making small edits to earlier texts."""
    rng, texts = random.Random(1), []
    for group_id in range(n_groups):
        members = [generate_text(group_id, rng.choice([2, 12, 60, 90])).split()]
        for _ in range(n_copies):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "Y", "y"], k=rng.randint(0, 2)
            )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_across_tiles_and_passes(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    monkeypatch.setattr(jaccard, "PROBES_PER_PASS", (1, 64))
    rows = generate_near_duplicates(8, 30) + EDGE_CASE_ROWS
    rows += [
        (907, LONG_TEXT + " more"),
        (908, "ONE"),
        (908, "É"),
        (909, "É"),
        (910, "é"),
    ]
    result_df = jaccard.find_near_duplicate_groups(
        documents(spark, rows), words=3, threshold=0.9
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_groups(rows, 3, 0.9)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(6, 25)
    # A Jaccard similarity of 8/10 is exactly at the threshold, and 8/11 is below it.
    rows += [(500 + extra, generate_text("edge", 12 + extra)) for extra in (0, 2, 3)]
    pairs_df, members_df = jaccard.find_similar_pairs(documents(spark, rows))
    min_ids = {shingles(text, 5) or doc_id: doc_id for doc_id, text in reversed(rows)}
    assert dict(members_df.collect()) == {
        n: min_ids[shingles(text, 5) or n] for n, text in rows
    }
    expected = brute_force_similar_pairs(
        [row for row in rows if row[0] in min_ids.values()], 5, 0.8
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert (500, 502) in expected and (500, 503) not in expected


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    compared_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        compared_pairs.extend(pairs.select("a", "b").collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    words = generate_text(0, 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"w{n}", *words[n % 200 :]]))
        for n in range(3000)
    ]
    result_df = jaccard.find_near_duplicate_groups(documents(spark, rows))
    assert {row.component_id for row in result_df.collect()} == {0}
    assert len(compared_pairs) == len(set(compared_pairs)) < 20 * len(rows)


def test_duplicate_rows_are_compared_once_and_all_returned(spark, monkeypatch):
    set_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, sets, threshold):
        set_counts.append(sets.count())
        return original_verify(pairs, sets, threshold)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    text = generate_text(0, 100)
    rows = [(1, text), (2, f"{text} more"), (2, None), (None, text), (None, "")]
    corpus_df = documents(spark, rows).selectExpr("*", "explode(sequence(1, 20000))")
    result_df = jaccard.find_near_duplicate_groups(corpus_df)
    expected = [(1, 96, 1), (2, 97, 1), (2, 0, 1), (None, 96, None), (None, 0, None)]
    assert set(result_df.groupBy(result_df.columns).count().collect()) == {
        (*row, 20_000) for row in expected
    }
    assert set_counts == [len(rows)]


def test_skewed_doc_ids_avoid_all_pairs_comparison(spark, monkeypatch):
    def verify_with_size_check(pairs, sets, threshold, verify=jaccard._verify_cell):
        assert len(sets) <= min(2 * len(pairs), 1000)
        return verify(pairs, sets, threshold)

    monkeypatch.setattr(jaccard, "_verify_cell", verify_with_size_check)
    texts = [generate_text(n, 30) for n in range(2000)]
    rows = [(1, text) for text in texts] + [(2, f"{text} more") for text in texts]
    rows += [(3, f"just {texts[7]}"), (4, generate_text("alone", 30))]
    result_df = jaccard.find_near_duplicate_groups(documents(spark, rows))
    expected = {(1, 26, 1): 2000, (2, 27, 1): 2000, (3, 27, 1): 1, (4, 26, 4): 1}
    assert Counter(map(tuple, result_df.collect())) == expected


def test_suffix_filter_prunes_without_underestimating_overlap():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40))) for _ in range(40)]
    a, b = np.array(list(combinations(range(40), 2))).T
    ranks = np.concatenate(sets)
    offsets = lengths_to_offsets([len(rank_set) for rank_set in sets])
    overlaps = [len(set(sets[x]) & set(sets[y])) for x, y in zip(a, b)]
    upper_bounds = jaccard._suffix_overlap_upper_bounds(ranks, offsets, a, b)
    assert jaccard._compute_overlaps(ranks, offsets, a, b).tolist() == overlaps
    assert (upper_bounds >= overlaps).all()
    assert (
        upper_bounds < np.minimum(np.diff(offsets)[a], np.diff(offsets)[b])
    ).mean() > 0.5


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_shingles(spark, rows):
    result_df = jaccard.find_near_duplicate_groups(documents(spark, rows))
    assert sorted(result_df.collect()) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
