import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartlake.llm import mixing
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, uses_python_workers

SCHEMA = "doc_id long, source string, lang string, topic string, n long"


def run_mixing(spark, rows, targets, fraction, **options):
    marginals = [(col(name), target) for name, target in targets.items()]
    corpus_df = documents(spark, rows, SCHEMA)
    return mixing.mix_to_targets(corpus_df, marginals, col("n"), fraction, **options)


def compute_category_shares(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n * weight_fn(row)
    return {category: total / totals.total() for category, total in totals.items()}


def test_expected_and_sampled_marginals_match_targets(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        rows.append((doc_id, source, lang, rng.choice("xxyz"), rng.randint(1, 99)))
    targets = {"source": {"web": 0.4}, "lang": {"en": 0.6, "de": 0.4}, "topic": 0.0}
    result_df = run_mixing(spark, rows, targets, 0.4)
    result_rows = result_df.collect()
    expected_shares = {
        "source": {"web": 0.4, "books": 0.45, None: 0.15},
        "lang": targets["lang"],
        "topic": dict.fromkeys("xyz", 1 / 3),
    }
    for name, shares in expected_shares.items():
        assert compute_category_shares(
            result_rows, name, lambda row: row.probability
        ) == pytest.approx(shares, abs=0.005)
        assert compute_category_shares(
            result_rows, name, lambda row: row.kept
        ) == pytest.approx(shares, abs=0.02)
    total = sum(row.n for row in result_rows)
    assert sum(row.n * row.probability for row in result_rows) == pytest.approx(
        0.4 * total, 1e-3
    )
    assert not uses_python_workers(result_df)


@pytest.mark.parametrize("few_cells", [100, 0])
def test_both_plans_match_iterative_proportional_fitting(spark, monkeypatch, few_cells):
    monkeypatch.setattr(mixing, "FEW_CELLS", few_cells)
    table = np.array([[60.0, 20.0], [15.0, 10.0]])
    rows = [
        (2 * i + j, "ab"[i], ["p", None][j], "", int(n))
        for (i, j), n in np.ndenumerate(table)
    ]
    result_rows = sorted(
        run_mixing(spark, rows, {"source": 0.0, "lang": 0.0}, 0.2).collect()
    )
    fitted = table.copy()
    for axis in (1, 0) * 50:
        fitted *= 0.1 * table.sum() / fitted.sum(axis, keepdims=True)
    assert [row.probability for row in result_rows] == pytest.approx(
        (fitted / table).ravel(), 1e-3
    )


def test_handles_rare_and_excluded_categories_and_edge_case_rows(spark):
    rows = [
        (1, "big", 90),
        (2, "small", 5),
        (2, "small", 5),
        (None, "big", None),
        (3, "spam", 20),
    ]
    rows = [
        (doc_id, source, None, None, n) for doc_id, source, n in [*rows, (4, "big", -7)]
    ]
    result_df = run_mixing(
        spark, rows, {"source": {"big": 0.4, "small": 0.4, "absent": 0.2}}, 0.5
    )
    assert result_df.columns[5:] == [*CONFLICTING_COLUMN_NAMES, "probability", "kept"]
    result_rows = result_df.collect()
    assert Counter(row[:5] for row in result_rows) == Counter(rows)
    probabilities = {row.source: row.probability for row in result_rows}
    assert probabilities == pytest.approx({"big": 1 / 3, "small": 1, "spam": 0})
    assert all(
        row.kept == (row.source == "small")
        for row in result_rows
        if row.source != "big"
    )


def test_assigns_topics_by_keyword(spark):
    texts = ["A LICENSED compiler for a database", "price of a token", "nothing", None]
    result_df = documents(spark, list(enumerate(texts))).select(
        mixing.keyword_topic(col("text"))
    )
    assert [topic for (topic,) in result_df.collect()] == [
        "software",
        "commerce",
        "general",
        "general",
    ]


def test_handles_empty_input(spark):
    assert run_mixing(spark, [], {"source": 0.5}, 0.5).collect() == []
