from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import quality_classifier as classifier
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def random_network():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in classifier.init_network(rng)]
    return classifier.Network(*(rng.normal(0, 0.2, shape) for shape in shapes))


def test_gradient_matches_finite_differences():
    network = random_network()
    labels = np.array([1, 0, 1])
    texts = pa.array([generate_text(1, 150), "", "short"])
    gradients = classifier.compute_gradient(network, texts, labels)
    rng = np.random.default_rng(1)

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        probabilities = classifier.chances(perturbed, texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), 1e-3)


def test_detects_pattern_at_any_offset_including_chunk_boundaries():
    network = random_network()
    width = classifier.WIDTH
    network.output[: classifier.FILTERS] = 0
    texts = pa.array(
        [
            " " * offset + "MARKS" + " " * (700 - offset)
            for offset in range(width, 700 - width)
        ]
    )
    scores = classifier.chances(network, texts)
    assert scores == pytest.approx(scores[0])
    assert classifier.chances(network, pa.array([" " * 705]))[0] != pytest.approx(
        scores[0]
    )


def test_held_out_accuracy_and_edge_case_rows(spark):
    # Corrupt every third text to create low-quality examples.
    rows = [
        (n, generate_text(n, 60).replace("a ", "a " if n % 3 else "a?! "))
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (900, 1),
        (901, None),
        (None, 0),
        (1, 1),
    ]
    corpus_df = documents(spark, rows + EDGE_CASE_ROWS)
    network = classifier.train_network(
        corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA), steps=60
    )
    scored_df = classifier.score_quality(corpus_df, network)
    result_rows = scored_df.collect()
    scores = dict(result_rows)
    assert Counter(row.doc_id for row in result_rows) == Counter(
        n for n, _ in rows + EDGE_CASE_ROWS
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[900] == scores[901]
    )
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(90, 150))
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(("count", "expected"), [(0, 0.5), (3, 0.8)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, count, expected):
    corpus_df = documents(spark, [(n, generate_text(n, 5)) for n in range(count)])
    network = classifier.train_network(
        corpus_df, corpus_df.selectExpr("doc_id", "1 AS label")
    )
    assert classifier.chances(network, pa.array(["any", ""])) == pytest.approx(expected)
    assert classifier.score_quality(corpus_df, network).count() == count
