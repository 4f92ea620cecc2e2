import math

import numpy as np
import pytest

from cartlake.llm import neighbours
from tests.llm.corpus import documents

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("shape", ["sphere", "unequal norms", "clusters"])
def test_recall_against_brute_force_across_shards(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 60)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "unequal norms":
        points *= rng.lognormal(size=(2000, 1))
    if shape == "clusters":
        points = 0.05 * points + points[rng.integers(0, 7, 2000)]
    points = points.astype(np.float32).astype(np.float64)
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = neighbours.find_nearest_neighbours(queries_df, vectors_df)
    rows = sorted(result_df.collect())
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert [row[:2] for row in rows] == [
        (q, n + 1) for q in range(0, 2000, 20) for n in range(20)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [scores[r[0], r[2]] for r in rows], 1e-12
    )
    recall = np.mean(
        [(scores[q] > scores[q, vec_id]).sum() < 20 for q, _, vec_id, _ in rows]
    )
    assert recall >= 0.95
    assert neighbours.compute_recall(
        result_df, queries_df, vectors_df
    ) == pytest.approx(recall)


def test_collisions_count_projections_within_radius():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 8))
    directions = rng.normal(size=(16, 8))
    centres = rng.normal(size=(16, 11))
    radii = rng.uniform(0, 6, 11)
    counts = list(
        neighbours._SortedProjections(points, directions).collisions(centres, radii)
    )
    distances = abs((directions @ points.T)[:, None, :] - centres[:, :, None])
    assert np.array_equal(counts, (distances <= radii[:, None]).sum(axis=0))


def test_breaks_ties_and_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0]), (3, [2.0, 1.0]), (1, [-1.0, 0.0])] + [
        (2, [2.0, -1.0])
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"), vectors_df
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_returns_lowest_ids_among_identical_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 300)
    vectors_df = spark.createDataFrame(
        [(n, [0.1, 0.7, -0.3]) for n in range(1000)], SCHEMA
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors_df.filter("vec_id = 2"), vectors_df, k=4
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 1, 3, 4]


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert neighbours.find_nearest_neighbours(empty_df, empty_df).collect() == []
