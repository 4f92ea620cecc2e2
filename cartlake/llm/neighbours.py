"""Approximate nearest neighbour search by inner product, using LSH collision counting.

See Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search",
VLDB 2015. Each random projection indexes the vectors in a sorted array. A vector *collides* with a
query if its projection falls in a window centred on the query's, and it is scored exactly if it
collides in enough projections. Windows expand, without rehashing, until the top candidates lie
within the search radius. Vectors are first mapped onto a unit sphere with one extra dimension,
where a larger inner product means a smaller distance (Neyshabur and Srebro, ICML 2015).

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each query
block searches every shard's index, and only the top results per shard are ranked globally.
"""

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    zeroifnull,
)

from cartlake.llm.arrays import unpack_list_array
from cartlake.sources.storage import materialize_with_count

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192

_COGROUP_KEYS = ("dimensions", "block", "shard")
_PARTITIONS_PER_CELL = 4
_MOST_PARTITIONS = 100_000
# Pages per sorted array. Search windows are rounded outward to page boundaries.
_NUM_PAGES = 128
# Window half-width per unit of radius. Best separates vectors just inside and outside the radius.
_BUCKET_HALF_WIDTH = 1.15
_FIRST_RADIUS, _GROWTH = 0.5, math.sqrt(2)
_QUERY_BATCH_SIZE = 8


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


# A query's index, with the row indices and scores of its top matches in one shard.
_SearchResult = tuple[int, np.ndarray, np.ndarray]


def _sum_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Count how many bitmaps have each bit set, using bit-sliced addition on 64-bit words."""
    bit_planes = [bitmaps]
    while (half := len(bit_planes[0]) // 2) > 0:
        sums, carry = [], None
        for plane in bit_planes:
            xor_bits = plane[:half] ^ plane[half:]
            and_bits = plane[:half] & plane[half:]
            sums.append(xor_bits if carry is None else xor_bits ^ carry)
            carry = and_bits if carry is None else and_bits | (xor_bits & carry)
        bit_planes = [*sums, carry]
    bits = (np.unpackbits(plane[0].view(np.uint8), axis=-1) for plane in bit_planes)
    return sum(
        bit * np.array([1 << shift], np.uint16) for shift, bit in enumerate(bits)
    )


class _SortedProjections:
    """An index of sorted projections, split into pages with a bitmap of the rows before each."""

    def __init__(self, points: np.ndarray, directions: np.ndarray):
        self.rows = len(points)
        values = directions @ points.T
        order = np.argsort(values, axis=1)
        values = np.take_along_axis(values, order, axis=1)
        offsets = np.unique(np.arange(_NUM_PAGES + 1) * self.rows // _NUM_PAGES)
        self.lowest = values[:, offsets[:-1]]
        self.highest = values[:, offsets[1:] - 1]
        self.array = np.arange(len(directions))[:, None]
        seen = np.zeros((len(directions), math.ceil(self.rows / 64) * 64), bool)
        self.before = np.zeros(
            (len(directions), len(offsets), seen.shape[1] // 64), np.uint64
        )
        for page in range(1, len(offsets)):
            seen[self.array, order[:, offsets[page - 1] : offsets[page]]] = True
            self.before[:, page] = np.packbits(seen, axis=1).view(np.uint64)

    def collisions(
        self, centres: np.ndarray, half_widths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield per-row collision counts for each query (one column of ``centres``)."""
        start_pages = np.array(
            list(map(np.searchsorted, self.highest, centres - half_widths))
        )
        stop_pages = np.array(
            list(map(np.searchsorted, self.lowest, centres + half_widths))
        )
        for start in range(0, len(half_widths), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            windows = self.before[self.array, stop_pages[:, batch]]
            windows ^= self.before[self.array, start_pages[:, batch]]
            yield from _sum_bitmaps(windows)[:, : self.rows]


def _exact_top_k(
    queries: _VectorBatch,
    query_idx: int,
    shard: _VectorBatch,
    mask: np.ndarray | bool,
    k: int,
) -> _SearchResult:
    """Return the exact top ``k`` rows in ``mask``. Equal vectors score the same at any position."""
    rows = np.flatnonzero(mask & (shard.ids != queries.ids[query_idx]))
    scores = np.einsum("ij,j->i", shard.vectors[rows], queries.vectors[query_idx])
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    top_k = np.lexsort((shard.ids[rows], -scores))[:k]
    return query_idx, rows[top_k], scores[top_k]


def _count_collisions(
    queries: _VectorBatch,
    shard: _VectorBatch,
    k: int,
    projections: int,
    miss_rate: float,
    seed: int,
) -> Iterator[_SearchResult]:
    norms, query_norms = (
        np.hypot.reduce(abs(batch.vectors), axis=1) for batch in (shard, queries)
    )
    max_norm = norms.max()
    points = np.column_stack(
        [shard.vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
    )
    directions = np.random.default_rng(seed).standard_normal(
        (projections, points.shape[1])
    )
    index = _SortedProjections(points, directions)
    centres = directions[:, :-1] @ (queries.vectors / query_norms[:, None]).T
    p_collision = 2 * NormalDist().cdf(_BUCKET_HALF_WIDTH) - 1
    count_dist = NormalDist(
        projections * p_collision,
        math.sqrt(projections * p_collision * (1 - p_collision)),
    )
    min_collisions = max(math.floor(count_dist.inv_cdf(miss_rate)), 0)

    radii = dict.fromkeys(range(len(queries.ids)), _FIRST_RADIUS)
    while radii:
        pending = list(radii)
        half_widths = _BUCKET_HALF_WIDTH * np.array(list(radii.values()))
        for query_idx, collisions in zip(
            pending, index.collisions(centres[:, pending], half_widths)
        ):
            is_candidate = collisions >= min_collisions
            _, rows, scores = _exact_top_k(queries, query_idx, shard, is_candidate, k)
            kth_distance = math.inf
            if len(rows) == k:
                kth_distance = math.sqrt(
                    max(2 - 2 * scores[-1] / max_norm / query_norms[query_idx], 0)
                )
            if kth_distance <= radii[query_idx] or is_candidate.all():
                del radii[query_idx]
                yield query_idx, rows, scores
            else:
                radii[query_idx] = min(radii[query_idx] * _GROWTH, kth_distance)


def _select_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the finite, non-zero vectors deduplicated by id, along with their count."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return materialize_with_count(
        df.filter(isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _search_in_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    search: Callable[[_VectorBatch, _VectorBatch], Iterator[_SearchResult]],
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    (queries, query_count), (vectors, vector_count) = _select_valid_vectors(
        queries
    ), _select_valid_vectors(vectors)
    num_buckets = {
        "block": query_count // QUERY_BLOCK_ROWS + 1,
        "shard": vector_count // SHARD_ROWS + 1,
    }
    # Each (block, shard) cell is small but CPU-heavy, so AQE must not coalesce partitions by size.
    num_partitions = min(
        _PARTITIONS_PER_CELL * math.prod(num_buckets.values()), _MOST_PARTITIONS
    )

    def group_by_cell(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        replicated = df.select(
            "id",
            "vector",
            size("vector").alias("dimensions"),
            pmod(F.hash("id"), num_buckets[hash_col]).alias(hash_col),
            explode(sequence(lit(0), lit(num_buckets[replica_col] - 1))).alias(
                replica_col
            ),
        )
        return replicated.repartition(num_partitions, *_COGROUP_KEYS).groupBy(
            *_COGROUP_KEYS
        )

    def to_vector_batch(table: pa.Table) -> _VectorBatch:
        values = unpack_list_array(table["vector"])[0].astype(np.float64)
        return _VectorBatch(table["id"].to_numpy(), values.reshape(len(table), -1))

    def search_cell(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_table) and len(shard_table):
            block = to_vector_batch(query_table)
            shard = to_vector_batch(shard_table)
            for query_idx, rows, scores in search(block, shard):
                results.append(
                    (np.full(len(rows), block.ids[query_idx]), shard.ids[rows], scores)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_cell(queries, "block", "shard")
        .cogroup(group_by_cell(vectors, "shard", "block"))
        .applyInArrow(search_cell, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    projections: int = 128,
    miss_rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``score`` is the exact inner product in
    double precision, with ties broken by the smaller id. The probability of missing a true
    neighbour is at most about ``miss_rate``. ``projections`` must be a power of two; higher values
    leave fewer candidates to score.

    A query never matches its own id or a vector of a different dimension, and returns fewer than
    ``k`` rows only if there are too few eligible vectors. Rows with a null id are ignored, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. If several vectors
    share an id, the lexicographically smallest is used.
    """
    if projections.bit_count() != 1 or not 0 < miss_rate <= 0.5:
        raise ValueError(
            "projections must be a power of two, and miss_rate in (0, 0.5]"
        )

    def search(block: _VectorBatch, shard: _VectorBatch) -> Iterator[_SearchResult]:
        return _count_collisions(block, shard, k, projections, miss_rate, seed)

    return _search_in_blocks(queries, vectors, k, search)


def compute_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int = 20
) -> float:
    """Return recall@k of ``results`` against a brute-force search, or 1 if no neighbours exist."""

    def search(block: _VectorBatch, shard: _VectorBatch) -> Iterator[_SearchResult]:
        return (_exact_top_k(block, i, shard, True, k) for i in range(len(block.ids)))

    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    ground_truth = _search_in_blocks(queries, vectors, k, search)
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
