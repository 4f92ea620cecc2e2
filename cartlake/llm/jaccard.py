"""An exact Jaccard self-join on word shingles, using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008. Two sets
sorted by ascending shingle frequency can only reach the threshold if their prefixes share a
shingle. Sets are joined on prefix shingles and pruned with the length and positional filters. Each
remaining candidate pair goes through the suffix filter and is verified at most once.

Only ASCII letters are lowercased. A text's set contains its distinct shingles of ``words`` words,
or a single shingle if the text is shorter. Null or blank texts have an empty set and never match,
and rows with a null id never match either. Rows that share an id are treated as one document, which
can match on any of its texts. Duplicate rows are compared once but preserved in the output.
"""

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.arrays import (
    unpack_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
)
from cartlake.llm.shingles import build_frequency_ordered_sets, get_versioned_texts
from cartlake.operators.components import connected_components
from cartlake.operators.joins import broadcast_if_small, lookup
from cartlake.session import session_settings
from cartlake.sources.storage import materialize, materialize_with_count

# Target sets per tile of a posting list (the sets whose prefix contains a given token).
TILE_SETS = 256
# Number of probe sets per posting list in each pass. Later passes reuse the last value.
PROBES_PER_PASS = (4, 128, 4096)
# Average number of tokens per verification cell (one UDF call).
TOKENS_PER_CELL = 1_000_000
_SUFFIX_PARTS = 8

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether an overlap meets the Jaccard threshold, using integer arithmetic only."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator


def _build_ordered_sets(
    documents: DataFrame, words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct row's shingle set, and every row's ``doc_id``, ``size`` and ``digest``.

    Duplicate rows would all land in one task, so they are deduplicated first. This costs an extra
    shuffle of the texts and is skipped when ids are unique. Each set gets its own ``set_id``, so
    an id with many texts does not skew the search.
    """
    if words < 1:
        raise ValueError("words must be positive")
    texts = get_versioned_texts(documents)
    has_duplicate_ids = (
        not texts.groupBy("doc_id").count().filter("count > 1").isEmpty()
    )
    distinct_texts = texts.distinct() if has_duplicate_ids else texts
    with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        ordered = build_frequency_ordered_sets(distinct_texts, words, threshold)
        rows = sets = materialize(
            ordered.withColumn("set_id", monotonically_increasing_id())
        )
    if has_duplicate_ids:
        join_key = struct("doc_id", "version").alias("document")
        rows = lookup(texts.select(join_key), sets.select(join_key, "*"), "document")
    return sets.drop("version"), rows.select("doc_id", "size", "digest")


def _build_equivalence_classes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct matchable set, with its minimum id and token prefix."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    return materialize(
        sets.dropna(subset=["doc_id", "digest"])
        .withColumn("shared_size", F.size("shared").cast("long"))
        .withColumn(
            "prefix", expr(f"slice(shared, 1, shared_size - {min_overlap} + 1)")
        )
        .groupBy("digest", "size", "shared_size")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.min("set_id").alias("set_id"),
            first("prefix").alias("prefix"),
        )
    )


def _with_class_id(sets: DataFrame, classes: DataFrame, how: str) -> DataFrame:
    return lookup(
        sets.drop("shared"), classes.select("digest", "class_id"), "digest", how
    )


def _build_prefix_postings(classes: DataFrame) -> DataFrame:
    """Explode prefixes into postings. ``rest`` counts the set's tokens from that token onward."""
    return classes.select("*", posexplode("prefix").alias("place", "token")).selectExpr(
        "token",
        "set_id AS id",
        "class_id AS component_id",
        "size",
        "shared_size - place AS rest",
    )


def _select_active_postings(
    postings: DataFrame, threshold: Fraction, num_probes: int, seed: int
) -> DataFrame:
    """Select posting lists that can still merge components, flagging about ``num_probes`` in each.

    Every remaining candidate pair has a set outside the list's largest component. It also has a
    set, the smaller one, whose token is early enough to match a set of equal size. Probes are
    sampled from the smaller of these two groups, and a list is ``settled`` once that whole group
    is probed. In unsettled lists, the set with the fewest rarer tokens is always a probe, because
    it is closest to the near duplicates' common source.
    """
    size, remaining = col("size"), col("rest")
    is_early = _meets_threshold(remaining, 2 * size, threshold)
    centre_sort_key = struct((size - remaining).alias("rarer"), "id")
    token_stats = (
        postings.groupBy("token", "component_id")
        .agg(
            F.count("*").alias("sets"),
            count_if(is_early).alias("early"),
            F.min("size").alias("least_size"),
            F.min(centre_sort_key).alias("centre"),
        )
        .groupBy("token")
        .agg(
            ceil(F.sum("sets") / TILE_SETS).alias("tiles"),
            (F.sum("sets") - F.max("sets")).alias("outsiders"),
            F.max(struct("sets", "component_id"))["component_id"].alias("largest"),
            F.sum("early").alias("early"),
            F.min("least_size").alias("least_size"),
            F.min("centre")["id"].alias("centre"),
        )
        .withColumn("pending", least("outsiders", "early"))
        .filter("pending > 0")
    )
    is_settled = col("pending") <= num_probes
    is_pending = when(expr("early < outsiders"), is_early).otherwise(
        expr("component_id != largest")
    )
    is_sampled = (
        pmod(xxhash64("id", lit(seed)), 2**32) / 2**32 * col("pending") < num_probes
    )
    is_probe = (is_pending & is_sampled) | (expr("id = centre") & ~is_settled)
    return (
        lookup(postings, token_stats, "token", "inner")
        .filter(_meets_threshold(remaining, size + col("least_size"), threshold))
        .select(
            *postings.columns,
            "tiles",
            is_probe.alias("is_probe"),
            is_settled.alias("settled"),
        )
    )


def _generate_candidate_pairs(
    postings: DataFrame, threshold: Fraction, num_probes: int
) -> DataFrame:
    """Return distinct cross-component probe pairs that pass the length and positional filters."""
    set_info = struct("id", "component_id", "size")
    tile = pmod(xxhash64("id"), col("tiles"))
    probes = postings.filter("is_probe").select(
        "token",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        (tile % math.ceil(num_probes / TILE_SETS)).alias("probe_tile"),
        set_info.alias("probe"),
        col("rest").alias("probe_rest"),
    )
    candidates = postings.select(
        "token", tile.alias("tile"), set_info.alias("other"), "rest"
    )
    size_sum = col("probe.size") + col("other.size")
    length_filter = _meets_threshold(
        least("probe.size", "other.size"), size_sum, threshold
    )
    positional_filter = _meets_threshold(
        least("probe_rest", "rest"), size_sum, threshold
    )
    id_cols = ("probe.id", "other.id")
    component_cols = ("probe.component_id", "other.component_id")
    return (
        probes.join(candidates, ["token", "tile"])
        .filter("probe.component_id != other.component_id")
        .filter(length_filter & positional_filter)
        .groupBy(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"))
        .agg(
            F.min(least(*component_cols)).alias("low_component"),
            F.max(greatest(*component_cols)).alias("high_component"),
            F.max(size_sum).alias("both_sizes"),
            xxhash64(F.min(struct("token", "tile", "probe_tile"))).alias("meeting"),
        )
    )


def _suffix_overlap_upper_bounds(
    ranks: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
):
    """Bound each pair's overlap by splitting both sets at evenly spaced pivots taken from ``a``."""
    stride = int(ranks.max()) + 1
    sorted_keys = offsets_to_segment_ids(offsets) * stride + ranks
    splits_a = (
        offsets[a, None]
        + np.diff(offsets)[a, None] * np.arange(_SUFFIX_PARTS) // _SUFFIX_PARTS
    )
    splits_b = np.searchsorted(sorted_keys, b[:, None] * stride + ranks[splits_a])
    lengths_a = np.diff(splits_a, append=offsets[a + 1, None])
    lengths_b = np.diff(splits_b, append=offsets[b + 1, None])
    return np.minimum(lengths_a, lengths_b).sum(axis=1)


def _compute_overlaps(
    ranks: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact overlap. For efficiency, pairs should be grouped by ``a``."""
    sets = np.split(ranks, offsets[1:-1])
    token_mask = np.zeros(ranks.max() + 1, bool)
    overlaps = np.zeros(len(a), np.int64)
    run_offsets = find_run_offsets(a)
    for start, end in zip(run_offsets, run_offsets[1:]):
        token_mask[sets[a[start]]] = True
        overlaps[start:end] = [
            np.count_nonzero(token_mask[sets[other]]) for other in b[start:end]
        ]
        token_mask[sets[a[start]]] = False
    return overlaps


def _verify_cell(pairs: pa.Table, sets: pa.Table, threshold: Fraction) -> pa.Table:
    tokens, offsets = unpack_list_array(sets["shared"])
    ranks = np.unique(tokens, return_inverse=True)[1]
    pairs = pairs.sort_by("a")
    a, b = (
        pc.index_in(pairs[side], sets["set_id"]).to_numpy().astype(np.int64)
        for side in "ab"
    )
    sizes = sets["size"].to_numpy()
    size_sum = sizes[a] + sizes[b]
    is_candidate = _meets_threshold(
        _suffix_overlap_upper_bounds(ranks, offsets, a, b), size_sum, threshold
    )
    overlaps = np.zeros(len(pairs), np.int64)
    overlaps[is_candidate] = _compute_overlaps(
        ranks, offsets, a[is_candidate], b[is_candidate]
    )
    return (
        pairs.select(["low_component", "high_component"])
        .append_column("similarity", pa.array(overlaps / (size_sum - overlaps)))
        .filter(_meets_threshold(overlaps, size_sum, threshold))
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return matching pairs. Pairs from the same tile share a cell, which gets each set once."""
    num_cells = (pairs.agg(F.sum("both_sizes")).first()[0] or 0) // TOKENS_PER_CELL + 1
    num_cells = max(
        num_cells, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    cell = pmod("meeting", num_cells)
    required_ids = pairs.select(
        cell.alias("wanted_in"), explode(array("a", "b")).alias("set_id")
    )
    matchable = sets.filter("digest IS NOT NULL").select("set_id", "size", "shared")
    cell_sets = lookup(
        broadcast_if_small(required_ids.distinct()), matchable, "set_id", "inner"
    )
    return (
        pairs.withColumn("cell", cell)
        .groupBy("cell")
        .cogroup(cell_sets.groupBy("wanted_in"))
        .applyInArrow(
            lambda pair_table, set_table: _verify_cell(
                pair_table, set_table, threshold
            ),
            "low_component long, high_component long, similarity double",
        )
    )


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``component_id`` with the id of the component it was merged into, if any."""
    joined = lookup(df, merges.toDF("component_id", "joined"), "component_id")
    return joined.withColumn("component_id", coalesce("joined", "component_id")).drop(
        "joined"
    )


def _find_similarity_edges(
    sets: DataFrame, classes: DataFrame, threshold: Fraction, merging: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Probe posting lists until all are settled, and return the edges and each pass's merges.

    With ``merging``, sets in the same component are not compared. The edges then only span the
    components, and a near-duplicate group of any size costs a few comparisons per member.
    """
    postings = _build_prefix_postings(classes)
    duplicate_edges = _with_class_id(sets, classes, "inner").select(
        "class_id", "doc_id"
    )
    seen_pairs, edges, merges = None, None, []
    for pass_index in count():
        num_probes = PROBES_PER_PASS[min(pass_index, len(PROBES_PER_PASS) - 1)]
        active_postings, unsettled_count = materialize_with_count(
            _select_active_postings(postings, threshold, num_probes, pass_index),
            "NOT settled",
        )
        pairs = _generate_candidate_pairs(active_postings, threshold, num_probes)
        pairs, pair_count = materialize_with_count(
            pairs.join(seen_pairs, ["a", "b"], "left_anti") if pass_index else pairs
        )
        postings = active_postings.filter("NOT settled AND NOT is_probe").select(
            postings.columns
        )
        if pair_count or not pass_index:
            matches = materialize(_verified(pairs, sets, threshold))
            seen_pairs, edges = (
                (seen_pairs.union(pairs), edges.union(matches))
                if pass_index
                else (pairs, matches)
            )
            if merging:
                new_edges = matches.select("low_component", "high_component")
                new_edges = (
                    new_edges if pass_index else new_edges.union(duplicate_edges)
                )
                merges.append(connected_components(new_edges, *new_edges.columns))
                postings = _apply_component_merges(postings, merges[-1])
        if not unsettled_count:
            return edges, merges


def find_near_duplicate_groups(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near duplicates and return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are connected if their Jaccard similarity is at least ``threshold``. ``component_id``
    is the minimum id in the document's connected component, or null if ``doc_id`` is null.
    """
    ratio = _to_fraction(threshold)
    sets, rows = _build_ordered_sets(documents, words, ratio)
    groups = rows.selectExpr("doc_id", "size AS n_shingles", "doc_id AS component_id")
    for merges in _find_similarity_edges(
        sets, _build_equivalence_classes(sets, ratio), ratio, merging=True
    )[1]:
        groups = _apply_component_merges(groups, merges)
    return groups.select("doc_id", "n_shingles", "component_id")


def find_similar_pairs(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all ``(class_a, class_b, similarity)`` matches and each row's ``(doc_id, class_id)``.

    Documents with the same non-empty set form an equivalence class identified by its minimum id,
    so exact duplicates add no pairs. Distinct but mutually similar sets still produce every pair.
    If only the groups are needed, ``find_near_duplicate_groups`` is much faster.
    """
    ratio = _to_fraction(threshold)
    sets, rows = _build_ordered_sets(documents, words, ratio)
    classes = _build_equivalence_classes(sets, ratio)
    edges = _find_similarity_edges(sets, classes, ratio, merging=False)[0]
    return (
        edges.toDF("class_a", "class_b", "similarity")
        .groupBy("class_a", "class_b")
        .agg(F.max("similarity").alias("similarity")),
        _with_class_id(rows, classes, "left").selectExpr(
            "doc_id", "coalesce(class_id, doc_id) AS class_id"
        ),
    )
