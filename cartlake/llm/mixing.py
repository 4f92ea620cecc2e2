"""Corpus sampling that matches several target token distributions at once, using only DataFrames.

Documents are aggregated into *cells*, one per combination of categories. Iterative proportional
fitting (Deming and Stephan, 1940) scales the cell weights to each margin in turn. Sampling is
without replacement, so a cell's sampling probability is its weight capped at 1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cartlake.llm.expressions import pack_rows, let, unpack_rows
from cartlake.operators.joins import broadcast_if_small, lookup
from cartlake.sources.storage import materialize, materialize_with_count

# Either explicit shares by category, or an exponent applied to each category's current share.
Target = Mapping[str, float] | float

# Maximum number of cells to fit in a single partition, avoiding shuffles. Does not affect results.
FEW_CELLS = 100_000
_SWEEPS_PER_JOB = 5
_MAX_WEIGHT = 1e12

# Keyword stems used to infer a topic when the corpus has no topic labels.
TOPIC_KEYWORDS = {
    "commerce": ("price", "shipping", "discount", "checkout"),
    "health": ("patient", "symptom", "disease", "vaccin"),
    "law": ("licens", "copyright", "liabilit", "plaintiff"),
    "science": ("hypothes", "experiment", "molecul", "quantum"),
    "software": ("token", "function", "compiler", "database"),
}


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most matching keywords (ties broken by name), or ``general``."""

    def select_best_topic(lowercase_text: Column) -> Column:
        candidates = []
        for topic, stems in keywords.items():
            hits = sum(lowercase_text.contains(stem).cast("int") for stem in stems)
            candidates.append(when(hits > 0, struct(-hits, lit(topic).alias("topic"))))
        return array_min(array(*candidates)).topic

    return coalesce(let(lower(text), select_best_topic), lit("general"))


def _with_marginal_total(
    cells: DataFrame, margin: int, value: Column, is_small: bool
) -> DataFrame:
    """Add a ``total`` column with the sum of ``value`` per category of the given margin."""
    category = f"category_{margin}"
    if is_small:
        return cells.withColumn(
            "total", F.sum(value).over(Window.partitionBy(category))
        )
    totals = cells.groupBy(category).agg(F.sum(value).alias("total"))
    return lookup(cells.drop("total"), totals, category)


def _with_target_tokens(
    cells: DataFrame, margin: int, target: Target, fraction: float, is_small: bool
) -> DataFrame:
    """Add a ``goal_<margin>`` column with the target token count for each cell's category."""
    tokens, total = col("tokens"), col("total")
    if isinstance(target, Mapping):
        shares = map_from_arrays(
            lit(list(target)), lit(list(map(float, target.values())))
        )
        share = try_element_at(shares, col(f"category_{margin}")[0])
        unlisted_tokens = (
            cells.filter(share.isNull()).agg(F.sum(tokens)).first()[0] or 1
        )
        weight = coalesce(
            share, max(1 - sum(target.values()), 0) * total / unlisted_tokens
        )
    else:
        weight = F.pow(total, target)
    cells = materialize(
        _with_marginal_total(
            cells.coalesce(1) if is_small else cells, margin, tokens, is_small
        )
    )
    prorated_weight = weight * try_divide(tokens, total)
    corpus_tokens, total_weight = cells.agg(
        F.sum(tokens), F.sum(prorated_weight)
    ).first()
    tokens_per_weight = fraction * corpus_tokens / total_weight if total_weight else 0.0
    return cells.withColumn(f"goal_{margin}", weight * tokens_per_weight)


def _rake(
    cells: DataFrame,
    num_margins: int,
    is_small: bool,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Scale ``weight`` to each margin in turn until probabilities converge, up to ``max_sweeps``."""
    probability = least("weight", lit(1.0))
    sweeps_per_job = _SWEEPS_PER_JOB if is_small else 1
    for completed_sweeps in range(0, max_sweeps, sweeps_per_job):
        cells = cells.coalesce(1) if is_small else cells
        for _ in range(min(sweeps_per_job, max_sweeps - completed_sweeps)):
            cells = cells.withColumn("previous", probability)
            for margin in range(num_margins):
                factor = coalesce(try_divide(f"goal_{margin}", "total"), lit(1.0))
                scaled_weight = least(factor * col("weight"), lit(_MAX_WEIGHT))
                cells = _with_marginal_total(
                    cells, margin, probability * col("tokens"), is_small
                )
                cells = cells.withColumn("weight", scaled_weight)
        cells, unconverged_count = materialize_with_count(
            cells.withColumn("probability", probability),
            f"abs(probability - previous) > {tolerance} * previous",
        )
        if not unconverged_count:
            break
    return cells


def mix_to_targets(
    documents: DataFrame,
    targets: Sequence[tuple[Column, Target]],
    tokens: Column,
    fraction: float,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``kept`` flag to each document.

    In expectation, the sample contains ``fraction`` of all ``tokens``, distributed over each
    column's categories according to its target. A numeric target is an exponent applied to each
    category's current share: 1 preserves the distribution and 0 makes it uniform. A mapping sets
    explicit shares. Unlisted categories split the remainder in proportion to their size, and shares
    of categories missing from the data are redistributed to the rest.

    Null is treated as its own category, and null or negative token counts as 0. A category too
    small to meet its target is kept in full. If targets conflict, the last one takes precedence.
    The random draw depends only on ``seed`` and ``key``, so it is stable across retries and equal
    for rows that share a key, including null. Documents are shuffled only if the cell table is too
    large to broadcast.
    """
    if not targets or not 0 < fraction <= 1 or max_sweeps < 1:
        raise ValueError(
            "Give a target, a fraction above 0 and up to 1, and at least one sweep"
        )
    # Wrap each category in a single-element array to make the join keys null-safe.
    categories = {
        f"category_{margin}": array(column.cast("string"))
        for margin, (column, _) in enumerate(targets)
    }
    packed = pack_rows(
        documents,
        tokens=greatest(tokens.cast("long"), lit(0)),
        draw=pmod(xxhash64(lit(seed), key), 2**53) / 2**53,
        **categories,
    )
    cells, cell_count = materialize_with_count(
        packed.groupBy(*categories).agg(F.sum("tokens").alias("tokens"))
    )
    is_small = cell_count <= FEW_CELLS
    for margin, (_, target) in enumerate(targets):
        cells = _with_target_tokens(cells, margin, target, fraction, is_small)
    cells = cells.withColumn("weight", lit(float(fraction)))
    fitted_cells = _rake(cells, len(targets), is_small, tolerance, max_sweeps)
    sampling_rates = broadcast_if_small(fitted_cells.select(*categories, "probability"))
    return unpack_rows(
        lookup(packed, sampling_rates, list(categories)),
        {"probability": col("probability"), "kept": expr("draw < probability")},
    )
