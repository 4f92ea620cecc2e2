"""Fuzzy matching of strings that differ by accents or one edit, without pairwise comparison."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length

_CHUNK = 1024
PATTERNS_PER_TASK = 250_000


def without_accents(text: str) -> Column:
    """Strip accents by applying canonical decomposition (NFD) and removing combining marks."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("string")
    def strip_accents(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(values, "NFD"), r"\pM", "")

    return strip_accents(text)


def _prefix_hashes_sql(text: str) -> str:
    """Build a SQL expression that hashes every prefix of ``text``, starting with the empty one.

    The text preceding each chunk is hashed once and reused for all prefixes ending in that chunk.
    """
    chunks_sql = f"""transform(sequence(0, length({text}), {_CHUNK}), start -> named_struct(
        'before', xxhash64(left({text}, start)), 'own', substr({text}, start + 1, {_CHUNK - 1})))"""
    return f"""flatten(transform({chunks_sql}, chunk -> transform(
        sequence(0, length(chunk.own)), size -> xxhash64(chunk.before, left(chunk.own, size)))))"""


def with_typo_patterns(df: DataFrame, text: str) -> DataFrame:
    """Explode each row into one row per wildcard ``pattern`` of its accent-stripped text.

    Each pattern inserts a wildcard or substitutes one for a character, and is stored as the hashes
    of the surrounding prefix and suffix. Two strings share a pattern if and only if they are at
    most one insertion, deletion or substitution apart.
    """
    hashed = df.withColumn("_folded", without_accents(text)).selectExpr(
        *df.columns,
        f"{_prefix_hashes_sql('_folded')} AS _heads",
        f"reverse({_prefix_hashes_sql('reverse(_folded)')}) AS _tails",
    )
    insertions_sql = "zip_with(_heads, _tails, (head, tail) -> array(head, tail))"
    substitutions_sql = (
        "transform(slice(_tails, 2, size(_tails)), (tail, n) -> array(_heads[n], tail))"
    )
    patterns_sql = (
        f"explode_outer(concat({insertions_sql}, {substitutions_sql})) AS pattern"
    )
    return hashed.selectExpr(*df.columns, patterns_sql)


def find_best_fuzzy_match(
    spellings: DataFrame, keys: Sequence[str], text: str, rank: str
) -> DataFrame:
    """Return ``rank`` and ``best_rank`` for each spelling with a better-ranked match in its group.

    ``rank`` numbers all spellings, best first. Spellings that share a pattern all match each
    other, so only the best rank per pattern is needed and no pairs are generated.

    The input strings are small relative to their exploded patterns, so Spark would process them in
    a single task. The partition count is derived from the expected number of patterns instead.
    ``spellings`` is scanned twice.
    """
    (pattern_count,) = spellings.agg(F.sum(2 * length(text).cast("long") + 1)).first()
    num_partitions = (pattern_count or 0) // PATTERNS_PER_TASK + 1
    return (
        with_typo_patterns(spellings.repartition(num_partitions, rank), text)
        .select(*keys, rank, "pattern")
        .dropna(subset=[*keys, "pattern"])
        .repartition(num_partitions, *keys, "pattern")
        .withColumn("best_rank", F.min(rank).over(Window.partitionBy(*keys, "pattern")))
        .filter(col("best_rank") < col(rank))
        .groupBy(rank)
        .agg(F.min("best_rank").alias("best_rank"))
    )
