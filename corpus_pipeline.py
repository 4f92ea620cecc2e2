"""Convert raw documents to training tokens in five stages, each materialized as Parquet.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    min_by,
    struct,
    when,
)

from cartlake.llm import jaccard, line_dedup, recipe
from cartlake.llm.expressions import WORD_PATTERN, pack_rows, unpack_rows
from cartlake.llm.stage_store import StageStore
from cartlake.operators.joins import broadcast_if_small, lookup
from cartlake.sources.inputs import read_table
from cartlake.sources.storage import materialize


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator output cannot overwrite it."""
    return pack_rows(docs, **{name: col(name) for name in columns})


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is uncertain, or whose text is null or has no letters."""
    classified = recipe.with_language(
        _select_with_row_struct(docs, "doc_id", "text", "lang")
    )
    return unpack_rows(classified.filter("NOT rejected"), {})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans, and drop documents left blank as a result.

    ``n_chars`` is recomputed for shortened texts. Other rows, including null texts, are unchanged.
    """
    # Clear the text in the row struct to avoid shuffling a second copy.
    row_without_text = col("row").withField("text", lit(""))
    packed = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "row", row_without_text
    )
    deduplicated = line_dedup.remove_repeated_lines(packed)
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered = deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return unpack_rows(filtered, {"text": col("text"), "n_chars": n_chars})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group (Jaccard >= 0.8).

    If several rows share that id, keep the one whose text sorts first. All null-id rows are kept.
    """
    duplicate_ids = (
        jaccard.find_near_duplicate_groups(docs, words=5, threshold=0.8)
        .groupBy("doc_id")
        .agg(
            expr("min(component_id) < doc_id AS is_duplicate"),
            count("doc_id").alias("rows"),
        )
        .filter("is_duplicate OR rows > 1")
    )
    flagged = lookup(
        _select_with_row_struct(docs, "doc_id"),
        broadcast_if_small(duplicate_ids),
        "doc_id",
    )
    tiebreaker = struct(isnull("row.text"), "row.text", col("row").cast("string"))
    same_id_groups = flagged.filter("NOT is_duplicate").groupBy("doc_id")
    canonical_rows = same_id_groups.agg(min_by("row", tiebreaker).alias("row"))
    return unpack_rows(
        flagged.filter("is_duplicate IS NULL")
        .select("doc_id", "row")
        .union(canonical_rows),
        {},
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture by word count.

    A null source or language is its own category. Rows share a sampling decision only if they have
    the same id and text.
    """
    packed = _select_with_row_struct(docs, "doc_id", "text", "source", "lang")
    return unpack_rows(
        recipe.with_mixture_sampling(packed, **recipe.sampling_features()).filter(
            "kept"
        ),
        {},
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into sampled SentencePiece ids. Null text produces null ids."""
    return recipe.tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is kept in the shared directory until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``output`` so reruns skip completed stages."""
    store = StageStore(spark, output, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
