"""Queries that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from cartlake.llm import (
    jaccard,
    line_dedup,
    neighbours,
    pii,
    quality_classifier,
    quality_rules,
    recipe,
    token_counts,
)
from cartlake.llm.samples import in_fold
from cartlake.sources.inputs import read_table
from cartlake.sources.storage import materialize

MIN_WORDS = 50


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard.find_near_duplicate_groups(documents, words=3, threshold=0.9)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line sequence that occurs earlier in the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents).drop("removed_lines")


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's words and its subword tokens, matched greedily against a vocabulary file."""
    vocabulary = token_counts.read_vocabulary(
        vocabulary_path or recipe.get_tokenizer_path(recipe.VOCABULARY)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as sampled SentencePiece ids, and check that they decode to its text."""
    return recipe.tokenize(read_table(spark, data_dir, "documents"), model_path)


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a SHA-256 digest of its base spans."""
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the repetition rules. Documents that are too short or mostly repeated text always fail."""
    rule_results = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = expr(f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words")
    return rule_results.select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(3, 1)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    network = quality_classifier.train_network(documents, labels.filter(~is_holdout))
    return quality_classifier.score_quality(documents, network).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the documents and predict the language of every document."""
    return recipe.with_language(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        recipe.is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to rebalance sources, languages and topics, flagging the selected rows."""
    documents = read_table(spark, data_dir, "documents")
    features = recipe.sampling_features()
    feature_columns = (column.alias(name) for name, column in features.items())
    features_df = materialize(
        documents.select("doc_id", "source", "lang", *feature_columns)
    )
    return recipe.with_mixture_sampling(
        features_df, **{name: col(name) for name in features}
    ).drop("key")
