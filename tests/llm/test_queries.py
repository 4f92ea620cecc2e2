"""Tests for the built-in corpus queries on representative data."""

from hashlib import sha256
from zlib import crc32

import pandas as pd
import pytest

from cartlake.llm import definitions, neighbours, queries
from cartlake.llm.quality_rules import COUNT_COLUMNS
from cartlake.sources.inputs import read_table
from tests.compare import assert_matches_sql
from tests.llm.test_pii import BASELINE_RULES, find_baseline_spans
from tests.llm.test_quality_rules import brute_force_quality_metrics


@pytest.fixture(scope="module")
def corpus(data_dir):
    documents_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    return documents_pdf.merge(
        pd.read_parquet(f"{data_dir}/labels.parquet"), how="left"
    )


def join_with_corpus(corpus, result_df):
    joined_pdf = corpus.merge(
        result_df.toPandas(), on="doc_id", suffixes=("", "_found"), validate="1:1"
    )
    assert len(joined_pdf) == len(corpus)
    return joined_pdf


def compute_hash_buckets(pdf, n_buckets):
    return pdf.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % n_buckets)


def test_jaccard_groups_match_reference_sql(spark, data_dir):
    result_df = queries.jaccard_groups(spark, data_dir)
    assert_matches_sql(result_df, definitions.JACCARD_GROUPS_SQL, data_dir)


def test_deduplicated_lines_match_reference_sql(spark, data_dir):
    result_df = queries.deduplicated_lines(spark, data_dir)
    assert_matches_sql(result_df, definitions.DEDUPLICATED_LINES_SQL, data_dir)


def test_personal_data_digests_match_baseline(spark, data_dir, corpus):
    for row in join_with_corpus(
        corpus, queries.personal_data(spark, data_dir)
    ).itertuples():
        base_spans = [
            ":".join(map(str, span)) for span in find_baseline_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        for kind in BASELINE_RULES:
            assert getattr(row, f"n_{kind}") == sum(
                span.startswith(kind) for span in base_spans
            )
        assert not row.spans or any(map(str.isdigit, row.text))


def test_repetition_verdicts_filter_low_quality_documents(spark, data_dir, corpus):
    result_pdf = join_with_corpus(corpus, queries.repetition_verdicts(spark, data_dir))
    for row in result_pdf[::10].itertuples():
        expected = brute_force_quality_metrics(row.text)
        assert all(getattr(row, name) == expected[name] for name in COUNT_COLUMNS)
    is_short = result_pdf.n_words < 50
    is_repetitive = 100 * result_pdf.n_repeat_words > 50 * result_pdf.n_words
    assert result_pdf.base_failed.equals(is_short | is_repetitive)
    assert not result_pdf.kept[result_pdf.base_failed].any()
    pass_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_quality_score_accuracy_on_held_out_documents(spark, corpus, tmp_path):
    held_out = compute_hash_buckets(corpus, 3) == 1
    # Flip the held-out labels so that leaking them into training would degrade accuracy.
    flipped_pdf = corpus.assign(
        quality=corpus.quality.where(~held_out, 1 - corpus.quality)
    )
    flipped_pdf[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    corpus[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet")
    result_pdf = join_with_corpus(corpus, queries.quality_scores(spark, str(tmp_path)))
    assert result_pdf.held_out.equals(held_out)
    assert (result_pdf.predicted == result_pdf.quality)[
        held_out & result_pdf.quality.notna()
    ].mean() > 0.95


def test_language_prediction_accuracy_on_held_out_documents(spark, corpus, tmp_path):
    held_out = compute_hash_buckets(corpus, 5) == 0
    corpus.assign(lang=corpus.lang.mask(held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result_pdf = join_with_corpus(
        corpus, queries.predicted_languages(spark, str(tmp_path))
    )
    assert result_pdf.held_out.equals(held_out) and "xx" not in set(
        result_pdf.lang_pred
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[held_out].mean() > 0.97
    assert result_pdf.rejected[result_pdf.quality == 1].mean() < 0.02


def test_nearest_embeddings_meet_recall_target(spark, data_dir):
    vectors_df = read_table(spark, data_dir, "embeddings")
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert (
        neighbours.compute_recall(
            result_df, vectors_df.where("vec_id % 20 = 0"), vectors_df
        )
        >= 0.95
    )


def test_token_counting_encoding_and_mixing_cover_all_documents(
    spark, data_dir, corpus
):
    counts_pdf = join_with_corpus(corpus, queries.word_piece_counts(spark, data_dir))
    mix_pdf = join_with_corpus(corpus, queries.source_mix(spark, data_dir))
    assert (
        counts_pdf.n_tokens >= counts_pdf.n_words
    ).all() and counts_pdf.n_words.equals(mix_pdf.n_tokens)
    assert (
        mix_pdf.probability @ mix_pdf.n_tokens / mix_pdf.n_tokens.sum()
        == pytest.approx(0.6, 1e-3)
    )
    assert join_with_corpus(
        corpus, queries.sampled_pieces(spark, data_dir).drop("token_ids")
    ).lossless.all()
