import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from cartlake.llm import recipe, sentence_pieces
from cartlake.llm.sentence_pieces import PieceModel, decode, encode
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, generate_text

TOY_PIECES = dict(
    enumerate(
        [(" ", -2), ("a", -1), ("b", -3), (" a", -2.5), ("ab", -2), ("bab", -3)], 256
    )
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(recipe.get_tokenizer_path(recipe.SENTENCEPIECE_MODEL))


def enumerate_segmentations(text):
    """Yield the token IDs and log probability of every segmentation of the text."""
    if not text:
        yield (), 0
    for piece_id, (piece, log_prob) in TOY_PIECES.items():
        if text.startswith(piece):
            for suffix_ids, suffix_log_prob in enumerate_segmentations(
                text[len(piece) :]
            ):
                yield (piece_id, *suffix_ids), log_prob + suffix_log_prob


@pytest.mark.parametrize("alpha", [0, 0.5, 1, 50])
def test_samples_follow_exact_distribution(alpha):
    num_samples, text = 40_000, "abab ab"
    seeds = np.random.default_rng(0).integers(0, 2**63, num_samples).astype(np.uint64)
    samples = PieceModel(TOY_PIECES, range(256)).sample(
        pa.array([text] * num_samples), seeds, alpha
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    weights = {
        ids: math.exp(alpha * log_prob)
        for ids, log_prob in enumerate_segmentations(" " + text)
    }
    assert set(counts) <= set(weights)
    for ids, weight in weights.items():
        assert counts[ids] / num_samples == pytest.approx(
            weight / sum(weights.values()), abs=0.008
        )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n\té"), max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    ids = model.sample(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64), 0.3
    )
    assert model.spell(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_cases_round_trip_and_decode_with_sentencepiece(spark, model):
    encoded_df = encode(documents(spark, EDGE_CASE_ROWS), model)
    rows = encoded_df.withColumn("text", decode(col("token_ids"), model)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids or []) for row in rows
    )
    processor = sentencepiece.SentencePieceProcessor(
        recipe.get_tokenizer_path(recipe.SENTENCEPIECE_MODEL)
    )
    assert all(processor.decode(row.token_ids) == row.text for row in rows if row.text)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_sampling_depends_on_key_and_seed_but_not_batching(spark, model):
    corpus_df = documents(spark, [(n, generate_text(n % 5, 40)) for n in range(30)])

    def sample_token_ids(df, **options):
        return {
            row.doc_id: row.token_ids for row in encode(df, model, **options).collect()
        }

    baseline = sample_token_ids(corpus_df)
    assert baseline == sample_token_ids(corpus_df.orderBy(desc("doc_id")).coalesce(1))
    assert (
        baseline[0] != baseline[5]
        and baseline[0] != sample_token_ids(corpus_df, seed=1)[0]
    )


def test_sampling_is_independent_of_lattice_size(model, monkeypatch):
    texts = pa.array([generate_text(1, 300), "", generate_text(2, 50)])
    seeds = np.arange(3, dtype=np.uint64)
    single_lattice_ids = model.sample(texts, seeds, 0.5)
    monkeypatch.setattr(sentence_pieces, "_LATTICE_BYTES", 100)
    assert model.sample(texts, seeds, 0.5) == single_lattice_ids


def test_decode_skips_special_and_invalid_ids_and_replaces_incomplete_utf8(
    spark, model
):
    letter_a_id, lead_byte_id = 3 + ord("a"), 3 + 0xE2
    rows = [([1, None, -5, 10**6, letter_a_id, 2],), ([lead_byte_id],), ([],), (None,)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode(col("ids"), model)
    )
    assert [text for (text,) in decoded_df.collect()] == ["a", "�", "", None]


def test_encode_handles_empty_input(spark, model):
    assert encode(documents(spark, []), model).collect() == []
