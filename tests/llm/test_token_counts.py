from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cartlake.llm import recipe
from cartlake.llm.token_counts import LongestMatcher, count_tokens, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    split_words,
)


def count_greedy_pieces(word, pieces, max_piece_len=40):
    remaining, count = b" " + word, 0
    while remaining:
        match_len = next(
            (
                n
                for n in range(min(len(remaining), max_piece_len), 0, -1)
                if remaining[:n] in pieces
            ),
            0,
        )
        if not match_len:
            return -1
        remaining, count = remaining[match_len:], count + 1
    return count


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(st.from_regex(" ?[ab]{0,4}", fullmatch=True), max_size=14),
    st.text("ab", max_size=12),
)
def test_automaton_matches_greedy_reference(vocab, word):
    pieces = {piece.encode() for piece in vocab}
    assert LongestMatcher(pieces).pieces_in(word.encode()) == count_greedy_pieces(
        word.encode(), pieces
    )


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    vocab = "[UNK] ka kalo lo m mi ne su tar ##ka ##kal ##lo ##lomi ##mi ##ne ##su ##i ##o ##ta"
    path = tmp_path / "vocab.txt"
    path.write_text("\n".join(vocab.split()))
    tokenizer = Tokenizer(models.WordPiece.from_file(str(path)))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [generate_text(seed, 40) for seed in range(30)]
    counts = (
        LongestMatcher(read_vocabulary(str(path))).count(pa.array(texts)).to_pylist()
    )
    expected_tokens = [tokenizer.encode(text).tokens for text in texts]
    assert [row["n_tokens"] for row in counts] == [
        len(tokens) for tokens in expected_tokens
    ]
    assert [row["n_unknown_words"] for row in counts] == [
        tokens.count("[UNK]") for tokens in expected_tokens
    ]


def test_edge_cases_with_real_vocabulary(spark):
    pieces = set(read_vocabulary(recipe.get_tokenizer_path(recipe.VOCABULARY)))
    actual_df = count_tokens(documents(spark, EDGE_CASE_ROWS), pieces)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        tokens_per_word = [
            count_greedy_pieces(word.encode(), pieces) for word in split_words(text)
        ]
        expected.append((doc_id, len(tokens_per_word), sum(tokens_per_word), 0))
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
    assert "Exchange" not in get_physical_plan(actual_df)


def test_preserves_row_order_across_batch_slices(spark):
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id AS doc_id", "repeat('ab ', id * 1000) AS text"
    )
    actual = count_tokens(df, [b" a", b"b"]).collect()
    assert actual == [(n, n * 1000, n * 2000, 0) for n in range(60)]


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), [b"a"]).collect() == []
