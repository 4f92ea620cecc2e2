import random
from collections import Counter

import pytest

from cartlake.llm.quality_rules import apply_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    split_words,
)


def brute_force_quality_metrics(text):
    words = split_words(text)
    n_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    metrics = {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "symbols_per_word": n_symbols / max(len(words), 1),
        "n_dup_lines": len(dup_lines),
        "dup_line_share": len(dup_lines) / max(len(lines), 1),
        "dup_line_chars": len("".join(split_words(" ".join(dup_lines))))
        / max(n_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_pos = {ngram: pos for pos, ngram in reversed(list(enumerate(ngrams)))}
        repeated = [
            (pos, ngram) for pos, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        if n == 3:
            metrics["n_repeat_words"] = len(
                {pos + i for pos, _ in repeated for i in range(n)}
            )
        if n <= 4:
            top_chars = max(
                (counts[ngram] * len("".join(ngram)) for _, ngram in repeated),
                default=0,
            )
            metrics[f"top_{n}gram_chars"] = min(top_chars / max(n_chars, 1), 1)
        else:
            covered = {
                pos + i
                for pos, ngram in repeated
                if first_pos[ngram] < pos
                for i in range(n)
            }
            metrics[f"dup_{n}gram_chars"] = sum(
                len(words[pos]) for pos in covered
            ) / max(n_chars, 1)
    return metrics


def test_metrics_match_brute_force(spark):
    rng = random.Random(4)
    parts = ["a ", "é😀 ", "a b c d e f ", "\n", "\n", " ", "#|", "longerword\n"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    result_df = apply_rules(documents(spark, rows))
    result_rows = result_df.collect()
    texts = dict(rows)
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result_rows:
        expected = brute_force_quality_metrics(texts[row.doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_keeps_prose_and_rejects_repetition_at_any_position(spark):
    rows = [
        (1, generate_text(1, 3000)),
        (2, generate_text(1, 3000) + " buy it now" * 700),
        (3, generate_text(2, 100).replace(" ", " | ")),
        (4, None),
    ]
    rows_by_id = {
        row.doc_id: row for row in apply_rules(documents(spark, rows)).collect()
    }
    assert [rows_by_id[n].kept for n in (1, 2, 3, 4)] == [True, False, False, True]
    assert "dup_10gram_chars" in rows_by_id[2].failed_rules
    assert rows_by_id[3].failed_rules == ["symbols_per_word"]
    assert apply_rules(documents(spark, rows), limits={}).filter("NOT kept").isEmpty()


def test_handles_empty_input(spark):
    assert apply_rules(documents(spark, [])).collect() == []
