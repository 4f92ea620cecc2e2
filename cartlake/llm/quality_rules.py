"""Quality rules that filter out highly repetitive documents.

See Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021.
Each n-gram's rolling hash extends the hash of its first n - 1 words and is computed only when that
prefix repeats, so longer n-grams add almost no cost on ordinary prose.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from cartlake.llm.arrays import (
    GOLDEN_GAMMA,
    make_batched_arrow_udf,
    lengths_to_offsets,
    find_word_spans,
    mix64,
    offsets_to_segment_ids,
    hash_spans,
    struct_array,
    unpack_text_array,
)

# Maximum allowed value of each metric, as published in the Gopher paper.
THRESHOLDS = {
    "symbols_per_word": 0.10,
    "dup_line_share": 0.30,
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_LONGEST_TOP_GRAM, _LONGEST_GRAM = 4, 10
_REPEAT_WINDOW = 3


def _count_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's occurrence count and whether it duplicates an earlier key."""
    codes = pd.factorize(keys)[0]
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[1:] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return np.bincount(codes)[codes], is_duplicate


def _salt_hashes_by_text(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their text id so they match only within the same text."""
    return mix64(hashes + text_ids.astype(np.uint64) * GOLDEN_GAMMA)


class _TextBatch:
    """A batch of texts split into words, with methods to compute quality metrics."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = unpack_text_array(texts)
        self.starts, self.ends = find_word_spans(self.data, self.bounds)
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        word_ids = np.searchsorted(self.ends, continuation_bytes, "right")
        extra_bytes = np.bincount(word_ids, minlength=len(self.ends))
        self.chars_before = lengths_to_offsets(self.ends - self.starts - extra_bytes)
        self.words = np.diff(self.word_bounds)
        self.chars = np.diff(self.chars_before[self.word_bounds])

    def _total(
        self, text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(self.words)).astype(np.int64)

    def _char_share(
        self, text_ids: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> np.ndarray:
        covered_chars = self._total(
            text_ids, self.chars_before[end_word] - self.chars_before[start_word]
        )
        return covered_chars / np.maximum(self.chars, 1)

    def word_measures(self) -> dict[str, np.ndarray]:
        symbol_counts = np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[self.data]), self.bounds)
        )
        return {
            "n_words": self.words,
            "word_chars": self.chars,
            "n_symbols": symbol_counts,
            "symbols_per_word": symbol_counts / np.maximum(self.words, 1),
        }

    def line_measures(self) -> dict[str, np.ndarray]:
        newlines = np.flatnonzero(self.data == ord("\n"))
        starts = np.sort(np.concatenate([self.bounds[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([newlines, self.bounds[1:]]))
        start_word, end_word = np.searchsorted(self.starts, [starts, ends])
        starts, ends, start_word, end_word = (
            x[end_word > start_word] for x in (starts, ends, start_word, end_word)
        )
        text_ids = np.searchsorted(self.bounds, starts, "right") - 1
        is_duplicate = _count_occurrences(
            _salt_hashes_by_text(text_ids, hash_spans(self.data, starts, ends))
        )[1]
        duplicate_counts = self._total(text_ids[is_duplicate])
        return {
            "n_dup_lines": duplicate_counts,
            "dup_line_share": duplicate_counts / np.maximum(self._total(text_ids), 1),
            "dup_line_chars": self._char_share(
                text_ids[is_duplicate], start_word[is_duplicate], end_word[is_duplicate]
            ),
        }

    def gram_measures(self) -> dict[str, np.ndarray]:
        text_ids = offsets_to_segment_ids(self.word_bounds)
        word_hashes = hash_spans(self.data, self.starts, self.ends)
        starts, keys = np.arange(len(text_ids)), _salt_hashes_by_text(
            text_ids, word_hashes
        )
        remaining_words = self.word_bounds[1:][text_ids] - starts
        metrics = {}
        for n in range(2, _LONGEST_GRAM + 1):
            in_bounds = remaining_words[starts] >= n
            starts = starts[in_bounds]
            keys = keys[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
            counts, is_duplicate = _count_occurrences(keys)
            dup_starts = starts[is_duplicate]
            starts, keys, counts = (x[counts > 1] for x in (starts, keys, counts))
            if n == _REPEAT_WINDOW:
                metrics["n_repeat_words"] = self._total(
                    text_ids[starts], _non_overlapping_window_ends(starts, n) - starts
                )
            if n <= _LONGEST_TOP_GRAM:
                max_chars = np.zeros(len(self.words), np.int64)
                ngram_chars = self.chars_before[starts + n] - self.chars_before[starts]
                np.maximum.at(max_chars, text_ids[starts], counts * ngram_chars)
                metrics[f"top_{n}gram_chars"] = np.minimum(
                    max_chars / np.maximum(self.chars, 1), 1
                )
            else:
                fraction = self._char_share(
                    text_ids[dup_starts],
                    dup_starts,
                    _non_overlapping_window_ends(dup_starts, n),
                )
                metrics[f"dup_{n}gram_chars"] = fraction
        return metrics


def _non_overlapping_window_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return each n-word window's end, clipped to the next start to avoid double-counting words."""
    return np.minimum(starts + n, np.append(starts[1:], np.iinfo(np.int64).max))


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    batch = _TextBatch(texts)
    metrics = batch.word_measures() | batch.line_measures() | batch.gram_measures()
    return struct_array({name: metrics[name] for name in (*COUNT_COLUMNS, *THRESHOLDS)})


def apply_rules(
    documents: DataFrame, limits: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Return each row's ``doc_id``, counts, metrics, ``failed_rules`` and ``kept`` without a shuffle.

    ``word_chars`` counts the code points in words. Metrics ending in ``_chars`` are the fraction of
    those in duplicate lines, in duplicate n-grams, or in the repeated n-gram with the most total
    characters. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words in any repeated three-word window, including its first occurrence.

    A document fails each rule whose metric exceeds its limit. Null, empty and blank texts score 0 on
    every metric and so pass all rules. Each row is evaluated independently, regardless of its id.
    """
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in THRESHOLDS
    ]
    metrics = make_batched_arrow_udf(_compute_metrics, ", ".join(fields))(
        col("text").cast("string")
    )
    failures = [when(col(name) > limit, lit(name)) for name, limit in limits.items()]
    return (
        documents.select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .withColumn(
            "failed_rules", array_compact(array(*failures).cast("array<string>"))
        )
        .withColumn("kept", size("failed_rules") == 0)
    )
