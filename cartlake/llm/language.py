"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text compresses best with the
dictionary whose words and spellings it shares; see Benedetto et al., "Language Trees and Zipping",
Physical Review Letters 88, 2002.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, make_valid_utf8, substring

from cartlake.llm.arrays import make_batched_arrow_udf, struct_array
from cartlake.llm.expressions import pack_rows, unpack_rows
from cartlake.llm.samples import sample_by_label

UNDETERMINED = "und"

_EXCERPT_CHARS = 192
# Compress in chunks, or a long text would mostly match against itself instead of the dictionary.
_CHUNK_BYTES = 2048
_LEVEL, _SHORTEST_MATCH = 5, 4
# Zstandard stores very short inputs uncompressed with any dictionary. Padding forces compression.
_PADDING = bytes(64)
_RESULT_FIELDS = {"lang_pred": "string", "score": "double", "rejected": "boolean"}


def _folded(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()


def train_dictionaries(
    documents: DataFrame, excerpts: int = 512, max_languages: int = 500
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from the middle of up to ``excerpts`` of its documents.

    Many short excerpts represent a language better than a few full texts. Rows with a missing id,
    language or text are skipped, and duplicates count once. Rows that share an id each keep their
    own language label.
    """
    text = make_valid_utf8(col("text").cast("string"))
    excerpt_start = greatest(((length(text) - _EXCERPT_CHARS) / 2).cast("int"), lit(1))
    sample = sample_by_label(
        documents.filter("text != ''").select(
            "doc_id",
            "lang",
            substring(text, excerpt_start, _EXCERPT_CHARS).alias("text"),
        ),
        col("lang").cast("string"),
        max_texts=excerpts,
        max_bytes=excerpts * _EXCERPT_CHARS * 4,
        max_labels=max_languages,
    )
    return {
        lang: b" ".join(_folded(pa.array(texts, pa.string())))
        for lang, texts in sample.items()
    }


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self.dictionaries = dict(sorted(dictionaries.items()))
        self.min_margin = min_margin

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, padded to at least two with empty-dictionary baselines."""
        contents = list(self.dictionaries.values())
        contents += [b""] * (2 - len(contents))
        params = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL,
            source_size=_CHUNK_BYTES,
            dict_size=max(map(len, contents)),
            min_match=_SHORTEST_MATCH,
        )
        compressors = []
        for content in contents:
            raw_dict = zstandard.ZstdCompressionDict(
                _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
            )
            raw_dict.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
            )
        return compressors

    def classify(self, texts: pa.Array) -> pa.StructArray:
        row_indices, chunks = [], []
        for row_index, text in enumerate(_folded(texts)):
            for start in range(0, len(text), _CHUNK_BYTES):
                row_indices.append(row_index)
                chunks.append(
                    b" " + text[start : start + _CHUNK_BYTES] + b" " + _PADDING
                )
        row_indices = np.array(row_indices, np.int64)
        sizes = [
            np.bincount(
                row_indices,
                [len(compressor.compress(chunk)) for chunk in chunks],
                len(texts),
            )
            for compressor in self.compressors
        ]
        languages = np.array(list(self.dictionaries) or [UNDETERMINED])
        best_index = np.argmin(sizes[: len(languages)], axis=0)
        best_size = np.min(sizes[: len(languages)], axis=0)
        second_size = np.sort(sizes, axis=0)[1]
        has_letter = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        margin = np.where(
            has_letter, (second_size - best_size) / np.maximum(second_size, 1), 0
        )
        return struct_array(
            {
                "lang_pred": np.where(has_letter, languages[best_index], UNDETERMINED),
                "score": margin,
                "rejected": ~has_letter | (margin < self.min_margin),
            }
        )


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns to the documents, without a shuffle.

    ``lang_pred`` is the language whose dictionary best compresses the full lowercased text, with
    ties broken by name. ``score`` is the relative size reduction over the runner-up. A document is
    ``rejected`` if its score is below ``min_margin``, in which case ``lang_pred`` is unreliable.

    Null texts and texts with no letters are labelled ``und``, scored 0 and rejected, as is every
    text if there are no dictionaries. Each row is classified independently, using only its text.
    """
    return_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items()
    )
    classify = make_batched_arrow_udf(
        _Classifier(dictionaries, min_margin).classify, return_schema
    )
    classified = pack_rows(
        documents, verdict=classify(make_valid_utf8(col("text").cast("string")))
    )
    return unpack_rows(
        classified, {name: col("verdict")[name] for name in _RESULT_FIELDS}
    )
