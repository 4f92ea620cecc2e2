"""Build each document's set of word shingles, sorted by ascending corpus frequency.

One row per shingle would make the corpus several times larger, so shingles are shuffled as arrays.
Texts are partitioned into *blocks* and shingle hashes into *buckets*, both of bounded size. Shingle
counts are pre-aggregated per block, summed per bucket into corpus frequencies, and joined back to
the blocks. A shingle that appears in every document therefore costs only one entry per block.
"""

from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64, zeroifnull

from cartlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_word_spans,
    list_array,
    unpack_list_array,
    mix64,
    offsets_to_segment_ids,
    find_run_offsets,
    segment_sums,
    hash_spans,
    unpack_text_array,
)

BLOCK_BYTES = 4 << 20
# Per-row overhead, so that a block cannot hold an unbounded number of empty texts.
_ROW_BYTES = 32
_HASH_BITS = 56
_KEY_BITS = 32
_FREQUENCY_LEVELS_PER_DOUBLING = 3


def _compute_shingle_sets(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
    data, offsets = unpack_text_array(block["text"].combine_chunks())
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = find_word_spans(data, offsets)
    word_hashes = np.concatenate(
        [hash_spans(data, starts, ends), np.zeros(shingle_size, np.uint64)]
    )
    word_offsets = np.searchsorted(starts, offsets)
    text_ids = offsets_to_segment_ids(word_offsets)
    words_left = word_offsets[1:][text_ids] - np.arange(len(text_ids))
    hashes = np.zeros(len(text_ids), np.uint64)
    for i in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[i : i + len(text_ids)] * (
            words_left > i
        )
    is_complete = (
        words_left >= np.minimum(np.diff(word_offsets), shingle_size)[text_ids]
    )
    shingles = (mix64(hashes[is_complete]) >> np.uint64(64 - _HASH_BITS)).astype(
        np.int64
    )
    offsets = lengths_to_offsets(is_complete)[word_offsets]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    """Return a block's distinct shingles and their counts, with one row per bucket.

    Only the low bits of each hash are shuffled. Shingles that collide within a bucket are counted
    together, which may affect their sort order but never changes a result.
    """
    shingles, counts = np.unique(
        _compute_shingle_sets(block, shingle_size)[0], return_counts=True
    )
    bucket_ids = (shingles >> _KEY_BITS) * num_buckets >> (_HASH_BITS - _KEY_BITS)
    offsets = find_run_offsets(bucket_ids)
    return pa.table(
        {
            "sender": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "bucket": bucket_ids[offsets[:-1]],
            "keys": list_array(shingles.astype(np.int32), offsets),
            "counts": list_array(counts.astype(np.int32), offsets),
        }
    )


def _compute_bucket_frequencies(asked: pa.Table) -> pa.Table:
    """Sum per-block shingle counts into log-scale corpus frequencies; 0 means one occurrence."""
    keys, offsets = unpack_list_array(asked["keys"])
    shingle_ids = np.unique(keys, return_inverse=True)[1]
    frequencies = np.bincount(shingle_ids, unpack_list_array(asked["counts"])[0])
    levels = np.ceil(_FREQUENCY_LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(
        np.int8
    )
    level_lists = list_array(levels[shingle_ids], offsets)
    return asked.select(["sender", "bucket"]).append_column("levels", level_lists)


def _sort_block_by_frequency(
    block: pa.Table, frequencies: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    shingles, offsets = _compute_shingle_sets(block, shingle_size)
    levels = unpack_list_array(frequencies.sort_by("bucket")["levels"])[0].astype(
        np.int64
    )
    levels = levels[np.unique(shingles, return_inverse=True)[1]]
    tokens = levels << _HASH_BITS | shingles
    sizes = np.diff(offsets)
    shared_sizes = segment_sums(levels > 0, offsets)
    is_candidate = (
        shared_sizes * threshold.denominator
        >= np.maximum(sizes, 1) * threshold.numerator
    )
    digests = [None] * len(block)
    shared_tokens = [None] * len(block)
    for row in np.flatnonzero(is_candidate):
        sorted_tokens = np.sort(tokens[offsets[row] : offsets[row + 1]])
        digests[row] = blake2b(sorted_tokens, digest_size=16).digest()
        shared_tokens[row] = sorted_tokens[-shared_sizes[row] :]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "version": block["version"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_tokens, pa.list_(pa.int64())),
        }
    )


def get_versioned_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``version`` hash that distinguishes texts sharing an id."""
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.withColumn("version", xxhash64("doc_id", "text"))


def build_frequency_ordered_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``shared`` tokens of each text's shingle set.

    ``texts`` is the output of ``get_versioned_texts``. A token is a shingle's 56-bit hash with its
    frequency level in the high bits, so sorting ascending puts rare shingles first. Shingles that
    occur once would sort first but cannot match, so ``shared`` omits them. If they alone keep a
    document's similarity below ``threshold``, its ``digest`` and ``shared`` are null.
    """
    total_bytes = texts.agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
    ).first()[0]
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max((total_bytes or 0) // BLOCK_BYTES, shuffle_partitions)
    blocks = texts.withColumn("block", pmod("version", num_blocks)).groupBy("block")
    frequencies = (
        blocks.applyInArrow(
            lambda block: _count_block_shingles(block, shingle_size, num_blocks),
            "sender long, bucket long, keys array<int>, counts array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_bucket_frequencies,
            "sender long, bucket long, levels array<tinyint>",
        )
    )
    return blocks.cogroup(frequencies.groupBy("sender")).applyInArrow(
        lambda block, freqs: _sort_block_by_frequency(
            block, freqs, shingle_size, threshold
        ),
        "doc_id long, version long, size long, digest binary, shared array<long>",
    )
