"""Reproducible SentencePiece segmentation sampling and lossless decoding.

See Kudo, "Subword Regularization", ACL 2018. Forward filtering sums the weights of all paths to
each position in the piece lattice; backward sampling then draws pieces from the end, which yields
each segmentation with its exact probability.

A text is split into independent *segments* between adjacent bytes that no piece contains as a pair.
Segments are deduplicated and batched into a shared lattice; each occurrence is sampled separately.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, size, when, xxhash64

from cartlake.llm.arrays import (
    GOLDEN_GAMMA,
    make_batched_arrow_udf,
    binary_array,
    lengths_to_offsets,
    list_array,
    mix64,
    offsets_to_segment_ids,
    find_run_offsets,
    struct_array,
    unpack_text_array,
)

_SPACE_MARK = "▁"
_NONE = -1
# Bytes of text per lattice. A lattice uses about 100 times the memory of its text.
_LATTICE_BYTES = 512 * 1024


class _Lattice(NamedTuple):
    """Pieces grouped by end position, each with its probability within that group."""

    first_edge: np.ndarray
    piece: np.ndarray
    chance: np.ndarray


class PieceModel:
    """A vocabulary of pieces with log probabilities, plus the 256 byte-fallback pieces.

    ``pieces`` maps ids to (text, log probability), with plain spaces in the text. Ids in neither
    argument decode to an empty string.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        piece_bytes = [b""] * (max(*pieces, *byte_ids) + 1)
        self._log_chances = np.zeros(len(piece_bytes))
        self._is_character = np.zeros(len(piece_bytes), bool)
        self._may_join = np.zeros((256, 256), bool)
        self._byte_ids = np.array(byte_ids, np.int32)
        edges, piece_by_node = {}, {}
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        for piece_id, (text, log_prob) in pieces.items():
            piece_bytes[piece_id] = encoded = text.encode()
            self._log_chances[piece_id], self._is_character[piece_id] = (
                log_prob,
                len(text) == 1,
            )
            for pair in zip(encoded, encoded[1:]):
                self._may_join[pair] = True
            node = _NONE
            for byte in encoded:
                node = edges.setdefault(node << 8 | byte, len(edges))
            piece_by_node[node] = piece_id
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._lengths = np.array([len(encoded) for encoded in piece_bytes])
        # A trie in which each node's id is the index of its incoming edge.
        self._edges = pd.Index(list(edges), np.int64)
        self._piece_at = np.array(
            [piece_by_node.get(node, _NONE) for node in range(len(edges))], np.int32
        )

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file, which must have byte fallback enabled.

        A unigram model's scores are log probabilities. A BPE model's scores are integer merge
        ranks, which are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.floor(scores)):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        texts = [text.replace(_SPACE_MARK, " ") for text in model.id_to_piece(ids)]
        return cls(dict(zip(ids, zip(texts, scores))), byte_ids)

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte position and id of every piece in the segments, longest first."""
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        needs_fallback = np.ones(len(data), bool)
        positions = np.arange(len(data))
        nodes = np.full(len(data), _NONE)
        matches = []
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions])
            active = np.flatnonzero(nodes != _NONE)
            positions = positions[active]
            nodes = nodes[active]
            piece_ids = self._piece_at[nodes]
            terminal = np.flatnonzero(piece_ids != _NONE)
            matches.append((positions[terminal], piece_ids[terminal]))
            character_ends = positions[
                terminal[self._is_character[piece_ids[terminal]]]
            ]
            needs_fallback[character_ends[:, None] - np.arange(len(matches))] = False
            can_advance = has_next[positions]
            positions = positions[can_advance] + 1
            nodes = nodes[can_advance]
        matches.append(
            (np.flatnonzero(needs_fallback), self._byte_ids[data[needs_fallback]])
        )
        ends, piece_ids = zip(*reversed(matches))
        return np.concatenate(ends), np.concatenate(piece_ids)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Lattice:
        """Build the lattice by forward filtering one byte at a time, vectorized across segments."""
        ends, piece_ids = self._matches(data, offsets)
        depths = (np.arange(len(data)) - offsets[offsets_to_segment_ids(offsets)])[ends]
        order = np.argsort(ends, kind="stable")
        downcast_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        order = order[np.argsort(downcast_depths[order], kind="stable")]
        ends = ends[order]
        piece_ids = piece_ids[order]
        depths = depths[order]
        # The last entry of ``log_forward`` is a sentinel for the start of any segment and stays 0.
        lengths = self._lengths[piece_ids]
        predecessors = np.where(lengths > depths, len(data), ends - lengths)
        log_forward = np.zeros(len(data) + 1)
        log_weights = alpha * self._log_chances[piece_ids]
        group_offsets = find_run_offsets(ends)
        depth_offsets = find_run_offsets(depths[group_offsets[:-1]]).tolist()
        for low, high in zip(depth_offsets, depth_offsets[1:]):
            starts = group_offsets[low:high]
            edges = slice(group_offsets[low], group_offsets[high])
            log_weights[edges] += log_forward[predecessors[edges]]
            log_forward[ends[starts]] = np.logaddexp.reduceat(
                log_weights[edges], starts - starts[0]
            )
        first_edge = np.zeros(len(data), np.int64)
        first_edge[ends[group_offsets[:-1]]] = group_offsets[:-1]
        probs = np.exp(log_weights - log_forward[ends])
        # The last piece in each group absorbs the remaining probability mass.
        probs[group_offsets[1:] - 1] = np.inf
        return _Lattice(first_edge, piece_ids, probs)

    def _sample_backward(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Sample each segment with its own seed; return the piece starting at each byte, if any."""
        segments = binary_array(data, offsets).dictionary_encode()
        distinct_data, distinct_offsets = unpack_text_array(segments.dictionary)
        lattice = self._filter_forward(distinct_data, distinct_offsets, alpha)
        starts, remaining = offsets[:-1], np.diff(offsets)
        lattice_starts = distinct_offsets[segments.indices.to_numpy()]
        piece_by_start = np.full(len(data), _NONE, np.int32)
        while len(starts):
            draw = mix64(seeds + remaining.astype(np.uint64) * GOLDEN_GAMMA) / 2.0**64
            piece_ids = _sample_piece(lattice, lattice_starts + remaining - 1, draw)
            remaining = remaining - self._lengths[piece_ids]
            piece_by_start[starts + remaining] = piece_ids
            active = np.flatnonzero(remaining)
            starts, remaining, lattice_starts, seeds = (
                a[active] for a in (starts, remaining, lattice_starts, seeds)
            )
        return piece_by_start

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text. Each random draw depends only on seed and position."""
        data, offsets = unpack_text_array(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        text_ids = offsets_to_segment_ids(np.searchsorted(splits[:-1], offsets))
        segment_seeds = (
            seeds[text_ids]
            + (splits[:-1] - offsets[text_ids]).astype(np.uint64) * GOLDEN_GAMMA
        )
        piece_by_start = np.empty(len(data), np.int32)
        for low, high in pairwise(find_run_offsets(splits[:-1] // _LATTICE_BYTES)):
            chunk = slice(splits[low], splits[high])
            chunk_offsets = splits[low : high + 1] - splits[low]
            piece_by_start[chunk] = self._sample_backward(
                data[chunk], chunk_offsets, segment_seeds[low:high], alpha
            )
        piece_starts = np.flatnonzero(piece_by_start != _NONE)
        return list_array(
            piece_by_start[piece_starts], np.searchsorted(piece_starts, offsets)
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings))
        )
        data, offsets = unpack_text_array(
            self._spellings.take(pc.if_else(is_in_range, ids, None))
        )
        offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        decoded = binary_array(data, offsets).cast(pa.binary())
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


def _sample_piece(lattice: _Lattice, ends: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Pick a piece ending at each of ``ends`` by inverse CDF sampling with the uniform ``draw``."""
    edges = lattice.first_edge[ends]
    pending = np.arange(len(edges))
    while len(pending):
        draw = draw - lattice.chance[edges[pending]]
        still_pending = np.flatnonzero(draw >= 0)
        pending = pending[still_pending]
        draw = draw[still_pending]
        edges[pending] += 1
    return lattice.piece[edges]


def encode(
    documents: DataFrame, model: PieceModel, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, sampled ``token_ids``, ``n_tokens`` and ``lossless``, without a shuffle.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 is uniform,
    and large values select the most likely one. Sampling depends only on ``seed``, id and text, so
    retries and duplicate rows give the same result; change ``seed`` for each epoch. A null id is
    treated like any other key.

    Text is not normalized, and out-of-vocabulary characters use byte fallback. ``lossless`` is true
    if the ids decode to the original text. Empty text has no tokens; null text has null ids.
    """

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.StructArray:
        ids = model.sample(texts, seeds.to_numpy().view(np.uint64), alpha)
        lossless = pc.equal(model.spell(ids), texts.cast(pa.binary())).fill_null(True)
        return struct_array({"ids": ids, "lossless": lossless})

    text = col("text").cast("string")
    encoded = make_batched_arrow_udf(encode_batch, "ids array<int>, lossless boolean")(
        text, xxhash64(lit(seed), "doc_id")
    )
    return documents.select("doc_id", "text", encoded.alias("encoded")).select(
        "doc_id",
        when(text.isNotNull(), col("encoded.ids")).alias("token_ids"),
        size("encoded.ids").cast("long").alias("n_tokens"),
        "encoded.lossless",
    )


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode each array of token ids to text, returning null for a null array.

    Control, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoded = make_batched_arrow_udf(model.spell, "binary")(token_ids)
    return when(token_ids.isNotNull(), make_valid_utf8(decoded.cast("string")))
