"""Count greedy WordPiece tokens in linear time, without materializing the pieces.

See Song et al., "Fast WordPiece Tokenization", EMNLP 2021. Each node in the vocabulary trie stores
a failure link, pointing to the node for the suffix that remains after the longest matching pieces
are popped from the front, and the number of pieces popped. Matching never backtracks.
"""

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlake.llm.arrays import (
    make_batched_arrow_udf,
    lengths_to_offsets,
    segment_sums,
    struct_array,
)

_ROOT, _DEAD = 0, -1
_UNKNOWN = -1


def read_vocabulary(path: str) -> list[bytes]:
    """Read pieces from a ``.tiktoken`` rank file or a WordPiece file with one piece per line.

    Word-initial pieces are returned with a leading space, as in rank files. WordPiece files mark
    continuation pieces with ``##`` instead.
    """
    entries = [
        line.split()[0] for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    if path.endswith(".tiktoken"):
        return [base64.b64decode(entry) for entry in entries]
    return [entry[2:] if entry.startswith(b"##") else b" " + entry for entry in entries]


class LongestMatcher:
    """Longest-match automaton for a vocabulary whose word-initial pieces have a leading space."""

    def __init__(self, pieces: Iterable[bytes]):
        children, terminal_nodes = [{}], set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        self._links = [_DEAD] * len(children)
        self._pops = [0] * len(children)
        self._edges = {}
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                self._edges[parent << 8 | byte] = node
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _ROOT, 1
                    continue
                link = self._links[parent]
                pops = self._pops[parent]
                while link != _DEAD and byte not in children[link]:
                    link, pops = self._links[link], pops + self._pops[link]
                if link != _DEAD:
                    self._links[node], self._pops[node] = children[link][byte], pops

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in a word, or -1 if greedy matching fails."""
        get_child = self._edges.get
        links = self._links
        pops = self._pops
        node, piece_count = _ROOT, 0
        for byte in b" " + word:
            while (child := get_child(node << 8 | byte)) is None:
                piece_count += pops[node]
                node = links[node]
                if node == _DEAD:
                    return _UNKNOWN
            node = child
        while node > _ROOT:
            piece_count += pops[node]
            node = links[node]
        return _UNKNOWN if node == _DEAD else piece_count

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Count words, tokens and unknown words per text, matching each word once per batch."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        piece_counts = np.array(
            [self.pieces_in(word) if word else 0 for word in distinct_words], np.int64
        )
        piece_counts = piece_counts[words.indices.to_numpy()]
        is_unknown = piece_counts == _UNKNOWN
        return struct_array(
            {
                "n_words": segment_sums(piece_counts != 0, offsets),
                "n_tokens": segment_sums(
                    np.where(is_unknown, 1, piece_counts), offsets
                ),
                "n_unknown_words": segment_sums(is_unknown, offsets),
            }
        )


def count_tokens(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown_words``, without a shuffle.

    Words are matched with a leading space and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null, empty and blank texts have no tokens. Each row is counted
    independently, regardless of its id.
    """
    schema = "n_words long, n_tokens long, n_unknown_words long"
    counts = make_batched_arrow_udf(LongestMatcher(pieces).count, schema)(
        col("text").cast("string")
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
