"""NumPy utilities for batches of strings, represented as a flat byte array plus offsets."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def make_batched_arrow_udf(
    batch_fn: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``batch_fn`` with one Arrow array per argument.

    Batches are split by the size of the first argument (a string or list column), so task memory
    scales with ``BATCH_BYTES`` or the largest value, regardless of Spark's batch row count.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            first_column = columns[0]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(first_column.type)
                else pc.binary_length
            )
            sizes = length_fn(first_column).fill_null(0).to_numpy()
            slice_offsets = find_run_offsets(
                lengths_to_offsets(sizes)[:-1] // BATCH_BYTES
            ).tolist()
            for start, stop in zip(slice_offsets, slice_offsets[1:]):
                yield batch_fn(*(column[start:stop] for column in columns))

    return arrow_udf(process_batches, return_type)


def struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(dict(fields)).to_struct_array()


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the slices of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, treating null lists as empty. Inverse of ``list_array``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def unpack_text_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array. Inverse of ``unpack_text_array``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. Words never cross string boundaries."""
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = ends - starts
    block_offsets = lengths_to_offsets((lengths + 7) // 8)
    span_ids = offsets_to_segment_ids(block_offsets)
    byte_offsets = (np.arange(block_offsets[-1]) - block_offsets[span_ids]) * 8
    blocks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hash_sums = np.add.reduceat(
        mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        block_offsets[:-1],
    )
    return mix64(hash_sums + lengths.astype(np.uint64) * GOLDEN_GAMMA)
