"""A byte-level convolutional network that scores whole documents for quality.

Each text is split into chunks that overlap by the filter width minus one, so every convolution
window falls within a chunk. Bytes are embedded and convolved, and each filter is max-pooled per
chunk. The results are mean- and max-pooled across chunks and fed to a single logistic unit. See Kim,
"Convolutional Neural Networks for Sentence Classification", EMNLP 2014.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlake.llm.arrays import (
    make_batched_arrow_udf,
    lengths_to_offsets,
    offsets_to_segment_ids,
    unpack_text_array,
)
from cartlake.llm.samples import sample_by_label

EMBEDDING, WIDTH, FILTERS = 8, 5, 32
STRIDE = 256

_PAD_TOKEN = 256
_CHUNK_BATCH_SIZE = 16
_TRAIN_BATCH_SIZE = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.03, 0.01
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Network(NamedTuple):
    """The learned weights, or a gradient of the same shape."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _Chunks(NamedTuple):
    symbols: np.ndarray
    bounds: np.ndarray
    share_of_text: np.ndarray


class _Activations(NamedTuple):
    peak_at: np.ndarray
    peaks: np.ndarray
    features: np.ndarray
    chances: np.ndarray


def _split_into_chunks(texts: pa.Array) -> _Chunks:
    """Split texts into overlapping, right-padded chunks. An empty text produces one chunk."""
    data, byte_offsets = unpack_text_array(texts)
    lengths = np.diff(byte_offsets)
    chunk_offsets = lengths_to_offsets(np.maximum(-(-lengths // STRIDE), 1))
    text_ids = offsets_to_segment_ids(chunk_offsets)
    starts = (np.arange(len(text_ids)) - chunk_offsets[text_ids]) * STRIDE
    remaining_bytes = (lengths[text_ids] - starts)[:, None]
    chunk_size = STRIDE + WIDTH - 1
    padded = np.concatenate([data, np.zeros(chunk_size, np.int16)])
    tokens = sliding_window_view(padded, chunk_size)[byte_offsets[text_ids] + starts]
    tokens[np.arange(chunk_size) >= remaining_bytes] = _PAD_TOKEN
    return _Chunks(
        tokens,
        chunk_offsets,
        np.clip(remaining_bytes, 1, STRIDE) / np.maximum(lengths, 1)[text_ids, None],
    )


def _forward(network: Network, chunks: _Chunks) -> _Activations:
    max_indices = np.empty((len(chunks.symbols), FILTERS), np.int64)
    pooled = np.empty(max_indices.shape)
    for start in range(0, len(pooled), _CHUNK_BATCH_SIZE):
        batch_slice = slice(start, start + _CHUNK_BATCH_SIZE)
        tokens = chunks.symbols[batch_slice]
        embedded = network.embedding.take(tokens, axis=0).reshape(len(tokens), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        windows = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBEDDING)
        feature_maps = (network.filters @ windows.T).reshape(FILTERS, -1, STRIDE)
        batch_argmax = feature_maps.argmax(axis=2, keepdims=True)
        max_indices[batch_slice] = batch_argmax[..., 0].T
        pooled[batch_slice] = np.take_along_axis(feature_maps, batch_argmax, axis=2)[
            ..., 0
        ].T
    pooled = np.maximum(pooled + network.filter_bias, 0)
    means = np.add.reduceat(pooled * chunks.share_of_text, chunks.bounds[:-1])
    features = np.hstack([means, np.maximum.reduceat(pooled, chunks.bounds[:-1])])
    logits = (features * network.output).sum(axis=1) + network.output_bias
    return _Activations(max_indices, pooled, features, (1 + np.tanh(logits / 2)) / 2)


def compute_gradient(network: Network, texts: pa.Array, labels: np.ndarray) -> Network:
    """Compute the mean log loss gradient, which flows only through windows selected by max pooling."""
    chunks = _split_into_chunks(texts)
    max_indices, pooled, features, probabilities = _forward(network, chunks)
    grad_logits = (probabilities - labels) / len(labels)
    text_ids = offsets_to_segment_ids(chunks.bounds)
    is_max = pooled == features[text_ids, FILTERS:]
    max_share = is_max / np.add.reduceat(is_max, chunks.bounds[:-1])[text_ids]
    mean_weights, max_weights = np.split(network.output, 2)
    grad_pooled = grad_logits[text_ids, None] * (
        chunks.share_of_text * mean_weights + max_share * max_weights
    )
    grad_pooled *= pooled > 0
    windows = sliding_window_view(chunks.symbols, WIDTH, axis=1)
    max_windows = windows[np.arange(len(text_ids))[:, None], max_indices]
    # Accumulate the gradient for each token at each tap of each filter.
    taps = np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH)
    grad_taps = np.bincount(
        (taps * (_PAD_TOKEN + 1) + max_windows).ravel(),
        grad_pooled.repeat(WIDTH),
        taps.size * (_PAD_TOKEN + 1),
    ).reshape(taps.size, -1)
    return Network(
        embedding=grad_taps.T @ network.filters.reshape(-1, EMBEDDING),
        filters=(grad_taps @ network.embedding).reshape(FILTERS, -1),
        filter_bias=grad_pooled.sum(axis=0),
        output=grad_logits @ features,
        output_bias=grad_logits.sum(keepdims=True),
    )


def chances(network: Network, texts: pa.Array) -> np.ndarray:
    """Predict the probability of label 1 for each text."""
    return _forward(network, _split_into_chunks(texts)).chances


def init_network(rng: np.random.Generator) -> Network:
    """Initialise random embeddings and filters, with a zero output layer so every text scores 0.5."""
    fan_in = WIDTH * EMBEDDING
    weights = (
        rng.normal(0, 0.5, (_PAD_TOKEN + 1, EMBEDDING)),
        rng.normal(0, fan_in**-0.5, (FILTERS, fan_in)),
        np.zeros(FILTERS),
        np.zeros(2 * FILTERS),
        np.zeros(1),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def train_network(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 1000,
    max_bytes: int = 16 << 20,
    steps: int = 300,
    seed: int = 0,
) -> Network:
    """Train the network with Adam on at most ``max_texts`` whole texts and ``max_bytes`` per label.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other labels, null ids and null texts are
    excluded, and texts are deduplicated. Batches are class-balanced, and the output bias is then
    shifted by the prior log odds. If either class has no examples, every text scores the prior.
    """
    labels = labels.select("doc_id", col("label").cast("int")).filter("label IN (0, 1)")
    sample = sample_by_label(documents, labels, max_texts, max_bytes, max_labels=2)
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batch_labels = np.arange(_TRAIN_BATCH_SIZE) % 2
    for step in range(1, steps + 1) if len(sample) == 2 else ():
        texts = [
            sample[label][rng.integers(len(sample[label]))] for label in batch_labels
        ]
        grads = compute_gradient(
            network, pa.array(texts, pa.large_binary()), batch_labels
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-6
            weights -= learning_rate * (
                first_moment / (1 - _MEAN_DECAY**step) / denom + _WEIGHT_DECAY * weights
            )
    n_positive, n_negative = labels.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    network.output_bias[0] += np.log((n_positive + 1) / (n_negative + 1))
    return network


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (the probability of label 1) without a shuffle.

    Each score depends only on the row's full text. Null text is scored as an empty string.
    """
    score_udf = make_batched_arrow_udf(
        lambda texts: pa.array(chances(network, texts)), "double"
    )
    return documents.select(
        "doc_id", score_udf(col("text").cast("string")).alias("score")
    )
