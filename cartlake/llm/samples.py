"""Deterministic, size-limited sampling of training data."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from cartlake.operators.joins import lookup
from cartlake.sources.storage import materialize, materialize_with_count


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of ``doc_id`` as a string. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def sample_by_label(
    documents: DataFrame,
    labels: Column | DataFrame,
    max_texts: int,
    max_bytes: int,
    max_labels: int,
) -> dict[object, list[bytes]]:
    """Sample up to ``max_texts`` distinct texts, totalling at most ``max_bytes``, for each label.

    ``labels`` is either a per-row label column or a DataFrame of ``doc_id`` and ``label`` that applies
    to every text with that id. Null ids, labels and texts are excluded. Texts are deduplicated and
    sampled by content hash, so the sample is independent of ids and partitioning. Selection shuffles
    only hashes. Raises ``ValueError`` if there are more than ``max_labels`` labels.
    """
    texts_df = documents.filter(octet_length("text") <= max_bytes)
    key_columns = (
        "doc_id",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("bytes"),
    )
    if isinstance(labels, Column):
        labelled_df = texts_df.select(*key_columns, labels.alias("label")).dropna(
            subset=["doc_id", "label"]
        )
    else:
        labels_df = labels.select("doc_id", "label").dropna().distinct()
        labelled_df = lookup(
            texts_df.select(*key_columns), labels_df, "doc_id", "inner"
        )
    distinct_df = materialize(
        labelled_df.groupBy("label", "draw", "bytes").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    counts_df, n_labels = materialize_with_count(distinct_df.groupBy("label").count())
    if n_labels > max_labels:
        raise ValueError(
            f"Found {n_labels} labels, but at most {max_labels} are allowed"
        )
    # Hashes are uniform, so prefiltering to about this many almost surely keeps the max_texts smallest.
    oversample_size = max_texts + 6 * math.sqrt(max_texts) + 20
    label_window = Window.partitionBy("label").orderBy("draw", "bytes")
    sampled_keys_df = (
        distinct_df.join(broadcast(counts_df), "label")
        .filter((col("draw") / 2.0**64 + 0.5) * col("count") <= oversample_size)
        .withColumn("place", row_number().over(label_window))
        .withColumn("bytes_so_far", F.sum("bytes").over(label_window))
        .filter((col("place") <= max_texts) & (col("bytes_so_far") <= max_bytes))
    )
    sampled_df = texts_df.select(*key_columns, "text").join(
        broadcast(sampled_keys_df), ["doc_id", "draw", "bytes"]
    )
    rows = (
        sampled_df.select("label", "place", col("text").cast("binary"))
        .distinct()
        .collect()
    )
    texts_by_label = defaultdict(list)
    for label, _, text in sorted(rows):
        texts_by_label[label].append(bytes(text))
    return dict(texts_by_label)
