"""Corpus-wide deduplication of repeated line sequences, using only DataFrame functions.

Only hashes and line numbers are compared across documents. Each window's first occurrence is found
with an aggregate, so very common windows are reduced by partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline_outer,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartlake.llm.expressions import WHITE_SPACE, pack_rows, let, unpack_rows
from cartlake.operators.joins import lookup
from cartlake.sources.storage import materialize

_RANGES_TYPE = "array<struct<first: int, last: int>>"


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return a 128-bit hash and first and last line numbers for each window of non-blank lines."""
    numbered = transform(
        lines,
        lambda line, i: struct(
            i.alias("at"), btrim(line, lit(WHITE_SPACE)).alias("line")
        ),
    )
    hashed = transform(
        F.filter(numbered, lambda entry: entry.line != ""),
        lambda entry: struct(
            entry.at.alias("at"),
            xxhash64(entry.line).alias("high"),
            xxhash64(lit(1), entry.line).alias("low"),
        ),
    )

    def build_sliding_windows(hashes: Column) -> Column:
        return transform(
            F.slice(hashes, 1, greatest(size(hashes) - window_size + 1, lit(0))),
            lambda first, i: struct(
                *(
                    xxhash64(*(hashes[i + j][half] for j in range(window_size))).alias(
                        half
                    )
                    for half in ("high", "low")
                ),
                first.at.alias("first"),
                hashes[i + window_size - 1].at.alias("last"),
            ),
        )

    return let(hashed, build_sliding_windows)


def _merge_ranges(covered: Column) -> Column:
    """Merge a document's overlapping or adjacent windows into line ranges. Input must be sorted."""

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(covered, i).first > get(covered, i - 1).last + 1, lit(True))

    return zip_with(
        F.filter(covered, lambda _, i: has_gap_before(i)),
        F.filter(covered, lambda _, i: has_gap_before(i + 1)),
        lambda start, end: struct(start.first.alias("first"), end.last.alias("last")),
    )


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    starts = array_prepend(transform(ranges, lambda span: span.last + 1), 0)
    stops = array_append(ranges.first, size(lines))
    segments = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(segments), "\n")


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text`` and add ``n_removed_lines`` and ``removed_lines``.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace.
    Its first occurrence is the one with the lowest ``doc_id``, then the lowest line number. Every
    later occurrence is removed from its first line through its last, even within the same document.
    ``removed_lines`` lists the removed ranges, which are zero-based and inclusive.

    All rows are returned. Null texts and texts shorter than a window are unchanged, and a text that
    loses all its lines becomes empty. Null ids sort first. Texts that share an id are ordered by
    hash, and rows with the same id and text get the same result.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    packed = pack_rows(
        documents, document=struct("doc_id", xxhash64("text").alias("version"))
    )
    text = col("row.text")
    lines = split(text, "\n")
    windows = packed.select(
        "document", inline_outer(_hash_line_windows(lines, window_lines))
    )
    windows = materialize(windows.dropna(subset="first"))
    position = struct("document", "first")
    duplicate_windows = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("origin"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    removals = (
        lookup(windows, duplicate_windows, ["high", "low"], "inner")
        .filter(position > col("origin"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("first", "last"))).alias("covered"))
        .select("document", let(col("covered"), _merge_ranges).alias("ranges"))
    )
    ranges = coalesce("ranges", array().cast(_RANGES_TYPE))
    deduplicated_text = let(
        lines, lambda all_lines: _remove_line_ranges(all_lines, ranges)
    )
    removed_count = aggregate(ranges, lit(0), lambda acc, x: acc + x.last - x.first + 1)
    return unpack_rows(
        lookup(packed, removals, "document"),
        {
            "text": when(isnull("ranges"), text).otherwise(deduplicated_text),
            "n_removed_lines": removed_count.cast("long"),
            "removed_lines": ranges,
        },
    )
