"""Distributed record boundary detection for CSV files that are too large for one task.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. However,
each line, and therefore each block of lines, either preserves the quote state, toggles it, or
resets it to a fixed value. One summary row per block is thus enough to derive each block's initial
state. See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics",
SIGMOD 2019.

``open_0`` is the quote state after a line or block that starts outside quotes, and ``open_1`` is
the state after one that starts inside quotes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from cartlake.functions.csv_text import ends_in_quotes, has_lone_quote
from cartlake.operators.joins import broadcast_if_small
from cartlake.operators.shaping import union_all
from cartlake.sources.storage import materialize

_BLOCK_KEYS = ["file_name", "block"]
_TOGGLES_QUOTE_STATE = "open_0 AND NOT open_1"
_BEGINS_RECORD = "NOT (starts_open OR is_blank)"


def _with_quote_state(
    steps: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``, derived from the last reset and the toggles since."""
    last_reset = last(
        expr("IF(open_0 = open_1, open_0 != flipped, NULL)"), ignorenulls=True
    )
    return (
        steps.withColumn(
            "flipped", count_if(expr(_TOGGLES_QUOTE_STATE)).over(window) % 2 == 1
        )
        .withColumn(
            "ends_open",
            coalesce(last_reset.over(window), initial_state) != col("flipped"),
        )
        .withColumn(
            "starts_open", coalesce(lag("ends_open").over(window), initial_state)
        )
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one summary row per block.

    ``entered_open`` means the block starts inside quotes, and ``is_plain`` means it has exactly one
    record per line.

    An unclosed quote is treated as a literal character, so no field is open after a file's last
    lone quote. ``final_quote`` holds that quote's line number for the block that contains it.
    """
    last_reset = "max(IF(open_0 = open_1, struct(line_no, open_0), NULL)) AS settled"
    toggled_since_reset = (
        "size(filter(flips, no -> no > coalesce(settled.line_no, -1))) % 2 = 1"
    )
    blocks_df = (
        lines_df.groupBy(*_BLOCK_KEYS)
        .agg(
            F.min("line_no").alias("first_line"),
            count("*").alias("line_count"),
            expr("bool_or(open_0 OR is_blank) AS is_uneven"),
            expr("max(IF(has_lone_quote, line_no, NULL)) AS last_quote"),
            expr(f"collect_list(IF({_TOGGLES_QUOTE_STATE}, line_no, NULL)) AS flips"),
            expr(last_reset),
        )
        .withColumn(
            "open_0",
            expr(f"coalesce(settled.open_0, false) != ({toggled_since_reset})"),
        )
        .withColumn("open_1", expr("IF(settled IS NULL, NOT open_0, open_0)"))
    )
    file_window = Window.partitionBy("file_name")
    remaining_quote_blocks = count("last_quote").over(
        file_window.orderBy(desc("block"))
    )
    starts_in_quotes = col("starts_open") & (remaining_quote_blocks > 0)
    return _with_quote_state(
        blocks_df, file_window.orderBy("block"), lit(False)
    ).select(
        *_BLOCK_KEYS,
        "first_line",
        "line_count",
        when(remaining_quote_blocks == 1, col("last_quote")).alias("final_quote"),
        starts_in_quotes.alias("entered_open"),
        (~starts_in_quotes & ~col("is_uneven")).alias("is_plain"),
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")


def _resolve_line_quote_states(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the lines of non-plain blocks with their quote states."""
    may_stay_open = expr("NOT line_no <=> final_quote")
    transitions = {name: col(name) & may_stay_open for name in ("open_0", "open_1")}
    non_plain_df = lines_df.join(
        blocks_df.filter("NOT is_plain"), _BLOCK_KEYS
    ).withColumns(transitions)
    return _with_quote_state(non_plain_df, _block_window(), col("entered_open"))


class LargeCsvParser:
    """Assembles CSV records from files scanned as ``file_name``, ``block`` and ``line``.

    ``lines_df`` must come directly from the scan, split on LF only, and ``block`` must increase
    within a file. The files are read once. A block is shuffled only if it has empty lines or quoted
    line breaks. Results contain ``file_name``, ``record_no`` and the ``record`` text.
    """

    def __init__(self, lines_df: DataFrame):
        self._lines = materialize(
            lines_df.select(
                "*",
                monotonically_increasing_id().alias("line_no"),
                col("line").isin("", "\r").alias("is_blank"),
                has_lone_quote("line").alias("has_lone_quote"),
                ends_in_quotes("line", starts_in_quotes=False).alias("open_0"),
                ends_in_quotes("line", starts_in_quotes=True).alias("open_1"),
            )
        )
        blocks_df = broadcast_if_small(_summarize_blocks(self._lines))
        start_counts_df = (
            _resolve_line_quote_states(self._lines, blocks_df)
            .filter(_BEGINS_RECORD)
            .groupBy(*_BLOCK_KEYS)
            .count()
        )
        record_count = expr("IF(is_plain, line_count, coalesce(count, 0))")
        offset = (
            F.sum(record_count).over(Window.partitionBy("file_name").orderBy("block"))
            - record_count
        )
        self._blocks = broadcast_if_small(
            blocks_df.join(start_counts_df, _BLOCK_KEYS, "left").withColumn(
                "records_before", offset
            )
        )

    def _records(self, lines_df: DataFrame, condition: str) -> DataFrame:
        plain_df = lines_df.join(
            self._blocks.filter("is_plain"), _BLOCK_KEYS
        ).selectExpr(
            "file_name", "records_before + line_no - first_line AS record_no", "line"
        )
        running_count = count_if(expr(_BEGINS_RECORD)).over(_block_window())
        non_plain_df = (
            _resolve_line_quote_states(lines_df, self._blocks)
            .withColumn("record_no", col("records_before") + running_count - 1)
            .filter("starts_open OR NOT is_blank")
        )
        sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))
        multiline_df = (
            non_plain_df.filter("starts_open OR ends_open")
            .groupBy("file_name", "record_no")
            .agg(array_join(sorted_lines["line"], "\n").alias("line"))
        )
        single_line_df = non_plain_df.filter("NOT (starts_open OR ends_open)").select(
            *plain_df.columns
        )
        record_expr = (
            r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
        )
        records_df = union_all([plain_df, single_line_df, multiline_df]).filter(
            condition
        )
        return records_df.selectExpr("file_name", "record_no", record_expr)

    def headers(self) -> DataFrame:
        """Return each file's header (record 0). The scan skips later blocks."""
        (last_block,) = (
            self._blocks.filter("records_before <= 1").agg(F.max("block")).first()
        )
        return self._records(
            self._lines.filter(col("block") <= last_block), "record_no = 0"
        )

    def data_records(self) -> DataFrame:
        """Return all records after the header, numbered from 1 within each file."""
        return self._records(self._lines, "record_no > 0")
