"""Read CSV files with per-file headers, loading every column as a string.

Columns are matched by normalized name. Files with empty or duplicate column names are rejected
entirely. Each record includes ``_file_name`` and ``_record_no``, its 1-based position in the file.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    replace,
    transform,
    try_url_decode,
    when,
)

from cartlake.errors import MissingInputError
from cartlake.functions import csv_text
from cartlake.operators.joins import broadcast_if_small, lookup
from cartlake.operators.sampling import take_ordered
from cartlake.operators.shaping import with_sql_columns
from cartlake.sources import storage
from cartlake.sources.large_csv import LargeCsvParser

FILE_NAME_COLUMN = "_file_name"
RECORD_NO_COLUMN = "_record_no"
MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024
# Spark's default file open cost is 4 MB, which limits a task to 32 files. Parsing text is slower
# than scanning, so opening a file costs the equivalent of far fewer bytes.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128KB"}
_FIRST_FILES = 64
# Spark decompresses files with these extensions. Assume a 10:1 compression ratio.
_UNCOMPRESSED_BYTES_SQL = "_metadata.file_size * IF(_metadata.file_name RLIKE '[.](gz|bz2|lz4|zstd?)$', 10, 1)"


def with_header(files_df: DataFrame) -> DataFrame:
    """Add the normalized header as ``names``, parsed from the full file text in ``content``."""
    return (
        files_df.withColumn("_header", csv_text.extract_header("content"))
        .withColumn("names", csv_text.column_names("_header"))
        .drop("_header")
    )


def rejected(headers_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``names`` for files with empty or duplicate column names."""
    return headers_df.filter(csv_text.has_empty_or_duplicate_name("names")).select(
        "file_name", "names"
    )


def _header_positions(columns: Sequence[str]) -> Column:
    """Return each column's 0-based header index (-1 if missing), or null for a rejected header."""
    requested_names = lit(list(columns)).cast("array<string>")
    positions = transform(
        requested_names, lambda name: array_position("names", name) - 1
    )
    return when(
        ~csv_text.has_empty_or_duplicate_name("names"), positions.cast("array<int>")
    ).alias("positions")


def _map_fields_to_columns(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    mapped_df = records_df.withColumn("fields", csv_text.fields("record")).selectExpr(
        *[
            f"get(fields, positions[{index}]) AS `{name}`"
            for index, name in enumerate(columns)
        ],
        f"file_name AS {FILE_NAME_COLUMN}",
        f"CAST(record_no AS BIGINT) AS {RECORD_NO_COLUMN}",
    )
    return with_sql_columns(
        mapped_df, {name: csv_text.null_if_marker(name) for name in columns}
    )


def parse_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse data records from a batch or streaming DataFrame of ``file_name`` and ``content``.

    Does not require a shuffle.
    """
    accepted_records = when(isnotnull("positions"), csv_text.split_records("content"))
    records_df = (
        with_header(files_df)
        .select("file_name", "content", _header_positions(columns))
        .select("file_name", "positions", posexplode(accepted_records))
        .toDF("file_name", "positions", "record_no", "record")
    )
    return _map_fields_to_columns(records_df.filter("record_no > 0"), columns)


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


class CsvFiles:
    """Reader for the CSV file or directory of CSV files at ``path``.

    A file of up to ``whole_file_bytes`` is parsed by a single task. Larger files are read as blocks
    in parallel, with identical results for any content. File names are percent-decoded because the
    landing directory encodes names that a file system would treat as hidden or invalid.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        if not storage.has_files(spark, path):
            raise MissingInputError(f"No CSV file at {path}")
        self.spark = spark
        self.path = path
        self._is_small = expr(_UNCOMPRESSED_BYTES_SQL) <= whole_file_bytes
        stored_name = _percent_decode(col("_metadata.file_name"))
        self._file_name = _percent_decode(stored_name).alias("file_name")

    @cached_property
    def _small_files(self) -> DataFrame:
        files_df = self.spark.read.text(self.path, wholetext=True).filter(
            self._is_small
        )
        return files_df.select(self._file_name, col("value").alias("content"))

    @cached_property
    def _large_files(self) -> LargeCsvParser | None:
        lines_df = self.spark.read.text(self.path, lineSep="\n").filter(~self._is_small)
        if lines_df.isEmpty():
            return None
        block_lines_df = lines_df.select(
            self._file_name, "_metadata.file_block_start", "value"
        )
        return LargeCsvParser(block_lines_df.toDF("file_name", "block", "line"))

    @cached_property
    def _large_file_headers(self) -> DataFrame:
        names = csv_text.column_names("record").alias("names")
        return storage.materialize(
            self._large_files.headers().select("file_name", names)
        )

    def headers(self) -> DataFrame:
        """Return the ``file_name`` and normalized column ``names`` of each non-empty file."""
        headers_df = with_header(self._small_files).select("file_name", "names")
        if self._large_files is None:
            return headers_df
        return headers_df.unionByName(self._large_file_headers)

    def inspect_headers(self, rejected_path: str) -> tuple[list[str], int]:
        """Write rejected headers to ``rejected_path`` and collect accepted columns in one pass.

        Returns the sorted names of all accepted columns and the number of rejected files.
        """
        is_invalid = csv_text.has_empty_or_duplicate_name("names")
        observation = Observation()
        headers_df = self.headers().observe(
            observation,
            collect_set(when(~is_invalid, array_sort("names"))).alias("layouts"),
            count_if(is_invalid).alias("rejected"),
        )
        rejected(headers_df).write.mode("overwrite").parquet(rejected_path)
        return (
            sorted(set().union(*observation.get["layouts"])),
            observation.get["rejected"],
        )

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` from every data record. Columns missing from a file are null."""
        small_records_df = parse_files(self._small_files, columns)
        if self._large_files is None:
            return small_records_df
        positions_df = self._large_file_headers.select(
            "file_name", _header_positions(columns)
        ).dropna()
        large_records_df = self._large_files.data_records()
        large_records_df = lookup(
            large_records_df, broadcast_if_small(positions_df), "file_name", "inner"
        )
        return small_records_df.unionByName(
            _map_fields_to_columns(large_records_df, columns)
        )

    def read_first(self, columns: Sequence[str], limit: int) -> DataFrame:
        """Read and materialize the first ``limit`` records, ordered by file name and position.

        Starts with the first few files and opens more only if there are too few records.
        """
        records_df = self.read(columns)
        file_names_df = self.spark.read.load(self.path, "binaryFile").select(
            self._file_name
        )
        file_limit = _FIRST_FILES
        while True:
            first_files_df = file_names_df.orderBy("file_name").limit(file_limit)
            file_count, last_file = first_files_df.selectExpr(
                "count(*)", "max(file_name)"
            ).first()
            candidates_df = records_df.filter(col(FILE_NAME_COLUMN) <= last_file)
            result_df, row_count = storage.materialize_with_count(
                take_ordered(candidates_df, [FILE_NAME_COLUMN, RECORD_NO_COLUMN], limit)
            )
            if row_count == limit or file_count < file_limit:
                return result_df
            file_limit *= 16
