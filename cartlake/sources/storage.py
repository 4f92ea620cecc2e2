"""Helpers for paths, JSON metadata and intermediate tables on any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from cartlake.errors import MissingInputError

# Directories created by ``materialize`` inside the current ``scratch`` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a directory that directly contains one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.listFiles(hadoop_path, False).hasNext()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _latest_record_no(spark: SparkSession, path: str) -> int:
    """Return the latest record version, or 0. Versions are contiguous, so no listing is needed."""
    fs, directory = _get_fs_and_path(spark, path)
    version, step = 0, 1
    while step:
        if fs.exists(directory.suffix(f"/{version + step}.json")):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record as the next version in the directory ``path``.

    The record is written to a temporary file and then renamed, and existing versions are never
    overwritten. Readers therefore see either the old or the new record, even on a file system
    without atomic overwrites. Concurrent writers are not supported.
    """
    fs, target_path = _get_fs_and_path(
        spark, f"{path}/{_latest_record_no(spark, path) + 1}.json"
    )
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not store {target_path}; is another job writing there?")


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read the latest record written to ``path`` by ``write_record``, if any."""
    version = _latest_record_no(spark, path)
    if not version:
        return None
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{version}.json")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/cartlake/{prefix}-{uuid.uuid4().hex}"


def subfolder_path(root: str, *names: str) -> str:
    """Join ``names`` onto ``root``, rejecting empty names and path traversal."""
    for name in names:
        if "/" in name or not name.strip("."):
            raise ValueError(f"Not a plain name: {name!r}")
    return "/".join((root, *names))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet data at ``path``, raising ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No Parquet data at {path}")
    return spark.read.parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet data at ``path``, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, schema)


def overwrite_writer(df: DataFrame, table_format: str = "parquet") -> DataFrameWriter:
    """Return an overwrite-mode writer for persistent tables.

    Parquet uses Zstandard unless the session configures a codec. Snappy, Spark's default, cannot
    compress the hexadecimal IDs that make up most of these tables.
    """
    writer = df.write.mode("overwrite").format(table_format)
    if table_format != "parquet":
        return writer
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return writer.option("compression", codec)


def static_overwrite_writer(
    df: DataFrame, table_format: str = "parquet"
) -> DataFrameWriter:
    """Return a writer that overwrites the whole table, even if the session uses dynamic mode."""
    return overwrite_writer(df, table_format).option("partitionOverwriteMode", "static")


def write_parquet(df: DataFrame, path: str, count_condition: str = "true") -> int:
    """Overwrite the Parquet data at ``path`` and return the row count observed during the write.

    All rows are written, but only those matching the SQL predicate ``count_condition`` are counted.
    """
    observation = Observation()
    observed_df = df.observe(observation, count_if(expr(count_condition)).alias("rows"))
    observed_df.write.mode("overwrite").parquet(path)
    return observation.get["rows"]


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the data written from ``df`` to ``path``, reusing its schema to skip inference."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet data at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_back(df, path)


def _new_scratch_folder(spark: SparkSession) -> str:
    path = new_folder_path(spark, "step")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the data written by ``materialize`` inside this ``with`` block when the block exits.

    This keeps long-running jobs, such as streams, from filling the shared directory.
    """
    created_paths = []
    token = _scratch_folders.set(created_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in created_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory so that it can be reused without recomputation.

    Unlike a cache, the copy survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics. It is deleted when the application or a ``scratch`` block ends.
    """
    return store(df, _new_scratch_folder(df.sparkSession))


def materialize_with_count(
    df: DataFrame, count_condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching the SQL predicate ``count_condition``."""
    path = _new_scratch_folder(df.sparkSession)
    count = write_parquet(df, path, count_condition)
    return read_back(df, path), count
