"""Write each DataFrame row to a separate text file."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from cartlake.sources.storage import qualify_path


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to the format expected by PyArrow file systems."""
    return hadoop_uri.removeprefix("file:").replace("s3a://", "s3://", 1)


def write_documents(documents_df: DataFrame, output_dir: str) -> None:
    """Write each ``text`` verbatim as UTF-8 to its unique relative ``path`` under ``output_dir``.

    Executors write to a temporary file and rename it once complete, so failed or concurrent task
    attempts never leave a partial file at the target path.
    """
    output_uri = to_arrow_uri(qualify_path(documents_df.sparkSession, output_dir))

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(output_uri)
        for batch in batches:
            target_paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent_dir in {
                target_path.rpartition("/")[0] for target_path in target_paths
            }:
                file_system.create_dir(parent_dir)
            for target_path, text in zip(target_paths, batch["text"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, target_path)
            yield batch.select(["path"])

    written_paths_df = documents_df.select("path", "text").mapInArrow(
        write_partition, "path string"
    )
    written_paths_df.write.format("noop").mode("append").save()
