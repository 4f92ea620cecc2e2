"""Checkpoint pipeline stage outputs so that a run can resume after an application failure."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlake.errors import BadInputError, MissingInputError
from cartlake.sources import storage


class StageStore:
    """Stage checkpoints for one run over ``data_dir``, each stored in ``<root>/<stage>``.

    Each attempt writes to a unique folder and then records it in a commit marker, so partial output
    is never read and no data is overwritten. A stage built from a different ``data_dir`` is
    rejected. Changes to documents or settings are not detected: use a new ``root`` in that case.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str):
        self.spark = spark
        self.root = root
        self.data_dir = storage.qualify_path(spark, data_dir)

    def _path(self, stage: str, name: str) -> str:
        return storage.subfolder_path(self.root, stage, name)

    def _record(self, stage: str) -> dict | None:
        marker = storage.read_record(self.spark, self._path(stage, "_finished"))
        if marker and marker["data_dir"] != self.data_dir:
            raise BadInputError(f"{self.root} holds a run over {marker['data_dir']}")
        return marker

    def has(self, stage: str) -> bool:
        """Return whether the stage has been committed."""
        return self._record(stage) is not None

    def write(self, stage: str, df: DataFrame) -> None:
        """Write a stage's output, then a commit marker with its location and row count."""
        folder = f"rows-{uuid.uuid4().hex}"
        row_count = storage.write_parquet(df, self._path(stage, folder))
        marker = {"data_dir": self.data_dir, "folder": folder, "row_count": row_count}
        storage.write_record(self.spark, self._path(stage, "_finished"), marker)

    def read(self, stage: str) -> DataFrame:
        """Read the output of a committed stage."""
        marker = self._record(stage)
        if marker is None:
            raise MissingInputError(f"Stage {stage} has not finished under {self.root}")
        return storage.read_parquet(self.spark, self._path(stage, marker["folder"]))
