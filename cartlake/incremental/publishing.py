"""Write-audit-publish: readers only see table versions that passed their quality checks."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.quality.rules import Rule
from cartlake.sources import storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditResult:
    """Row and violation counts for the candidate version staged at ``path``."""

    path: str
    rows: int
    violations: int

    @property
    def passed(self) -> bool:
        """Whether the candidate is non-empty and has no rule violations."""
        return self.rows > 0 and self.violations == 0


@dataclass(frozen=True)
class AuditedTable:
    """A versioned table under ``root`` whose latest publish record points to the live version.

    Writing that record is the only step visible to readers. Versions are never modified or
    deleted, so rejected versions can be inspected and in-flight reads are never interrupted.
    """

    spark: SparkSession
    root: str
    schema: str
    rules: Sequence[Rule]

    def submit(self, candidate: DataFrame) -> AuditResult:
        """Stage a candidate version, audit the staged data, and publish it if it passes."""
        version = f"versions/{uuid.uuid4().hex}"
        path = f"{self.root}/{version}"
        violation_sql = (
            " OR ".join(f"({rule.violated_when})" for rule in self.rules) or "false"
        )
        staged = storage.store(candidate, path)
        audit = AuditResult(
            path, *staged.selectExpr("count(*)", f"count_if({violation_sql})").first()
        )
        if audit.passed:
            storage.write_record(
                self.spark, f"{self.root}/published", {"version": version}
            )
        else:
            log.warning("Not published: %s", audit)
        return audit

    def read(self) -> DataFrame:
        """Return the published version, or an empty DataFrame if none has been published."""
        record = storage.read_record(self.spark, f"{self.root}/published")
        if record is None:
            return storage.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.root}/{record['version']}"
        )
