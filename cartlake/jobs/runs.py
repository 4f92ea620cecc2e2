"""Run metadata for each refresh step, persisted in the lakehouse to survive application restarts.

``_runs/<step>`` holds a step's status history, and ``_reports/<step>`` its latest check results.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from cartlake.errors import QualityError
from cartlake.sources import storage
from cartlake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single refresh attempt. Resumed attempts reuse the original ``run_id``."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    attempt: int = 1


def read_status(lakehouse: Lakehouse, step: str) -> dict | None:
    """Return a step's latest ``run_id``, ``attempt`` and ``status``, or None if it never started."""
    return storage.read_record(lakehouse.spark, lakehouse.path("_runs", step))


def write_status(
    lakehouse: Lakehouse, step: str, run: Run, status: str, **details: object
) -> None:
    """Record the latest status of a step."""
    record = {**asdict(run), "status": status, **details}
    storage.write_record(lakehouse.spark, lakehouse.path("_runs", step), record)


def has_passed(lakehouse: Lakehouse, step: str, run: Run) -> bool:
    """Return whether the step's latest status is ``passed`` and belongs to an attempt of ``run``."""
    record = read_status(lakehouse, step)
    return record is not None and (record["run_id"], record["status"]) == (
        run.run_id,
        "passed",
    )


@contextmanager
def recorded(lakehouse: Lakehouse, step: str, run: Run | None = None) -> Iterator[None]:
    """Mark a step as ``running`` on entry and as ``passed`` or ``failed`` on exit.

    A killed step stays ``running``, so partially written tables are never treated as complete.
    """
    run = run or Run()
    write_status(lakehouse, step, run, "running")
    try:
        yield
    except Exception as error:
        log.warning("Step %s failed: %s", step, error)
        failures = error.failures if isinstance(error, QualityError) else {}
        write_status(
            lakehouse, step, run, "failed", error=str(error), failed_checks=failures
        )
        raise
    write_status(lakehouse, step, run, "passed")
    log.info("Step %s passed", step)


def enforce_checks(
    lakehouse: Lakehouse,
    step: str,
    report: DataFrame,
    name_column: str = "check_name",
    count_column: str = "row_count",
) -> DataFrame:
    """Save a step's report, then return it or raise ``QualityError`` listing every failed check.

    The report has one row per check, with a sequence number in its first column.
    """
    stored_report = storage.store(report, lakehouse.path("_reports", step))
    failed_checks = sorted(stored_report.filter("NOT passed").collect())
    if failed_checks:
        raise QualityError(
            step, {check[name_column]: check[count_column] for check in failed_checks}
        )
    return stored_report


def read_report(lakehouse: Lakehouse, step: str) -> DataFrame:
    """Return the latest report for a step, whether or not it passed."""
    return storage.read_parquet(lakehouse.spark, lakehouse.path("_reports", step))
