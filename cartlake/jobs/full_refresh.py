"""End-to-end refresh, from landing files and holiday API responses to the star schema."""

from collections.abc import Mapping
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cartlake.jobs import runs
from cartlake.jobs.holidays import (
    FIRST_YEAR,
    LAST_YEAR,
    HolidaySource,
    refresh_holidays,
)
from cartlake.jobs.ingest import refresh_bronze
from cartlake.jobs.layers import refresh_gold, refresh_silver
from cartlake.operators.shaping import union_all
from cartlake.plans import gold, silver
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.schemas import CSV_DATASETS

# Steps in execution order, mapped to the layer and tables that each one publishes.
STEPS = {
    "bronze": ("bronze", CSV_DATASETS),
    "holidays": ("bronze", ("holidays",)),
    "silver": ("silver", tuple(silver.TABLES)),
    "gold": ("gold", gold.TABLE_NAMES),
}
_FULL_REFRESH_STEP = "full_refresh"


def _start_or_resume_run(lakehouse: Lakehouse, resume: bool) -> runs.Run:
    last_run = runs.read_status(lakehouse, _FULL_REFRESH_STEP) if resume else None
    run = (
        runs.Run(last_run["run_id"], last_run["attempt"] + 1)
        if last_run
        else runs.Run()
    )
    runs.write_status(lakehouse, _FULL_REFRESH_STEP, run, "started")
    return run


def refresh_all(
    inputs: Mapping[str, str],
    holiday_source: HolidaySource,
    lakehouse: Lakehouse,
    *,
    sample_limit: int | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    run_time: str | None = None,
    resume: bool = False,
    stop_after: str = "gold",
) -> list[str]:
    """Run the steps in order through ``stop_after`` and return the names of the executed steps.

    Each layer reads the published tables of the upstream layer and starts only if the upstream
    checks passed. With ``resume``, the latest run continues from the first step that has not
    passed; that step and all downstream steps are fully rebuilt.
    """
    step_names = list(STEPS)
    selected_steps = step_names[: step_names.index(stop_after) + 1]
    run = _start_or_resume_run(lakehouse, resume)
    step_runners = {
        "bronze": lambda: refresh_bronze(inputs, lakehouse, sample_limit, run),
        "holidays": lambda: refresh_holidays(
            holiday_source, lakehouse, first_year, last_year, run_time, run
        ),
        "silver": lambda: refresh_silver(lakehouse, lakehouse, run),
        "gold": lambda: refresh_gold(lakehouse, lakehouse, run),
    }
    pending_steps = list(
        dropwhile(lambda step: runs.has_passed(lakehouse, step, run), selected_steps)
    )
    for step in pending_steps:
        step_runners[step]()
    return pending_steps


def list_published_tables(lakehouse: Lakehouse) -> DataFrame:
    """List each table of a completed refresh with its row count and the ``attempt`` that wrote it."""
    count_dfs = []
    for step, (layer, table_names) in STEPS.items():
        tables = {name: lakehouse.read(layer, name) for name in table_names}
        attempt = runs.read_status(lakehouse, step)["attempt"]
        count_dfs += [
            df.agg(
                lit(layer).alias("layer"),
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                lit(attempt).alias("attempt"),
            )
            for name, df in tables.items()
        ]
    return union_all(count_dfs)
