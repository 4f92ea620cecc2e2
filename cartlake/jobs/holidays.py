"""Ingest public holidays from the holiday API."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.errors import BadInputError
from cartlake.jobs.ingest import Staged, register_staged, stage_rows
from cartlake.jobs.runs import Run, enforce_checks, recorded
from cartlake.operators.dedup import keep_least
from cartlake.plans import bronze
from cartlake.plans.silver import HOLIDAYS
from cartlake.quality.rules import check_tables, require_columns, require_rows
from cartlake.sources import storage
from cartlake.sources.json_service import fetch_years
from cartlake.sources.lakehouse import Lakehouse

FIRST_YEAR = 2016
LAST_YEAR = 2018
REQUIRED_COLUMNS = (*HOLIDAYS.source_columns, "_ingestion_source", "_ingestion_layer")

# A URL template with a ``{year}`` placeholder, or a DataFrame of previously recorded responses.
HolidaySource = str | DataFrame


def _load_responses(
    spark: SparkSession,
    source: HolidaySource,
    staging_dir: str,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Load each year's response, reading the source only once. Missing years have a null status."""
    if isinstance(source, str):
        path = storage.subfolder_path(staging_dir, "holiday_answers")
        return fetch_years(spark, source, first_year, last_year, path)
    years = spark.range(first_year, last_year + 1, numPartitions=1).toDF("request_year")
    responses = source.filter(col("request_year").between(first_year, last_year))
    return storage.materialize(years.join(responses, "request_year", "left"))


def find_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that cannot be loaded, with a ``reason`` column."""
    return responses.withColumn("reason", bronze.response_error()).filter(
        "reason IS NOT NULL"
    )


def stage_holidays(
    spark: SparkSession,
    source: HolidaySource,
    staging_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    run_time: str | None = None,
) -> Staged:
    """Stage the holidays for an inclusive year range as string columns, with lineage.

    An invalid response for any year fails the job before staged data is overwritten, because a
    missing year's holidays would silently be marked as regular days. ``run_time`` defaults to now.
    """
    responses = _load_responses(spark, source, staging_dir, first_year, last_year)
    errors = (
        find_invalid_responses(responses)
        .select("request_year", "reason")
        .distinct()
        .collect()
    )
    if errors:
        error_summary = ", ".join(
            f"{year}: {reason}" for year, reason in sorted(errors)
        )
        raise BadInputError(
            f"The holiday service gave no usable answer for {error_summary}"
        )
    holidays = bronze.holidays(
        responses, run_time or datetime.now(timezone.utc).isoformat()
    )
    require_rows(holidays, "the answers of the holiday service")
    return stage_rows(holidays, "holidays", staging_dir)


def refresh_holidays(
    source: HolidaySource,
    lakehouse: Lakehouse,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    run_time: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite ``bronze.holidays`` with the ``stage_holidays`` output and return check results."""
    spark = lakehouse.spark
    staging_dir = lakehouse.path("_staging")
    with recorded(lakehouse, "holidays", run):
        path = stage_holidays(
            spark, source, staging_dir, first_year, last_year, run_time
        ).path
        require_columns(storage.read_parquet(spark, path), REQUIRED_COLUMNS, path)
        published_df = register_staged(lakehouse, path, "holidays")
        return enforce_checks(
            lakehouse, "holidays", check_tables("bronze", {"holidays": published_df})
        )


def backfill_holidays(
    responses: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Write typed holidays from all valid responses and quarantine the invalid responses.

    Holidays are deduplicated, keeping the earliest ``request_year``. Returns the stored holidays.
    """
    storage.write_parquet(find_invalid_responses(responses), quarantine_path)
    exploded_df = bronze.explode_holidays(responses).select(
        "holiday_date", "holiday_name", "holiday_type", "request_year"
    )
    holidays = HOLIDAYS.clean(keep_least(exploded_df, HOLIDAYS.keys, ["request_year"]))
    return storage.store(holidays, path)
