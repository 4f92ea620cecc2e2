"""Ingest CSV files from the landing zone: stage them as Parquet, then publish bronze tables.

Staging first ensures that an unreadable file never affects the published table.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs.runs import Run, enforce_checks, recorded
from cartlake.operators.shaping import cast_columns_to_string
from cartlake.plans.bronze import with_file_lineage, select_orders_with_related_rows
from cartlake.quality.rules import check_tables, require_columns, require_rows
from cartlake.session import apply_default_settings, run_concurrently
from cartlake.sources import storage
from cartlake.sources.csv_files import RECORD_NO_COLUMN, SMALL_FILE_SETTINGS, CsvFiles
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.landing import require_inputs
from cartlake.sources.schemas import CSV_DATASETS, SOURCE_COLUMNS

log = logging.getLogger(__name__)

SAMPLE_ORDERS = 2000
JOIN_KEY_COLUMNS = {
    "orders": ("order_id", "customer_id"),
    "customers": ("customer_id",),
    "order_items": ("order_id",),
}


@dataclass(frozen=True)
class Staged:
    """A dataset staged as Parquet. Each row retains ``_record_no``, its source file position."""

    path: str
    row_count: int
    rows: DataFrame


def rejected_path(staging_dir: str, table: str) -> str:
    """Return the path of the report listing a table's files rejected for invalid headers."""
    return storage.subfolder_path(staging_dir, "rejected_files", table)


def read_dataset(
    spark: SparkSession,
    path: str,
    table: str,
    staging_dir: str,
    limit: int | None = None,
) -> DataFrame:
    """Read the CSV files at ``path``: all records, or the first ``limit`` in file order.

    The schema includes only columns present in at least one accepted file, so that missing columns
    can be detected. For a known ``table``, the expected columns come first.
    """
    files = CsvFiles(spark, path)
    report_path = rejected_path(staging_dir, table)
    header_columns, rejected_count = files.inspect_headers(report_path)
    if rejected_count:
        log.warning(
            "Rejected %d %s files for their header; see %s",
            rejected_count,
            table,
            report_path,
        )
    expected_columns = [
        name for name in SOURCE_COLUMNS.get(table, ()) if name in header_columns
    ]
    columns = list(dict.fromkeys([*expected_columns, *header_columns]))
    return files.read(columns) if limit is None else files.read_first(columns, limit)


def stage_rows(df: DataFrame, table: str, staging_dir: str) -> Staged:
    """Stage bronze rows as Parquet, overwriting the table's previously staged data."""
    path = storage.subfolder_path(staging_dir, "tables", table)
    row_count = storage.write_parquet(df, path)
    log.info("Staged %d rows of %s at %s", row_count, table, path)
    return Staged(path, row_count, storage.read_back(df, path))


def _stage_with_lineage(df: DataFrame, table: str, staging_dir: str) -> Staged:
    return stage_rows(with_file_lineage(df), table, staging_dir)


def stage_csv(
    spark: SparkSession,
    path: str,
    table: str,
    staging_dir: str,
    limit: int | None = None,
) -> Staged:
    """Stage the CSV files at ``path``: all records, or the first ``limit`` in file order."""
    with apply_default_settings(spark, SMALL_FILE_SETTINGS):
        return _stage_with_lineage(
            read_dataset(spark, path, table, staging_dir, limit), table, staging_dir
        )


def _select_related(
    spark: SparkSession,
    inputs: Mapping[str, str],
    staging_dir: str,
    sample_limit: int | None,
) -> dict[str, DataFrame]:
    def read_input(name: str) -> DataFrame:
        limit = sample_limit if name == "orders" else None
        return read_dataset(spark, inputs[name], name, staging_dir, limit)

    tables = run_concurrently(spark, read_input, CSV_DATASETS)
    if sample_limit is None:
        return tables
    for name, join_keys in JOIN_KEY_COLUMNS.items():
        require_columns(tables[name], join_keys, f"the {name} files")
    # Materialize the small set of related rows, since finding even one may require a full scan.
    related_tables = select_orders_with_related_rows(**tables)
    return tables | run_concurrently(
        spark,
        lambda name: storage.materialize(related_tables[name]),
        ("customers", "order_items"),
    )


def stage_related(
    spark: SparkSession,
    inputs: Mapping[str, str],
    staging_dir: str,
    sample_limit: int | None = SAMPLE_ORDERS,
) -> dict[str, Staged]:
    """Stage the first ``sample_limit`` orders with their customers and items, or all rows if None.

    ``inputs`` maps ``orders``, ``customers`` and ``order_items`` to a CSV file or directory.
    Nothing is staged if any of the three selected datasets is empty.
    """
    require_inputs(spark, inputs)
    with apply_default_settings(spark, SMALL_FILE_SETTINGS):
        tables = _select_related(spark, inputs, staging_dir, sample_limit)
        run_concurrently(
            spark,
            lambda name: require_rows(tables[name], f"the selected {name}"),
            tables,
        )
        return run_concurrently(
            spark,
            lambda name: _stage_with_lineage(tables[name], name, staging_dir),
            tables,
        )


def register_staged(
    lakehouse: Lakehouse, path: str, table: str, namespace: str = "bronze"
) -> DataFrame:
    """Publish the Parquet data at ``path`` as an all-string table and return the stored table.

    Raises before modifying an existing table if the data is missing or empty.
    """
    staged_df = storage.read_parquet(lakehouse.spark, path)
    require_rows(staged_df, path)
    return lakehouse.replace(
        namespace, table, cast_columns_to_string(staged_df.drop(RECORD_NO_COLUMN))
    )


def refresh_bronze(
    inputs: Mapping[str, str],
    lakehouse: Lakehouse,
    sample_limit: int | None = SAMPLE_ORDERS,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite the bronze CSV tables with the ``stage_related`` output and return check results."""
    spark = lakehouse.spark
    with recorded(lakehouse, "bronze", run):
        staged = stage_related(spark, inputs, lakehouse.path("_staging"), sample_limit)
        published_tables = run_concurrently(
            spark,
            lambda name: register_staged(lakehouse, staged[name].path, name),
            staged,
        )
        return enforce_checks(
            lakehouse, "bronze", check_tables("bronze", published_tables)
        )
