"""Pre-ingestion checks on landed files and API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from cartlake.functions import csv_text
from cartlake.functions.dates import hours_between
from cartlake.functions.json_text import parse_element_fields
from cartlake.operators.dedup import keep_least
from cartlake.operators.joins import lookup
from cartlake.plans.bronze import HOLIDAY_FIELDS
from cartlake.sources.csv_files import with_header
from cartlake.sources.json_service import is_successful_response
from cartlake.sources.schemas import CSV_DATASETS, SOURCE_COLUMNS
from cartlake.sources.storage import materialize


def build_header_mapping(files: DataFrame) -> DataFrame:
    """Map each file's header fields to normalized column names and flag which are usable."""
    headers = files.select(
        "file_name", csv_text.extract_header("content").alias("header")
    ).select("file_name", "header", csv_text.column_names("header").alias("names"))
    fields = headers.select(
        "file_name", "names", posexplode(csv_text.parse_header_fields("header"))
    )
    return fields.selectExpr(
        "file_name",
        "pos + 1 AS column_no",
        "col AS raw_name",
        "names[pos] AS column_name",
        "column_name != '' AND size(array_remove(names, column_name)) = size(names) - 1"
        " AS is_usable",
    )


def check_delivery_status(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each expected or landed file as ``unexpected``, ``missing``, ``late`` or ``ok``.

    An empty file counts as missing. Duplicate manifest entries use the latest deadline.
    """
    expected = manifest.groupBy("file_name").agg(
        F.max("due_at").alias("due_at"), lit(True).alias("announced")
    )
    landed = files.selectExpr("file_name", "arrived_at", "content != '' AS has_content")
    status = (
        when(isnull("announced"), "unexpected")
        .when(expr("has_content IS NOT TRUE"), "missing")
        .when(expr("arrived_at > due_at"), "late")
        .otherwise("ok")
    )
    return expected.join(landed, "file_name", "full").select(
        "file_name", "due_at", "arrived_at", status.alias("status")
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def check_file_readiness(files: DataFrame) -> DataFrame:
    """Report the record count, schema drift and load readiness of each file of a known dataset."""
    required_columns = coalesce(
        *[
            when(col("dataset") == dataset, lit(list(SOURCE_COLUMNS[dataset])))
            for dataset in CSV_DATASETS
        ]
    )
    record_count = greatest(size(csv_text.split_records("content")) - 1, lit(0))
    report = with_header(files.filter(col("dataset").isin(*CSV_DATASETS))).select(
        "file_name",
        "dataset",
        record_count.cast("long").alias("record_count"),
        _join_sorted_names(array_except(required_columns, "names")).alias(
            "missing_columns"
        ),
        _join_sorted_names(
            array_except(array_remove("names", ""), required_columns)
        ).alias("extra_columns"),
        csv_text.has_empty_or_duplicate_name("names").alias("bad_header"),
    )
    return report.withColumn(
        "passed", expr("record_count > 0 AND missing_columns = '' AND NOT bad_header")
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Report the file count and arrival range per dataset and set of normalized ``column_names``.

    A layout that first arrived recently indicates an upstream schema change.
    """
    return (
        with_header(files)
        .filter("size(names) > 0")
        .groupBy("dataset", _join_sorted_names(col("names")).alias("column_names"))
        .agg(
            count("*").alias("file_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose content exactly duplicates an earlier file, named in ``original_file``.

    Files without records are ignored. Bronze ingestion loads each duplicate again. Only a SHA-256
    hash of the content is shuffled.
    """
    fingerprints = materialize(
        files.filter(size(csv_text.split_records("content")) > 1).selectExpr(
            "dataset", "sha2(content, 256) AS fingerprint", "arrived_at", "file_name"
        )
    )
    content_keys = ["dataset", "fingerprint"]
    originals = keep_least(
        fingerprints, content_keys, ["arrived_at"]
    ).withColumnsRenamed(
        {"arrived_at": "first_arrived_at", "file_name": "original_file"}
    )
    delay = hours_between("first_arrived_at", "arrived_at").alias("hours_later")
    duplicates = lookup(fingerprints, originals, content_keys).filter(
        "file_name != original_file"
    )
    return duplicates.select("file_name", "dataset", "original_file", delay)


def validate_payloads(responses: DataFrame) -> DataFrame:
    """Validate each holiday API response and count its total and incomplete elements."""
    elements = when(
        is_successful_response(), parse_element_fields("body", HOLIDAY_FIELDS)
    )
    incomplete = F.filter(
        "elements",
        lambda element: concat(*[element[field] for field in HOLIDAY_FIELDS]).isNull(),
    )
    status = (
        when(~is_successful_response(), "http_error")
        .when(isnull("elements"), "not_array")
        .when(array_size("elements") == 0, "empty")
        .otherwise("ok")
    )
    return responses.withColumn("elements", elements).select(
        "request_year",
        status.alias("verdict"),
        array_size("elements").cast("long").alias("element_count"),
        array_size(incomplete).cast("long").alias("incomplete_count"),
    )
