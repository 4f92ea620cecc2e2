"""Tests that data quality audits detect deliberately injected errors."""

from datetime import timedelta

from cartlake.quality import landing, profiling, reconciliation, suspects
from tests.compare import assert_same_rows
from tests.rows import SCHEMAS, at, create_dataframe


def create_landing_files_df(spark, *files):
    rows = [
        (name, "orders", at(f"2018-01-{day:02}"), content)
        for name, day, content in files
    ]
    return create_dataframe(spark, rows, SCHEMAS["landing_files"])


def test_duplicate_detection_ignores_files_without_records(spark):
    data_files = [
        ("c", 1, "id\n1"),
        ("a", 2, "id\n1"),
        ("d", 1, "id\n1"),
        ("e", 3, "id\n1\n"),
    ]
    files_df = create_landing_files_df(
        spark,
        *data_files,
        ("f", 1, "id\n"),
        ("g", 2, "id\n"),
        ("h", 1, ""),
        ("i", 2, ""),
    )
    expected = [("a", "orders", "c", 24.0), ("d", "orders", "c", 0.0)]
    assert_same_rows(landing.find_duplicate_files(files_df).collect(), expected)


def test_schema_drift_ignores_column_case_whitespace_and_order(spark):
    files_df = create_landing_files_df(
        spark, ("a", 1, "id,x"), ("b", 5, "X, ID"), ("c", 3, "id,x,y"), ("d", 4, "")
    )
    expected = [
        ("orders", "id,x", 2, at("2018-01-01"), at("2018-01-05")),
        ("orders", "id,x,y", 1, at("2018-01-03"), at("2018-01-03")),
    ]
    assert_same_rows(landing.summarize_header_layouts(files_df).collect(), expected)


def test_volume_check_flags_gaps_and_spikes_but_not_weekly_seasonality(spark):
    monday = at("2018-01-01")
    volumes = [40, 42, 38, 41, 40, 5, 4] * 6
    volumes[29], volumes[31] = 0, 100
    rows = [
        (monday + timedelta(day),)
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    loads_df = create_dataframe(spark, rows, "_ingestion_time timestamp_ntz")
    daily_results = sorted(profiling.check_load_volumes(loads_df).collect())
    expected = ["unknown"] * 28 + ["ok", "low", "ok", "high"] + ["ok"] * 10
    assert [row.verdict for row in daily_results] == expected


def test_id_repair_requires_unambiguous_match(spark):
    known_ids_df = create_dataframe(spark, [("ab",), ("cd",), ("CD",)], "id string")
    rows = [(" AB",), (" AB",), ("ab",), ("Cd",), ("ef",), (None,)]
    repairs_df = suspects.suggest_id_repairs(
        create_dataframe(spark, rows, "id string"), known_ids_df, "id"
    )
    assert repairs_df.collect() == [("id", " AB", "ab", 2)]


def test_join_coverage_reports_unmatched_rows_and_fan_out(spark):
    fact_df = create_dataframe(
        spark, [(1,), (2,), (2,), (2,), (3,), (3,), (None,)], "ref int"
    )
    dim_df = create_dataframe(spark, [(1,), (2,), (2,), (4,), (4,), (None,)], "id int")
    assert reconciliation.measure_join_coverage(
        fact_df, "ref", dim_df, "id"
    ).collect() == [(7, 1, 2, 3, 1)]


def test_column_changes_ignore_rounding_errors_and_new_rows(spark):
    schema = "id int, name string, amount double"
    old_df = create_dataframe(
        spark,
        [(1, None, 0.1 + 0.2), (2, "a", 1.0), (3, "b", 1.0), (4, "c", 1.0)],
        schema,
    )
    new_df = create_dataframe(
        spark, [(1, "x", 0.3), (2, "A", 1.01), (3, "b", None), (5, "c", 1.0)], schema
    )
    expected = [("name", 3, 1, 0, 1), ("amount", 3, 0, 1, 1)]
    assert_same_rows(
        reconciliation.count_column_changes(old_df, new_df, "id").collect(), expected
    )


def test_column_presence_reports_missing_and_partially_null_columns(spark):
    presence_df = profiling.check_column_presence(
        create_dataframe(spark, [(1,), (None,)], "id int"), ["id", "gone"]
    )
    assert presence_df.collect() == [("id", True, 1), ("gone", False, 0)]
