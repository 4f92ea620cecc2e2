"""Tests for refresh job outputs, input validation, and the state left after a failure."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake import cli
from cartlake.errors import (
    BadInputError,
    MissingColumnsError,
    MissingInputError,
    QualityError,
)
from cartlake.jobs import full_refresh, holidays, ingest, layers, retention, runs
from cartlake.jobs.portuguese import create_portuguese_views
from cartlake.plans.shop import ShopTables
from cartlake.quality import rules
from cartlake.quality.landing import validate_payloads
from cartlake.sources import storage
from cartlake.sources.inputs import read_bronze_layer
from cartlake.sources.lakehouse import Lakehouse
from tests.compare import assert_same_rows
from tests.rows import (
    SCHEMAS,
    answer,
    customer,
    get_parquet_mtimes,
    create_dataframe,
    item,
    order,
    write_landing_zone,
)
from tests.test_layers import write_small_dataset

LANDING_ROWS = {
    "orders": [
        order("o2", "c2"),
        order(None, None),
        order("o1", "c1"),
        order("o3", "c3"),
    ],
    "customers": [
        customer("c1"),
        customer("c2"),
        customer("c2"),
        customer("c3"),
        customer(None),
    ],
    "order_items": [
        item("o1"),
        item("o2"),
        item("o2", "2"),
        item("o3"),
        item(None),
        item("O2"),
    ],
}


@pytest.fixture
def inputs(tmp_path):
    return write_landing_zone(tmp_path / "landing", **LANDING_ROWS)


def create_holiday_responses_df(spark, *rows):
    return create_dataframe(
        spark, rows or map(answer, (2016, 2017, 2018)), SCHEMAS["holiday_responses"]
    )


def test_sampled_refresh_preserves_referential_integrity_and_is_idempotent(
    lakehouse, inputs
):
    for _ in range(2):
        checks = ingest.refresh_bronze(inputs, lakehouse, sample_limit=2)
        counts = {check.check_name: check.row_count for check in checks.collect()}
        assert counts == {
            "bronze.orders": 2,
            "bronze.customers": 2,
            "bronze.order_items": 2,
        }
    items = lakehouse.table("bronze", "order_items")
    assert {dtype for _, dtype in items.dtypes} == {"string"}
    lineage = items.select("order_id", "_ingestion_source_file", "_ingestion_layer")
    assert set(lineage.collect()) == {("o2", "order_items.csv", "bronze")}


def test_nothing_is_staged_if_any_sampled_dataset_is_empty(lakehouse, tmp_path):
    inputs = write_landing_zone(
        tmp_path / "landing", **{**LANDING_ROWS, "order_items": [item("o3")]}
    )
    with pytest.raises(BadInputError, match="order_items"):
        ingest.refresh_bronze(inputs, lakehouse, sample_limit=2)
    for path_parts in (("_staging", "tables"), ("bronze", "orders")):
        assert not storage.exists(lakehouse.spark, lakehouse.path(*path_parts))
    assert runs.read_status(lakehouse, "bronze")["status"] == "failed"


def test_staging_keeps_extra_columns_applies_limit_and_reports_rejected_files(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    contents = {
        "b.csv": "Id,Extra\n3,x\n4,y\n",
        "a.csv": "id\n1\n2\n",
        "bad.csv": "id,id\n0,0\n",
    }
    for name, content in contents.items():
        (input_dir / name).write_text(content)
    staging_dir = str(tmp_path / "staging")
    staged = ingest.stage_csv(spark, str(input_dir), "things", staging_dir, limit=3)
    assert staged.row_count == 3
    expected = [("1", None), ("2", None), ("3", "x")]
    assert_same_rows(staged.rows.select("id", "extra").collect(), expected)
    rejected = spark.read.parquet(ingest.rejected_path(staging_dir, "things"))
    assert [row.file_name for row in rejected.collect()] == ["bad.csv"]
    with pytest.raises(MissingInputError):
        ingest.stage_csv(spark, str(tmp_path / "nowhere"), "things", staging_dir)


def test_missing_or_empty_input_preserves_existing_table(spark, lakehouse, tmp_path):
    spark.range(-1, 1).write.parquet(f"{tmp_path}/full")
    spark.range(0).write.parquet(f"{tmp_path}/empty")
    ingest.register_staged(lakehouse, f"{tmp_path}/full", "numbers", "other")
    for name, error in (("empty", BadInputError), ("absent", MissingInputError)):
        with pytest.raises(error):
            ingest.register_staged(lakehouse, f"{tmp_path}/{name}", "numbers", "other")
    assert_same_rows(lakehouse.table("other", "numbers").collect(), [("-1",), ("0",)])


def test_holiday_refresh_reports_all_invalid_years_and_publishes_nothing(
    spark, lakehouse
):
    responses = create_holiday_responses_df(
        spark, answer(1, status=500), answer(2, "{}"), answer(3, "[1]"), answer(5)
    )
    reasons = "1: http_error, 2: not_array, 3: not_objects, 4: no_answer$"
    with pytest.raises(BadInputError, match=reasons):
        holidays.refresh_holidays(responses, lakehouse, 1, 5)
    with pytest.raises(BadInputError, match="no rows"):
        holidays.refresh_holidays(
            create_holiday_responses_df(spark, answer(1, "[]")), lakehouse, 1, 1
        )
    assert not storage.exists(spark, lakehouse.path("bronze", "holidays"))


def test_validate_payloads_detects_non_object_elements_and_trailing_content(spark):
    holiday_json = json.dumps(
        {"date": "2018-01-01", "name": "New Year", "type": "national"}
    )
    payloads = [
        f"[{holiday_json}]",
        f"[{holiday_json}, {json.dumps(holiday_json)}]",
        f"[{holiday_json}],1]",
    ]
    report = validate_payloads(
        create_holiday_responses_df(
            spark, *(answer(*args) for args in enumerate(payloads))
        )
    )
    expected = [(0, "ok", 1, 0), (1, "ok", 2, 1), (2, "not_array", None, None)]
    assert_same_rows(report.collect(), expected)


def test_empty_holiday_response_preserves_staged_files(spark, tmp_path):
    staged = holidays.stage_holidays(
        spark, create_holiday_responses_df(spark), str(tmp_path)
    )
    mtimes_before = get_parquet_mtimes(staged.path)
    with pytest.raises(BadInputError, match="no rows"):
        holidays.stage_holidays(
            spark,
            create_holiday_responses_df(spark, answer(1, "[]")),
            str(tmp_path),
            1,
            1,
        )
    assert staged.row_count == 3 and get_parquet_mtimes(staged.path) == mtimes_before


def test_backfill_quarantines_invalid_responses(spark, tmp_path):
    responses = create_holiday_responses_df(
        spark, answer(2001), answer(2002, status=429), answer(2003, "<html>")
    )
    loaded = holidays.backfill_holidays(
        responses, f"{tmp_path}/days", f"{tmp_path}/aside"
    )
    assert [row.request_year for row in loaded.collect()] == [2001]
    quarantined = spark.read.parquet(f"{tmp_path}/aside").select(
        "request_year", "reason"
    )
    assert_same_rows(quarantined.collect(), [(2002, "http_error"), (2003, "not_array")])


def test_failed_checks_are_reported_and_tables_remain_published(
    spark, lakehouse, tmp_path
):
    bronze = read_bronze_layer(spark, write_small_dataset(tmp_path / "data"))
    with pytest.raises(QualityError, match=r"item_amounts_non_negative \(1 rows\)"):
        layers.refresh_silver(bronze, lakehouse)
    status = runs.read_status(lakehouse, "silver")
    assert status["status"] == "failed"
    assert status["failed_checks"] == {
        "item_amounts_non_negative": 1,
        "holiday_date_present": 1,
    }
    with pytest.raises(QualityError) as exc_info:
        layers.refresh_gold(lakehouse, lakehouse)
    assert exc_info.value.failures == {"fact_total_non_negative": 2}
    assert runs.read_report(lakehouse, "gold").count() == 8

    create_portuguese_views(lakehouse)
    late_orders = spark.sql(
        f"SELECT pedido_id, valor_total, nome_feriado FROM {lakehouse.prefix}gold.fato_pedidos"
        f" JOIN {lakehouse.prefix}gold.dim_tempo ON data_id = data_compra_id WHERE pedido_atrasado"
    )
    assert late_orders.collect() == [("o1", 16.75, "New Year")]


@pytest.mark.parametrize(
    "rule", rules.SILVER_RULES + rules.GOLD_RULES, ids=lambda rule: rule.name
)
def test_every_rule_can_fail(spark, rule):
    schema = (
        "order_id string, customer_id string, holiday_date string, date_id string,"
        " price double, freight_value double, total_value double"
    )
    invalid_row = (None,) * 4 + (-1.0,) * 3
    null_amounts_row = ("x",) * 4 + (None,) * 3
    df = create_dataframe(spark, [invalid_row, null_amounts_row], schema)
    report = rules.build_quality_gate_report({rule.table: df}, [rule])
    assert report.collect() == [(1, rule.name, 2, 1, False, True)]


def test_only_first_failed_rule_stops_run(spark, lakehouse, tmp_path):
    shop = ShopTables(spark, write_small_dataset(tmp_path))
    selected_rules = [rules.Rule("fine", "orders", "false"), *rules.SILVER_RULES[2:]]
    with pytest.raises(QualityError) as exc_info:
        layers.validate_bronze(
            read_bronze_layer(spark, shop.data_dir), lakehouse, selected_rules
        )
    assert list(exc_info.value.failures) == [
        "item_amounts_non_negative",
        "holiday_date_present",
    ]
    report = (
        runs.read_report(lakehouse, layers.BRONZE_GATE).orderBy("rule_no").collect()
    )
    assert [rule.stops_run for rule in report] == [False, True, False]


def test_detects_empty_tables_and_missing_columns(spark):
    assert rules.check_tables("gold", {"t": spark.range(0)}).collect() == [
        (1, "gold.t", 0, False)
    ]
    with pytest.raises(BadInputError, match="a, b are missing"):
        rules.require_columns(spark.range(1), ["a", "id", "b"], "the table")


def test_failed_layer_stops_run_and_is_rebuilt_on_resume(spark, lakehouse, tmp_path):
    rows_with_negative_price = {**LANDING_ROWS, "order_items": [item("o1", price="-5")]}
    inputs = write_landing_zone(tmp_path / "landing", **rows_with_negative_price)
    with pytest.raises(QualityError, match="item_amounts_non_negative"):
        full_refresh.refresh_all(inputs, create_holiday_responses_df(spark), lakehouse)
    assert not storage.exists(spark, lakehouse.path("gold"))

    items = lakehouse.read("bronze", "order_items")
    lakehouse.replace(
        "bronze", "order_items", storage.materialize(items.replace("-5", "5"))
    )
    mtimes_before = get_parquet_mtimes(lakehouse.path("bronze"))
    restarted = Lakehouse(spark, lakehouse.root, lakehouse.prefix + "restarted_")
    steps = full_refresh.refresh_all({}, "no longer needed", restarted, resume=True)
    assert (
        steps == ["silver", "gold"]
        and get_parquet_mtimes(lakehouse.path("bronze")) == mtimes_before
    )
    attempts = (
        full_refresh.list_published_tables(restarted)
        .select("layer", "attempt")
        .distinct()
    )
    assert_same_rows(attempts.collect(), [("bronze", 1), ("silver", 2), ("gold", 2)])


def test_column_missing_from_all_files_stops_run_before_gold(spark, lakehouse, inputs):
    full_refresh.refresh_all(inputs, create_holiday_responses_df(spark), lakehouse)
    mtimes_before = get_parquet_mtimes(lakehouse.path("gold"))
    for dataset, column in (("order_items", "price"), ("orders", "order_status")):
        csv_path = Path(inputs[dataset], f"{dataset}.csv")
        csv_path.write_text(csv_path.read_text().replace(column, "renamed"))
    with pytest.raises(
        MissingColumnsError, match="order_items.price, orders.order_status"
    ):
        full_refresh.refresh_all(inputs, create_holiday_responses_df(spark), lakehouse)
    assert "price" not in lakehouse.table("bronze", "order_items").columns
    assert runs.read_status(lakehouse, "silver")["status"] == "failed"
    assert mtimes_before and get_parquet_mtimes(lakehouse.path("gold")) == mtimes_before


def test_erasure_purges_customer_data_from_all_versions_and_keeps_orders(
    spark, lakehouse, tmp_path
):
    old_orders = [
        order(c, c, purchased="2016-12-31 23:59:59") for c in ("gone", "lone", "old")
    ]
    inactive_accounts = [("gone", "u1"), ("idle", "u1"), ("lone", None)]
    retained_customers = [
        customer("old", "u2"),
        customer("new", "u2"),
        customer("never", None),
    ]
    inputs = write_landing_zone(
        tmp_path / "landing",
        orders=[*old_orders, order("new", "new")],
        customers=[
            *[customer(*account, city="secret") for account in inactive_accounts * 2],
            *retained_customers,
        ],
        order_items=[item("gone")],
    )
    lakehouse = Lakehouse(spark, lakehouse.root, lakehouse.prefix, monthly_fact=True)
    full_refresh.refresh_all(inputs, create_holiday_responses_df(spark), lakehouse)
    erased = retention.erase_inactive_shoppers(lakehouse, "2017-01-01").drop(
        "last_purchase_date"
    )
    assert_same_rows(erased.collect(), [("gone", 2, 1), ("idle", 2, 0), ("lone", 2, 1)])
    root = tmp_path / "lakehouse"
    mtimes = get_parquet_mtimes(root)
    table_files = [name for name in mtimes if not name.startswith("_")]
    assert not any(
        "secret" in str(pq.read_table(root / name).to_pylist()) for name in table_files
    )
    fact = lakehouse.table("gold", "fact_orders").filter("purchase_month = '2016-12'")
    expected = [("gone", None, 11.0), ("lone", None, 0.0), ("old", "AA", 0.0)]
    assert_same_rows(
        fact.select("order_id", "customer_state", "total_value").collect(), expected
    )
    assert any("purchase_month=2016-12" in name for name in table_files)
    target_args = ["--lakehouse", lakehouse.root, "--prefix", lakehouse.prefix]
    assert cli.main(["erase", *target_args, "--inactive-since", "2017-01-01"]) == 0
    assert get_parquet_mtimes(root) == mtimes


def test_interrupted_step_is_not_recorded_as_passed(lakehouse):
    run = runs.Run()
    with pytest.raises(KeyboardInterrupt), runs.recorded(lakehouse, "silver", run):
        raise KeyboardInterrupt
    assert not runs.has_passed(lakehouse, "silver", run)
    with runs.recorded(lakehouse, "silver", run):
        pass
    assert runs.has_passed(lakehouse, "silver", run)
    assert not runs.has_passed(lakehouse, "silver", runs.Run())


def test_cli_runs_each_step(spark, lakehouse, inputs, tmp_path, capsys):
    holiday = {"date": "2018-03-01", "name": "Founding Day", "type": "national"}
    (tmp_path / "2018.json").write_text(json.dumps([holiday]))
    target_args = ["--lakehouse", lakehouse.root, "--prefix", lakehouse.prefix]
    landing_args = ["--landing", str(Path(inputs["orders"]).parent)]
    holiday_args = [
        "--holiday-url",
        f"file://{tmp_path}/{{year}}.json",
        "--years",
        "2018",
        "2018",
    ]

    assert cli.main(["gold", *target_args]) == 1
    assert "silver.orders has not been published" in capsys.readouterr().err
    assert (
        cli.main(
            [
                "all",
                *target_args,
                *landing_args,
                *holiday_args,
                "--stop-after",
                "holidays",
            ]
        )
        == 0
    )
    assert cli.main(["silver", *target_args]) == 0
    assert cli.main(["gold", *target_args, "--portuguese-views"]) == 0
    fact = lakehouse.table("gold", "fato_pedidos")
    actual = fact.select("pedido_id", "valor_total", "compra_em_feriado").collect()
    assert_same_rows(
        actual, [("o1", 11.0, True), ("o2", 22.0, True), ("o3", 11.0, True)]
    )


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "fact_orders_unique" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "query",
                "count_rows",
                write_small_dataset(tmp_path),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).collect() == [(7,)]


def test_cli_stages_and_registers_arbitrary_file(spark, lakehouse, inputs, capsys):
    target_args = ["--lakehouse", lakehouse.root, "--prefix", lakehouse.prefix]
    csv_path = f"{inputs['orders']}/orders.csv"
    assert cli.main(["stage", csv_path, "few", "--limit", "1", *target_args]) == 0
    staged_path = capsys.readouterr().out.split()[-1]
    assert cli.main(["register", staged_path, "few", *target_args]) == 0
    assert [row.order_id for row in lakehouse.table("bronze", "few").collect()] == [
        "o2"
    ]


def test_cli_backfills_only_requested_month(spark, tmp_path, capsys):
    fact_path = tmp_path / "fact"
    command = ["query", "backfill_fact_month", write_small_dataset(tmp_path / "data")]
    command += ["--set", "output", str(fact_path), "--set", "month"]
    assert cli.main([*command, "2018-01"]) == 0
    mtimes_before = get_parquet_mtimes(fact_path)
    assert cli.main([*command, "undated"]) == 0
    rewritten_partitions = {
        name.split("/")[0]
        for name in get_parquet_mtimes(fact_path).keys() - mtimes_before.keys()
    }
    assert rewritten_partitions == {"purchase_month=undated"}
    with pytest.raises(SystemExit):
        cli.main([*command, "undated", "--set", "year", "2018"])
    assert "output, month, cutoff" in capsys.readouterr().err
