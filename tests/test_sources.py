"""Tests for file, service and table I/O. All file contents are synthetic."""

import gzip
import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from cartlake.errors import MissingInputError
from cartlake.functions.csv_text import NULL_MARKERS
from cartlake.session import session_settings, run_concurrently
from cartlake.sources import large_csv, storage
from cartlake.sources.csv_files import CsvFiles
from cartlake.sources.json_service import fetch_years
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.landing import land_files, require_inputs
from cartlake.sources.partitioned import BatchLog, KeyedTable
from tests.compare import assert_same_rows
from tests.rows import to_csv_text, get_parquet_mtimes, create_dataframe


def write_files(directory, contents):
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20], ids=["in blocks", "whole"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, whole_file_bytes):
    contents = {
        "a.csv": "\ufeffID,Home Town\r\n1, x \r\n\r\n2\r\n",
        "b.csv": '\n"home-town",id,Extra\n"y,""z""\n\nw",3,e',
        "twice.csv": "id,Id \n4,4\n",
        "nameless.csv": "id,?\n5,5\n",
        "empty.csv": "",
    }
    files = CsvFiles(spark, write_files(tmp_path / "in", contents), whole_file_bytes)
    assert files.inspect_headers(f"{tmp_path}/rejected") == (
        ["extra", "home_town", "id"],
        2,
    )
    rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert_same_rows(
        rejected, [("twice.csv", ["id", "id"]), ("nameless.csv", ["id", ""])]
    )
    expected = [
        ("1", " x ", None, "a.csv", 1),
        ("2", None, None, "a.csv", 2),
        ("3", 'y,"z"\n\nw', "e", "b.csv", 1),
    ]
    assert_same_rows(files.read(["id", "home_town", "extra"]).collect(), expected)


def test_null_markers_match_exactly_whether_quoted_or_not(spark, tmp_path):
    non_null_values = (" NA", "na", "NONE", "0")
    content = "a,b\n" + "".join(
        f'{text},"{text}"\n' for text in (*NULL_MARKERS, *non_null_values)
    )
    actual_df = CsvFiles(spark, write_files(tmp_path / "in", {"a.csv": content})).read(
        ["a", "b"]
    )
    expected = [(None, None)] * len(NULL_MARKERS) + [
        (text, text) for text in non_null_values
    ]
    assert_same_rows(actual_df.select("a", "b").collect(), expected)


def test_large_file_with_multiline_fields_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(3)
    fragments = ("x", ",", '"', "\n", "\r\n", "\n\n", '",\n"', "line\n" * 100)
    notes = [
        "y" + "".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(300)
    ]
    records = [(str(number), note) for number, note in enumerate(notes)]
    content = to_csv_text([("id", "note"), *records], "\r\n")
    input_dir = write_files(tmp_path / "in", {"large.csv": content})
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(content) // 40)}
    ):
        actual = (
            CsvFiles(spark, input_dir, whole_file_bytes=100)
            .read(["id", "note"])
            .collect()
        )
    assert_same_rows(
        actual,
        [
            (*record, "large.csv", row_number)
            for row_number, record in enumerate(records, 1)
        ],
    )


@pytest.mark.parametrize("whole_file_bytes", [100, 2**20], ids=["by line", "whole"])
def test_gzip_file_is_decompressed(spark, tmp_path, whole_file_bytes):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'id\n"1\n2"\n'))
    actual_df = CsvFiles(spark, str(tmp_path), whole_file_bytes).read(["id"])
    assert actual_df.collect() == [("1\n2", "a.csv.gz", 1)]


def test_block_and_whole_file_readers_agree_on_malformed_quotes(
    spark, tmp_path, monkeypatch
):
    def assert_jvm_only(df):
        assert not re.search("Python|Arrow|Pandas", df._jdf.queryExecution().toString())
        return df

    def materialize_in_small_splits(lines_df):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
            return storage.materialize(assert_jvm_only(lines_df))

    monkeypatch.setattr(large_csv, "materialize", materialize_in_small_splits)
    rng = random.Random(5)
    fragments = ("x", "yy", ",", ",", '"', '""', "\n", "\n", "\r\n", "\r")
    contents = {
        f"{n}.csv": "a,b\n" + "".join(rng.choices(fragments, k=n)) for n in range(120)
    }
    contents["cut.csv"] = 'a,b\n1,2\n3,"x\n' + "5,6\n" * 30
    input_dir = write_files(tmp_path / "in", contents)
    whole_file_rows = CsvFiles(spark, input_dir).read(["a", "b"]).collect()
    block_read_df = CsvFiles(spark, input_dir, whole_file_bytes=0).read(["a", "b"])
    assert_same_rows(assert_jvm_only(block_read_df).collect(), whole_file_rows)
    unclosed_quote_rows = [
        row[:2] for row in whole_file_rows if row._file_name == "cut.csv"
    ]
    assert unclosed_quote_rows == [("1", "2"), ("3", '"x'), *[("5", "6")] * 30]


def test_read_first_skips_files_without_valid_records(spark, tmp_path):
    contents = {
        f"a{number}.csv": ("", "id\n", "id,id\n0,0")[number % 3] for number in range(70)
    }
    contents |= {"b.csv": "id\n1\n2", "c.csv": "id\n3\n4"}
    files = CsvFiles(spark, write_files(tmp_path / "in", contents))
    for limit, expected in ((0, ""), (3, "123"), (9, "1234")):
        assert sorted(
            row.id for row in files.read_first(["id"], limit).collect()
        ) == list(expected)


def test_read_first_does_not_open_files_beyond_limit(spark, tmp_path):
    contents = {f"{number:03}.csv": f"id\n{number}" for number in range(100)}
    # Deliberately corrupted: opening this file would fail.
    files = CsvFiles(
        spark, write_files(tmp_path / "in", contents | {"last.csv.gz": "not packed"})
    )
    assert sorted(row.id for row in files.read_first(["id"], 2).collect()) == ["0", "1"]


def test_landing_preserves_arbitrary_file_names(spark, tmp_path):
    names = ("a b+c%20.csv", "_x.csv", ".y.csv", "../up.csv", "z.gz", "*{é}:.csv")
    file_rows = [(name, "orders", "id\n1") for name in names] + [
        ("stray", "notes", "id\n2")
    ]
    files_df = create_dataframe(
        spark, file_rows, "file_name string, dataset string, content string"
    )
    landing_dirs = land_files(files_df, f"{tmp_path}/landing zone", ["orders"])
    actual = CsvFiles(spark, landing_dirs["orders"]).read(["id"]).collect()
    assert_same_rows(actual, [("1", name, 1) for name in names])
    assert [path.name for path in (tmp_path / "landing zone").iterdir()] == ["orders"]


def test_all_missing_inputs_are_reported_in_one_error(spark, tmp_path):
    inputs = {
        "orders": write_files(tmp_path / "orders", {"a.csv": "id"}),
        "customers": write_files(tmp_path / "customers", {}),
        "order_items": str(tmp_path / "nowhere"),
    }
    with pytest.raises(
        MissingInputError, match=r"for customers \(.*\), order_items \("
    ):
        require_inputs(spark, inputs)


@pytest.mark.parametrize("scheme", ["file://", ""], ids=["address", "mirror"])
def test_service_responses_are_stored_verbatim_and_fetched_once(
    spark, tmp_path, scheme
):
    bodies = {2001: '[{"name": "Água \\u00e9"}]\r\n', 2002: "", 2004: "<html>"}
    documents = {f"{year}.json": text for year, text in bodies.items()}
    service_dir = write_files(tmp_path / "service", documents)
    responses_df = fetch_years(
        spark, f"{scheme}{service_dir}/{{year}}.json", 2001, 2004
    )
    (tmp_path / "service" / "2001.json").write_text("changed")
    expected = [(year, 200, body) for year, body in bodies.items()] + [
        (2003, None, None)
    ]
    assert_same_rows(responses_df.drop("url").collect(), expected)


def test_http_errors_and_timeouts_fail_only_affected_year(spark):
    def fake_opener(request, timeout):
        year = int(request.full_url.rpartition("/")[2])
        assert request.get_header("Accept") == "application/json"
        if year in (2, 3):
            raise HTTPError(
                request.full_url, {2: 404, 3: 500}[year], "made up", {}, None
            )
        if year == 4:
            raise TimeoutError
        if year == 5:
            time.sleep(20 * timeout)
        return nullcontext(SimpleNamespace(status=200, read=lambda: b"[]"))

    url = "https://holidays.invalid/{year}"
    responses_df = fetch_years(
        spark, url, 1, 5, timeout_seconds=1, opener=fake_opener
    ).drop("url")
    expected = [
        (1, 200, "[]"),
        (2, 404, None),
        (3, 500, None),
        (4, None, None),
        (5, None, None),
    ]
    assert_same_rows(responses_df.collect(), expected)


def test_mirror_timeout_fails_only_affected_year(spark, tmp_path):
    service_dir = write_files(tmp_path / "service", {"1.json": "[]"})
    # Opening a named pipe blocks until its other end is opened too.
    os.mkfifo(f"{service_dir}/2.json")
    responses_df = fetch_years(
        spark, f"{service_dir}/{{year}}.json", 1, 2, timeout_seconds=1
    ).drop("url")
    os.close(os.open(f"{service_dir}/2.json", os.O_RDWR))
    assert_same_rows(responses_df.collect(), [(1, 200, "[]"), (2, None, None)])


def test_url_without_year_placeholder_is_rejected(spark):
    with pytest.raises(ValueError, match="year"):
        fetch_years(spark, "file:///holidays.json", 2001, 2002)


def test_replace_overwrites_table_with_different_schema(spark, lakehouse):
    lakehouse.replace("bronze", "things", spark.range(3))
    lakehouse.replace(
        "bronze", "things", create_dataframe(spark, [("new",)], "name string")
    )
    assert lakehouse.table("bronze", "things").collect() == [("new",)]
    assert lakehouse.read("bronze", "things").collect() == [("new",)]
    namespace = spark.catalog.getDatabase(lakehouse.prefix + "bronze")
    assert namespace.locationUri == lakehouse.path("bronze")
    with pytest.raises(MissingInputError, match="silver.things"):
        lakehouse.read("silver", "things")


def test_failed_write_preserves_published_table(spark, lakehouse):
    lakehouse.replace("gold", "numbers", spark.range(1))
    lakehouse.replace("gold", "numbers", spark.range(2))
    snapshot_df = lakehouse.read("gold", "numbers")
    failing_df = spark.range(9).selectExpr("IF(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        lakehouse.replace("gold", "numbers", failing_df)
    assert [
        read_table("gold", "numbers").count()
        for read_table in (lakehouse.table, lakehouse.read)
    ] == [2, 2]
    assert lakehouse.replace("gold", "numbers", spark.range(3)).count() == 3
    assert snapshot_df.count() == 2
    tables = spark.catalog.listTables(lakehouse.prefix + "gold")
    assert [table.name for table in tables] == ["numbers"]


def test_trial_lakehouse_does_not_overwrite_other_lakehouse_tables(spark, tmp_path):
    Lakehouse(spark, str(tmp_path)).replace("live", "taken", spark.range(7))
    for num_rows in (1, 2):
        trial_lakehouse = Lakehouse.fresh(spark)
        for name in ("taken", "free"):
            assert (
                trial_lakehouse.replace("live", name, spark.range(num_rows)).count()
                == num_rows
            )
    counts = [
        spark.table(f"live.{name}").count() for name in ("taken", "trial_taken", "free")
    ]
    assert counts == [7, 2, 2]


@pytest.mark.parametrize("name", ["", "..", "../silver"])
def test_empty_and_path_traversal_table_names_are_rejected(spark, lakehouse, name):
    with pytest.raises(ValueError, match="plain name"):
        lakehouse.replace("bronze", name, spark.range(1))


def test_table_format_is_configurable(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path), "orc_", "orc")
    assert (
        lakehouse.replace("gold", "numbers", spark.range(2, numPartitions=1)).count()
        == 2
    )
    assert list(tmp_path.glob("gold/numbers/*/*.orc"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_context_deletes_only_its_own_files(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch(spark):
        files = storage.materialize(outer_df).inputFiles()
        assert files and all(storage.exists(spark, file) for file in files)
    assert not any(storage.exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(cluster_session)


def test_write_record_overwrites_entire_record(spark, tmp_path):
    path = f"{tmp_path}/deep/record"
    assert storage.read_record(spark, path) is None
    for record in ({"text": "é" * 100}, {"n": 2}):
        storage.write_record(spark, path, record)
        assert storage.read_record(spark, path) == record


def test_record_reads_are_atomic_and_monotonic_during_writes(spark, tmp_path):
    path, seen = str(tmp_path / "record"), []
    storage.write_record(spark, path, {"n": 0})
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(storage.write_record, spark, path, {"n": n}) for n in range(100)
        ]
        while not futures[-1].done():
            seen.append(storage.read_record(spark, path)["n"])
    assert seen == sorted(seen) and storage.read_record(spark, path) == {"n": 99}


def test_keyed_table_moves_row_without_rewriting_other_partitions(spark, tmp_path):
    schema = "id int, part string"
    table = KeyedTable(spark, str(tmp_path / "table"), "id int", "part", ["id"])
    table.replace_partitions(
        create_dataframe(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "c")], schema)
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "table" / "part=b")
    table.change(
        create_dataframe(spark, [(1, "c")], schema),
        create_dataframe(spark, [(1, "a"), (4, "c")], schema),
    )
    assert_same_rows(table.read().collect(), [(1, "c"), (2, "b"), (3, "c")])
    assert get_parquet_mtimes(tmp_path / "table" / "part=b") == mtimes_before


def test_failed_write_preserves_partitioned_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "id bigint", "part", ["id"])
    table.replace_partitions(spark.range(2).selectExpr("id", "'a' AS part"))
    failing_df = spark.range(9).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS id", "'a' AS part"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df)
    assert_same_rows(table.read().collect(), [(0, "a"), (1, "a")])


def test_batch_log_overwrites_replayed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().isEmpty()
    for batch_id, num_rows in ((0, 1), (1, 3), (1, 2)):
        log.write(spark.range(num_rows), batch_id)
    assert_same_rows(log.read().collect(), [(0, "0"), (0, "1"), (1, "1")])
    assert log.has(1) and not log.has(2) and log.read_batch(0).collect() == [(0,)]


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []

    def run_task(name):
        if name == "bad":
            raise KeyError(name)
        results.append(spark.range(3).count())

    with pytest.raises(KeyError):
        run_concurrently(spark, run_task, ["bad", "good", "fine"])
    assert results == [3, 3]
