"""Tests for streaming jobs, which are fed one batch at a time and restarted for each batch."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake import cli, definitions
from cartlake.errors import BadInputError
from cartlake.plans import silver
from cartlake.sources.partitioned import KeyedTable
from cartlake.sources.schemas import LANDED_FILES_SCHEMA, loaded_rows_schema
from cartlake.streaming import wiring
from cartlake.streaming.job import read_parquet_stream
from cartlake.streaming.layers import BronzeIngest, RecordDeduplicator, SilverUpsertJob
from cartlake.streaming.matching import OrderItemStreamJoin
from cartlake.streaming.monitors import DailyOrders, ItemQualityMonitor
from cartlake.streaming.overdue import OverdueAlerts
from cartlake.streaming.queries import stream_quality_monitor
from cartlake.streaming.sessions import PurchaseSessions
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    at,
    bronze,
    customer,
    holiday,
    item,
    order,
    write_data_folder,
    write_rows,
)

ORDERS, CUSTOMERS, ITEMS = map(
    loaded_rows_schema, ("orders", "customers", "order_items")
)


class StreamFeeder:
    """Test harness that runs a job with one Parquet input stream per schema."""

    def __init__(self, job, *schemas):
        self.job = job
        self.root = Path(job.root)
        self.folders = {
            self.root / f"feed{n}": schema for n, schema in enumerate(schemas)
        }
        self.deliveries = 0

    def _streams(self):
        spark = self.job.spark
        return [
            read_parquet_stream(spark, str(path), schema)
            for path, schema in self.folders.items()
        ]

    def _run(self):
        self.job.catch_up(*self._streams())
        return self.job.read().collect()

    def finish(self, last_load):
        """Signal the end of the input streams and return the job's final output."""
        self.job.finish(*self._streams(), last_load=last_load)
        return self.job.read().collect()

    def deliver(self, *batches):
        """Add a file to each stream, run the job, and return its output so far."""
        self.deliveries += 1
        for (input_dir, schema), rows in zip(
            self.folders.items(), batches, strict=True
        ):
            write_rows(input_dir / f"{self.deliveries}.parquet", rows, schema)
        return self._run()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between its write and its commit."""
        last_batch_id = max(
            int(commit.name) for commit in self.root.glob("_progress/commits/[0-9]*")
        )
        for commit in self.root.glob(f"_progress/commits/*{last_batch_id}*"):
            commit.unlink()
        return self._run()


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def test_bronze_ingest_loads_each_file_name_once(spark, root):
    def make_landed_file(name, content="Order ID\no1\no1\n", dataset="order_items"):
        return (name, dataset, at("2018-01-01"), content)

    feeder = StreamFeeder(BronzeIngest(spark, root, "order_items"), LANDED_FILES_SCHEMA)
    feeder.deliver(
        [
            make_landed_file("a.csv"),
            make_landed_file("bad.csv", "x,X\n1,2"),
            make_landed_file("o.csv", dataset="orders"),
        ]
    )
    feeder.deliver(
        [
            make_landed_file("a.csv"),
            make_landed_file("copy.csv"),
            make_landed_file("copy.csv"),
        ]
    )
    source_files = [row._ingestion_source_file for row in feeder.repeat_last_batch()]
    assert sorted(source_files) == ["a.csv", "a.csv", "copy.csv", "copy.csv"]
    assert feeder.job.rejected_files().collect() == [("bad.csv", ["x", "x"])]


def test_deduplicator_drops_arbitrarily_late_duplicates(spark, root):
    feeder = StreamFeeder(RecordDeduplicator(spark, root, silver.CUSTOMERS), CUSTOMERS)
    feeder.deliver([customer("c", None), customer("c", None), customer(None)])
    feeder.deliver(
        [customer("c", None, loaded="2030-01-01"), customer("c", None, city="Alder")]
    )
    assert sorted(row.customer_city for row in feeder.repeat_last_batch()) == [
        "Alder",
        "alder",
    ]


def test_upsert_replaces_item_only_with_higher_ranked_revision(spark, root):
    feeder = StreamFeeder(SilverUpsertJob(spark, root, silver.ORDER_ITEMS), ITEMS)
    feeder.deliver([item("o", "1", price="1"), item("o", "2", price="2")])
    earlier = item("o", "1", ship_by="2017-01-01")
    later = item("o", "2", ship_by="2019", price="3")
    feeder.deliver([earlier, later, item("o", "01", price="4")])
    actual = [(row.order_item_id, row.price) for row in feeder.repeat_last_batch()]
    assert_same_rows(actual, [(1, 1.0), (2, 3.0), (1, 4.0)])


def test_late_order_count_is_corrected_when_earlier_load_arrives(spark, root):
    holidays_df = silver.HOLIDAYS.build(
        bronze(spark, "holidays", [holiday("2018-03-01")])
    )
    feeder = StreamFeeder(DailyOrders(spark, root, holidays_df), ORDERS)
    first_output = feeder.deliver(
        [order("a", loaded="2018-04-01"), order("b", loaded="2018-03-31 23:00")]
    )
    second_output = feeder.deliver(
        [order("a"), order("b"), order(None), order("c", purchased="?")]
    )
    assert [row[1:] for row in first_output + second_output] == [
        (2, 1, True),
        (2, 0, True),
    ]


def test_quality_counts_are_idempotent_on_batch_replay(spark, root):
    feeder = StreamFeeder(ItemQualityMonitor(spark, root), ITEMS)
    assert [row[1:] for row in feeder.deliver([item("o", price=None)])] == [
        (1, 0, 0, 0, True)
    ]
    null_key_item = item(None, None, price="-1", freight="n/d")
    feeder.deliver([null_key_item, item("o", price="-1", freight="-1")])
    assert [row[1:] for row in feeder.repeat_last_batch()] == [(3, 1, 1, 2, False)]


def test_stream_join_emits_matches_immediately_and_unmatched_items_after_window_closes(
    spark, root
):
    def get_match_flags(rows):
        return sorted((row.order_id, row.order_loaded_at is not None) for row in rows)

    job = OrderItemStreamJoin(spark, root, within_hours=24, lateness_seconds=60)
    feeder = StreamFeeder(job, ORDERS, ITEMS)
    window_start = "2018-01-31 12:00"
    window_end = "2018-02-01 12:00"
    after_window = "2018-02-01 13:00"
    pending_items = [
        item(order_id, loaded=window_start)
        for order_id in ("now", "now", "edge", "too late")
    ]
    assert get_match_flags(
        feeder.deliver([order("now", loaded=window_start)], pending_items)
    ) == [("now", True)]
    assert get_match_flags(feeder.deliver([order("other", loaded=window_end)], [])) == [
        ("now", True)
    ]
    orders = [order("edge", loaded=window_end)] * 2 + [
        order("too late", loaded=after_window)
    ]
    feeder.deliver(
        orders, [item("last", loaded=after_window), item("now", loaded=window_start)]
    )
    expected = [("edge", True), ("now", True), ("too late", False)]
    assert get_match_flags(feeder.repeat_last_batch()) == expected
    assert get_match_flags(feeder.finish(after_window)) == sorted(
        [*expected, ("last", False)]
    )


def test_stream_join_supports_hdfs_backed_state_store(spark, root):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    feeder = StreamFeeder(OrderItemStreamJoin(session, root), ORDERS, ITEMS)
    assert [row.order_id for row in feeder.deliver([order("o")], [item("o")])] == ["o"]


def test_overdue_alert_fires_without_order_updates_and_is_never_retracted(spark, root):
    def make_order(
        order_id, status="shipped", loaded="2018-03-02", estimated="2018-03-10"
    ):
        return order(order_id, status=status, estimated=estimated, loaded=loaded)

    feeder = StreamFeeder(OverdueAlerts(spark, root), ORDERS)
    deadline = "2018-03-11"
    pending_orders = [
        make_order("silent"),
        make_order("just"),
        make_order("x", loaded=deadline),
    ]
    assert not feeder.deliver(pending_orders)
    cancellations = [
        make_order(order_id, " Canceled", deadline) for order_id in ("just", "x")
    ]
    feeder.deliver(
        [*cancellations, make_order("y", loaded="2018-03-12", estimated=None)]
    )
    assert feeder.repeat_last_batch() == [("silent", at(deadline))]
    last_load = "2018-04-01"
    feeder.deliver(
        [
            make_order("silent", "delivered", last_load),
            make_order("z", loaded=last_load),
        ]
    )
    feeder.deliver(
        [make_order("due right now", loaded=last_load, estimated="2018-03-31")]
    )
    assert_same_rows(
        feeder.finish(last_load), [("silent", at(deadline)), ("z", at(deadline))]
    )


def test_rows_behind_watermark_raise_error(spark, root):
    feeder = StreamFeeder(OverdueAlerts(spark, root), ORDERS)
    feeder.deliver([order("a", loaded="2018-03-02")])
    with pytest.raises(BadInputError, match="load order"):
        feeder.deliver([order("b", loaded="2018-03-01")])


@pytest.mark.parametrize(
    ("job", "query"),
    [
        ("item_matches", "stream_order_item_match"),
        ("overdue_orders", "stream_overdue_orders"),
    ],
)
def test_replay_output_is_independent_of_batch_size(
    spark, awkward_dir, tmp_path, job, query
):
    table_paths = [
        Path(awkward_dir, f"{feed.table}.parquet") for feed in wiring.JOBS[job].feeds
    ]
    batch_bytes = sum(path.stat().st_size for path in table_paths) // 10 + 1
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    actual_df = wiring.replay_job(
        job, session, awkward_dir, str(tmp_path), batch_bytes=batch_bytes
    )
    assert len({batch_dir.name for batch_dir in tmp_path.glob("replay/*/leg=*")}) == 10
    assert len(list(tmp_path.glob("_progress/commits/[0-9]*"))) == 11
    assert_matches_sql(actual_df, definitions.build_standalone_sql(query), awkward_dir)


def test_cli_final_flag_flushes_pending_alerts(spark, tmp_path):
    overdue_order = order("late", status="shipped", estimated="2018-02-01")
    write_rows(tmp_path / "raw_orders.parquet/1.parquet", [overdue_order], ORDERS)
    root = str(tmp_path / "job")
    for extra_args, expected_alerts in (([], 0), (["--final", "--batch-mb", "1"], 1)):
        assert (
            cli.main(["stream", "overdue_orders", str(tmp_path), root, *extra_args])
            == 0
        )
        assert OverdueAlerts(spark, root).read().count() == expected_alerts


def test_late_purchase_merges_two_sessions(spark, root):
    feeder = StreamFeeder(PurchaseSessions(spark, root), ORDERS)
    first = "2018-01-31 23:30"
    middle = "2018-02-01 00:00"
    last = "2018-02-01 00:30"
    assert (
        len(feeder.deliver([order("a", purchased=first), order("b", purchased=last)]))
        == 2
    )
    feeder.deliver(
        [order("c", purchased=middle), order("a", purchased=f" {first}:00 ")]
    )
    assert feeder.repeat_last_batch() == [("c1", at(first), at(last), 3)]


def test_sessions_recover_from_crash_between_logging_and_applying_changes(
    spark, root, monkeypatch
):
    def simulate_crash(*_, **__):
        raise OSError("made-up crash")

    feeder = StreamFeeder(PurchaseSessions(spark, root), ORDERS)
    feeder.deliver([order("a")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "change", simulate_crash)
        feeder.deliver([order("a"), order("b")])
    assert [session.purchase_count for session in feeder.deliver([order("b")])] == [2]


def test_rerunning_replay_does_not_double_count(spark, tmp_path):
    items = [item("o", loaded=f"2018-03-01 {hour:02}:00") for hour in range(9)]
    data_dir = write_data_folder(tmp_path / "data", raw_order_items=items)
    for _ in range(2):
        report_df = stream_quality_monitor(spark, data_dir, str(tmp_path / "job"))
        assert [row.row_count for row in report_df.collect()] == [9]


def test_cli_processes_new_files_incrementally(spark, tmp_path):
    root = str(tmp_path / "job")
    for num_files in (1, 2):
        write_rows(
            tmp_path / f"raw_order_items.parquet/{num_files}.parquet",
            [item("o")],
            ITEMS,
        )
        assert cli.main(["stream", "item_quality", str(tmp_path), root]) == 0
        assert ItemQualityMonitor(spark, root).read().first().row_count == num_files


def count_state_rows_written(job, *streams):
    """Process all available input and count the updated state rows by operator name."""
    query = job.start(*streams, availableNow=True)
    query.awaitTermination()
    rows_updated = Counter()
    for progress in query.recentProgress:
        for operator in progress.stateOperators:
            rows_updated[operator.operatorName] += operator.numRowsUpdated
    return rows_updated


def test_orders_share_state_rows_but_alert_at_individual_deadlines(spark, root):
    def make_order(n, loaded):
        return order(
            f"o{n}", status="shipped", estimated=f"2018-03-{10 + n % 20}", loaded=loaded
        )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    feeder = StreamFeeder(OverdueAlerts(session, root), ORDERS)
    first_batch = [
        *[make_order(n, "2018-03-02") for n in range(2000)],
        order(None, loaded="2018-03-15"),
    ]
    write_rows(f"{root}/feed0/0.parquet", first_batch, ORDERS)
    assert count_state_rows_written(feeder.job, *feeder._streams()).total() < 500
    assert feeder.job.read().count() == 400
    session.conf.set("spark.sql.shuffle.partitions", "3")
    write_rows(
        f"{root}/feed0/1.parquet",
        [make_order(n, "2018-03-25") for n in range(3000)],
        ORDERS,
    )
    expected = [
        (f"o{n}", at(f"2018-03-{11 + n % 20}")) for n in range(3000) if n % 20 < 14
    ]
    assert_same_rows(feeder.finish("2018-03-25"), expected)


def test_stream_join_state_stores_each_order_once_and_items_in_chunks(spark, root):
    item_counts = {"hot": 2500, "unknown": 5, **{f"o{n}": 5 for n in range(20)}}
    item_keys = [
        (order_id, str(n))
        for order_id, count in item_counts.items()
        for n in range(count)
    ]
    feeder = StreamFeeder(OrderItemStreamJoin(spark, root), ORDERS, ITEMS)
    write_rows(
        f"{root}/feed0/0.parquet", map(order, item_counts.keys() - {"unknown"}), ORDERS
    )
    write_rows(f"{root}/feed1/0.parquet", [item(*key) for key in item_keys * 2], ITEMS)
    assert (
        0
        < count_state_rows_written(feeder.job, *feeder._streams())["symmetricHashJoin"]
        < 50
    )
    loaded_at = at("2018-03-02")
    expected = [
        (order_id, n, loaded_at, None if order_id == "unknown" else loaded_at)
        for order_id, n in item_keys
    ]
    assert_same_rows(feeder.finish("2018-03-02"), expected)


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_stored_items_use_zstd_unless_session_overrides_codec(
    spark, root, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    StreamFeeder(SilverUpsertJob(session, root, silver.ORDER_ITEMS), ITEMS).deliver(
        [item("o")]
    )
    (file,) = Path(root).glob("order_items/*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == used
