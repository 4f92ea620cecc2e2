"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import silver
from cartlake.plans.shop import ShopTables
from cartlake.sources.inputs import raw_name, table_path
from cartlake.sources.schemas import (
    CSV_DATASETS,
    LANDED_FILES_SCHEMA,
    loaded_rows_schema,
)
from cartlake.sources.storage import materialize, new_folder_path
from cartlake.streaming.job import (
    StreamJob,
    default_batch_bytes,
    read_parquet_stream,
    await_termination,
)
from cartlake.streaming.layers import (
    BronzeIngest,
    RecordDeduplicator,
    OrderFactUpsertJob,
    SilverUpsertJob,
)
from cartlake.streaming.matching import OrderItemStreamJoin
from cartlake.streaming.monitors import DailyOrders, ItemQualityMonitor
from cartlake.streaming.overdue import OverdueAlerts
from cartlake.streaming.replay import Feed, get_last_arrival_time, replay
from cartlake.streaming.sessions import PurchaseSessions

LANDING_FILES_FEED = Feed("landing_files", LANDED_FILES_SCHEMA, "arrived_at")
ORDERS, CUSTOMERS, ITEMS = (
    Feed(raw_name(name), loaded_rows_schema(name)) for name in CSV_DATASETS
)


@dataclass(frozen=True)
class JobSpec:
    """A job's input ``feeds`` and a ``build`` factory that takes shop tables and a root path."""

    feeds: Sequence[Feed]
    build: Callable[[ShopTables, str], StreamJob]


JOBS = {
    "bronze_items": JobSpec(
        [LANDING_FILES_FEED],
        lambda shop, root: BronzeIngest(shop.spark, root, "order_items"),
    ),
    "silver_items": JobSpec(
        [ITEMS],
        lambda shop, root: SilverUpsertJob(shop.spark, root, silver.ORDER_ITEMS),
    ),
    "order_fact": JobSpec(
        [ORDERS, CUSTOMERS, ITEMS],
        lambda shop, root: OrderFactUpsertJob(
            shop.spark, root, materialize(shop.holidays)
        ),
    ),
    "distinct_customers": JobSpec(
        [CUSTOMERS],
        lambda shop, root: RecordDeduplicator(shop.spark, root, silver.CUSTOMERS),
    ),
    "daily_orders": JobSpec(
        [ORDERS],
        lambda shop, root: DailyOrders(shop.spark, root, materialize(shop.holidays)),
    ),
    "item_quality": JobSpec(
        [ITEMS], lambda shop, root: ItemQualityMonitor(shop.spark, root)
    ),
    "item_matches": JobSpec(
        [ORDERS, ITEMS], lambda shop, root: OrderItemStreamJoin(shop.spark, root)
    ),
    "overdue_orders": JobSpec(
        [ORDERS], lambda shop, root: OverdueAlerts(shop.spark, root)
    ),
    "purchase_sessions": JobSpec(
        [ORDERS], lambda shop, root: PurchaseSessions(shop.spark, root)
    ),
}


def run_stream_job(
    name: str,
    spark: SparkSession,
    data_dir: str,
    root: str,
    trigger_interval: str | None = None,
    finalize: bool = False,
    batch_bytes: int | None = None,
) -> None:
    """Run a streaming job on the table directories in ``data_dir`` as they receive new files.

    The job runs until it has caught up, or indefinitely if ``trigger_interval`` is set. Each
    micro-batch reads at most ``batch_bytes`` per table, or one file if that is larger. ``finalize``
    declares that no more input will arrive.
    """
    feeds = JOBS[name].feeds
    job = JOBS[name].build(ShopTables(spark, data_dir), root)
    read_options = {"maxBytesPerTrigger": batch_bytes or default_batch_bytes(spark)}
    streams = [
        read_parquet_stream(
            spark, table_path(data_dir, feed.table), feed.schema, **read_options
        )
        for feed in feeds
    ]
    if trigger_interval:
        await_termination(job.start(*streams, processingTime=trigger_interval))
        return
    job.catch_up(*streams)
    if finalize and (last_load := get_last_arrival_time(spark, data_dir, feeds)):
        job.finish(*streams, last_load=last_load)


def replay_job(
    name: str,
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Replay the static tables in ``data_dir`` through a job and return its output."""
    job = JOBS[name].build(
        ShopTables(spark, data_dir), root or new_folder_path(spark, name)
    )
    replay(job, data_dir, JOBS[name].feeds, batch_bytes)
    return job.read()
