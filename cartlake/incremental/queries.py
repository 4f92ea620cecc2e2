"""Update stored tables from the bronze tables in a data directory, one load period at a time.

Tables are written to ``output`` if given, otherwise to a new directory in shared cluster storage.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from cartlake.functions.values import null_to_zero
from cartlake.incremental import compaction, fact_store
from cartlake.incremental.publishing import AuditedTable
from cartlake.incremental.retraction import RetractableLayers
from cartlake.incremental.silver_store import CurrentOrders, SilverStore
from cartlake.operators.shaping import union_all
from cartlake.plans import gold, silver
from cartlake.plans.shop import ShopTables, filter_by_load_time
from cartlake.quality.rules import FACT_ID_PRESENT, FACT_TOTAL_NON_NEGATIVE
from cartlake.sources.inputs import read_bronze, table_path
from cartlake.sources.schemas import CSV_DATASETS
from cartlake.sources.storage import materialize, new_folder_path, store

# A half-open load time range, [start, end). None leaves that side unbounded.
Period = tuple[str | None, str | None]

CUTOFF = "2018-07-01"
EARLY: Period = (None, "2018-01-01")
MIDDLE: Period = ("2018-01-01", CUTOFF)
LATE: Period = (CUTOFF, None)


def merge_silver_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = (EARLY, MIDDLE, LATE, MIDDLE),
) -> DataFrame:
    """Merge each period's orders into the silver table. Replaying a period is a no-op."""
    table = SilverStore(
        spark, output or new_folder_path(spark, "silver-orders"), silver.ORDERS
    )
    orders = read_bronze(spark, data_dir, "orders")
    for period in periods:
        table.merge(filter_by_load_time(orders, *period))
    return table.read()


def upsert_current_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = (EARLY, LATE, MIDDLE),
) -> DataFrame:
    """Upsert each order's most recently loaded state, even if periods arrive out of order."""
    table = CurrentOrders(spark, output or new_folder_path(spark, "current-orders"))
    orders = read_bronze(spark, data_dir, "orders")
    for period in periods:
        table.upsert(filter_by_load_time(orders, *period))
    return table.read()


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Build the order fact as of ``cutoff``, apply all later loads, and mark the changed rows."""
    root = output or new_folder_path(spark, "incremental-fact")
    shop = ShopTables(spark, data_dir)
    fact = fact_store.IncrementalFact(
        spark, root, store(shop.holidays, f"{root}/silver/holidays")
    )
    bronze = {name: shop.bronze(name) for name in CSV_DATASETS}
    for batch_id, period in enumerate([(None, cutoff), (cutoff, None)]):
        fact.apply(
            {name: filter_by_load_time(df, *period) for name, df in bronze.items()},
            batch_id,
        )
    return fact.read_with_changes(batch_id)


def retract_bad_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "2018-06-01",
    end: str = CUTOFF,
) -> DataFrame:
    """Build all layers, retract one period's loads, and mark the changed orders."""
    root = output or new_folder_path(spark, "retractable-layers")
    shop = ShopTables(spark, data_dir)
    layers = RetractableLayers(
        spark, root, store(shop.holidays, f"{root}/silver/holidays")
    )
    # Time-based batch IDs avoid collisions with earlier runs that wrote to the same output.
    load_id = time.time_ns()
    layers.load_months({name: shop.bronze(name) for name in CSV_DATASETS}, load_id)
    layers.retract(start, end, load_id + 1)
    return layers.fact.read_with_changes(load_id + 1)


def backfill_fact_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str = "2018-06",
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Backfill one month of the order fact table from all loads, and return monthly totals.

    If ``output`` has no fact table yet, it is first built from the loads before ``cutoff``.
    """
    table = fact_store.MonthlyFact(
        spark, output or new_folder_path(spark, "monthly-fact")
    )
    if not table.exists():
        table.write(
            gold.fact_orders_unique(ShopTables(spark, data_dir, cutoff).order_details)
        )
    table.backfill(
        fact_store.build_fact_for_month(ShopTables(spark, data_dir), month), month
    )
    return (
        table.read()
        .groupBy(fact_store.PURCHASE_MONTH_COLUMN)
        .agg(
            count("*").alias("order_count"),
            count_if("is_delivered").alias("delivered_count"),
            F.sum("item_count").alias("item_count"),
            F.sum("total_value").alias("total_value"),
        )
    )


def publish_after_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Submit the order fact without negative totals, then in full, and report both audits.

    Readers see the full fact table if it passes the audit, and the valid subset otherwise.
    """
    rules = (FACT_ID_PRESENT, FACT_TOTAL_NON_NEGATIVE)
    root = output or new_folder_path(spark, "audited-fact")
    table = AuditedTable(spark, root, gold.ORDER_FACT_SCHEMA, rules)
    fact = materialize(gold.fact_orders(ShopTables(spark, data_dir).order_details))
    reports = []
    for candidate_no, candidate in enumerate(
        [fact.filter("total_value >= 0"), fact], 1
    ):
        audit = table.submit(candidate)
        reports.append(
            table.read().agg(
                lit(candidate_no).alias("candidate_no"),
                lit(audit.rows).cast("long").alias("candidate_rows"),
                lit(audit.violations).cast("long").alias("violations"),
                lit(audit.passed).alias("published"),
                count("*").alias("visible_rows"),
                null_to_zero(F.sum("total_value")).alias("visible_value"),
            )
        )
    return union_all(reports)


def compact_bronze_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the bronze order items and return statistics for each load month."""
    source = table_path(data_dir, "raw_order_items")
    target = (output or new_folder_path(spark, "compacted")) + "/order_items"
    return compaction.layout(
        compaction.compact(spark, source, target, target_file_bytes)
    )
