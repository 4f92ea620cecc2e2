"""The order fact table, partitioned by purchase month and updated incrementally."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from cartlake.functions.dates import UNDATED, month_label
from cartlake.incremental.silver_store import SilverStore
from cartlake.operators.joins import semi_join, anti_join
from cartlake.operators.shaping import union_all
from cartlake.operators.sieve import Sieve
from cartlake.plans import gold, silver
from cartlake.plans.bronze import select_orders_with_related_rows
from cartlake.plans.gold import PURCHASE_MONTH_COLUMN, with_purchase_month
from cartlake.plans.shop import ShopTables
from cartlake.session import run_concurrently
from cartlake.sources.partitioned import BatchLog, KeyedTable, PartitionedTable
from cartlake.sources.schemas import CSV_DATASETS
from cartlake.sources.storage import materialize, materialize_with_count, scratch

_AMOUNT_TOLERANCE = 0.005


def _detect_changes(
    recomputed: DataFrame, stored: DataFrame, batch_id: int
) -> DataFrame:
    """Return ``recomputed`` rows that differ from ``stored``, with change type and ``old_month``.

    Amount differences of less than half a cent are written, but not marked as a change.
    """
    exact_match_sql = " AND ".join(
        f"{name} <=> old.{name}" for name in gold.ORDER_FACT_COLUMNS
    )
    approx_match_sql = " AND ".join(
        (
            f"abs({name} - old.{name}) < {_AMOUNT_TOLERANCE}"
            if name in gold.ORDER_AMOUNTS
            else f"{name} <=> old.{name}"
        )
        for name in gold.ORDER_FACT_COLUMNS
    )
    return (
        recomputed.join(
            stored.selectExpr("order_id", "struct(*) AS old"), "order_id", "left"
        )
        .filter(f"NOT ({exact_match_sql})")
        .withColumn("alike", expr(approx_match_sql))
        .selectExpr(
            *gold.ORDER_FACT_COLUMNS,
            "IF(alike, old._change, IF(old IS NULL, 'inserted', 'updated')) AS _change",
            f"IF(alike, old._changed_in, {int(batch_id)}) AS _changed_in",
            f"old.{PURCHASE_MONTH_COLUMN} AS old_month",
        )
    )


def build_fact_for_month(shop: ShopTables, month: str) -> DataFrame:
    """Build the order fact, one row per order, for a single purchase month.

    Orders are filtered first, so only their related items and customers are deduplicated.
    """
    orders = materialize(
        shop.orders.filter(month_label("order_purchase_timestamp") == month)
    )
    related = select_orders_with_related_rows(
        orders, shop.bronze("customers"), shop.bronze("order_items")
    )
    customers = silver.CUSTOMERS.build(related["customers"], lineage=False)
    items = silver.ORDER_ITEMS.build(related["order_items"], lineage=False)
    return gold.fact_orders_unique(
        gold.order_details(orders, customers, items, shop.holidays)
    )


class MonthlyFact:
    """An order fact table whose month partitions can be backfilled individually."""

    def __init__(self, spark: SparkSession, path: str):
        self._stored = PartitionedTable(
            spark, path, gold.ORDER_FACT_SCHEMA, PURCHASE_MONTH_COLUMN
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._stored.exists()

    def write(self, fact: DataFrame) -> None:
        """Overwrite every month partition present in ``fact``."""
        self._stored.replace_partitions(with_purchase_month(fact))

    def backfill(self, fact: DataFrame, month: str) -> None:
        """Overwrite one month partition, ``YYYY-MM`` or ``undated``, with its rows in ``fact``.

        Files in other partitions are left untouched, even if they are stale.
        """
        if not re.fullmatch(rf"\d{{4}}-(0[1-9]|1[0-2])|{UNDATED}", month):
            raise ValueError(f"Not a purchase month: {month!r}")
        month_rows = with_purchase_month(fact).filter(
            col(PURCHASE_MONTH_COLUMN) == month
        )
        self._stored.replace_partitions(month_rows, [month])

    def read(self) -> DataFrame:
        """Return the stored rows, including ``purchase_month``."""
        return self._stored.read()


class IncrementalFact:
    """The order fact (one row per order) and its upstream silver tables, stored under ``root``.

    Orders, items and customers may arrive in any order. ``holidays`` is the silver holidays table.
    Every batch, applied or retracted, needs a unique ID.
    """

    def __init__(self, spark: SparkSession, root: str, holidays: DataFrame):
        self.spark = spark
        self.holidays = holidays
        self.silver = {
            name: SilverStore(spark, f"{root}/silver/{name}", silver.TABLES[name])
            for name in CSV_DATASETS
        }
        schema = f"{gold.ORDER_FACT_SCHEMA}, _change string, _changed_in bigint"
        self._fact = KeyedTable(
            spark, f"{root}/fact_orders", schema, PURCHASE_MONTH_COLUMN, ["order_id"]
        )
        self._deleted = BatchLog(
            spark,
            f"{root}/deleted_orders",
            f"order_id string, {PURCHASE_MONTH_COLUMN} string",
        )

    def _build(
        self, orders: DataFrame, customers: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Build fact rows. Items are joined last so later ``order_id`` joins reuse that shuffle."""
        with_customers = gold.with_customer(
            gold.build_order_timeline(orders), customers
        )
        with_totals = gold.with_item_totals(with_customers, items)
        return gold.fact_orders_unique(
            gold.with_purchase_holidays(with_totals, self.holidays)
        )

    def _touched(self, batch: Mapping[str, DataFrame]) -> DataFrame:
        """Return each ``order_id`` that a batch affects, directly or through its customer."""
        candidate_orders = Sieve.of(batch["customers"], ["customer_id"]).caught(
            self.silver["orders"].read()
        )
        customer_orders = semi_join(candidate_orders, batch["customers"], "customer_id")
        id_sources = (batch["orders"], batch["order_items"], customer_orders)
        return materialize(
            union_all(df.select("order_id") for df in id_sources).distinct()
        )

    def _changes(self, batch: Mapping[str, DataFrame], batch_id: int) -> DataFrame:
        """Return the fact rows inserted or updated by a batch already merged into silver.

        Every stored table is prefiltered to the affected orders, so shuffle volume scales with
        batch size rather than table size.
        """
        orders, customers, items = (self.silver[name] for name in CSV_DATASETS)
        affected_ids = self._touched(batch)
        order_filter = Sieve.of(affected_ids, ["order_id"]).caught
        candidate_orders = orders.find(order_filter)
        customer_filter = Sieve.of(candidate_orders, ["customer_id"]).caught
        candidate_facts = self._build(
            candidate_orders, customers.find(customer_filter), items.find(order_filter)
        )
        # Use an inner join: Spark would push a semi join below the customer join, adding a shuffle.
        recomputed = candidate_facts.join(affected_ids, "order_id")
        return _detect_changes(recomputed, self._fact.find(order_filter), batch_id)

    def apply(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        """Merge bronze ``orders``, ``customers`` and ``order_items``, then update the fact table.

        Only affected orders are recomputed, and only changed rows are written. After a partial
        failure, retry with the same batch.
        """
        run_concurrently(
            self.spark, lambda name: self.silver[name].merge(batch[name]), CSV_DATASETS
        )
        if not self._fact.exists():
            fact = self._build(*[self.silver[name].read() for name in CSV_DATASETS])
            change_columns = {
                "_change": lit("inserted"),
                "_changed_in": lit(batch_id).cast("long"),
            }
            self._fact.replace_partitions(
                with_purchase_month(fact.withColumns(change_columns))
            )
        else:
            self._correct(batch, batch_id)

    def retract(
        self,
        retracted: Mapping[str, DataFrame],
        remaining: Mapping[str, DataFrame],
        batch_id: int,
    ) -> None:
        """Roll back the ``retracted`` bronze rows, given all ``remaining`` bronze rows.

        Orders with no remaining row are deleted. After a partial failure, retry the same call.
        """
        run_concurrently(
            self.spark,
            lambda name: self.silver[name].retract(retracted[name], remaining[name]),
            CSV_DATASETS,
        )
        with scratch(self.spark):
            order_filter = Sieve.of(retracted["orders"], ["order_id"]).caught
            affected_facts = semi_join(
                order_filter(self._fact.read()), retracted["orders"], "order_id"
            )
            deleted_keys = anti_join(
                affected_facts, order_filter(self.silver["orders"].read()), "order_id"
            )
            deleted_keys, deleted_count = materialize_with_count(
                deleted_keys.select("order_id", PURCHASE_MONTH_COLUMN)
            )
            if deleted_count and not self._deleted.has(batch_id):
                self._deleted.write(deleted_keys, batch_id)
            self._correct(retracted, batch_id, deleted_keys)

    def _correct(
        self, batch: Mapping[str, DataFrame], batch_id: int, *deleted_keys: DataFrame
    ) -> None:
        with scratch(self.spark):
            changes = materialize(self._changes(batch, batch_id))
            replaced_keys = changes.filter("old_month IS NOT NULL").selectExpr(
                "order_id", f"old_month AS {PURCHASE_MONTH_COLUMN}"
            )
            upserts = with_purchase_month(changes.drop("old_month"))
            self._fact.change(upserts, union_all([replaced_keys, *deleted_keys]))

    def read(self) -> DataFrame:
        """Return the current fact rows, equivalent to a full rebuild from all applied batches."""
        return self._fact.read().select(*gold.ORDER_FACT_COLUMNS)

    def read_with_changes(self, latest_batch_id: int) -> DataFrame:
        """Return the fact rows, marked as inserted, updated or unchanged by the latest batch.

        Orders deleted by that batch are also included, with only their ID and change type set.
        """
        change_type = when(col("_changed_in") == latest_batch_id, col("_change"))
        stored = self._fact.read().select(
            *gold.ORDER_FACT_COLUMNS, change_type.otherwise("unchanged").alias("change")
        )
        deleted = self._deleted.read_batch(latest_batch_id)
        return union_all(
            [stored, deleted.selectExpr("order_id", "'deleted' AS change")]
        )
