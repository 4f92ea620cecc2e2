"""Stored silver tables that are updated by merging in new bronze rows.

Deduplication compares raw strings, so each stored row keeps the original value of every cleaned
column as ``_raw_<name>``. A merge therefore needs no earlier bronze rows, is idempotent, and gives
the same result regardless of how rows are batched or how the batches are ordered.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.functions.dates import month_label
from cartlake.operators.dedup import drop_null_keys, keep_greatest
from cartlake.operators.joins import semi_join
from cartlake.operators.sieve import Sieve
from cartlake.plans.silver import ORDERS, SilverTableSpec
from cartlake.sources.partitioned import KeyedTable
from cartlake.sources.schemas import LOAD_TIME_COLUMN, build_string_schema
from cartlake.sources.storage import scratch

LOAD_MONTH = "load_month"


def _raw_column_names(table: SilverTableSpec) -> dict[str, str]:
    return {name: f"_raw_{name}" for name in (*table.cleaners, *table.casts)}


def _create_keyed_table(
    spark: SparkSession,
    path: str,
    table: SilverTableSpec,
    columns: Sequence[str],
    timestamp_columns: Sequence[str],
) -> KeyedTable:
    raw_names = _raw_column_names(table)
    schema_parts = [table.schema(columns), build_string_schema(raw_names.values())]
    schema = ", ".join(
        [*schema_parts, *[f"{name} timestamp_ntz" for name in timestamp_columns]]
    )
    keys = [raw_names.get(key, key) for key in table.keys]
    return KeyedTable(spark, path, schema, LOAD_MONTH, keys)


def _to_stored_rows(table: SilverTableSpec, raw: DataFrame) -> DataFrame:
    raw_columns = {
        raw_name: col(name) for name, raw_name in _raw_column_names(table).items()
    }
    return table.clean(
        raw.withColumns({**raw_columns, LOAD_MONTH: month_label(LOAD_TIME_COLUMN)})
    )


def _to_raw_rows(table: SilverTableSpec, stored: DataFrame) -> DataFrame:
    raw_names = _raw_column_names(table)
    return stored.drop(*raw_names, LOAD_MONTH).withColumnsRenamed(
        {raw_name: name for name, raw_name in raw_names.items()}
    )


class SilverStore:
    """The silver ``table`` stored at ``path``, partitioned by load month."""

    def __init__(self, spark: SparkSession, path: str, table: SilverTableSpec):
        self.table = table
        self._stored = _create_keyed_table(
            spark, path, table, table.columns, [LOAD_TIME_COLUMN]
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return _to_stored_rows(
            self.table, self.table.winners(_to_raw_rows(self.table, df))
        )

    def _as_stored(self, bronze: DataFrame) -> DataFrame:
        return _to_stored_rows(
            self.table, bronze.select(*self.table.columns, LOAD_TIME_COLUMN)
        )

    def merge(self, bronze: DataFrame) -> None:
        """Upsert ``bronze``: insert new keys and replace stored rows with higher-ranked ones."""
        valid_rows = drop_null_keys(bronze, self.table.required_keys)
        self._stored.merge_rivals(self._as_stored(valid_rows), self._resolve)

    def retract(self, retracted: DataFrame, remaining: DataFrame) -> None:
        """Reset each ``retracted`` key to its top-ranked ``remaining`` row, or delete it if none."""
        with scratch(self._stored.spark):
            prefiltered = Sieve.of(retracted, self.table.keys).caught(remaining)
            candidates = self._as_stored(
                semi_join(prefiltered, retracted, self.table.keys)
            )
            self._stored.revise(
                self._as_stored(retracted), lambda _: self._resolve(candidates)
            )

    def read(self) -> DataFrame:
        """Return the current rows, equivalent to a full rebuild from all merged batches."""
        return self._stored.read().select(*self.table.columns)

    def find(self, row_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return rows that pass ``row_filter``; partitions with no matches are not fully read."""
        return self._stored.find(row_filter).select(*self.table.columns)


class CurrentOrders:
    """Each order's most recently loaded state, with its first and last load timestamps.

    Silver deduplicates by latest purchase time. This table uses the latest load time so that it
    tracks order status changes; silver's rule only breaks ties within the same load.
    """

    def __init__(self, spark: SparkSession, path: str):
        timestamp_columns = ["first_loaded_at", LOAD_TIME_COLUMN]
        self._stored = _create_keyed_table(
            spark, path, ORDERS, ORDERS.source_columns, timestamp_columns
        )

    @staticmethod
    def _resolve(df: DataFrame) -> DataFrame:
        raw = _to_raw_rows(ORDERS, df)
        order_versions = raw.select(*ORDERS.source_columns, LOAD_TIME_COLUMN)
        latest = keep_greatest(
            order_versions, ORDERS.keys, [LOAD_TIME_COLUMN, ORDERS.winner_by]
        )
        first_load_times = raw.groupBy("order_id").agg(
            F.min("first_loaded_at").alias("first_loaded_at")
        )
        return _to_stored_rows(ORDERS, latest.join(first_load_times, "order_id"))

    def upsert(self, bronze_orders: DataFrame) -> None:
        """Upsert a batch of bronze orders. An older row never overwrites a newer one."""
        batch = drop_null_keys(bronze_orders, ORDERS.keys).select(
            *ORDERS.source_columns,
            LOAD_TIME_COLUMN,
            col(LOAD_TIME_COLUMN).alias("first_loaded_at"),
        )
        self._stored.merge(_to_stored_rows(ORDERS, batch), self._resolve)

    def read(self) -> DataFrame:
        """Return one cleaned and typed row per order."""
        return self._stored.read().select(
            *ORDERS.source_columns,
            "first_loaded_at",
            col(LOAD_TIME_COLUMN).alias("last_loaded_at"),
        )
