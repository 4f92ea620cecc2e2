"""Lazy silver and gold views over a shop's bronze tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.dates import time_literal
from cartlake.plans import gold, silver
from cartlake.sources.inputs import read_bronze
from cartlake.sources.schemas import CSV_DATASETS, LOAD_TIME_COLUMN


def filter_by_load_time(
    bronze: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Return rows with a load time in ``[start, end)``. None leaves that side unbounded."""
    if start is not None:
        bronze = bronze.filter(col(LOAD_TIME_COLUMN) >= time_literal(start))
    if end is not None:
        bronze = bronze.filter(col(LOAD_TIME_COLUMN) < time_literal(end))
    return bronze


@dataclass
class ShopTables:
    """Silver and gold DataFrames derived on demand from the bronze tables in ``data_dir``.

    Nothing is persisted, and a report reads only the tables whose columns it uses. Setting
    ``loaded_before`` gives a point-in-time view; holidays are never filtered by load time.
    """

    spark: SparkSession
    data_dir: str
    loaded_before: str | None = None

    def bronze(self, dataset: str) -> DataFrame:
        """Read the bronze rows of a dataset."""
        df = read_bronze(self.spark, self.data_dir, dataset)
        return (
            filter_by_load_time(df, None, self.loaded_before)
            if dataset in CSV_DATASETS
            else df
        )

    def _silver(self, dataset: str) -> DataFrame:
        return silver.TABLES[dataset].build(self.bronze(dataset), lineage=False)

    def silver_layer(self) -> dict[str, DataFrame]:
        """Return all four silver tables keyed by name, without lineage."""
        return {dataset: self._silver(dataset) for dataset in silver.TABLES}

    @cached_property
    def orders(self) -> DataFrame:
        """The silver orders, without lineage."""
        return self._silver("orders")

    @cached_property
    def customers(self) -> DataFrame:
        """The silver customers, without lineage."""
        return self._silver("customers")

    @cached_property
    def items(self) -> DataFrame:
        """The silver order items, without lineage."""
        return self._silver("order_items")

    @cached_property
    def holidays(self) -> DataFrame:
        """The silver holidays, without lineage."""
        return self._silver("holidays")

    @cached_property
    def order_details(self) -> DataFrame:
        """One row per order, with the order fact columns and ``customer_unique_id``."""
        return gold.order_details(
            self.orders, self.customers, self.items, self.holidays
        )

    @cached_property
    def item_details(self) -> DataFrame:
        """One row per item that matches an order, with the item fact columns and order timeline."""
        return gold.item_details(self.orders, self.customers, self.items)
