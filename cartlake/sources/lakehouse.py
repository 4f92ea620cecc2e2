"""Published tables, with one directory and one catalog namespace per layer."""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.errors import MissingInputError
from cartlake.functions.values import literal, quoted
from cartlake.sources import storage

TRIAL_PREFIX = "trial_"


class Lakehouse:
    """Manages the tables stored at ``<root>/<layer>/<name>``.

    Each table alternates between two storage slots, and a metadata record points to the active one.
    Writes go to the inactive slot, so a failed write leaves the table intact and an in-flight read
    survives one refresh.

    Each table is registered in the session's catalog as ``<prefix><layer>.<name>`` for SQL users.
    Lakehouses that share a catalog need different prefixes; otherwise the last writer wins a name.

    If ``bucketed``, a table written with a key gets one bucket per shuffle partition, and sessions
    with the same partition count join it without a shuffle. Bucketing relies on catalog metadata,
    so it requires a persistent catalog. If ``monthly_fact``, the order fact is partitioned by
    purchase month.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        table_format: str = "parquet",
        bucketed: bool = False,
        monthly_fact: bool = False,
    ):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.prefix = prefix
        self.table_format = table_format
        self.bucketed = bucketed
        self.monthly_fact = monthly_fact

    @staticmethod
    def fresh(spark: SparkSession) -> "Lakehouse":
        """Create an empty trial lakehouse under the cluster's shared directory.

        If a name is already used by a table outside that directory, ``trial_<name>`` is used.
        """
        return _TrialLakehouse(spark)

    def path(self, *parts: str) -> str:
        """Return a path under the lakehouse root."""
        return storage.subfolder_path(self.root, *parts)

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the table's quoted, namespace-qualified SQL identifier."""
        return f"{quoted(self.prefix + layer)}.{quoted(name)}"

    def create_namespace(self, layer: str) -> None:
        """Create a layer's namespace at the layer's directory if it does not exist."""
        namespace = quoted(self.prefix + layer)
        location = literal(self.path(layer))
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {location}")

    def _live(self, layer: str, name: str) -> dict | None:
        return storage.read_record(self.spark, self.path(layer, name, "_published"))

    def _claim(self, layer: str, name: str) -> str | None:
        """Return the location of the catalog table that a new version would replace, if any."""
        table = self.catalog_name(layer, name)
        if not self.spark.catalog.tableExists(table):
            return None
        ((description,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {table} AS JSON"
        ).collect()
        return json.loads(description).get("location", "")

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        key: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the published table.

        ``key`` is the table's unique join key. ``df`` may be derived from the table it replaces.
        """
        active = self._live(layer, name)
        slot = "b" if active and active["slot"] == "a" else "a"
        location = self.path(layer, name, slot)
        writer = storage.static_overwrite_writer(df, self.table_format)
        bucket_spec = None
        if key and self.bucketed:
            bucket_spec = [
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                key,
            ]
            writer = storage.static_overwrite_writer(
                df.repartition(*bucket_spec), self.table_format
            )
            writer = writer.bucketBy(*bucket_spec)
        elif partition_by:
            writer = storage.static_overwrite_writer(
                df.hint("rebalance", *partition_by), self.table_format
            )
        writer = writer.partitionBy(list(partition_by))

        self.create_namespace(layer)
        old_location = self._claim(layer, name)
        table = self.catalog_name(layer, name)
        staging_table = (
            table
            if old_location is None
            else self.catalog_name(layer, f"draft_{uuid.uuid4().hex}")
        )
        writer.saveAsTable(staging_table, path=location)
        layout = {
            "schema": df.schema.jsonValue(),
            "format": self.table_format,
            "buckets": bucket_spec,
            "partition_by": list(partition_by),
        }
        metadata = {"slot": slot, "layout": layout}
        storage.write_record(self.spark, self.path(layer, name, "_published"), metadata)
        is_same_table = active and old_location == self.path(
            layer, name, active["slot"]
        )
        if is_same_table and active["layout"] == layout and not partition_by:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(location)}")
            self.spark.sql(f"DROP TABLE {staging_table}")
        elif staging_table != table:
            self.spark.sql(f"DROP TABLE {table}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        return self.table(layer, name)

    def replace_all_versions(self, layer: str, name: str, df: DataFrame) -> None:
        """Overwrite both slots of a published table with ``df``, so no older data remains."""
        partition_by = self._live(layer, name)["layout"]["partition_by"]
        self.replace(layer, name, df, partition_by=partition_by)
        self.replace(layer, name, self.read(layer, name), partition_by=partition_by)

    def create_view(
        self, layer: str, view: str, table: str, columns: Mapping[str, str]
    ) -> None:
        """Create or replace a view over a published table, selecting and aliasing ``columns``."""
        select_list = ", ".join(
            f"{quoted(old)} AS {quoted(new)}" for old, new in columns.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(layer, view)}"
            f" AS SELECT {select_list} FROM {self.catalog_name(layer, table)}"
        )

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a table through the catalog, as SQL users see it."""
        return self.spark.table(self.catalog_name(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a published table. A catalog entry is only required when bucketing is enabled."""
        active = self._live(layer, name)
        if active is None:
            location = self.path(layer, name)
            raise MissingInputError(
                f"Table {layer}.{name} has not been published at {location}"
            )
        if self.bucketed:
            return self.table(layer, name)
        layout = active["layout"]
        schema = StructType.fromJson(layout["schema"])
        return self.spark.read.load(
            self.path(layer, name, active["slot"]), layout["format"], schema
        )


class _TrialLakehouse(Lakehouse):
    def __init__(self, spark: SparkSession):
        super().__init__(spark, storage.new_folder_path(spark, "lakehouse"))
        self._taken_names = set()

    def catalog_name(self, layer: str, name: str) -> str:
        is_taken = (layer, name) in self._taken_names
        return super().catalog_name(layer, TRIAL_PREFIX + name if is_taken else name)

    def _claim(self, layer: str, name: str) -> str | None:
        location = super()._claim(layer, name)
        if location is None or location.startswith(self.root.rpartition("/")[0] + "/"):
            return location
        self._taken_names.add((layer, name))
        return super()._claim(layer, name)
