"""Rebuild the silver and gold layers.

Data quality checks run after publishing, and tables that fail remain published for debugging.
The job then raises ``QualityError``, which prevents downstream layers from being built.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartlake.errors import MissingColumnsError
from cartlake.jobs.runs import Run, enforce_checks, recorded
from cartlake.plans import gold, silver
from cartlake.quality.rules import (
    GOLD_RULES,
    SILVER_RULES,
    Rule,
    check_tables,
    build_quality_gate_report,
)
from cartlake.session import run_concurrently
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.storage import scratch

BRONZE_GATE = "bronze_gate"
# Tables to bucket by join key. Items and customers are excluded because their joins can be skewed
# by hot keys, and a bucket cannot be split.
_JOIN_KEYS = {"orders": "order_id"}

# The lakehouse in which a layer is published, or a mapping of its table names to DataFrames.
Layer = Lakehouse | Mapping[str, DataFrame]


def _resolve_layer_tables(source: Layer, layer: str) -> Mapping[str, DataFrame]:
    if isinstance(source, Lakehouse):
        return run_concurrently(
            source.spark, lambda name: source.read(layer, name), silver.TABLES
        )
    return source


def _require_bronze_columns(source: Layer) -> Mapping[str, DataFrame]:
    """Return the bronze tables, or raise an error listing every missing source column."""
    bronze_tables = _resolve_layer_tables(source, "bronze")
    missing_columns = [
        f"{name}.{column}"
        for name, df in bronze_tables.items()
        for column in set(silver.TABLES[name].source_columns).difference(df.columns)
    ]
    if missing_columns:
        raise MissingColumnsError("bronze", sorted(missing_columns))
    return bronze_tables


def _publish(
    lakehouse: Lakehouse,
    layer: str,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
) -> DataFrame:
    def replace_table(name: str) -> DataFrame:
        if name == "fact_orders" and lakehouse.monthly_fact:
            fact_with_month = gold.with_purchase_month(tables[name])
            return lakehouse.replace(
                layer, name, fact_with_month, partition_by=[gold.PURCHASE_MONTH_COLUMN]
            )
        return lakehouse.replace(layer, name, tables[name], _JOIN_KEYS.get(name))

    published_tables = run_concurrently(lakehouse.spark, replace_table, tables)
    return enforce_checks(
        lakehouse, layer, check_tables(layer, published_tables, rules)
    )


def validate_bronze(
    bronze: Layer, lakehouse: Lakehouse, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Apply ``rules`` to every bronze row after casting, but before filtering and deduplication.

    Silver drops rows with missing keys, so key violations can only be detected here.
    """
    with recorded(lakehouse, BRONZE_GATE):
        bronze_tables = _require_bronze_columns(bronze)
        typed_tables = {
            name: silver.TABLES[name].clean(df) for name, df in bronze_tables.items()
        }
        return enforce_checks(
            lakehouse,
            BRONZE_GATE,
            build_quality_gate_report(typed_tables, rules),
            "rule_name",
            "violations",
        )


def refresh_silver(
    bronze: Layer, lakehouse: Lakehouse, run: Run | None = None
) -> DataFrame:
    """Rebuild the four silver tables in ``lakehouse`` from ``bronze`` and return check results.

    No table is modified if bronze is missing a source column.
    """
    with recorded(lakehouse, "silver", run), scratch(lakehouse.spark):
        bronze_tables = _require_bronze_columns(bronze)

        def build_table(name: str) -> DataFrame:
            return silver.TABLES[name].build_from_stored(bronze_tables[name])

        tables = run_concurrently(lakehouse.spark, build_table, silver.TABLES)
        return _publish(lakehouse, "silver", tables, SILVER_RULES)


def refresh_gold(
    silver_layer: Layer, lakehouse: Lakehouse, run: Run | None = None
) -> DataFrame:
    """Rebuild the star schema in ``lakehouse`` from ``silver_layer`` and return check results."""
    with recorded(lakehouse, "gold", run):
        tables = gold.build_star_schema(**_resolve_layer_tables(silver_layer, "silver"))
        return _publish(lakehouse, "gold", tables, GOLD_RULES)
