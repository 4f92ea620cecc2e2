"""Data quality reports for the tables in a data directory."""

from collections.abc import Callable, Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.errors import QualityError
from cartlake.jobs import layers, runs
from cartlake.operators.shaping import select_columns, union_all
from cartlake.plans import gold, silver
from cartlake.plans.shop import ShopTables
from cartlake.quality import (
    landing,
    profiling,
    quarantine,
    reconciliation,
    rules,
    suspects,
)
from cartlake.sources.inputs import raw_name, read_bronze, read_bronze_layer, read_table
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.schemas import CSV_DATASETS
from cartlake.sources.storage import materialize, new_folder_path


def _report_per_bronze_table(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[silver.SilverTableSpec, DataFrame], DataFrame],
    datasets: Iterable[str] = tuple(silver.TABLES),
) -> DataFrame:
    return union_all(
        build_report(
            silver.TABLES[dataset], read_bronze(spark, data_dir, dataset)
        ).select(lit(raw_name(dataset)).alias("table_name"), "*")
        for dataset in datasets
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landing file's header to normalized column names, flagging blanks and duplicates."""
    return landing.build_header_mapping(read_table(spark, data_dir, "landing_files"))


def check_missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landing files with the manifest to find missing, late or unexpected files."""
    manifest_df = read_table(spark, data_dir, "landing_manifest")
    return landing.check_delivery_status(
        manifest_df, read_table(spark, data_dir, "landing_files")
    )


def check_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landing file has records, the required columns and a valid header."""
    return landing.check_file_readiness(read_table(spark, data_dir, "landing_files"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file under a new name."""
    return landing.find_duplicate_files(read_table(spark, data_dir, "landing_files"))


def header_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each dataset's distinct column sets, and when and how often they occur."""
    return landing.summarize_header_layouts(
        read_table(spark, data_dir, "landing_files")
    )


def check_payload_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each holiday API response is successful and contains a non-empty JSON array."""
    return landing.validate_payloads(read_table(spark, data_dir, "holiday_responses"))


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each bronze table and check that it is not empty."""
    return rules.check_tables("bronze", read_bronze_layer(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that bronze has every column silver requires, and count populated values in each."""
    return _report_per_bronze_table(
        spark,
        data_dir,
        lambda table, df: profiling.check_column_presence(df, table.columns),
    )


def check_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count of each silver table without publishing it."""
    shop = ShopTables(spark, data_dir)
    return rules.check_tables("silver", shop.silver_layer())


def bronze_quality_gate(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Apply the silver rules to all bronze rows and flag the rule that stops the run.

    The report is returned even if validation fails; the status is in the lakehouse's run record.
    """
    lakehouse = lakehouse or Lakehouse.fresh(spark)
    with suppress(QualityError):
        layers.validate_bronze(read_bronze_layer(spark, data_dir), lakehouse)
    return runs.read_report(lakehouse, layers.BRONZE_GATE)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all silver and gold rules before publishing; flag the one that would stop a run."""
    silver_tables = ShopTables(spark, data_dir).silver_layer()
    all_tables = {**silver_tables, **gold.build_star_schema(**silver_tables)}
    return rules.build_quality_gate_report(
        all_tables, (*rules.SILVER_RULES, *rules.GOLD_RULES)
    )


def _evaluate_rule(rule: rules.Rule, df: DataFrame) -> DataFrame:
    return rules.count_violations({rule.table: df}, [rule]).drop("rule_no")


def rule_order_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver orders with a null ID."""
    return _evaluate_rule(rules.ORDER_ID_PRESENT, ShopTables(spark, data_dir).orders)


def rule_customer_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver customers with a null ID."""
    return _evaluate_rule(
        rules.CUSTOMER_ID_PRESENT, ShopTables(spark, data_dir).customers
    )


def rule_item_amounts_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver items with a negative price or freight value."""
    return _evaluate_rule(
        rules.ITEM_AMOUNTS_NON_NEGATIVE, ShopTables(spark, data_dir).items
    )


def rule_holiday_date_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver holidays whose date is null because it could not be parsed."""
    return _evaluate_rule(
        rules.HOLIDAY_DATE_PRESENT, ShopTables(spark, data_dir).holidays
    )


def rule_fact_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order fact rows with a null order ID."""
    return _evaluate_rule(
        rules.FACT_ID_PRESENT,
        gold.fact_orders(ShopTables(spark, data_dir).order_details),
    )


def rule_fact_total_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order fact rows with a negative total."""
    fact_df = gold.fact_orders(ShopTables(spark, data_dir).order_details)
    return _evaluate_rule(rules.FACT_TOTAL_NON_NEGATIVE, fact_df)


def rule_dim_customer_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer dimension rows with a null ID."""
    dim_df = gold.dim_customer(ShopTables(spark, data_dir).customers)
    return _evaluate_rule(rules.DIM_CUSTOMER_ID_PRESENT, dim_df)


def rule_dim_date_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date dimension rows with a null date."""
    shop = ShopTables(spark, data_dir)
    return _evaluate_rule(
        rules.DIM_DATE_ID_PRESENT, gold.dim_date(shop.orders, shop.holidays)
    )


def quarantine_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split bronze items into accepted and quarantined rows, and return the quarantined rows."""
    items_df = read_bronze(spark, data_dir, "order_items")
    path = (output_dir or new_folder_path(spark, "judged")) + "/order_items"
    _, quarantined_df = quarantine.split_items(items_df, path)
    return quarantined_df.select(
        *silver.ORDER_ITEMS.source_columns, "_ingestion_source_file", "reasons"
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each typed column that fail to cast from string."""
    return _report_per_bronze_table(
        spark,
        data_dir,
        lambda table, df: profiling.count_cast_failures(df, table.casts),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze source column: nulls, distinct, longest and most frequent values."""
    return _report_per_bronze_table(
        spark,
        data_dir,
        lambda table, df: profiling.profile_columns(df, table.source_columns),
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion latency of bronze orders for each load date."""
    return profiling.measure_load_freshness(read_bronze(spark, data_dir, "orders"))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily bronze row counts with prior weeks to detect missing or duplicate loads."""
    return _report_per_bronze_table(
        spark, data_dir, lambda _, df: profiling.check_load_volumes(df), CSV_DATASETS
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate bronze keys, distinguishing exact duplicates from conflicting versions."""

    def audit_table(table: silver.SilverTableSpec, df: DataFrame) -> DataFrame:
        item_key = col("order_item_id") if "order_item_id" in table.keys else lit("")
        return reconciliation.find_duplicate_keys(table, df).select(
            col(table.keys[0]).alias("key_id"),
            item_key.alias("item_key"),
            "row_count",
            "version_count",
            "is_tied",
        )

    return _report_per_bronze_table(spark, data_dir, audit_table, CSV_DATASETS)


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver by counting null-key, duplicate, superseded and retained rows."""
    return _report_per_bronze_table(spark, data_dir, reconciliation.row_fates)


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, items and customers with no matching record in a related table."""
    shop = ShopTables(spark, data_dir)
    return reconciliation.find_orphan_records(shop.orders, shop.customers, shop.items)


def orphan_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for orphan IDs that differ from a known ID only in case or padding."""
    shop = ShopTables(spark, data_dir)
    order_id_repairs_df = suspects.suggest_id_repairs(
        shop.items, shop.orders, "order_id"
    )
    return order_id_repairs_df.union(
        suspects.suggest_id_repairs(shop.orders, shop.customers, "customer_id")
    )


def star_schema_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that a join to each dimension would drop or duplicate."""
    star_schema = gold.build_star_schema(**ShopTables(spark, data_dir).silver_layer())
    fact_df = materialize(select_columns(star_schema["fact_orders"], gold.FOREIGN_KEYS))
    return union_all(
        reconciliation.measure_join_coverage(
            fact_df, foreign_key, star_schema[dim_name], dim_key
        ).select(lit(dim_name).alias("dimension"), "*")
        for foreign_key, (dim_name, dim_key) in gold.FOREIGN_KEYS.items()
    )


def fact_restatement_report(
    spark: SparkSession, data_dir: str, cutoff: str = "2018-07-01"
) -> DataFrame:
    """Count the values in each order fact column that were restated by loads since ``cutoff``."""
    previous_df, current_df = (
        gold.fact_orders_unique(
            ShopTables(spark, data_dir, loaded_before).order_details
        )
        for loaded_before in (cutoff, None)
    )
    return reconciliation.count_column_changes(previous_df, current_df, "order_id")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly item amounts between silver and the order fact table."""
    shop = ShopTables(spark, data_dir)
    fact_df = gold.fact_orders(shop.order_details)
    return reconciliation.reconcile_revenue(shop.orders, shop.items, fact_df)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose milestone timestamps are out of sequence."""
    return suspects.find_timeline_violations(ShopTables(spark, data_dir).orders)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced above ten times or below one tenth of their product's median price."""
    return suspects.find_price_outliers(ShopTables(spark, data_dir).items)


def duplicate_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders: same customer ID and basket, at most ten minutes apart."""
    shop = ShopTables(spark, data_dir)
    return suspects.find_resubmitted_orders(shop.orders, shop.items)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for city names that differ by accents or one typo."""
    return suspects.find_city_spelling_variants(ShopTables(spark, data_dir).customers)
