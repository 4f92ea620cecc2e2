"""Reconciliation of row counts and revenue between layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
)

from cartlake.functions.dates import month_label
from cartlake.functions.values import literal, matching_condition_names, quoted
from cartlake.operators.dedup import drop_null_keys
from cartlake.operators.joins import lookup, anti_join
from cartlake.operators.shaping import aggregate_to_rows
from cartlake.plans.gold import aggregate_item_totals
from cartlake.plans.silver import SilverTableSpec


def _count_row_versions(table: SilverTableSpec, bronze: DataFrame) -> DataFrame:
    """Return each distinct combination of source column values with its row ``count``."""
    return bronze.groupBy(*table.source_columns).count()


def find_duplicate_keys(table: SilverTableSpec, bronze: DataFrame) -> DataFrame:
    """Return duplicate bronze keys with their ``row_count``, ``version_count`` and ``is_tied``.

    A key is tied if different versions share the top-ranked sort value, so the tiebreaker alone
    determines which one is kept in silver.
    """
    candidates_df = (
        _count_row_versions(table, drop_null_keys(bronze, table.required_keys))
        .groupBy(*table.keys, table.winner_by)
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
    )
    if table.greatest_wins:
        top_version_count = max_by(
            "versions", struct(isnotnull(table.winner_by), table.winner_by)
        )
    else:
        top_version_count = min_by(
            "versions", struct(isnull(table.winner_by), table.winner_by)
        )
    key_counts_df = candidates_df.groupBy(*table.keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("version_count"),
        (top_version_count > 1).alias("is_tied"),
    )
    return key_counts_df.filter("row_count > 1")


def row_fates(table: SilverTableSpec, bronze: DataFrame) -> DataFrame:
    """Return one row of bronze row counts: total, null-key, duplicate, superseded and retained."""
    key_counts_df = (
        _count_row_versions(table, bronze)
        .groupBy(*table.keys)
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in table.required_keys)
    return key_counts_df.selectExpr(
        "sum(rows) AS raw_rows",
        f"sum(IF({has_null_key}, rows, 0)) AS null_key_rows",
        f"sum(IF({has_null_key}, 0, rows - versions)) AS repeated_rows",
        f"sum(IF({has_null_key}, 0, versions - 1)) AS superseded_rows",
        f"sum(IF({has_null_key}, 0, 1)) AS silver_rows",
    ).fillna(0)


def find_orphan_records(
    orders_df: DataFrame, customers_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return ``issue``, ``record_id`` and ``row_count`` for silver records with no related record."""
    orders_df = orders_df.selectExpr("order_id", "customer_id", "true AS is_order")
    customer_ids_df = customers_df.selectExpr("customer_id", "true AS is_customer")
    item_counts_df = orders_df.join(
        items_df.groupBy("order_id").count(), "order_id", "full"
    )
    issues = matching_condition_names(
        order_without_customer=expr("is_order AND is_customer IS NULL"),
        order_without_items=isnull("count"),
        items_without_order=isnull("is_order"),
    )
    order_issues_df = lookup(item_counts_df, customer_ids_df, "customer_id").select(
        explode(issues).alias("issue"),
        col("order_id").alias("record_id"),
        expr("IF(is_order, 1, count)").alias("row_count"),
    )
    customer_issues_df = anti_join(
        customer_ids_df, orders_df, "customer_id"
    ).selectExpr(
        "'customer_without_orders' AS issue",
        "customer_id AS record_id",
        "1 AS row_count",
    )
    return order_issues_df.unionByName(customer_issues_df)


def measure_join_coverage(
    fact_df: DataFrame, foreign_key: str, dim_df: DataFrame, dim_key: str
) -> DataFrame:
    """Summarize join key coverage between ``fact_df`` and ``dim_df`` in one row, without joining.

    An inner join drops rows with a null or unmatched key, and any join fans out rows whose key is
    duplicated in the dimension.
    """
    fact_keys_df = fact_df.selectExpr(
        f"{quoted(foreign_key)} AS key", "1 AS uses", "0 AS copies"
    )
    key_counts_df = (
        fact_keys_df.union(
            drop_null_keys(dim_df, [dim_key]).selectExpr(quoted(dim_key), "0", "1")
        )
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("copies").alias("copies"))
    )
    return key_counts_df.selectExpr(
        "sum(uses) AS fact_rows",
        "sum(IF(key IS NULL, uses, 0)) AS null_key_rows",
        "sum(IF(key IS NOT NULL AND copies = 0, uses, 0)) AS unmatched_rows",
        "sum(IF(copies > 1, uses, 0)) AS multiplied_rows",
        "count_if(uses = 0) AS unused_keys",
    ).fillna(0)


def count_column_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, tolerance: float = 0.005
) -> DataFrame:
    """Count the values populated, set to null or changed per column between two table versions.

    Only rows whose unique ``key`` is in both versions are compared. Floating-point values that
    differ by less than ``tolerance`` are treated as equal.
    """

    def build_metrics_sql(name: str, dtype: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        is_changed = (
            f"abs({new} - {old}) >= {tolerance}"
            if dtype == "double"
            else f"{new} != {old}"
        )
        return (
            f"{literal(name)}, count(*), count_if({old} IS NULL AND {new} IS NOT NULL),"
            f" count_if({old} IS NOT NULL AND {new} IS NULL), count_if({is_changed})"
        )

    old_struct_df = old_df.selectExpr(quoted(key), "struct(*) AS old")
    return aggregate_to_rows(
        old_struct_df.join(new_df.selectExpr(quoted(key), "struct(*) AS new"), key),
        "column_name, compared_rows, filled_count, emptied_count, changed_count",
        [
            build_metrics_sql(name, dtype)
            for name, dtype in new_df.dtypes
            if name != key
        ],
    )


def reconcile_revenue(
    orders_df: DataFrame, items_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Compare item counts and amounts between silver and the order fact table by purchase month.

    Items with no matching order are grouped under the period ``orphan``, which never occurs in the
    fact table. A month is unbalanced if the fact table duplicates its orders, which happens on
    dates with multiple holidays.
    """
    periods_df = orders_df.select(
        "order_id", month_label("order_purchase_timestamp").alias("period")
    )
    silver_amounts_df = (
        aggregate_item_totals(items_df)
        .join(periods_df, "order_id", "left")
        .selectExpr(
            "coalesce(period, 'orphan') AS period",
            "item_count AS silver_items",
            "total_value AS silver_value",
        )
    )
    fact_amounts_df = fact_df.withColumn(
        "period", month_label("purchase_date_id")
    ).selectExpr("period", "item_count AS fact_items", "total_value AS fact_value")
    union_df = silver_amounts_df.unionByName(fact_amounts_df, allowMissingColumns=True)
    totals_df = union_df.groupBy("period").agg(
        *[F.sum(name).alias(name) for name in union_df.columns[1:]]
    )
    return totals_df.fillna(0).withColumn("balanced", expr("silver_items = fact_items"))
