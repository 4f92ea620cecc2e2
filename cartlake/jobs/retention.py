"""Enforce data retention by erasing the accounts of inactive shoppers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from cartlake.functions.dates import date_of, time_literal
from cartlake.jobs.runs import read_status, recorded
from cartlake.operators.joins import lookup, anti_join
from cartlake.operators.shaping import select_columns
from cartlake.operators.sieve import Sieve
from cartlake.session import run_concurrently
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.storage import materialize, materialize_with_count

STEP = "erasure"
_LOCATION = ("customer_state", "customer_city")


def find_expired_accounts(
    orders: DataFrame, customers: DataFrame, cutoff: str
) -> DataFrame:
    """Return silver accounts whose shopper last purchased before ``cutoff``, with the purchase date.

    An account with no shopper ID counts as its own shopper. Shoppers with no dated orders are kept.
    """
    last_purchases = orders.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("bought_at")
    )
    shopper_key = (
        "struct(customer_unique_id IS NULL, coalesce(customer_unique_id, customer_id))"
    )
    accounts = customers.selectExpr("customer_id", f"{shopper_key} AS shopper")
    inactive_shoppers = (
        accounts.join(last_purchases, "customer_id")
        .groupBy("shopper")
        .agg(F.max("bought_at").alias("bought_at"))
        .filter(col("bought_at") < time_literal(cutoff))
    )
    return lookup(accounts, inactive_shoppers, "shopper", "inner").select(
        "customer_id", date_of("bought_at").alias("last_purchase_date")
    )


def _with_row_count(
    accounts: DataFrame, rows: DataFrame, count_column: str
) -> DataFrame:
    counts = rows.groupBy("customer_id").agg(count("*").alias(count_column))
    return accounts.join(counts, "customer_id", "left").fillna({count_column: 0})


def _exclude_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    return anti_join(rows, accounts, "customer_id")


def _redact_location(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    flagged_df = lookup(
        fact, accounts.selectExpr("customer_id", "true AS _erased"), "customer_id"
    )
    redacted_columns = {name: when(isnull("_erased"), col(name)) for name in _LOCATION}
    return select_columns(flagged_df.withColumns(redacted_columns), fact.columns)


def erase_inactive_shoppers(lakehouse: Lakehouse, cutoff: str) -> DataFrame:
    """Erase expired accounts from all layers and return them with their affected row counts.

    Accounts from ``find_expired_accounts`` are deleted from the three customer tables. Their orders
    remain in the fact table with null state and city. The previous version of each table is also
    rewritten. Landing and staging files are not modified, so they need their own retention policy.

    No tables are written if there is nothing to erase. Silver determines which accounts have
    expired, so it is updated last, allowing the next run to complete an interrupted one.
    """
    last_run = read_status(lakehouse, STEP)
    was_interrupted = last_run is not None and last_run["status"] != "passed"
    with recorded(lakehouse, STEP):
        bronze_customers, silver_customers = (
            lakehouse.read(layer, "customers") for layer in ("bronze", "silver")
        )
        dim_customer, fact_orders = (
            lakehouse.read("gold", name) for name in ("dim_customer", "fact_orders")
        )
        orders = lakehouse.read("silver", "orders")
        expired_accounts, expired_count = materialize_with_count(
            find_expired_accounts(orders, silver_customers, cutoff)
        )
        key_filter = Sieve.of(expired_accounts, ["customer_id"])
        bronze_counts = _with_row_count(
            expired_accounts, key_filter.caught(bronze_customers), "bronze_rows"
        )
        erased_accounts = materialize(
            _with_row_count(bronze_counts, key_filter.caught(fact_orders), "fact_rows")
        )

        def apply_erasure(
            df: DataFrame, erase_fn: Callable[..., DataFrame]
        ) -> DataFrame:
            return key_filter.passed(df).unionByName(
                erase_fn(key_filter.caught(df), erased_accounts)
            )

        if expired_count or was_interrupted:
            updated_tables = {
                "bronze.customers": apply_erasure(bronze_customers, _exclude_accounts),
                "gold.dim_customer": apply_erasure(dim_customer, _exclude_accounts),
                "gold.fact_orders": apply_erasure(fact_orders, _redact_location),
                "silver.customers": apply_erasure(silver_customers, _exclude_accounts),
            }

            def rewrite_table(table: str) -> None:
                lakehouse.replace_all_versions(*table.split("."), updated_tables[table])

            *other_tables, silver_table = updated_tables
            run_concurrently(lakehouse.spark, rewrite_table, other_tables)
            rewrite_table(silver_table)
        return erased_accounts
