"""Change history derived from successive bronze loads, which silver does not retain.

Rows are first deduplicated per key and load. Skewed keys that still have many rows are split into
buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from cartlake.functions.dates import hours_between, time_literal
from cartlake.operators import windows
from cartlake.operators.shaping import select_columns
from cartlake.plans.silver import CUSTOMERS, ORDERS, SilverTableSpec
from cartlake.sources.schemas import LOAD_TIME_COLUMN

_LOAD_ORDER = (LOAD_TIME_COLUMN,)


def _changes(
    spec: SilverTableSpec, bronze: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return bucketed rows for each key's first load and each change in ``tracked_columns``."""
    deduplicated = spec.winners(
        select_columns(bronze, [*spec.source_columns, LOAD_TIME_COLUMN]),
        per=_LOAD_ORDER,
    )
    snapshots = select_columns(
        spec.clean(deduplicated), [*spec.keys, LOAD_TIME_COLUMN, *tracked_columns]
    )
    bucketed = windows.bucket_large_groups(snapshots, spec.keys, _LOAD_ORDER)
    tracked_values = struct(*tracked_columns)
    lagged = windows.with_previous(
        bucketed, spec.keys, _LOAD_ORDER, "before", tracked_values
    )
    return lagged.filter(~tracked_values.eqNullSafe(col("before"))).drop("before")


def build_address_history(bronze_customers: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 address history, with versions and validity periods."""
    keys = CUSTOMERS.keys
    address_columns = ("customer_zip_code_prefix", "customer_city", "customer_state")
    address_changes = _changes(CUSTOMERS, bronze_customers, address_columns)
    periods = windows.with_next(
        address_changes, keys, _LOAD_ORDER, "valid_to", LOAD_TIME_COLUMN
    )
    versions = windows.with_running_totals(
        periods, keys, _LOAD_ORDER, windows.BUCKET_COLUMN, {"number": lit(1)}
    )
    return versions.selectExpr(
        "customer_id",
        "int(number) AS version_no",
        "customer_zip_code_prefix AS zip_prefix",
        "customer_city AS city",
        "customer_state AS state",
        f"{LOAD_TIME_COLUMN} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def join_address_as_of_purchase(
    orders: DataFrame, address_history: DataFrame
) -> DataFrame:
    """Join each order to the ``build_address_history`` version valid at purchase time.

    Accounts are loaded after their first purchase, so the first version is backdated to cover all
    earlier orders.
    """
    backdated_start = when(col("version_no") == 1, time_literal("0001-01-01"))
    versions = address_history.select(
        "customer_id",
        coalesce(backdated_start, "valid_from").alias("valid_from"),
        "version_no",
        "city",
        "state",
    )
    purchases = orders.select("order_id", "customer_id", "purchased_at")
    return windows.as_of_join(
        purchases, versions, "customer_id", "purchased_at", "valid_from"
    )


def summarize_status_transitions(bronze_orders: DataFrame) -> DataFrame:
    """Compute the count, distinct orders and mean hours of each status transition across loads."""
    status_changes = _changes(
        ORDERS, bronze_orders.filter("order_status IS NOT NULL"), ["order_status"]
    )
    status_struct = struct("order_status", LOAD_TIME_COLUMN)
    transitions = windows.with_previous(
        status_changes, ORDERS.keys, _LOAD_ORDER, "before", status_struct
    ).select(
        "order_id",
        col("before.order_status").alias("from_status"),
        col("order_status").alias("to_status"),
        hours_between(f"before.{LOAD_TIME_COLUMN}", LOAD_TIME_COLUMN).alias("hours"),
    )
    return (
        transitions.filter("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transition_count"),
            count_distinct("order_id").alias("order_count"),
            avg("hours").alias("mean_hours"),
        )
    )
