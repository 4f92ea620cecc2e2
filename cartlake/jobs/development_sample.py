"""Write a small sample of the silver tables for development."""

from pyspark.sql import DataFrame

from cartlake.operators.joins import lookup
from cartlake.operators.sampling import stratified_sample
from cartlake.plans.bronze import select_orders_with_related_rows
from cartlake.session import run_concurrently
from cartlake.sources.storage import store


def write_development_sample(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    path: str,
    fraction: float = 0.1,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Write a random ``fraction`` of orders, stratified by state, with their customers and items.

    The sample covers every state, preserves referential integrity and is deterministic for a given
    seed. Orders include ``customer_state``. Returns the three tables written under ``path``.
    """
    orders_with_state = lookup(
        orders, customers.select("customer_id", "customer_state"), "customer_id"
    )
    sampled_orders = stratified_sample(
        orders_with_state, "customer_state", "order_id", fraction, seed
    )
    stored_orders = store(
        sampled_orders.select(*orders.columns, "customer_state"), f"{path}/orders"
    )
    related_tables = select_orders_with_related_rows(stored_orders, customers, items)
    return {"orders": stored_orders} | run_concurrently(
        orders.sparkSession,
        lambda name: store(related_tables[name], f"{path}/{name}"),
        ("customers", "order_items"),
    )
