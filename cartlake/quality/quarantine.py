"""Quarantine invalid order item rows so that they do not block a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr, isnull

from cartlake.functions.casts import as_amount, as_int, as_time
from cartlake.functions.values import matching_condition_names
from cartlake.sources.storage import read_back, static_overwrite_writer


def item_error_conditions() -> dict[str, Column]:
    """Return the named error conditions for bronze items. Null timestamps and amounts are valid."""
    return {
        "null_key": isnull("order_id") | isnull("order_item_id"),
        "bad_item_id": as_int.fails_on("order_item_id"),
        "bad_time": as_time.fails_on("shipping_limit_date"),
        "bad_amount": as_amount.fails_on("price") | as_amount.fails_on("freight_value"),
        "negative_amount": (as_amount("price") < 0) | (as_amount("freight_value") < 0),
    }


def split_items(bronze_items: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every row to ``outcome=accepted`` or ``outcome=quarantined`` under ``path``.

    Both partitions are written in one pass and one commit, so each row lands in exactly one.
    Returns the accepted rows and the quarantined rows with their ``reasons``, read back from
    storage.
    """
    classified = bronze_items.withColumn(
        "reasons", array_join(matching_condition_names(**item_error_conditions()), ",")
    ).withColumn("outcome", expr("IF(reasons = '', 'accepted', 'quarantined')"))
    static_overwrite_writer(classified).partitionBy("outcome").parquet(path)
    stored = read_back(classified, path)
    return (
        stored.filter("outcome = 'accepted'").drop("outcome", "reasons"),
        stored.filter("outcome = 'quarantined'").drop("outcome"),
    )
