"""Anomaly detection for silver records that pass the quality rules but are likely incorrect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.dates import hours_between
from cartlake.functions.text import lower_trimmed
from cartlake.operators.joins import lookup, anti_join
from cartlake.operators.quantiles import exact_median
from cartlake.operators.spelling import find_best_fuzzy_match
from cartlake.operators.windows import (
    find_successors_within,
    with_running_totals_by_range,
)
from cartlake.quality.profiling import MILESTONES
from cartlake.sources.storage import materialize


def find_timeline_violations(orders_df: DataFrame) -> DataFrame:
    """Find milestones with a timestamp earlier than that of the previous non-null milestone."""
    milestones = [
        when(
            isnotnull(ts_col),
            struct(lit(name).alias("name"), col(ts_col).alias("time")),
        )
        for name, ts_col in MILESTONES.items()
    ]
    intervals = [
        struct(coalesce(*reversed(milestones[:index])).alias("start"), end.alias("end"))
        for index, end in enumerate(milestones[1:], 1)
    ]
    return (
        orders_df.select("order_id", inline(array(*intervals)))
        .filter(col("end.time") < col("start.time"))
        .select(
            "order_id",
            col("end.name").alias("milestone"),
            col("start.name").alias("previous_milestone"),
            hours_between("end.time", "start.time").alias("hours_early"),
        )
    )


def find_price_outliers(
    items_df: DataFrame, factor: float = 10, min_sales: int = 5
) -> DataFrame:
    """Find items priced above ``median * factor`` or below ``median / factor`` for their product."""
    priced_df = items_df.filter("product_id IS NOT NULL AND price > 0")
    medians_df = exact_median(priced_df, ["product_id"], "price").filter(
        col("group_size") >= min_sales
    )
    price, median = col("price"), col("median")
    return (
        lookup(priced_df, medians_df, "product_id", "inner")
        .filter((price > median * factor) | (price < median / factor))
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "price",
            median.alias("median_price"),
        )
    )


def find_resubmitted_orders(
    orders_df: DataFrame, items_df: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find orders placed shortly after another with the same customer ID and basket.

    Baskets are compared by a 128-bit fingerprint: two sums of the items' product ID hashes.
    Sums are order-independent and partially aggregated before the shuffle, so a basket's items
    never need to be collected into an array.
    """
    hashes = [xxhash64(lit(seed), "product_id").cast("decimal(19)") for seed in (1, 2)]
    baskets_df = (
        items_df.filter("product_id IS NOT NULL")
        .groupBy("order_id")
        .agg(struct(*map(F.sum, hashes)).alias("basket"))
    )
    purchases_df = orders_df.select(
        "order_id", "customer_id", "order_purchase_timestamp"
    ).dropna()
    return find_successors_within(
        purchases_df.join(baskets_df, "order_id"),
        keys=["customer_id", "basket"],
        time="order_purchase_timestamp",
        row_id="order_id",
        within_seconds=within_seconds,
    ).select("order_id", "previous_order_id", "customer_id", "seconds_apart")


def suggest_id_repairs(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Match orphan ``key`` values in ``df`` to IDs in ``reference_df``, ignoring case and padding.

    Ambiguous values that match multiple reference IDs get no suggestion.
    """
    normalized_key = lower_trimmed(key).alias("folded")
    unambiguous_ids_df = (
        reference_df.groupBy(normalized_key)
        .agg(F.min(key).alias("suggested_id"), F.max(key).alias("last_id"))
        .filter("suggested_id = last_id")
    )
    orphans_df = anti_join(df.groupBy(key).count(), reference_df, key).select(
        "*", normalized_key
    )
    return lookup(orphans_df, unambiguous_ids_df, "folded", "inner").select(
        lit(key).alias("column_name"),
        col(key).alias("orphan_id"),
        "suggested_id",
        col("count").alias("row_count"),
    )


def find_city_spelling_variants(customers_df: DataFrame) -> DataFrame:
    """Find city names that differ by accents or a typo from a more common name in the same state."""
    city_counts_df = (
        customers_df.selectExpr("customer_state AS state", "customer_city AS city")
        .filter("state != '' AND city != ''")
        .groupBy("state", "city")
        .agg(count("*").alias("customer_count"))
    )
    sort_order = [desc("customer_count"), "city", "state"]
    ranked_df = materialize(
        with_running_totals_by_range(city_counts_df, sort_order, {"rank": lit(1)})
    )
    suggestions_df = ranked_df.selectExpr(
        "rank AS best_rank",
        "city AS suggested_city",
        "customer_count AS suggested_count",
    )
    variants_df = ranked_df.join(
        find_best_fuzzy_match(ranked_df, ["state"], "city", "rank"), "rank"
    )
    return lookup(variants_df, suggestions_df, "best_rank", "inner").select(
        "state", "city", "customer_count", "suggested_city", "suggested_count"
    )
