"""Product rankings, price history and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    nullif,
    rint,
    size,
    when,
)

from cartlake.functions.dates import month_of
from cartlake.functions.values import null_to_zero
from cartlake.operators.baskets import Baskets
from cartlake.operators.dedup import drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.operators.windows import with_running_totals_by_range, top_n_per_group
from cartlake.sources.storage import materialize


def rank_monthly_best_sellers(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by units sold, with their previous month's rank.

    To avoid ranking every product in a month, a top product's previous rank is computed as one
    plus the number of products that outranked it.
    """
    join_keys = ["purchase_month", "product_id"]
    monthly_sales = materialize(
        drop_null_keys(items, ["product_id", "purchase_date_id"])
        .groupBy(month_of("purchase_date_id").alias("purchase_month"), "product_id")
        .agg(
            count("*").alias("units"),
            count_distinct("order_id").alias("order_count"),
            F.sum(null_to_zero("price")).alias("goods_value"),
        )
    )
    sort_order = [desc("units"), "product_id"]
    top_products = top_n_per_group(
        monthly_sales, ["purchase_month"], sort_order, top_n, "product_rank"
    )
    previous_sales = monthly_sales.withColumn(
        "purchase_month", add_months("purchase_month", 1)
    )
    top_product_previous_sales = previous_sales.join(
        top_products, join_keys, "left_semi"
    )
    competitors = previous_sales.selectExpr(
        "purchase_month", "product_id AS rival", "units AS rival_units"
    )
    previous_ranks = (
        lookup(competitors, top_product_previous_sales, "purchase_month", "inner")
        .filter("rival_units > units OR (rival_units = units AND rival <= product_id)")
        .groupBy(*join_keys)
        .agg(count("*").alias("previous_rank"))
    )
    return top_products.join(previous_ranks, join_keys, "left").select(
        "purchase_month",
        col("product_rank").cast("long"),
        "product_id",
        "units",
        "order_count",
        "goods_value",
        "previous_rank",
    )


def assign_abc_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is class A if higher-ranked products account for under 80% of revenue, B if under
    95%, and C otherwise. Revenue is accumulated in whole cents so that floating-point error cannot
    affect the class.
    """
    product_revenue = (
        drop_null_keys(items, ["product_id"])
        .groupBy("product_id")
        .agg(F.round(F.sum("price"), 2).alias("revenue"))
        .filter("revenue > 0")
        .withColumn("cents", rint(col("revenue") * 100))
    )
    ranked = with_running_totals_by_range(
        product_revenue,
        [desc("revenue"), "product_id"],
        {"product_rank": lit(1), "held": "cents"},
    )
    preceding_cents = col("held") - col("cents")
    total_cents = col("held_in_all")
    abc_class = (
        when(preceding_cents * 100 < total_cents * 80, "A")
        .when(preceding_cents * 100 < total_cents * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "product_rank",
        "revenue",
        (col("held") / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def build_price_periods(items: DataFrame) -> DataFrame:
    """Group consecutive sales days with the same minimum price per seller and product.

    Sales are pre-aggregated by day, so each window partition has one row per day, not per sale.
    """
    offer_keys = ["seller_id", "product_id"]
    daily_prices = (
        drop_null_keys(items, [*offer_keys, "purchase_date_id"])
        .filter("price > 0")
        .groupBy(*offer_keys, col("purchase_date_id").alias("day"))
        .agg(F.min("price").alias("price"), count("*").alias("units"))
    )
    offer_window = Window.partitionBy(*offer_keys).orderBy("day")
    periods = (
        daily_prices.withColumn(
            "changed_from", nullif(lag("price").over(offer_window), col("price"))
        )
        .withColumn("period_no", count("changed_from").over(offer_window))
        .groupBy(*offer_keys, "period_no")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max("price").alias("price"),
            F.max("changed_from").alias("previous_price"),
            F.sum("units").alias("units"),
        )
    )
    return periods.drop("period_no")


def build_order_baskets(items: DataFrame) -> Baskets:
    """Build a basket of distinct products per order from silver items or the item fact table."""
    return Baskets(items, "order_id", "product_id")


def find_co_purchased_pairs(baskets: Baskets, min_orders: int = 2) -> DataFrame:
    """Find product pairs that occur in at least ``min_orders`` orders, with confidence and lift."""
    confidence = col("pair_count") / col("count_a")
    return (
        baskets.pairs(min_orders)
        .filter("item_a < item_b")
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("confidence", confidence)
        .withColumn("lift", confidence * baskets.count / col("count_b"))
    )


def find_frequent_itemsets(
    baskets: Baskets, support_denominator: int = 10_000, min_orders: int = 5
) -> DataFrame:
    """Find itemsets with support >= 1 / ``support_denominator`` and count >= ``min_orders``."""
    min_support_count = max(min_orders, -(-baskets.count // support_denominator))
    return baskets.frequent_sets(min_support_count).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        "basket_count",
    )


def compute_product_pagerank(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's neighbor count and PageRank in the co-purchase graph."""
    graph_metrics = baskets.neighbor_counts().join(
        baskets.pagerank(iterations, damping), "item"
    )
    return graph_metrics.withColumnRenamed("item", "product_id")
