"""Business reports computed directly from the bronze tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import delivery, history, products, sales, sellers, sketches
from cartlake.plans import gold
from cartlake.plans.shop import ShopTables
from cartlake.sources.inputs import read_bronze
from cartlake.sources.storage import new_folder_path, store


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, shoppers, revenue, average order value and growth."""
    return sales.compute_monthly_kpis(ShopTables(spark, data_dir).order_details)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling and year-to-date totals."""
    return sales.compute_revenue_trend(ShopTables(spark, data_dir).order_details)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by month, state and status, with all subtotals."""
    return sales.cube(ShopTables(spark, data_dir).order_details)


def holiday_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's sales with the same weekday in the surrounding weeks."""
    shop = ShopTables(spark, data_dir)
    return sales.compute_holiday_effect(
        sales.aggregate_daily_sales(shop.order_details), shop.holidays
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by weekday and hour, separately for holidays and non-holidays."""
    return sales.aggregate_weekday_hour_demand(
        ShopTables(spark, data_dir).order_details
    )


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by revenue in each state."""
    return sales.rank_top_cities(ShopTables(spark, data_dir).order_details)


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten best-selling products, with their previous month's rank."""
    return products.rank_monthly_best_sellers(ShopTables(spark, data_dir).item_details)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(ShopTables(spark, data_dir).item_details)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant price for each seller and product."""
    return products.build_price_periods(ShopTables(spark, data_dir).item_details)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that occur in at least two orders, with confidence and lift."""
    return products.find_co_purchased_pairs(
        products.build_order_baskets(ShopTables(spark, data_dir).items)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of co-purchased products, of any size."""
    return products.find_frequent_itemsets(
        products.build_order_baskets(ShopTables(spark, data_dir).items)
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return products.compute_product_pagerank(
        products.build_order_baskets(ShopTables(spark, data_dir).items)
    )


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and the late delivery rate for each state."""
    return delivery.delivery_metrics_by_state(ShopTables(spark, data_dir).order_details)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly approved, shipped and delivered order counts, with mean stage durations."""
    return delivery.build_order_funnel(
        gold.build_order_timeline(ShopTables(spark, data_dir).orders)
    )


def business_days_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery time and delay in business days."""
    shop = ShopTables(spark, data_dir)
    return delivery.business_days(gold.build_order_timeline(shop.orders), shop.holidays)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day counts of open and overdue orders for each state."""
    return delivery.compute_daily_backlog(ShopTables(spark, data_dir).order_details)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's volume, revenue, customer reach and on-time performance."""
    return sellers.build_seller_scorecard(ShopTables(spark, data_dir).item_details)


def seller_trailing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day total of units due at each seller's shipping deadlines."""
    return sellers.compute_rolling_workload(ShopTables(spark, data_dir).items)


def customer_address_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 address history of each account."""
    versions = history.build_address_history(read_bronze(spark, data_dir, "customers"))
    return store(versions, (output or new_folder_path(spark, "history")) + "/addresses")


def orders_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its account's address as of the purchase time."""
    shop = ShopTables(spark, data_dir)
    versions = history.build_address_history(shop.bronze("customers"))
    return history.join_address_as_of_purchase(
        gold.build_order_timeline(shop.orders), versions
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions across loads, with their mean durations."""
    return history.summarize_status_transitions(read_bronze(spark, data_dir, "orders"))


def approx_distinct_shoppers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write HLL sketches per month and state, then estimate distinct shoppers with subtotals."""
    shopper_sketches = sketches.build_shopper_sketches(
        ShopTables(spark, data_dir).order_details
    )
    stored_sketches = store(
        shopper_sketches, (output or new_folder_path(spark, "sketches")) + "/shoppers"
    )
    return sketches.estimate_distinct_shoppers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 order value for each state."""
    return sketches.estimate_order_value_quantiles(
        ShopTables(spark, data_dir).order_details
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent sellers and products in the bronze order items."""
    items = read_bronze(spark, data_dir, "order_items")
    return sketches.find_heavy_hitters(items, ["seller_id", "product_id"])
