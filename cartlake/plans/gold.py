"""The gold star schema, built from the silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    size,
    when,
    year,
)

from cartlake.functions.dates import (
    calendar_fields,
    date_of,
    is_weekend,
    iso_weekday,
    month_label,
)
from cartlake.functions.text import label_of
from cartlake.functions.values import add_amounts, null_to_false
from cartlake.operators.dedup import drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.operators.shaping import build_date_spine, select_columns
from cartlake.operators.windows import with_running_totals

TABLE_NAMES = ("dim_customer", "dim_date", "dim_order_status", "fact_orders")
# Maps each foreign key of the fact table to its dimension table and key column.
FOREIGN_KEYS = {
    "customer_id": ("dim_customer", "customer_id"),
    "purchase_date_id": ("dim_date", "date_id"),
    "status_id": ("dim_order_status", "status_id"),
}

# Display labels for order statuses, with a fallback for unmapped statuses.
STATUS_LABELS = {
    "delivered": "Entregue",
    "shipped": "Enviado",
    "canceled": "Cancelado",
    "invoiced": "Faturado",
    "processing": "Processando",
    "unavailable": "Indisponível",
    "approved": "Aprovado",
    "created": "Criado",
}
OTHER_STATUS_LABEL = "Outro"

ORDER_FACT_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "purchase_date_id": "date",
    "status_id": "string",
    "customer_state": "string",
    "customer_city": "string",
    "item_count": "bigint",
    "goods_value": "double",
    "freight_value": "double",
    "total_value": "double",
    "purchased_at": "timestamp_ntz",
    "approved_at": "timestamp_ntz",
    "shipped_at": "timestamp_ntz",
    "delivered_at": "timestamp_ntz",
    "estimated_delivery_at": "timestamp_ntz",
    "days_to_delivery": "bigint",
    "is_delivered": "boolean",
    "is_late": "boolean",
    "purchased_on_holiday": "boolean",
}
ORDER_FACT_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in ORDER_FACT_COLUMNS.items()
)
ORDER_AMOUNTS = ("goods_value", "freight_value", "total_value")
PURCHASE_MONTH_COLUMN = "purchase_month"

ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "total_value",
    "purchase_date_id",
    "status_id",
    "customer_unique_id",
    "customer_state",
    "shipped_late",
)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per account. Accounts that share a ``customer_unique_id`` are not merged."""
    return drop_null_keys(customers, ["customer_id"]).selectExpr(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix AS zip_prefix",
        "customer_city AS city",
        "customer_state AS state",
    )


def status_label(status_column: str) -> Column:
    """Return the display label for a cleaned order status."""
    return label_of(status_column, STATUS_LABELS, OTHER_STATUS_LABEL)


def dim_order_status(orders: DataFrame) -> DataFrame:
    """Return the distinct order statuses with their display labels."""
    statuses = orders.selectExpr("order_status AS status_id").dropna().distinct()
    return statuses.withColumn("status_label", status_label("status_id"))


def get_known_dates(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the distinct purchase and holiday dates as ``date_id``."""
    purchase_dates = orders.select(date_of("order_purchase_timestamp").alias("date_id"))
    return purchase_dates.union(holidays.select("holiday_date")).distinct().dropna()


def with_holiday_names(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name``. A ``date_id`` with k holidays produces k rows."""
    holiday_names = holidays.selectExpr(
        "holiday_date AS date_id", "true AS is_holiday", "holiday_name"
    )
    return dates.join(holiday_names, "date_id", "left").fillna({"is_holiday": False})


def dim_date(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the date dimension from purchase dates and holidays.

    The result has gaps, and a date with several holidays has one row for each. Use
    ``dim_date_dense`` for exactly one row per day.
    """
    fields = {
        **calendar_fields("date_id"),
        "iso_weekday": iso_weekday("date_id"),
        "is_weekend": is_weekend("date_id"),
    }
    return with_holiday_names(
        get_known_dates(orders, holidays).withColumns(fields), holidays
    )


def dim_date_dense(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per day in the range of ``dim_date``, with business days numbered."""
    holiday_names = array_sort(collect_set("holiday_name"))
    daily_holidays = holidays.groupBy(col("holiday_date").alias("date_id")).agg(
        lit(True).alias("is_holiday"),
        when(size(holiday_names) > 0, array_join(holiday_names, "; ")).alias(
            "holiday_names"
        ),
    )
    days = (
        build_date_spine(get_known_dates(orders, holidays), "date_id")
        .withColumn("iso_weekday", iso_weekday("date_id"))
        .join(daily_holidays, "date_id", "left")
        .fillna({"is_holiday": False})
        .withColumn("is_business_day", ~is_weekend("date_id") & ~col("is_holiday"))
    )
    totals = {"business_day_no": col("is_business_day").cast("long")}
    numbered = with_running_totals(days, [], ["date_id"], year("date_id"), totals)
    return numbered.select(*days.columns, "business_day_no")


def with_holiday_count(
    df: DataFrame, date_column: str, holidays: DataFrame
) -> DataFrame:
    """Add ``holiday_count``, the number of holidays on each row's date, without shuffling ``df``.

    The broadcast side has at most one narrow row per calendar day, however large ``holidays`` is.
    """
    holiday_dates = holidays.selectExpr(f"holiday_date AS {date_column}")
    daily_counts = holiday_dates.groupBy(date_column).agg(
        expr("count(*) AS holiday_count")
    )
    joined = select_columns(
        df.join(broadcast(daily_counts), date_column, "left"),
        [*df.columns, "holiday_count"],
    )
    return joined.fillna({"holiday_count": 0})


def aggregate_item_totals(items: DataFrame, decimals: int | None = None) -> DataFrame:
    """Aggregate the item count and the goods, freight and total value per order.

    Floating-point sums vary slightly with the order of their terms. With ``decimals``, amounts are
    rounded to that scale and summed exactly, except for those that overflow the decimal type.
    """

    def build_sum_sql(*columns: str) -> str:
        decimal_exprs = {
            name: f"try_cast({name} AS decimal(28,{decimals}))" for name in columns
        }
        if decimals is None:
            term_groups = [columns]
        else:
            term_groups = [
                decimal_exprs.values(),
                [f"IF({decimal_exprs[name]} IS NULL, {name}, 0)" for name in columns],
            ]
        row_sums = (
            " + ".join(f"coalesce({term}, 0)" for term in terms)
            for terms in term_groups
        )
        return " + ".join(f"double(sum({row_sum}))" for row_sum in row_sums)

    return items.groupBy("order_id").agg(
        expr("count(*) AS item_count"),
        expr(f"{build_sum_sql('price')} AS goods_value"),
        expr(f"{build_sum_sql('freight_value')} AS freight_value"),
        expr(f"{build_sum_sql('price', 'freight_value')} AS total_value"),
    )


def with_item_totals(
    orders: DataFrame, items: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Add the ``aggregate_item_totals`` columns, with zeros for orders that have no items.

    Both sides have one row per order, so the join reuses their partitioning and has no hot key.
    """
    joined = orders.join(aggregate_item_totals(items, decimals), "order_id", "left")
    return joined.fillna(0, ["item_count", *ORDER_AMOUNTS])


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's unique ID, state and city to each order, or nulls if unmatched."""
    customer_columns = (
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
    )
    return lookup(orders, select_columns(customers, customer_columns), "customer_id")


def build_order_timeline(orders: DataFrame) -> DataFrame:
    """Derive the fact columns that need no join: status, timestamps and delivery metrics.

    ``is_late`` compares full timestamps and ignores the status. Estimates are set to midnight, so
    an order delivered during its estimated day counts as late.
    """
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "order_status AS status_id",
        "order_purchase_timestamp AS purchased_at",
        "order_approved_at AS approved_at",
        "order_delivered_carrier_date AS shipped_at",
        "order_delivered_customer_date AS delivered_at",
        "order_estimated_delivery_date AS estimated_delivery_at",
        "date(purchased_at) AS purchase_date_id",
        "bigint(datediff(date(delivered_at), date(purchased_at))) AS days_to_delivery",
        "(status_id = 'delivered') IS TRUE AS is_delivered",
        "(delivered_at > estimated_delivery_at) IS TRUE AS is_late",
    )


def order_details(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    holidays: DataFrame,
    decimals: int | None = None,
) -> DataFrame:
    """One row per order: the fact's columns, ``customer_unique_id`` and ``holiday_count``."""
    enriched = with_customer(
        with_item_totals(build_order_timeline(orders), items, decimals), customers
    )
    return with_purchase_holidays(enriched, holidays)


def with_purchase_holidays(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_count`` and ``purchased_on_holiday`` for each order's purchase date."""
    enriched = with_holiday_count(orders, "purchase_date_id", holidays)
    return enriched.withColumn("purchased_on_holiday", expr("holiday_count > 0"))


def fact_orders_unique(details: DataFrame) -> DataFrame:
    """Build the order fact table from ``order_details``, with exactly one row per order."""
    return select_columns(details, ORDER_FACT_COLUMNS)


def fact_orders(details: DataFrame) -> DataFrame:
    """Build the order fact table from ``order_details``, at the grain of ``dim_date``.

    An order purchased on a date with k holidays appears k times, so sums over this table count it
    k times. Use ``fact_orders_unique`` for revenue.
    """
    copy_index = expr("explode(sequence(1, greatest(holiday_count, 1)))")
    return select_columns(details.withColumn("_copy", copy_index), ORDER_FACT_COLUMNS)


def with_purchase_month(fact: DataFrame) -> DataFrame:
    """Add the purchase month (``YYYY-MM`` or ``undated``) that partitions the order fact table."""
    return fact.withColumn(PURCHASE_MONTH_COLUMN, month_label("purchase_date_id"))


def item_details(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per item that matches an order, with the order's timeline and customer.

    Customers are joined to orders first, so that items, the largest table, is shuffled only once.
    """
    enriched_orders = with_customer(build_order_timeline(orders), customers)
    return lookup(items, enriched_orders, "order_id", "inner").withColumns(
        {
            "total_value": add_amounts("price", "freight_value"),
            "shipped_late": null_to_false(expr("shipped_at > shipping_limit_date")),
        }
    )


def fact_order_items(details: DataFrame) -> DataFrame:
    """Build the order item fact table from ``item_details``."""
    return select_columns(details, ITEM_FACT_COLUMNS)


def build_star_schema(
    orders: DataFrame, customers: DataFrame, order_items: DataFrame, holidays: DataFrame
) -> dict[str, DataFrame]:
    """Build the tables that the gold layer publishes, keyed by name."""
    return {
        "dim_customer": dim_customer(customers),
        "dim_date": dim_date(orders, holidays),
        "dim_order_status": dim_order_status(orders),
        "fact_orders": fact_orders(
            order_details(orders, customers, order_items, holidays)
        ),
    }
