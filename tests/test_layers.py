"""Tests for the silver and gold tables, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from cartlake.plans import gold, silver
from cartlake.plans.shop import ShopTables
from tests.compare import assert_same_rows
from tests.rows import at, bronze, customer, holiday, item, order, write_data_folder

ORDERS = [
    order(
        "o1",
        status=" DELIVERED ",
        purchased="2018-01-01 23:50:00",
        delivered="2018-01-02 00:10:00",
        estimated="2018-01-02",
    ),
    order("o1", "c1", "created", "2017-12-31 08:00:00"),
    order("o2", "c2", "shipped", "2018-01-06 10:00:00", estimated="2018-01-20"),
    order(
        "o3",
        "c9",
        "returned",
        "not-a-date",
        delivered="2018-01-10",
        estimated="2018-01-10",
    ),
    order("o3", "c9", "approved", "2018-01-05 09:00:00"),
    order("o4", "c1", None, "2000-04-21 12:00:00", delivered="2000-04-19 12:00:00"),
    order(None, "c1", "canceled", "2018-01-07 00:00:00"),
]
CUSTOMERS = [
    customer("c1", "u1", "01310", " São Tomé\t", " sp"),
    customer("c1", None, state="zz"),
    customer("c1", "u2", state="mg"),
    customer("c2", "u3", "abc", " ", "rj"),
    customer("c3", "u3", None, None, None),
    customer(None, "u4"),
]
ITEMS = [
    item("o1", "1", ship_by="2018-01-05", price="10.50", freight="2.25"),
    item("o1", "1", ship_by="2018-01-04", price="99.00", freight="9.00"),
    item("o1", "01", price="4.00", freight=None),
    item("o3", "x", ship_by=None, price="1,5", freight="3.00"),
    item("o4", "1", price="-8.00"),
    item("o2", None),
    item("o9", "1"),
]
HOLIDAYS = [
    holiday("2018-01-01", " New Year "),
    holiday("2018-01-01", " New Year "),
    holiday("2000-04-21", "Founding Day"),
    holiday("2000-04-21", "Good Friday"),
    holiday("2018-12-25", None),
    holiday("None", "Broken"),
]


def write_small_dataset(data_dir):
    return write_data_folder(
        data_dir,
        raw_orders=ORDERS,
        raw_customers=CUSTOMERS,
        raw_order_items=ITEMS,
        raw_holidays=HOLIDAYS,
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return ShopTables(spark, write_small_dataset(tmp_path_factory.mktemp("small")))


def test_order_dedup_sorts_raw_strings_and_can_keep_invalid_timestamp(shop):
    actual = shop.orders.select(
        "order_id", "order_status", "order_purchase_timestamp"
    ).collect()
    expected = [
        ("o1", "delivered", at("2018-01-01 23:50")),
        ("o2", "shipped", at("2018-01-06 10:00")),
        ("o3", "returned", None),
        ("o4", None, at("2000-04-21 12:00")),
    ]
    assert_same_rows(actual, expected)


def test_customer_dedup_prefers_non_null_unique_id(shop):
    expected = [("c1", "u1", 1310, "são tomé", "SP"), ("c2", "u3", None, "", "RJ")]
    expected.append(("c3", "u3", None, None, None))
    assert_same_rows(gold.dim_customer(shop.customers).collect(), expected)


def test_item_ids_are_cast_after_deduplication(shop):
    actual = shop.items.select("order_id", "order_item_id", "price").collect()
    expected = [
        ("o1", 1, 10.5),
        ("o1", 1, 4.0),
        ("o3", None, None),
        ("o4", 1, -8.0),
        ("o9", 1, 10.0),
    ]
    assert_same_rows(actual, expected)


def test_dedup_breaks_ties_by_remaining_columns_ascending_nulls_last(spark):
    tied_rows = [order("o", None), order("o", "b", file="a"), order("o", "a", file="z")]
    tied_rows.append(order("o", "a", file="y"))
    actual = silver.ORDERS.build(bronze(spark, "orders", tied_rows)).first()
    assert (actual.customer_id, actual._ingestion_source_file) == ("a", "y")


def test_missing_bronze_column_raises(spark):
    with pytest.raises(Exception, match="order_status"):
        silver.ORDERS.build(bronze(spark, "orders", ORDERS).drop("order_status"))


def test_dim_date_has_one_row_per_holiday_on_same_date(shop):
    expected = [
        (date(2000, 4, 21), 2000, 4, 21, 2, 5, False, True, "Founding Day"),
        (date(2000, 4, 21), 2000, 4, 21, 2, 5, False, True, "Good Friday"),
        (date(2018, 1, 1), 2018, 1, 1, 1, 1, False, True, "New Year"),
        (date(2018, 1, 6), 2018, 1, 6, 1, 6, True, False, None),
        (date(2018, 12, 25), 2018, 12, 25, 4, 2, False, True, None),
    ]
    assert_same_rows(gold.dim_date(shop.orders, shop.holidays).collect(), expected)


def test_dim_order_status_excludes_statuses_of_dropped_rows(shop):
    expected = [
        ("delivered", "Entregue"),
        ("shipped", "Enviado"),
        ("returned", "Outro"),
    ]
    assert_same_rows(gold.dim_order_status(shop.orders).collect(), expected)


def test_fact_orders_fans_out_per_holiday_but_fact_orders_unique_does_not(shop):
    columns = [
        "order_id",
        "customer_state",
        "item_count",
        "total_value",
        "days_to_delivery",
    ]
    columns += ["is_delivered", "is_late", "purchased_on_holiday"]
    expected = [
        ("o1", "SP", 2, 16.75, 1, True, True, True),
        ("o2", "RJ", 0, 0.0, None, False, False, False),
        ("o3", None, 1, 3.0, None, False, False, False),
        ("o4", "SP", 1, -7.0, -2, False, False, True),
    ]
    fact = gold.fact_orders(shop.order_details)
    assert dict(fact.dtypes) == gold.ORDER_FACT_COLUMNS
    assert_same_rows(fact.select(columns).collect(), [*expected, expected[-1]])
    unique_fact = gold.fact_orders_unique(shop.order_details)
    assert_same_rows(unique_fact.select(columns).collect(), expected)


def test_decimal_totals_are_exact(spark):
    items = [
        item("o", str(item_id), price="0.10", freight="0.20") for item_id in range(3)
    ]
    items.append(item("huge", price="1e30"))
    totals = gold.aggregate_item_totals(
        silver.ORDER_ITEMS.build(bronze(spark, "order_items", items)), 2
    )
    assert sorted(totals.collect()) == [
        ("huge", 1, 1e30, 1.0, 1e30),
        ("o", 3, 0.3, 0.6, 0.9),
    ]
