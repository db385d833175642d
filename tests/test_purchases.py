"""Baskets, repeat purchases, payments and distances: hand-counted rows and reference SQL."""

from decimal import Decimal

import pytest

from shopstar.plans import distance, purchases, warehouse
from shopstar.plans.star import star_view
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (purchases.categories_bought_together, purchases.CATEGORIES_BOUGHT_TOGETHER_SQL),
    (purchases.person_repurchase_ladder, purchases.PERSON_REPURCHASE_LADDER_SQL),
    (purchases.order_payment_reconciliation, purchases.ORDER_PAYMENT_RECONCILIATION_SQL),
    (distance.customer_seller_distance, distance.CUSTOMER_SELLER_DISTANCE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck_for(path).sql(sql))


def test_lift_compares_with_chance(spark):
    baskets = ["ab", "ab", "aabb", "a", "b", "b", "c", "c", "c", "c"]
    star = spark.createDataFrame([(str(n), c) for n, basket in enumerate(baskets) for c in basket],
                                 "order_id string, product_category string")
    found = [tuple(row) for row in purchases.categories_bought_together_from(star).collect()]
    assert found == [("a", "b", 3, 4, 5, 1.5)]


def test_a_persons_orders_are_counted_across_customer_ids(spark):
    rows = [("1", "x", "delivered", "2018-01-01 23:00:00"), ("2", "y", "delivered", "2018-01-02 01:00:00"),
            ("2", "y", "delivered", "2018-01-02 01:00:00"), ("3", "y", "delivered", "2018-01-12 00:00:00"),
            ("4", "z", "delivered", "2018-03-01 00:00:00"), ("5", "z", "shipped", "2018-03-02 00:00:00"),
            ("6", "w", "delivered", "2018-03-02 00:00:00")]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
                                         "order_purchase_timestamp string")
    people = spark.createDataFrame([("x", "P"), ("y", "P"), ("z", "Q"), ("w", None)],
                                   "customer_id string, customer_unique_id string")
    found = purchases.person_repurchase_ladder_from(orders, people).orderBy("purchase_number").collect()
    assert [tuple(row) for row in found] == [(1, 2, None, None), (2, 1, 50.0, 1.0), (3, 1, 100.0, 10.0)]


def test_split_payments_balance_an_order(spark):
    items = spark.createDataFrame(
        [("1", 1, 60.0), ("1", 1, 60.0), ("1", 2, 40.0), ("2", 1, 10.0), ("3", 1, None), ("4", 1, 5.0),
         ("6", 1, 9.0)],
        "order_id string, order_item_id int, price double").selectExpr(
        "*", "0D AS freight_value", "'p' AS product_id", "'s' AS seller_id", "'d' AS shipping_limit_date")
    payments = spark.createDataFrame([("1", 10.0), ("1", 90.0), ("2", 9.94), ("3", 1.0), ("5", 7.0), ("6", 9.06)],
                                     "order_id string, payment_value double")
    found = {row.order_id: (row.difference, row.status)
             for row in purchases.order_payment_reconciliation_from(items, payments).collect()}
    assert found == {
        "1": (Decimal("0.00"), "balanced"), "2": (Decimal("-0.06"), "underpaid"), "3": (None, "unknown_amount"),
        "4": (Decimal("-5.00"), "no_payment"), "5": (Decimal("7.00"), "no_items"),
        "6": (Decimal("0.06"), "overpaid")}


def test_one_degree_of_latitude_is_111_km(spark):
    places = spark.createDataFrame([("01", -1.0, 0.0), ("01", 1.0, 0.0), ("01", 1.0, 0.0), ("02", 1.0, 0.0)],
                                   "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    customers = spark.createDataFrame([("a", "01"), ("b", "02"), ("c", None)], "customer_id string, customer_zip string")
    sellers = spark.createDataFrame([("s", "02")], "seller_id string, seller_zip string")
    star = spark.createDataFrame([(c, "s", 5.0, 2, c == "a") for c in "abc"],
                                 "customer_id string, seller_id string, freight_value double, delivery_days int, is_late boolean")
    found = {row.band_from_km: row for row in distance.customer_seller_distance_from(
        star, customers, sellers, distance.zip_points(places)).collect()}
    assert set(found) == {100, 0, None}
    assert found[100].avg_distance_km == pytest.approx(111.195, abs=0.01) and found[100].late_item_pct == 100.0
    assert found[0].avg_distance_km == 0.0 and found[None].avg_distance_km is None


def test_a_longer_calendar_keeps_loaded_sales(spark, tiny):
    rows = warehouse.calendar_extension(spark, tiny).orderBy("year").collect()
    assert [(row.year, row.calendar_days) for row in rows] == [
        (2015, 365), (2016, 366), (2017, 365), (2018, 365), (2019, 365)]
    known, added = rows[1:4], [rows[0], rows[4]]
    assert all(row.items_before == row.items_after for row in known)
    sold = star_view(spark, tiny).selectExpr("count(*)", "sum(total_revenue)").first()
    assert (sum(row.items_after for row in known), sum(row.revenue_after for row in known)) == tuple(sold)
    assert all(row.items_before == 0 for row in added) and sum(row.items_after for row in added) > 0
