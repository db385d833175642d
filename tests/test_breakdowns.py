"""Breakdowns on a few hand-counted rows."""

from decimal import Decimal

import pytest

from shopstar.plans.breakdowns import (category_price_bands_from, customer_state_mix_from,
                                       order_stage_times_from)


def test_only_several_orders_make_a_repeat_buyer(spark):
    star = spark.createDataFrame(
        [("SP", "a", "1", Decimal(10)), ("SP", "a", "1", None), ("SP", "b", "2", Decimal(5)),
         ("SP", "b", "3", Decimal(1)), ("RJ", "c", "4", None)],
        "customer_state string, customer_id string, order_id string, total_revenue decimal(18,2)")
    found = {row.customer_state: tuple(row)[1:] for row in customer_state_mix_from(star).collect()}
    assert found == {"SP": (2, 3, Decimal("16.00"), 1, 50.0), "RJ": (1, 1, None, 0, 0.0)}


def test_a_price_at_a_start_belongs_to_its_band(spark):
    prices = ["49.99", "50.00", "-1", "900", None]
    star = spark.createDataFrame([("toys", p and Decimal(p), p and Decimal(p)) for p in prices],
                                 "product_category string, price decimal(18,2), total_revenue decimal(18,2)")
    found = {row.band_from: row for row in category_price_bands_from(star).collect()}
    assert {band: row["items"] for band, row in found.items()} == {0: 2, 50: 1, 500: 1, None: 1}
    assert found[None].revenue is None and found[None].revenue_share_pct is None
    assert found[0].item_share_pct == 40.0
    assert found[500].revenue_share_pct == pytest.approx(900 / 998.99 * 100)


def test_a_missing_end_leaves_an_order_out_of_that_stage_only(spark):
    day = "2018-01-0{} {:02}:00:00".format
    rows = [("1", "c", "delivered", day(1, 0), day(1, 2), day(2, 2), day(4, 2), day(9, 0))] * 2 + [
        ("2", "c", "delivered", day(1, 0), day(1, 5), None, day(4, 2), day(9, 0)),
        ("3", "c", "shipped", day(1, 0), day(1, 9), None, None, day(9, 0))]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string")
    found = {row.stage: tuple(row)[3:] for row in order_stage_times_from(orders).collect()}
    assert found == {"approval": (2, 3.5, 3.5), "handling": (1, 24.0, 24.0), "transit": (1, 48.0, 48.0)}
