"""Streaming jobs on small landed batches: restarts, late and out-of-order arrivals."""

import tempfile
from decimal import Decimal

from shopstar.schemas import RAW_SCHEMAS
from shopstar.streaming import aggregates, ingest

ORDER = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
         "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
         "order_estimated_delivery_date")


def _land(spark, folder, table, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _order(oid, status, bought):
    return (oid, "c", status, bought, None, None, None, "2018-02-01 00:00:00")


def test_orders_ingest_writes_each_order_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="orders-")
    run = lambda: ingest.ingest_orders(spark, f"{root}/in", f"{root}/out", f"{root}/ck",
                                       files_per_batch=1)
    _land(spark, f"{root}/in", "shop_orders", [_order("a", "delivered", "2018-01-01 10:00:00"),
                                               _order("a", "delivered", "2018-01-01 10:00:00")])
    _land(spark, f"{root}/in", "shop_orders", [_order("b", "shipped", "bad text")])
    run()
    _land(spark, f"{root}/in", "shop_orders", [_order("a", "delivered", "2018-01-01 10:00:00"),
                                               _order("c", "delivered", "2018-01-03 09:00:00")])
    run()
    run()
    got = sorted((r.order_id, r.order_purchase_timestamp is None)
                 for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("a", False), ("b", True), ("c", False)]


def test_review_upsert_keeps_the_best_review_whatever_the_order(spark):
    root = tempfile.mkdtemp(prefix="reviews-")
    run = lambda: ingest.upsert_latest_reviews(spark, f"{root}/in", f"{root}/log", f"{root}/ck",
                                               files_per_batch=1)

    def review(rid, oid, score, day):
        return (rid, oid, score, None, None, f"2018-01-{day:02d} 00:00:00", "2018-03-01 00:00:00")

    _land(spark, f"{root}/in", "order_reviews", [review("r2", "o", 2, 20), review("p1", "p", 5, 1)])
    run()
    _land(spark, f"{root}/in", "order_reviews", [review("r1", "o", 5, 10)])   # older: ignored
    run()
    _land(spark, f"{root}/in", "order_reviews", [review("p2", "p", 3, 2)])    # newer: replaces
    run()
    got = {r.order_id: r.review_id
           for r in ingest.current_latest_reviews(spark, f"{root}/log").collect()}
    assert got == {"o": "r2", "p": "p2"}


def test_monthly_revenue_matches_items_and_orders_in_either_order(spark):
    root = tempfile.mkdtemp(prefix="monthly-")
    run = lambda: aggregates.track_monthly_delivered_revenue(
        spark, f"{root}/orders", f"{root}/items", f"{root}/state", f"{root}/ck")

    def item(oid, n, price):
        return (oid, n, "p", "s", "2018-01-05 00:00:00", price, 1.0)

    _land(spark, f"{root}/items", "order_lines", [item("a", 1, 10.0), item("a", 1, 10.0)])
    _land(spark, f"{root}/orders", "shop_orders", [_order("x", "delivered", "2018-02-01 10:00:00")])
    run()
    _land(spark, f"{root}/orders", "shop_orders", [_order("a", "delivered", "2018-01-01 10:00:00"),
                                                   _order("b", "canceled", "2018-01-01 10:00:00")])
    _land(spark, f"{root}/items", "order_lines", [item("x", 1, None), item("b", 1, 99.0)])
    run()
    run()
    got = sorted(tuple(r) for r in aggregates.monthly_delivered_revenue_table(
        spark, f"{root}/state").collect())
    assert got == [(2018, 1, 1, Decimal("11.00")), (2018, 2, 1, None)]


def test_hourly_counts_drop_rows_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    run = lambda: aggregates.track_hourly_orders(spark, f"{root}/in", f"{root}/out", f"{root}/ck",
                                                 lateness="1 hour", files_per_batch=1)
    _land(spark, f"{root}/in", "shop_orders", [_order("a", "delivered", "2018-01-01 10:05:00"),
                                               _order("b", "delivered", "2018-01-01 10:40:00")])
    run()
    # Much later rows close the 10:00 hour; a straggler for it then arrives and is dropped.
    _land(spark, f"{root}/in", "shop_orders", [_order("c", "delivered", "2018-01-01 15:00:00")])
    run()
    _land(spark, f"{root}/in", "shop_orders", [_order("d", "delivered", "2018-01-01 10:50:00"),
                                               _order("e", "delivered", "2018-01-01 20:00:00")])
    run()
    got = {r.hour_start.hour: r.orders for r in spark.read.parquet(f"{root}/out").collect()}
    assert got.get(10) == 2 and 15 in got
