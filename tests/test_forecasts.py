"""Forecasts: accuracy on orders the model has not seen, and nothing learnt from the future."""

import numpy as np
import pytest

from shopstar.plans import forecasts
from shopstar.sources.raw import RawTables

START = "2018-07-01 00:00:00"


def test_late_orders_get_higher_risks(spark, sf001):
    rows = [row for row in forecasts.late_delivery_forecast(spark, sf001).collect() if row.was_late is not None]
    late = np.array([row.late_probability for row in rows if row.was_late])
    punctual = np.array([row.late_probability for row in rows if not row.was_late])
    assert len(late) > 50 and len(punctual) > 1000
    assert (late[:, None] > punctual[None, :]).mean() >= 0.8
    assert np.mean([row.late_probability for row in rows]) == pytest.approx(len(late) / len(rows), abs=0.03)


def test_later_events_do_not_change_a_risk(spark, tiny, scratch_dir):
    raw = RawTables(spark, tiny)
    facts = forecasts.purchase_facts(raw)
    assert facts.count() == facts.select("order_id").distinct().count()
    assert forecasts.train_late_model(facts, START, f"{scratch_dir}/late")
    assert not forecasts.train_late_model(facts, "2000-01-01 00:00:00", f"{scratch_dir}/none")
    changed = RawTables(spark, tiny)
    changed._frames["orders", False] = raw.orders.selectExpr(
        "order_id", "customer_id", "'canceled' AS order_status", "order_purchase_timestamp",
        "'x' AS order_approved_at", "'x' AS order_delivered_carrier_date",
        "'x' AS order_delivered_customer_date", "order_estimated_delivery_date")
    first, second = ({row.order_id: row.late_probability for row in
                      forecasts.score_late_risk(f, f"{scratch_dir}/late").collect()}
                     for f in (facts, forecasts.purchase_facts(changed)))
    assert first == pytest.approx(second)


def monthly_sales(spark, end):
    """Made-up sales that grow by 10 a month, with 500 more each November; B sells a quarter."""
    rows = [(c, m // 12, m % 12 + 1, share * (1000 + 10 * (m - 2016 * 12) + 500 * (m % 12 == 10)))
            for m in range(2016 * 12, end) for c, share in (("A", 0.75), ("B", 0.25))]
    return spark.createDataFrame(rows, "product_category string, purchase_year int, purchase_month int, v double"
                                 ).selectExpr("*", "CAST(v AS DECIMAL(18,2)) AS total_revenue")


def test_a_trend_and_a_yearly_peak_go_on(spark):
    found = forecasts.category_revenue_forecast_from(monthly_sales(spark, 2019 * 12)).collect()
    assert len(found) == 6
    for row in found:
        assert row.forecast_revenue == pytest.approx(float(row.actual_revenue), rel=0.03)
    unseen = forecasts.category_revenue_forecast_from(monthly_sales(spark, 2018 * 12 + 9)).collect()
    assert {tuple(row)[:3]: row.forecast_revenue for row in unseen} == pytest.approx(
        {tuple(row)[:3]: row.forecast_revenue for row in found})
    assert all(row.actual_revenue == 0 for row in unseen)


def test_one_month_of_sales_is_carried_on(spark):
    star = monthly_sales(spark, 2016 * 12 + 1)
    rows = forecasts.category_revenue_forecast_from(star, 2016, 2).collect()
    assert sorted((row.product_category, row.month, row.forecast_revenue) for row in rows) == [
        (c, m, v) for c, v in (("A", 750.0), ("B", 250.0)) for m in (2, 3, 4)]
    assert forecasts.category_revenue_forecast_from(star, 2016, 1).count() == 0
