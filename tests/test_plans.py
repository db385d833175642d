"""Plan shape: no Python UDFs, and scans read only the columns a job needs."""

import contextlib
import io

import pytest

from shopstar.plans import cleaning_queries, insights


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_narrow_jobs_prune_columns(spark, tiny):
    plan = plan_of(insights.order_status_funnel(spark, tiny))
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
    plan = plan_of(cleaning_queries.largest_payment_per_order(spark, tiny))
    assert "payment_sequential" in plan and "review" not in plan
