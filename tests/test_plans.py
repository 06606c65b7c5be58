"""Physical plans of the billing run: one pruned records scan, pushed filters, broadcast catalog, no Python."""

from __future__ import annotations

from callmeter.plans import billing


def _plan(df) -> str:
    """The executed plan; after a run, only its final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_billing_plan_shape(spark, sf001):
    bills = billing.monthly_billing_run(spark, sf001)
    bills.collect()
    plan = _plan(bills)
    assert plan.count("usage_records.parquet") == 1
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    assert "ReadSchema: struct<record_type:int,timestamp:string,caller_id:string,duration_sec:int," in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan
