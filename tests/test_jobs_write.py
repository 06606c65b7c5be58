"""Jobs that store tables: the stored rows read back equal the query results."""

from __future__ import annotations

import os

from callmeter.plans import billing

AS_OF = "2026-05-01T00:00:00Z"


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_usage_totals_tables(spark, sf001, scratch_dir):
    counts = billing.run_usage_totals(spark, sf001, scratch_dir, AS_OF)
    in_window = {r["record_type"]: r["n"] for r in billing.window_record_counts(spark, sf001).collect()}
    assert counts == {"voice": in_window[1], "sms": in_window[2], "data": in_window[3]}
    stored = spark.read.parquet(os.path.join(scratch_dir, "analytics_voice_calls_total_duration"))
    _same(stored, billing.voice_total_duration(spark, sf001))
    # A second run overwrites; it keeps no history.
    billing.run_usage_totals(spark, sf001, scratch_dir, AS_OF)
    _same(spark.read.parquet(os.path.join(scratch_dir, "analytics_data_usage_total")),
          billing.data_total_volume(spark, sf001))


def test_bills_table(spark, sf001, scratch_dir):
    path = billing.run_monthly_billing(spark, sf001, scratch_dir, AS_OF)
    _same(spark.read.parquet(path), billing.monthly_billing_run(spark, sf001))


def test_billing_reads_only_the_dates_of_the_month(spark, odd_dir):
    as_of = "2026-04-16T09:30:00Z"
    stored = billing.billing_run_by_event_date(spark, odd_dir, as_of)
    _same(stored, billing.monthly_bills(spark, odd_dir, as_of))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-04-16" in plan
