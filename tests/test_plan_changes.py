"""Usage is priced on the plan in force when it happened."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from callmeter.functions.columns import subscriber_key
from callmeter.operators import catalog, plan_changes
from callmeter.operators.usage import billed_party
from callmeter.plans import billing
from callmeter.sources.tables import read_table


def test_without_changes_charges_equal_the_monthly_bills(spark, odd_dir):
    accepted, _ = billing.validated_plans(spark, odd_dir)
    none = read_table(spark, odd_dir, "subscriber_updates").limit(0)
    rows = plan_changes.bills_by_plan(billing.windowed_records(spark, odd_dir),
                                      plan_changes.plan_periods(read_table(spark, odd_dir, "subscribers"), none),
                                      catalog.compile_plans(accepted))
    shown = ["customer_id", "total_charge", "voice_charge", "sms_charge", "data_charge", "voice_usage", "sms_usage", "data_usage"]
    bills = billing.monthly_billing_run(spark, odd_dir).select(shown)
    assert rows.select("customer_id").distinct().count() == rows.count() > 0
    assert rows.select(shown).exceptAll(bills).isEmpty()
    assert bills.exceptAll(rows.select(shown)).where("voice_usage <> 0 OR sms_usage <> 0 OR data_usage <> 0").isEmpty()


def test_each_record_counts_on_the_plan_of_its_time(spark, odd_dir):
    accepted = {r["ratePlanId"] for r in billing.validated_plans(spark, odd_dir)[0].collect()}

    def plan_of(text):
        text = (text or "").strip(" ")
        number = int(text) if text.lstrip("+-").isdigit() else None
        return number if number in accepted else None

    base = {r["customer_id"]: r["ratePlanId"] for r in read_table(spark, odd_dir, "subscribers").collect()}
    changes = defaultdict(list)
    for r in read_table(spark, odd_dir, "subscriber_updates").collect():
        changes[r["customer_id"]].append((r["changed_at"], r["change_id"], r["ratePlanId"] or ""))
    counts = defaultdict(int)
    records = billing.windowed_records(spark, odd_dir).where("record_type = 2")
    for customer, time in records.select(subscriber_key(billed_party(F.col("record_type"))), "event_ts").collect():
        if customer in base or customer in changes:
            history = sorted(changes[customer])
            at = bisect_right([changed_at for changed_at, *_ in history], time)
            counts[customer, plan_of(history[at - 1][2] if at else base.get(customer))] += 1
    got = {(r["customer_id"], r["plan_id"]): r["sms_usage"] for r in billing.plan_change_billing(spark, odd_dir).collect()}
    assert {key: n for key, n in got.items() if n} == counts
    assert len({customer for customer, _ in counts}) < len(counts)
