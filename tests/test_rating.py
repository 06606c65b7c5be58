"""Rating golden cases on a small hand-made catalog, and catalog validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callmeter.operators import catalog, rating
from callmeter.schemas import RATE_PLANS


def _rate(service, price, free, tiers=None):
    return {"serviceType": service, "unitPrice": price, "freeUnitsPerCycle": free,
            "tieredPricing": None if tiers is None else [{"upToUnits": b, "pricePerUnit": p} for b, p in tiers]}


# Plans 1 to 3 are the default tariffs; the later ones are invented for the test: flat, tiered, reversed tiers, empty tiers, duplicate service, service 4.
PLANS = [
    (1, "Basic", [_rate(1, 0.02, 100), _rate(2, 0.50, 20), _rate(3, 0.10, 300)]),
    (2, "Premium", [_rate(1, 0.01, 200), _rate(2, 0.30, 50, [(100, 0.30), (500, 0.25)]),
                    _rate(3, 0.05, 500, [(1000, 0.05), (5000, 0.03)])]),
    (3, "Business", [_rate(1, 0.015, 300, [(1000, 0.015), (5000, 0.01)]),
                     _rate(2, 0.25, 300, [(500, 0.25), (2000, 0.20)]),
                     _rate(3, 0.03, 1000, [(2000, 0.03), (10000, 0.02)])]),
    (4, "Reversed", [_rate(2, 0.30, 50, [(500, 0.25), (100, 0.30)])]),
    (5, "Empty tiers", [_rate(1, 0.02, None, []), _rate(4, 0.5, 0)]),
    (6, "Twice", [_rate(1, 3.0, 0), _rate(1, 5.0, 0)]),
    (7, "No rates", []),
    (8, "Null bound", [_rate(1, 0.02, 0, [(None, 0.02)])]),
    (1, "Basic", [_rate(1, 0.02, 100), _rate(2, 0.50, 20), _rate(3, 0.10, 300)]),
]

CASES = [
    (1, 1, 100, 0.0), (1, 1, 600, 10.0), (1, 2, 25, 2.5), (1, 3, 300.25, 0.025),
    (2, 1, 1200, 10.0), (2, 2, 50, 0.0), (2, 2, 51, 0.3), (2, 2, 150, 30.0), (2, 2, 151, 30.25),
    (2, 2, 550, 130.0), (2, 2, 650, 155.0), (2, 3, 6500, 200.0),
    (3, 1, 301, 0.015), (3, 1, 6300, 65.0), (3, 2, 800, 125.0), (3, 2, 2800, 525.0), (3, 3, 12000, 240.0),
    (4, 2, 650, 155.0), (5, 1, 10, 0.2), (7, 1, 1000, 0.0), (9, 1, 1000, 0.0),
]


@pytest.fixture(scope="module")
def accepted(spark):
    plans = spark.createDataFrame(PLANS, RATE_PLANS)
    accepted, quarantined = catalog.load_rate_plans(plans)
    assert [r["ratePlanId"] for r in quarantined.collect()] == [8]
    assert accepted.count() == 7
    return accepted


def _charges(spark, accepted, plan, voice=0, sms=0, data=0.0):
    usage = spark.createDataFrame([(1, str(plan), voice, sms, float(data))],
                                  "customer_id long, ratePlanId string, voice_usage long, sms_usage long, "
                                  "data_usage double")
    usage = usage.withColumn("data_usage", F.col("data_usage").cast("decimal(20,2)"))
    rated = rating.rate(rating.attach_plans(usage, catalog.compile_plans(accepted)))
    rated = rated.withColumn("customerName", F.lit("x")).withColumn("subscriptionType", F.lit("x"))
    return rating.bills(rated).first()


@pytest.mark.parametrize("plan,service,units,expected", CASES)
def test_golden_charge(spark, accepted, plan, service, units, expected):
    kwargs = {1: "voice", 2: "sms", 3: "data"}
    bill = _charges(spark, accepted, plan, **{kwargs[service]: units})
    assert bill[f"{kwargs[service]}_charge"] == pytest.approx(expected, abs=1e-9)
    assert bill["total_charge"] == pytest.approx(expected, abs=1e-9)


def test_huge_usage_is_billed(spark, accepted):
    bill = _charges(spark, accepted, 1, data=5e15)
    assert bill["data_charge"] == pytest.approx(5e14) and bill["total_charge"] == bill["data_charge"]


def test_last_rate_wins_but_total_adds_all(spark, accepted):
    bill = _charges(spark, accepted, 6, voice=1)
    assert bill["voice_charge"] == pytest.approx(5.0) and bill["total_charge"] == pytest.approx(8.0)


def test_more_usage_never_costs_less(spark, accepted):
    for plan in (1, 2, 3):
        previous = -1.0
        for units in (0, 10, 49, 50, 51, 99, 150, 151, 600, 5000, 20000):
            charge = _charges(spark, accepted, plan, sms=units)["sms_charge"]
            assert charge >= previous
            previous = charge


def test_conflicting_and_invalid_plans_are_set_aside(spark):
    bad = [_rate(1, 0.02, 0, [(-5, 0.02)])]
    plans = spark.createDataFrame([(1, "A", []), (1, "B", []), (2, "Kept", None), (2, "Kept", None),
                                   (3, "Bad", bad), (3, "Good", [_rate(1, 0.02, 0)])], RATE_PLANS)
    accepted, quarantined = catalog.load_rate_plans(plans)
    assert [r["planName"] for r in accepted.collect()] == ["Kept"]
    assert sorted((r["planName"], r["reject_reason"]) for r in quarantined.collect()) == [
        ("A", "Conflicting Plan"), ("B", "Conflicting Plan"), ("Bad", "Invalid Tier"), ("Good", "Invalid Tier")]


def test_bands_sorted_and_last_unbounded(spark, accepted):
    bands = catalog.rate_plan_tiers(accepted).where("ratePlanId = 4").orderBy("band").collect()
    assert [(b["lower_units"], b["upper_units"], b["price"]) for b in bands] == [(0, 100, 0.3), (100, None, 0.25)]
