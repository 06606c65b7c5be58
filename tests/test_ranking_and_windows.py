"""Distributed positions and quantiles against brute force, billing window edges, keyed saves."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from callmeter.functions.columns import minus_one_month, parse_event_time
from callmeter.operators import usage
from callmeter.operators.ranking import exact_quantiles, with_positions


def _values(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = rng.choice(["a", "b", "c"])
        # A third of all rows share one value, to stress a hot key.
        value = 0.0 if i % 3 == 0 else round(rng.uniform(-50, 500), 2)
        rows.append((group, value, i))
    return rows


def test_positions_match_sorting(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double, id long")
    got = {(r["g"], r["id"]): r["position"] for r in
           with_positions(df, [F.col("v").desc(), F.col("id").asc()], ["g"], num_partitions=7).collect()}
    for g in "abc":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(ordered, start=1):
            assert got[(g, r[2])] == pos


def _quantile(sorted_values, p, rule):
    n = len(sorted_values)
    h = n * p - 0.5 if rule == "midpoint" else (n - 1) * p
    h = min(max(h, 0.0), n - 1.0)
    lo, hi = int(h // 1), int(-(-h // 1))
    return sorted_values[lo] + (h - lo) * (sorted_values[hi] - sorted_values[lo])


@pytest.mark.parametrize("rule", ["midpoint", "inclusive"])
def test_quantiles_match_brute_force(spark, rule):
    rows = _values(2001)
    df = spark.createDataFrame(rows, "g string, v double, id long")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    got = {r["g"]: r for r in exact_quantiles(df, "g", "v", "id", probs, rule=rule).collect()}
    for g in "abc":
        vals = sorted(r[1] for r in rows if r[0] == g)
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(_quantile(vals, p, rule), abs=1e-9)


def test_box_plot_example(spark):
    df = spark.createDataFrame([("x", float(v), i) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 100])],
                               "g string, v double, id long")
    r = exact_quantiles(df, "g", "v", "id", {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.5, 4.5, 6.5)


def test_month_before_clamps_day():
    as_of = datetime(2024, 3, 31, 10, 0, tzinfo=timezone.utc)
    assert minus_one_month(as_of) == datetime(2024, 2, 29, 10, 0, tzinfo=timezone.utc)


def test_window_edges_and_time_formats(spark):
    window = usage.BillingWindow.ending_at("2026-05-01T00:00:00Z")
    texts = ["2026-04-01T00:00:00Z", "2026-05-01T00:00:00Z", "2026-04-12T08:30:00+02:00", "2026-04-12 08:30:00",
             "2026-03-31T23:59:59.999999Z", "2026-04-01T01:30:00+02:00", "junk", "", None, "2026-04-31T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    kept = {r["timestamp"] for r in usage.in_window(df, window).collect()}
    assert kept == {"2026-04-01T00:00:00Z", "2026-04-12T08:30:00+02:00", "2026-04-12 08:30:00"}
    parsed = df.select(parse_event_time(F.col("timestamp")).alias("t")).collect()
    assert parsed[2]["t"] == datetime(2026, 4, 12, 6, 30)


def test_approximate_quartiles_within_rank_error(spark, sf001):
    from callmeter.plans import report_jobs

    long = report_jobs.usage_long(spark, sf001)
    values = {}
    for r in long.select("service", "usage").collect():
        values.setdefault(r["service"], []).append(r["usage"])
    for row in report_jobs.usage_quartiles_approx(spark, sf001).collect():
        vals = sorted(values[row["service"]])
        n = len(vals)
        assert row["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            q = row[name]
            assert q in vals
            below = sum(1 for v in vals if v < q)
            at_most = sum(1 for v in vals if v <= q)
            # Some rank held by the value q lies within 0.01 * n of p * n.
            assert below - 0.01 * n <= p * n <= at_most + 0.01 * n, (name, q, below, at_most, p * n)
