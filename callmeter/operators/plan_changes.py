"""Bills of a month in which subscribers changed their rate plan.

Every subscriber's plans become periods, each lasting until the next change, and
each record is priced on the plan of its period.  A plan's usage is pooled over the
month and gets the full allowance and tiers once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.columns import subscriber_key
from callmeter.operators import rating, usage

ALWAYS = "0001-01-01 00:00:00"  # before any change


def plan_periods(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """``customer_id, ratePlanId, since, until``: the plan of each known subscriber at any time.

    Before the first change that of ``subscribers`` holds, if any.  Of changes at
    one time the one with the largest ``change_id`` counts.
    """
    changes = updates.groupBy("customer_id", F.col("changed_at").alias("since")).agg(
        F.max_by(F.struct("ratePlanId"), "change_id").alias("plan")).select("customer_id", "since", "plan.ratePlanId")
    first = (subscribers.select("customer_id", "ratePlanId").join(updates.select("customer_id").distinct(), "customer_id", "full")
             .select("customer_id", F.lit(ALWAYS).cast("timestamp").alias("since"), "ratePlanId"))
    next_change = F.lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    return first.unionByName(changes).withColumn("until", next_change)


def bills_by_plan(records: DataFrame, periods: DataFrame, compiled_plans: DataFrame) -> DataFrame:
    """One row per subscriber and plan with records in the month; usage without an accepted plan shares one free row."""
    party = subscriber_key(usage.billed_party(F.col("record_type")))
    in_period = (F.col("party") == F.col("customer_id")) & (F.col("event_ts") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("event_ts") < F.col("until")))
    known = compiled_plans.select(F.col("ratePlanId").alias("plan_id"))
    dated = (records.withColumn("party", party).join(periods, in_period)
             .join(known, subscriber_key(F.col("ratePlanId")) == F.col("plan_id"), "left"))
    used = usage.usage_per_subscriber(dated, by=("plan_id",)).select(
        "customer_id", "plan_id", F.col("plan_id").cast("string").alias("ratePlanId"),
        F.coalesce("voice_usage", F.lit(0)).alias("voice_usage"), "sms_usage",
        F.coalesce("data_usage", F.lit(0)).cast(usage.VOLUME_DECIMAL).alias("data_usage"))
    rated = rating.rate(rating.attach_plans(used, compiled_plans))
    return rating.bills(rated, keep=("customer_id", "plan_id"))
