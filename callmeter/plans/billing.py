"""Billing jobs: usage totals, rating and bills, from stored records.

Query functions take ``(spark, tables_dir)`` and return a lazy DataFrame over
the tables in ``tables_dir``; ``run_*`` functions execute a job and store
its outputs.  Clocks default as described in ``callmeter.plans.cycle``.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callmeter import session
from callmeter.operators import catalog, itemised, plan_changes, rating, usage
from callmeter.operators.mediation import with_event_date
from callmeter.plans import cycle
from callmeter.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

_RECORD_COLUMNS = ["record_type", "timestamp", "caller_id", "sender_id", "user_id", "duration_sec",
                   "data_volume_mb"]


def windowed_records(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                     extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Stored valid records of the trailing month, only the columns billing reads."""
    session.configure(spark)
    window = usage.BillingWindow.ending_at(cycle.as_of(spark, as_of))
    records = read_table(spark, tables_dir, "usage_records").select(*_RECORD_COLUMNS, *extra_columns)
    return usage.in_window(records, window)


def usage_by_party(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return usage.usage_by_party(windowed_records(spark, tables_dir, as_of))


def usage_totals_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four usage tables in long form: ``service, party, record_count, usage``."""
    return usage.usage_totals(usage_by_party(spark, tables_dir))


def voice_total_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.voice_total_duration(usage_by_party(spark, tables_dir))


def voice_call_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.voice_call_count(usage_by_party(spark, tables_dir))


def sms_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.sms_message_count(usage_by_party(spark, tables_dir))


def data_total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.data_total_volume(usage_by_party(spark, tables_dir))


def window_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.window_record_counts(windowed_records(spark, tables_dir))


def repeated_usage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all stored records, as a replayed topic leaves them."""
    session.configure(spark)
    return usage.repeated_records(read_table(spark, tables_dir, "usage_records"))


def run_usage_totals(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str | None = None) -> dict:
    """Store the four usage tables (overwritten, no history) and log the in-window record counts.

    The records are scanned once: the per-party aggregate is written first,
    and the four tables are cut from that small table.
    """
    rtype = F.col("record_type")
    counts = Observation("window_record_counts")
    records = windowed_records(spark, tables_dir, cycle.run_time(spark, as_of)).observe(
        counts, *[F.count_if(rtype == t).alias(name) for t, name in ((1, "voice"), (2, "sms"), (3, "data"))])
    staged = os.path.join(out_dir, "_usage_by_party")
    write_table(usage.usage_by_party(records), staged)
    log.info("records per service in the billing window: %s", counts.get)
    by_party = spark.read.parquet(staged)
    outputs = {
        "analytics_voice_calls_total_duration": usage.voice_total_duration(by_party),
        "analytics_voice_calls_total_count": usage.voice_call_count(by_party),
        "analytics_sms_total_messages": usage.sms_message_count(by_party),
        "analytics_data_usage_total": usage.data_total_volume(by_party),
    }
    for name, df in outputs.items():
        write_table(df, os.path.join(out_dir, name))
    return dict(counts.get)


def _subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscribers")


def validated_plans(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return catalog.load_rate_plans(read_table(spark, tables_dir, "rate_plans"))


def customer_usage_from(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    return usage.customer_usage(subscribers, usage.usage_per_subscriber(records))


def customer_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's voice seconds, SMS count and data megabytes in the window."""
    out = customer_usage_from(windowed_records(spark, tables_dir), _subscribers(spark, tables_dir))
    return out.withColumn("data_usage", F.col("data_usage").cast("double"))


def _rated(spark: SparkSession, records: DataFrame, subscribers: DataFrame, plans: DataFrame,
           voice_unit_seconds: int | None) -> DataFrame:
    per_customer = usage.usage_per_subscriber(records)
    joined = (subscribers.select("customer_id", "customerName", "subscriptionType", "ratePlanId")
              .join(per_customer, "customer_id", "left"))
    filled = joined.select(
        "customer_id", "customerName", "subscriptionType", "ratePlanId",
        F.coalesce("voice_usage", F.lit(0).cast("bigint")).alias("voice_usage"),
        F.coalesce("sms_usage", F.lit(0).cast("bigint")).alias("sms_usage"),
        F.coalesce("data_usage", F.lit(0).cast(usage.VOLUME_DECIMAL)).alias("data_usage"))
    if voice_unit_seconds:
        filled = filled.withColumn(
            "voice_usage", (F.col("voice_usage").cast(rating.UNITS) / F.lit(voice_unit_seconds)).cast(rating.UNITS))
    with_plans = rating.attach_plans(filled, catalog.compile_plans(plans))
    return rating.rate(with_plans)


def bills_from(spark: SparkSession, records: DataFrame, subscribers: DataFrame, plans: DataFrame,
               voice_unit_seconds: int | None = None) -> DataFrame:
    """Bills for every subscriber from windowed records (the rating core shared by all bill jobs)."""
    rated = _rated(spark, records, subscribers, plans, voice_unit_seconds)
    voice = F.col("voice_usage").cast("double") if voice_unit_seconds else F.col("voice_usage").cast("bigint")
    return rating.bills(rated, voice)


def monthly_bills(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                  voice_unit_seconds: int | None = None) -> DataFrame:
    accepted, _ = validated_plans(spark, tables_dir)
    return bills_from(spark, windowed_records(spark, tables_dir, as_of), _subscribers(spark, tables_dir),
                      accepted, voice_unit_seconds)


def monthly_billing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bill per subscriber for the trailing month, voice billed per second."""
    return monthly_bills(spark, tables_dir)


def monthly_billing_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly bills with voice converted from seconds to minutes before allowances and tiers."""
    return monthly_bills(spark, tables_dir, voice_unit_seconds=60)


def service_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber and service: usage, chargeable units of the service's last rate, and charge."""
    accepted, _ = validated_plans(spark, tables_dir)
    rated = _rated(spark, windowed_records(spark, tables_dir), _subscribers(spark, tables_dir), accepted, None)
    return rating.service_charges(rated)


def plan_change_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's usage per subscriber and plan, each record priced on the plan in force when it happened."""
    accepted, _ = validated_plans(spark, tables_dir)
    periods = plan_changes.plan_periods(_subscribers(spark, tables_dir), read_table(spark, tables_dir, "subscriber_updates"))
    return plan_changes.bills_by_plan(windowed_records(spark, tables_dir), periods, catalog.compile_plans(accepted))


def cheapest_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's month priced on all full plans: the cheapest, and what it would save."""
    accepted, _ = validated_plans(spark, tables_dir)
    rated = _rated(spark, windowed_records(spark, tables_dir), _subscribers(spark, tables_dir), accepted, None)
    return rating.cheapest_plans(rated, rating.full_plans(catalog.compile_plans(accepted)))


def itemised_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record behind the month's bills with its own charge; items add up to the bill."""
    accepted, _ = validated_plans(spark, tables_dir)
    records = windowed_records(spark, tables_dir, extra_columns=("doc_id", "callee_id", "receiver_id"))
    return itemised.itemise(records, _subscribers(spark, tables_dir), catalog.compile_plans(accepted))


def store_by_event_date(records: DataFrame, path: str) -> None:
    """Write records into one folder per UTC date of their event time (null where it cannot be read).

    Rebalancing gives each date few files and splits a date that is too large for one task.
    """
    write_table(with_event_date(records).hint("rebalance", "event_date"), path, partition_by=["event_date"])


def billing_run_by_event_date(spark: SparkSession, tables_dir: str, as_of: str = "2026-04-16T09:30:00Z") -> DataFrame:
    """Store all records by event date, then bill a trailing month from the dates that it touches."""
    session.configure(spark)
    path = session.shared_dir(spark, "records_by_date", uuid.uuid4().hex)
    store_by_event_date(read_table(spark, tables_dir, "usage_records"), path)
    accepted, _ = validated_plans(spark, tables_dir)
    records = usage.in_window(spark.read.parquet(path), usage.BillingWindow.ending_at(as_of))
    return bills_from(spark, records, _subscribers(spark, tables_dir), accepted)


def run_monthly_billing(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str | None = None,
                        voice_unit_seconds: int | None = None) -> str:
    """Validate and load the catalog, then overwrite the ``customer_bills`` table (one bill per subscriber)."""
    target = os.path.join(out_dir, "customer_bills")
    write_table(monthly_bills(spark, tables_dir, cycle.run_time(spark, as_of), voice_unit_seconds), target)
    return target
