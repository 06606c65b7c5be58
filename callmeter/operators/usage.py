"""Usage totals over the trailing billing month.

A billing run reads stored valid records once.  The window filter is applied
twice: a coarse test on the timestamp text that the Parquet reader can push
down to row-group statistics, then the exact test on the parsed instant.
All four usage tables come from one conditional aggregate, so the records are
scanned and shuffled once; partial aggregation before the shuffle collapses a
heavy subscriber to one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.columns import (
    minus_one_month,
    parse_event_time,
    parse_instant,
    subscriber_key,
    text_date_bounds,
)
from callmeter.schemas import BILLED_PARTY, DATA, SERVICE_NAMES, SMS, VOICE

# Money and usage stay exact decimals between the scan and the output.
VOLUME_DECIMAL = "decimal(20,2)"


@dataclass(frozen=True)
class BillingWindow:
    """The half-open trailing month ``[start, end)`` in UTC."""

    start: datetime
    end: datetime

    @classmethod
    def ending_at(cls, as_of: str | datetime) -> "BillingWindow":
        end = parse_instant(as_of)
        return cls(minus_one_month(end), end)

    def contains(self, event_ts: Column) -> Column:
        return (event_ts >= F.lit(self.start)) & (event_ts < F.lit(self.end))

    def text_prefilter(self, text: Column) -> Column:
        lo, hi = text_date_bounds(self.start, self.end)
        return (text >= F.lit(lo)) & (text < F.lit(hi))


def in_window(records: DataFrame, window: BillingWindow, time_col: str = "timestamp") -> DataFrame:
    """Keep records whose event time lies in the window; unreadable times are in no window.

    Records stored by ``event_date`` are read from the dates that the window touches only.
    """
    text = F.col(time_col)
    if "event_date" in records.columns:
        records = records.where(F.col("event_date").between(F.lit(window.start.date()), F.lit(window.end.date())))
    return (records
            .where(text.isNotNull() & window.text_prefilter(text))
            .withColumn("event_ts", parse_event_time(text))
            .where(window.contains(F.col("event_ts"))))


def billed_party(record_type: Column) -> Column:
    """The billed party text of a record: caller, sender or user by record type."""
    out = None
    for rtype, field in BILLED_PARTY.items():
        out = (F.when(record_type == rtype, F.col(field)) if out is None
               else out.when(record_type == rtype, F.col(field)))
    return out


def usage_by_party(records: DataFrame) -> DataFrame:
    """Per (record_type, party text): record count, summed seconds and summed megabytes.

    The party is compared as raw text, so case, spaces and leading zeros make
    different parties, and a null party is its own group.
    """
    return (records
            .where(F.col("record_type").isin(VOICE, SMS, DATA))
            .select("record_type", billed_party(F.col("record_type")).alias("party"),
                    "duration_sec", F.col("data_volume_mb").cast(VOLUME_DECIMAL).alias("volume"))
            .groupBy("record_type", "party")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.sum("duration_sec").alias("total_duration"),
                 F.sum("volume").alias("total_volume")))


def usage_totals(by_party: DataFrame) -> DataFrame:
    """Long form of the four usage tables: ``service, party, record_count, usage``."""
    rtype = F.col("record_type")
    service = F.when(rtype == VOICE, F.lit(SERVICE_NAMES[VOICE])).when(rtype == SMS, F.lit(SERVICE_NAMES[SMS])) \
        .otherwise(F.lit(SERVICE_NAMES[DATA]))
    usage = (F.when(rtype == VOICE, F.col("total_duration").cast("double"))
             .when(rtype == SMS, F.col("record_count").cast("double"))
             .otherwise(F.col("total_volume").cast("double")))
    return by_party.select(service.alias("service"), "party", "record_count", usage.alias("usage"))


def voice_total_duration(by_party: DataFrame) -> DataFrame:
    return (by_party.where(F.col("record_type") == VOICE)
            .select(F.col("party").alias("caller_id"), F.col("total_duration").cast("bigint").alias("total_duration")))


def voice_call_count(by_party: DataFrame) -> DataFrame:
    return (by_party.where(F.col("record_type") == VOICE)
            .select(F.col("party").alias("caller_id"), F.col("record_count").alias("count")))


def sms_message_count(by_party: DataFrame) -> DataFrame:
    return (by_party.where(F.col("record_type") == SMS)
            .select(F.col("party").alias("sender_id"), F.col("record_count").alias("count")))


def data_total_volume(by_party: DataFrame) -> DataFrame:
    return (by_party.where(F.col("record_type") == DATA)
            .select(F.col("party").alias("user_id"), F.col("total_volume").cast("double").alias("total_data_mb")))


def window_record_counts(records: DataFrame) -> DataFrame:
    """Records per record_type inside the window (types with no record give no row)."""
    return records.groupBy("record_type").agg(F.count(F.lit(1)).alias("n"))


def usage_per_subscriber(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Fused voice seconds, SMS count and data megabytes per subscriber id (and per further columns ``by``).

    Party text is matched to subscriber ids (trimmed, optional sign, digits);
    records whose party names no id are dropped here, before the shuffle.
    """
    rtype = F.col("record_type")
    keyed = (records
             .where(rtype.isin(VOICE, SMS, DATA))
             .select(rtype, *by, subscriber_key(billed_party(rtype)).alias("customer_id"), "duration_sec",
                     F.col("data_volume_mb").cast(VOLUME_DECIMAL).alias("volume"))
             .where(F.col("customer_id").isNotNull()))
    return keyed.groupBy("customer_id", *by).agg(
        F.sum(F.when(rtype == VOICE, F.col("duration_sec"))).cast("bigint").alias("voice_usage"),
        F.count(F.when(rtype == SMS, F.lit(1))).alias("sms_usage"),
        F.sum(F.when(rtype == DATA, F.col("volume"))).alias("data_usage"),
        F.count(F.lit(1)).alias("record_count"),
    )


def customer_usage(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Every subscriber with its usage; idle subscribers get zeros, unknown parties are gone."""
    joined = subscribers.select("customer_id", "ratePlanId").join(usage, "customer_id", "left")
    return joined.select(
        "customer_id", "ratePlanId",
        F.coalesce("voice_usage", F.lit(0).cast("bigint")).alias("voice_usage"),
        F.coalesce("sms_usage", F.lit(0).cast("bigint")).alias("sms_usage"),
        F.coalesce("data_usage", F.lit(0).cast(VOLUME_DECIMAL)).alias("data_usage"),
    )


def repeated_records(records: DataFrame) -> DataFrame:
    """Sets of stored records that are equal in everything but ``doc_id``, and the usage they bill again.

    Nulls equal nulls.  Nothing is removed: equal records can be separate events.
    """
    rtype = F.col("record_type")
    used = (F.when(rtype == VOICE, F.col("duration_sec").cast("double")).when(rtype == SMS, F.lit(1.0))
            .when(rtype == DATA, F.col("data_volume_mb")))
    return (records.groupBy(*[c for c in records.columns if c != "doc_id"])
            .agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_doc_id", "copies", "record_type", "timestamp", billed_party(rtype).alias("billed_party"),
                    ((F.col("copies") - 1) * used).alias("extra_usage")))
