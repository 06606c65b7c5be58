"""Reconciliation of a billing run: where each raw message ended, from rejection to a bill.

Messages are added up per subscriber number before subscribers and tariffs are
looked up, so a subscriber with very many messages joins as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.columns import parse_event_time, subscriber_key
from callmeter.operators import rating
from callmeter.operators.mediation import PARSE_ERROR
from callmeter.operators.usage import BillingWindow
from callmeter.schemas import DATA, SMS, VARIANT_TOPICS, VOICE

WRONG_TYPE, UNREADABLE, OTHER_MONTH = "Wrong Record Type", "Unreadable Time", "Other Month"
UNKNOWN, NO_RATE, BILLED = "Unknown Subscriber", "No Rate", "Billed"


def _used(service: Column) -> Column:
    """Seconds, messages or megabytes of a mediated message; null when it could not be parsed."""
    amount = "decimal(38,2)"
    return F.when(F.coalesce(F.col("reject_reason"), F.lit("")) != PARSE_ERROR, (
        F.when(service == VOICE, F.col("duration_sec").cast(amount)).when(service == SMS, F.lit(1).cast(amount))
        .when(service == DATA, F.col("data_volume_mb").try_cast(amount))))


def reconcile(mediated: DataFrame, window: BillingWindow, subscribers: DataFrame, compiled_plans: DataFrame) -> DataFrame:
    """``topic, outcome, messages, usage``: messages by the first reason that kept them off a bill, or as billed."""
    service = F.coalesce(*[F.when(F.col("topic") == topic, F.lit(number)) for topic, number in VARIANT_TOPICS.items()])
    time = parse_event_time(F.col("timestamp"))
    lost = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
            .when(F.col("record_type") != service, WRONG_TYPE).when(time.isNull(), UNREADABLE)
            .when(~window.contains(time), OTHER_MONTH))
    party = F.when(lost.isNull(), subscriber_key(F.col("billed_party")))
    sums = (mediated.groupBy("topic", service.alias("service"), lost.alias("lost"), party.alias("party"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(_used(service)).alias("usage")))

    plans = rating.attach_plans(subscribers.select("customer_id", "ratePlanId"), compiled_plans)
    services = plans.select("customer_id", F.coalesce(F.transform("rates", lambda rate: rate["serviceType"]), F.array())
                            .alias("services"))
    outcome = (F.when(F.col("lost").isNotNull(), F.col("lost")).when(F.col("customer_id").isNull(), UNKNOWN)
               .when(F.exists("services", lambda priced: priced.eqNullSafe(F.col("service"))), BILLED).otherwise(NO_RATE))
    return (sums.join(services, F.col("party") == F.col("customer_id"), "left")
            .groupBy("topic", outcome.alias("outcome"))
            .agg(F.sum("messages").alias("messages"), F.sum("usage").cast("double").alias("usage")))
