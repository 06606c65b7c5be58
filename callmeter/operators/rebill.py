"""Bills of a closed month after late records: who is affected, and what to charge or credit.

One pass over the records adds up each subscriber's month twice, with and without
the late ones.  Only subscribers with late records are then priced, both times
within one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.operators import rating, usage

_USAGE = {"voice_usage": "bigint", "sms_usage": "bigint", "data_usage": usage.VOLUME_DECIMAL}


def late_adjustments(records: DataFrame, subscribers: DataFrame, compiled_plans: DataFrame) -> DataFrame:
    """Subscribers with late records in the month, their total before and after, and the difference.

    ``records`` are the month's, with a boolean ``late``.
    """
    def both(before: bool):
        counted = ~F.col("late") if before else F.lit(True)
        return [F.coalesce(F.sum(F.when(counted, F.col(name))), F.lit(0)).cast(kind).alias(f"{name}_{before}".lower())
                for name, kind in _USAGE.items()]

    months = (usage.usage_per_subscriber(records, by=("late",)).groupBy("customer_id")
              .agg(F.sum(F.when(F.col("late"), F.col("record_count"))).alias("late_records"), *both(True), *both(False))
              .where(F.col("late_records") > 0))
    priced = rating.attach_plans(
        subscribers.select("customer_id", "customerName", "ratePlanId").join(months, "customer_id"), compiled_plans)

    def total(before: bool):
        return rating.total_charge(rating.rate_lines(*[F.col(f"{name}_{before}".lower()) for name in _USAGE], F.col("rates")))

    return (priced.select("customer_id", "customerName", "late_records", total(True).alias("billed"), total(False).alias("rebilled"))
            .select("customer_id", "customerName", "late_records", F.col("billed").cast("double").alias("billed_total"),
                    F.col("rebilled").cast("double").alias("rebilled_total"),
                    (F.col("rebilled") - F.col("billed")).cast("double").alias("adjustment")))
