"""Itemised bills: every record behind a bill, with the charge that it added.

An item's charge is what the subscriber's usage up to and including it costs,
less what the usage before it costs, so free units and cheap tiers go to the
earliest usage and the items add up to the bill.

That takes running sums per subscriber, and one subscriber may hold a large share
of all records.  The records are therefore range-partitioned on subscriber,
service and time: a task sums a stretch of bounded size, and what earlier
stretches of the same subscriber hold is carried over as one number each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.columns import subscriber_key
from callmeter.operators import rating
from callmeter.operators.usage import VOLUME_DECIMAL, billed_party
from callmeter.schemas import DATA, OTHER_PARTY, SERVICE_NAMES, SMS, VOICE
from callmeter.session import stored

_STRETCH = ["stretch", "customer_id", "record_type"]


def _of_type(values: dict[int, Column]) -> Column:
    return F.coalesce(*[F.when(F.col("record_type") == rtype, value) for rtype, value in values.items()])


def billable_items(records: DataFrame) -> DataFrame:
    """Windowed records whose billed party reads as a subscriber id, with their units."""
    units = _of_type({VOICE: F.coalesce("duration_sec", F.lit(0)).cast(VOLUME_DECIMAL), SMS: F.lit(1).cast(VOLUME_DECIMAL),
                      DATA: F.coalesce(F.col("data_volume_mb").cast(VOLUME_DECIMAL), F.lit(0).cast(VOLUME_DECIMAL))})
    return (records.where(F.col("record_type").isin(VOICE, SMS, DATA))
            .select("doc_id", subscriber_key(billed_party(F.col("record_type"))).alias("customer_id"), "record_type",
                    F.col("event_ts").alias("event_time"),
                    _of_type({rtype: F.col(field) for rtype, field in OTHER_PARTY.items() if field}).alias("other_party"),
                    units.alias("units"))
            .where(F.col("customer_id").isNotNull()))


def _charge(usage: Column, rate: Column) -> Column:
    chargeable = F.greatest(F.lit(0).cast(rating.UNITS), (usage - rate["free_units"]).cast(rating.UNITS))
    return F.coalesce(rating.band_charge(chargeable, rate["bands"]), F.lit(0).cast(rating.ACCUMULATOR))


def itemise(records: DataFrame, subscribers: DataFrame, compiled_plans: DataFrame) -> DataFrame:
    """One row per windowed record billed to a subscriber, with running units and its own charge.

    Items of a subscriber and service are ordered by event time, then ``doc_id``.
    A plan's last rate for a service prices it, as on the bill; without an
    accepted plan or a rate, items are free.
    """
    order = ["event_time", "doc_id"]
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range boundaries come from a sample.  The rows are stored, so that all sums below see the same stretches.
    items = stored(billable_items(records).repartitionByRange(parts, "customer_id", "record_type", *order)
                   .withColumn("stretch", F.spark_partition_id()))

    earlier = Window.partitionBy("customer_id", "record_type").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (items.groupBy(*_STRETCH).agg(F.sum("units").alias("total"))
                 .withColumn("carried", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(rating.UNITS)).drop("total"))
    billed = rating.attach_plans(stretches.join(subscribers.select("customer_id", "ratePlanId"), "customer_id"), compiled_plans)
    own_rates = F.filter("rates", lambda rate: rate["serviceType"] == F.col("record_type"))
    billed = billed.select(*_STRETCH, "carried", F.try_element_at(own_rates, F.lit(-1)).alias("rate"))

    so_far = Window.partitionBy(*_STRETCH).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (F.col("carried") + F.col("in_stretch")).cast(rating.UNITS)
    return (items.withColumn("in_stretch", F.sum("units").over(so_far)).join(billed, _STRETCH)
            .withColumn("running", running)
            .select("doc_id", "customer_id", _of_type({t: F.lit(name) for t, name in SERVICE_NAMES.items()}).alias("service"),
                    "event_time", "other_party", F.col("units").cast("double").alias("units"),
                    F.col("running").cast("double").alias("running_units"),
                    (_charge(F.col("running"), F.col("rate"))
                     - _charge((F.col("running") - F.col("units")).cast(rating.UNITS), F.col("rate"))).cast("double").alias("charge")))
