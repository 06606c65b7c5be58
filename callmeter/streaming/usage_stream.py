"""Daily usage of every subscriber, kept current while messages stream in.

Each micro-batch is mediated and added up per subscriber and day, and these sums
are stored as one part of a versioned table.  The day's usage is the sum over the
parts, so a message counts whenever it comes, and a batch that runs again replaces
its own sums.  Parts of finished batches are merged into one with their sums added
up, so the table stays as small as its days and subscribers.  Nothing is kept in the
memory of the running job.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter import session
from callmeter.functions.columns import parse_event_time
from callmeter.operators import mediation, usage
from callmeter.plans import cycle
from callmeter.sources import versions
from callmeter.sources.tables import table_path
from callmeter.streaming.mediation_stream import message_stream

KEY = ["customer_id", "event_date"]


def add_up(sums: DataFrame) -> DataFrame:
    """One row per subscriber and day from partial sums."""
    return sums.groupBy(*KEY).agg(
        F.sum("voice_usage").alias("voice_usage"), F.sum("sms_usage").alias("sms_usage"),
        F.sum("data_usage").cast("decimal(38,2)").alias("data_usage"))


def daily_sums(mediated: DataFrame) -> DataFrame:
    """Usage per subscriber number and UTC day of the valid records whose time and billed party can be read."""
    dated = (mediation.as_usage_records(mediated)
             .withColumn("event_date", F.to_date(parse_event_time(F.col("timestamp")))).where("event_date IS NOT NULL"))
    return usage.usage_per_subscriber(dated, by=("event_date",)).select(
        *KEY, F.coalesce("voice_usage", F.lit(0)).alias("voice_usage"), "sms_usage",
        F.coalesce("data_usage", F.lit(0)).cast("decimal(38,2)").alias("data_usage"))


def read_daily_usage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The usage of every subscriber and day as of the last finished batch."""
    return add_up(versions.read_version(spark, out_dir)).withColumn("data_usage", F.col("data_usage").cast("double"))


def run_daily_usage(spark: SparkSession, messages_path: str, out_dir: str, checkpoint: str | None = None,
                    ingest_time: str | None = None, files_per_trigger: int = 1000,
                    merge_at: int = versions.MERGE_AT) -> DataFrame:
    """Count every message available now and return the daily usage; a later call goes on from the checkpoint."""
    session.configure(spark)

    def store(batch: DataFrame, batch_id: int) -> None:
        versions.add_batch(daily_sums(batch), out_dir, batch_id)
        versions.merge_parts(batch.sparkSession, out_dir, before=batch_id, combine=add_up, merge_at=merge_at)

    messages = message_stream(spark, "files", messages_path, files_per_trigger=files_per_trigger)
    query = (mediation.mediate(messages, ingest_time or F.current_timestamp()).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint or os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_daily_usage(spark, out_dir)


def daily_usage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored messages into a new shared folder and return the daily usage."""
    return run_daily_usage(spark, table_path(tables_dir, "cdr_messages"),
                           session.shared_dir(spark, "daily_usage", uuid.uuid4().hex), ingest_time=cycle.ingest_time(spark))
