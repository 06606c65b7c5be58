"""Billing-cycle clocks used by the jobs.

Every job takes its clocks as parameters.  When a caller passes none, the
job reads them from the session (``callmeter.asOf``, ``callmeter.ingestTime``,
``callmeter.billingDate``), so a scheduler can set them per run with
``--conf``.  Without either, jobs that store their results (``run_...``,
``close_month``) use the current time, and queries, which must give the same rows
whenever they run, show the April 2026 cycle: the trailing month ending
2026-05-01T00:00:00Z, with messages mediated at 2026-04-30T12:00:00Z.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_AS_OF = "2026-05-01T00:00:00Z"
DEFAULT_INGEST_TIME = "2026-04-30T12:00:00Z"
DEFAULT_BILLING_DATE = "2026-05-01"
DEFAULT_ISSUER = "Operateur Exemple SA"


def as_of(spark: SparkSession, value: str | None = None) -> str:
    return value or spark.conf.get("callmeter.asOf", None) or DEFAULT_AS_OF


def run_time(spark: SparkSession, value: str | None = None) -> str:
    """The end of the month that a storing job bills: as given, as set for the session, or now."""
    return value or spark.conf.get("callmeter.asOf", None) or datetime.now(timezone.utc).isoformat(timespec="seconds")


def ingest_time(spark: SparkSession, value: str | None = None) -> str:
    return value or spark.conf.get("callmeter.ingestTime", None) or DEFAULT_INGEST_TIME


def billing_date(spark: SparkSession, value: str | None = None) -> str:
    return value or spark.conf.get("callmeter.billingDate", None) or DEFAULT_BILLING_DATE


def period_of(billing_date_text: str) -> str:
    """The billed month of a billing date: the month before it, as ``yyyy-MM``."""
    year, month = int(billing_date_text[:4]), int(billing_date_text[5:7])
    year, month = (year, month - 1) if month > 1 else (year - 1, 12)
    return f"{year:04d}-{month:02d}"
