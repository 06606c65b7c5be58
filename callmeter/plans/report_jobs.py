"""Dashboard reports over the month's bills, the subscriber table and stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.operators import reports
from callmeter.operators.ranking import with_positions
from callmeter.plans.billing import monthly_bills, usage_totals_run
from callmeter.sources.tables import read_table

DEFAULT_PLAN = "3"


def _bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_bills(spark, tables_dir)


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_kpis(_bills(spark, tables_dir), read_table(spark, tables_dir, "subscribers"))


def bill_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bill_detail(_bills(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(_bills(spark, tables_dir), k=5)


def bills_for_plan(spark: SparkSession, tables_dir: str, plan: str = DEFAULT_PLAN) -> DataFrame:
    return reports.bills_for_plan(_bills(spark, tables_dir), read_table(spark, tables_dir, "subscribers"), plan)


def subscription_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subscription_mix(read_table(spark, tables_dir, "subscribers"))


def rate_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_plan_mix(read_table(spark, tables_dir, "subscribers"))


def plan_avg_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plan_avg_revenue(_bills(spark, tables_dir), read_table(spark, tables_dir, "subscribers"))


def invalid_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invalid_by_service(read_table(spark, tables_dir, "rejected_records").select("record_type"))


def invalid_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invalid_rate(read_table(spark, tables_dir, "rejected_records").select("record_type"),
                                read_table(spark, tables_dir, "usage_records").select("record_type"),
                                _bills(spark, tables_dir))


def revenue_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_service(_bills(spark, tables_dir))


def usage_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_long(_bills(spark, tables_dir))


def usage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_distribution(usage_long(spark, tables_dir))


def usage_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = usage_long(spark, tables_dir)
    return reports.usage_outliers(long, reports.usage_distribution(long))


def usage_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_quartiles_approx(usage_long(spark, tables_dir))


def usage_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties ranked within each service by monthly usage, heaviest first (ties by party text, null last)."""
    totals = usage_totals_run(spark, tables_dir).select("service", "party", "usage")
    ranked = with_positions(totals, [F.col("usage").desc_nulls_last(), F.col("party").asc_nulls_last()],
                            ["service"])
    return ranked.select("service", F.col("position").cast("int").alias("position"), "party", "usage")
