"""Tariff and product catalogs.

A rate plan holds a list of rates; each rate prices one service with a free
allowance and either a flat unit price or graduated tiers.  Loading the
catalog removes identical re-inserted plans and sets aside, with a reason,
plans whose tiers cannot be priced (a null tier, or a null or negative bound)
and plan ids that carry different definitions.  The validated catalog is then
compiled once into price bands, so rating a subscriber is one array fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(12,6)"

INVALID_TIER = "Invalid Tier"
CONFLICTING_PLAN = "Conflicting Plan"


def _rounded_price(price):
    return F.round(price.cast("decimal(38,18)"), 6).cast(PRICE_DECIMAL)


def judge_plans(plans: DataFrame) -> DataFrame:
    """Identical rows once, each tagged with ``reject_reason`` (null when the plan is accepted).

    All rows of a plan id share one verdict: ``Invalid Tier`` when any of them
    holds a tier that cannot be priced, else ``Conflicting Plan`` when they differ.
    """
    bad_tier = F.exists(
        F.coalesce(F.col("productRates"), F.array()),
        lambda rate: F.coalesce(F.exists(
            rate["tieredPricing"], lambda t: t.isNull() | t["upToUnits"].isNull() | (t["upToUnits"] < 0)), F.lit(False)))
    same_plan = Window.partitionBy("ratePlanId")
    return plans.dropDuplicates().withColumn(
        "reject_reason",
        F.when(F.max(bad_tier).over(same_plan), F.lit(INVALID_TIER))
        .when(F.count(F.lit(1)).over(same_plan) > 1, F.lit(CONFLICTING_PLAN)))


def load_rate_plans(plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated catalog: ``(accepted, quarantined)``; quarantined rows carry ``reject_reason``."""
    judged = judge_plans(plans)
    return (judged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            judged.where(F.col("reject_reason").isNotNull()))


def flat_rates(accepted: DataFrame) -> DataFrame:
    """One row per plan and rate position; a plan without rates gives one row of nulls."""
    rate = F.col("rate")
    return (accepted
            .select("ratePlanId", "planName", F.posexplode_outer("productRates").alias("rate_index", "rate"))
            .select("ratePlanId", "planName", F.col("rate_index").cast("int").alias("rate_index"),
                    rate["serviceType"].alias("serviceType"),
                    _rounded_price(rate["unitPrice"]).cast("double").alias("unit_price"),
                    rate["freeUnitsPerCycle"].alias("free_units"),
                    F.when(F.col("rate_index").isNotNull(),
                           F.greatest(F.coalesce(F.size(rate["tieredPricing"]), F.lit(0)), F.lit(0)))
                    .cast("int").alias("tier_count")))


def _bands(rate):
    """Price bands of one rate: sorted tiers, cumulative bounds, the last band unbounded."""
    tiers = rate["tieredPricing"]
    ordered = F.array_sort(
        tiers,
        lambda a, b: F.when(a["upToUnits"] < b["upToUnits"], -1).when(a["upToUnits"] > b["upToUnits"], 1)
        .otherwise(0),
    )
    n = F.size(ordered)
    tiered = F.transform(ordered, lambda t, i: F.struct(
        F.when(i == 0, F.lit(0)).otherwise(ordered[i - 1]["upToUnits"]).cast("bigint").alias("lower_units"),
        F.when(i == n - 1, F.lit(None)).otherwise(t["upToUnits"]).cast("bigint").alias("upper_units"),
        _rounded_price(F.coalesce(t["pricePerUnit"], F.lit(0.0))).alias("price"),
    ))
    flat = F.array(F.struct(
        F.lit(0).cast("bigint").alias("lower_units"),
        F.lit(None).cast("bigint").alias("upper_units"),
        _rounded_price(F.coalesce(rate["unitPrice"], F.lit(0.0))).alias("price"),
    ))
    return F.when(F.coalesce(F.size(tiers), F.lit(0)) > 0, tiered).otherwise(flat)


def compile_plans(accepted: DataFrame) -> DataFrame:
    """``ratePlanId, rates`` where each rate is ``(rate_index, serviceType, free_units, bands)``.

    Plans without rates keep an empty list, so their subscribers are billed zero.
    """
    rates = F.transform(
        F.coalesce(F.col("productRates"), F.array().cast("array<struct<serviceType:int,unitPrice:double,"
                                                        "freeUnitsPerCycle:int,tieredPricing:array<struct<"
                                                        "upToUnits:int,pricePerUnit:double>>>>")),
        lambda r, i: F.struct(
            i.alias("rate_index"),
            r["serviceType"].alias("serviceType"),
            F.coalesce(r["freeUnitsPerCycle"], F.lit(0)).cast("bigint").alias("free_units"),
            _bands(r).alias("bands"),
        ),
    )
    return accepted.select("ratePlanId", rates.alias("rates"))


def rate_plan_tiers(accepted: DataFrame) -> DataFrame:
    """Flat band view: one row per plan, rate and band."""
    compiled = compile_plans(accepted)
    return (compiled
            .select("ratePlanId", F.explode("rates").alias("rate"))
            .select("ratePlanId", F.col("rate.rate_index").alias("rate_index"),
                    F.col("rate.serviceType").alias("serviceType"),
                    F.col("rate.free_units").cast("int").alias("free_units"),
                    F.posexplode("rate.bands").alias("band0", "b"))
            .select("ratePlanId", "rate_index", (F.col("band0") + 1).cast("int").alias("band"), "serviceType",
                    "free_units", F.col("b.lower_units").alias("lower_units"),
                    F.col("b.upper_units").alias("upper_units"), F.col("b.price").cast("double").alias("price")))


def product_list(products: DataFrame) -> DataFrame:
    """The product catalog as stored.  ``rateType`` is a label; rating never reads it."""
    return products.select("productCode", "serviceType", "unit", "rateType")
