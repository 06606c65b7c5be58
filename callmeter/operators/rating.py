"""Rating: price each subscriber's usage against the rates of their plan.

For one rate, the chargeable units are the usage less the free allowance,
never below zero.  The charge is the sum over the rate's price bands of the
band price times the units that fall inside the band; a flat rate is a single
unbounded band.  When a plan lists a service several times, the service's
charge is that of its last rate while the bill total adds every rate.

Everything is exact decimal arithmetic in column expressions over the
subscriber rows; Spark broadcasts the compiled catalog while its files are
small, so rating adds no shuffle beyond the usage aggregate and the subscriber
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.columns import subscriber_key
from callmeter.operators.catalog import PRICE_DECIMAL
from callmeter.schemas import DATA, SERVICE_NAMES, SMS, VOICE

UNITS = "decimal(32,12)"
ACCUMULATOR = "decimal(38,18)"

BILL_COLUMNS = ["customer_id", "customerName", "subscriptionType", "total_charge", "voice_charge", "sms_charge",
                "data_charge", "voice_usage", "sms_usage", "data_usage"]


def band_charge(chargeable: Column, bands: Column) -> Column:
    """Sum of price * units inside each band ``[lower_units, upper_units)``; null upper is unbounded."""
    zero = F.lit(0).cast(ACCUMULATOR)

    def step(acc, band):
        upper = F.coalesce(band["upper_units"].cast(UNITS), chargeable)
        width = F.greatest(F.lit(0).cast(UNITS), F.least(chargeable, upper) - band["lower_units"].cast(UNITS))
        # Whole units and the fraction are priced apart: one product would need more than 38 digits.
        whole = F.floor(width).cast("decimal(20,0)")
        price = band["price"].cast(PRICE_DECIMAL)
        charge = (whole * price).cast(ACCUMULATOR) + ((width - whole).cast("decimal(13,12)") * price).cast(ACCUMULATOR)
        return (acc + charge).cast(ACCUMULATOR)

    return F.aggregate(bands, zero, step)


def rate_lines(voice: Column, sms: Column, data: Column, rates: Column) -> Column:
    """Per rate of the plan that prices voice, SMS or data: ``(serviceType, chargeable, charge)``."""
    priced = F.filter(F.coalesce(rates, F.array()), lambda r: r["serviceType"].isin(VOICE, SMS, DATA))

    def line(r):
        units = (F.when(r["serviceType"] == VOICE, voice.cast(UNITS))
                 .when(r["serviceType"] == SMS, sms.cast(UNITS))
                 .otherwise(data.cast(UNITS)))
        chargeable = F.greatest(F.lit(0).cast(UNITS), units - r["free_units"].cast(UNITS)).cast(UNITS)
        return F.struct(r["serviceType"].alias("serviceType"), chargeable.alias("chargeable"),
                        band_charge(chargeable, r["bands"]).alias("charge"))

    return F.transform(priced, line)


def _last_line(lines: Column, service: int) -> Column:
    return F.try_element_at(F.filter(lines, lambda x: x["serviceType"] == service), F.lit(-1))


def attach_plans(usage: DataFrame, compiled_plans: DataFrame) -> DataFrame:
    """Left join of subscribers to their compiled plan by the numeric reading of the plan id text."""
    plans = compiled_plans.withColumnRenamed("ratePlanId", "plan_key")
    return (usage.withColumn("plan_key", subscriber_key(F.col("ratePlanId")))
            .join(plans, "plan_key", "left")
            .drop("plan_key"))


def minutes_from_seconds(seconds: Column) -> Column:
    """Voice seconds as exact decimal minutes (twelve decimal places)."""
    return (seconds.cast(UNITS) / F.lit(60)).cast(UNITS)


def rate(usage_with_plans: DataFrame, voice_col: str = "voice_usage") -> DataFrame:
    """Add ``lines`` (one struct per pricing rate) to rows holding usage and ``rates``."""
    return usage_with_plans.withColumn(
        "lines", rate_lines(F.col(voice_col), F.col("sms_usage"), F.col("data_usage"), F.col("rates")))


def total_charge(lines: Column) -> Column:
    """Sum of the charges of all rate lines, exact."""
    return F.aggregate(lines, F.lit(0).cast(ACCUMULATOR), lambda acc, x: (acc + x["charge"]).cast(ACCUMULATOR))


def bills(rated: DataFrame, voice_usage: Column | None = None,
          keep: tuple[str, ...] = ("customer_id", "customerName", "subscriptionType")) -> DataFrame:
    """One bill per subscriber row: four charges and three usages, as doubles, after the columns to ``keep``."""
    lines = F.col("lines")
    zero = F.lit(0).cast(ACCUMULATOR)

    def charge_of(service):
        return F.coalesce(_last_line(lines, service)["charge"], zero).cast("double")

    return rated.select(
        *keep,
        total_charge(lines).cast("double").alias("total_charge"),
        charge_of(VOICE).alias("voice_charge"),
        charge_of(SMS).alias("sms_charge"),
        charge_of(DATA).alias("data_charge"),
        (voice_usage if voice_usage is not None else F.col("voice_usage")).alias("voice_usage"),
        F.col("sms_usage").cast("bigint").alias("sms_usage"),
        F.col("data_usage").cast("double").alias("data_usage"),
    )


def service_charges(rated: DataFrame, voice_col: str = "voice_usage") -> DataFrame:
    """One row per subscriber and service with usage, chargeable units of the last rate, and charge."""
    lines = F.col("lines")
    rows = []
    for service, usage_col in ((VOICE, voice_col), (SMS, "sms_usage"), (DATA, "data_usage")):
        last = _last_line(lines, service)
        rows.append(F.struct(
            F.lit(SERVICE_NAMES[service]).alias("service"),
            F.col(usage_col).cast("double").alias("usage"),
            last["chargeable"].cast("double").alias("chargeable"),
            F.coalesce(last["charge"], F.lit(0).cast(ACCUMULATOR)).cast("double").alias("charge"),
        ))
    return (rated.select("customer_id", F.explode(F.array(*rows)).alias("s"))
            .select("customer_id", "s.service", "s.usage", "s.chargeable", "s.charge"))


def full_plans(compiled_plans: DataFrame) -> DataFrame:
    """Plans that price every service: at least one rate each for voice, SMS and data."""
    priced = F.transform("rates", lambda rate: rate["serviceType"])
    return compiled_plans.where(F.size(F.array_intersect(priced, F.array(*map(F.lit, (VOICE, SMS, DATA))))) == 3)


def cheapest_plans(rated: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidate plan on which each subscriber's usage costs least, and the saving against their own bill.

    All candidates travel as one array and are priced within the subscriber's
    row, so nothing is multiplied or shuffled.  Equal totals go to the smaller
    plan id.  Without candidates the plan, its total and the saving are null.
    """
    catalog = candidates.agg(F.collect_list(F.struct("ratePlanId", "rates"))).scalar()
    usage = [F.col(c) for c in ("voice_usage", "sms_usage", "data_usage")]
    offers = F.transform("candidates", lambda plan: F.struct(
        total_charge(rate_lines(*usage, plan["rates"])).alias("total"), plan["ratePlanId"].alias("plan")))
    return (rated.select("customer_id", *usage, total_charge(F.col("lines")).alias("current"), catalog.alias("candidates"))
            .select("customer_id", "current", F.array_min(offers).alias("best"))
            .select("customer_id", F.col("current").cast("double").alias("current_total"),
                    F.col("best.plan").alias("best_plan"), F.col("best.total").cast("double").alias("best_total"),
                    (F.col("current") - F.col("best.total")).cast("double").alias("saving")))
