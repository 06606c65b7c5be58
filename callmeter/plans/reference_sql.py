"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one query over the stored tables registered as views under
their own names.  The SQL is written independently of the Spark code: it
prices usage by joining a flat band table instead of folding arrays, ranks
with window functions, and reads JSON with DuckDB's own functions.  Tests run
a job and the matching constant over the same small tables and compare.
"""

from __future__ import annotations

# -- shared fragments ---------------------------------------------------------

# ISO-8601 date-time text: 'T' or space, optional seconds and fraction, 'Z',
# an offset or nothing (UTC).
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"


def _event_ts(col: str) -> str:
    zone = f"regexp_extract({col}, '{_ISO}', 5)"
    norm_zone = (f"CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' "
                 f"WHEN length({zone}) = 3 THEN {zone} || ':00' "
                 f"WHEN length({zone}) = 5 THEN substr({zone}, 1, 3) || ':' || substr({zone}, 4, 2) "
                 f"ELSE {zone} END")
    sec = f"regexp_extract({col}, '{_ISO}', 3)"
    text = (f"regexp_extract({col}, '{_ISO}', 1) || ' ' || regexp_extract({col}, '{_ISO}', 2) || "
            f"(CASE WHEN {sec} = '' THEN ':00' ELSE {sec} END) || "
            f"substr(regexp_extract({col}, '{_ISO}', 4), 1, 7) || ({norm_zone})")
    return f"(CASE WHEN regexp_matches({col}, '{_ISO}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def _party_key(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS BIGINT) END)"


_WINDOW = ("{ts} >= TIMESTAMPTZ '2026-04-01 00:00:00+00:00' AND {ts} < TIMESTAMPTZ '2026-05-01 00:00:00+00:00'")


def _in_window(col: str) -> str:
    return _WINDOW.format(ts=_event_ts(col))


WINDOWED_RECORDS = f"""
windowed AS (
  SELECT * FROM usage_records WHERE {_in_window('timestamp')}
)"""

PARTY_TOTALS = WINDOWED_RECORDS + """,
party_totals AS (
  SELECT record_type,
         CASE record_type WHEN 1 THEN caller_id WHEN 2 THEN sender_id WHEN 3 THEN user_id END AS party,
         count(*) AS record_count,
         sum(duration_sec) AS total_duration,
         sum(CAST(data_volume_mb AS DECIMAL(18,2))) AS total_volume
  FROM windowed WHERE record_type IN (1, 2, 3)
  GROUP BY ALL
)"""

# Accepted catalog, one row per rate, and one row per price band.
CATALOG = """
dedup AS (SELECT DISTINCT * FROM rate_plans),
tier_rows AS (
  SELECT d.ratePlanId, i AS rate_index, j AS tier_idx, d.productRates[i + 1].tieredPricing[j + 1] AS t
  FROM dedup d, range(0, coalesce(len(d.productRates), 0)) r(i),
       range(0, coalesce(len(d.productRates[i + 1].tieredPricing), 0)) u(j)
),
bad_plans AS (
  SELECT DISTINCT ratePlanId FROM tier_rows WHERE t IS NULL OR t.upToUnits IS NULL OR t.upToUnits < 0
),
accepted AS (
  SELECT * FROM dedup WHERE ratePlanId NOT IN (SELECT ratePlanId FROM bad_plans)
  QUALIFY count(*) OVER (PARTITION BY ratePlanId) = 1
),
rates AS (
  SELECT a.ratePlanId, i AS rate_index, a.productRates[i + 1] AS r
  FROM accepted a, range(0, coalesce(len(a.productRates), 0)) x(i)
),
sorted_tiers AS (
  SELECT t.ratePlanId, t.rate_index,
         row_number() OVER w AS band,
         count(*) OVER (PARTITION BY t.ratePlanId, t.rate_index) AS n_bands,
         lag(t.t.upToUnits) OVER w AS prev_bound,
         t.t.upToUnits AS bound, t.t.pricePerUnit AS tier_price
  FROM tier_rows t WHERE t.ratePlanId IN (SELECT ratePlanId FROM accepted)
  WINDOW w AS (PARTITION BY t.ratePlanId, t.rate_index ORDER BY t.t.upToUnits, t.tier_idx)
),
bands AS (
  SELECT s.ratePlanId, s.rate_index, s.band, r.r.serviceType AS serviceType,
         coalesce(r.r.freeUnitsPerCycle, 0) AS free_units,
         CAST(coalesce(s.prev_bound, 0) AS BIGINT) AS lower_units,
         CAST(CASE WHEN s.band = s.n_bands THEN NULL ELSE s.bound END AS BIGINT) AS upper_units,
         CAST(round(CAST(s.tier_price AS DECIMAL(38,18)), 6) AS DECIMAL(12,6)) AS price
  FROM sorted_tiers s JOIN rates r USING (ratePlanId, rate_index)
  UNION ALL
  SELECT ratePlanId, rate_index, 1, r.serviceType, coalesce(r.freeUnitsPerCycle, 0), 0, NULL,
         CAST(round(CAST(coalesce(r.unitPrice, 0) AS DECIMAL(38,18)), 6) AS DECIMAL(12,6))
  FROM rates WHERE coalesce(len(r.tieredPricing), 0) = 0
)"""


def _bills(records_cte: str, minutes: bool = False) -> str:
    """CTEs ending in ``bills`` (and ``lines``) from a CTE named ``recs`` of in-window records."""
    if minutes:
        # Exact decimal minutes with twelve places, half away from zero.
        voice_units = ("CAST(CAST(CASE WHEN coalesce(u.voice, 0) >= 0 "
                       "THEN (CAST(coalesce(u.voice, 0) AS HUGEINT) * 2000000000000 + 60) // 120 "
                       "ELSE -((CAST(-u.voice AS HUGEINT) * 2000000000000 + 60) // 120) END AS DECIMAL(24,0)) "
                       "* CAST('0.000000000001' AS DECIMAL(13,12)) AS DECIMAL(24,12))")
    else:
        voice_units = "CAST(coalesce(u.voice, 0) AS DECIMAL(24,12))"
    return records_cte + "," + CATALOG + f""",
usage AS (
  SELECT {_party_key("CASE record_type WHEN 1 THEN caller_id WHEN 2 THEN sender_id WHEN 3 THEN user_id END")}
           AS customer_id,
         sum(duration_sec) FILTER (WHERE record_type = 1) AS voice,
         count(*) FILTER (WHERE record_type = 2) AS sms,
         sum(CAST(data_volume_mb AS DECIMAL(18,2))) FILTER (WHERE record_type = 3) AS data
  FROM recs WHERE record_type IN (1, 2, 3)
  GROUP BY 1 HAVING customer_id IS NOT NULL
),
cu AS (
  SELECT s.customer_id, s.customerName, s.subscriptionType, {_party_key("s.ratePlanId")} AS plan_key,
         {voice_units} AS voice_units,
         coalesce(u.voice, 0) AS voice_seconds,
         coalesce(u.sms, 0) AS sms_usage,
         CAST(coalesce(u.data, 0) AS DECIMAL(24,12)) AS data_units,
         coalesce(u.data, 0) AS data_usage
  FROM subscribers s LEFT JOIN usage u ON u.customer_id = s.customer_id
),
lines AS (
  SELECT cu.customer_id, r.rate_index, r.r.serviceType AS service_type,
         CAST(greatest(0, CASE r.r.serviceType WHEN 1 THEN cu.voice_units WHEN 2 THEN CAST(cu.sms_usage AS DECIMAL(24,12))
                         ELSE cu.data_units END - coalesce(r.r.freeUnitsPerCycle, 0)) AS DECIMAL(24,12)) AS chargeable,
         r.ratePlanId
  FROM cu JOIN rates r ON r.ratePlanId = cu.plan_key
  WHERE r.r.serviceType IN (1, 2, 3)
),
line_charges AS (
  SELECT l.customer_id, l.rate_index, l.service_type, l.chargeable,
         sum(CAST(greatest(0, least(l.chargeable, coalesce(CAST(b.upper_units AS DECIMAL(24,12)), l.chargeable))
                              - CAST(b.lower_units AS DECIMAL(24,12))) AS DECIMAL(24,12)) * b.price) AS charge
  FROM lines l JOIN bands b ON b.ratePlanId = l.ratePlanId AND b.rate_index = l.rate_index
  GROUP BY ALL
),
per_service AS (
  SELECT customer_id, service_type, arg_max(charge, rate_index) AS charge, arg_max(chargeable, rate_index) AS chargeable
  FROM line_charges GROUP BY ALL
),
totals AS (SELECT customer_id, sum(charge) AS total FROM line_charges GROUP BY ALL),
bills AS (
  SELECT cu.customer_id, cu.customerName, cu.subscriptionType,
         CAST(coalesce(t.total, 0) AS DOUBLE) AS total_charge,
         CAST(coalesce(v.charge, 0) AS DOUBLE) AS voice_charge,
         CAST(coalesce(s.charge, 0) AS DOUBLE) AS sms_charge,
         CAST(coalesce(d.charge, 0) AS DOUBLE) AS data_charge,
         {"CAST(cu.voice_units AS DOUBLE)" if minutes else "CAST(cu.voice_seconds AS BIGINT)"} AS voice_usage,
         CAST(cu.sms_usage AS BIGINT) AS sms_usage,
         CAST(cu.data_usage AS DOUBLE) AS data_usage
  FROM cu
  LEFT JOIN totals t ON t.customer_id = cu.customer_id
  LEFT JOIN per_service v ON v.customer_id = cu.customer_id AND v.service_type = 1
  LEFT JOIN per_service s ON s.customer_id = cu.customer_id AND s.service_type = 2
  LEFT JOIN per_service d ON d.customer_id = cu.customer_id AND d.service_type = 3
)"""


BILLS = "WITH " + _bills(WINDOWED_RECORDS + ",\nrecs AS (SELECT * FROM windowed)")

# -- usage totals ---------------------------------------------------------------

USAGE_TOTALS_RUN = "WITH " + PARTY_TOTALS + """
SELECT CASE record_type WHEN 1 THEN 'voice' WHEN 2 THEN 'sms' ELSE 'data' END AS service, party, record_count,
       CAST(CASE record_type WHEN 1 THEN total_duration WHEN 2 THEN record_count ELSE total_volume END AS DOUBLE)
         AS usage
FROM party_totals"""

VOICE_TOTAL_DURATION = "WITH " + PARTY_TOTALS + """
SELECT party AS caller_id, CAST(total_duration AS BIGINT) AS total_duration FROM party_totals WHERE record_type = 1"""

VOICE_CALL_COUNT = "WITH " + PARTY_TOTALS + """
SELECT party AS caller_id, record_count AS count FROM party_totals WHERE record_type = 1"""

SMS_MESSAGE_COUNT = "WITH " + PARTY_TOTALS + """
SELECT party AS sender_id, record_count AS count FROM party_totals WHERE record_type = 2"""

DATA_TOTAL_VOLUME = "WITH " + PARTY_TOTALS + """
SELECT party AS user_id, CAST(total_volume AS DOUBLE) AS total_data_mb FROM party_totals WHERE record_type = 3"""

WINDOW_RECORD_COUNTS = "WITH " + WINDOWED_RECORDS + """
SELECT record_type, count(*) AS n FROM windowed GROUP BY record_type"""

USAGE_LEADERBOARD = "WITH " + PARTY_TOTALS + """,
long AS (
  SELECT CASE record_type WHEN 1 THEN 'voice' WHEN 2 THEN 'sms' ELSE 'data' END AS service, party,
         CAST(CASE record_type WHEN 1 THEN total_duration WHEN 2 THEN record_count ELSE total_volume END AS DOUBLE)
           AS usage
  FROM party_totals
)
SELECT service,
       CAST(row_number() OVER (PARTITION BY service ORDER BY usage DESC NULLS LAST, party ASC NULLS LAST) AS INTEGER)
         AS position,
       party, usage
FROM long"""

# -- rating and bills ----------------------------------------------------------------

CUSTOMER_USAGE = "WITH " + _bills(WINDOWED_RECORDS + ",\nrecs AS (SELECT * FROM windowed)") + """
SELECT cu.customer_id, s.ratePlanId, CAST(cu.voice_seconds AS BIGINT) AS voice_usage,
       CAST(cu.sms_usage AS BIGINT) AS sms_usage, CAST(cu.data_usage AS DOUBLE) AS data_usage
FROM cu JOIN subscribers s USING (customer_id)"""

MONTHLY_BILLING_RUN = BILLS + "\nSELECT * FROM bills"

MONTHLY_BILLING_MINUTES = ("WITH " + _bills(WINDOWED_RECORDS + ",\nrecs AS (SELECT * FROM windowed)", minutes=True)
                           + "\nSELECT * FROM bills")

SERVICE_CHARGES = BILLS + """,
services AS (SELECT * FROM (VALUES (1, 'voice'), (2, 'sms'), (3, 'data')) v(service_type, service))
SELECT cu.customer_id, sv.service,
       CAST(CASE sv.service_type WHEN 1 THEN cu.voice_seconds WHEN 2 THEN cu.sms_usage ELSE cu.data_usage END AS DOUBLE)
         AS usage,
       CAST(p.chargeable AS DOUBLE) AS chargeable,
       CAST(coalesce(p.charge, 0) AS DOUBLE) AS charge
FROM cu CROSS JOIN services sv
LEFT JOIN per_service p ON p.customer_id = cu.customer_id AND p.service_type = sv.service_type"""

# Units of a record and the part of them that falls into band b, once the free units are used up.
_UNITS = "CASE record_type WHEN 1 THEN coalesce(duration_sec, 0) WHEN 2 THEN 1 ELSE coalesce(data_volume_mb, 0) END"


def _in_band(units: str) -> str:
    chargeable = f"greatest(0, {units} - b.free_units)"
    return f"greatest(0, least({chargeable}, coalesce(b.upper_units, {chargeable})) - b.lower_units)"


ITEMISED_BILLS = "WITH " + WINDOWED_RECORDS + "," + CATALOG + f""",
items AS (
  SELECT doc_id, {_party_key("CASE record_type WHEN 1 THEN caller_id WHEN 2 THEN sender_id WHEN 3 THEN user_id END")}
           AS customer_id, record_type, {_event_ts('timestamp')} AS event_time,
         CASE record_type WHEN 1 THEN callee_id WHEN 2 THEN receiver_id END AS other_party,
         CAST({_UNITS} AS DECIMAL(20,2)) AS units
  FROM windowed WHERE record_type IN (1, 2, 3)
),
running AS (
  SELECT i.*, {_party_key("s.ratePlanId")} AS plan_key,
         CAST(sum(units) OVER (PARTITION BY i.customer_id, record_type ORDER BY event_time, doc_id ROWS UNBOUNDED PRECEDING)
              AS DECIMAL(20,2)) AS running_units
  FROM items i JOIN subscribers s ON s.customer_id = i.customer_id
),
last_bands AS (
  SELECT * FROM bands QUALIFY rate_index = max(rate_index) OVER (PARTITION BY ratePlanId, serviceType)
)
SELECT r.doc_id, r.customer_id, CASE r.record_type WHEN 1 THEN 'voice' WHEN 2 THEN 'sms' ELSE 'data' END AS service,
       r.event_time, r.other_party, CAST(r.units AS DOUBLE) AS units, CAST(r.running_units AS DOUBLE) AS running_units,
       CAST(coalesce(sum(b.price * ({_in_band('r.running_units')} - {_in_band('(r.running_units - r.units)')})), 0) AS DOUBLE)
         AS charge
FROM running r LEFT JOIN last_bands b ON b.ratePlanId = r.plan_key AND b.serviceType = r.record_type
GROUP BY ALL"""

CHEAPEST_PLAN = BILLS + f""",
candidates AS (
  SELECT ratePlanId FROM bands WHERE serviceType IN (1, 2, 3) GROUP BY ratePlanId HAVING count(DISTINCT serviceType) = 3
),
offers AS (
  SELECT cu.customer_id, b.ratePlanId,
         sum(b.price * {_in_band("(CASE b.serviceType WHEN 1 THEN cu.voice_seconds WHEN 2 THEN cu.sms_usage ELSE cu.data_usage END)")})
           AS total
  FROM cu CROSS JOIN bands b JOIN candidates USING (ratePlanId)
  WHERE b.serviceType IN (1, 2, 3) GROUP BY ALL
),
best AS (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY total, ratePlanId) = 1)
SELECT b.customer_id, b.total_charge AS current_total, o.ratePlanId AS best_plan, CAST(o.total AS DOUBLE) AS best_total,
       b.total_charge - CAST(o.total AS DOUBLE) AS saving
FROM bills b LEFT JOIN best o ON o.customer_id = b.customer_id"""

# -- catalog and subscribers -----------------------------------------------------------

RATE_PLAN_CATALOG_LOAD = "WITH " + CATALOG + """
SELECT a.ratePlanId, a.planName, CAST(x.i AS INTEGER) AS rate_index,
       a.productRates[x.i + 1].serviceType AS serviceType,
       CAST(round(CAST(a.productRates[x.i + 1].unitPrice AS DECIMAL(38,18)), 6) AS DOUBLE) AS unit_price,
       a.productRates[x.i + 1].freeUnitsPerCycle AS free_units,
       CAST(coalesce(len(a.productRates[x.i + 1].tieredPricing), 0) AS INTEGER) AS tier_count
FROM accepted a, range(0, coalesce(len(a.productRates), 0)) x(i)
UNION ALL
SELECT ratePlanId, planName, NULL, NULL, NULL, NULL, NULL
FROM accepted WHERE coalesce(len(productRates), 0) = 0"""

RATE_PLAN_TIERS = "WITH " + CATALOG + """
SELECT ratePlanId, CAST(rate_index AS INTEGER) AS rate_index, CAST(band AS INTEGER) AS band, serviceType,
       CAST(free_units AS INTEGER) AS free_units, lower_units, upper_units, CAST(price AS DOUBLE) AS price
FROM bands"""

PRODUCT_LIST = "SELECT productCode, serviceType, unit, rateType FROM products"

CUSTOMER_DIRECTORY = ("SELECT customer_id, customerName, subscriptionType, ratePlanId, activationDate, status, "
                      "regionOrZone FROM subscribers")

CUSTOMER_IDS = "SELECT customer_id FROM subscribers"

SUBSCRIBER_UPSERT = """
WITH latest AS (
  SELECT * FROM subscriber_updates QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
)
SELECT customer_id, customerName, subscriptionType, ratePlanId, activationDate, status, regionOrZone FROM latest
UNION ALL
SELECT customer_id, customerName, subscriptionType, ratePlanId, activationDate, status, regionOrZone
FROM subscribers WHERE customer_id NOT IN (SELECT customer_id FROM latest)"""

# -- reports -----------------------------------------------------------------------

DASHBOARD_KPIS = BILLS + """,
subs AS (SELECT count(*) AS total, count(*) - count(*) FILTER (WHERE subscriptionType = 'prepaid') AS postpaid
         FROM subscribers),
money AS (SELECT CAST(coalesce(sum(CAST(total_charge AS DECIMAL(38,12))), 0) AS DOUBLE) AS revenue,
                 CAST(sum(CAST(voice_usage AS DECIMAL(38,0))) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS voice_mean,
                 CAST(sum(CAST(data_usage AS DECIMAL(38,2))) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS data_mean,
                 count(*) AS n
          FROM bills),
ranked AS (
  SELECT CAST(voice_usage AS DOUBLE) AS v, CAST(data_usage AS DOUBLE) AS d,
         row_number() OVER (ORDER BY voice_usage, customer_id) - 1 AS rv,
         row_number() OVER (ORDER BY data_usage, customer_id) - 1 AS rd
  FROM bills
),
med AS (
  SELECT
    max(v) FILTER (WHERE rv = floor((m.n - 1) * 0.5)) AS v_lo, max(v) FILTER (WHERE rv = ceil((m.n - 1) * 0.5)) AS v_hi,
    max(d) FILTER (WHERE rd = floor((m.n - 1) * 0.5)) AS d_lo, max(d) FILTER (WHERE rd = ceil((m.n - 1) * 0.5)) AS d_hi,
    (m.n - 1) * 0.5 - floor((m.n - 1) * 0.5) AS f
  FROM ranked, money m GROUP BY m.n
)
SELECT subs.total AS total_customers, subs.postpaid AS postpaid_customers, money.revenue,
       CASE WHEN subs.total > 0 THEN money.revenue / CAST(subs.total AS DOUBLE) END AS revenue_per_customer,
       money.voice_mean, med.v_lo + med.f * (med.v_hi - med.v_lo) AS voice_median,
       money.data_mean, med.d_lo + med.f * (med.d_hi - med.d_lo) AS data_median
FROM subs, money LEFT JOIN med ON true"""

BILL_DETAIL = BILLS + """
SELECT CAST(row_number() OVER (ORDER BY total_charge DESC, customer_id) AS INTEGER) AS position,
       customer_id, customerName, subscriptionType,
       format('{:,.2f}', total_charge) AS total_text,
       format('{:,.0f}', CAST(voice_usage AS DOUBLE)) AS voice_text,
       format('{:,.0f}', CAST(sms_usage AS DOUBLE)) AS sms_text,
       format('{:,.2f}', data_usage) AS data_text
FROM bills"""

TOP_CUSTOMERS = BILLS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_charge DESC, customer_id) AS INTEGER) AS position,
         customer_id, customerName, total_charge FROM bills
) WHERE position <= 5"""

BILLS_FOR_PLAN = BILLS + """
SELECT b.* FROM bills b WHERE b.customer_id IN (SELECT customer_id FROM subscribers WHERE ratePlanId = '3')"""

SUBSCRIPTION_MIX = """
SELECT subscriptionType, count(*) AS n,
       round(count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM subscribers WHERE subscriptionType IS NOT NULL), 6)
         AS share
FROM subscribers WHERE subscriptionType IS NOT NULL GROUP BY subscriptionType"""

RATE_PLAN_MIX = """
SELECT 'Plan ' || ratePlanId AS label, count(*) AS n,
       round(count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM subscribers WHERE ratePlanId IS NOT NULL), 6) AS share
FROM subscribers WHERE ratePlanId IS NOT NULL GROUP BY ratePlanId"""

PLAN_AVG_REVENUE = BILLS + """
SELECT s.ratePlanId, count(*) AS customers,
       round(CAST(sum(CAST(b.total_charge AS DECIMAL(38,12))) AS DOUBLE) / CAST(count(b.total_charge) AS DOUBLE), 6)
         AS avg_revenue
FROM subscribers s LEFT JOIN bills b USING (customer_id)
WHERE s.ratePlanId IS NOT NULL GROUP BY s.ratePlanId"""

INVALID_BY_SERVICE = """
SELECT v.service, (SELECT count(*) FROM rejected_records r WHERE r.record_type = v.t) AS n
FROM (VALUES ('Voice', 1), ('SMS', 2), ('Data', 3)) v(service, t)"""

INVALID_RATE = BILLS + """,
svc AS (SELECT * FROM (VALUES ('Voice', 1), ('SMS', 2), ('Data', 3)) v(service, t)),
counts AS (
  SELECT svc.service,
         (SELECT count(*) FROM rejected_records r WHERE r.record_type = svc.t) AS rejects,
         (SELECT count(*) FROM usage_records u WHERE u.record_type = svc.t) AS stored,
         (SELECT count(*) FROM bills) AS n_bills
  FROM svc
)
SELECT service, rejects,
       CASE WHEN rejects = 0 THEN 0.0 WHEN n_bills = 0 THEN NULL ELSE round(rejects * 100.0 / n_bills, 6) END
         AS pct_of_bills,
       CASE WHEN rejects + stored = 0 THEN NULL ELSE round(rejects * 100.0 / (rejects + stored), 6) END
         AS pct_of_records
FROM counts"""

REVENUE_BY_SERVICE = BILLS + """
SELECT 'Voice' AS service, CAST(coalesce(sum(CAST(voice_charge AS DECIMAL(38,12))), 0) AS DOUBLE) AS revenue FROM bills
UNION ALL
SELECT 'SMS', CAST(coalesce(sum(CAST(sms_charge AS DECIMAL(38,12))), 0) AS DOUBLE) FROM bills
UNION ALL
SELECT 'Data', CAST(coalesce(sum(CAST(data_charge AS DECIMAL(38,12))), 0) AS DOUBLE) FROM bills"""

_USAGE_LONG = """,
usage_long AS (
  SELECT customer_id, customerName, 'Voice' AS service, CAST(voice_usage AS DOUBLE) AS usage FROM bills
  UNION ALL SELECT customer_id, customerName, 'SMS', CAST(sms_usage AS DOUBLE) FROM bills
  UNION ALL SELECT customer_id, customerName, 'Data', CAST(data_usage AS DOUBLE) FROM bills
)"""

USAGE_LONG = BILLS + _USAGE_LONG + "\nSELECT * FROM usage_long"

_DISTRIBUTION = _USAGE_LONG + """,
ranked AS (
  SELECT service, usage, row_number() OVER (PARTITION BY service ORDER BY usage, customer_id) - 1 AS rk,
         count(*) OVER (PARTITION BY service) AS n
  FROM usage_long
),
probs AS (SELECT * FROM (VALUES ('q1', 0.25), ('median', 0.5), ('q3', 0.75)) v(q, p)),
targets AS (
  SELECT DISTINCT r.service, r.n, probs.q,
         least(greatest(r.n * probs.p - 0.5, 0.0), r.n - 1.0) AS h
  FROM ranked r, probs
),
qv AS (
  SELECT t.service, t.n, t.q,
         lo.usage + (t.h - floor(t.h)) * (hi.usage - lo.usage) AS value
  FROM targets t
  JOIN ranked lo ON lo.service = t.service AND lo.rk = floor(t.h)
  JOIN ranked hi ON hi.service = t.service AND hi.rk = ceil(t.h)
),
quart AS (
  SELECT service, n, max(value) FILTER (WHERE q = 'q1') AS q1, max(value) FILTER (WHERE q = 'median') AS median,
         max(value) FILTER (WHERE q = 'q3') AS q3
  FROM qv GROUP BY service, n
),
dist AS (
  SELECT q.service, q.n, q.q1, q.median, q.q3,
         (SELECT min(usage) FROM usage_long u WHERE u.service = q.service AND u.usage >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low,
         (SELECT max(usage) FROM usage_long u WHERE u.service = q.service AND u.usage <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high
  FROM quart q
)"""

USAGE_DISTRIBUTION = BILLS + _DISTRIBUTION + """
SELECT service, n, round(q1, 6) AS q1, round(median, 6) AS median, round(q3, 6) AS q3, round(low, 6) AS low,
       round(high, 6) AS high
FROM dist"""

USAGE_OUTLIERS = BILLS + _DISTRIBUTION + """
SELECT u.customer_id, u.customerName, u.service, u.usage
FROM usage_long u JOIN dist d USING (service)
WHERE u.usage < round(d.low, 6) OR u.usage > round(d.high, 6)"""

INVOICE_RUN = BILLS + """
SELECT substr(sha256(CAST(customer_id AS VARCHAR) || '|2026-04'), 1, 24) AS invoice_id,
       CAST(customer_id AS VARCHAR) AS customer_id, customerName AS customer_name,
       subscriptionType AS subscription_type, '2026-05-01' AS billing_date,
       {'total': total_charge, 'voice': voice_charge, 'sms': sms_charge, 'data': data_charge} AS charges,
       {'voice_minutes': voice_usage, 'sms_count': sms_usage, 'data_mb': data_usage} AS usage,
       'invoice_' || substr(sha256(CAST(customer_id AS VARCHAR) || '|2026-04'), 1, 24) || '.html' AS html_object,
       'invoice_' || substr(sha256(CAST(customer_id AS VARCHAR) || '|2026-04'), 1, 24) || '.pdf' AS pdf_object
FROM bills"""

REPEATED_USAGE_AUDIT = """
SELECT min(doc_id) AS first_doc_id, count(*) AS copies, record_type, "timestamp",
       CASE record_type WHEN 1 THEN caller_id WHEN 2 THEN sender_id WHEN 3 THEN user_id END AS billed_party,
       (count(*) - 1) * CASE record_type WHEN 1 THEN duration_sec::DOUBLE WHEN 2 THEN 1.0::DOUBLE
                                         WHEN 3 THEN data_volume_mb END AS extra_usage
FROM usage_records
GROUP BY record_type, "timestamp", caller_id, callee_id, duration_sec, sender_id, receiver_id, user_id,
         data_volume_mb, session_duration_sec, cell_id, technology
HAVING count(*) > 1
"""

ALL = {
    "usage_totals_run": USAGE_TOTALS_RUN,
    "voice_total_duration": VOICE_TOTAL_DURATION,
    "voice_call_count": VOICE_CALL_COUNT,
    "sms_message_count": SMS_MESSAGE_COUNT,
    "data_total_volume": DATA_TOTAL_VOLUME,
    "window_record_counts": WINDOW_RECORD_COUNTS,
    "usage_leaderboard": USAGE_LEADERBOARD,
    "customer_usage": CUSTOMER_USAGE,
    "monthly_billing_run": MONTHLY_BILLING_RUN,
    "monthly_billing_minutes": MONTHLY_BILLING_MINUTES,
    "service_charges": SERVICE_CHARGES,
    "dashboard_kpis": DASHBOARD_KPIS,
    "bill_detail": BILL_DETAIL,
    "top_customers": TOP_CUSTOMERS,
    "bills_for_plan": BILLS_FOR_PLAN,
    "subscription_mix": SUBSCRIPTION_MIX,
    "rate_plan_mix": RATE_PLAN_MIX,
    "plan_avg_revenue": PLAN_AVG_REVENUE,
    "invalid_by_service": INVALID_BY_SERVICE,
    "invalid_rate": INVALID_RATE,
    "revenue_by_service": REVENUE_BY_SERVICE,
    "usage_long": USAGE_LONG,
    "usage_distribution": USAGE_DISTRIBUTION,
    "usage_outliers": USAGE_OUTLIERS,
    "repeated_usage_audit": REPEATED_USAGE_AUDIT,
    "itemised_bills": ITEMISED_BILLS,
    "cheapest_plan": CHEAPEST_PLAN,
}
