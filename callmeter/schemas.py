"""Explicit schemas of the stored tables and of the CDR variants."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw messages as the broker delivers them: one JSON text per message.
CDR_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("broker_ts", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

# Stored usage documents: the union of the three CDR variants.  Fields that do
# not belong to a record's variant are null.
USAGE_RECORDS = T.StructType([
    T.StructField("doc_id", T.StringType(), False),
    T.StructField("record_type", T.IntegerType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("caller_id", T.StringType(), True),
    T.StructField("callee_id", T.StringType(), True),
    T.StructField("duration_sec", T.IntegerType(), True),
    T.StructField("sender_id", T.StringType(), True),
    T.StructField("receiver_id", T.StringType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("data_volume_mb", T.DoubleType(), True),
    T.StructField("session_duration_sec", T.IntegerType(), True),
    T.StructField("cell_id", T.StringType(), True),
    T.StructField("technology", T.StringType(), True),
])

REJECTED_RECORDS = USAGE_RECORDS

SUBSCRIBER_FIELDS = [
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customerName", T.StringType(), True),
    T.StructField("subscriptionType", T.StringType(), True),
    T.StructField("ratePlanId", T.StringType(), True),
    T.StructField("activationDate", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("regionOrZone", T.StringType(), True),
]
SUBSCRIBERS = T.StructType(SUBSCRIBER_FIELDS)
SUBSCRIBER_COLUMNS = [f.name for f in SUBSCRIBER_FIELDS]

SUBSCRIBER_UPDATES = T.StructType(
    [T.StructField("change_id", T.LongType(), False)]
    + SUBSCRIBER_FIELDS
    + [T.StructField("changed_at", T.TimestampType(), False)]
)

PRODUCTS = T.StructType([
    T.StructField("productCode", T.IntegerType(), False),
    T.StructField("serviceType", T.StringType(), True),
    T.StructField("unit", T.StringType(), True),
    T.StructField("rateType", T.StringType(), True),
])

TIER = T.StructType([
    T.StructField("upToUnits", T.IntegerType(), True),
    T.StructField("pricePerUnit", T.DoubleType(), True),
])
PRODUCT_RATE = T.StructType([
    T.StructField("serviceType", T.IntegerType(), True),
    T.StructField("unitPrice", T.DoubleType(), True),
    T.StructField("freeUnitsPerCycle", T.IntegerType(), True),
    T.StructField("tieredPricing", T.ArrayType(TIER, True), True),
])
RATE_PLANS = T.StructType([
    T.StructField("ratePlanId", T.LongType(), False),
    T.StructField("planName", T.StringType(), True),
    T.StructField("productRates", T.ArrayType(PRODUCT_RATE, True), True),
])

TABLE_SCHEMAS = {
    "cdr_messages": CDR_MESSAGES,
    "usage_records": USAGE_RECORDS,
    "rejected_records": REJECTED_RECORDS,
    "subscribers": SUBSCRIBERS,
    "subscriber_updates": SUBSCRIBER_UPDATES,
    "products": PRODUCTS,
    "rate_plans": RATE_PLANS,
}

# The three CDR variants, in the order their fields are encoded.  The topic a
# message arrives on picks its variant.
VOICE, SMS, DATA = 1, 2, 3
VARIANT_TOPICS = {
    "voice-calls": VOICE,
    "SMS-messages": SMS,
    "Data-session-usage": DATA,
}
VARIANT_FIELDS = {
    VOICE: ["record_type", "timestamp", "caller_id", "callee_id", "duration_sec", "cell_id", "technology"],
    SMS: ["record_type", "timestamp", "sender_id", "receiver_id", "cell_id", "technology"],
    DATA: ["record_type", "timestamp", "user_id", "data_volume_mb", "session_duration_sec", "cell_id",
           "technology"],
}
# Billed party and other party of each variant.
BILLED_PARTY = {VOICE: "caller_id", SMS: "sender_id", DATA: "user_id"}
OTHER_PARTY = {VOICE: "callee_id", SMS: "receiver_id", DATA: None}
SERVICE_NAMES = {VOICE: "voice", SMS: "sms", DATA: "data"}
SERVICE_LABELS = {VOICE: "Voice", SMS: "SMS", DATA: "Data"}
