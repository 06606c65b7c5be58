"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text: date, 'T' or a space, time with optional seconds
# and fraction, then 'Z', a numeric offset, or nothing (read as UTC).
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?\z"
)

# A subscriber reference in a CDR: optional sign and decimal digits once the
# surrounding spaces are trimmed.
NUMERIC_ID = r"^[+-]?[0-9]+\z"


def parse_event_time(text: Column) -> Column:
    """Read CDR timestamp text as a UTC instant; null when it is not a valid date-time."""
    t = text
    date = F.regexp_extract(t, ISO_DATETIME, 1)
    hm = F.regexp_extract(t, ISO_DATETIME, 2)
    sec = F.regexp_extract(t, ISO_DATETIME, 3)
    frac = F.substring(F.regexp_extract(t, ISO_DATETIME, 4), 1, 7)
    zone = F.regexp_extract(t, ISO_DATETIME, 5)
    zone = (F.when(zone.isin("", "Z"), F.lit("Z"))
            .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
            .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
            .otherwise(zone))
    sec = F.when(sec == "", F.lit(":00")).otherwise(sec)
    normalized = F.concat(date, F.lit("T"), hm, sec, frac, zone)
    return F.when(t.rlike(ISO_DATETIME), normalized.try_cast("timestamp"))


def subscriber_key(party: Column) -> Column:
    """The numeric subscriber id a CDR party text refers to, or null.

    Spaces around the text are ignored, a leading sign and leading zeros are
    allowed, so ``' 212600000031 '``, ``'+212600000031'`` and
    ``'0212600000031'`` all name subscriber 212600000031.
    """
    trimmed = F.trim(party)
    return F.when(trimmed.rlike(NUMERIC_ID), trimmed.try_cast("bigint"))


def java_round_2(volume: Column) -> Column:
    """Round a volume to two decimals the way the mediation layer always has: floor(v*100+0.5)/100."""
    return F.floor(volume * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)


def utc_instant_text(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-dd'T'HH:mm:ss'Z'`` (whole seconds, UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_instant(value: str | datetime) -> datetime:
    """Parse an ISO-8601 instant given as a parameter (driver side, one value)."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def minus_one_month(as_of: datetime) -> datetime:
    """Start of the trailing month ending at ``as_of``: the same clock time a calendar month earlier.

    When the earlier month is shorter the day is clamped to its last day, so
    31 March gives 29 February in a leap year.
    """
    year, month = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    for day in (as_of.day, 30, 29, 28):
        try:
            return as_of.replace(year=year, month=month, day=min(as_of.day, day))
        except ValueError:
            continue
    raise ValueError(as_of)


def text_date_bounds(start: datetime, end: datetime) -> tuple[str, str]:
    """Date-text range that holds every timestamp text whose instant lies in [start, end).

    A valid text starts with its local date and offsets stay within a day, so
    a two-day margin is safe.  The bounds are plain string literals, which
    the Parquet reader can test against row-group statistics.
    """
    lo = (start - timedelta(days=2)).strftime("%Y-%m-%d")
    hi = (end + timedelta(days=2)).strftime("%Y-%m-%d")
    return lo, hi


def html_escape(text: Column) -> Column:
    """Escape ``& < > " '`` for HTML text and attribute values."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def plain_decimal_text(value: Column, digits: int) -> Column:
    """Half-to-even rounding of a double to ``digits`` places, printed without thousands separators."""
    return F.replace(F.format_number(value, digits), F.lit(","), F.lit(""))


def grouped_decimal_text(value: Column, digits: int) -> Column:
    """Half-to-even rounding to ``digits`` places with a comma every three integer digits."""
    return F.format_number(value, digits)
