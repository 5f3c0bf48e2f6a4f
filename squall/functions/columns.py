"""Scalar column expressions, all built-in Spark functions (codegen, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.schemas import HIGH_RISK_EVENTS, MEDIUM_RISK_EVENTS

# ISO-8601 date-time in UTC: 'T' or a space between date and time, an
# optional fraction and an optional 'Z' or '+00:00' suffix.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$"


def event_time_from_text(text: Column) -> Column:
    """Parse offset-free or UTC-suffixed ISO-8601 text into a timestamp.

    Text outside the ISO shape (a bare epoch number, a year alone, 'nope')
    and impossible dates give null instead of failing the job.  The session
    time zone must be UTC for offset-free text to be read as UTC.
    """
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text))


def pseudonym(sensor_id: Column, rounds: int = 1) -> Column:
    """Lower-case hex SHA-256 of the id's UTF-8 bytes, applied `rounds` times.

    Null stays null.  One round is what every output of this library carries.
    """
    out = sensor_id
    for _ in range(rounds):
        out = F.sha2(out, 256)
    return out


def risk_level(event: Column) -> Column:
    """HIGH for cyclone, flood and storm, MEDIUM for heatwave, LOW otherwise.

    Unknown labels and null read as LOW; confidence plays no part.
    """
    return (
        F.when(event.isin(*HIGH_RISK_EVENTS), F.lit("HIGH"))
        .when(event.isin(*MEDIUM_RISK_EVENTS), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def round_confidence(score: Column, digits: int = 3) -> Column:
    """Round a classifier score, halves to even."""
    return F.bround(score, digits)


def format_double(value: Column) -> Column:
    """Shortest decimal text that reads back as the double (e.g. 0.935, -74.0)."""
    return value.cast("string")


def round2(value: Column) -> Column:
    """Round to 2 decimals on the double, halves to even: rint(x*100)/100."""
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def location_label(lat: Column, lon: Column) -> Column:
    """'40.71, -74.0': both coordinates rounded to 2 decimals, comma-joined."""
    return F.concat(format_double(round2(lat)), F.lit(", "), format_double(round2(lon)))


def usable(value: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


_UNIT_SECONDS = {
    "microsecond": 1e-6,
    "millisecond": 1e-3,
    "second": 1.0,
    "minute": 60.0,
    "hour": 3600.0,
    "day": 86400.0,
    "week": 604800.0,
}


def interval_seconds(interval: str) -> float:
    """Length in seconds of an interval written like '2 minutes' or '1 hour'."""
    amount, _, unit = interval.strip().partition(" ")
    unit = unit.strip().lower()
    if unit.endswith("s"):
        unit = unit[:-1]
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unsupported interval {interval!r}")
    return float(amount) * _UNIT_SECONDS[unit]
