"""Timestamp parsing, bounds and rendering as Column expressions.

All timestamps are UTC instants (Spark ``TimestampType`` with the session zone
pinned to UTC).
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time with a mandatory offset; the fraction may be any length.
RFC3339_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_rfc3339(text: Column) -> Column:
    """UTC instant of an RFC 3339 text, or null if it is not one.

    The strict pattern (offset required, up to 23:59) decides validity; Spark's
    native string-to-timestamp cast then converts the local time, from which the
    offset is taken off, since the cast itself accepts offsets up to 18 hours
    only.  A date-only value, a value without offset or an impossible calendar
    date yields null.  Digits beyond microseconds are dropped.
    """
    normal = F.translate(text, "tz ", "TZT")
    local = F.concat(F.substr(normal, F.lit(1), F.length(normal) - 6), F.lit("Z")).try_cast("timestamp")
    ahead = F.substring(normal, -5, 2).try_cast("int") * 60 + F.substring(normal, -2, 2).try_cast("int")
    ahead = F.when(F.substring(normal, -6, 1) == "-", -ahead).otherwise(ahead)
    shifted = F.timestamp_micros(F.unix_micros(local) - ahead.cast("long") * 60_000_000)
    instant = F.when(normal.endswith("Z"), normal.try_cast("timestamp")).otherwise(shifted)
    return F.when(text.rlike(RFC3339_PATTERN), instant)


def fraction_digits(text: Column) -> Column:
    """The fractional-second digits of an RFC 3339 text ('' when absent)."""
    return F.regexp_extract(text, r"\.(\d+)", 1)


def to_millis(ts: Column) -> Column:
    """Truncate to whole milliseconds, the stored precision."""
    return F.date_trunc("millisecond", ts)


def to_second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def to_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def to_minute(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def month_of(ts: Column) -> Column:
    """yyyymm of the UTC date of ``ts``."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def render_rfc3339_ms(ts: Column) -> Column:
    """RFC 3339 in UTC with 'Z'; '.SSS' only when the milliseconds are non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    millis = F.date_format(ts, "SSS")
    return F.when(millis == "000", F.concat(whole, F.lit("Z"))).otherwise(
        F.concat(whole, F.lit("."), millis, F.lit("Z"))
    )


def render_rfc3339_auto(ts: Column, digits: Column) -> Column:
    """RFC 3339 in UTC with 'Z' and the shortest of 0, 3, 6 or 9 fraction digits.

    ``digits`` are the fraction digits as written in the source text, so that
    nanoseconds survive a round trip even though Spark keeps microseconds.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    nine = F.rpad(F.substring(digits, 1, 9), 9, "0")
    frac = (
        F.when(nine == "000000000", F.lit(""))
        .when(F.substring(nine, 4, 6) == "000000", F.concat(F.lit("."), F.substring(nine, 1, 3)))
        .when(F.substring(nine, 7, 3) == "000", F.concat(F.lit("."), F.substring(nine, 1, 6)))
        .otherwise(F.concat(F.lit("."), nine))
    )
    return F.concat(whole, frac, F.lit("Z"))


def as_utc(value) -> datetime:
    """A Python datetime bound as an aware UTC datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def bound(value) -> Column:
    """A query bound: a literal datetime/str, or a Column, truncated to the second."""
    if isinstance(value, Column):
        return to_second(value)
    return to_second(F.lit(as_utc(value)))
