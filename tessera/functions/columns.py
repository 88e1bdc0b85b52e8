"""Scalar column expressions.

Time helpers work on epoch microseconds, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
        second: int = 0) -> datetime:
    """A UTC wall-clock time as an aware datetime; as a literal it is that instant whatever the
    session zone."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def time_range(c: Column | str, start, end) -> Column:
    """Half-open range ``start <= c < end`` (bounds are Columns or aware datetimes)."""
    c = _col(c)
    return (c >= _lit(start)) & (c < _lit(end))


def closed_range(c: Column | str, lo, hi) -> Column:
    """Closed range ``lo <= c <= hi``."""
    return _col(c).between(_lit(lo), _lit(hi))


def is_number(c: Column | str) -> Column:
    """Not null and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def greater(c: Column | str, bound: float) -> Column:
    """``c > bound`` where NaN fails (Spark orders NaN above every number)."""
    c = _col(c)
    return (c > bound) & ~F.isnan(c)


def valid_price(c: Column | str) -> Column:
    """Price that is present and positive."""
    return greater(c, 0.0) & _col(c).isNotNull()


def truncate_micros(c: Column | str, unit_micros: int) -> Column:
    """Timestamp truncated to a whole number of ``unit_micros`` since the epoch (UTC)."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour holding ``c``."""
    return truncate_micros(c, MICROS_PER_HOUR)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Timestamp of UTC midnight at the start of date ``d``."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both ends truncated to the minute,
    then subtracted (10:00:59 to 10:01:00 is 1). Null in, null out."""
    def minute_index(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(MICROS_PER_MINUTE))
    return minute_index(_col(end)) - minute_index(_col(start))


def parse_utc_text(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss z") -> Column:
    """Text with a zone suffix (``2024-01-20 13:05:09 UTC``) to an instant; unparseable gives null."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def parse_day_first(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; text that is not such a date (``31/02/2024``) gives null."""
    return F.try_to_date(_col(c), "dd/MM/yyyy")


def price_range(c: Column | str) -> Column:
    """Smallest power of ten at or above a positive price, as plain decimal text:
    0.05 -> '0.1', 1 -> '1', 100 -> '100', 100.01 -> '1000'."""
    k = F.ceil(F.log10(_col(c))).cast("int")
    return (F.when(k >= 0, F.concat(F.lit("1"), F.repeat(F.lit("0"), k)))
            .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -k - 1), F.lit("1"))))


def first_segment(c: Column | str, sep: str = "-") -> Column:
    """Text before the first ``sep``, untrimmed; all of it when there is none."""
    return F.substring_index(_col(c), sep, 1)


def or_empty(c: Column | str) -> Column:
    """Null written as empty text, for templates."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def template(pattern: str, *cols: Column | str) -> Column:
    """Fill a ``%s`` template; nulls become empty text."""
    return F.format_string(pattern, *[or_empty(c) for c in cols])


def strip(c: Column | str) -> Column:
    """Remove outer white space of every kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clip(c: Column | str, n: int, strip_after: bool = False) -> Column:
    """First ``n`` characters, optionally stripped of outer white space afterwards."""
    head = F.substring(_col(c), 1, n)
    return strip(head) if strip_after else head


def before_marker(c: Column | str, marker: str) -> Column:
    """Text before the first ``marker``, or all of it when the marker is absent."""
    return F.substring_index(_col(c), marker, 1)


def parse_yes_no(c: Column | str) -> Column:
    """True only when the stripped, lower-cased reply without ',', '.' and ';' starts with the word
    'yes'; a null or unexpected reply is false."""
    cleaned = F.translate(F.lower(strip(c)), ",.;", "")
    return F.coalesce(F.substring_index(cleaned, " ", 1) == F.lit("yes"), F.lit(False))


def first_or(arr: Column | str, default: str) -> Column:
    """First element of an array, or ``default`` when the array is empty or the element null."""
    return F.coalesce(F.get(_col(arr), 0), F.lit(default))


def keep_categories(c: Column | str, allowed: list[str], other: str = "unknown") -> Column:
    """Values outside an allow-list (case-sensitive) become ``other``."""
    c = _col(c)
    return F.when(c.isin(allowed), c).otherwise(F.lit(other))


def money_round(c: Column | str, scale: int = 2) -> Column:
    """Exact decimal rounding (half away from zero) of a double, returned as double."""
    return F.round(_col(c).cast("decimal(38,10)"), scale).cast("double")


def decimal_sum(c: Column | str, scale: int = 2) -> Column:
    """Exact decimal sum of a double column, rounded half away from zero, as double."""
    return F.round(F.sum(_col(c).cast("decimal(28,10)")), scale).cast("double")


def seeded_unit_hash(seed: int | str, *cols: Column | str) -> Column:
    """Deterministic value in [0, 1) from a seed and key columns: the first eight hex digits of
    md5('seed:key') over 16^8. Independent of row order and partitioning."""
    key = F.concat_ws(":", F.lit(str(seed)), *[or_empty(c) for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") / F.lit(float(16 ** 8))
