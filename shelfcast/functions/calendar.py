"""Calendar expressions. Dates of instants are taken in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of ``spark.sql.session.timeZone``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def calendar_columns(date: Column | str, fields=("year", "month", "week", "day", "dayofweek",
                                                  "quarter", "is_weekend")) -> dict[str, Column]:
    """Calendar fields of a date: ISO-8601 week paired with the calendar year (so 2021-01-01
    is week 53 of 2021), ``dayofweek`` with Monday 0 to Sunday 6, ``is_weekend`` 1 for
    Saturday and Sunday."""
    d = F.col(date) if isinstance(date, str) else date
    exprs = {
        "year": F.year(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day": F.dayofmonth(d),
        "dayofweek": F.weekday(d),
        "quarter": F.quarter(d),
        "is_weekend": F.when(F.weekday(d) >= 5, 1).otherwise(0),
    }
    return {name: exprs[name].cast("int") for name in fields}


def parse_utc_timestamp(s: Column | str, formats=("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")) -> Column:
    """Parse text as UTC wall time with the first matching format; the whole value must match
    (no trimming). Supported patterns are ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` and
    ``dd/MM/yyyy``; null when none matches or the date does not exist."""
    c = F.col(s) if isinstance(s, str) else s
    parsed = [_parse_one(c, fmt) for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


_FORMAT_REGEX = {
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z", (1, 2, 3, 4, 5, 6)),
    "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})\z", (1, 2, 3, None, None, None)),
    "dd/MM/yyyy": (r"^(\d{2})/(\d{2})/(\d{4})\z", (3, 2, 1, None, None, None)),
}


def _parse_one(c: Column, fmt: str) -> Column:
    if fmt not in _FORMAT_REGEX:
        raise ValueError(f"unsupported time format: {fmt!r}")
    regex, groups = _FORMAT_REGEX[fmt]
    parts = [
        F.regexp_extract(c, regex, g).cast("int") if g else F.lit(0)
        for g in groups
    ]
    ts = F.try_make_timestamp(
        parts[0], parts[1], parts[2], parts[3], parts[4], parts[5].cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(c.rlike(regex), ts)
