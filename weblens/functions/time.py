"""Zone-less log time, calendar buckets and report periods.

Log times are wall-clock text with no zone. They are parsed to
``TIMESTAMP_NTZ`` and bucketed by cutting the timestamp's own string form, so
no session time zone or daylight-saving rule can move a row to another hour
(``date_format``/``date_trunc`` would shift 02:30 inside a DST gap).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# `date` text that reads as a real time: a day, optionally with HH:mm and
# optionally :ss with a fraction. The cast then rejects impossible days/hours.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
LOG_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Report grains, in drill-down order.
GRAINS = ("month", "day", "hour")

# Bucket name -> number of leading characters of the timestamp's string form.
_BUCKET_LENGTH = {"month": 7, "day": 10, "hour": 13, "minute": 16}

# The finer bucket a grain's drill-down and time series group by.
DETAIL_BUCKET = {"month": "day", "day": "hour_detail", "hour": "minute"}
# The bucket of a grain's one-row chart summary.
SUMMARY_BUCKET = {"month": "month", "day": "day", "hour": "hour"}
# Period text length per grain.
PERIOD_LENGTH = {"month": 7, "day": 10, "hour": 13}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(date: Column | str = "date") -> Column:
    """``date`` as a zone-less timestamp when it is a real date or date-time, else NULL.

    Accepted shapes: ``yyyy-MM-dd`` (midnight), ``yyyy-MM-dd HH:mm`` and
    ``yyyy-MM-dd HH:mm:ss[.fraction]``. A time alone, an impossible day such as
    ``2024-02-30`` or hour 24, and any padding give NULL.
    """
    d = _col(date)
    return F.when(d.rlike(LOG_TIME_PATTERN), d.try_cast("timestamp_ntz"))


def log_day(date: Column | str = "date") -> Column:
    """First ten characters of ``date`` when they look like ``dddd-dd-dd``, else NULL.

    This is the partition column of the stored table; it keeps impossible days
    so that a prefix filter on ``date`` can always be answered from it.
    """
    d = _col(date)
    return F.when(d.rlike(LOG_DAY_PATTERN), F.substring(d, 1, 10))


def time_bucket(ts: Column | str, unit: str) -> Column:
    """Wall-clock bucket text of a ``TIMESTAMP_NTZ``.

    ``unit`` is ``month`` (yyyy-MM), ``day`` (yyyy-MM-dd), ``hour``
    (yyyy-MM-dd HH), ``hour_detail`` (yyyy-MM-dd HH:00) or ``minute``
    (yyyy-MM-dd HH:mm). NULL time gives a NULL bucket.
    """
    text = _col(ts).cast("string")
    if unit == "hour_detail":
        return F.concat(F.substring(text, 1, 13), F.lit(":00"))
    if unit not in _BUCKET_LENGTH:
        raise ValueError(f"unknown time bucket {unit!r}")
    return F.substring(text, 1, _BUCKET_LENGTH[unit])


def detail_bucket(ts: Column | str, grain: str) -> Column:
    """Bucket one grain finer than ``grain``: days of a month, hours of a day, minutes of an hour."""
    return time_bucket(ts, DETAIL_BUCKET[grain])


def summary_bucket(ts: Column | str, grain: str) -> Column:
    """Bucket of the whole period at ``grain``."""
    return time_bucket(ts, SUMMARY_BUCKET[grain])


# ---------------------------------------------------------------------------
# Period arguments
# ---------------------------------------------------------------------------

_MONTH_RE = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")
_DAY_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
_HOUR_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3])")


def _is_leap(year: int) -> bool:
    return year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)


def _real_day(year: int, month: int, day: int) -> bool:
    if not 1 <= month <= 12 or day < 1:
        return False
    days = (31, 29 if _is_leap(year) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
    return day <= days[month - 1]


def grain_of(period: str | None) -> str | None:
    """Grain of a period argument: ``month``, ``day``, ``hour`` or None when invalid.

    Strict proleptic-Gregorian check with no clock or zone: ``2024-02-29``
    is a day, ``2023-02-29`` is not. The caller trims the argument first.
    """
    if period is None:
        return None
    if _MONTH_RE.fullmatch(period):
        return "month"
    m = _DAY_RE.fullmatch(period) or _HOUR_RE.fullmatch(period)
    if m and _real_day(int(m.group(1)), int(m.group(2)), int(m.group(3))):
        return "day" if len(period) == 10 else "hour"
    return None


def require_grain(period: str) -> str:
    """``grain_of`` that raises ``ValueError`` for an invalid period."""
    grain = grain_of(period)
    if grain is None:
        raise ValueError(f"invalid period {period!r}: expected yyyy-MM, yyyy-MM-dd or yyyy-MM-dd HH")
    return grain


def period_grain(period: Column | str) -> Column:
    """Column form of :func:`grain_of`: ``month``, ``day``, ``hour`` or NULL."""
    p = _col(period)
    real_day = F.substring(p, 1, 10).try_cast("date").isNotNull()
    return (
        F.when(p.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), F.lit("month"))
        .when(p.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & real_day, F.lit("day"))
        .when(p.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])\z") & real_day, F.lit("hour"))
    )


def _grain(grain: Column | str) -> Column:
    """A grain given as a literal name or as a column."""
    return F.lit(grain) if isinstance(grain, str) and grain in GRAINS else _col(grain)


def axis_label(datetime: Column | str, grain: Column | str) -> Column:
    """Chart axis label of a time-series bucket: ``dd``, ``HH`` or ``HH:mm`` by grain."""
    d, g = _col(datetime), _grain(grain)
    return (
        F.when(g == "month", F.substring(d, 9, 2))
        .when(g == "day", F.substring(d, 12, 2))
        .when(g == "hour", F.substring(d, 12, 5))
    )


def drill_period(datetime: Column | str, grain: Column | str) -> Column:
    """Period a drill-down row's link opens: its day, its hour, or (at hour grain) back to its day."""
    d, g = _col(datetime), _grain(grain)
    return (
        F.when(g == "month", F.substring(d, 1, 10))
        .when(g == "day", F.substring(d, 1, 13))
        .when(g == "hour", F.substring(d, 1, 10))
    )


def period_title(datetime: Column | str, grain: Column | str) -> Column:
    """Chart page title: the summary bucket, with ``:00`` appended at hour grain."""
    d, g = _col(datetime), _grain(grain)
    return F.when(g == "hour", F.concat(d, F.lit(":00"))).otherwise(d)
