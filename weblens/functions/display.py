"""Display values the report pages derive from each row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_url(request: Column | str = "request", param: Column | str = "param") -> Column:
    """Path, plus ``?`` and the query string unless that is ``-`` or NULL. Nothing is decoded."""
    r, p = _col(request), _col(param)
    return F.when(p.isNull() | (p == "-"), r).otherwise(F.concat(r, F.lit("?"), p))


def round_duration(mean: Column | str = "duration") -> Column:
    """Mean latency in whole milliseconds, halves away from zero; NULL shows as 0."""
    return F.round(F.coalesce(_col(mean), F.lit(0.0)), 0).cast("long")


def method_class(method: Column | str = "method") -> Column:
    """``success`` for exactly ``GET``, ``primary`` for anything else (including NULL)."""
    return F.when(_col(method) == "GET", F.lit("success")).otherwise(F.lit("primary"))


def status_class(status: Column | str = "status") -> Column:
    """``success`` for 200, ``danger`` for 500, ``default`` for any other value or NULL."""
    s = _col(status)
    return F.when(s == 200, F.lit("success")).when(s == 500, F.lit("danger")).otherwise(F.lit("default"))


def is_secure_port(port: Column | str = "port") -> Column:
    """True only for port 443; never NULL."""
    return _col(port).eqNullSafe(443)
