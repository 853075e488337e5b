"""Column expressions shared by the ingest stages and the reports."""

from weblens.functions.display import (
    display_url,
    is_secure_port,
    method_class,
    round_duration,
    status_class,
)
from weblens.functions.text import (
    ascii_lower,
    like_contains_pattern,
    matches_search,
    trim_arg,
)
from weblens.functions.time import (
    GRAINS,
    axis_label,
    drill_period,
    grain_of,
    log_day,
    parse_log_time,
    period_grain,
    period_title,
    time_bucket,
)

__all__ = [
    "GRAINS",
    "ascii_lower",
    "axis_label",
    "display_url",
    "drill_period",
    "grain_of",
    "is_secure_port",
    "like_contains_pattern",
    "log_day",
    "matches_search",
    "method_class",
    "parse_log_time",
    "period_grain",
    "period_title",
    "round_duration",
    "status_class",
    "time_bucket",
    "trim_arg",
]
