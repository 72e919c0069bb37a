"""Column expressions shared by the reports (all JVM-side built-ins)."""
from fieldtally.functions.times import (
    VISIT_TIME_FORMAT,
    calendar_days,
    duration_seconds,
    parse_visit_time,
    parse_visit_time_strict,
    with_visit_times,
)

__all__ = [
    "VISIT_TIME_FORMAT",
    "calendar_days",
    "duration_seconds",
    "parse_visit_time",
    "parse_visit_time_strict",
    "with_visit_times",
]
