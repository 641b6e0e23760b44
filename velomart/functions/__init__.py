"""Column expressions shared by the cleaners, marts and reports."""

from velomart.functions.columns import (
    DATETIME_TEXT,
    blank,
    epoch_instant,
    exact_duration_seconds,
    file_stamp,
    half_up_minutes,
    null_safe_equal,
    from_utc_micros,
    parse_instant,
    parse_minute,
    parse_trip_time,
    service_flag,
    stamp_instant,
    stamp_text,
    weekday_monday_first,
    whole_second_duration,
    utc_instant,
    utc_micros,
)

__all__ = [
    "blank",
    "epoch_instant",
    "exact_duration_seconds",
    "file_stamp",
    "half_up_minutes",
    "null_safe_equal",
    "DATETIME_TEXT",
    "from_utc_micros",
    "parse_instant",
    "parse_minute",
    "parse_trip_time",
    "utc_instant",
    "utc_micros",
    "service_flag",
    "stamp_instant",
    "stamp_text",
    "weekday_monday_first",
    "whole_second_duration",
]
