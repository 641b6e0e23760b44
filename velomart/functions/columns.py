"""Built-in column expressions for the bike-share feeds.

All of these compile to JVM expressions inside whole-stage code generation; no
Python runs per row.  Instants assume a UTC session (see ``velomart.session``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file-name stamp is the UTC poll time, e.g. status_r000_20240104_035916.json.
STAMP_PATTERN = r"(\d{8}_\d{6})"
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_flag(c: str | Column) -> Column:
    """A status flag sent as an integer or a boolean, as 1, 0 or NULL.

    ``1``/``true`` give 1 and ``0``/``false`` give 0, ignoring case and
    surrounding blanks; anything else, NULL included, gives NULL.
    """
    text = F.lower(F.trim(_col(c)))
    return F.when(text.isin("1", "true"), F.lit(1)).when(text.isin("0", "false"), F.lit(0))


def epoch_instant(c: str | Column) -> Column:
    """Epoch seconds as an instant."""
    return F.timestamp_seconds(_col(c))


#: A full date with a time of day, an optional fraction and an optional offset.
DATETIME_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                 r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def parse_instant(c: str | Column) -> Column:
    """Text with a full date and time, an optional fraction and offset, as an instant; else NULL.

    Zone-less text is read as UTC wall-clock time.
    """
    return F.regexp_extract(_col(c), DATETIME_TEXT, 0).try_cast("timestamp")


def parse_trip_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction as an instant, read as UTC; NULL for any other text."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
    return F.regexp_extract(_col(c), pattern, 0).try_cast("timestamp")


def parse_minute(c: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` as an instant, read as UTC wall-clock time; NULL for any other text."""
    return F.regexp_extract(_col(c), r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$", 0).try_cast("timestamp")


def utc_instant(value: _dt.datetime) -> Column:
    """A literal instant; a value without a zone is UTC, whatever the zone of this machine."""
    return F.timestamp_micros(F.lit(utc_micros(value)))


def utc_micros(value: _dt.datetime) -> int:
    """Microseconds since the epoch; a value without a zone is UTC."""
    aware = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    return (aware - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)


def from_utc_micros(micros: int | None) -> _dt.datetime | None:
    """The UTC time without a zone that so many microseconds after the epoch stand for."""
    return None if micros is None else _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=micros)


def whole_second_duration(start: str | Column, end: str | Column) -> Column:
    """End minus start after truncating both to whole seconds (0.9 s to 1.1 s is 1)."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def exact_duration_seconds(start: str | Column, end: str | Column) -> Column:
    """End minus start in seconds, fractions kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1e6)


def half_up_minutes(total_seconds: Column, n: Column) -> Column:
    """Mean of ``n`` durations summing to ``total_seconds``, in minutes, rounded half up to 0.01.

    Computed from the exact integer sum so both ends of a tie round the same
    way on every engine; NULL when there is nothing to average.
    """
    return F.when(
        n > 0,
        F.floor((F.lit(10) * total_seconds + F.lit(3) * n) / (F.lit(6.0) * n)) / F.lit(100.0),
    )


def blank(c: str | Column) -> Column:
    """True for a NULL or empty text."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def file_stamp(name: str | Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` stamp inside a landed file name, or NULL."""
    found = F.regexp_extract(_col(name), STAMP_PATTERN, 1)
    return F.when(found != F.lit(""), found)


def stamp_instant(name: str | Column) -> Column:
    """The UTC poll time encoded in a landed file name, or NULL."""
    return F.try_to_timestamp(file_stamp(name), F.lit(STAMP_FORMAT))


def stamp_text(ts: str | Column) -> Column:
    """An instant printed as a file-name stamp."""
    return F.date_format(_col(ts), STAMP_FORMAT)


def weekday_monday_first(d: str | Column) -> Column:
    """Day of week with 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(_col(d)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def null_safe_equal(left: str, right: str, keys: Sequence[str]) -> Column:
    """Join condition matching every key of two aliased frames, NULL equal to NULL."""
    cond = None
    for k in keys:
        term = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = term if cond is None else cond & term
    return cond
