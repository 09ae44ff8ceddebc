"""Clock-time validation and timestamp construction for strike reports.

A report carries its day in ``INCIDENT_DATE`` (always midnight) and its clock time as typed text
in ``TIME``. The pipeline accepts a time when it passes a lenient pattern and then reads the hour
and minute from the start of the text. Every row receives exactly one class:

* ``missing``      TIME is NULL;
* ``bad_pattern``  TIME does not wholly match the lenient pattern;
* ``unparseable``  it matches, but no ``H:M`` can be read from its start, or the hour is above
                   23 or the minute above 59;
* ``ok``           the hour and minute are read; seconds and trailing text are ignored.

All functions return Columns built from native Spark expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lenient pattern used by default to accept a clock time. Its alternation sits
# at top level, so text may precede an hour 00-19 and follow an hour 20-23.
LENIENT_TIME_PATTERN = r"(?s)\A(?:.*[01][0-9]:[0-5][0-9]|2[0-3]:[0-5][0-9].*)\z"
# A strict alternative: exactly HH:MM.
STRICT_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
# How the hour and minute are read from an accepted time.
CLOCK_PARSE_PATTERN = r"\A\s*([0-9]+):([0-9]+)"

TIME_CLASSES = ("ok", "missing", "bad_pattern", "unparseable")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_lenient(time: str | Column) -> Column:
    """True when the time wholly matches the lenient pattern; NULL for a NULL time."""
    return _col(time).rlike(LENIENT_TIME_PATTERN)


def matches_strict(time: str | Column) -> Column:
    return _col(time).rlike(STRICT_TIME_PATTERN)


def clock_hour(time: str | Column) -> Column:
    """Hour read from the start of the time, or NULL when it cannot be read."""
    digits = F.regexp_extract(_col(time), CLOCK_PARSE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def clock_minute(time: str | Column) -> Column:
    digits = F.regexp_extract(_col(time), CLOCK_PARSE_PATTERN, 2)
    return F.when(digits != "", digits.try_cast("bigint"))


def time_class(time: str | Column, mode: str = "lenient") -> Column:
    """One of ``ok``, ``missing``, ``bad_pattern`` or ``unparseable`` for every row.

    ``mode='strict'`` accepts only an exact ``HH:MM`` (which always parses) instead of the
    lenient pattern.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"unknown mode {mode!r}")
    t = _col(time)
    h, m = clock_hour(t), clock_minute(t)
    accepted = matches_lenient(t) if mode == "lenient" else matches_strict(t)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(~accepted, F.lit("bad_pattern"))
        .when(h.isNull() | m.isNull() | (h > 23) | (m > 59), F.lit("unparseable"))
        .otherwise(F.lit("ok"))
    )


def incident_timestamp(date: str | Column, time: str | Column) -> Column:
    """The calendar day of ``date`` at the hour and minute read from ``time`` (NTZ).

    Only meaningful for rows whose time class is ``ok``; other rows give NULL.
    """
    d = _col(date)
    t = _col(time)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        clock_hour(t).cast("int"), clock_minute(t).cast("int"), F.lit(0),
    )


def round_to_hour(ts: str | Column) -> Column:
    """Round half up to the hour: 13:29 -> 13:00, 13:30 -> 14:00, across midnight too.

    Built from the calendar fields of the shifted time, so it is independent of the session
    time zone.
    """
    shifted = _col(ts) + F.expr("INTERVAL 30 MINUTES")
    return F.make_timestamp_ntz(
        F.year(shifted), F.month(shifted), F.dayofmonth(shifted), F.hour(shifted), F.lit(0), F.lit(0)
    )


def floor_to_hour(ts: str | Column) -> Column:
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(n)), F.lit(0))


def parse_timestamp(text: str | Column, fmt: str, century_pivot: int | None = None) -> Column:
    """Parse text with an explicit pattern into a timestamp_ntz; NULL when it does not parse.

    With ``century_pivot`` a two-digit year ``yy`` (pattern ``yy``) is read as ``19yy`` when
    ``yy`` is above the pivot and as ``20yy`` otherwise, instead of Spark's fixed 2000-2099.
    """
    parsed = F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz")
    if century_pivot is None:
        return parsed
    shift = F.when(F.year(parsed) > 2000 + century_pivot, F.lit(-100)).otherwise(F.lit(0))
    return parsed + F.make_ym_interval(shift, F.lit(0))


def iso_timestamp(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, the format of the observation service."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def parse_iso_timestamp(text: str | Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` text into a timestamp_ntz; NULL when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double with microsecond precision."""
    return micros_between(start, end).cast("double") / 6e7
