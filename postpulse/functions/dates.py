"""Strict date parsing, result-day extraction and chart labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, two-digit month and day, nothing before or after.
STRICT_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# H:M:S with hours 0-23 and minutes and seconds 0-59, one or two digits each.
#: What may follow the day in a stored date: T, a time of day and perhaps a zone.
TIME_PART_PATTERN = r"^T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
VALID_TIME_PATTERN = r"^(2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` forming a real calendar day, else NULL; never an error."""
    s = _col(c)
    return F.when(s.rlike(STRICT_DAY_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def leading_day(c: Column | str) -> Column:
    """The first 10 characters parsed strictly, whatever follows them."""
    return parse_post_date(F.substring(_col(c), 1, 10))


def document_day(c: Column | str) -> Column:
    """A stored result date: a strict day alone or followed by a ``T`` time part."""
    s = _col(c)
    rest = F.substring(s, 11, 1 << 20)
    ok_rest = (rest == F.lit("")) | rest.startswith("T")
    return F.when(ok_rest, leading_day(s))


def has_whole_time(c: Column | str) -> Column:
    """True for a stored date that is a day alone, or a day and a real time after ``T``."""
    rest = F.substring(_col(c), 11, 1 << 20)
    return (rest == F.lit("")) | rest.rlike(TIME_PART_PATTERN)


def is_valid_time(c: Column | str) -> Column:
    """True for an H:M:S time of day; NULL input gives NULL."""
    return _col(c).rlike(VALID_TIME_PATTERN)


def date_label(c: Column | str) -> Column:
    """Chart axis label: two-digit day and short English month, e.g. ``24 Apr``."""
    return F.date_format(_col(c), "dd MMM")


def fill_sentiment(c: Column | str) -> Column:
    """Show a missing mean as 0.0 -- for display only, never before averaging."""
    return F.coalesce(_col(c), F.lit(0.0))


def utc_midnight(day: str | _dt.date) -> Column:
    """The instant ``day`` 00:00 UTC as a timestamp literal."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc))


def utc_instant(ts: str | _dt.datetime) -> Column:
    """A UTC timestamp literal from ``yyyy-MM-dd HH:mm[:ss]`` text or a datetime."""
    t = _dt.datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return F.lit(t)


def yesterday_utc() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date() - _dt.timedelta(days=1)


def day_midnight_before(day: Column, cutoff: str | _dt.datetime) -> Column:
    """True when ``day`` at 00:00 UTC lies strictly before the cutoff instant.

    Both sides are compared as UTC wall-clock values, so the result does not
    depend on the session time zone.
    """
    t = _dt.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    if t.tzinfo is not None:
        t = t.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    # Text cast to TIMESTAMP_NTZ is zone-free; a datetime literal would be read
    # as an instant in the local zone first.
    wall_clock = F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    return day.cast("timestamp_ntz") < wall_clock
