"""Event-time parsing and calendar fields.

Delivered event times look like ``07DEC17:13:05:09``: a two-digit day, an
English month abbreviation in any case, a two-digit year meaning 20yy and a
24-hour clock. They carry no zone and are read as UTC. Calendar fields are
taken from the UTC date so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "ddMMMyy:HH:mm:ss"
_EVENT_TIME_SHAPE = r"^[0-9]{2}[A-Za-z]{3}[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Timestamp of a delivered event time, read as UTC; NULL if malformed.

    The whole text must match; impossible dates ('31FEB18'), hour 24,
    one-digit days, other layouts, empty text and NULL give NULL.
    """
    c = _col(c)
    with_zone = F.concat(c, F.lit(" +0000"))
    parsed = F.try_to_timestamp(with_zone, F.lit(EVENT_TIME_FORMAT + " Z"))
    return F.when(c.rlike(_EVENT_TIME_SHAPE), parsed)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_timestamp(_col(ts)).cast("long")


def event_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def iso_weekday(ts: Column | str) -> Column:
    """Day of the week, Monday = 1 ... Sunday = 7."""
    return (F.weekday(event_date(ts)) + F.lit(1)).cast("int")


def week_fields(ts: Column | str, first_day: int = 1, min_days: int = 4):
    """(week-based year, week number) under a locale-style week rule.

    ``first_day`` is the first day of the week (1 = Monday ... 7 = Sunday);
    ``min_days`` is how many days of the new year week 1 must hold. ISO-8601
    is (1, 4); the US rule (Sunday start, week 1 holds 1 January) is (7, 1).
    The week is found from the day of the week that decides which year it
    belongs to (the anchor); its year is the anchor's year.
    """
    d = event_date(ts)
    days_into_week = F.pmod(F.weekday(d) + F.lit(1 - first_day), F.lit(7))
    anchor = F.date_add(d, (F.lit(7 - min_days) - days_into_week).cast("int"))
    week = (F.floor((F.dayofyear(anchor) - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int")
    return F.year(anchor).cast("int"), week


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number (weeks start on Monday, week 1 holds a Thursday)."""
    return F.weekofyear(event_date(ts)).cast("int")


def iso_week_year(ts: Column | str) -> Column:
    """ISO-8601 week-based year: the year of the week's Thursday."""
    return week_fields(ts, 1, 4)[0]
