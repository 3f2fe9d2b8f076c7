"""Parsing of trip time text.

Trip times are text ``yyyy/MM/dd HH:mm:ss`` without a zone and are read as
UTC.  Only that exact shape parses: other separators (such as the occasional
``yyyy-MM-dd``), impossible dates and surrounding blanks give null.  The
expressions compute seconds since the epoch from the digits, so the result
does not depend on the session time zone and stays inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIP_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"

# The exact text shape of a trip time; month, hour, minute and second ranges
# are checked here, day-of-month validity by the timestamp constructor.
TRIP_TIME_PATTERN = r"^[0-9]{4}/(0[1-9]|1[0-2])/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).cast("int")


def is_trip_time(c) -> Column:
    """True when the text has the trip time shape (null stays null)."""
    return _col(c).rlike(TRIP_TIME_PATTERN)


def _epoch_day(c: Column) -> Column:
    """Days since 1970-01-01 of the text's date; null when the day does not exist.

    Only evaluated on text of the trip time shape, so every cast is safe.
    """
    first = F.make_date(_part(c, 1, 4), _part(c, 6, 2), F.lit(1))
    day = _part(c, 9, 2)
    valid = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.unix_date(first) + day - 1)


def epoch_seconds(c) -> Column:
    """Seconds since the epoch of a trip time read as UTC; null when it does not parse.

    Plain integer arithmetic on the digits, so it is cheap, generated into
    the stage's code, and independent of the session time zone.
    """
    c = _col(c)
    seconds = (
        _epoch_day(c).cast("long") * 86400
        + _part(c, 12, 2) * 3600
        + _part(c, 15, 2) * 60
        + _part(c, 18, 2)
    )
    return F.when(c.rlike(TRIP_TIME_PATTERN), seconds)


def trip_time(c) -> Column:
    """Parse trip time text to a UTC timestamp; null when it does not parse."""
    return F.timestamp_seconds(epoch_seconds(c))


def ride_date(c) -> Column:
    """Calendar date of a trip time, in UTC; null when the time does not parse."""
    c = _col(c)
    return F.when(c.rlike(TRIP_TIME_PATTERN), F.date_from_unix_date(_epoch_day(c)))


def ride_hour(c) -> Column:
    """Hour of day (0-23) of a trip time; null when the time does not parse."""
    c = _col(c)
    return F.when(c.rlike(TRIP_TIME_PATTERN) & _epoch_day(c).isNotNull(), _part(c, 12, 2))


def hour_start(c) -> Column:
    """The trip time truncated to its clock hour, as a UTC timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds(c) / 3600) * 3600)
