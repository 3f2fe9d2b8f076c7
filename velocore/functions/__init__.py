"""Column expressions shared by the jobs; all run inside the JVM."""

from velocore.functions.geo import haversine_km
from velocore.functions.text import normalize_line, strip_unicode_space
from velocore.functions.times import (
    TRIP_TIME_FORMAT,
    ride_date,
    ride_hour,
    trip_time,
)

__all__ = [
    "TRIP_TIME_FORMAT",
    "haversine_km",
    "normalize_line",
    "ride_date",
    "ride_hour",
    "strip_unicode_space",
    "trip_time",
]
