"""Small trip tables built by the tests, with awkward rows on purpose.

The trips are made up for the tests: station names, bikes and times are
invented, chosen to hit ties, nulls and window boundaries.
"""

from __future__ import annotations

from velocore.sources.schema import TRIP_SCHEMA

DAY = "2020/03/02"


def trip(trip_id, bike, start, stop, duration, origin, destination, **extra):
    row = {
        "start_time": f"{DAY} {start}" if start and "/" not in start else start,
        "stop_time": f"{DAY} {stop}" if stop and "/" not in stop else stop,
        "trip_duration": duration,
        "start_station_id": extra.get("start_id", 1),
        "start_station_name": origin,
        "start_station_latitude": extra.get("lat1", 45.0),
        "start_station_longitude": extra.get("lon1", -93.0),
        "stop_station_id": extra.get("stop_id", 2),
        "stop_station_name": destination,
        "stop_station_latitude": extra.get("lat2", 45.01),
        "stop_station_longitude": extra.get("lon2", -93.01),
        "bike_id": bike,
        "user_type": extra.get("user_type", "Subscriber"),
        "birth_year": extra.get("birth_year", 1980),
        "gender": extra.get("gender", 1),
        "trip_id": trip_id,
    }
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


# Eight trips: first trips, a round trip, a null destination, tied start
# times with a negative gap, and a row with null keys.
EDGE_TRIPS = [
    trip(1, 1, "08:00:00", "08:10:00", 600, "Alder", "Birch"),
    trip(2, 1, "08:20:00", "08:25:00", 300, "Birch", "Cedar"),
    trip(3, 1, "09:00:00", "09:05:00", 300, "Alder", "Alder"),
    trip(4, 2, "08:05:00", "08:15:00", 600, "Alder", None),
    trip(5, 2, "08:59:59", "09:09:59", 600, "Dock", "Birch"),
    trip(6, 3, "09:30:00", "09:31:00", 60, "Birch", "Cedar"),
    trip(7, 3, "09:30:00", "09:32:00", 120, "Alder", "Birch"),
    trip(8, None, "09:40:00", "09:41:40", 100, None, "Cedar"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
