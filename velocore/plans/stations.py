"""Station-level jobs: flows, daily and hourly counts, routes and the station directory.

Stations are identified by their name as stored: case, blanks and Unicode
form all matter, so names are never trimmed or folded before grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.functions.times import ride_date, ride_hour
from velocore.operators.stations import side_counts, trip_ends
from velocore.plans.sqltext import ts


def station_flow(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station name, zero-filled, sorted by name.

    Both ends come from one scan and one aggregation: each trip is exploded
    into its two ends and the sides are counted with ``count_if``.  Compared
    with aggregating each side and full-outer-joining the two, this halves the
    scans and drops a shuffle and the join.
    """
    ends = trip_ends(trips)
    flows = side_counts(ends, ["station"], "num_departure_trips", "num_arrival_trips")
    return flows.orderBy("station")


STATION_FLOW_SQL = """
SELECT station, COUNT(*) FILTER (WHERE side = 'd') AS num_departure_trips,
       COUNT(*) FILTER (WHERE side = 'a') AS num_arrival_trips
FROM (
  SELECT start_station_name AS station, 'd' AS side FROM trips
  UNION ALL
  SELECT stop_station_name AS station, 'a' AS side FROM trips
) WHERE station IS NOT NULL
GROUP BY station ORDER BY station
"""


def station_departures(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("start_station_name").isNotNull())
        .groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


STATION_DEPARTURES_SQL = """
SELECT start_station_name, COUNT(*) AS departures FROM trips
WHERE start_station_name IS NOT NULL GROUP BY 1
"""


def station_arrivals(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("stop_station_name").isNotNull())
        .groupBy("stop_station_name")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


STATION_ARRIVALS_SQL = """
SELECT stop_station_name, COUNT(*) AS arrivals FROM trips
WHERE stop_station_name IS NOT NULL GROUP BY 1
"""


def station_day_departures(trips: DataFrame) -> DataFrame:
    """Departures per ride date and start station (a null name is its own group)."""
    rows = trips.select(ride_date("start_time").alias("ride_date"), "start_station_name")
    return (
        rows.where(F.col("ride_date").isNotNull())
        .groupBy("ride_date", "start_station_name")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


STATION_DAY_DEPARTURES_SQL = f"""
SELECT CAST({ts('start_time')} AS DATE) AS ride_date, start_station_name, COUNT(*) AS departures
FROM trips WHERE {ts('start_time')} IS NOT NULL GROUP BY 1, 2
"""


def busy_station_days(trips: DataFrame, min_trips: int = 8) -> DataFrame:
    """Station-days with at least ``min_trips`` departures."""
    return station_day_departures(trips).where(F.col("departures") >= F.lit(min_trips))


BUSY_STATION_DAYS_SQL = f"""
SELECT CAST({ts('start_time')} AS DATE) AS ride_date, start_station_name, COUNT(*) AS departures
FROM trips WHERE {ts('start_time')} IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 8
"""


def hourly_departure_profile(trips: DataFrame) -> DataFrame:
    """Departures per station and hour of day over the whole history."""
    rows = trips.select("start_station_name", ride_hour("start_time").alias("hour"))
    return (
        rows.where(F.col("start_station_name").isNotNull() & F.col("hour").isNotNull())
        .groupBy("start_station_name", "hour")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


HOURLY_DEPARTURE_PROFILE_SQL = f"""
SELECT start_station_name, CAST(hour({ts('start_time')}) AS INTEGER) AS hour, COUNT(*) AS departures
FROM trips WHERE start_station_name IS NOT NULL AND {ts('start_time')} IS NOT NULL GROUP BY 1, 2
"""


def daily_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and date: departures, arrivals and the net change in parked bikes.

    A departure is dated by its start time and an arrival by its stop time.
    """
    ends = trip_ends(
        trips, {"ride_date": (ride_date("start_time"), ride_date("stop_time"))}
    ).where(F.col("ride_date").isNotNull())
    counts = side_counts(ends, ["station", "ride_date"], "departures", "arrivals")
    return counts.withColumn("net", F.col("arrivals") - F.col("departures"))


DAILY_NET_FLOW_SQL = f"""
SELECT station, ride_date, COUNT(*) FILTER (WHERE side = 'd') AS departures,
       COUNT(*) FILTER (WHERE side = 'a') AS arrivals,
       COUNT(*) FILTER (WHERE side = 'a') - COUNT(*) FILTER (WHERE side = 'd') AS net
FROM (
  SELECT start_station_name AS station, CAST({ts('start_time')} AS DATE) AS ride_date, 'd' AS side FROM trips
  UNION ALL
  SELECT stop_station_name AS station, CAST({ts('stop_time')} AS DATE) AS ride_date, 'a' AS side FROM trips
) WHERE station IS NOT NULL AND ride_date IS NOT NULL
GROUP BY station, ride_date
"""


def od_matrix(trips: DataFrame) -> DataFrame:
    """Trips and total ride time between each origin and destination name."""
    return (
        trips.where(F.col("start_station_name").isNotNull() & F.col("stop_station_name").isNotNull())
        .groupBy("start_station_name", "stop_station_name")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_duration").alias("total_duration"))
    )


OD_MATRIX_SQL = """
SELECT start_station_name, stop_station_name, COUNT(*) AS trips,
       CAST(SUM(trip_duration) AS BIGINT) AS total_duration
FROM trips WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL GROUP BY 1, 2
"""


def route_duration_stats(trips: DataFrame) -> DataFrame:
    """Per origin-destination pair: trips and min, mean and max duration."""
    return (
        trips.where(
            F.col("start_station_name").isNotNull()
            & F.col("stop_station_name").isNotNull()
            & F.col("trip_duration").isNotNull()
        )
        .groupBy("start_station_name", "stop_station_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("trip_duration").alias("min_duration"),
            F.avg("trip_duration").alias("avg_duration"),
            F.max("trip_duration").alias("max_duration"),
        )
    )


ROUTE_DURATION_STATS_SQL = """
SELECT start_station_name, stop_station_name, COUNT(*) AS trips,
       MIN(trip_duration) AS min_duration, AVG(trip_duration) AS avg_duration,
       MAX(trip_duration) AS max_duration
FROM trips
WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL AND trip_duration IS NOT NULL
GROUP BY 1, 2
"""


def top_stations_per_day(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest departure stations of each date, keeping ties.

    The window is partitioned by date over the already aggregated counts, so
    each window group holds one row per station active that day.
    """
    counts = trips.select(ride_date("start_time").alias("ride_date"), "start_station_name").where(
        F.col("ride_date").isNotNull() & F.col("start_station_name").isNotNull()
    ).groupBy("ride_date", "start_station_name").agg(F.count(F.lit(1)).alias("departures"))
    w = Window.partitionBy("ride_date").orderBy(F.desc("departures"))
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= F.lit(k))


TOP_STATIONS_PER_DAY_SQL = f"""
SELECT * FROM (
  SELECT ride_date, start_station_name, departures,
         CAST(RANK() OVER (PARTITION BY ride_date ORDER BY departures DESC) AS INTEGER) AS rank
  FROM (
    SELECT CAST({ts('start_time')} AS DATE) AS ride_date, start_station_name, COUNT(*) AS departures
    FROM trips WHERE start_station_name IS NOT NULL AND {ts('start_time')} IS NOT NULL GROUP BY 1, 2
  )
) WHERE rank <= 5
"""


def station_directory(trips: DataFrame) -> DataFrame:
    """Every station id with the names recorded for it and its departures and arrivals.

    One pass: each trip gives an end per side carrying (id, name, side).
    The name set per id is small (an id is renamed rarely), so collecting it
    per id is bounded.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.col("start_station_name").alias("name"),
                    F.lit(1).alias("dep"),
                ),
                F.struct(
                    F.col("stop_station_id").alias("station_id"),
                    F.col("stop_station_name").alias("name"),
                    F.lit(0).alias("dep"),
                ),
            )
        ).alias("e")
    ).select("e.*").where(F.col("station_id").isNotNull())
    return (
        ends.groupBy("station_id")
        .agg(
            F.array_sort(F.collect_set("name")).alias("names"),
            F.count_if(F.col("dep") == 1).cast("long").alias("departures"),
            F.count_if(F.col("dep") == 0).cast("long").alias("arrivals"),
        )
        .orderBy("station_id")
    )


STATION_DIRECTORY_SQL = """
SELECT station_id,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
       COUNT(*) FILTER (WHERE dep = 1) AS departures,
       COUNT(*) FILTER (WHERE dep = 0) AS arrivals
FROM (
  SELECT start_station_id AS station_id, start_station_name AS name, 1 AS dep FROM trips
  UNION ALL
  SELECT stop_station_id AS station_id, stop_station_name AS name, 0 AS dep FROM trips
) WHERE station_id IS NOT NULL GROUP BY station_id ORDER BY station_id
"""


def _id_name_pairs(trips: DataFrame, with_time: bool) -> DataFrame:
    def end(prefix: str, time_col: str):
        fields = [
            F.col(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_station_name").alias("station_name"),
        ]
        if with_time:
            fields.append(F.col(time_col).alias("seen"))
        return F.struct(*fields)

    pairs = trips.select(
        F.explode(F.array(end("start", "start_time"), end("stop", "stop_time"))).alias("e")
    ).select("e.*")
    return pairs.where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())


def station_id_renames(trips: DataFrame) -> DataFrame:
    """Station ids recorded under two or more names, with when each name was seen."""
    uses = _id_name_pairs(trips, True).groupBy("station_id", "station_name").agg(
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
        F.count(F.lit(1)).alias("uses"),
    )
    names_per_id = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return uses.withColumn("_names", names_per_id).where(F.col("_names") >= 2).drop("_names")


STATION_ID_RENAMES_SQL = """
WITH p AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_time AS seen FROM trips
  UNION ALL
  SELECT stop_station_id, stop_station_name, stop_time FROM trips
), u AS (
  SELECT station_id, station_name, MIN(seen) AS first_seen, MAX(seen) AS last_seen, COUNT(*) AS uses
  FROM p WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM u WHERE station_id IN (SELECT station_id FROM u GROUP BY 1 HAVING COUNT(*) >= 2)
"""


def shared_station_names(trips: DataFrame) -> DataFrame:
    """Names used by two or more station ids, which name-based counts merge."""
    ids = _id_name_pairs(trips, False).groupBy("station_name").agg(
        F.array_sort(F.collect_set("station_id")).alias("station_ids")
    )
    return ids.where(F.size("station_ids") >= 2)


SHARED_STATION_NAMES_SQL = """
SELECT station_name, list_sort(list_distinct(list(station_id))) AS station_ids FROM (
  SELECT start_station_id AS station_id, start_station_name AS station_name FROM trips
  UNION ALL
  SELECT stop_station_id, stop_station_name FROM trips
) WHERE station_id IS NOT NULL AND station_name IS NOT NULL
GROUP BY station_name HAVING COUNT(DISTINCT station_id) >= 2
"""


def daily_fleet_summary(trips: DataFrame) -> DataFrame:
    """One line per ride date: trips, active bikes, active stations, total ride time.

    One scan: trips are exploded into their two ends, and each measure reads
    the side it needs (bikes and durations from the departure side only).
    """
    rows = trips.select(
        ride_date("start_time").alias("ride_date"),
        "bike_id",
        "trip_duration",
        "start_station_name",
        "stop_station_name",
    ).where(F.col("ride_date").isNotNull())
    ends = rows.select(
        "ride_date",
        F.explode(
            F.array(
                F.struct(
                    F.lit(True).alias("dep"),
                    F.col("start_station_name").alias("station"),
                    F.col("bike_id").alias("bike_id"),
                    F.col("trip_duration").alias("trip_duration"),
                ),
                F.struct(
                    F.lit(False).alias("dep"),
                    F.col("stop_station_name").alias("station"),
                    F.lit(None).cast("int").alias("bike_id"),
                    F.lit(None).cast("int").alias("trip_duration"),
                ),
            )
        ).alias("e"),
    ).select("ride_date", "e.*")
    return ends.groupBy("ride_date").agg(
        F.count_if("dep").cast("long").alias("trips"),
        F.countDistinct("bike_id").alias("active_bikes"),
        F.countDistinct("station").alias("active_stations"),
        F.coalesce(F.sum("trip_duration"), F.lit(0)).cast("long").alias("ride_seconds"),
    )


DAILY_FLEET_SUMMARY_SQL = f"""
WITH r AS (
  SELECT CAST({ts('start_time')} AS DATE) AS ride_date, * FROM trips WHERE {ts('start_time')} IS NOT NULL
), s AS (
  SELECT ride_date, COUNT(DISTINCT st) AS active_stations FROM (
    SELECT ride_date, start_station_name AS st FROM r UNION ALL SELECT ride_date, stop_station_name FROM r
  ) GROUP BY ride_date
)
SELECT r.ride_date, COUNT(*) AS trips, COUNT(DISTINCT bike_id) AS active_bikes,
       ANY_VALUE(s.active_stations) AS active_stations,
       CAST(COALESCE(SUM(trip_duration), 0) AS BIGINT) AS ride_seconds
FROM r JOIN s ON r.ride_date = s.ride_date GROUP BY r.ride_date
"""


def long_trips_by_day(trips: DataFrame, limit: int = 10800) -> DataFrame:
    """Per start date: trips longer than ``limit`` seconds and the longest duration."""
    rows = trips.select(ride_date("start_time").alias("ride_date"), "trip_duration").where(
        F.col("ride_date").isNotNull() & F.col("trip_duration").isNotNull()
    )
    daily = rows.groupBy("ride_date").agg(
        F.count_if(F.col("trip_duration") > F.lit(limit)).cast("long").alias("long_trips"),
        F.max("trip_duration").alias("longest"),
    )
    return daily.where(F.col("long_trips") > 0)


LONG_TRIPS_BY_DAY_SQL = f"""
SELECT CAST({ts('start_time')} AS DATE) AS ride_date,
       COUNT(*) FILTER (WHERE trip_duration > 10800) AS long_trips, MAX(trip_duration) AS longest
FROM trips WHERE {ts('start_time')} IS NOT NULL AND trip_duration IS NOT NULL
GROUP BY 1 HAVING COUNT(*) FILTER (WHERE trip_duration > 10800) > 0
"""


def rider_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration by rider type, gender code and birth decade."""
    rows = trips.select(
        "user_type",
        "gender",
        (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
        "trip_duration",
    )
    return rows.groupBy("user_type", "gender", "birth_decade").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("avg_duration")
    )


RIDER_PROFILE_SQL = """
SELECT user_type, gender, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS birth_decade,
       COUNT(*) AS trips, AVG(trip_duration) AS avg_duration
FROM trips GROUP BY 1, 2, 3
"""



def station_flow_by_id(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station id, zero-filled, sorted by id.

    Counting by id keeps a renamed station whole and keeps apart two ids
    that share a name, which name-based counts cannot.  Same one-pass plan
    as ``station_flow``.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit("departure").alias("side")),
                F.struct(F.col("stop_station_id").alias("station_id"), F.lit("arrival").alias("side")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("station_id").isNotNull())
    return side_counts(ends, ["station_id"], "num_departure_trips", "num_arrival_trips").orderBy("station_id")


STATION_FLOW_BY_ID_SQL = """
SELECT station_id, COUNT(*) FILTER (WHERE side = 'd') AS num_departure_trips,
       COUNT(*) FILTER (WHERE side = 'a') AS num_arrival_trips
FROM (
  SELECT start_station_id AS station_id, 'd' AS side FROM trips
  UNION ALL
  SELECT stop_station_id AS station_id, 'a' AS side FROM trips
) WHERE station_id IS NOT NULL
GROUP BY station_id ORDER BY station_id
"""
