"""Bike-level jobs: ride totals, rankings, timelines, relocations and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from velocore.functions.times import epoch_seconds, ride_date
from velocore.operators.ranking import competition_rank
from velocore.operators.timeline import (
    BIKE,
    BUCKET_SECONDS,
    TIMED_KEYS,
    relocations,
    timed_bucket,
    timed_rows,
    with_previous,
)
from velocore.plans.sqltext import epoch, ts




# ---------------------------------------------------------------- ride totals


def bike_ride_totals(trips: DataFrame) -> DataFrame:
    """Total ride time and trip count per bike, the null bike being its own group.

    ``numTrips`` counts non-null bike ids, so the null group reports 0 trips
    while still summing its durations.
    """
    return trips.groupBy(BIKE).agg(
        F.sum("trip_duration").alias("totalTime"),
        F.count(BIKE).alias("numTrips"),
    )


BIKE_RIDE_TOTALS_SQL = """
SELECT bike_id, CAST(SUM(trip_duration) AS BIGINT) AS totalTime, COUNT(bike_id) AS numTrips
FROM trips GROUP BY bike_id
"""


def top_bikes(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` bikes ridden longest in total, longest first, ties by bike id.

    The sort sits directly under the limit, so Spark plans a
    ``TakeOrderedAndProject``: each partition keeps its own top ``n`` and only
    those rows travel, never a full sort of all bikes.
    """
    return bike_ride_totals(trips).orderBy(
        F.desc_nulls_last("totalTime"), F.asc_nulls_last(BIKE)
    ).limit(n)


TOP_BIKES_SQL = """
SELECT bike_id, CAST(SUM(trip_duration) AS BIGINT) AS totalTime, COUNT(bike_id) AS numTrips
FROM trips GROUP BY bike_id
ORDER BY totalTime DESC NULLS LAST, bike_id ASC NULLS LAST
LIMIT 10
"""


def bike_ranking(trips: DataFrame) -> DataFrame:
    """Every bike ranked by total ride time, ties sharing a rank (1, 1, 3, ...)."""
    totals = trips.where(F.col(BIKE).isNotNull()).groupBy(BIKE).agg(
        F.sum("trip_duration").alias("totalTime"),
        F.count(F.lit(1)).alias("numTrips"),
    )
    ranked = competition_rank(totals, "totalTime", "rank")
    return ranked.select(BIKE, "totalTime", "numTrips", "rank").orderBy("rank", BIKE)


BIKE_RANKING_SQL = """
WITH t AS (
  SELECT bike_id, CAST(SUM(trip_duration) AS BIGINT) AS totalTime, COUNT(*) AS numTrips
  FROM trips WHERE bike_id IS NOT NULL GROUP BY bike_id
)
SELECT bike_id, totalTime, numTrips,
       CAST(RANK() OVER (ORDER BY totalTime DESC NULLS LAST) AS INTEGER) AS rank
FROM t ORDER BY rank, bike_id
"""


# ------------------------------------------------------------------ timelines


def bike_trips(trips: DataFrame, bike: int = 10001) -> DataFrame:
    """Every trip row of one bike in timeline order; the filter reaches the scan."""
    return trips.where(F.col(BIKE) == F.lit(bike)).orderBy("start_time", "trip_id")


BIKE_TRIPS_SQL = """
SELECT * FROM trips WHERE bike_id = 10001 ORDER BY start_time, trip_id
"""


def bike_relocations(trips: DataFrame, bike: int = 10001) -> DataFrame:
    """Relocations of one bike, in timeline order.

    The bike filter is applied before the window, so only that bike's rows
    are read past the Parquet scan (the predicate is pushed down).
    """
    moved = relocations(trips.where(F.col(BIKE) == F.lit(bike)))
    return moved.orderBy("stop_time", "trip_id", "start_time", "start_station_name", "stop_station_name").select(
        "start_time", "start_station_name", "stop_time", "stop_station_name"
    )


_RELOCATIONS_CTE = """
WITH tl AS (
  SELECT bike_id, trip_id, start_time, start_station_name,
         LAG(stop_time) OVER w AS prev_stop_time,
         LAG(stop_station_name) OVER w AS prev_stop_station_name
  FROM trips WHERE bike_id IS NOT NULL {bike_filter}
  WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id, stop_time NULLS FIRST, stop_station_name NULLS FIRST, start_station_name NULLS FIRST)
), moved AS (
  SELECT bike_id, trip_id, prev_stop_time AS start_time, prev_stop_station_name AS start_station_name,
         start_time AS stop_time, start_station_name AS stop_station_name
  FROM tl
  WHERE prev_stop_station_name IS NOT NULL AND start_station_name IS NOT NULL
    AND prev_stop_station_name <> start_station_name
)
"""

BIKE_RELOCATIONS_SQL = _RELOCATIONS_CTE.format(bike_filter="AND bike_id = 10001") + """
SELECT start_time, start_station_name, stop_time, stop_station_name
FROM moved ORDER BY stop_time, trip_id, start_time NULLS FIRST, start_station_name, stop_station_name
"""


def fleet_relocations(trips: DataFrame) -> DataFrame:
    """Relocations of every bike at once, with the bike and the trip after the move."""
    return relocations(trips).orderBy(
        BIKE, "stop_time", "trip_id", "start_time", "start_station_name", "stop_station_name"
    )


FLEET_RELOCATIONS_SQL = _RELOCATIONS_CTE.format(bike_filter="") + """
SELECT bike_id, trip_id, start_time, start_station_name, stop_time, stop_station_name
FROM moved ORDER BY bike_id, stop_time, trip_id
"""


def rebalancing_by_station(trips: DataFrame) -> DataFrame:
    """Per station, bikes moved away from it and moved to it between trips."""
    moved = relocations(trips)
    ends = moved.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_name").alias("station"), F.lit(1).alias("out")),
                F.struct(F.col("stop_station_name").alias("station"), F.lit(0).alias("out")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("station").agg(
        F.count_if(F.col("out") == 1).cast("long").alias("moved_out"),
        F.count_if(F.col("out") == 0).cast("long").alias("moved_in"),
    )


REBALANCING_BY_STATION_SQL = _RELOCATIONS_CTE.format(bike_filter="") + """
SELECT station, CAST(SUM(o) AS BIGINT) AS moved_out, CAST(SUM(i) AS BIGINT) AS moved_in FROM (
  SELECT start_station_name AS station, 1 AS o, 0 AS i FROM moved
  UNION ALL
  SELECT stop_station_name AS station, 0 AS o, 1 AS i FROM moved
) GROUP BY station
"""


def previous_trip(trips: DataFrame) -> DataFrame:
    """For every trip with a bike, where and when that bike's previous trip stopped."""
    rows = trips.where(F.col(BIKE).isNotNull()).select(
        BIKE, "trip_id", "start_time", "stop_time", "start_station_name", "stop_station_name"
    )
    prev = with_previous(
        rows, {"prev_stop_station_name": "stop_station_name", "prev_stop_time": "stop_time"}
    )
    return prev.select(BIKE, "trip_id", "prev_stop_station_name", "prev_stop_time")


PREVIOUS_TRIP_SQL = """
SELECT bike_id, trip_id,
       LAG(stop_station_name) OVER w AS prev_stop_station_name,
       LAG(stop_time) OVER w AS prev_stop_time
FROM trips WHERE bike_id IS NOT NULL
WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id, stop_time NULLS FIRST, stop_station_name NULLS FIRST, start_station_name NULLS FIRST)
"""


def bike_last_location(trips: DataFrame) -> DataFrame:
    """Where each bike was last left: stop station and time of its latest trip.

    A plain aggregation (max of a struct led by the timeline key), so it
    combines map-side and needs no window over a bike's whole history.
    """
    last = trips.where(F.col(BIKE).isNotNull()).groupBy(BIKE).agg(
        F.max(F.struct("start_time", "trip_id", "stop_station_name", "stop_time")).alias("last")
    )
    return last.select(BIKE, "last.trip_id", "last.stop_station_name", "last.stop_time")


BIKE_LAST_LOCATION_SQL = """
SELECT bike_id, trip_id, stop_station_name, stop_time FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY bike_id ORDER BY start_time DESC, trip_id DESC,
         stop_station_name DESC NULLS LAST, stop_time DESC NULLS LAST) AS rn
  FROM trips WHERE bike_id IS NOT NULL
) WHERE rn = 1
"""


# ------------------------------------------------------------- time in use


def bike_daily_utilization(trips: DataFrame) -> DataFrame:
    """Per bike and start date: trips, seconds ridden and share of the day ridden."""
    rows = trips.select(BIKE, "trip_duration", ride_date("start_time").alias("ride_date")).where(
        F.col(BIKE).isNotNull() & F.col("ride_date").isNotNull()
    )
    daily = rows.groupBy(BIKE, "ride_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("trip_duration"), F.lit(0)).cast("long").alias("ride_seconds"),
    )
    return daily.withColumn("utilization", F.col("ride_seconds") / F.lit(86400.0))


BIKE_DAILY_UTILIZATION_SQL = f"""
SELECT bike_id, CAST({ts('start_time')} AS DATE) AS ride_date, COUNT(*) AS trips,
       CAST(COALESCE(SUM(trip_duration), 0) AS BIGINT) AS ride_seconds,
       CAST(COALESCE(SUM(trip_duration), 0) AS DOUBLE) / 86400.0 AS utilization
FROM trips WHERE bike_id IS NOT NULL AND {ts('start_time')} IS NOT NULL
GROUP BY 1, 2
"""


def _timed_pairs(trips: DataFrame) -> DataFrame:
    """Timed rows with the previous row's stop time and trip id on the bike's timeline."""
    rows = timed_rows(trips)
    return with_previous(
        rows, {"prev_stop_ts": "stop_ts", "prev_trip_id": "trip_id"}, keys=TIMED_KEYS, bucket=timed_bucket()
    )


def bike_idle_gaps(trips: DataFrame) -> DataFrame:
    """Per bike: number of gaps between consecutive trips, total, longest and negative ones."""
    pairs = _timed_pairs(trips).withColumn(
        "gap", F.unix_seconds("start_ts") - F.unix_seconds("prev_stop_ts")
    )
    return (
        pairs.where(F.col("gap").isNotNull())
        .groupBy(BIKE)
        .agg(
            F.count(F.lit(1)).alias("gaps"),
            F.sum("gap").alias("idle_seconds"),
            F.max("gap").alias("max_gap"),
            F.count_if(F.col("gap") < 0).cast("long").alias("negative_gaps"),
        )
    )


_TIMED_CTE = f"""
WITH r AS (
  SELECT bike_id, trip_id, {epoch('start_time')} AS s, {epoch('stop_time')} AS e
  FROM trips
  WHERE bike_id IS NOT NULL AND {ts('start_time')} IS NOT NULL AND {ts('stop_time')} IS NOT NULL
), p AS (
  SELECT *, LAG(e) OVER w AS prev_e, LAG(trip_id) OVER w AS prev_trip_id
  FROM r WINDOW w AS (PARTITION BY bike_id ORDER BY s, trip_id, e NULLS FIRST)
)
"""

BIKE_IDLE_GAPS_SQL = _TIMED_CTE + """
SELECT bike_id, COUNT(*) AS gaps, CAST(SUM(s - prev_e) AS BIGINT) AS idle_seconds,
       CAST(MAX(s - prev_e) AS BIGINT) AS max_gap, COUNT(*) FILTER (WHERE s - prev_e < 0) AS negative_gaps
FROM p WHERE prev_e IS NOT NULL GROUP BY bike_id
"""


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the later starts before the earlier stops."""
    pairs = _timed_pairs(trips).where(F.col("start_ts") < F.col("prev_stop_ts"))
    return pairs.select(
        BIKE,
        "trip_id",
        "prev_trip_id",
        (F.unix_seconds("prev_stop_ts") - F.unix_seconds("start_ts")).alias("overlap_seconds"),
    )


OVERLAPPING_TRIPS_SQL = _TIMED_CTE + """
SELECT bike_id, trip_id, prev_trip_id, CAST(prev_e - s AS BIGINT) AS overlap_seconds
FROM p WHERE prev_e IS NOT NULL AND s < prev_e
"""


def _join_sessions(spans: DataFrame, order: WindowSpec, gap: int) -> DataFrame:
    """Join ``spans`` (s, e, trips), ordered by s, into sessions of the same form.

    A span's last row hands over its session's values, which run along the order.
    So one sort serves every step, and no table of sessions is kept in memory.
    """
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = spans.withColumns(
        {"latest": F.max("e").over(earlier), "before": F.lag("s").over(order), "count": F.sum("trips").over(so_far)}
    )
    rests = (F.col("s") > F.col("before")) & (F.col("s") > F.col("latest") + F.lit(gap))
    opened = ranked.withColumn("opens", F.col("before").isNull() | rests)
    # Starts and counts never fall, so the largest opening is the current session's.
    opening = F.max(F.when(F.col("opens"), F.struct("s", (F.col("count") - F.col("trips")).alias("count")))).over(so_far)
    placed = opened.withColumns({"opening": opening, "closes": F.coalesce(F.lead("opens").over(order), F.lit(True))})
    # The latest stop is sought within the session: a trip may stop before it starts.
    stop = F.max(F.struct("opening.s", "e")).over(so_far)
    return placed.withColumn("stop", stop).where("closes").select(
        BIKE, F.col("stop.s").alias("s"), F.col("stop.e").alias("e"), (F.col("count") - F.col("opening.count")).alias("trips")
    )


def bike_sessions(trips: DataFrame, gap: int = 1800) -> DataFrame:
    """Usage sessions per bike: trips separated by more than ``gap`` seconds of rest.

    A trip opens a session when it starts later than the trip before it and more
    than ``gap`` seconds after the latest stop of all the bike's earlier trips.
    Because trips are taken in start order, that running maximum over the whole
    history gives the same verdict as the maximum within the current session, so
    the rule needs no sequential state.

    Sessions are first formed within each (bike, day), then joined across days
    by the same rule.  Few sessions fit into a day, so a bike with a huge
    history is never one big window.
    """
    rows = timed_rows(trips).select(
        BIKE,
        F.unix_seconds("start_ts").alias("s"),
        F.unix_seconds("stop_ts").alias("e"),
        F.lit(1).cast("long").alias("trips"),
    ).withColumn("day", F.floor(F.col("s") / BUCKET_SECONDS))
    in_day = _join_sessions(rows, Window.partitionBy(BIKE, "day").orderBy("s"), gap)
    sessions = _join_sessions(in_day, Window.partitionBy(BIKE).orderBy("s"), gap)
    return sessions.select(
        BIKE,
        F.timestamp_seconds("s").alias("session_start"),
        F.timestamp_seconds("e").alias("session_end"),
        "trips",
    )


BIKE_SESSIONS_SQL = f"""
WITH r AS (
  SELECT bike_id, trip_id, {epoch('start_time')} AS s, {epoch('stop_time')} AS e
  FROM trips
  WHERE bike_id IS NOT NULL AND {ts('start_time')} IS NOT NULL AND {ts('stop_time')} IS NOT NULL
), f AS (
  SELECT *, MAX(e) OVER (PARTITION BY bike_id ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM r
), n AS (
  SELECT *, SUM(CASE WHEN latest IS NULL OR s > latest + 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY bike_id ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f
)
SELECT bike_id, make_timestamp(MIN(s) * 1000000) AS session_start,
       make_timestamp(MAX(e) * 1000000) AS session_end, COUNT(*) AS trips
FROM n GROUP BY bike_id, session
"""


def fleet_in_use_by_hour(trips: DataFrame) -> DataFrame:
    """Per clock hour: bikes in use, seconds ridden in that hour, and the fleet's share in use.

    A trip only counts at the hours where it begins and ends: it adds to the
    seconds ridden per hour at the one and takes away at the other, and a
    running sum over the hours gives the total in each.  Bikes are counted the
    same way, from the hours that each bike's trips cover without a break.  So
    a wrong stop time centuries ahead costs no more than any other.  The share is
    seconds ridden over one hour of every bike the history has seen.
    """
    rows = trips.select(
        BIKE, epoch_seconds("start_time").alias("s"), epoch_seconds("stop_time").alias("e")
    ).where(F.col(BIKE).isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > F.col("s")))
    hours = rows.withColumns({"first": F.floor(F.col("s") / 3600), "last": F.floor((F.col("e") - 1) / 3600)})

    # Changes in seconds ridden per hour: up to the full 3600 in the hour after
    # the first, and back to zero after the last.
    in_first = F.least("e", (F.col("first") + 1) * 3600) - F.col("s")
    in_last = F.when(F.col("last") > F.col("first"), F.col("e") - F.col("last") * 3600).otherwise(in_first)
    change = lambda hour, seconds, bikes: F.struct(
        hour.cast("long").alias("h"), seconds.cast("long").alias("seconds"), F.lit(bikes).cast("long").alias("bikes")
    )
    longer = F.col("last") > F.col("first")
    seconds = hours.select(
        F.inline(
            F.array(
                change(F.col("first"), in_first, 0),
                change(F.col("first") + 1, F.when(longer, 3600 - in_first).otherwise(0), 0),
                change(F.col("last"), F.when(longer, in_last - 3600).otherwise(0), 0),
                change(F.col("last") + 1, -in_last, 0),
            )
        )
    )
    # Hours that a bike is in use without a break; one row per bike and first hour.
    per_bike = Window.partitionBy(BIKE).orderBy("first")
    covered = F.max("last").over(per_bike.rowsBetween(Window.unboundedPreceding, -1))
    spans = hours.groupBy(BIKE, "first").agg(F.max("last").alias("last")).withColumn("covered", F.coalesce(covered, F.col("first") - 1))
    bikes = spans.where("last > covered").select(
        F.inline(F.array(change(F.greatest("first", F.col("covered") + 1), F.lit(0), 1), change(F.col("last") + 1, F.lit(0), -1)))
    )
    changes = seconds.unionByName(bikes).groupBy("h").agg(F.sum("seconds").alias("seconds"), F.sum("bikes").alias("bikes"))
    # One row per clock hour with a change, so a single window is small.
    by_hour = Window.orderBy("h")
    in_use = changes.select(
        "h",
        F.lead("h").over(by_hour).alias("until"),
        F.sum("bikes").over(by_hour).alias("bikes_in_use"),
        F.sum("seconds").over(by_hour).alias("seconds_in_use"),
    ).where("bikes_in_use > 0")
    fleet = trips.where(F.col(BIKE).isNotNull()).agg(F.count_distinct(BIKE)).first()[0] or 0
    return in_use.select(F.explode(F.sequence("h", F.col("until") - 1)).alias("h"), "bikes_in_use", "seconds_in_use").select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
        "bikes_in_use",
        "seconds_in_use",
        (F.col("seconds_in_use") / F.lit(3600.0 * fleet) if fleet else F.lit(None).cast("double")).alias(
            "share_in_use"
        ),
    )


FLEET_IN_USE_BY_HOUR_SQL = f"""
WITH r AS (
  SELECT bike_id, {epoch('start_time')} AS s, {epoch('stop_time')} AS e FROM trips
  WHERE bike_id IS NOT NULL AND {ts('start_time')} IS NOT NULL AND {ts('stop_time')} IS NOT NULL
), k AS (SELECT * FROM r WHERE e > s),
h AS (SELECT bike_id, s, e, unnest(generate_series(s // 3600, (e - 1) // 3600)) AS h FROM k),
fleet AS (SELECT COUNT(DISTINCT bike_id) AS n FROM trips WHERE bike_id IS NOT NULL)
SELECT make_timestamp(h * 3600 * 1000000) AS hour, COUNT(DISTINCT bike_id) AS bikes_in_use,
       CAST(SUM(least(e, (h + 1) * 3600) - greatest(s, h * 3600)) AS BIGINT) AS seconds_in_use,
       SUM(least(e, (h + 1) * 3600) - greatest(s, h * 3600)) / (3600.0 * ANY_VALUE(fleet.n)) AS share_in_use
FROM h, fleet GROUP BY h
"""
