"""Looking after bikes and stations: where bikes stand, which are missing, when they are due for service, and silent stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.functions.times import epoch_seconds
from velocore.operators.stations import trip_ends
from velocore.operators.timeline import BIKE, with_previous
from velocore.plans.sqltext import epoch, ts
from velocore.sources.schema import TRIP_COLUMNS

DAY = 86400


def _day(seconds: str) -> F.Column:
    return F.floor(F.col(seconds) / DAY)


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 digest of a row, equal for rows that are equal in all ``columns`` (null equals null)."""
    # Adding zero turns a negative zero into the plain one, which it equals.
    values = [(F.col(c) + F.lit(0).cast("float")).alias(c) if c.endswith(("latitude", "longitude")) else F.col(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def running_total(rows: DataFrame, keys: list[str], seconds: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` per ``keys`` up to and including the row's time.

    There must be one row per key and time.  Totals are found within each day and
    then carried from day to day, so a key with a long history is spread over as
    many tasks as it has days.  Rows that are dealt out by ``keys`` and ``_day`` already
    stay where they are.
    """
    if "_day" not in rows.columns:
        rows = rows.withColumn("_day", _day(seconds))
    in_day = Window.partitionBy(*keys, "_day")
    rows = rows.withColumns({"_part": F.sum(value).over(in_day.orderBy(seconds)), "_last": F.max(seconds).over(in_day) == F.col(seconds)})
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.where("_last").select(*keys, "_day", F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(carried, [*keys, "_day"]).withColumn(total, F.col("_before") + F.col("_part")).drop("_day", "_part", "_last", "_before")


def bike_service_dates(trips: DataFrame, interval: int = 72_000) -> DataFrame:
    """When and where each bike had been ridden for another ``interval`` seconds, and so fell due for service.

    Repeated rows count once.  To tell them, a row takes along a SHA-256 digest of all
    its columns instead of the columns, and one shuffle serves all steps within a day.
    """
    rides = (
        trips.select(BIKE, epoch_seconds("stop_time").alias("at"), "trip_duration", "stop_station_name", row_digest(TRIP_COLUMNS).alias("row"))
        .where(F.col(BIKE).isNotNull() & F.col("at").isNotNull() & (F.col("trip_duration") > 0))
        .withColumn("_day", _day("at"))
        # Never null, but said here, both uses of the rows in the running total can share the shuffle.
        .where(F.col("_day").isNotNull())
        .repartition(BIKE, "_day")
        .distinct()
        .groupBy(BIKE, "_day", "at")
        .agg(F.sum("trip_duration").alias("ridden"), F.min("stop_station_name").alias("station"))
    )
    totals = running_total(rides, [BIKE], "at", "ridden", "total")
    reached = totals.withColumns({"done": F.floor((F.col("total") - F.col("ridden")) / interval), "now": F.floor(F.col("total") / interval)})
    return reached.where("now > done").select(
        BIKE,
        F.explode(F.sequence(F.col("done") + 1, F.col("now"))).alias("service"),
        F.timestamp_seconds("at").alias("due_at"),
        "station",
    )


BIKE_SERVICE_DATES_SQL = f"""
WITH rides AS (
  SELECT bike_id, {ts('stop_time')} AS due_at, CAST(SUM(trip_duration) AS BIGINT) AS ridden, MIN(stop_station_name) AS station
  FROM (SELECT DISTINCT * FROM trips)
  WHERE bike_id IS NOT NULL AND {ts('stop_time')} IS NOT NULL AND trip_duration > 0 GROUP BY 1, 2
), totals AS (
  SELECT *, CAST(SUM(ridden) OVER (PARTITION BY bike_id ORDER BY due_at) AS BIGINT) AS total FROM rides
)
SELECT bike_id, unnest(generate_series((total - ridden) // 72000 + 1, total // 72000)) AS service, due_at, station FROM totals
"""


def station_outages(trips: DataFrame, least: int = 8) -> DataFrame:
    """Times when nobody used a station though the city's traffic should have brought ``least`` riders or more.

    A station's share of all trip ends, times the ends elsewhere during a silence,
    is what it should have seen.  ``silent_to`` is null for a silence that lasts to
    the end of the data.
    """
    times = {"at": (epoch_seconds("start_time"), epoch_seconds("stop_time"))}
    used = trip_ends(trips, times).where("at IS NOT NULL").groupBy("station", "at").agg(F.count("*").alias("n"))
    # One row per second of the time span, however many trips there are.
    city = running_total(used.groupBy(F.lit(0).alias("city"), "at").agg(F.sum("n").alias("all")), ["city"], "at", "all", "upto")
    own = Window.partitionBy("station")
    silences = used.join(city.select("at", "all", "upto"), "at").select(
        "station",
        F.sum("n").over(own).alias("events"),
        F.col("at").alias("silent_from"),
        F.lead("at").over(own.orderBy("at")).alias("silent_to"),
        F.col("upto").alias("until_then"),
        F.lead(F.col("upto") - F.col("all")).over(own.orderBy("at")).alias("until_next"),
    )
    total = used.agg(F.sum("n")).first()[0] or 1
    between = F.coalesce("until_next", F.lit(total)) - F.col("until_then")
    return silences.where(F.col("events") * between >= least * total).select(
        "station",
        F.timestamp_seconds("silent_from").alias("silent_from"),
        F.timestamp_seconds("silent_to").alias("silent_to"),
        (F.col("events") * between / total).alias("expected_events"),
    )


STATION_OUTAGES_SQL = f"""
WITH ends AS (
  SELECT start_station_name AS station, {ts('start_time')} AS moment FROM trips
  UNION ALL SELECT stop_station_name, {ts('stop_time')} FROM trips
), used AS (
  SELECT station, moment, COUNT(*) AS n FROM ends WHERE station IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
), city AS (
  SELECT moment, SUM(n) AS here, SUM(SUM(n)) OVER (ORDER BY moment) AS upto, SUM(SUM(n)) OVER () AS total FROM used GROUP BY 1
), silences AS (
  SELECT station, moment AS silent_from, LEAD(moment) OVER own AS silent_to, upto, total,
         LEAD(upto - here) OVER own AS next_upto, SUM(n) OVER (PARTITION BY station) AS events
  FROM used JOIN city USING (moment) WINDOW own AS (PARTITION BY station ORDER BY moment)
)
SELECT station, silent_from, silent_to, events * (COALESCE(next_upto, total) - upto) / total AS expected_events
FROM silences WHERE events * (COALESCE(next_upto, total) - upto) >= 8 * total
"""


def parked_bikes_by_hour(trips: DataFrame) -> DataFrame:
    """Bikes that stood at each station at every full hour in which the city was riding.

    A bike stands where it was left until it is taken from there again.  If it is
    next taken elsewhere, staff moved it at an unknown time, and it counts nowhere.
    Each stay changes the count of its station at two hours only, and a running sum
    gives the rest, so long stays cost no more than short ones.
    """
    rides = trips.select(
        BIKE, epoch_seconds("start_time").alias("start"), epoch_seconds("stop_time").alias("stop"), "start_station_name", "stop_station_name"
    ).where(F.col(BIKE).isNotNull() & (F.col("stop") >= F.col("start")))
    order = ["start", "stop", "start_station_name", "stop_station_name"]
    stays = with_previous(rides, {"since": "stop", "left_at": "stop_station_name"}, keys=order, bucket=_day("start"))
    hour = lambda seconds: F.ceil(F.col(seconds) / 3600)  # the first full hour not before
    change = lambda at, by: F.struct(F.col("left_at").alias("station"), hour(at).alias("hour"), F.lit(by).alias("bikes"))
    changes = stays.where((F.col("left_at") == F.col("start_station_name")) & (hour("since") < hour("start"))).select(
        F.inline(F.array(change("since", 1), change("start", -1)))
    )
    riding = rides.select(F.floor(F.col("start") / 3600).alias("hour")).distinct()
    hours = F.lit(sorted(r["hour"] for r in riding.collect())).cast("array<long>")  # grows with the time span only
    grid = changes.select("station").distinct().select("station", F.explode(hours).alias("hour"), F.lit(0).alias("bikes"), F.lit(True).alias("riding"))
    at_hour = changes.withColumn("riding", F.lit(False)).unionByName(grid).groupBy("station", "hour").agg(F.sum("bikes").alias("change"), F.max("riding").alias("riding"))
    standing = F.sum("change").over(Window.partitionBy("station").orderBy("hour"))
    return at_hour.withColumn("bikes", standing).where("riding AND bikes > 0").select(
        "station", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "bikes"
    )


PARKED_BIKES_BY_HOUR_SQL = f"""
WITH rides AS (
  SELECT bike_id, {epoch('start_time')} AS s, {epoch('stop_time')} AS e, start_station_name AS a, stop_station_name AS b
  FROM trips WHERE bike_id IS NOT NULL
), stays AS (
  SELECT b AS station, e AS since, LEAD(s) OVER w AS until, LEAD(a) OVER w AS taken_at FROM rides WHERE e >= s
  WINDOW w AS (PARTITION BY bike_id ORDER BY s, e, a NULLS FIRST, b NULLS FIRST)
), hours AS (SELECT DISTINCT s // 3600 * 3600 AS h FROM rides WHERE e >= s)
SELECT station, make_timestamp(h * 1000000) AS hour, COUNT(*) AS bikes
FROM stays JOIN hours ON h >= since AND h < until WHERE station = taken_at GROUP BY 1, 2
"""


def find_missing_bikes(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """When and where the bike of each trip that was never closed turned up again.

    A trip is open if no row of ``trips`` or ``feed`` gives it a stop time.  Its
    bike is found when another trip starts on it later; until then ``found_at`` is
    null.  An open trip may have been sent with several start times or stations, and
    each of them is a row.
    """
    columns = ["trip_id", BIKE, "start_time", "start_station_name", "stop_time"]
    rows = trips.select(columns).unionByName(feed.select(columns))
    # Open trips are rare, so the closed ones are first narrowed down to those that could matter.
    unclosed = rows.where("stop_time IS NULL").select("trip_id").distinct()
    closed = rows.where("stop_time IS NOT NULL").join(unclosed, "trip_id", "left_semi").select("trip_id").distinct()
    starts = rows.select("trip_id", BIKE, epoch_seconds("start_time").alias("start"), "start_station_name", "stop_time").where(
        F.col(BIKE).isNotNull() & F.col("start").isNotNull()
    )
    lost = starts.where("stop_time IS NULL").drop("stop_time").distinct().join(closed, "trip_id", "left_anti")

    # Two trips per bike and second are enough: whichever trip is open, the other one shows the bike and its best name.
    by_name = Window.partitionBy(BIKE, "start").orderBy(F.col("name").asc_nulls_last(), "trip_id")
    moments = (
        starts.groupBy(BIKE, "start", "trip_id")
        .agg(F.min("start_station_name").alias("name"))
        .withColumn("place", F.row_number().over(by_name))
        .where("place <= 2")
        .groupBy(BIKE, "start")
        .agg(F.array_sort(F.collect_list(F.struct("place", "trip_id", "name"))).alias("riders"))
        .withColumns({"back": -F.col("start"), "seen": F.struct("start", "riders")})
    )
    # Backwards in time, the previous moment is the next one.
    followed = with_previous(moments.drop("riders"), {"next": "seen"}, keys=["back"], bucket=_day("back")).select(BIKE, "start", "next")
    other = F.get(F.filter("next.riders", lambda r: r["trip_id"] != F.col("trip_id")), F.lit(0))
    found = F.when(other.isNotNull(), F.struct(F.col("next.start").alias("at"), other["name"].alias("station")))
    # Where only the open trip itself follows, its later start knows more.
    later = Window.partitionBy("trip_id", BIKE).orderBy(F.desc("start"))
    return (
        lost.join(followed, [BIKE, "start"])
        .withColumn("found", F.min(found).over(later))
        .select(
            "trip_id",
            BIKE,
            F.timestamp_seconds("start").alias("started_at"),
            "start_station_name",
            F.timestamp_seconds("found.at").alias("found_at"),
            F.col("found.station").alias("found_station"),
        )
    )


FIND_MISSING_BIKES_SQL = f"""
WITH sent AS (
  SELECT trip_id, bike_id, {ts('start_time')} AS started_at, start_station_name, stop_time
  FROM (SELECT trip_id, bike_id, start_time, start_station_name, stop_time FROM trips
        UNION ALL SELECT trip_id, bike_id, start_time, start_station_name, stop_time FROM trip_feed)
), starts AS (
  SELECT DISTINCT trip_id, bike_id, started_at, start_station_name FROM sent WHERE bike_id IS NOT NULL AND started_at IS NOT NULL
), lost AS (
  SELECT * FROM starts WHERE trip_id IN (SELECT trip_id FROM sent GROUP BY 1 HAVING COUNT(stop_time) = 0)
), found AS (
  SELECT l.trip_id, l.bike_id, l.started_at, MIN(s.started_at) AS found_at FROM lost l
  JOIN starts s ON s.bike_id = l.bike_id AND s.trip_id <> l.trip_id AND s.started_at > l.started_at GROUP BY 1, 2, 3
)
SELECT l.*, f.found_at,
       (SELECT MIN(s.start_station_name) FROM starts s
        WHERE s.bike_id = l.bike_id AND s.trip_id <> l.trip_id AND s.started_at = f.found_at) AS found_station
FROM lost l LEFT JOIN found f USING (trip_id, bike_id, started_at)
"""
