"""Trip tables for others to use: one clean row per trip, and a table that singles out no rider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocore.functions.text import UNICODE_SPACE_CLASS, strip_unicode_space
from velocore.functions.times import ride_date, trip_time
from velocore.operators.joins import broadcast_if_small, join_null_safe
from velocore.plans.quality import dedupe_trips
from velocore.plans.sqltext import SQL_SPACE, ts
from velocore.sources.schema import TRIP_COLUMNS
from velocore.sources.sinks import write_verdicts


def any_trip_time(column: str) -> Column:
    """Parse a trip time whose date is written with slashes or with dashes."""
    text = F.col(column)
    # Few dates have dashes, so the second form is only tried where the first does not fit.
    return F.coalesce(trip_time(text), F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} "), trip_time(F.translate(text, "-", "/"))))


def tidy_name(column: str) -> Column:
    """A station name without white space around it and with single blanks inside; null if nothing is left."""
    return F.nullif(F.regexp_replace(strip_unicode_space(column), f"{UNICODE_SPACE_CLASS}+", " "), F.lit(""))


def current_station_names(trips: DataFrame) -> DataFrame:
    """The tidy name last recorded with each station id, over both ends of all trips, whose times are parsed.

    Names are tidied once for each spelling, not for each trip.
    """
    ends = F.array(*(F.struct(F.col(f"{e}_station_id").alias("id"), F.col(f"{e}_station_name").alias("name"), F.col(f"{e}_time").alias("at")) for e in ("start", "stop")))
    seen = trips.select(F.inline(ends)).where("id IS NOT NULL AND name IS NOT NULL AND at IS NOT NULL")
    spellings = seen.groupBy("id", "name").agg(F.max("at").alias("at"))
    latest = spellings.select("id", tidy_name("name").alias("name"), "at").where("name IS NOT NULL")
    return latest.groupBy("id").agg(F.min(F.struct((-F.unix_micros("at")).alias("age"), "name")).alias("last")).select("id", F.col("last.name").alias("current"))


def judge_standard_trips(trips: DataFrame) -> DataFrame:
    """Typed trip rows with their ``verdict``: ``clean``, one row per trip, or ``quarantined``.

    Times become timestamps, names are tidied, and both ends carry their station
    id's current name.  Copies that are then equal collapse.  A trip that still has
    several rows, or no start time, goes to quarantine with all of them.
    """
    typed = trips.select(*TRIP_COLUMNS).withColumns(
        {f"{e}_time": any_trip_time(f"{e}_time") for e in ("start", "stop")}
    )
    names = broadcast_if_small(current_station_names(typed))
    for end in ("start", "stop"):
        own = names.select(F.col("id").alias(f"{end}_station_id"), F.col("current").alias(f"{end}_current"))
        typed = typed.join(own, f"{end}_station_id", "left").withColumn(
            # Only names without a current one are tidied here.
            f"{end}_station_name", F.coalesce(f"{end}_current", tidy_name(f"{end}_station_name"))
        )
    # Equal rows share a trip_id, so one shuffle serves both steps.
    distinct = typed.select(*TRIP_COLUMNS).repartition("trip_id").distinct()
    of_trip = Window.partitionBy("trip_id")
    bad = (F.count("*").over(of_trip) > 1) | (F.max(F.col("start_time").isNull()).over(of_trip))
    return distinct.withColumn("verdict", F.when(bad, "quarantined").otherwise("clean"))


def _by_verdict(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    clean, quarantined = (judged.where(F.col("verdict") == v).drop("verdict") for v in ("clean", "quarantined"))
    return clean, quarantined


def standardize_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean trip table, one typed row per trip, and the rows that stay in quarantine."""
    return _by_verdict(judge_standard_trips(trips))


def store_standard_trips(trips: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables of ``standardize_trips`` in one pass and return them.

    They go to the folders ``verdict=clean`` and ``verdict=quarantined``.  A rerun replaces both.
    """
    judged = judge_standard_trips(trips)
    write_verdicts(judged, out_dir)
    return _by_verdict(trips.sparkSession.read.schema(judged.schema).parquet(out_dir))


def _sql_time(column: str) -> str:
    dashed = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} .*')"
    return ts(f"(CASE WHEN {dashed} THEN translate({column}, '-', '/') ELSE {column} END)")


def _sql_name(column: str) -> str:
    return f"NULLIF(regexp_replace(regexp_replace({column}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g'), '{SQL_SPACE}+', ' ', 'g'), '')"


STANDARDIZE_TRIPS_SQL = f"""
WITH typed AS (
  SELECT * REPLACE ({_sql_time('start_time')} AS start_time, {_sql_time('stop_time')} AS stop_time,
                    {_sql_name('start_station_name')} AS start_station_name, {_sql_name('stop_station_name')} AS stop_station_name)
  FROM trips
), seen AS (
  SELECT start_station_id AS id, start_station_name AS name, start_time AS moment FROM typed
  UNION ALL SELECT stop_station_id, stop_station_name, stop_time FROM typed
), names AS (
  SELECT id, name FROM seen WHERE id IS NOT NULL AND name IS NOT NULL AND moment IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY moment DESC, name) = 1
), named AS (
  SELECT DISTINCT t.* REPLACE (COALESCE(a.name, start_station_name) AS start_station_name,
                               COALESCE(b.name, stop_station_name) AS stop_station_name)
  FROM typed t LEFT JOIN names a ON start_station_id = a.id LEFT JOIN names b ON stop_station_id = b.id
)
SELECT * FROM named QUALIFY COUNT(*) OVER (PARTITION BY trip_id) = 1 AND start_time IS NOT NULL
"""

#: What could single out a rider.
RIDER = ["user_type", "birth_decade", "gender"]
GROUP = ["ride_date", "start_station_name", *RIDER]


def public_trips(trips: DataFrame, k: int = 5) -> DataFrame:
    """Trips for publication: at least ``k`` of them share each day, station, rider type, decade of birth and gender.

    Where fewer do, the rider's three columns are blanked; trips that still share
    their values with too few others are left out.  Trip and bike ids are not published.
    """
    rows = (
        dedupe_trips(trips)
        .select(
            ride_date("start_time").alias("ride_date"),
            "start_station_name",
            "user_type",
            (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
            "gender",
            "stop_station_name",
            "trip_duration",
            "trip_id",
        )
        .where("ride_date IS NOT NULL AND start_station_name IS NOT NULL")
    )

    def rare(of: DataFrame) -> DataFrame:
        return of.groupBy(*GROUP).agg(F.count_distinct("trip_id").alias("trips")).where(F.col("trips") < k)

    blanked = join_null_safe(rows, rare(rows), GROUP, "left").withColumns(
        {c: F.when(F.col("trips").isNull(), F.col(c)) for c in RIDER}
    ).drop("trips")
    return join_null_safe(blanked, rare(blanked), GROUP, "left_anti").drop("trip_id")


PUBLIC_TRIPS_SQL = f"""
WITH rows AS (
  SELECT CAST({ts('start_time')} AS DATE) AS ride_date, start_station_name, user_type,
         CAST(FLOOR(birth_year / 10) * 10 AS INTEGER) AS birth_decade, gender, stop_station_name, trip_duration, trip_id
  FROM (SELECT DISTINCT * FROM trips) WHERE {ts('start_time')} IS NOT NULL AND start_station_name IS NOT NULL
), counted AS (
  SELECT *, COUNT(DISTINCT trip_id) OVER (PARTITION BY {", ".join(GROUP)}) AS shared FROM rows
), blanked AS (
  SELECT ride_date, start_station_name, {", ".join(f"CASE WHEN shared >= 5 THEN {c} END AS {c}" for c in RIDER)},
         stop_station_name, trip_duration, trip_id FROM counted
), again AS (
  SELECT *, COUNT(DISTINCT trip_id) OVER (PARTITION BY {", ".join(GROUP)}) AS shared FROM blanked
)
SELECT * EXCLUDE (trip_id, shared) FROM again WHERE shared >= 5
"""
