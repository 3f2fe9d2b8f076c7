"""What stations need: bikes and docks to start a day with, and lasting changes of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.functions.times import epoch_seconds, ride_date
from velocore.operators.stations import DEPART, trip_ends
from velocore.plans.quality import dedupe_trips
from velocore.plans.sqltext import ts


def station_stock_needs(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight so that no rider of the day is turned away.

    Taking every distinct trip's ends in turn, the balance of a station falls with
    each bike taken and rises with each one brought.  Its lowest and highest
    points of a day are found hour by hour first, so a busy station's day is
    spread over as many tasks as it has hours, and then carried from hour to hour.
    """
    times = {"at": (epoch_seconds("start_time"), epoch_seconds("stop_time"))}
    ends = trip_ends(dedupe_trips(trips), times).where(F.col("at").isNotNull())
    change = F.sum(F.when(F.col("side") == DEPART, -1).otherwise(1))
    # The balance counts after each second, not within it.
    seconds = ends.groupBy("station", F.floor(F.col("at") / 3600).alias("hour"), "at").agg(change.alias("change"))
    in_hour = Window.partitionBy("station", "hour").orderBy("at")
    hours = (
        seconds.withColumn("balance", F.sum("change").over(in_hour))
        .groupBy("station", "hour")
        .agg(F.sum("change").alias("change"), F.min("balance").alias("low"), F.max("balance").alias("high"))
        .withColumn("ride_date", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")))
    )
    earlier = Window.partitionBy("station", "ride_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        hours.withColumn("before", before)
        .groupBy("station", "ride_date")
        .agg(
            F.greatest(F.lit(0), -F.min(F.col("before") + F.col("low"))).cast("long").alias("bikes_needed"),
            F.greatest(F.lit(0), F.max(F.col("before") + F.col("high"))).cast("long").alias("docks_needed"),
        )
    )


STATION_STOCK_NEEDS_SQL = f"""
WITH distinct_trips AS (SELECT DISTINCT * FROM trips), ends AS (
  SELECT start_station_name AS station, {ts('start_time')} AS moment, -1 AS change FROM distinct_trips
  UNION ALL
  SELECT stop_station_name, {ts('stop_time')}, 1 FROM distinct_trips
), seconds AS (
  SELECT station, moment, SUM(change) AS change FROM ends WHERE station IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
), balances AS (
  SELECT station, CAST(moment AS DATE) AS ride_date,
         SUM(change) OVER (PARTITION BY station, CAST(moment AS DATE) ORDER BY moment) AS balance FROM seconds
)
SELECT station, ride_date, CAST(GREATEST(0, -MIN(balance)) AS BIGINT) AS bikes_needed,
       CAST(GREATEST(0, MAX(balance)) AS BIGINT) AS docks_needed
FROM balances GROUP BY 1, 2
"""


def station_demand_shifts(trips: DataFrame, threshold: float = 1.358) -> DataFrame:
    """Stations whose daily departures moved to another level, with the date and both levels.

    For each station the deviations from its mean are added up day by day.  Where
    the sum is farthest from zero, the level most likely changed; how far that is,
    in units of the daily variation, tells whether it did.  ``threshold`` is the
    5 % limit for a station whose level never changes, had it many days.

    Only the dates of the history come to Spark's driver.  Sums are whole numbers,
    so that equal ones are recognised.
    """
    dated = trips.select(ride_date("start_time").alias("day"), F.col("start_station_name").alias("station"))
    counts = dated.where("day IS NOT NULL").groupBy("station", "day").agg(F.count("*").alias("x"))
    days = sorted(r["day"] for r in counts.select("day").distinct().collect())
    all_days = F.array(*map(F.lit, days)).cast("array<date>")
    n = len(days)
    by_day = counts.where("station IS NOT NULL").groupBy("station").agg(F.map_from_entries(F.collect_list(F.struct("day", "x"))).alias("x"))
    series = by_day.select("station", F.posexplode(F.transform(all_days, lambda d: F.coalesce(F.try_element_at("x", d), F.lit(0)))).alias("k", "x"))
    whole = Window.partitionBy("station")
    sums = series.select(
        "station",
        "x",
        (F.col("k") + 1).alias("k"),
        F.sum("x").over(whole.orderBy("k")).alias("before"),
        F.sum("x").over(whole).alias("total"),
    )
    # n times the sum of deviations over the first k days; zero for all of them.
    away = F.abs(F.col("before") * n - F.col("k") * F.col("total"))
    best = F.max(F.when(F.col("k") < n, F.struct(away.alias("away"), (-F.col("k")).alias("k"), "before", "total")))
    squares = F.sum((F.col("x") - F.col("total") / n) ** 2)
    found = (
        sums.groupBy("station")
        .agg(best.alias("best"), squares.alias("squares"), F.min("x").alias("least"), F.max("x").alias("most"))
        .where("least < most")
        .select("station", "best.*", (F.col("best.away") / n / F.sqrt("squares")).alias("score"))
    )
    return found.where(F.col("score") > threshold).select(
        "station",
        F.element_at(all_days, (1 - F.col("k")).cast("int")).alias("changed_on"),
        (F.col("before") / -F.col("k")).alias("mean_before"),
        ((F.col("total") - F.col("before")) / (n + F.col("k"))).alias("mean_after"),
        "score",
    )


STATION_DEMAND_SHIFTS_SQL = f"""
WITH dated AS (
  SELECT start_station_name AS station, CAST({ts('start_time')} AS DATE) AS day FROM trips WHERE {ts('start_time')} IS NOT NULL
), days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS k, COUNT(*) OVER () AS n FROM (SELECT DISTINCT day FROM dated)
), x AS (
  SELECT s.station, k, n, day, (SELECT COUNT(*) FROM dated d WHERE d.station = s.station AND d.day = days.day) AS x
  FROM (SELECT DISTINCT station FROM dated WHERE station IS NOT NULL) s, days
), sums AS (
  SELECT *, SUM(x) OVER (PARTITION BY station ORDER BY k) AS part, SUM(x) OVER (PARTITION BY station) AS total,
         LEAD(day) OVER (PARTITION BY station ORDER BY k) AS next_day FROM x
), scored AS (
  SELECT *, ABS(part * n - k * total) AS away,
         SUM((x - total / n) ** 2) OVER (PARTITION BY station) AS squares FROM sums
), best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station ORDER BY away DESC, k) AS place FROM scored WHERE k < n
)
SELECT station, next_day AS changed_on, part / k AS mean_before, (total - part) / (n - k) AS mean_after,
       away / n / SQRT(squares) AS score
FROM best WHERE place = 1 AND squares > 1e-9 AND away / n / SQRT(squares) > 1.358
"""
