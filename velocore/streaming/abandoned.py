"""Bikes left at a station and not taken again within a day, from the feed as it arrives.

A join of the feed with itself looks, for each place where a bike was left, for a
later ride of the same bike.  Rides can be delivered late, so a report waits
until the feed has moved on far enough; the watermark follows the landing times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocore.functions.times import trip_time
from velocore.streaming.source import EVERY_15_SECONDS, append_to_table

REPORT_SCHEMA = "bike_id int, left_at timestamp, station string"
#: How long a ride is remembered after it landed.  Only a ride of more than about four weeks needs more.
REMEMBERED = "30 days"


def abandoned_bikes_stream(
    feed_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    limit_hours: int = 24,
    wait_hours: int = 14,
    trigger: dict | None = EVERY_15_SECONDS,
) -> StreamingQuery:
    """Append bike_id, left_at and station of every bike that nobody took within ``limit_hours``.

    A report is final: it comes when a file has landed more than ``wait_hours``
    after the limit, and rows that land later than that count neither as a place
    where a bike was left nor as a ride.
    """
    hours = lambda n: F.make_dt_interval(hours=F.lit(n))
    rides = (
        feed_stream.select("bike_id", trip_time("start_time").alias("start"), trip_time("stop_time").alias("stop"), "stop_station_name", "landed_at")
        .where(F.col("bike_id").isNotNull() & (F.col("stop") >= F.col("start")))
        .where(F.col("landed_at") <= F.col("stop") + hours(limit_hours + wait_hours))
    )
    left = (
        rides.select("bike_id", F.col("stop").alias("left_at"), F.col("stop_station_name").alias("station"))
        .withColumn("over", F.col("left_at") + hours(limit_hours + wait_hours))
        .withWatermark("over", "0 seconds")
        .dropDuplicates(["bike_id", "left_at", "station", "over"])
    )
    taken = rides.select(F.col("bike_id").alias("bike"), "start", "stop", "landed_at").withWatermark("landed_at", "1 millisecond")
    again = (
        (F.col("bike_id") == F.col("bike"))
        & (F.col("stop") > F.col("left_at"))
        & (F.col("start") <= F.col("left_at") + hours(limit_hours))
        & (F.col("landed_at") <= F.col("over"))
        & (F.col("over") <= F.col("landed_at") + F.expr(f"INTERVAL {REMEMBERED}"))
    )
    reports = left.join(taken, again, "left_outer").where("bike IS NULL").select("bike_id", "left_at", "station")
    return append_to_table(reports, out_dir, checkpoint_dir, trigger)


def read_abandoned_bikes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(out_dir)
