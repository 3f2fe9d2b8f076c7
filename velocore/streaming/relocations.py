"""Fleet relocations kept up to date as the feed arrives, late rows included.

The job reads the de-duplicated feed table (one row per trip, the first
delivery) as a stream.  For each bike and day it keeps the day's trips in state.
When trips arrive, they and the ones right after them get a new "previous
trip"; these are appended to a log, and the latest entry of each trip counts.  A
late trip between two others thereby splits or removes the relocation it
interrupts.  The log also tells where a bike ended each day, from which readers
find what came before a day's first trip.  So the state of a key never grows
beyond one day of one bike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocore.operators.timeline import day_bucket, relocation_condition
from velocore.sources.schema import FEED_SCHEMA
from velocore.sources.sinks import add_part, make_folder
from velocore.streaming.source import ANY_AGE, run

#: In timeline order, so that sorting a day's trips puts them in sequence.
TRIP = ["start_time", "trip_id", "start_station_name", "stop_time", "stop_station_name"]
#: ``place`` is ``first`` for a day's first trip, ``later`` for the others, and ``end`` for where the day ended.
LOG_SCHEMA = (
    "bike_id int, day string, place string, trip_id long, version long, start_time string, start_station_name string, "
    "prev_stop_time string, prev_stop_station_name string"
)


def _entry(place: Column, trip: Column | None, before: Column, is_new: Column) -> Column:
    """A log entry for ``trip``, which follows the trip ``before``; without ``trip``, for where the day ended."""
    of_trip = lambda name, kind: (F.lit(None) if trip is None else trip[name]).cast(kind).alias(name)
    return F.struct(
        place.alias("place"),
        of_trip("trip_id", "long"),
        of_trip("start_time", "string"),
        of_trip("start_station_name", "string"),
        before["stop_time"].alias("prev_stop_time"),
        before["stop_station_name"].alias("prev_stop_station_name"),
        is_new.alias("is_new"),
    )


def _day_entries() -> Column:
    """Entries for the trips of a day whose previous trip may be another now, and for the day's end."""

    def follow(trip: Column, i: Column) -> Column:
        before = F.get("trips", i - 1)
        arrived = (trip["clock"] == F.col("now")) | F.coalesce(before["clock"] == F.col("now"), F.lit(False))
        return _entry(F.when(i == 0, "first").otherwise("later"), trip, before, arrived)

    end = _entry(F.lit("end"), None, F.element_at("trips", -1), F.lit(True))
    return F.filter(F.concat(F.transform("trips", follow), F.array(end)), lambda entry: entry["is_new"])


def feed_relocations_stream(
    spark: SparkSession, first_rows_dir: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the log of fleet relocations from the table that ``dedupe_feed_stream`` writes.

    An aggregation keeps each bike's day in the state store.  All trips of a
    micro-batch carry the same clock, which tells the new ones of a day from those
    it held before.
    """
    rows = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFileAge", ANY_AGE)
        .parquet(first_rows_dir)
        .where(F.col("bike_id").isNotNull())
        .select("bike_id", day_bucket().alias("day"), *TRIP, F.current_timestamp().alias("clock"))
    )
    days = rows.groupBy("bike_id", "day").agg(
        F.sort_array(F.collect_list(F.struct(*TRIP, "clock"))).alias("trips"), F.max("clock").alias("now")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        log = batch.select("bike_id", "day", F.inline(_day_entries())).drop("is_new")
        add_part(log.withColumn("version", F.lit(batch_id).cast("long")), out_dir, f"batch={batch_id}")

    make_folder(spark, out_dir)  # so that readers can start first
    writer = days.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return run(writer, trigger)


def read_relocations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current relocations: the latest entry of each trip, with days joined to the ones before."""
    log = spark.read.schema(LOG_SCHEMA).parquet(out_dir)
    is_end = F.col("place") == "end"
    values = ["version", "place", "start_time", "start_station_name", "prev_stop_time", "prev_stop_station_name"]
    latest = (
        log.groupBy("bike_id", "day", is_end.alias("is_end"), "trip_id")
        .agg(F.max(F.struct(*values)).alias("entry"))
        .select("bike_id", "day", "is_end", "trip_id", "entry.*")
    )
    # One row per bike and day.
    by_day = Window.partitionBy("bike_id").orderBy("day")
    carried = latest.where("is_end").select(
        "bike_id",
        "day",
        F.lag("prev_stop_time").over(by_day).alias("carried_time"),
        F.lag("prev_stop_station_name").over(by_day).alias("carried_name"),
    )
    first = F.col("place") == "first"
    trips = latest.where("NOT is_end").join(carried, ["bike_id", "day"]).withColumns(
        {
            "stopped": F.when(first, F.col("carried_time")).otherwise(F.col("prev_stop_time")),
            "left_at": F.when(first, F.col("carried_name")).otherwise(F.col("prev_stop_station_name")),
        }
    )
    return trips.where(relocation_condition(F.col("left_at"), F.col("start_station_name"))).select(
        "bike_id",
        "trip_id",
        F.col("stopped").alias("start_time"),
        F.col("left_at").alias("start_station_name"),
        F.col("start_time").alias("stop_time"),
        F.col("start_station_name").alias("stop_station_name"),
    )
