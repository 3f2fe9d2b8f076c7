"""Stream jobs whose result does not depend on event time.

These jobs keep results per delivered file or as running totals, so the
grouping of files into micro-batches never changes the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from velocore.plans.feed import busy_stations_per_file
from velocore.plans.fleet import bike_ride_totals
from velocore.sources.schema import FEED_COLUMNS, FEED_SCHEMA, TRIP_COLUMNS
from velocore.sources.sinks import add_part, make_folder, read_latest, shared_root, write_version
from velocore.streaming.source import append_to_table, run


def _overwrite_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch`` partition ``batch_id``.

    Dynamic partition overwrite replaces only that partition, so a batch
    that is retried after a failure replaces its earlier attempt instead of
    adding to it.
    """
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(out_dir)
    )


def busy_stations_stream(
    feed_stream: DataFrame, out_dir: str, checkpoint_dir: str, min_trips: int = 8, trigger: dict | None = None
) -> StreamingQuery:
    """Per delivered file, stations with at least ``min_trips`` departures.

    Each micro-batch applies the batch definition (``busy_stations_per_file``)
    to the files it read and writes the rows as its own partition; the
    result is the union of all partitions.  Counting per file, not per
    batch, keeps the result independent of how files are grouped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(busy_stations_per_file(batch, min_trips), out_dir, batch_id)

    writer = (
        feed_stream.select("feed_file", "start_station_name")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    return run(writer, trigger)


BUSY_SCHEMA = "feed_file string, start_station_name string, num_departures long, batch long"
RUNNING_TOTAL_SCHEMA = "start_station_name string, departures long"
HISTORY_SCHEMA = (
    "trip_id long, feed_file string, bike_id int, history_total_time long, history_trips long"
)
PROCESSING_TIME_SCHEMA = (
    "window_start timestamp, window_end timestamp, start_station_name string, num_departures long"
)


def read_busy_stations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-file busy stations written so far by ``busy_stations_stream``."""
    return spark.read.schema(BUSY_SCHEMA).parquet(out_dir).select(
        "feed_file", "start_station_name", "num_departures"
    )


def read_running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = read_latest(spark, out_dir)
    return spark.createDataFrame([], RUNNING_TOTAL_SCHEMA) if totals is None else totals


def read_bike_history(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(out_dir)


def read_processing_time(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PROCESSING_TIME_SCHEMA).parquet(out_dir)


def read_stamped(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(StructType([*FEED_SCHEMA.fields]).add("processed_at", "timestamp")).parquet(out_dir)


def ingest_trip_feed_stream(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every feed row once in a Parquet table, all eighteen columns unchanged.

    The file sink records each committed batch in its own log, and readers
    of the folder only see committed files, so stops and restarts neither
    lose nor repeat rows.
    """
    return append_to_table(feed_stream, out_dir, checkpoint_dir, trigger)


def read_landed_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(out_dir).select(*FEED_COLUMNS)


def dedupe_feed_stream(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first delivered row of each trip_id; later copies and corrections are dropped.

    An aggregation keeps each trip's first row in the state store, so a resend
    or a correction days later is still recognized, and many files can share a
    micro-batch.  All rows of a micro-batch carry the same clock.  So a trip is
    new, and is written, exactly if the clocks it has seen are all the same.
    """
    first = F.min(F.struct("landed_at", "feed_file", *TRIP_COLUMNS)).alias("row")
    trips = (
        feed_stream.withColumn("clock", F.current_timestamp())
        .groupBy(F.col("trip_id").alias("trip"))
        .agg(first, F.min("clock").alias("since"), F.max("clock").alias("now"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        add_part(batch.where("since = now").select("row.*").select(*FEED_COLUMNS), out_dir, f"batch={batch_id}")

    make_folder(feed_stream.sparkSession, out_dir)  # so that readers can start first
    writer = trips.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return run(writer, trigger)


def departures_running_total_stream(
    feed_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuously updated departures per start station (null name a group).

    A streaming aggregation keeps one running count per station in the
    state store; after every batch the complete table, one row per station,
    becomes the new version of the result, so readers always find one.  The state, not the output, carries the
    totals, so a restart never counts a file twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_dir)

    totals = feed_stream.groupBy("start_station_name").agg(F.count(F.lit(1)).alias("departures"))
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    return run(writer, trigger)


def stamp_feed_arrivals(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Stamp every arriving row with the processing clock of the micro-batch that read it.

    ``current_timestamp`` is fixed once per micro-batch, so all rows read
    together share one stamp.
    """
    stamped = feed_stream.withColumn("processed_at", F.current_timestamp())
    return append_to_table(stamped, out_dir, checkpoint_dir, trigger)


def feed_with_bike_history(
    feed_stream: DataFrame, trips: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Enrich each arriving feed row with its bike's historical ride time and trip count.

    A stream-static left join: the history side is the per-bike totals of
    the trip table (one row per bike).  They are computed once, when the stream
    starts, and not again for every micro-batch.
    """
    shared_root(trips.sparkSession)
    history = bike_ride_totals(trips.where(F.col("bike_id").isNotNull())).select(
        "bike_id",
        F.col("totalTime").alias("history_total_time"),
        F.col("numTrips").alias("history_trips"),
    ).checkpoint()
    enriched = feed_stream.select("trip_id", "feed_file", "bike_id").join(history, "bike_id", "left")
    return append_to_table(enriched.select("trip_id", "feed_file", "bike_id", "history_total_time", "history_trips"), out_dir, checkpoint_dir, trigger)


def busy_stations_processing_time(
    feed_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    min_trips: int = 8,
    window: str = "5 seconds",
    delay: str = "5 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Busy stations per window of the processing clock.

    Each row's start time is replaced by the clock of the micro-batch that
    read it, then rows are counted per window of that clock and station.  A
    window is emitted once, after the watermark (clock minus ``delay``) passes
    its end, which happens in a later micro-batch.  The counts follow
    arrival, not trip time, so they vary from run to run.
    """
    clocked = feed_stream.withColumn("clock", F.current_timestamp()).withWatermark("clock", delay)
    counts = clocked.groupBy(F.window("clock", window), "start_station_name").agg(
        F.count(F.lit(1)).alias("num_departures")
    )
    busy = counts.where(F.col("num_departures") >= F.lit(min_trips)).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "start_station_name",
        "num_departures",
    )
    return append_to_table(busy, out_dir, checkpoint_dir, trigger)
