"""Event-time stream jobs: busy stations per hour, sliding departures, bike sessions.

Event time is the parsed trip start.  The jobs read the kept rows of
``velocore.streaming.lateness``, which has judged each file's late rows against
the files before it, so any number of files can share a micro-batch.  No kept
row is below a watermark that Spark can have reached here.  Windows and sessions
are emitted once, when the watermark passes their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocore.streaming.source import append_to_table

DELAY = "2 hours"


def _departures(kept: DataFrame, window: Column, delay: str, count: str) -> DataFrame:
    return (
        kept.withWatermark("event_time", delay)
        .groupBy(window.alias("window"), "start_station_name")
        .agg(F.count(F.lit(1)).alias(count))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "start_station_name", count)
    )


def busy_stations_event_time(
    kept: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    min_trips: int = 8,
    window: str = "1 hour",
    delay: str = DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stations with at least ``min_trips`` departures per hour of trip start time."""
    counts = _departures(kept, F.window("event_time", window), delay, "num_departures")
    return append_to_table(counts.where(F.col("num_departures") >= min_trips), out_dir, checkpoint_dir, trigger)


def sliding_departures_stream(
    kept: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    window: str = "1 hour",
    slide: str = "15 minutes",
    delay: str = DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Departures per station over one-hour windows sliding every fifteen minutes."""
    counts = _departures(kept, F.window("event_time", window, slide), delay, "departures")
    return append_to_table(counts, out_dir, checkpoint_dir, trigger)


def bike_sessions_stream(
    kept: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    gap: str = "30 minutes",
    delay: str = DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-bike usage sessions that close after ``gap`` without a new trip start.

    A trip that starts just as a session ends still joins it.  So a session is
    final only once the watermark is past its end; the extra millisecond of delay
    says so, as trip times have whole seconds.
    """
    sessions = (
        kept.where(F.col("bike_id").isNotNull())
        .withWatermark("event_time", f"{delay} 1 millisecond")
        .groupBy("bike_id", F.session_window("event_time", gap).alias("session"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("bike_id", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"), "trips")
    )
    return append_to_table(sessions, out_dir, checkpoint_dir, trigger)


def read_window_counts(spark: SparkSession, out_dir: str, count_col: str = "num_departures") -> DataFrame:
    """The windows emitted so far by ``busy_stations_event_time`` or ``sliding_departures_stream``."""
    return spark.read.schema(
        f"window_start timestamp, window_end timestamp, start_station_name string, {count_col} long"
    ).parquet(out_dir)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions emitted so far by ``bike_sessions_stream``."""
    return spark.read.schema(
        "bike_id int, session_start timestamp, session_end timestamp, trips long"
    ).parquet(out_dir)
