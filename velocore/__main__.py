"""Run one job from the command line and write its result.

    python -m velocore top_bikes --tables /data/bikes --out /results/top_bikes --param n=20

``--tables`` is the folder of Parquet tables, ``--out`` the result folder
(replaced), ``--format`` the output format, and each ``--param name=value``
is passed to the job (integers and decimals are converted).  Jobs that keep
files of their own put them under ``--work`` (default: the session's
``spark.checkpoint.dir``), which must be a folder every executor can reach.
With ``--csv`` the trips come from a folder of CSV exports instead of ``--tables``.

    python -m velocore busy_stations_stream --feed /landing --checkpoint /state/busy --out /results/busy

A stream job reads the files landed in ``--feed`` and stops when it has read all;
with ``--every "15 seconds"`` it goes on and looks for new files at that interval.
``refresh_station_days`` and ``abandoned_bikes_stream`` go on by themselves, every
15 seconds, unless ``--once`` is given.  ``--files`` is the number of files taken
at a time: 32, or 1 for jobs whose table is to change with every delivery.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velocore import jobs
from velocore.session import build_session, ship_package
from velocore.sources.csv import load_trip_csv
from velocore.sources.sinks import work_dir, write_result
from velocore.sources.tables import read_trips, table_path
from velocore.streaming import abandoned, deliveries, event_time, lateness, relocations, station_days
from velocore.streaming.source import EVERY_15_SECONDS, read_feed_stream


def _on_kept_rows(job: Callable) -> Callable:
    """An event-time job behind the stage that judges late rows, whose tables are kept with its checkpoints."""

    def start(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **params) -> StreamingQuery:
        kept = f"{checkpoint}/kept"
        lateness.judge_lateness(feed, kept, f"{checkpoint}/late", f"{checkpoint}/judge", trigger=trigger)
        return job(lateness.read_kept_stream(feed.sparkSession, kept), out, f"{checkpoint}/job", trigger=trigger, **params)

    return start


def _relocations(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    first = f"{checkpoint}/first"
    deliveries.dedupe_feed_stream(feed, first, f"{checkpoint}/dedupe", trigger)
    return relocations.feed_relocations_stream(feed.sparkSession, first, out, f"{checkpoint}/job", trigger)


def _with_bike_history(
    feed: DataFrame, out: str, checkpoint: str, tables: str, trigger: dict | None = None
) -> StreamingQuery:
    """``tables`` is the folder that holds the trip history."""
    return deliveries.feed_with_bike_history(feed, read_trips(feed.sparkSession, tables), out, checkpoint, trigger)


def _station_days(feed: DataFrame, out: str, checkpoint: str, tables: str, trigger: dict | None = None) -> StreamingQuery:
    """``tables`` is the folder that holds the trip history."""
    return station_days.refresh_station_days(feed, read_trips(feed.sparkSession, tables), out, checkpoint, trigger)


STREAMS = {
    "refresh_station_days": _station_days,
    "abandoned_bikes_stream": abandoned.abandoned_bikes_stream,
    "busy_stations_stream": deliveries.busy_stations_stream,
    "busy_stations_processing_time": deliveries.busy_stations_processing_time,
    "ingest_trip_feed_stream": deliveries.ingest_trip_feed_stream,
    "dedupe_feed_stream": deliveries.dedupe_feed_stream,
    "departures_running_total_stream": deliveries.departures_running_total_stream,
    "stamp_feed_arrivals": deliveries.stamp_feed_arrivals,
    "feed_with_bike_history": _with_bike_history,
    "feed_relocations_stream": _relocations,
    "busy_stations_event_time": _on_kept_rows(event_time.busy_stations_event_time),
    "sliding_departures_stream": _on_kept_rows(event_time.sliding_departures_stream),
    "bike_sessions_stream": _on_kept_rows(event_time.bike_sessions_stream),
}


#: Jobs that run until they are stopped, unless told otherwise.
CONTINUOUS = {"refresh_station_days", "abandoned_bikes_stream"}
#: Jobs whose table is to change with every delivered file.
ONE_BY_ONE = {"refresh_station_days", "departures_running_total_stream"}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m velocore", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted([*registry, *STREAMS]))
    parser.add_argument("--tables")
    parser.add_argument("--csv")
    parser.add_argument("--feed")
    parser.add_argument("--checkpoint")
    parser.add_argument("--every")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--files", type=int)
    parser.add_argument("--out", required=True)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--work", default=None)
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    if args.job in STREAMS and not (args.feed and args.checkpoint):
        parser.error("a stream job needs --feed and --checkpoint")
    if args.job not in STREAMS and not (args.tables or args.csv):
        parser.error("a job needs --tables or --csv")

    spark = build_session(f"velocore-{args.job}", args.master)
    if args.work and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.work)
    ship_package(spark)
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    if args.job in STREAMS:
        trigger = {"processingTime": args.every} if args.every else None
        if args.job in CONTINUOUS and not (args.every or args.once):
            trigger = EVERY_15_SECONDS
        feed = read_feed_stream(spark, args.feed, args.files or (1 if args.job in ONE_BY_ONE else 32))
        STREAMS[args.job](feed, args.out, args.checkpoint, trigger=trigger, **params)
        if trigger:
            spark.streams.awaitAnyTermination()
    else:
        tables = args.tables
        if args.csv:
            tables = work_dir(spark, "tables")
            load_trip_csv(spark, args.csv, table_path(tables, "trips"), table_path(tables, "rejected_lines"))
        write_result(registry[args.job](spark, tables, **params), args.out, args.format)
    spark.stop()


if __name__ == "__main__":
    main()
