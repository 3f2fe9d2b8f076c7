"""Daily departures and arrivals per station, kept right while the feed corrects trips.

The job keeps every trip's current version in a table (see
``velocore.plans.feed.changed_trips``).  When a delivery changes a trip, the ends
of its former version are taken out of the counts and those of the new one are
added.  So nothing is counted again, and no row is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocore.functions.times import ride_date
from velocore.plans.feed import begin_history, changed_trips, store_changes
from velocore.sources.parts import parts_in_use, read_parts
from velocore.sources.schema import FEED_COLUMNS, FEED_SCHEMA
from velocore.sources.sinks import add_part, read_latest, shared_root
from velocore.streaming.source import EVERY_15_SECONDS, run

DAYS_SCHEMA = "station string, ride_date date, departures long, arrivals long"


def _ends(row: str, count: int) -> list:
    """Both ends of a trip version, each to be counted ``count`` times."""
    return [
        F.struct(
            F.col(f"{row}.{end}_station_name").alias("station"),
            ride_date(f"{row}.{end}_time").alias("ride_date"),
            F.lit(count if end == "start" else 0).cast("long").alias("departures"),
            F.lit(count if end == "stop" else 0).cast("long").alias("arrivals"),
        )
        for end in ("start", "stop")
    ]


def _counts(changes: DataFrame) -> DataFrame:
    """What trip versions ``new`` add to the counts, less what their ``old`` ones had added."""
    ends = changes.select(F.inline(F.array(*_ends("new", 1), *_ends("old", -1))))
    return ends.where("station IS NOT NULL AND ride_date IS NOT NULL")


def _total(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("station", "ride_date").agg(*(F.sum(c).alias(c) for c in ("departures", "arrivals")))
    return totals.where("departures > 0 OR arrivals > 0")


def refresh_station_days(
    feed_stream: DataFrame, trips: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = EVERY_15_SECONDS
) -> StreamingQuery:
    """Keep the table of daily counts in ``out_dir`` up to date with the feed; it begins with ``trips``.

    ``read_station_days`` reads the table.  A trip counts as its latest delivered
    file has it.  Every micro-batch makes one new version of the table, numbered
    after it, so a batch that is repeated after a failure counts once.  The
    checkpoint belongs to this table: neither can be used without the other.
    """
    spark = trips.sparkSession
    shared_root(spark)
    history, days = f"{out_dir}/trips", f"{out_dir}/days"
    if not parts_in_use(spark, history):
        begin_history(trips, None, history)
    if read_latest(spark, days) is None:
        # Nothing was delivered yet, so the stored history is still what the table begins with.
        add_part(_total(_counts(_new_only(read_parts(spark, history, FEED_SCHEMA)))), days, "version=0")

    def update(batch: DataFrame, batch_id: int) -> None:
        changes = changed_trips(spark, batch, history).checkpoint()
        before = spark.read.schema(DAYS_SCHEMA).parquet(f"{days}/version={batch_id}")
        # First the counts, then the trips: a repeated batch finds either both or only the counts done.
        add_part(_total(before.unionByName(_counts(changes))), days, f"version={batch_id + 1}")
        store_changes(changes, history)

    return run(feed_stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir), trigger)


def _new_only(versions: DataFrame) -> DataFrame:
    row = F.struct(*FEED_COLUMNS)
    return versions.select(row.alias("new"), F.when(F.lit(False), row).alias("old"))


def read_station_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest daily counts: station, ride_date, departures and arrivals."""
    return read_latest(spark, f"{out_dir}/days").select("station", "ride_date", "departures", "arrivals")
