"""Per-bike timelines: each bike's trips in order, and the row before each trip.

A bike's timeline orders its rows by start time text, then trip_id (other
columns only break ties between different rows, so results repeat).

The previous-row columns are computed without putting a whole bike into one
window.  Rows are first split into (bike, bucket) groups, where the bucket is
a coarse prefix of the ordering (the start day): ``lag`` runs inside each
group, and the first row of a group takes its previous row from a small table
with one summary row per (bike, bucket): the group's last row, carried over
to the next non-empty bucket with a window over that bike's buckets.  The
result is the same as one window per bike, but a bike with a huge history is
spread over as many tasks as it has days, and the large side is shuffled once,
on (bike, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocore.functions.times import trip_time

BIKE = "bike_id"
# Seconds per timeline bucket for timed rows: one day.
BUCKET_SECONDS = 86400


def timeline_keys() -> list[str]:
    """Timeline order: start time text, trip id, then tie-breaks (all ascending, nulls first)."""
    return ["start_time", "trip_id", "stop_time", "stop_station_name", "start_station_name"]


def day_bucket() -> Column:
    """Bucket of a row on the text timeline: its start date text, a prefix of the order.

    Never null: a missing start time gets the empty text, which sorts first
    like the null it stands for.
    """
    return F.coalesce(F.substring("start_time", 1, 10), F.lit(""))


def with_previous(
    df: DataFrame,
    columns: dict,
    bike: str = BIKE,
    keys: list[str] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``{alias: column}``: each column's value on the bike's previous row.

    ``keys`` are the ordering columns (ascending, nulls first) and
    ``bucket`` a never-null expression whose order agrees with them (a prefix
    of the order), used to split a bike's rows.  Rows without a bike are
    dropped.  The first row of a bike gets nulls.
    """
    keys = keys or timeline_keys()
    bucket = day_bucket() if bucket is None else bucket
    values = sorted(set(columns.values()))
    rows = df.where(F.col(bike).isNotNull()).withColumn("_bucket", bucket)

    in_group = Window.partitionBy(bike, "_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    whole = in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lagged = (
        rows.withColumns({f"_lag_{v}": F.lag(v).over(in_group) for v in values})
        .withColumns({f"_end_{v}": F.last(v).over(whole) for v in values})
        .withColumn("_first", F.row_number().over(in_group) == 1)
    )

    # One row per (bike, bucket), taken from the windowed rows (no second
    # scan): the last row of the bike's previous non-empty bucket.
    across = Window.partitionBy(bike).orderBy("_bucket")
    carried = lagged.where("_first").select(
        bike, "_bucket", *[F.lag(f"_end_{v}").over(across).alias(f"_before_{v}") for v in values]
    )
    joined = lagged.join(carried, [bike, "_bucket"], "left")
    result = joined.withColumns(
        {
            alias: F.when(F.col("_first"), F.col(f"_before_{v}")).otherwise(F.col(f"_lag_{v}"))
            for alias, v in columns.items()
        }
    )
    helpers = [f"_{kind}_{v}" for v in values for kind in ("lag", "end", "before")]
    return result.drop("_bucket", "_first", *helpers)


def relocation_condition(prev_stop: Column, this_start: Column) -> Column:
    """A move by staff: the trip starts where the bike was not left.

    Both names must be known; ``!=`` on a null is not true, so a null on
    either side never counts as a move.
    """
    return prev_stop.isNotNull() & this_start.isNotNull() & (prev_stop != this_start)


def relocations(trips: DataFrame, bike: str = BIKE) -> DataFrame:
    """Every gap in which a bike changed station without being ridden.

    One row per trip whose start station differs from the previous trip's
    stop station on the same bike.  The gap is described with trip column
    names: it starts at the previous stop and stops at this start.
    """
    timeline = with_previous(
        trips.where(F.col(bike).isNotNull()).select(
            bike, "trip_id", "start_time", "start_station_name", "stop_time", "stop_station_name"
        ),
        {"prev_stop_time": "stop_time", "prev_stop_station_name": "stop_station_name"},
        bike,
    )
    moved = timeline.where(
        relocation_condition(F.col("prev_stop_station_name"), F.col("start_station_name"))
    )
    return moved.select(
        F.col(bike),
        F.col("trip_id"),
        F.col("prev_stop_time").alias("start_time"),
        F.col("prev_stop_station_name").alias("start_station_name"),
        F.col("start_time").alias("stop_time"),
        F.col("start_station_name").alias("stop_station_name"),
    )


def timed_rows(trips: DataFrame, bike: str = BIKE) -> DataFrame:
    """Rows with a bike and both times parseable, with parsed ``start_ts``/``stop_ts``."""
    return trips.select(
        bike,
        "trip_id",
        trip_time("start_time").alias("start_ts"),
        trip_time("stop_time").alias("stop_ts"),
    ).where(F.col(bike).isNotNull() & F.col("start_ts").isNotNull() & F.col("stop_ts").isNotNull())


TIMED_KEYS = ["start_ts", "trip_id", "stop_ts"]


def timed_bucket() -> Column:
    """Day number of the parsed start, a prefix of the timed order."""
    return F.floor(F.unix_seconds("start_ts") / BUCKET_SECONDS)
