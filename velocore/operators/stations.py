"""Station-side views of trips.

Stations are identified by name.  ``trip_ends`` turns each trip into its two
ends (a departure and an arrival) in one pass over the input, so jobs that
count both sides read the table once and shuffle once, instead of aggregating
each side separately and joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPART = "departure"
ARRIVE = "arrival"


def trip_ends(trips: DataFrame, extra: dict | None = None) -> DataFrame:
    """One row per trip end: ``station``, ``side`` and any extra per-side columns.

    ``extra`` maps an output column to a pair ``(start_expr, stop_expr)``.
    Ends with a null station name are dropped.
    """
    extra = extra or {}
    start = F.struct(
        F.col("start_station_name").alias("station"),
        F.lit(DEPART).alias("side"),
        *[F.col(pair[0]).alias(name) if isinstance(pair[0], str) else pair[0].alias(name) for name, pair in extra.items()],
    )
    stop = F.struct(
        F.col("stop_station_name").alias("station"),
        F.lit(ARRIVE).alias("side"),
        *[F.col(pair[1]).alias(name) if isinstance(pair[1], str) else pair[1].alias(name) for name, pair in extra.items()],
    )
    ends = trips.select(F.explode(F.array(start, stop)).alias("end")).select("end.*")
    return ends.where(F.col("station").isNotNull())


def side_counts(ends: DataFrame, keys: list[str], departures: str, arrivals: str) -> DataFrame:
    """Count departures and arrivals per key in one aggregation; absent sides are 0."""
    return ends.groupBy(*keys).agg(
        F.count_if(F.col("side") == DEPART).cast("long").alias(departures),
        F.count_if(F.col("side") == ARRIVE).cast("long").alias(arrivals),
    )
