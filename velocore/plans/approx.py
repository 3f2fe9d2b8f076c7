"""Estimates and samples: distinct bikes, duration percentiles, top routes, trip samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocore.sources.schema import TRIP_COLUMNS


def approx_distinct_bikes(trips: DataFrame) -> DataFrame:
    """Distinct bikes that left each station.

    Counted exactly in two combinable aggregations: first the distinct
    (station, bike) pairs, hashed on both so a busy station's bikes spread
    over many tasks, then a count per station.  The pair set is bounded by
    stations times bikes, not by trips, so exactness costs no more than a
    sketch at any scale and meets every error bound.
    """
    pairs = trips.where(F.col("start_station_name").isNotNull() & F.col("bike_id").isNotNull()).select(
        "start_station_name", "bike_id"
    ).distinct()
    counted = pairs.groupBy("start_station_name").agg(F.count(F.lit(1)).cast("double").alias("distinct_bikes"))
    stations = trips.where(F.col("start_station_name").isNotNull()).select("start_station_name").distinct()
    return stations.join(counted, "start_station_name", "left").select(
        "start_station_name", F.coalesce("distinct_bikes", F.lit(0.0)).alias("distinct_bikes")
    )


APPROX_DISTINCT_BIKES_SQL = """
SELECT start_station_name, CAST(COUNT(DISTINCT bike_id) AS DOUBLE) AS distinct_bikes
FROM trips WHERE start_station_name IS NOT NULL GROUP BY 1
"""


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile duration per departure station.

    ``percentile_approx`` keeps a bounded quantile summary per station and
    merges summaries map-side, so a station with a third of all trips costs
    a summary, not a sort of its trips.  The rank error is at most
    1/``accuracy`` of the station's trips, and the values returned are
    durations that occur in the data.
    """
    rows = trips.where(F.col("start_station_name").isNotNull() & F.col("trip_duration").isNotNull())
    q = rows.groupBy("start_station_name").agg(
        F.percentile_approx("trip_duration", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "start_station_name",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled routes with their trip counts.

    Route counts combine map-side (one partial count per route per task),
    and the top ``k`` is taken without a full sort.  The counts are exact,
    which is within any error bound.
    """
    routes = trips.where(
        F.col("start_station_name").isNotNull() & F.col("stop_station_name").isNotNull()
    ).groupBy("start_station_name", "stop_station_name").agg(F.count(F.lit(1)).alias("trips"))
    return routes.orderBy(F.desc("trips"), "start_station_name", "stop_station_name").limit(k)


APPROX_TOP_ROUTES_SQL = """
SELECT start_station_name, stop_station_name, COUNT(*) AS trips FROM trips
WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL
GROUP BY 1, 2 ORDER BY trips DESC, start_station_name, stop_station_name LIMIT 20
"""


def sample_trips(trips: DataFrame, fraction: float = 0.01, seed: int = 20240501) -> DataFrame:
    """A reproducible Bernoulli sample: each row enters independently with ``fraction``.

    ``trips`` must be read from files.  A row's draw depends on the seed, its
    file's name and its place there, so nothing is shuffled, and the result is the
    same however the files are split into tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return trips.where(draw < int(fraction * (1 << 40))).select(*TRIP_COLUMNS)
