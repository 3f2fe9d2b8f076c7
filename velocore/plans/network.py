"""The station network: importance ranks, communities, usage clusters and a rebalancing plan."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.functions.times import ride_hour
from velocore.operators.graph import connected_components, pagerank, shortest_paths
from velocore.operators.stations import trip_ends
from velocore.plans.stations import daily_net_flow


def station_nodes(trips: DataFrame) -> DataFrame:
    """Every non-null station name seen at either end of a trip."""
    return trip_ends(trips).select(F.col("station").alias("node")).distinct()


def station_rank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Station importance from a damped random walk over trip flows.

    Edge weights are trips between two different named stations (repeats
    count); a station with no outgoing trips spreads its rank evenly.
    """
    edges = (
        trips.where(
            F.col("start_station_name").isNotNull()
            & F.col("stop_station_name").isNotNull()
            & (F.col("start_station_name") != F.col("stop_station_name"))
        )
        .groupBy(F.col("start_station_name").alias("src"), F.col("stop_station_name").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    ranks = pagerank(station_nodes(trips), edges, damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("station"), "rank")


def station_communities(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Stations grouped by frequent trips in either direction.

    Two stations are linked when trips between them, both directions
    together, reach ``min_trips``; a component is named by its smallest
    station name.
    """
    a = F.least("start_station_name", "stop_station_name")
    b = F.greatest("start_station_name", "stop_station_name")
    links = (
        trips.where(
            F.col("start_station_name").isNotNull()
            & F.col("stop_station_name").isNotNull()
            & (F.col("start_station_name") != F.col("stop_station_name"))
        )
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= F.lit(min_trips))
    )
    components = connected_components(station_nodes(trips), links)
    return components.select(F.col("node").alias("station"), "component")


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Per station, its share of departures and of arrivals in each hour of the day (48 values)."""
    ends = trip_ends(trips, {"hour": (ride_hour("start_time"), ride_hour("stop_time"))}).where(
        F.col("hour").isNotNull()
    )
    slot = F.when(F.col("side") == "departure", F.col("hour")).otherwise(F.col("hour") + 24)
    per_slot = ends.groupBy("station", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    totals = Window.partitionBy("station")
    shares = per_slot.withColumn("share", F.col("n") / F.sum("n").over(totals))
    profile = shares.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "share"))).alias("_m"),
        F.sum("n").alias("trip_ends"),
    )
    return profile.select(
        "station",
        "trip_ends",
        F.array(*[F.coalesce(F.col("_m")[i], F.lit(0.0)) for i in range(48)]).alias("profile"),
    )


def station_clusters(trips: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Stations clustered by the shape of their hourly departures and arrivals.

    Each station is described by its shares of departures and arrivals per
    hour of the day; k-means (Spark ML, distributed) groups similar shapes,
    so commuter origins, commuter destinations and leisure spots separate.
    """
    profiles = hourly_profiles(trips).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    clustered = model.transform(profiles)
    return clustered.select(
        "station",
        F.col("cluster").cast("int").alias("cluster"),
        "trip_ends",
        F.aggregate(F.slice("profile", 1, 24), F.lit(0.0), lambda acc, x: acc + x).alias("departure_share"),
    )


def rebalancing_plan(trips: DataFrame) -> DataFrame:
    """Truck moves per date that offset the day's net trip flows.

    Stations that gained bikes over a date (net > 0) give, stations that
    lost bikes (net < 0) receive.  Per date, givers are laid end to end on
    a line by decreasing surplus and receivers by decreasing shortage; each
    stretch where a giver's and a receiver's spans overlap is one move of
    that many bikes.  Found by one sort of the span boundaries per date,
    never by pairing every giver with every receiver; the moves per date
    are at most givers plus receivers, and each move covers as much as it
    can, so large imbalances are served by few trips.
    """
    net = daily_net_flow(trips).where(F.col("net") != 0).select("ride_date", "station", "net")
    order = Window.partitionBy("ride_date", "give").orderBy(F.desc(F.abs("net")), "station")
    spans = (
        net.withColumn("give", F.col("net") > 0)
        .withColumn("size", F.abs("net"))
        .withColumn("upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("from", F.col("upto") - F.col("size"))
    )
    limit = spans.groupBy("ride_date").agg(
        F.least(
            F.sum(F.when(F.col("give"), F.col("size")).otherwise(0)),
            F.sum(F.when(~F.col("give"), F.col("size")).otherwise(0)),
        ).alias("movable")
    )
    cuts = spans.select(
        "ride_date",
        F.col("from").alias("at"),
        F.when(F.col("give"), F.col("station")).alias("giver"),
        F.when(~F.col("give"), F.col("station")).alias("receiver"),
    )
    sweep = Window.partitionBy("ride_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    points = (
        cuts.groupBy("ride_date", "at")
        .agg(F.max("giver").alias("giver"), F.max("receiver").alias("receiver"))
        .withColumn("giver", F.last("giver", ignorenulls=True).over(sweep))
        .withColumn("receiver", F.last("receiver", ignorenulls=True).over(sweep))
        .withColumn("next_at", F.lead("at").over(Window.partitionBy("ride_date").orderBy("at")))
        .join(limit, "ride_date")
    )
    stretches = points.select(
        "ride_date",
        "giver",
        "receiver",
        (F.least(F.coalesce("next_at", "movable"), "movable") - F.col("at")).alias("bikes"),
    ).where((F.col("bikes") > 0) & F.col("giver").isNotNull() & F.col("receiver").isNotNull())
    return stretches.groupBy(
        "ride_date", F.col("giver").alias("from_station"), F.col("receiver").alias("to_station")
    ).agg(F.sum("bikes").alias("bikes"))


def fastest_ride_chains(trips: DataFrame, station: str = "Grand Terminal Concourse") -> DataFrame:
    """How fast each station can be reached from ``station`` by a chain of rides, and where to change bikes.

    A ride between two stations takes the median duration of its trips (the lower
    of two middle ones).  Of chains that are equally fast, the one with the fewest rides
    counts, and of its possible last stations the first by name.
    """
    named = "start_station_name IS NOT NULL AND stop_station_name IS NOT NULL AND start_station_name <> stop_station_name"
    routes = (
        trips.where(f"{named} AND trip_duration > 0")
        .groupBy(F.col("start_station_name").alias("src"), F.col("stop_station_name").alias("dst"))
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration)").cast("long").alias("length"))
    )
    found = shortest_paths(routes, station)
    return found.select(
        F.col("node").alias("station"), F.col("length").alias("seconds"), F.col("steps").alias("rides"), F.col("previous").alias("previous_station")
    )
