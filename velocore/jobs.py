"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` entry per table (``trips``, ``trip_feed``,
``batch_outputs``, ``stream_outputs``).  Jobs that keep tables or models of their
own take the folder for them; without one, each run uses a new folder under the
session's shared work folder (see ``velocore.sources.sinks.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocore.plans import approx, checks, demand, fleet, models, network, publish, quality, stations, upkeep
from velocore.plans import feed as feed_plans
from velocore.sources.sinks import shared_root, work_dir, write_result
from velocore.sources.tables import read_table, read_trip_feed, read_trips
from velocore.streaming.deliveries import read_busy_stations


# Bike jobs -----------------------------------------------------------------

def top_bikes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return fleet.top_bikes(read_trips(spark, tables_dir), n)


def bike_ride_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.bike_ride_totals(read_trips(spark, tables_dir))


def bike_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.bike_ranking(read_trips(spark, tables_dir))


def bike_trips(spark: SparkSession, tables_dir: str, bike: int = 10001) -> DataFrame:
    return fleet.bike_trips(read_trips(spark, tables_dir), bike)


def bike_relocations(spark: SparkSession, tables_dir: str, bike: int = 10001) -> DataFrame:
    return fleet.bike_relocations(read_trips(spark, tables_dir), bike)


def fleet_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.fleet_relocations(read_trips(spark, tables_dir))


def rebalancing_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.rebalancing_by_station(read_trips(spark, tables_dir))


def previous_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.previous_trip(read_trips(spark, tables_dir))


def bike_last_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.bike_last_location(read_trips(spark, tables_dir))


def bike_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.bike_daily_utilization(read_trips(spark, tables_dir))


def bike_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.bike_idle_gaps(read_trips(spark, tables_dir))


def overlapping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.overlapping_trips(read_trips(spark, tables_dir))


def bike_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    return fleet.bike_sessions(read_trips(spark, tables_dir), gap)


# Station jobs --------------------------------------------------------------

def station_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_flow(read_trips(spark, tables_dir))


def station_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_departures(read_trips(spark, tables_dir))


def station_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_arrivals(read_trips(spark, tables_dir))


def station_day_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_day_departures(read_trips(spark, tables_dir))


def busy_station_days(spark: SparkSession, tables_dir: str, min_trips: int = 8) -> DataFrame:
    return stations.busy_station_days(read_trips(spark, tables_dir), min_trips)


def hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.hourly_departure_profile(read_trips(spark, tables_dir))


def daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.daily_net_flow(read_trips(spark, tables_dir))


def od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.od_matrix(read_trips(spark, tables_dir))


def route_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.route_duration_stats(read_trips(spark, tables_dir))


def top_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_stations_per_day(read_trips(spark, tables_dir))


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_directory(read_trips(spark, tables_dir))


def station_id_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_id_renames(read_trips(spark, tables_dir))


def shared_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.shared_station_names(read_trips(spark, tables_dir))


def daily_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.daily_fleet_summary(read_trips(spark, tables_dir))


def long_trips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.long_trips_by_day(read_trips(spark, tables_dir))


def rider_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.rider_profile(read_trips(spark, tables_dir))


# Quality jobs --------------------------------------------------------------

def validate_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean and quarantined trips as two tables; returns what is quarantined, and why."""
    out_dir = out_dir or work_dir(spark, "validated_trips")
    _, quarantined = quality.store_validated_trips(read_trips(spark, tables_dir), out_dir)
    return quarantined.select("trip_id", "reasons")


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_trips(read_trips(spark, tables_dir))


def parse_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_trip_times(read_trips(spark, tables_dir))


def duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_mismatch(read_trips(spark, tables_dir))


def trip_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_speed_outliers(read_trips(spark, tables_dir))


def export_trips_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return quality.export_trips_by_day(read_trips(spark, tables_dir), out_dir or work_dir(spark, "trips_by_day"))


# Feed jobs -----------------------------------------------------------------

def merge_feed_into_trips(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Upsert the feed into the trip history kept in ``history_dir``; returns the new history."""
    history_dir = history_dir or work_dir(spark, "trip_history")
    return feed_plans.update_trip_history(read_trips(spark, tables_dir), read_trip_feed(spark, tables_dir), history_dir)


def reconcile_stream_with_batch(spark: SparkSession, tables_dir: str, stream_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write where the table that ``busy_stations_stream`` keeps in ``stream_dir`` disagrees with the whole feed."""
    out_dir = out_dir or work_dir(spark, "stream_differences")
    stored = read_busy_stations(spark, stream_dir)
    write_result(feed_plans.reconcile_stream_with_batch(read_trip_feed(spark, tables_dir), stored), out_dir)
    return spark.read.parquet(out_dir)


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_plans.feed_file_audit(read_trip_feed(spark, tables_dir))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_plans.late_feed_rows(read_trip_feed(spark, tables_dir))


def feed_demand_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_plans.feed_demand_vs_history(read_trips(spark, tables_dir), read_trip_feed(spark, tables_dir))


# Result checks -------------------------------------------------------------

def normalize_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.normalize_result_lines(read_table(spark, tables_dir, "batch_outputs"))


def diff_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.diff_result_lines(read_table(spark, tables_dir, "batch_outputs"))


def check_batch_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_batch_results(read_table(spark, tables_dir, "batch_outputs"))


def compact_stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.compact_stream_batches(read_table(spark, tables_dir, "stream_outputs"))


def order_stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.order_stream_batches(read_table(spark, tables_dir, "stream_outputs"))


def diff_stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.diff_stream_batches(read_table(spark, tables_dir, "stream_outputs"))


def check_stream_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_stream_results(read_table(spark, tables_dir, "stream_outputs"))


# Estimates and samples -----------------------------------------------------

def approx_distinct_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_bikes(read_trips(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(read_trips(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_routes(read_trips(spark, tables_dir))


def sample_trips(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240501) -> DataFrame:
    return approx.sample_trips(read_trips(spark, tables_dir), fraction, seed)


# Station network -----------------------------------------------------------

def station_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.station_rank(read_trips(spark, tables_dir))


def station_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.station_communities(read_trips(spark, tables_dir))


def station_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.station_clusters(read_trips(spark, tables_dir))


def rebalancing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.rebalancing_plan(read_trips(spark, tables_dir))


# Forecasts -----------------------------------------------------------------

def demand_forecast(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return models.demand_forecast(read_trips(spark, tables_dir), model_dir or work_dir(spark, "demand_model"))


def trip_duration_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    model_dir = model_dir or work_dir(spark, "duration_model")
    return models.trip_duration_model(read_trips(spark, tables_dir), read_trip_feed(spark, tables_dir), model_dir)


def station_flow_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_flow_by_id(read_trips(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_plans.feed_freshness(read_trip_feed(spark, tables_dir))


def fleet_in_use_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.fleet_in_use_by_hour(read_trips(spark, tables_dir))


# Tables for others ---------------------------------------------------------

def standardize_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean trip table and the quarantined rows to ``out_dir``; returns the clean table."""
    return publish.store_standard_trips(read_trips(spark, tables_dir), out_dir or work_dir(spark, "standard_trips"))[0]


def public_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table for publication to ``out_dir`` and return it."""
    out_dir = out_dir or work_dir(spark, "public_trips")
    write_result(publish.public_trips(read_trips(spark, tables_dir)), out_dir)
    return spark.read.parquet(out_dir)


def trip_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_plans.trip_corrections(read_trips(spark, tables_dir), read_trip_feed(spark, tables_dir))


# Station demand ------------------------------------------------------------

def station_stock_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.station_stock_needs(read_trips(spark, tables_dir))


def station_demand_shifts(spark: SparkSession, tables_dir: str, threshold: float = 1.358) -> DataFrame:
    return demand.station_demand_shifts(read_trips(spark, tables_dir), threshold)


def fastest_ride_chains(spark: SparkSession, tables_dir: str, station: str = "Grand Terminal Concourse") -> DataFrame:
    shared_root(spark)
    return network.fastest_ride_chains(read_trips(spark, tables_dir), station)


# Upkeep --------------------------------------------------------------------

def bike_service_dates(spark: SparkSession, tables_dir: str, interval: int = 72_000) -> DataFrame:
    return upkeep.bike_service_dates(read_trips(spark, tables_dir), interval)


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.station_outages(read_trips(spark, tables_dir))


def parked_bikes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.parked_bikes_by_hour(read_trips(spark, tables_dir))


def find_missing_bikes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all bikes of open trips, and those still missing, to two tables in ``out_dir``; returns the first."""
    out_dir = out_dir or work_dir(spark, "missing_bikes")
    write_result(upkeep.find_missing_bikes(read_trips(spark, tables_dir), read_trip_feed(spark, tables_dir)), f"{out_dir}/open_trips")
    bikes = spark.read.parquet(f"{out_dir}/open_trips")
    write_result(bikes.where("found_at IS NULL"), f"{out_dir}/missing")
    return bikes


def explain_failed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.explain_failed_results(read_table(spark, tables_dir, "batch_outputs"))
