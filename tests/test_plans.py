"""Shapes of the physical plans that matter at scale."""

import os

from velocore.plans import fleet, stations, upkeep
from velocore.sources.tables import read_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_flow_reads_trips_once_with_two_columns(spark, data_root):
    plan = _plan(stations.station_flow(read_trips(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<start_station_name:string,stop_station_name:string>" in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_bike_filter_reaches_the_scan(spark, data_root):
    plan = _plan(fleet.bike_relocations(read_trips(spark, os.path.join(data_root, "sf0.001")), 10001))
    assert "PushedFilters: [IsNotNull(bike_id), EqualTo(bike_id,10001)" in plan


def test_top_bikes_keeps_a_top_k_not_a_full_sort(spark, data_root):
    plan = _plan(fleet.top_bikes(read_trips(spark, os.path.join(data_root, "sf0.001"))))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_combine_before_the_shuffle(spark, data_root):
    plan = _plan(stations.od_matrix(read_trips(spark, os.path.join(data_root, "sf0.001"))))
    assert "partial_count" in plan and "partial_sum" in plan


def test_service_dates_shuffle_trips_once_without_their_other_columns(spark, data_root):
    dates = upkeep.bike_service_dates(read_trips(spark, os.path.join(data_root, "sf0.001")))
    dates.collect()
    plan = _plan(dates).split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1
    assert "hashpartitioning(start_time" not in plan


def test_sessions_follow_from_one_sort_by_bike_and_day_and_one_by_bike(spark, data_root):
    plan = _plan(fleet.bike_sessions(read_trips(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 2
    assert "Aggregate" not in plan
