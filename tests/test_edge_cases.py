"""Bike and station jobs on hand-built rows with ties, nulls and boundaries."""

import datetime as dt

from tests.rows import EDGE_TRIPS, frame, trip
from velocore.plans import fleet, stations


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_bikes_orders_ties_by_bike_and_counts_null_bike(spark):
    got = rows(fleet.top_bikes(frame(spark, EDGE_TRIPS)))
    assert got == [(1, 1200, 3), (2, 1200, 2), (3, 180, 2), (None, 100, 0)]


def test_top_bikes_keeps_at_most_n(spark):
    assert len(rows(fleet.top_bikes(frame(spark, EDGE_TRIPS), n=2))) == 2


def test_station_flow_zero_fills_and_skips_null_names(spark):
    got = rows(stations.station_flow(frame(spark, EDGE_TRIPS)))
    assert got == [("Alder", 4, 1), ("Birch", 2, 3), ("Cedar", 0, 3), ("Dock", 1, 0)]


def test_station_flow_sides_sum_to_named_rows(spark):
    got = rows(stations.station_flow(frame(spark, EDGE_TRIPS)))
    assert sum(r[1] for r in got) == sum(1 for t in EDGE_TRIPS if t[4] is not None)
    assert sum(r[2] for r in got) == sum(1 for t in EDGE_TRIPS if t[8] is not None)


def test_relocations_use_previous_stop_and_ignore_nulls(spark):
    df = frame(spark, EDGE_TRIPS)
    assert rows(fleet.bike_relocations(df, 1)) == [
        ("2020/03/02 08:25:00", "Cedar", "2020/03/02 09:00:00", "Alder")
    ]
    assert rows(fleet.bike_relocations(df, 2)) == []
    assert rows(fleet.bike_relocations(df, 3)) == [
        ("2020/03/02 09:31:00", "Cedar", "2020/03/02 09:30:00", "Alder")
    ]


def test_fleet_relocations_cover_every_bike(spark):
    got = rows(fleet.fleet_relocations(frame(spark, EDGE_TRIPS)))
    assert [(r[0], r[1]) for r in got] == [(1, 3), (3, 7)]


def test_exact_repeat_can_create_a_relocation(spark):
    repeat = trip(9, 4, "10:00:00", "10:10:00", 600, "Birch", "Cedar")
    got = rows(fleet.fleet_relocations(frame(spark, [repeat, repeat])))
    assert got == [(4, 9, "2020/03/02 10:10:00", "Cedar", "2020/03/02 10:00:00", "Birch")]


def test_previous_trip_gives_null_for_first_trip(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(fleet.previous_trip(frame(spark, EDGE_TRIPS)))}
    assert got[(1, 1)] == (None, None)
    assert got[(1, 2)] == ("Birch", "2020/03/02 08:10:00")
    assert (None, 8) not in got


def test_bike_ranking_shares_ranks_on_ties(spark):
    got = rows(fleet.bike_ranking(frame(spark, EDGE_TRIPS)))
    assert got == [(1, 1200, 3, 1), (2, 1200, 2, 1), (3, 180, 2, 3)]


def test_sessions_split_after_thirty_minutes(spark):
    got = sorted(rows(fleet.bike_sessions(frame(spark, EDGE_TRIPS))), key=lambda r: (r[0], r[1]))

    def t(s):
        return dt.datetime.strptime(f"2020/03/02 {s}", "%Y/%m/%d %H:%M:%S")

    assert got == [
        (1, t("08:00:00"), t("08:25:00"), 2),
        (1, t("09:00:00"), t("09:05:00"), 1),
        (2, t("08:05:00"), t("08:15:00"), 1),
        (2, t("08:59:59"), t("09:09:59"), 1),
        (3, t("09:30:00"), t("09:32:00"), 2),
    ]


def test_trips_of_one_start_share_a_session_that_may_span_midnight(spark):
    trips = [
        trip(1, 1, "08:00:00", "07:00:00", 0, "Alder", "Birch"),
        trip(2, 1, "08:00:00", "08:10:00", 600, "Alder", "Birch"),
        trip(3, 1, "12:00:00", "06:00:00", 0, "Alder", "Birch"),
        trip(4, 1, "23:50:00", "2020/03/03 00:05:00", 900, "Birch", "Alder"),
        trip(5, 1, "2020/03/03 00:35:00", "2020/03/03 00:40:00", 300, "Alder", "Birch"),
        trip(5, 1, "2020/03/03 00:35:00", "2020/03/03 00:40:00", 300, "Alder", "Birch"),
        trip(6, 1, "2020/03/03 01:10:01", "2020/03/03 01:20:00", 599, "Birch", "Alder"),
    ]
    sessions = fleet.bike_sessions(frame(spark, trips))
    got = [(r[1].strftime("%d %H:%M:%S"), r[2].strftime("%d %H:%M:%S"), r[3]) for r in sorted(rows(sessions))]
    assert got == [
        ("02 08:00:00", "02 08:10:00", 2),
        ("02 12:00:00", "02 06:00:00", 1),
        ("02 23:50:00", "03 00:40:00", 3),
        ("03 01:10:01", "03 01:20:00", 1),
    ]


def test_a_stop_time_centuries_ahead_costs_no_more_than_any_other(spark):
    trips = [
        trip(1, 1, "08:50:00", "10:10:00", 4800, "Alder", "Birch"),
        trip(2, 1, "10:20:00", "10:30:00", 600, "Birch", "Alder"),
        trip(3, 2, "10:00:00", "2400/01/01 00:00:00", 60, "Alder", "Birch"),
    ]
    found = fleet.fleet_in_use_by_hour(frame(spark, trips))
    first = [(r["hour"].hour, r["bikes_in_use"], r["seconds_in_use"]) for r in found.orderBy("hour").take(4)]
    assert first == [(8, 1, 600), (9, 1, 3600), (10, 2, 600 + 600 + 3600), (11, 1, 3600)]
