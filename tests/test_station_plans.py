"""Stock needs, demand shifts, ride chains and tables for others, on made-up trips."""

import datetime as dt
import heapq
import os
from collections import defaultdict

from tests.rows import EDGE_TRIPS, frame, trip
from velocore.plans import demand, network, publish
from velocore.sources.tables import read_trips


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stock_needs_read_the_balance_after_each_second(spark):
    trips = [
        trip(1, 1, "08:00:00", "08:10:00", 600, "Alder", "Birch"),
        trip(2, 2, "08:00:00", "09:10:00", 600, "Alder", "Birch"),
        trip(3, 3, "07:50:00", "08:00:00", 600, "Birch", "Alder"),  # brought in the second that two are taken
        trip(4, 4, "23:59:59", "2020/03/03 00:00:00", 1, "Alder", "Alder"),
        trip(5, 5, "24:00:00", "09:30:00", 600, "Alder", None),
    ]
    day, next_day = dt.date(2020, 3, 2), dt.date(2020, 3, 3)
    want = [("Alder", day, 2, 0), ("Alder", next_day, 0, 1), ("Birch", day, 1, 1)]
    assert rows(demand.station_stock_needs(frame(spark, trips + trips[:2]))) == want


def test_a_station_whose_level_changes(spark):
    trips, number = [], 0
    for day in range(1, 21):
        for name, count in (("Alder", 2 if day <= 8 else 12), ("Birch", 5), ("Cedar", 3 + day % 2)):
            for _ in range(count):
                number += 1
                trips.append(trip(number, 1, f"2020/03/{day:02} 08:00:00", None, 60, name, None))
    (found,) = demand.station_demand_shifts(frame(spark, trips)).collect()
    assert (found["station"], found["changed_on"], found["mean_before"], found["mean_after"]) == ("Alder", dt.date(2020, 3, 9), 2, 12)
    assert rows(demand.station_demand_shifts(frame(spark, []))) == []


def chains(trips, start):
    """Shortest chains by Dijkstra's algorithm: seconds, rides and previous station of each station reached."""
    durations = defaultdict(list)
    for t in trips:
        if t[4] and t[8] and t[4] != t[8] and (t[2] or 0) > 0:
            durations[t[4], t[8]].append(t[2])
    routes = defaultdict(list)
    for (a, b), d in durations.items():
        routes[a].append((b, sorted(d)[(len(d) - 1) // 2]))
    best, heap = {}, [(0, 0, "", start)]
    while heap:
        seconds, rides, before, station = heapq.heappop(heap)
        if station not in best:
            best[station] = (station, seconds, rides, before or None)
            for b, d in routes[station]:
                heapq.heappush(heap, (seconds + d, rides + 1, station, b))
    return sorted(best.values())


def test_chains_of_rides(spark, data_root):
    for start in ("Alder", "Nowhere"):
        assert rows(network.fastest_ride_chains(frame(spark, EDGE_TRIPS), start)) == chains(EDGE_TRIPS, start)
    trips = read_trips(spark, os.path.join(data_root, "odd"))
    found = network.fastest_ride_chains(trips)
    assert rows(found) == chains(trips.collect(), "Grand Terminal Concourse")


def test_every_trip_is_clean_or_quarantined(spark, data_root):
    named = {"start_id": 7, "stop_id": 8}
    trips = [
        trip(1, 1, "08:00:00", "08:10:00", 600, " Old  name ", "Birch", **named),
        ("2020-03-04 08:00:00", "2020-03-04 08:10:00", *trip(2, 1, None, None, 600, "New name", "Birch", **named)[2:]),
        trip(2, 1, "2020/03/04 08:00:00", "2020/03/04 08:10:00", 600, "\tNew  name", "Birch", **named),
        trip(3, 1, "2020/03-04 08:00:00", None, 600, None, " ", start_id=9, stop_id=None),
        trip(4, 1, "08:00:00", None, 600, None, " ", start_id=9, stop_id=None),
        trip(5, 1, "08:00:00", None, 600, None, None, **named),
        trip(5, 2, "08:00:00", None, 600, None, None, **named),
    ]
    clean, quarantined = publish.standardize_trips(frame(spark, trips))
    assert rows(clean.select("trip_id", "start_station_name", "stop_station_name")) == [(1, "New name", "Birch"), (2, "New name", "Birch"), (4, None, None)]
    assert [r["trip_id"] for r in quarantined.orderBy("trip_id").collect()] == [3, 5, 5]

    trips = read_trips(spark, os.path.join(data_root, "odd"))
    clean, quarantined = (df.select("trip_id") for df in publish.standardize_trips(trips))
    assert clean.intersect(quarantined).count() == 0
    assert clean.count() + quarantined.distinct().count() == trips.select("trip_id").distinct().count()


def test_public_trips_never_single_out_a_rider(spark):
    many = [trip(i, i, "08:00:00", "08:10:00", 600, "Alder", "Birch", birth_year=1980 + i) for i in range(5)]
    few = [trip(10 + i, i, "08:00:00", "08:10:00", 600, "Alder", "Birch", birth_year=1930) for i in range(4)]
    copies = [few[0]] * 3
    found = rows(publish.public_trips(frame(spark, many + few + copies)))
    assert {r[3] for r in found} == {1980} and len(found) == 5
    found = publish.public_trips(frame(spark, many + few + copies + [trip(20, 1, "09:00:00", None, 1, "Alder", None, gender=0)])).collect()
    assert len(found) == 10 and sum(r["birth_decade"] is None and r["gender"] is None for r in found) == 5


def test_standard_trips_are_stored_as_two_tables_in_one_pass(spark, tmp_path):
    rows = [
        trip(1, 1, "08:00:00", "08:10:00", 600, " Alder ", "Birch"),
        trip(2, 1, "09:00:00", "09:10:00", 600, "Alder", "Birch"),
        trip(2, 1, "09:00:00", "09:10:00", 601, "Alder", "Birch"),
    ]
    for kept, held in ((rows, [2, 2]), (rows[:2], [])):  # the second run replaces both tables
        clean, quarantined = publish.store_standard_trips(frame(spark, kept), str(tmp_path / "out"))
        assert sorted((r["trip_id"], r["start_station_name"]) for r in clean.collect()) == [(1, "Alder"), (2, "Alder")][: 1 if held else 2]
        assert [r["trip_id"] for r in quarantined.collect()] == held
