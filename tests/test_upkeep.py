"""Service dates, silent stations, parked bikes and explained results, on made-up rows."""

import datetime as dt
import os
import random
from collections import Counter

import duckdb
import pyarrow as pa

from tests.compare import assert_same, duck
from tests.rows import frame, trip
from velocore.plans import checks, upkeep
from velocore.sources.schema import BATCH_OUTPUT_SCHEMA, TRIP_SCHEMA
from velocore.sources.tables import read_table, read_trip_feed, read_trips


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def at(hour, minute=0, day=2):
    return dt.datetime(2020, 3, day, hour, minute)


def test_service_falls_due_at_each_interval(spark):
    trips = [
        trip(1, 1, "08:00:00", "08:10:00", 60, "Alder", "Birch"),
        trip(2, 1, "08:20:00", "08:30:00", 40, "Alder", "Cedar"),
        trip(3, 1, "08:20:00", "08:30:00", 40, "Alder", "Birch"),
        trip(4, 1, "23:00:00", "2020/03/03 09:00:00", 300, "Alder", None),
        trip(5, 1, "2020/03/03 10:00:00", "2020/03/03 10:10:00", -5, "Alder", "Dock"),
        trip(6, 1, "2020/03/04 10:00:00", "2020/03/04 10:10:00", 59, "Alder", "Dock"),
    ]
    found = rows(upkeep.bike_service_dates(frame(spark, trips + trips[:2]), interval=100))
    assert found == [(1, 1, at(8, 30), "Birch"), *((1, n, at(9, day=3), None) for n in (2, 3, 4))]


def test_a_silent_station_is_found(spark):
    steady = [trip(i, i, f"{8 + i // 60:02}:{i % 60:02}:00", None, 60, "Alder" if i % 2 else "Birch", None) for i in range(120)]
    silent = [t for i, t in enumerate(steady) if not (t[4] == "Birch" and 40 <= i < 80)]
    (found,) = upkeep.station_outages(frame(spark, silent)).collect()
    assert (found["station"], found["silent_from"], found["silent_to"]) == ("Birch", at(8, 38), at(9, 20))
    assert found["expected_events"] == 40 / 100 * 21


def test_a_bike_stands_where_it_was_left_until_it_is_taken(spark):
    trips = [
        trip(1, 1, "08:00:00", "09:00:00", 1, "Alder", "Birch"),
        trip(2, 1, "11:00:00", "11:10:00", 1, "Birch", "Cedar"),
        trip(3, 1, "13:30:00", "13:40:00", 1, "Alder", "Alder"),  # moved from Cedar at an unknown time
        trip(4, 2, "10:15:00", "10:20:00", 1, "Dock", "Dock"),
        trip(5, 3, "09:59:59", "9999/01/01 00:00:00", 1, "Dock", "Dock"),
    ]
    # Nobody starts between 12 and 13; at 11 the bike is taken.
    assert rows(upkeep.parked_bikes_by_hour(frame(spark, trips + trips[:2]))) == [("Birch", at(9), 1), ("Birch", at(10), 1)]


def test_missing_bikes_are_found_by_the_next_other_trip(spark):
    trips = [
        trip(1, 1, "08:00:00", None, None, "Alder", None),
        trip(1, 1, "08:30:00", None, None, "Alder", None),  # sent again with a later start
        trip(2, 1, "2020/03/09 09:00:00", "2020/03/09 09:10:00", 600, None, "Birch"),
        trip(3, 1, "2020/03/09 09:00:00", None, None, "Dock", None),
        trip(1, 1, "2020/03/09 09:00:00", None, None, "Acorn", None),
        trip(4, 2, "08:00:00", None, None, None, None),
        trip(4, 2, "not a time", None, None, None, None),
        trip(5, 3, "08:00:00", None, None, "Alder", None),  # the feed closes it
    ]
    feed = frame(spark, [trip(5, None, None, "09:00:00", 3600, None, None)])
    want = [
        (1, 1, at(8), "Alder", at(9, day=9), "Dock"),
        (1, 1, at(8, 30), "Alder", at(9, day=9), "Dock"),
        (1, 1, at(9, day=9), "Acorn", None, None),
        (3, 1, at(9, day=9), "Dock", None, None),
        (4, 2, at(8), None, None, None),
    ]
    assert rows(upkeep.find_missing_bikes(frame(spark, trips), feed)) == want
    assert rows(upkeep.find_missing_bikes(frame(spark, trips + trips[:5]), feed.union(feed))) == want
    assert rows(upkeep.find_missing_bikes(frame(spark, []), frame(spark, []))) == []


def test_missing_bikes_match_their_sql(spark, data_root):
    pick = random.Random(5)
    made_up = [
        trip(pick.randrange(60), pick.randrange(3), f"2020/03/{pick.randrange(1, 9):02} 0{pick.randrange(4)}:00:00", pick.choice([None] * 9 + ["09:00:00"]), 1, pick.choice([None, *"abcd"]), None)
        for _ in range(300)
    ]
    con = duckdb.connect()
    for name, part in (("trips", made_up[:200]), ("trip_feed", made_up[200:])):
        con.register(name, pa.Table.from_pylist([dict(zip(TRIP_SCHEMA.names, r)) for r in part]))
    found = upkeep.find_missing_bikes(frame(spark, made_up[:200]), frame(spark, made_up[200:]))
    assert_same(found, con, upkeep.FIND_MISSING_BIKES_SQL)
    for folder in ("odd", "sf0.001"):
        tables = os.path.join(data_root, folder)
        found = upkeep.find_missing_bikes(read_trips(spark, tables), read_trip_feed(spark, tables))
        assert_same(found, duck(tables), upkeep.FIND_MISSING_BIKES_SQL)


def in_order(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        last = best[:]
        for j, y in enumerate(b):
            best[j + 1] = last[j] + 1 if x == y else max(last[j + 1], best[j])
    return best[-1]


def test_lines_in_common_order():
    pick = random.Random(0)
    for _ in range(300):
        a, b = ([pick.choice("abcd") for _ in range(pick.randrange(12))] for _ in range(2))
        assert checks.common_in_order(a, b) == in_order(a, b)


def test_failed_results_are_explained(spark, data_root):
    for table in (read_table(spark, os.path.join(data_root, "odd"), "batch_outputs"), spark.createDataFrame([], BATCH_OUTPUT_SCHEMA)):
        sides = {}
        for r in checks.normalize_result_lines(table.distinct()).collect():
            sides.setdefault(r["run_id"], {"expected": {}, "submitted": {}})[r["side"]][r["line_no"]] = r["norm_line"]
        want = []
        for run, both in sides.items():
            a, b = ([lines[k] for k in sorted(lines)] for lines in (both["expected"], both["submitted"]))
            shared = (Counter(a) & Counter(b)).total()
            if a != b:
                want.append((run, len(a) - shared, len(b) - shared, shared - in_order(a, b)))
        assert rows(checks.explain_failed_results(table)) == sorted(want)
