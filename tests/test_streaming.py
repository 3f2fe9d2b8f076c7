"""Stream jobs on hand-built feed files with chosen landing times.

The feed files are made up for the tests: a handful of trips per file, with
start times picked to cross the late-row boundary and to close windows.
"""

import datetime as dt
import os
import tempfile

from tests.rows import frame, trip
from velocore.sources.schema import FEED_COLUMNS
from velocore.streaming import abandoned, deliveries, event_time, lateness, relocations, station_days
from velocore.streaming.source import read_feed_stream, rejected_feed_lines


def _line(row):
    return ",".join("" if v is None else str(v) for v in row)


def land(folder, files):
    """Write (name, rows, landed epoch seconds) as headerless CSV files with those modification times."""
    os.makedirs(folder, exist_ok=True)
    for name, rows, landed in files:
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write("\n".join(_line(r) for r in rows) + "\n")
        os.utime(path, (landed, landed))


def _at(hhmm, n, station="Alder", first_id=0):
    return [
        trip(first_id + i, 100 + i, f"2024/01/01 {hhmm}:00", f"2024/01/01 {hhmm}:30", 30, station, "Birch")
        for i in range(n)
    ]


T0 = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())

FILES = [
    ("feed_1.csv", _at("05:10", 8, first_id=0), T0 + 6 * 3600),
    # Late: 01:10 is earlier than 05:10 minus two hours.
    ("feed_2.csv", _at("01:10", 9, first_id=100), T0 + 7 * 3600),
    # Not late: 03:20 is after 03:10; it moves the watermark to 07:20.
    ("feed_3.csv", _at("03:20", 1, first_id=200) + _at("09:20", 1, first_id=300), T0 + 8 * 3600),
]


def _folders():
    base = tempfile.mkdtemp(prefix="stream-")
    land(os.path.join(base, "feed"), FILES)
    return base


def _windows(spark, out):
    return sorted(
        (r["window_start"].hour, r["start_station_name"], r["num_departures"])
        for r in event_time.read_window_counts(spark, out).collect()
    )


def test_event_time_windows_over_judged_rows_match(spark):
    base = _folders()
    lateness.judge_lateness(
        read_feed_stream(spark, os.path.join(base, "feed"), 3),
        os.path.join(base, "kept"),
        os.path.join(base, "late"),
        os.path.join(base, "judge_ck"),
    )
    late = sorted((r["trip_id"], r["watermark"].hour, r["watermark"].minute) for r in lateness.read_late_rows(spark, os.path.join(base, "late")).collect())
    assert late == [(100 + i, 3, 10) for i in range(9)]
    event_time.busy_stations_event_time(
        lateness.read_kept_stream(spark, os.path.join(base, "kept")),
        os.path.join(base, "out"),
        os.path.join(base, "ck"),
    )
    assert _windows(spark, os.path.join(base, "out")) == [(5, "Alder", 8)]


def test_sessions_merge_touching_intervals_and_close_on_watermark(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    bike = 7
    rows = [
        trip(1, bike, "2024/01/01 05:00:00", "2024/01/01 05:10:00", 600, "Alder", "Birch"),
        trip(2, bike, "2024/01/01 05:30:00", "2024/01/01 05:40:00", 600, "Birch", "Cedar"),
        trip(3, bike, "2024/01/01 06:30:01", "2024/01/01 06:40:00", 600, "Cedar", "Alder"),
        trip(4, 8, "2024/01/01 12:00:00", "2024/01/01 12:10:00", 600, "Alder", "Birch"),
    ]
    land(os.path.join(base, "feed"), [("f1.csv", rows[:3], T0 + 8 * 3600), ("f2.csv", rows[3:], T0 + 13 * 3600)])
    lateness.judge_lateness(
        read_feed_stream(spark, os.path.join(base, "feed"), 2),
        *(os.path.join(base, name) for name in ("kept", "late", "judge_ck")),
    )
    event_time.bike_sessions_stream(
        lateness.read_kept_stream(spark, os.path.join(base, "kept")), os.path.join(base, "out"), os.path.join(base, "ck")
    )
    got = sorted(
        (r["bike_id"], r["session_start"].strftime("%H:%M:%S"), r["session_end"].strftime("%H:%M:%S"), r["trips"])
        for r in event_time.read_sessions(spark, os.path.join(base, "out")).collect()
    )
    # 05:00 and 05:30 touch (05:00 + 30 min), 06:30:01 starts a new session;
    # the watermark 10:00 closes both, and bike 8's session stays open.
    assert got == [(7, "05:00:00", "06:00:00", 2), (7, "06:30:01", "07:00:01", 1)]


def test_per_file_counts_do_not_depend_on_grouping(spark):
    base = _folders()
    results = []
    for per_trigger in (1, 3):
        out = os.path.join(base, f"out{per_trigger}")
        deliveries.busy_stations_stream(
            read_feed_stream(spark, os.path.join(base, "feed"), per_trigger), out, os.path.join(base, f"ck{per_trigger}"), min_trips=8
        )
        results.append(sorted(tuple(r) for r in deliveries.read_busy_stations(spark, out).collect()))
    assert results[0] == results[1] == [("feed_1.csv", "Alder", 8), ("feed_2.csv", "Alder", 9)]


def test_no_delivery_is_lost_to_a_wrong_clock_or_a_line_that_does_not_fit(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    feed, out, ck = (os.path.join(base, name) for name in ("feed", "out", "ck"))
    named = [trip(1, 7, "2024/01/01 05:00:00", "2024/01/01 05:10:00", 600, "Alder, North", "Birch")]
    land(feed, [("future.csv", _at("05:10", 2), T0 + 20 * 365 * 86400)])
    deliveries.stamp_feed_arrivals(read_feed_stream(spark, feed), out, ck)
    land(feed, [("now.csv", _at("06:10", 3, first_id=10) + named, T0)])
    deliveries.stamp_feed_arrivals(read_feed_stream(spark, feed), out, ck)
    rows = deliveries.read_stamped(spark, out)
    assert rows.columns == deliveries.read_stamped(spark, out).columns == [*FEED_COLUMNS, "processed_at"]
    assert sorted((r["feed_file"], r["trip_id"]) for r in rows.collect()) == [("future.csv", 0), ("future.csv", 1), *(("now.csv", i) for i in (10, 11, 12))]
    assert [r["reason"] for r in rejected_feed_lines(spark, feed).collect()] == ["field_count"]


def test_a_retried_batch_of_judged_rows_is_seen_once(spark):
    base = _folders()
    kept, late = os.path.join(base, "kept"), os.path.join(base, "late")
    for checkpoint in ("ck1", "ck2"):  # a lost checkpoint makes the stream judge its first batch again
        lateness.judge_lateness(read_feed_stream(spark, os.path.join(base, "feed"), 3), kept, late, os.path.join(base, checkpoint))
        event_time.busy_stations_event_time(lateness.read_kept_stream(spark, kept), os.path.join(base, "out"), os.path.join(base, "ck"))
    assert _windows(spark, os.path.join(base, "out")) == [(5, "Alder", 8)]
    assert lateness.read_late_rows(spark, late).count() == 9


def test_first_deliveries_and_relocations_do_not_depend_on_grouping(spark):
    """Trip 3 arrives late, between trips 1 and 2 of its bike; trip 4 follows on the next day."""
    base = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(base, "feed")
    one = trip(1, 7, "2024/01/01 05:00:00", "2024/01/01 05:10:00", 600, "Alder", "Birch")
    two = trip(2, 7, "2024/01/01 07:00:00", "2024/01/01 07:10:00", 600, "Cedar", "Dock")
    late = trip(3, 7, "2024/01/01 06:00:00", "2024/01/01 06:10:00", 600, "Birch", "Cedar")
    next_day = trip(4, 7, "2024/01/02 06:00:00", "2024/01/02 06:10:00", 600, "Elm", None)
    corrected = trip(1, 7, "2024/01/01 05:00:00", "2024/01/01 05:10:00", 600, "Alder", "Elm")
    land(feed, [("a.csv", [one, two, two], T0), ("b.csv", [corrected, next_day], T0 + 3600), ("c.csv", [late, two], T0 + 7200)])
    for per_trigger in (1, 3):
        first, first_ck, out, ck = (os.path.join(base, f"{name}{per_trigger}") for name in ("first", "first_ck", "out", "ck"))
        for _ in range(2):  # the second run finds nothing new
            deliveries.dedupe_feed_stream(read_feed_stream(spark, feed, per_trigger), first, first_ck)
            relocations.feed_relocations_stream(spark, first, out, ck)
        kept = sorted((r["trip_id"], r["feed_file"], r["stop_station_name"]) for r in deliveries.read_landed_feed(spark, first).collect())
        assert kept == [(1, "a.csv", "Birch"), (2, "a.csv", "Dock"), (3, "c.csv", "Cedar"), (4, "b.csv", None)]
        moved = [tuple(r) for r in relocations.read_relocations(spark, out).collect()]
        assert moved == [(7, 4, "2024/01/01 07:10:00", "Dock", "2024/01/02 06:00:00", "Elm")]


def test_relocations_keep_their_state_in_an_aggregation(spark, tmp_path):
    """A fleet has many bikes with a few trips a day each, too many for a Python call per bike and day."""
    feed, first, out = (str(tmp_path / name) for name in ("feed", "first", "out"))
    land(feed, [("a.csv", _at("05:10", 3), T0)])
    deliveries.dedupe_feed_stream(read_feed_stream(spark, feed), first, f"{first}_ck")
    query = relocations.feed_relocations_stream(spark, first, out, f"{out}_ck")
    assert [o["operatorName"] for o in query.recentProgress[0]["stateOperators"]] == ["stateStoreSave"]


def _ride(number, bike, start, stop, origin="Alder", destination="Birch"):
    return trip(number, bike, f"2024/01/{start}:00", f"2024/01/{stop}:00", 60, origin, destination)


def test_station_days_follow_corrections_and_resume(spark, tmp_path):
    history = [_ride(1, 1, "01 08:00", "01 08:10"), _ride(2, 1, "01 09:00", "01 09:10"), _ride(2, 1, "01 09:00", "01 09:10")]
    feed, out, ck = (str(tmp_path / name) for name in ("feed", "out", "ck"))
    files = [
        ("a.csv", [_ride(1, 1, "01 08:00", "02 00:10", destination="Cedar"), _ride(3, 2, "02 08:00", "02 08:10")], T0),
        ("b.csv", [_ride(3, 2, "02 08:00", "02 08:10")] * 2, T0 + 60),
        ("c.csv", [_ride(3, 2, "02 08:00", "02 08:20", destination="Dock"), _ride(2, 1, "bad 09:00", "bad 09:10")], T0 + 120),
    ]
    day = lambda n: dt.date(2024, 1, n)
    for landed in (files[:2], files[2:], []):
        land(feed, landed)
        station_days.refresh_station_days(read_feed_stream(spark, feed, 1), frame(spark, history), out, ck, trigger=None)
        if landed == files[:2]:
            found = sorted(map(tuple, station_days.read_station_days(spark, out).collect()))
            assert found == [("Alder", day(1), 2, 0), ("Alder", day(2), 1, 0), ("Birch", day(1), 0, 1), ("Birch", day(2), 0, 1), ("Cedar", day(2), 0, 1)]
    found = sorted(map(tuple, station_days.read_station_days(spark, out).collect()))
    assert found == [("Alder", day(1), 1, 0), ("Alder", day(2), 1, 0), ("Cedar", day(2), 0, 1), ("Dock", day(2), 0, 1)]


def test_bikes_nobody_takes_are_reported_once(spark, tmp_path):
    hour = 3600
    files = [
        ("a.csv", [_ride(1, 1, "01 00:10", "01 01:00"), _ride(2, 2, "01 00:10", "01 01:00"), _ride(3, 3, "01 00:10", "01 01:00")], T0 + 2 * hour),
        # Bike 1 is taken just in time, bike 2 a minute too late; bike 3 is taken, but that lands too late.
        ("b.csv", [_ride(4, 1, "02 01:00", "02 02:00"), _ride(5, 2, "02 01:01", "02 02:00"), _ride(2, 2, "01 00:10", "01 01:00")], T0 + 27 * hour),
        ("c.csv", [_ride(6, 4, "02 14:00", "02 14:30")], T0 + 39 * hour),
        ("d.csv", [_ride(7, 3, "01 02:00", "01 03:00"), _ride(8, 5, "02 14:00", "02 14:30")], T0 + 39 * hour + 1),
    ]
    land(str(tmp_path / "feed"), files)
    for count in (1, 4):
        out = str(tmp_path / f"out{count}")
        abandoned.abandoned_bikes_stream(read_feed_stream(spark, str(tmp_path / "feed"), count), out, f"{out}_ck", trigger=None)
        found = sorted((r["bike_id"], r["left_at"].hour, r["station"]) for r in abandoned.read_abandoned_bikes(spark, out).collect())
        assert found == [(2, 1, "Birch"), (3, 1, "Birch")]
