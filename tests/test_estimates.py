"""Estimates and samples against exact answers computed by brute force."""

import math
import os
from collections import Counter

import duckdb

from velocore.plans import approx
from velocore.sources.tables import read_trips


def test_duration_quantiles_fall_within_rank_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r[0]: (r[1], r[2], r[3]) for r in approx.approx_duration_quantiles(read_trips(spark, tables)).collect()}
    con = duckdb.connect()
    values = {}
    for name, dur in con.execute(
        f"SELECT start_station_name, trip_duration FROM '{tables}/trips.parquet' "
        "WHERE start_station_name IS NOT NULL AND trip_duration IS NOT NULL"
    ).fetchall():
        values.setdefault(name, []).append(dur)
    assert set(got) == set(values)
    for name, durations in values.items():
        durations.sort()
        n = len(durations)
        for q, value in zip((0.5, 0.9, 0.99), got[name]):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(durations) if v == value]
            assert ranks, (name, q, value)
            assert any(max(lo, 1) <= r <= min(hi, n) for r in ranks) or (ranks[0] <= hi and ranks[-1] >= lo), (name, q)


def test_distinct_bikes_are_exact(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = dict(approx.approx_distinct_bikes(read_trips(spark, tables)).collect())
    want = dict(
        duckdb.connect().execute(
            f"SELECT start_station_name, COUNT(DISTINCT bike_id) FROM '{tables}/trips.parquet' "
            "WHERE start_station_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert got == {k: float(v) for k, v in want.items()}


def test_sample_is_a_reproducible_sub_multiset_of_the_right_size(spark, data_root):
    trips = read_trips(spark, os.path.join(data_root, "sf0.01"))
    first = [tuple(r) for r in approx.sample_trips(trips, 0.01, 7).collect()]
    second = [tuple(r) for r in approx.sample_trips(trips, 0.01, 7).collect()]
    assert Counter(first) == Counter(second)
    total = Counter(tuple(r) for r in trips.collect())
    assert not Counter(first) - total
    n, r = len(first), sum(total.values())
    assert abs(n - 0.01 * r) <= 5 * math.sqrt(r * 0.01 * 0.99) + 1


def test_top_routes_hold_the_busiest_routes(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = approx.approx_top_routes(read_trips(spark, tables)).collect()
    exact = duckdb.connect().execute(
        f"SELECT start_station_name, stop_station_name, COUNT(*) FROM '{tables}/trips.parquet' "
        "WHERE start_station_name IS NOT NULL AND stop_station_name IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC"
    ).fetchall()
    assert len(got) == 20
    c20 = exact[19][2]
    counts = {(a, b): c for a, b, c in exact}
    for a, b, c in got:
        assert counts[(a, b)] == c and c >= c20
