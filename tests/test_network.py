"""Station network jobs against brute-force answers on small made-up trip tables."""

from collections import defaultdict

import numpy as np

from tests.rows import frame, trip
from velocore.operators.graph import connected_components
from velocore.plans import network


def _trips(pairs):
    rows = []
    for i, (a, b, n) in enumerate(pairs):
        for k in range(n):
            rows.append(trip(1000 * i + k, i, "08:00:00", "08:10:00", 600, a, b))
    return rows


PAIRS = [
    ("A", "B", 3), ("B", "C", 2), ("C", "A", 1), ("A", "C", 1), ("D", "A", 2),
    ("B", "E", 1), ("F", "F", 4), ("E", "G", 25), ("G", "E", 1), ("H", "I", 10), ("I", "H", 10),
]


def brute_pagerank(pairs, damping=0.85):
    nodes = sorted({p[0] for p in pairs} | {p[1] for p in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in pairs:
        if a != b:
            w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                spread += r[i] * w[i] / out[i]
            else:
                spread += r[i] / n
        r = (1 - damping) / n + damping * spread
    return dict(zip(nodes, r))


def test_station_rank_matches_power_iteration(spark):
    got = dict(network.station_rank(frame(spark, _trips(PAIRS))).collect())
    want = brute_pagerank(PAIRS)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def brute_components(pairs, min_trips):
    both = defaultdict(int)
    nodes = set()
    for a, b, c in pairs:
        nodes |= {a, b}
        if a != b:
            both[tuple(sorted((a, b)))] += c
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), c in both.items():
        if c >= min_trips:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_station_communities_match_union_find(spark):
    for min_trips in (1, 3, 20):
        got = dict(network.station_communities(frame(spark, _trips(PAIRS)), min_trips).collect())
        assert got == brute_components(PAIRS, min_trips)


def test_rebalancing_plan_moves_no_more_than_the_imbalance(spark):
    rows = _trips([("A", "B", 5), ("A", "C", 3), ("D", "B", 1), ("C", "D", 2)])
    plan = network.rebalancing_plan(frame(spark, rows)).collect()
    moved_from = defaultdict(int)
    moved_to = defaultdict(int)
    for r in plan:
        moved_from[r["from_station"]] += r["bikes"]
        moved_to[r["to_station"]] += r["bikes"]
    # Net arrivals: A -8, B +6, C +1, D +1 (made-up day); surplus 8 equals shortage 8.
    assert dict(moved_from) == {"B": 6, "C": 1, "D": 1}
    assert dict(moved_to) == {"A": 8}


def test_station_clusters_cover_every_station(spark):
    rows = _trips(PAIRS)
    got = network.station_clusters(frame(spark, rows), k=2).collect()
    assert sorted(r["station"] for r in got) == sorted({p[0] for p in PAIRS} | {p[1] for p in PAIRS})


def test_large_and_long_components(spark):
    """A star of 300 nodes, a path of 200 and a pair, whose smallest nodes are at different places."""
    links = [(1000, 1000 + i) for i in range(1, 300)] + [(i, i + 1) for i in range(2000, 2199)] + [(7, 5)]
    nodes = sorted({n for link in links for n in link} | {1})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(links, "a long, b long"))
    want = {n: 1000 if 1000 <= n < 2000 else 2000 if n >= 2000 else 5 if n > 1 else 1 for n in nodes}
    assert sorted(map(tuple, got.collect())) == sorted(want.items())


def test_network_jobs_of_an_empty_table(spark):
    trips = frame(spark, [])
    assert network.station_rank(trips).collect() == []
    assert network.station_communities(trips).collect() == []
