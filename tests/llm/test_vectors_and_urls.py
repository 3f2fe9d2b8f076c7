"""Nearest vectors against a full search, and URL rules against plain string tests."""

from __future__ import annotations

import fnmatch
import math
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from velocore.llm import neighbours
from velocore.llm.neighbours import hilbert_keys, nearest, window
from velocore.llm.url_rules import GlobSet, Rule, judge_urls, read_globs

VECTORS = "vec_id long, embedding array<float>, label int, point string, key string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "own", "own") for i, v in rows], VECTORS)


def test_a_hilbert_curve_visits_neighbouring_cells_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_with_ties_repeats_and_unusable_rows(spark):
    random = np.random.default_rng(0)
    rows = [(i, [float(np.float32(x)) for x in random.normal(size=6)]) for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(300, 500)]  # many equal vectors
    odd = [(900, None), (910, []), (920, [0.0] * 6), (930, [1.0] * 5), (940, [math.nan] * 6), (950, [None] * 6), (None, [1.0] * 6)]
    table = vectors(spark, rows + rows[:3] + odd)
    found = nearest(table, table.where("vec_id % 10 = 0"), k=5).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    want = []
    for i in range(0, 500, 10):
        away = np.sqrt(((matrix - matrix[i]) ** 2).sum(axis=1))
        near = [j for j in np.lexsort((ids, away)) if j != i][:5]
        want += [(i, rank, int(ids[j]), away[j]) for rank, j in enumerate(near, 1)]
    assert sorted(map(tuple, found)) == want


def test_most_neighbours_are_found_among_many_vectors(spark):
    random = np.random.default_rng(1)
    matrix = random.normal(size=(8000, 16)).astype(np.float32)
    table = vectors(spark, [(i, v.tolist()) for i, v in enumerate(matrix)])
    found = nearest(table, table.where("vec_id % 200 = 0")).collect()
    hits = 0
    for i in range(0, 8000, 200):
        away = ((matrix - matrix[i]).astype(float) ** 2).sum(axis=1)
        hits += len(set(np.argsort(away)[1:11].tolist()) & {r["vec_id"] for r in found if r["query_id"] == i})
    assert hits >= 0.9 * 400


def test_clustered_vectors_take_a_small_part_of_a_full_search(spark, tmp_path, monkeypatch):
    random = np.random.default_rng(2)
    matrix = (random.normal(size=(400, 32))[random.integers(400, size=50_000)] + 0.15 * random.normal(size=(50_000, 32))).astype(np.float32)
    cells = pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, 32, dtype=np.int32), matrix.ravel())
    pq.write_table(pa.table({"vec_id": np.arange(50_000), "embedding": cells}), tmp_path / "vectors.parquet")
    windows = []
    monkeypatch.setattr(neighbours, "window", lambda *sizes: windows.append(window(*sizes)) or windows[-1])
    table = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    found = nearest(table, table.where("vec_id % 500 = 0")).collect()
    ((piece, aside),) = windows
    assert 16 * piece * (2 * aside + 1) < 50_000 / 3
    hits = 0
    for i in range(0, 50_000, 500):
        away = ((matrix - matrix[i]).astype(float) ** 2).sum(axis=1)
        hits += len(set(np.argsort(away)[1:11].tolist()) & {r["vec_id"] for r in found if r["query_id"] == i})
    assert hits >= 0.9 * 1000


def test_no_vectors_no_neighbours(spark):
    for rows in ([], [(1, None)], [(0, [1.0, 2.0])]):
        table = vectors(spark, rows)
        assert nearest(table, table).collect() == []


def test_globs_match_like_plain_pattern_matching():
    globs = ["a*", "*a", "*ab*ba*", "", "*", "abba", "a*b*a" + "b" * 70 + "*"]
    texts = sorted({"".join(p) for n in range(6) for p in permutations("aabbc", n)} | {"ab" + "ca" + "b" * 71 + "é", "abba" * 40})
    found = GlobSet([g.encode() for g in globs]).match([t.encode() for t in texts])
    assert [[bool(x) for x in row] for row in found] == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    assert GlobSet([b"a"]).match([]).shape == (0, 1)


def test_the_longest_rule_that_fits_decides(spark):
    rules = [Rule("allow", "com"), Rule("block", "bad.com", "/en/"), Rule("allow", "www.bad.com", "/en/")]
    pages = {
        "http://BAD.com/en/1?q": ("bad.com", "/en/1", "bad.com/en/", "block"),
        "http://www.bad.com/en/1": ("www.bad.com", "/en/1", "www.bad.com/en/", "allow"),
        "http://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
        "http://bad.com": ("bad.com", "", None, "allow"),
        "http://a.org/x.bad.com/en/": ("a.org", "/x.bad.com/en/", None, "allow"),
        "x://y.org/casino://z.com/": ("y.org", "/casino://z.com/", None, "block"),
        "bad.com/en/": ("", "", None, "allow"),
        "http://é.com/" + "a" * 5000: ("é.com", "/" + "a" * 5000, "com/", "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(i, url, "own", "own") for i, url in enumerate(pages)], "page_id long, url string, host string, rule string")
    found = sorted(judge_urls(table, rules).collect())
    assert [tuple(r)[1:] for r in found] == list(pages.values())
    assert judge_urls(table.limit(0), rules).count() == 0


def test_globs_are_read_from_a_file(spark, tmp_path):
    (tmp_path / "globs.txt").write_text("# two globs\n\n*bad*\n  */é/*  \n", encoding="utf-8")
    globs = read_globs(tmp_path / "globs.txt")
    assert globs == ["*bad*", "*/é/*"]
    pages = spark.createDataFrame([(1, "http://x.org/a/é/b"), (2, "http://not-bad.org"), (3, "http://x.org/casino")], "page_id long, url string")
    assert [r["verdict"] for r in sorted(judge_urls(pages, [], globs).collect())] == ["block", "block", "allow"]
