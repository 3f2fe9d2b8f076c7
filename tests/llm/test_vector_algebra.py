"""Whitening and hard negatives against plain versions over all vectors."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from velocore.llm.hard_negatives import Packed, mine_hard_negatives
from velocore.llm.whitening import leading_eigenvectors, whiten

VECTORS = "vec_id long, label int, embedding array<float>, component string, share string"
ODD = [(900, 1, None), (901, 1, []), (902, 1, [math.nan] * 6), (903, 1, [None] * 6), (904, 1, [math.inf] * 6), (905, 1, [1.0] * 5)]


def vectors(spark, rows):
    return spark.createDataFrame([(i, label, v, "own", "own") for i, label, v in rows], VECTORS).repartition(3)


def random_rows(count, dims, seed=0):
    random = np.random.default_rng(seed)
    return [(i, int(random.integers(4)), np.float32(random.normal(size=dims) * np.arange(1, dims + 1)).tolist()) for i in range(count)]


def check_whitened(found, rows, k):
    x = np.floor(np.array([v for _, _, v in rows], float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    deviation = {i: sum(int(d) ** 2 for d in row) for (i, _, _), row in zip(rows, n * x - sums)}
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    want = centred @ basis[:, :k] / np.sqrt(values[:k])
    got = np.zeros((n, k))
    place = {i: row for row, (i, _, _) in enumerate(rows)}
    for r in found:
        got[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (n, deviation[r["vec_id"]])
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-8
    assert len(found) == n * k
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-7


def test_whitened_vectors_of_a_table(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet"))
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in table.collect()]
    check_whitened(whiten(table).collect(), rows, 32)


def test_whitening_of_awkward_rows(spark):
    rows = random_rows(200, 6)
    check_whitened(whiten(vectors(spark, rows + ODD)).collect(), rows, 6)
    flat = [(i, 0, [float(i % 7), 1.0, 2.0]) for i in range(50)]  # one direction varies
    assert {r["component"] for r in whiten(vectors(spark, flat)).collect()} == {1}
    for few in ([], ODD[:1], flat[:1]):
        assert whiten(vectors(spark, few)).collect() == []


@pytest.mark.parametrize("spectrum", ["flat", "steep", "equal", "one small", "low rank"])
def test_leading_eigenvectors(spectrum):
    random = np.random.default_rng(0)
    dims, k = 120, 8
    values = {
        "flat": np.linspace(1, 1.2, dims),
        "steep": 0.7 ** np.arange(dims),
        "equal": np.ones(dims),
        "one small": np.r_[np.linspace(9, 11, dims - 1), 0.0],
        "low rank": np.r_[np.ones(3), np.zeros(dims - 3)],
    }[spectrum]
    turn = np.linalg.qr(random.normal(size=(dims, dims)))[0]
    matrix = turn * values @ turn.T
    passes = []
    found, basis = leading_eigenvectors(lambda b: passes.append(1) or matrix @ b, dims, k)
    assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-10 * values.max())
    assert np.allclose(matrix @ basis, basis * found, atol=1e-9 * values.max())
    assert np.allclose(basis.T @ basis, np.eye(k), atol=1e-12)
    assert len(passes) < 150


def test_packed_products_equal_plain_ones():
    random = np.random.default_rng(0)
    for largest, dims, count in [(160, 64, 7), (3, 5, 4), (1 << 20, 16, 5), (1, 1, 1), (160, 64, 0)]:
        a, c = (random.integers(-largest, largest + 1, size=(size, dims)) for size in (3, count))
        packed = Packed(c, largest)
        assert (packed.scores(a) == a @ c.T).all() and packed.fields >= 1
    assert Packed(c, 160).fields == 2


def plain_negatives(rows, chosen):
    x = np.floor(np.array([v for _, _, v in rows], float) * 256).astype(int)
    for i, label, v in rows:
        if not chosen(i):
            continue
        scores = x @ np.floor(np.array(v, float) * 256).astype(int)
        ranked = sorted((-int(s), j, other) for s, (j, other, _) in zip(scores, rows))
        for p, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            fits = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            for rank, (s, negative, _) in enumerate(fits, 1):
                yield i, j, rank, negative, -p, -s


def test_hard_negatives(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet"))
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in table.collect()]
    found = mine_hard_negatives(table, table.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(plain_negatives(rows, lambda i: i % 20 == 0))


def test_hard_negatives_with_ties_repeats_and_unusable_rows(spark):
    rows = random_rows(150, 6) + [(i, i % 2, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(150, 260)]
    rows += [(-7, 3, [0.5] * 6), (300, 9, [1.0] * 6)]
    table = vectors(spark, rows + rows[:4] + ODD + [(906, None, [1.0] * 6), (None, 1, [1.0] * 6)])
    found = mine_hard_negatives(table, table.where("vec_id % 10 = 0 OR vec_id = 901")).collect()
    assert sorted(map(tuple, found)) == sorted(plain_negatives(rows, lambda i: i % 10 == 0))
    for few in ([], ODD[:1], rows[:1]):
        table = vectors(spark, few)
        assert mine_hard_negatives(table, table).collect() == []
