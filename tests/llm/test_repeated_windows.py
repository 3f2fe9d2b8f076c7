"""Removal of repeated runs of words against a plain version."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from tests.llm.rows import DOCUMENTS, documents, prose
from velocore.llm.repeated_windows import lengths, remove_repeated_windows


def plain(rows, window):
    """doc_id, words, removed words and kept words of each (doc_id, text); a null doc_id is the largest."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = [float("inf") if d is None else d for d, _ in rows]
    first = defaultdict(lambda: float("inf"))
    for own, doc in zip(words, order):
        for i in range(len(own) - window + 1):
            first[tuple(own[i : i + window])] = min(first[tuple(own[i : i + window])], doc)
    for (doc_id, _), own, doc in zip(rows, words, order):
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < doc:
                gone.update(range(i, i + window))
        yield doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)


def check(docs, rows, window, **options):
    found = remove_repeated_windows(docs, window, **options).collect()
    got = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["removed"]), bytes(r["kept"]).decode()) for r in found]
    assert sorted(got, key=str) == sorted(plain(rows, window), key=str)
    for r in found:  # runs are maximal
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


PASSAGE = prose(77, 60)
REPEATED = [
    *(r[:2] for r in DOCUMENTS),
    *((i, f"{prose(i, i % 40)} {PASSAGE} {prose(-i, i % 7)}") for i in range(100, 140)),
    (200, prose(5, 30) + " " + prose(5, 30)),  # repeats itself only
    (201, "word " * 500),
    (202, "word " * 90),
    (202, "word " * 90),
    (202, PASSAGE),
    (None, PASSAGE + " end"),
    (None, PASSAGE + " end"),
    (-5, " ".join(PASSAGE.split()[5:58])),
]


@pytest.mark.parametrize(("window", "options"), [(50, {}), (20, {"first": 5}), (20, {"first": 3}), (7, {}), (1, {})])
def test_repeated_windows_of_awkward_rows(spark, window, options):
    rows = [(d, t, None, None) for d, t in REPEATED]
    check(documents(spark, rows), REPEATED, window, **options)


def test_texts_of_few_different_words(spark):
    pick = random.Random(0)
    rows = [(i, " ".join(pick.choice("ab") for _ in range(pick.randrange(40)))) for i in range(60)]
    check(documents(spark, [(*r, None, None) for r in rows]), rows, 6, first=2)


def test_repeated_windows_of_a_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    check(docs, [(r["doc_id"], r["text"]) for r in docs.collect()], 50)


def test_no_documents(spark):
    check(documents(spark, []), [], 50)


def test_lengths_double_up_to_the_window():
    assert [lengths(50, 25), lengths(50, 7), lengths(5, 25), lengths(50, 50)] == [[25, 50], [7, 14, 28, 50], [5], [50]]
