"""The corpus jobs over a folder of tables, with repeated rows and rows without doc_id."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from tests.llm import brute
from tests.llm.rows import DOCUMENTS, documents, prose
from velocore.llm import jobs

ROWS = [*DOCUMENTS, *DOCUMENTS[:6], (None, prose(70, 120), "en", "a"), (None, None, "en", None), (None, prose(70, 120), "en", "a")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    documents(spark, ROWS).write.parquet(str(path / "documents.parquet"))
    return str(path)


def found(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_files(spark, folder):
    ordered = sorted(((r[0], r[1] or "") for r in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    want, start = Counter(), 0
    for (doc_id, _), ids in zip(ordered, brute.token_ids(jobs.tokenizer_file("word_bpe_49k.json"), [t for _, t in ordered], 2)):
        want[doc_id, start, len(ids), brute.crc(ids)] += 1
        start += len(ids)
    assert found(jobs.token_files(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_packed_sequences(spark, folder):
    ids = brute.token_ids(jobs.tokenizer_file("byte_bpe_50k.json"), [r[1] for r in ROWS], 0)
    pieces = jobs.packed_sequences(spark, folder).collect()
    of_doc = {}
    for row, own in zip(ROWS, ids):
        of_doc.setdefault(row[0], []).append(own)
    for p in pieces:
        cut = slice(p["start"], p["start"] + p["length"])
        assert any(p["doc_tokens"] == len(own) and p["ids_crc32"] == brute.crc(own[cut]) for own in of_doc[p["doc_id"]])
    assert sum(p["length"] for p in pieces) == sum(map(len, ids))


def test_credentials(spark, folder):
    want = Counter()
    for doc_id, text, *_ in ROWS:
        spans = brute.clear_secrets(text)
        kinds = Counter(s[0] for s in spans)
        want[doc_id, kinds["assign"], kinds["access"], kinds["hex"], sha(",".join("{}:{}:{}".format(*s) for s in spans))] += 1
    assert found(jobs.credentials(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_held_out_documents(spark, folder):
    want = Counter((r[0], zlib.crc32(str(r[0]).encode()) % 4 == 2) for r in ROWS if r[0] is not None)
    languages = jobs.document_languages(spark, folder)
    assert found(languages.where("doc_id IS NOT NULL"), "doc_id", "held_out") == want
    assert languages.where("doc_id IS NULL").count() == 3


def test_near_duplicate_groups(spark, folder):
    want = Counter((r[0], f"{brute.simhash(r[1]):016x}") for r in ROWS)
    assert found(jobs.near_duplicate_groups(spark, folder), "doc_id", "fingerprint") == want


def test_equal_documents(spark, folder):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in ROWS]
    sizes = Counter(texts)
    want = Counter((r[0], sizes[t], sha(t)) for r, t in zip(ROWS, texts))
    equal = jobs.equal_documents(spark, folder)
    assert found(equal, "doc_id", "group_size", "text_sha256") == want
    assert equal.where("kept").count() == len(sizes)


def test_source_mix(spark, folder):
    mix = jobs.source_mix(spark, folder).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r["doc_id"], r["size"]) for r in mix) == Counter((r[0], words(r[1])) for r in ROWS)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mix)


def test_url_verdicts(spark, data_root):
    for r in jobs.url_verdicts(spark, os.path.join(data_root, "odd")).collect():
        fits = [
            rule
            for rule in jobs.URL_RULES
            if (r["host"] == rule.host or r["host"].endswith("." + rule.host)) and r["path"].startswith(rule.path)
        ]
        best = max(fits, key=lambda rule: len(rule.name), default=None)
        assert r["rule"] == (best and best.name) and (best is None or r["verdict"] == best.verdict)
