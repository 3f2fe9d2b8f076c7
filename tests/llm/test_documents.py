"""Operators on documents against plain versions, on awkward rows and on the small tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import brute
from tests.llm.rows import DOCUMENTS, documents, prose
from velocore.llm import credentials, exact_dedup, language, mixing, packing, repeated_text, simhash, token_files


@pytest.fixture(params=["awkward", "table", "empty"])
def docs(request, spark, data_root):
    if request.param == "table":
        return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    return documents(spark, DOCUMENTS if request.param == "awkward" else [])


@pytest.fixture
def rows(docs):
    return sorted((r["doc_id"], r["text"]) for r in docs.collect())


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_hold_every_document_in_order(spark, docs, rows, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, f"file:{tmp_path}/tokens", path, end_id=2)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()}
    start = 0
    for (doc_id, _), ids in zip(rows, brute.token_ids(path, [t for _, t in rows], 2)):
        r = found.pop(doc_id)
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert not found


def test_token_files_refuse_a_folder_that_is_not_mounted(spark):
    with pytest.raises(ValueError):
        token_files.write_token_files(documents(spark), "hdfs://somewhere/tokens", "", 2)


def test_packing_keeps_each_token_once_and_pads_nothing(docs, rows):
    path = tokenizer("byte_bpe_50k.json")
    ids = dict(zip((d for d, _ in rows), brute.token_ids(path, [t for _, t in rows], 0)))
    pieces = packing.pack_documents(docs, path, end_id=0, length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert bytes(p["ids"]) == ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes()
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
        by_doc[p["doc_id"]].append((p["start"], p["length"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for spans in [*by_doc.values(), *by_sequence.values()]:
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [s for s, _ in sorted(spans)] == [0, *ends[:-1]]
    assert {d: sum(n for _, n in s) for d, s in by_doc.items()} == {d: len(i) for d, i in ids.items()}
    sizes = [sum(n for _, n in s) for s in by_sequence.values()]
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes)


def test_copies_of_a_document_go_to_different_groups(spark):
    rows = [(i, prose(i, 20), "en", "a") for i in range(300) for _ in range(2)]
    pieces = packing.pack_documents(documents(spark, rows).coalesce(1), tokenizer("byte_bpe_50k.json"), end_id=0).collect()
    groups = defaultdict(set)
    for p in pieces:
        groups[p["doc_id"]].add(p["sequence_id"] >> 40)
    assert len(groups) == 300 and all(len(g) == 2 for g in groups.values())


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    assert packing.first_fit_decreasing([3, 7, 5, 2, 3], 10) == [[1, 0], [2, 4, 3]]
    assert packing.first_fit_decreasing([], 10) == []


def test_equal_documents(docs, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {
        (d, min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for d in ids
    }
    marked = exact_dedup.mark_duplicates(docs)
    assert {tuple(r) for r in marked.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {w[1] for w in want}


def test_a_text_that_most_rows_share_is_spread_and_kept_once(spark):
    same = [(i, "the same text", "en", "a") for i in range(3000, 0, -1)] + [(1, "the same text", "en", "a"), (0, "other", "en", "a")]
    marked = exact_dedup.mark_duplicates(documents(spark, same)).select("doc.doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter((r["keep_id"], r["group_size"], r["kept"]) for r in marked) == {(1, 3001, False): 3000, (1, 3001, True): 1, (0, 1, True): 1}


def test_pairs_of_equal_texts_among_many_rows(spark):
    """No text is common here, so the sort alone brings them together."""
    pairs = [(i, prose(i % 2500, 8).replace(" ", " " * (1 + i % 3)), "en", "a") for i in range(5000)]
    marked = exact_dedup.mark_duplicates(documents(spark, pairs)).select("doc.doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, marked)) == [(i, i % 2500, 2, i < 2500) for i in range(5000)]


def test_near_duplicates(docs, rows):
    prints = [(d, brute.simhash(t)) for d, t in rows]
    groups = brute.components(prints)
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in found) == [
        (d, f, groups[d]) for d, f in prints
    ]
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(groups.values())


def test_fingerprints_up_to_two_bits_apart_are_linked(spark):
    random = np.random.default_rng(0)
    prints = {int(x) for x in random.integers(1 << 63, size=200)}
    for x in list(prints)[:80]:  # chains of one to three flipped bits
        prints.add(x ^ sum(1 << int(b) for b in random.choice(63, random.integers(1, 4), replace=False)))
    points = list(enumerate(sorted(prints)))
    found = {tuple(sorted(r)) for r in simhash.near_pairs(spark.createDataFrame(points, "id long, fingerprint long")).collect()}
    assert found == {(i, j) for i, x in points for j, y in points[i + 1 :] if (x ^ y).bit_count() <= 2}


def test_long_lists_of_near_copies_lose_no_link(monkeypatch):
    random = np.random.default_rng(3)
    prints = np.unique([(1 << 40) ^ sum(1 << int(b) for b in random.choice(30, random.integers(0, 4))) for _ in range(400)])
    rows = np.stack([np.zeros_like(prints), np.zeros_like(prints), prints, np.arange(len(prints))])
    want = {(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    for long in (10, 10_000):
        monkeypatch.setattr(simhash, "LONG", long)
        found = {tuple(sorted(pair, reverse=True)) for b in simhash._links(rows, 2) for pair in zip(*(c.to_pylist() for c in b.columns))}
        assert found == want
    (highest,) = simhash._links(np.array([[0, 0], [0, 0], [0, 1 - (1 << 63)], [7, 8]]), 2)
    assert highest.to_pydict() == {"a": [7], "b": [8]}  # they differ in the first and the last bit


def test_repeated_passages(docs, rows):
    want = brute.repeats([(d, (t or "").encode()) for d, t in rows])
    for r in repeated_text.remove_repeats(docs).collect():
        removed = sum(s["end"] - s["start"] for s in r["removed"])
        assert (r["n_bytes"], removed, len(r["removed"]), hashlib.sha256(r["kept"]).hexdigest()) == want.pop(r["doc_id"])
    assert not want


def test_rows_that_occur_twice_keep_their_text(spark):
    one, other, third = (prose(seed, 30) for seed in (501, 502, 503))
    twice = [(1, one), (None, other), (7, third), (8, third)] * 2
    kept = repeated_text.remove_repeats(documents(spark, [(*r, None, None) for r in twice])).collect()
    assert Counter((r["doc_id"], r["kept"].decode()) for r in kept) == {(1, one): 2, (None, other): 2, (7, third): 2, (8, ""): 2}


def test_runs_merge_in_order_with_their_common_prefixes():
    random = np.random.default_rng(0)
    runs = [sorted(bytes(random.integers(97, 99, size=random.integers(1, 9)).tolist()) for _ in range(n)) for n in (5, 0, 30, 1, 12)]
    coded = [[(s, len(os.path.commonprefix([s, t]))) for t, s in zip([b"", *run], run)] for run in runs]
    heads = [iter(run) for run in runs]
    merged = [(next(heads[run]), n) for run, n in repeated_text.merge_runs([iter(c) for c in coded])]
    ordered = sorted(s for run in runs for s in run)
    assert merged == [(s, len(os.path.commonprefix([s, t]))) for t, s in zip([b"", *ordered], ordered)]


def test_mix_meets_each_source_target(docs, rows):
    mix = mixing.mix_sources(docs, [5, 2, 1], share=1.5, most=2).collect()
    sizes = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows}
    assert {r["doc_id"]: r["size"] for r in mix} == sizes and len(mix) == len(rows)
    sources = defaultdict(list)
    for r in mix:
        assert 0 <= r["copies"] <= 2
        sources[r["source"]].append(r)
    targets = brute.source_targets({s: sum(r["size"] for r in own) for s, own in sources.items()}, [5, 2, 1], 1.5, 2)
    assert {s: own[0]["target"] for s, own in sources.items()} == pytest.approx(targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for own in sources.values():
        size = sum(r["size"] for r in own)
        assert own[0]["source_size"] == size and own[0]["target"] <= 2 * size + 1e-6
        # No document could bring the sum nearer to the target.
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
    again = mixing.mix_sources(docs.repartition(5), [5, 2, 1], share=1.5, most=2).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))
    taken = mixing.take_mix(docs, [5, 2, 1], share=1.5, most=2)
    assert taken.columns == docs.columns
    assert Counter(r["doc_id"] for r in taken.collect()) == Counter({r["doc_id"]: r["copies"] for r in mix if r["copies"]})


def test_counts_fit_a_budget_exactly_where_possible():
    sizes, counts = np.array([3, 10, 25]), np.array([40, 7, 9])
    reachable = {3 * a + 10 * b + 25 * c for a in range(41) for b in range(8) for c in range(10)}
    for budget in range(0, 416):
        taken = mixing.fit_counts(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        got = int((sizes * taken).sum())
        assert got <= budget and (got == budget or budget not in reachable or budget - got <= 3)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    network = language.train_network(docs.where("doc_id % 4 <> 0"))
    held_out = docs.where("doc_id % 4 = 0")
    truth = {r["doc_id"]: r["lang"] for r in held_out.collect()}
    found = language.identify(held_out, network).collect()
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    awkward = {r["doc_id"]: tuple(r)[1:] for r in language.identify(documents(spark), network).collect()}
    assert len(awkward) == len(DOCUMENTS)
    assert {d for d, r in awkward.items() if r == ("und", 0.0)} == {3, 4, 12}


def test_without_labels_no_language_is_known(spark):
    docs = documents(spark, [(1, "some text", None, "a"), (2, None, "en", "a")])
    assert language.train_network(docs) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}
    assert language.drop_unknown(docs).count() == 2


# The credentials below are made up for the tests.
@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("", []),
        ("é PASSWORD = 'abcdefghijkl'", [("assign", 2, 26)]),
        ("secret=short token:abcdefghijkl", [("assign", 13, 31)]),
        ("pa\u017fsword=abcdefghijkl", []),
        ("AKIAABCDEFGHIJKLMN AKIAABC 0123456789abcdef 0123", [("access", 0, 18), ("hex", 27, 43)]),
        ("ID7XQ2MNB4KD90PL", []),  # an identifier alone could be anything
        ("ID7XQ2MNB4KD90PL\nqT7zLm3Rk9Wp1Xs5Vb2Nc8Jd4Fg6Hy0Ua", [("identifier", 0, 16), ("secret", 17, 50)]),
        ("ID7XQ2MNB4KD90PL" + " far" * 60 + " qT7zLm3Rk9Wp1Xs5Vb2Nc8Jd4Fg6Hy0Ua", []),
        (
            "https://api.test/v1 ID7XQ2MNB4KD90PL qT7zLm3Rk9Wp1Xs5Vb2Nc8Jd4Fg6Hy0Ua",
            [("endpoint", 0, 19), ("identifier", 20, 36), ("secret", 37, 70)],
        ),
    ],
)
def test_secrets_in_a_text(text, spans):
    assert credentials.find_spans(text) == spans


def test_no_part_of_an_assignment_is_reported_again():
    numbers = "+".join("0123456789abcdef" for _ in range(5))  # made up, like all credentials here
    text = f"AKIAABCDEFGHIJKLMN password={numbers}.qT7zLm3Rk9Wp1Xs5Vb2Nc8Jd4Fg6Hy0Ua"
    assert [s for s in credentials.find_spans(text) if s[0] not in ("assign", "access", "hex")] == []


def test_clear_secrets_match_the_plain_patterns():
    parts = ["password", "Token", "api_key", "'", '"', ":", "=", " ", "é", "AKIA", "ABCD1234", "0123abcd", "f", "x/y", "K", "\n"]
    pick = np.random.default_rng(4)
    for _ in range(3000):
        text = "".join(parts[i] for i in pick.integers(len(parts), size=pick.integers(30)))
        assert [s for s in credentials.find_spans(text) if s[0] in ("assign", "access", "hex")] == brute.clear_secrets(text)


def test_every_document_is_scanned_for_credentials(docs, rows):
    found = credentials.find_credentials(docs).collect()
    assert sorted(r["doc_id"] for r in found) == [d for d, _ in rows]
