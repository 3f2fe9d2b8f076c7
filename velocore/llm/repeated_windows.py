"""Runs of words that another document has already, found by doubling window lengths.

Whether a window of many words is repeated is first asked of a shorter window
inside it: the one with the smallest hash, which equal windows have in common.
Only windows whose shorter one occurs again are asked about twice that length,
and so on up to the full length.  Most of a corpus drops out at the first
length, where one in a dozen places is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocore.llm.common import chunks, partitions_of, whole_text

#: A null doc_id counts as the largest.
NO_ID = np.iinfo(np.int64).max
#: ASCII white space, which separates words.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: One random number per byte value.
BYTES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``BASE`` and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    power = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base)])
    return power(BASE), power(inverse)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of several texts in a row: where they begin and end, and a hash of each."""

    def __init__(self, texts: pa.Array):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        blank = BLANK[data]
        opens = ~blank
        opens[1:] &= blank[:-1]
        inner = ends[:-1][ends[:-1] < len(data)]
        opens[inner] = ~blank[inner]  # a text's first byte continues no word
        starts = np.flatnonzero(opens)
        closes = ~blank
        closes[:-1] &= blank[1:]
        last = ends[1:][ends[1:] > 0] - 1
        closes[last] = ~blank[last]
        stops = np.flatnonzero(closes) + 1
        power, inverse = _powers(1 << max(10, len(data).bit_length()))
        sums = np.r_[np.uint64(0), np.add.accumulate(BYTES[data] * power[: len(data)])]
        self.hashes = _mixed((sums[stops] - sums[starts]) * inverse[starts])
        bounds = np.searchsorted(starts, ends)
        #: For each word its text, its place there, and the number of words from it to the text's end.
        self.text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        self.place = np.arange(len(starts)) - bounds[self.text]
        self.left = bounds[self.text + 1] - np.arange(len(starts))

    def windows(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on, also across texts."""
        x, size = self.hashes, 1
        while size < length:
            step = min(size, length - size)  # two windows of ``size``, which may overlap
            x = _mixed(x[:-step] * BASE + x[step:]) if step < len(x) else x[:0]
            size += step
        return x

    def proofs(self, at: np.ndarray, length: int) -> np.ndarray:
        """Another 32-bit hash of the windows from the words ``at`` on, of no bearing on the first."""
        sums = np.r_[np.uint64(0), np.add.accumulate(_mixed(self.hashes + BASE))]
        return ((sums[at + length] - sums[at]) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def chosen(self, length: int, inside: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``length``, and which one each window of ``inside`` words is judged by.

        That is the one with the smallest hash in it, as a word's number.
        """
        hashes = self.windows(length)
        least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        size, wanted = 1, inside - length + 1
        while size < wanted:
            step = min(size, wanted - size)
            least = np.minimum(least[:-step], least[step:]) if step < len(least) else least[:0]
            size += step
        return hashes, (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def lengths(window: int, first: int) -> list[int]:
    """Window lengths from ``first`` on, each twice the one before, up to ``window``."""
    out = [min(first, window)]
    while out[-1] < window:
        out.append(min(2 * out[-1], window))
    return out


ROWS = "key long, proof int, known boolean, doc long, text_hash int, place int"


def remove_repeated_windows(docs: DataFrame, window: int = 50, first: int = 25) -> DataFrame:
    """Remove every run of ``window`` words that also begins in a document of smaller doc_id.

    Words are separated by ASCII white space and compared unchanged; a null text
    has none.  Returns doc_id, n_words, removed (the maximal removed runs as
    start and end, in words) and kept (the other words, joined by blanks) for
    every row of ``docs`` (doc_id, text); other columns are ignored.  Null
    doc_ids count as larger than all others.  Rows with the same doc_id, null
    included, take nothing from each other.
    """
    if window < 1 or first < 1:
        raise ValueError("window lengths must be positive")
    n = partitions_of(docs)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc"),
        F.hash(whole_text()).alias("text_hash"),
        whole_text().cast("binary").alias("text"),
    )

    def candidates(length: int, before: int | None):
        """Windows of ``length`` to be compared, given the places where those of length ``before`` are repeated."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                words = Words(batch["text"])
                hashes, by = words.chosen(length, window)
                alive = words.left[: len(by)] >= window
                if before is not None:
                    repeated = np.zeros(len(words.place) + 1, bool)
                    starts = np.searchsorted(words.text, np.arange(len(batch)))
                    places = batch["places"]
                    sizes = np.diff(places.offsets.to_numpy())
                    repeated[np.repeat(starts, sizes) + places.flatten().to_numpy()] = True
                    alive &= repeated[words.chosen(before, window)[1]]
                at = by[alive]
                at = at[np.r_[True, at[1:] != at[:-1]][: len(at)]]
                docs_here = batch["doc"].to_numpy()[words.text[at]]
                keys = hashes[at]
                # Equal windows found together: the one in the smallest document speaks for all.
                order = np.lexsort((docs_here, keys))
                opens = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][: len(order)])
                sizes = np.diff(np.r_[opens, len(order)])
                leader = np.empty(len(at), np.int64)
                leader[order] = np.repeat(order[opens], sizes)
                if length == window:
                    known = silent = docs_here > docs_here[leader]
                else:
                    silent = leader != np.arange(len(at))
                    known = silent | np.isin(leader, leader[silent])
                # The others need no comparison; numbers of their own spread them over all tasks.
                own = (docs_here.astype(np.uint64) * MIX + at.astype(np.uint64)) * BASE
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": np.where(silent, own, keys).view(np.int64),
                        "proof": words.proofs(at, length),
                        "known": known,
                        "doc": docs_here,
                        "text_hash": batch["text_hash"].to_numpy()[words.text[at]],
                        "place": words.place[at].astype(np.int32),
                    }
                )

        return find

    def repeated_anywhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows, in order of keys, whose key another row has too."""
        last, held = None, None  # the row before, until it is known whether its key comes again
        for batch in batches:
            keys = batch["key"].to_numpy()
            if not len(keys):
                continue
            same = np.diff(keys) == 0
            again = np.r_[last == keys[0], same] | np.r_[same, False] | batch["known"].to_numpy(zero_copy_only=False)
            if held is not None and last == keys[0]:
                yield held
            found = batch.select(["doc", "text_hash", "place"])
            yield found.filter(pa.array(again))
            last, held = keys[-1], None if again[-1] else found.slice(len(keys) - 1)

    def repeated_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows, in order of keys and documents, whose key a smaller document has too."""
        last = None
        for batch in batches:
            keys, proofs, docs_here = (batch[c].to_numpy() for c in ("key", "proof", "doc"))
            if not len(keys):
                continue
            opens = np.r_[True, (np.diff(keys) != 0) | (np.diff(proofs) != 0)]
            least = docs_here[np.maximum.accumulate(np.where(opens, np.arange(len(keys)), 0))]
            if last is not None and last[:2] == (keys[0], proofs[0]):
                least[: np.flatnonzero(np.r_[opens[1:], True])[0] + 1] = last[2]
            last = keys[-1], proofs[-1], least[-1]
            later = batch["known"].to_numpy(zero_copy_only=False) | (docs_here > least)
            yield batch.select(["doc", "text_hash", "place"]).filter(pa.array(later))

    known, before = texts, None
    for length in lengths(window, first):
        compare, order = (repeated_later, ["key", "proof", "doc"]) if length == window else (repeated_anywhere, ["key"])
        places = (
            known.mapInArrow(candidates(length, before), ROWS)
            .repartition(n, "key")
            .sortWithinPartitions(*order)
            .mapInArrow(compare, "doc long, text_hash int, place int")
            .groupBy("doc", "text_hash")
            .agg(F.collect_list("place").alias("places"))
        )
        known, before = texts.join(places, ["doc", "text_hash"], "left" if length == window else "inner"), length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = []
            for doc, text, starts in zip(batch["doc"].to_pylist(), batch["text"].to_pylist(), batch["places"]):
                words = text.split()
                removed = covered(np.sort(starts.values.to_numpy()), window) if starts.is_valid else []
                edges = [0, *(x for run in removed for x in run), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]] if removed else words
                rows.append(
                    {
                        "doc_id": None if doc == NO_ID else doc,
                        "n_words": len(words),
                        "removed": [{"start": a, "end": b} for a, b in removed],
                        "kept": b" ".join(kept),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=CUT)

    return known.mapInArrow(cut, "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept binary")


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The maximal runs covered by windows of ``length`` that begin at ``starts`` (ascending)."""
    gaps = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, gaps + 1]].tolist(), (starts[np.r_[gaps, len(starts) - 1]] + length).tolist()))


CUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)
