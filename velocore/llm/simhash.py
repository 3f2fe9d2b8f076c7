"""Nearly equal documents, by fingerprints that differ in few bits.

A document's fingerprint is a 64-bit SimHash of its word shingles.  Two
fingerprints that differ in at most two bits agree in at least six of their eight
bytes.  An inverted index lists fingerprints by the bytes they have at certain
positions.  For each pair that meets in a list, the positions with equal bytes
are counted; pairs with fewer than six go, and the bits of the others are compared.

Lists by one byte would hold a 256th of the corpus each.  So the positions are
taken in four pairs, of which at least two agree, and a list is made for every
choice of two pairs.  Lists that are still long, as in a large group of near
copies, are cut by further bytes, so such a group never becomes all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocore.llm.common import chunks, partitions_of, whole_text
from velocore.operators.graph import connected_components

SEED = 42
#: Shingles whose bits are counted at a time.
BLOCK = 100_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles, as a signed 64-bit integer.

    Words are separated by ASCII white space.  A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    ones = sum(
        np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), BLOCK)
    )
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [fingerprint(text, shingle) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


#: Equal bytes that fingerprints up to two bits apart must have.
LEAST_EQUAL = 6
#: Longer lists are cut by further bytes.
LONG = 2000


def _bytes_at(positions: tuple[int, ...]) -> int:
    """A mask, as a signed integer, of the bytes at ``positions``."""
    mask = sum(0xFF << 8 * i for i in positions)
    return mask - (1 << 64) if mask >> 63 else mask


#: Every choice of two of the four pairs of neighbouring bytes, and every choice of six bytes.
FOUR = [_bytes_at((2 * i, 2 * i + 1, 2 * j, 2 * j + 1)) for i, j in combinations(range(4), 2)]
SIX = [_bytes_at(chosen) for chosen in combinations(range(8), LEAST_EQUAL)]


def near_pairs(points: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links a, b between rows of ``points`` (id, fingerprint) at most ``max_bits`` (0 to 2) apart.

    Fingerprints must be distinct.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the index guarantees six equal bytes only up to two differing bits")
    postings = points.select(
        "id", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in FOUR))).alias("positions", "shared"), "fingerprint"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.cast(pa.int64()).to_numpy() for c in batch.columns])
            held = np.concatenate([held, rows], axis=1)
            lists = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
            if len(lists):  # the last list may go on in the next batch
                yield from _links(held[:, : lists[-1]], max_bits)
                held = held[:, lists[-1] :]
        yield from _links(held, max_bits)

    return (
        postings.repartition(partitions_of(points), "positions", "shared")
        .select("positions", "shared", "fingerprint", "id")
        .sortWithinPartitions("positions", "shared")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def _links(rows: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Verified links within the lists of sorted postings (positions, shared, fingerprint, id)."""
    opens = np.flatnonzero(np.r_[True, (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)][: rows.shape[1]])
    sizes = np.diff(np.r_[opens, rows.shape[1]])
    long = np.repeat(sizes > LONG, sizes)
    lists = np.repeat(np.arange(len(sizes)), sizes)
    yield from _compare(lists[~long], rows[2:, ~long], max_bits)
    if long.any():
        lists, rows = lists[long], rows[2:, long]
        for mask in SIX:
            key = rows[0] & mask
            order = np.lexsort((key, lists))
            cut = np.cumsum(np.r_[True, (np.diff(key[order]) != 0) | (np.diff(lists[order]) != 0)])
            yield from _compare(cut, rows[:, order], max_bits)


def _compare(lists: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the rows (fingerprint, id) of each list."""
    left = np.arange(len(lists))
    step = 0
    while len(left):  # compare each row with the one ``step`` places on, as long as some list is that long
        step += 1
        left = left[left + step < len(lists)]
        left = left[lists[left] == lists[left + step]]
        differ = rows[0, left] ^ rows[0, left + step]
        equal_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        found = equal_bytes >= LEAST_EQUAL
        found[found] = np.bitwise_count(differ[found].view(np.uint64)) <= max_bits
        near = left[found]
        if len(near):
            yield pa.RecordBatch.from_pydict({"a": rows[1, near], "b": rows[1, near + step]})


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of
    the group, for every row of ``docs`` (doc_id, text).  Null texts count as
    empty.  Rows with a null doc_id get the component of an equal fingerprint,
    or null, and link nothing themselves.
    """
    found = fingerprints(docs, shingle).checkpoint()
    distinct = found.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = near_pairs(distinct, max_bits).checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(ends, links)
    groups = distinct.join(components, distinct["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return found.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without those that have a nearly equal document of smaller doc_id.

    Of each group one document stays.  Rows with a null doc_id stay too.
    """
    dropped = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
