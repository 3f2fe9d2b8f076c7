"""Packing documents into training sequences of one length with hardly any padding.

Documents are dealt into random groups.  In a group, each document's whole
sequences are cut off first, and the rest are packed first-fit decreasing: the
longest rest goes first, each into the first sequence with room for it, which a
tournament tree over the free room finds in logarithmic time.  What stays free
is then filled by cutting up the emptiest sequences, so each group ends with one
incomplete sequence, which is cut into lengths that are powers of two.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocore.llm.common import chunks, partitions_of, whole_text
from velocore.llm.tokens import REMEMBERED, encoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Tokens packed together; bounds a task's memory.
GROUP_TOKENS = 4_000_000


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``sizes`` (each 1 to ``capacity``) in bins, by first-fit decreasing."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the larger of room[2 * i] and room[2 * i + 1]
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack(lengths: list[int], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold each of ``lengths`` exactly once.

    Every sequence has ``capacity`` tokens, but for at most one per binary digit of it.
    """
    rests = []
    for doc, n in enumerate(lengths):
        whole = n - n % capacity
        yield from ([(doc, start, capacity)] for start in range(0, whole, capacity))
        if n > whole:
            rests.append((doc, whole, n - whole))
    packed = [[rests[i] for i in items] for items in first_fit_decreasing([r[2] for r in rests], capacity)]
    fill = lambda pieces: sum(p[2] for p in pieces)
    yield from (pieces for pieces in packed if fill(pieces) == capacity)

    # The fullest of the others take tokens from the emptiest.
    others = deque(sorted((pieces for pieces in packed if fill(pieces) < capacity), key=fill, reverse=True))
    while others:
        pieces = others.popleft()
        free = capacity - fill(pieces)
        while free and others:
            doc, start, n = others[-1].pop()
            cut = min(n, free)
            pieces.append((doc, start, cut))
            free -= cut
            if cut < n:
                others[-1].append((doc, start + cut, n - cut))
            elif not others[-1]:
                others.pop()
        yield from _powers_of_two(pieces) if free else [pieces]


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The same tokens in sequences whose lengths are different powers of two."""
    pieces = pieces[::-1]
    left = sum(p[2] for p in pieces)
    while left:
        size = free = 1 << left.bit_length() - 1
        sequence = []
        while free:
            doc, start, n = pieces.pop()
            cut = min(n, free)
            sequence.append((doc, start, cut))
            free -= cut
            if cut < n:
                pieces.append((doc, start + cut, n - cut))
        left -= size
        yield sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, seed: int = 0, remembered: int = REMEMBERED
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    Returns one row per piece of a document: doc_id, start (the document's tokens
    before the piece), length, doc_tokens, sequence_id, offset (place in the
    sequence) and ids (little-endian unsigned 32-bit).  ``end_id`` ends every
    document.  A null text counts as empty, so it still gives its end token.
    Rows with equal or null doc_ids are packed separately, and copies of a row in
    different groups where there are enough tasks; other columns are ignored.
    Every sequence is full, but for a few per group whose length is a power of two.
    ``remembered`` words are kept by each Python worker: fewer take less memory and
    more time.
    """

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, remembered)
        end, width = np.array([end_id], encode.dtype).tobytes(), encode.dtype.itemsize
        first = TaskContext.get().partitionId() << 40  # sequence ids of different tasks never meet
        doc_ids: list = []
        tokens: list[bytes] = []
        for batch in chunks(batches, "text"):
            tokens += [ids + end for ids in encode.encode(batch["text"].to_pylist())]
            doc_ids += batch["doc_id"].to_pylist()
            if sum(map(len, tokens)) >= GROUP_TOKENS * width:
                first = yield from _packed(doc_ids, tokens, encode.dtype, length, first)
                doc_ids, tokens = [], []
        if tokens:
            yield from _packed(doc_ids, tokens, encode.dtype, length, first)

    text = whole_text()
    # Dealt in turn rather than by a key: equal rows, which Spark puts side by side before it deals, then part.
    dealt = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(F.lit(seed), "doc_id", text).alias("place"))
        .repartition(partitions_of(docs))
        .sortWithinPartitions("place")
        .select("doc_id", "text")
    )
    return dealt.mapInArrow(pack_part, PIECE_SCHEMA)


def _packed(doc_ids: list, tokens: list[bytes], dtype: np.dtype, length: int, first: int):
    """Yield the pieces of one group as record batches; return the next free sequence id."""
    width = dtype.itemsize
    sizes = [len(ids) // width for ids in tokens]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows))
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for pieces in pack(sizes, length):
        offset = 0
        for doc, start, n in pieces:
            ids = np.frombuffer(tokens[doc], dtype, n, start * width).astype("<u4").tobytes()
            rows.append((doc_ids[doc], start, n, sizes[doc], first, offset, ids))
            offset += n
        first += 1
        if len(rows) >= 5000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()
    return first
