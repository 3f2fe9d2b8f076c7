"""Long passages that occur again, found by merging sorted suffixes.

Every string of ``LENGTH`` bytes has an anchor: of the short grams in it, the one
with the smallest hash.  Equal strings have the same anchor at the same place, so
only suffixes that begin at anchors need sorting, and only those whose gram
occurs more than once.  Tasks sort such suffixes into runs, in which each suffix
is stored without the prefix it shares with the one before.  The runs are
exchanged and merged by loser trees that never compare a known prefix again.
Suffixes that share a gram then stand together with the lengths of their common
prefixes; these and the bytes before the anchors tell which strings are equal.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocore.llm.common import chunks, partitions_of, whole_text

LENGTH = 100
GRAM = 32
#: Bytes before an anchor that a string can begin at.
BEFORE = LENGTH - GRAM
#: Documents' bytes whose grams are hashed at a time; small enough for a processor's cache.
HASHED = 250_000
#: Suffixes sorted into one run.
RUN = 100_000
#: A null doc_id counts as the largest.
NO_ID = np.iinfo(np.int64).max


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place in ``data``."""
    x = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)[data]
    step = 1
    while step < GRAM:  # two neighbours of ``step`` bytes make one of twice as many
        x = x[:-step] * np.uint64(0x9E3779B97F4A7C15) + x[step:]
        x ^= x >> np.uint64(31)
        step *= 2
    return x * np.uint64(0xD6E8FEB86659FD93)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and gram hash of the anchors of all strings of ``LENGTH`` bytes in ``texts``."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    hashes = gram_hashes(data)
    # Order by hash, then place; the smallest of BEFORE + 1 grams from each place on.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while 2 * step <= BEFORE + 1:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = BEFORE + 1 - step
    least = np.minimum(least[: len(least) - rest], least[rest:])
    left = np.repeat(ends, sizes)[: len(least)] - np.arange(len(least))
    places = (least[left >= LENGTH] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = places[np.r_[True, np.diff(places) != 0][: len(places)]]
    of = np.searchsorted(ends, places, side="right")
    return of, places - (ends - sizes)[of], hashes[places].view(np.int64)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share the first ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of (suffix, prefix shared with the one before in its run).

    Yields, in order of the suffixes, the run that each comes from and the length
    of its common prefix with the suffix before.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * leaves
    shared = [0] * leaves  # of each head with the last suffix put out

    def advance(run: int) -> None:
        heads[run], shared[run] = next(runs[run], (None, -1)) if run < len(runs) else (None, -1)

    def beats(a: int, b: int) -> bool:
        """Whether head ``a`` comes before head ``b``; notes what the loser shares with the winner."""
        if shared[a] != shared[b]:  # the longer common prefix with the last suffix is the smaller
            return shared[a] > shared[b]
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return True
        n = common_prefix(x, y, shared[a])
        first = x[n:] <= y[n:]
        shared[b if first else a] = n
        return first

    for run in range(leaves):
        advance(run)
        if heads[run] is not None:
            shared[run] = 0
    losers = [0] * leaves
    winners = [*range(leaves), *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if leaves > 1 else 0
    while heads[winner] is not None:
        yield winner, shared[winner]
        advance(winner)
        node = (winner + leaves) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


#: A run of suffixes: for each its length, the prefix shared with the one before (both in one byte) and the other
#: bytes, the bytes before it, and the document, hash of the text and place it comes from.  Long parts are compressed.
RUN_SCHEMA = "target int, sizes binary, shared binary, tails binary, before_sizes binary, befores binary, origins binary, spans binary"
#: doc, text hash, start and end of a part to remove.
SPAN = 4


def _span(origin: tuple[int, int, int], low: int, high: int) -> tuple[int, int, int, int]:
    """What the repeated strings cover that begin ``low`` to ``high`` bytes before an anchor."""
    doc, text, place = origin
    return doc, text, place - high, place - low + LENGTH


def build_runs(suffixes: list[tuple[int, bytes, bytes, tuple[int, int, int]]]) -> Iterator[dict[str, object]]:
    """Sort (target, suffix, bytes before, origin) and yield a front-coded run for each target.

    Of suffixes that are equal with all that matters before them, only the first
    in the corpus is passed on; what the others repeat is known already.
    """
    suffixes.sort()
    run: dict = {}
    last: tuple = (None, b"", b"")
    spans: list[tuple] = []
    placed = None
    for target, suffix, before, origin in suffixes:
        if origin == placed:  # a row that occurs twice does not repeat itself
            continue
        placed = origin
        if (target, suffix, before) == last:
            low, high = max(0, LENGTH - len(suffix)), len(before)
            if low <= high:
                spans.append(_span(origin, low, high))
            continue
        if target != last[0]:
            if run:
                yield _coded(run, spans)
                spans = []
            run = {"target": target, "sizes": [], "shared": [], "tails": [], "befores": [], "origins": []}
            last = (target, b"", b"")
        n = common_prefix(last[1], suffix, 0)
        run["sizes"].append(len(suffix))
        run["shared"].append(n)
        run["tails"].append(suffix[n:])
        run["befores"].append(before)
        run["origins"].append(origin)
        last = (target, suffix, before)
    if run:
        yield _coded(run, spans)


def _coded(run: dict, spans: list[tuple]) -> dict[str, object]:
    return {
        "target": run["target"],
        "sizes": bytes(run["sizes"]),
        "shared": bytes(run["shared"]),
        "tails": zlib.compress(b"".join(run["tails"]), 1),
        "before_sizes": bytes(map(len, run["befores"])),
        "befores": zlib.compress(b"".join(run["befores"]), 1),
        "origins": zlib.compress(np.array(run["origins"], np.int64).T.tobytes(), 1),
        "spans": np.array(spans, np.int64).tobytes(),
    }


def _suffixes(sizes: bytes, shared: bytes, tails: bytes) -> Iterator[tuple[bytes, int]]:
    last, at = b"", 0
    for size, n in zip(sizes, shared):
        last = last[:n] + tails[at : at + size - n]
        at += size - n
        yield last, n


def find_repeats(runs: list[dict[str, bytes]]) -> np.ndarray:
    """Rows of ``SPAN`` integers: what is repeated around each suffix of the merged runs."""
    runs = [r | {name: zlib.decompress(r[name]) for name in ("tails", "befores", "origins")} for r in runs]
    order = np.array(list(merge_runs([_suffixes(r["sizes"], r["shared"], r["tails"]) for r in runs])), np.int64).reshape(-1, 2)
    total = len(order)
    # Each run is in order already, so its rows follow one another in the merged order.
    place = np.empty(total, np.int64)
    place[np.argsort(order[:, 0], kind="stable")] = np.arange(total)
    joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in runs), kind)
    sizes = joined("sizes", np.uint8)[place].astype(np.int64)
    shared = order[:, 1]
    before_sizes = joined("before_sizes", np.uint8).astype(np.int64)
    origins = np.concatenate([np.frombuffer(r["origins"], np.int64).reshape(3, -1) for r in runs], axis=1).T[place]

    # The bytes before each anchor, from the anchor backwards, as rows of a matrix.
    ends = np.cumsum(before_sizes)[place]
    before_sizes = before_sizes[place]
    reach = np.arange(-(-BEFORE // 8) * 8)
    data = np.r_[np.zeros(1, np.uint8), joined("befores", np.uint8)]
    back = data[np.where(reach < before_sizes[:, None], ends[:, None] - reach, 0)]
    by_before = np.lexsort(np.ascontiguousarray(back).view(">u8").T[::-1])
    differ = back[by_before[1:]] != back[by_before[:-1]]
    shared_before = np.r_[0, np.where(differ.any(axis=1), differ.argmax(axis=1), len(reach))][:total]

    in_corpus = np.lexsort(origins.T[::-1])
    # A row that occurs twice does not repeat itself.
    in_corpus = in_corpus[np.r_[True, (np.diff(origins[in_corpus], axis=0) != 0).any(axis=1)][:total]]
    low, high = np.full(total, LENGTH), np.full(total, -1)
    before_class = np.empty(total, np.int64)
    for start in range(BEFORE + 1):  # strings that begin ``start`` bytes before their anchor
        suffix_class = np.cumsum(shared < LENGTH - start)
        before_class[by_before] = np.cumsum(shared_before < start)
        there = in_corpus[(sizes[in_corpus] >= LENGTH - start) & (before_sizes[in_corpus] >= start)]
        first = np.unique(suffix_class[there] * (total + 1) + before_class[there], return_index=True)[1]
        again = np.ones(len(there), bool)
        again[first] = False
        again = there[again]
        low[again] = np.minimum(low[again], start)
        high[again] = start
    hit = np.flatnonzero(high >= 0)
    # Strings around one anchor overlap, so together they cover one span.
    return np.stack(_span(origins[hit].T, low[hit], high[hit]), axis=1)


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], bytes]:
    """The maximal runs that ``spans`` cover, and the rest of ``text``."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    edges = [0, *(x for span in merged for x in span), len(text)]
    return merged, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def text_hash(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every string of ``LENGTH`` bytes that begins earlier in the corpus, too.

    Texts are taken as UTF-8 bytes, null as empty, and no string crosses from one
    document to the next.  Documents come in the order of doc_id, nulls last;
    different texts with one doc_id in the order of a hash, and rows that repeat
    doc_id and text count as one document.  Returns doc_id, n_bytes, removed (the
    maximal removed runs as start and end) and kept (the remaining bytes) for
    every row of ``docs`` (doc_id, text); other columns are ignored.
    """
    n = partitions_of(docs)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc"), whole_text().cast("binary").alias("text")
    )

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", HASHED):
            of, places, grams = anchors(batch["text"].to_pylist())
            docs_here = batch["doc"].to_numpy()[of]
            # One of equal grams found together can speak for all; the others get numbers that spread them over all tasks.
            _, first, same, counts = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
            others = np.ones(len(grams), bool)
            others[first] = False
            grams = np.where(others, (docs_here * 31 + places) * -7046029254386353131, grams)
            yield pa.RecordBatch.from_pydict({"gram": grams, "again": counts[same] > 1, "doc": docs_here, "place": places})

    def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None  # the gram and the row before, until it is known whether the gram comes again
        for batch in batches:
            grams = batch["gram"].to_numpy()
            if not len(grams):
                continue
            same = np.diff(grams) == 0
            again = np.r_[last == grams[0], same] | np.r_[same, False] | batch["again"].to_numpy(zero_copy_only=False)
            if held is not None and last == grams[0]:
                yield held
            yield batch.filter(pa.array(again)).select(["doc", "place"])
            last, held = grams[-1], None if again[-1] else batch.slice(len(grams) - 1).select(["doc", "place"])

    repeated = (
        texts.mapInArrow(find_anchors, "gram long, again boolean, doc long, place long")
        .repartition(n, "gram")
        .sortWithinPartitions("gram")
        .mapInArrow(keep_repeated, "doc long, place long")
        .groupBy("doc")
        .agg(F.collect_set("place").alias("places"))
    )

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in chunks(batches, "text"):
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                of = text_hash(text)
                for place in places:
                    suffix = text[place : place + LENGTH]
                    held.append((zlib.crc32(suffix[:GRAM]) % n, suffix, text[max(0, place - BEFORE) : place], (doc, of, place)))
            if len(held) >= RUN:
                yield from _batches(build_runs(held))
                held = []
        yield from _batches(build_runs(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [run for batch in batches for run in batch.to_pylist()]
        if runs:
            known = np.frombuffer(b"".join(r["spans"] for r in runs), np.int64).reshape(-1, SPAN)
            for spans in (known, find_repeats(runs)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in spans.T], names=["doc", "of", "start", "end"])

    spans = (
        texts.join(repeated, "doc")
        .select("doc", "text", "places")
        .mapInArrow(sort_suffixes, RUN_SCHEMA)
        .repartitionById(n, "target")
        .mapInArrow(merge, "doc long, of long, start long, end long")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("of", "start", "end")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                own = text_hash(text) if found else None
                removed, kept = remove_spans(text, [(s["start"], s["end"]) for s in found or () if s["of"] == own])
                removed = [{"start": a, "end": b} for a, b in removed]
                rows.append({"doc_id": None if doc == NO_ID else doc, "n_bytes": len(text), "removed": removed, "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, schema=CUT)

    return (
        texts.join(spans, "doc", "left")
        .select("doc", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    )


CUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)
RUNS = pa.schema([("target", pa.int32()), *((c, pa.binary()) for c in ("sizes", "shared", "tails", "before_sizes", "befores", "origins", "spans"))])


def _batches(runs: Iterator[dict[str, object]]) -> Iterator[pa.RecordBatch]:
    rows = list(runs)
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=RUNS)
