"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Scores are exact inner products of integer components.  Several candidates share
each multiplication: their components, raised so that none is negative, lie side
by side in separate fields of one wide integer, wide enough that no sum spills
into the next field.  One product per anchor component then adds to the scores of
all of them.  The wide integers stay below 2**53, so that a matrix product of
doubles multiplies them without error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.llm.common import partitions_of

#: Doubles hold integers of so many bits exactly.
WIDE = 53
#: The most anchors and the most candidates that one task compares, and the anchors it scores at a time.
ANCHORS, CANDIDATES, AT_A_TIME = 50_000, 50_000, 128
#: Larger components would let a score exceed 64 bits.
LARGEST = 1 << 24
#: Lower than any score.
NONE = -(1 << 62)


class Packed:
    """Candidates' integer components, packed so that one product scores several of them."""

    def __init__(self, components: np.ndarray, largest: int):
        """``largest`` is the greatest absolute component of any candidate or anchor."""
        self.count, dims = components.shape
        self.raised = largest
        bits = max(1, (dims * (2 * largest) ** 2).bit_length())
        self.fields, self.bits = max(1, WIDE // bits), bits
        if bits > WIDE:  # too wide for a double: scored one by one
            self.plain = components
            return
        self.plain = None
        self.sums = components.sum(axis=1)
        groups = -(-self.count // self.fields)
        raised = np.zeros((groups * self.fields, dims), np.int64)
        raised[: self.count] = components + largest
        shifts = np.arange(self.fields) * bits
        self.wide = (raised.reshape(groups, self.fields, dims) << shifts[:, None]).sum(axis=1).T.astype(np.float64)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, a row per anchor and a column per candidate."""
        if self.plain is not None:
            return anchors @ self.plain.T
        raised = anchors + self.raised
        wide = (raised.astype(np.float64) @ self.wide).astype(np.int64)
        fields = wide[:, :, None] >> np.arange(self.fields) * self.bits & (1 << self.bits) - 1
        fields = fields.reshape(len(anchors), -1)[:, : self.count]
        # (a + r)(c + r) = ac + r(a + r) + rc, summed over the components.
        return fields - self.raised * (raised.sum(axis=1)[:, None] + self.sums)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([c.flatten() for c in column.chunks], column.type.value_type).to_numpy()
    return flat.reshape(len(column), -1)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of each row; of equal ones the first columns."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and components, multiplied by ``scale`` and rounded down, of the rows that take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding,"
        f" x -> x IS NOT NULL AND NOT isnan(x) AND abs(double(x)) * {scale} < {LARGEST})"
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        whole.alias("components"),
        F.xxhash64("label", "embedding").alias("digest"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The closest vectors of other labels for each of ``anchors`` and its nearest vectors of the same label.

    Both tables have vec_id, label and embedding.  Scores are inner products of the
    components times ``scale``, rounded down; higher ones come first, equal ones by
    vec_id.  An anchor's positives are the first ``positives`` other rows of its
    label.  For each, the first ``negatives`` rows of other labels whose score is
    within ``band``, in percent of the positive's, are returned: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without vec_id or label, without components, or with a null, non-finite or
    enormous component (2**24 and more after scaling) take no part, nor do vectors
    of another length than most.  Of rows with one vec_id a single one counts, chosen by
    a hash.  Every anchor is
    compared with every vector, in blocks of bounded size.
    """
    rows, asked = usable(vectors, scale), usable(anchors, scale)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    size = F.size("components")
    largest = F.max(F.greatest(F.array_max("components"), -F.array_min("components")))
    facts = rows.groupBy(size.alias("dims")).agg(F.count("*").alias("n"), largest.alias("largest")).orderBy(F.desc("n"), "dims").first()
    if facts is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows, asked = rows.where(size == facts["dims"]), asked.where(size == facts["dims"])
    asked = asked.groupBy("vec_id").agg(F.min_by(F.struct("label", "components"), "digest").alias("row")).select("vec_id", "row.*")
    over = asked.agg(F.count("*").alias("n"), largest.alias("largest")).first()
    largest = int(max(facts["largest"], over["largest"] or 0, 1))
    shares = max(partitions_of(vectors), -(-facts["n"] // CANDIDATES))
    groups = -(-over["n"] // ANCHORS) or 1

    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumns({"share": part(shares), "group": each(groups)}).groupBy("group", "share")

    def blocks(asking: DataFrame):
        return asking.withColumns({"group": part(groups), "share": each(shares)}).groupBy("group", "share").cogroup(candidates)

    def by_label(asking: pa.Table, held: pa.Table, same: bool):
        """For each label, the anchors that have it and the candidates that have it, or do not."""
        labels, theirs = (np.array(t["label"].to_pylist(), object) for t in (asking, held))
        order = np.lexsort([held["digest"].to_numpy(), held["vec_id"].to_numpy()])
        order = order[np.diff(held["vec_id"].to_numpy()[order], prepend=-1 - held["vec_id"][order[0]].as_py()) != 0]
        ids, components = held["vec_id"].to_numpy()[order], _matrix(held["components"])[order]
        theirs = theirs[order]
        vectors_asked = _matrix(asking["components"])
        for label in sorted(set(labels.tolist())):
            there = np.flatnonzero((theirs == label) == same)
            if not len(there):
                continue
            packed = Packed(components[there], largest)
            mine = np.flatnonzero(labels == label)
            for i in range(0, len(mine), AT_A_TIME):
                some = mine[i : i + AT_A_TIME]
                yield some, ids[there], packed.scores(vectors_asked[some])

    def find_positives(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if len(asking) and len(held):
            own = asking["vec_id"].to_numpy()
            for some, ids, scores in by_label(asking, held, same=True):
                scores[ids == own[some][:, None]] = NONE
                best = _best(scores, positives)
                found = np.stack([np.repeat(own[some], best.shape[1]), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()])
                out.append(found[:, found[2] != NONE])
        return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "positive_score"])

    def find_negatives(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = [np.empty((5, 0), np.int64)]
        if len(asking) and len(held):
            own, known = asking["vec_id"].to_numpy(), asking["positives"].to_pylist()
            for some, ids, scores in by_label(asking, held, same=False):
                for i, row in zip(some.tolist(), scores):
                    limits = [(-(-band[0] * p["positive_score"] // 100), band[1] * p["positive_score"] // 100) for p in known[i]]
                    order = np.flatnonzero((row >= min(low for low, _ in limits)) & (row <= max(high for _, high in limits)))
                    order = order[np.argsort(-row[order], kind="stable")]
                    falling = -row[order]
                    for positive, (low, high) in zip(known[i], limits):
                        start, stop = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
                        found = order[start : min(stop, start + negatives)]
                        fixed = np.array([[own[i]], [positive["positive_id"]], [positive["positive_score"]]])
                        out.append(np.concatenate([np.repeat(fixed, len(found), 1), ids[found][None], row[found][None]]))
        return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    nearest = (
        blocks(asked)
        .applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= positives)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = (
        blocks(asked.join(nearest, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
        .applyInArrow(find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= negatives)
    )
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
