"""Nearest vectors, looked for along several space-filling curves.

Vectors are rotated at random, projected to a few dimensions, shifted, and put in
order along a Hilbert curve; several such orders make up for neighbours that one
curve tears apart.  Each order is range-partitioned and cut into pieces of a
fixed number of vectors.  A query is compared in full with every vector of the
pieces around its own place, and the finds of all orders are merged.

Vectors without much structure have their neighbours spread over a good part of
any curve.  The window on the curve is therefore a share of all vectors: with a
fixed number of vectors, fewer and fewer neighbours would be found as data grow.
How wide it has to be is tried out on a sample.  Clustered vectors do with a small
part of a full search; those without any structure take as long as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.llm.common import partitions_of

#: Vectors compared at a time, at most.
PIECE = 1000
#: Vectors that fix the middle and the width of the data.
SAMPLE = 10_000
DIMENSIONS, BITS = 12, 5
#: Windows to try, as shares of all vectors, and the part of the neighbours in the sample that one has to catch.
SHARES, CAUGHT = (0.002, 0.005, 0.01, 0.02), 0.95


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve through a grid of ``2 ** bits`` cells a side; one row per cell."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of the sub-cubes, from the largest
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def window_share(sample: np.ndarray, keys: list[np.ndarray], k: int, most: float) -> float:
    """The least share of the vectors around a query that catches its neighbours, or ``most`` if none of ``SHARES`` does.

    ``keys`` has the sample's places on each curve.  The nearest vectors of a
    sample are farther away than those among all, so the share is rather too large
    than too small.
    """
    size, asked = len(sample), min(200, len(sample))
    away = (sample**2).sum(axis=1) - 2 * sample[:asked] @ sample.T
    away[np.arange(asked), np.arange(asked)] = np.inf
    near = np.argsort(away, axis=1)[:, : min(k, size - 1)]
    places = np.argsort(np.argsort(keys, axis=1, kind="stable"), axis=1)
    apart = np.abs(places[:, near] - places[:, :asked, None]).min(axis=0)
    return next((s for s in SHARES if s < most and near.size and (apart <= s * size / 2).mean() >= CAUGHT), most)


def window(total: int, share: float, most: float) -> tuple[int, int]:
    """Vectors in a piece, and the pieces on either side of a query's own that hold ``share`` of ``total`` vectors."""
    half = max(1, -(-int(total * share) // 2))
    piece = PIECE if share == most else min(PIECE, max(100, half))
    return piece, -(-half // piece)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, curves: int = 16, share: float = 0.05, seed: int = 0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; equal distances go by vec_id.  Each of the ``curves``
    compares at least ``share`` of all vectors, or less where that is enough for
    the neighbours in a sample.  A vector is no neighbour of its
    own vec_id.  Null and zero vectors, those with null or non-finite components,
    those with another number of components than most, and rows without vec_id
    take no part.  Equal vectors are searched once.
    """
    usable = (
        "vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    rows = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable)
    valid, asked = rows(vectors), rows(queries)
    result = "query_id long, rank int, vec_id long, score double"
    width = valid.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    valid, asked = (df.where(F.size("embedding") == width["width"]) for df in (valid, asked))

    # One point per distinct vector, with the few ids that could be among a query's nearest.
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    points = (
        valid.withColumn("place", F.dense_rank().over(by_id))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .withColumn("point", F.col("ids")[0])
    )
    wanted = asked.select("embedding").distinct().withColumn("wanted", F.lit(True))
    points = points.join(wanted, "embedding", "left").checkpoint()
    total = points.count()

    sample = points.orderBy(F.xxhash64(F.lit(seed), "point")).limit(SAMPLE).select("embedding").toPandas()
    sample = np.array(sample["embedding"].tolist(), dtype=np.float64)
    middle, dims = sample.mean(axis=0), min(DIMENSIONS, sample.shape[1])
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0][:, :dims] for _ in range(curves)]
    reach = 1.2 * max(np.abs((sample - middle) @ turn).max() for turn in turns) or 1.0
    shifts = [random.random(dims) for _ in turns]

    def keys_of(around: np.ndarray, turn: np.ndarray, shift: np.ndarray) -> np.ndarray:
        cells = ((around @ turn / reach + 1) / 2 + shift) / 2 * (1 << BITS)
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)

    piece, aside = window(total, window_share(sample, [keys_of(sample - middle, *x) for x in zip(turns, shifts)], k, share), share)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = _matrix(batch["embedding"]) - middle
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                keys = keys_of(around, turn, shift)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve, np.int32)), pa.array(keys), *batch.columns],
                    names=["curve", "key", *batch.schema.names],
                )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            where = pa.array(np.full(len(batch), part, np.int32)), pa.array(np.arange(at, at + len(batch)))
            at += len(batch)
            yield pa.RecordBatch.from_arrays([*where, *batch.columns], names=["part", "at", *batch.schema.names])

    row = "point long, embedding array<float>, ids array<long>, wanted boolean"
    placed = (
        points.select("point", F.col("embedding").cast("array<float>"), "ids", "wanted")
        .mapInArrow(place, f"curve int, key long, {row}")
        .repartitionByRange(partitions_of(vectors), "curve", "key", "point")
        .sortWithinPartitions("curve", "key", "point")
        .mapInArrow(number, f"part int, at long, curve int, key long, {row}")
        .checkpoint()
    )
    # Each curve has all points, so places counted over all curves tell them apart.
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}  # one row per partition
    parts = sorted(sizes)
    bases = F.create_map(*(F.lit(int(x)) for p, base in zip(parts, np.cumsum([0, *(sizes[p] for p in parts)])) for x in (p, base)))
    pieces = placed.withColumn("piece", F.floor((bases[F.col("part")] + F.col("at") - F.col("curve") * F.lit(total)) / piece))
    last = (total - 1) // piece
    around = F.sequence(F.greatest(F.lit(0), F.col("piece") - aside), F.least(F.lit(last), F.col("piece") + aside))
    asking = pieces.where("wanted").withColumn("piece", F.explode(around)).withColumn("asks", F.lit(1))
    columns = ["curve", "piece", "asks", "point", "embedding", "ids"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, ids = None, [], []
        for batch in batches:
            matrix = _matrix(batch["embedding"])
            out: dict[str, list] = {"query": [], "vec_id": [], "score": []}
            keys = zip(*(batch[c].to_pylist() for c in columns[:4]), batch["ids"].to_pylist())
            for i, (curve, piece, asks, point, own_ids) in enumerate(keys):
                if (curve, piece) != here:  # a piece's points come before its queries
                    here, held, ids = (curve, piece), [], []
                if not asks:
                    held.append(matrix[i])
                    ids.append(own_ids)
                    continue
                if isinstance(held, list):
                    held, first = np.array(held), np.array([x[0] for x in ids])
                away = np.sqrt(((held - matrix[i]) ** 2).sum(axis=1))
                for j in np.lexsort((first, away))[: k + 1].tolist():
                    for vec_id in ids[j]:
                        out["query"].append(point)
                        out["vec_id"].append(vec_id)
                        out["score"].append(float(away[j]))
            if out["query"]:
                yield pa.RecordBatch.from_pydict(out)

    found = (
        pieces.withColumn("asks", F.lit(0)).select(columns)
        .unionByName(asking.select(columns))
        .repartition(partitions_of(vectors), "curve", "piece")
        .sortWithinPartitions("curve", "piece", "asks")
        .mapInArrow(compare, "query long, vec_id long, score double")
        .distinct()
    )
    nearest_first = Window.partitionBy("query").orderBy("score", "vec_id")
    best = (
        found.withColumn("place", F.row_number().over(nearest_first))
        .where(F.col("place") <= k + 1)
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("best"))
    )
    of_point = points.where("wanted").select("embedding", "point").join(best, F.col("point") == F.col("query"))
    asked = asked.distinct()
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.select(F.col("vec_id").alias("query_id"), "embedding")
        .join(of_point, "embedding")
        .select("query_id", F.posexplode(others).alias("rank", "near"))
        .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")
    )
