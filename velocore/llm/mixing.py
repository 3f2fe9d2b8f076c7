"""Mixing sources so that each supplies a given share of the words.

Each source's share becomes a number of words.  Documents are taken whole, once
or more, and some once more to reach that number: for those, the documents are
counted by exact length, every length gives the same part of its documents, and a
bounded knapsack over the lengths closes the small gap that rounding leaves.  Of
each length, the documents are then chosen by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.llm.common import whole_text

#: Documents of one source and length that are put in order together.
BUCKET_ROWS = 5_000


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of ``counts[i]`` documents of ``sizes[i]`` words add up to ``budget`` words.

    ``sizes`` are positive and distinct, ``budget`` is at most the sum of all.
    If no choice meets it exactly, the sum is the largest one below that the
    search over the last few documents finds.
    """
    total = int((sizes * counts).sum())
    if not 0 < budget < total:
        return counts if budget else np.zeros_like(counts)
    largest = int(sizes.max())
    taken = (counts * (max(0, budget - 2 * largest) / total)).astype(np.int64)
    gap = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):  # leave a gap of at most two documents
        more = min(int(counts[i] - taken[i]), max(0, gap - largest) // int(sizes[i]))
        taken[i] += more
        gap -= more * int(sizes[i])

    # Sums that can be reached, and for each the item that first reached it.
    reached = np.zeros(gap + 1, dtype=bool)
    reached[0] = True
    by = np.full(gap + 1, -1, dtype=np.int64)
    items: list[tuple[int, int]] = []
    for i in np.flatnonzero((taken < counts) & (sizes <= gap)):
        left, copies = min(int(counts[i] - taken[i]), gap // int(sizes[i])), 1
        while left and not reached[gap]:  # 1, 2, 4 ... documents and the remainder make up every number
            copies = min(copies, left)
            step = copies * int(sizes[i])
            new = np.zeros_like(reached)
            if step <= gap:
                new[step:] = reached[: gap + 1 - step] & ~reached[step:]
            by[new] = len(items)
            reached |= new
            items.append((int(i), copies))
            left -= copies
            copies *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, copies = items[by[at]]
        taken[i] += copies
        at -= copies * int(sizes[i])
    return taken


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add each source's target to ``sources`` (source, source_size).

    Sources in ascending order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words by weight.  No target exceeds ``most`` times the
    source's size; what is over goes to the others by weight.
    """
    spark = sources.sparkSession
    ranked = (
        sources.orderBy(F.asc_nulls_last("source"))
        .rdd.zipWithIndex()
        .map(lambda x: (x[0]["source"], x[0]["source_size"], float(weights[x[1] % len(weights)])))
    )
    ranked = spark.createDataFrame(ranked, "source string, source_size long, weight double").checkpoint()
    limit = F.col("source_size") * F.lit(float(most))
    rate, full = 0.0, -1
    while True:  # sources only ever join the full ones, usually within a few turns
        is_full = limit <= F.col("weight") * F.lit(rate)
        words, given, weight, n = ranked.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, limit).otherwise(0.0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))),
            F.count_if(is_full),
        ).first()
        if n == full or not weight:
            break
        full, rate = n, (share * words - given) / weight
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(rate)).alias("target"))


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words, by ASCII white space), source_size,
    target and copies (0 to ``most`` rounded up) for every row.  ``weights``,
    ``share`` and ``most`` are those of ``source_targets``.  Null texts have size
    0, null is a source of its own, and rows with equal or null doc_ids are taken
    on their own.  Documents without words change no sum and are taken once.  The
    same rows and seed give the same mix.
    """
    size = F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")).checkpoint()
    buckets = F.lit(max(1, sized.count() // BUCKET_ROWS))
    sized = sized.withColumn("bucket", F.pmod("draw", buckets))
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    ).checkpoint()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        whole, rest = divmod(round(rows["target"].iloc[0]), max(1, int(rows["source_size"].iloc[0])))
        extra = fit_counts(rows["size"].to_numpy(), rows["n"].to_numpy(), rest)
        return rows[["source", "size"]].assign(whole=whole, extra=extra)

    # One row per source and length: as many as there are lengths, however large the source.
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    same_source = lengths["source"].eqNullSafe(targets["source"])
    fitted = (
        lengths.where("size > 0")
        .join(targets, same_source)
        .select(lengths["source"], "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(fit, "source string, size long, whole long, extra long")
    )
    # Deal what a length gives to its buckets in order, so that no task ranks all documents of a length.
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    quotas = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    same = lambda a, b, *names: [a[c].eqNullSafe(b[c]) for c in names]
    quotas = (
        quotas.join(fitted, same(quotas, fitted, "source", "size"), "left")
        .join(targets, same(quotas, targets, "source"))
        .select(
            quotas["source"].alias("of"),
            quotas["size"].alias("long"),
            quotas["bucket"].alias("at"),
            "source_size",
            "target",
            F.coalesce("whole", F.lit(1)).alias("whole"),
            (F.coalesce("extra", F.lit(0)) - F.col("before")).alias("extra"),
        )
    )
    in_bucket = Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id")
    ranked = sized.withColumn("place", F.row_number().over(in_bucket))
    return ranked.join(
        quotas,
        ranked["source"].eqNullSafe(quotas["of"]) & (ranked["size"] == quotas["long"]) & (ranked["bucket"] == quotas["at"]),
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + (F.col("place") <= F.col("extra")).cast("long")).alias("copies"),
    )


def take_mix(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; see ``mix_sources``.

    Rows that share a doc_id are repeated as often as the most taken of them.
    """
    mix = mix_sources(docs, weights, share, most, seed)
    copies = mix.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"))
    return (
        rows.join(copies, rows["doc.doc_id"].eqNullSafe(copies["doc_id"]))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("doc.*")
    )
