"""Iterative graph algorithms on DataFrames: damped random walk, connected components and shortest paths.

Each iteration is a join of the current per-node values with the edge list
and an aggregation per node, so the work spreads with the edges.  The loop
itself runs on the driver but only pulls one number per iteration (the
change), and the per-node table is checkpointed to the shared checkpoint
folder every few iterations so the lineage stays short and a lost executor
costs at most those few iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys over which the nodes of one component are spread.
LABEL_SHARES = 64


def _materialize(df: DataFrame, iteration: int, checkpoint_every: int) -> DataFrame:
    if checkpoint_every and iteration % checkpoint_every == 0:
        return df.checkpoint(eager=True)
    return df.cache()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Stationary ranks of a damped random walk over weighted directed edges.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``weight``
    (no self loops).  A node without outgoing weight spreads its rank evenly
    over all nodes.  Ranks sum to 1.  Iterates until the L1 change is below
    ``tol``.  Each iteration shrinks the change by ``damping`` (between 0 and 1)
    at least, which bounds their number.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    iterations = math.ceil(math.log(tol / 2) / math.log(damping)) + 1
    n = max(1, nodes.count())
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = edges.join(out, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("_p")
    ).checkpoint(eager=True)
    flagged = nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
    base = flagged.select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")).checkpoint(eager=True)

    ranks = base.withColumn("rank", F.lit(1.0 / n)).cache()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for i in range(1, iterations + 1):
        inflow = (
            ranks.join(moves, ranks["node"] == moves["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        teleport = (1.0 - damping) / n + damping * dangling_mass / n
        new = base.join(inflow, base["node"] == inflow["dst"], "left").select(
            "node",
            "dangling",
            (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
        )
        new = _materialize(new, i, checkpoint_every)
        change, dangling_mass = (
            new.alias("n")
            .join(ranks.alias("o"), "node")
            .agg(
                F.sum(F.abs(F.col("n.rank") - F.col("o.rank"))),
                F.sum(F.when(F.col("n.dangling"), F.col("n.rank")).otherwise(0.0)),
            )
            .first()
        )
        ranks.unpersist()
        ranks = new
        dangling_mass = dangling_mass or 0.0
        if (change or 0.0) < tol:  # null without nodes
            break
    return ranks.select("node", "rank")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has distinct ``node``; ``links`` has undirected pairs ``a``, ``b``
    of them.  Labels start as the node itself.  In each round a node and the node
    it is labelled with take the smallest label among the node's neighbours, and
    then every label is replaced by its own label, so long paths shrink by a
    factor each round.  It stops when no label changes.
    """
    nbrs = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    nbrs = nbrs.select(F.col("l.a").alias("v"), F.col("l.b").alias("u")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    changed = 1
    while changed:
        near = (
            nbrs.join(labels, nbrs["u"] == labels["node"])
            .groupBy("v")
            .agg(F.min("component").alias("offer"))
        )
        near = near.join(labels, near["v"] == labels["node"]).where("offer < component")
        offers = (
            near.select(F.explode(F.array("v", "component")).alias("to"), "offer")
            .groupBy("to")
            .agg(F.min("offer").alias("offer"))
        )
        hooked = labels.join(offers, labels["node"] == offers["to"], "left").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("component")
        ).checkpoint()
        parents = hooked.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        # A label is looked up once per share of its nodes, so that a large component is spread over many keys.
        shared = hooked.withColumn("share", F.pmod(F.xxhash64("node"), F.lit(LABEL_SHARES)))
        lookups = shared.select(F.col("component").alias("parent"), "share").distinct().join(parents, "parent")
        new = shared.join(lookups, (shared["component"] == lookups["parent"]) & (shared["share"] == lookups["share"])).select(
            "node", "old", F.col("above").alias("component")
        ).checkpoint()
        changed = new.where("component <> old").count()
        labels = new.select("node", "component")
    return labels


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Shortest paths from the node ``start`` to every node it reaches, itself included.

    ``edges`` has ``src``, ``dst`` and a positive ``length``, one row per pair.
    Returns ``node``, ``length``, ``steps`` (the fewest edges of a path that short)
    and ``previous`` (the smallest node that such a path can come from).  In each
    round only nodes whose path became shorter offer theirs to their neighbours.
    """
    spark = edges.sparkSession
    edges = edges.checkpoint()
    path = F.struct("length", "steps")
    reached = spark.createDataFrame([(start, 0, 0)], "node string, length long, steps int").select("node", path.alias("path")).checkpoint()
    changed = reached
    while changed.count():
        along = F.struct((F.col("path.length") + F.col("length")).alias("length"), (F.col("path.steps") + 1).alias("steps"))
        offers = changed.join(edges, F.col("node") == F.col("src")).groupBy("dst").agg(F.min(along).alias("offer"))
        joined = reached.join(offers, F.col("node") == F.col("dst"), "full")
        better = F.col("path").isNull() | (F.col("offer") < F.col("path"))
        reached_now = joined.select(
            F.coalesce("node", "dst").alias("node"), F.least("path", "offer").alias("path"), F.coalesce(better, F.lit(False)).alias("new")
        ).checkpoint()
        reached, changed = reached_now.drop("new"), reached_now.where("new").drop("new")
    before = reached.select(F.col("node").alias("src"), F.col("path").alias("before"))
    last = (
        edges.join(before, "src")
        .join(reached.select(F.col("node").alias("dst"), "path"), "dst")
        .where("before.length + length = path.length AND before.steps + 1 = path.steps")
        .groupBy("dst")
        .agg(F.min("src").alias("previous"))
    )
    return reached.join(last, F.col("node") == F.col("dst"), "left").select("node", "path.*", "previous")
