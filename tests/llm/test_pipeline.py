"""All stages of the corpus pipeline, each on what the one before kept."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, kept = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, tables).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if i < 4:
            assert docs.columns == columns
            kept.append(docs.count())
    known, unlike, apart = kept[1:4]
    assert kept[0] >= known >= unlike >= apart > 0
    copies = {r["doc_id"]: r["count"] for r in before.groupBy("doc_id").count().collect()}
    sequences = defaultdict(list)
    for r in docs.where("start = 0").collect():
        sequences[r["doc_id"]].append(r["sequence_id"])
    assert {d: len(s) for d, s in sequences.items()} == copies
    together = sum(len(set(s)) < len(s) for s in sequences.values())
    assert together <= 0.05 * len(sequences)
