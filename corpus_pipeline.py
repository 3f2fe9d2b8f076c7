"""From raw documents to training sequences.

Each stage works on what the one before kept, written as Parquet in between:
texts in no known language go, then copies and near copies, then the sources are
mixed by weight, and the result is packed into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocore.llm.exact_dedup import drop_duplicates
from velocore.llm.jobs import MIX_SHARE, MOST_COPIES, SOURCE_WEIGHTS, prepare, tokenizer_file
from velocore.llm.language import drop_unknown
from velocore.llm.mixing import take_mix
from velocore.llm.packing import pack_documents
from velocore.llm.simhash import drop_near_duplicates
from velocore.sources.sinks import work_dir
from velocore.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the network recognises."""
    prepare(spark)
    return drop_unknown(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    prepare(spark)
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    prepare(spark)
    return take_mix(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, a row per piece of a document."""
    prepare(spark)
    # Executors still hold what the stages before needed, so this one remembers fewer words than usual.
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, remembered=300_000)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
