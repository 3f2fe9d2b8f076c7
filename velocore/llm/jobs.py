"""The corpus operators wired to a folder of tables: ``job(spark, tables_dir)``.

``documents`` has doc_id, text, lang and source; ``pages`` has page_id and url;
``embeddings`` has vec_id and embedding.  Each job reads the whole table.
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocore.llm.credentials import KINDS, find_credentials
from velocore.llm.exact_dedup import mark_duplicates
from velocore.llm.hard_negatives import mine_hard_negatives
from velocore.llm.language import identify, train_network
from velocore.llm.mixing import mix_sources
from velocore.llm.neighbours import nearest
from velocore.llm.packing import pack_documents
from velocore.llm.repeated_text import remove_repeats
from velocore.llm.repeated_windows import remove_repeated_windows
from velocore.llm.simhash import near_duplicates
from velocore.llm.token_files import read_token_files, write_token_files
from velocore.llm.url_rules import Rule, judge_urls
from velocore.llm.whitening import whiten
from velocore.session import ship_package
from velocore.sources.sinks import shared_root, work_dir
from velocore.sources.tables import read_table

#: Sources in order weigh these in turn; together they supply this part of all words, none more than twice its own.
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prepare(spark: SparkSession) -> None:
    """Let executors import this package, and make sure of a folder for intermediate tables."""
    ship_package(spark)
    shared_root(spark)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "documents")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back: place, length and checksum."""
    folder = work_dir(spark, "token-files")
    write_token_files(_documents(spark, tables_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the clear kinds, their digest, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    clear = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_credentials(_documents(spark, tables_dir)).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(clear).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens, a row per piece."""
    pieces = pack_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a quarter of them is held out from training."""
    docs = _documents(spark, tables_dir)
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    found = identify(docs, train_network(docs.where(part != 2)))
    return found.select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and what its source should supply."""
    mix = mix_sources(_documents(spark, tables_dir), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mix.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of nearly equal documents for each document."""
    found = near_duplicates(_documents(spark, tables_dir), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    prepare(spark)
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those with equal text."""
    marked = mark_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select(F.col("doc.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    return remove_repeats(_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    prepare(spark)
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors on their 32 leading principal components, scaled to variance one."""
    prepare(spark)
    return whiten(read_table(spark, tables_dir, "embeddings"), k=32)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close vectors of other labels for every hundredth vector; each seventh label is moved on by one."""
    prepare(spark)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in runs of 50 that an earlier document has, and a digest of the rest."""
    return remove_repeated_windows(_documents(spark, tables_dir), window=50).select(
        "doc_id",
        "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
