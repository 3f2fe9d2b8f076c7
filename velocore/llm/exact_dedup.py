"""Equal documents, found by sorting the corpus by content.

Sampled splitters deal the normalised texts into ranges, an external sort puts
equal texts next to each other, and a window compares each with its neighbour in
full.  Texts that make up a noticeable share of the corpus would fill a range of
their own.  They are few, so they are looked up beforehand and dealt to several
ranges; what the sort finds in each of these is then put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocore.llm.common import partitions_of, whole_text

#: A text is common if more than one in so many documents has it; so there are fewer common texts than this.
COMMON = 1000


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one blank."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), which equal document stays.

    Returns ``doc`` (the row as a struct), keep_id (smallest doc_id of the equal
    texts), group_size, kept and text_sha256.  A null text equals the empty text.
    Null doc_ids count as larger than all others.  Of rows that repeat the
    smallest doc_id, one stays.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    content = normalised(whole_text("doc.text"))
    digest = F.sha2(content.cast("binary"), 256)
    total = docs.count()
    common = (
        rows.groupBy(digest.alias("common_sha"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") * COMMON > F.lit(total))
        .drop("n")
    )
    spread = partitions_of(docs)
    share = F.when(F.col("common_sha").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc.doc_id"), F.lit(spread)))
    placed = (
        # The digest orders texts that begin alike, so that splitters can stay short.
        rows.select("doc", digest.alias("text_sha256"), F.substring(content, 1, 50).alias("begins"))
        .join(F.broadcast(common), F.col("text_sha256") == F.col("common_sha"), "left")
        .withColumn("share", share)
        .repartitionByRange(spread, "begins", "text_sha256", "share")
        .withColumn("content", content)
    )
    equal = Window.partitionBy("begins", "text_sha256", "share", "content")
    in_order = equal.orderBy(F.asc_nulls_last("doc.doc_id"))
    found = placed.select(
        "doc",
        F.first("doc.doc_id").over(in_order).alias("first_id"),
        F.count("*").over(equal).alias("size"),
        F.row_number().over(in_order).alias("place"),
        "text_sha256",
        "common_sha",
    )
    # What each range found of the common texts, put together; fewer than COMMON rows.
    together = (
        found.where("common_sha IS NOT NULL AND place = 1")
        .groupBy(F.col("common_sha").alias("whole_sha"))
        .agg(F.min("first_id").alias("whole_id"), F.sum("size").alias("whole_size"))
    )
    return found.join(F.broadcast(together), F.col("common_sha") == F.col("whole_sha"), "left").select(
        "doc",
        F.when(F.col("whole_sha").isNull(), F.col("first_id")).otherwise(F.col("whole_id")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        "place",
        "text_sha256",
    ).select(
        "doc",
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each set of equal texts; see ``mark_duplicates``."""
    return mark_duplicates(docs).where("kept").select("doc.*")
