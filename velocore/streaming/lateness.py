"""Judging late feed rows as files land, so event-time jobs can take many files at once.

An event-time job must judge each file's rows against the watermark left by
the files that landed before it.  With one file per micro-batch that is the
stream's own watermark; with many files per micro-batch it is not.  This
stage makes the judgement explicit: for every micro-batch (any number of
files) it computes each file's watermark from the greatest event time of all
earlier micro-batches (kept in a small progress table, one row per
micro-batch) and of the earlier files in the same micro-batch, then writes the
kept rows and the late rows to two tables, each micro-batch as its own
partition.  The kept rows are written aside and moved into place last.  So a
reader sees a micro-batch whole or not at all, and a retry of one that is in
place does nothing.

Downstream event-time jobs stream the kept table: every kept row is at or
after its own file's watermark, which is at least the watermark any later
reader can have reached, so no kept row is dropped again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from velocore.functions.times import trip_time
from velocore.sources.schema import FEED_SCHEMA
from velocore.sources.sinks import add_part, exists, make_folder
from velocore.streaming.source import ANY_AGE, run

DELAY_SECONDS = 2 * 3600
PROGRESS = "_progress"

KEPT_SCHEMA = (
    StructType([*FEED_SCHEMA.fields]).add("event_time", "timestamp").add("watermark", "timestamp").add("batch", "long")
)


def _overwrite(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def judge_lateness(
    feed_stream: DataFrame,
    kept_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    delay_seconds: int = DELAY_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Split the feed into kept rows and late rows, file by file, as it lands.

    Rows whose start time does not parse are neither kept nor late.  The
    progress table lives in ``kept_dir/_progress`` (hidden from readers of
    the kept table).
    """
    progress_dir = os.path.join(kept_dir, PROGRESS)

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if exists(spark, f"{kept_dir}/batch={batch_id}"):
            return
        timed = batch.withColumn("event_time", trip_time("start_time")).persist()
        try:
            prior = (
                spark.read.schema("max_event timestamp, batch long")
                .parquet(progress_dir)
                .where(F.col("batch") < batch_id)
                .agg(F.max("max_event"))
                .first()[0]
                if exists(spark, progress_dir)
                else None
            )
            per_file = timed.groupBy("feed_file").agg(
                F.min("landed_at").alias("_landed"), F.max("event_time").alias("_max")
            )
            # One row per file of this micro-batch, so this window is small.
            earlier = Window.orderBy(F.unix_micros("_landed")).rangeBetween(Window.unboundedPreceding, -1)
            seen = F.greatest(F.max("_max").over(earlier), F.lit(prior).cast("timestamp"))
            marks = per_file.select(
                "feed_file", (seen - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark")
            )
            judged = timed.where(F.col("event_time").isNotNull()).join(marks, "feed_file")
            is_late = F.col("watermark").isNotNull() & (F.col("event_time") < F.col("watermark"))
            _overwrite(judged.where(is_late), late_dir, batch_id)
            batch_max = per_file.agg(F.max("_max")).first()[0]
            newest = max([t for t in (prior, batch_max) if t is not None], default=None)
            _overwrite(
                spark.createDataFrame([(newest,)], "max_event timestamp"), progress_dir, batch_id
            )
            add_part(judged.where(~is_late), kept_dir, f"batch={batch_id}")
        finally:
            timed.unpersist()

    writer = feed_stream.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint_dir)
    make_folder(feed_stream.sparkSession, kept_dir)  # so that readers can start first
    return run(writer, trigger)


def read_kept_stream(spark: SparkSession, kept_dir: str) -> DataFrame:
    """The kept rows as a stream, all new partitions per micro-batch."""
    return spark.readStream.schema(KEPT_SCHEMA).option("maxFileAge", ANY_AGE).parquet(kept_dir)


def read_late_rows(spark: SparkSession, late_dir: str) -> DataFrame:
    """The late rows, with the watermark each one missed."""
    return spark.read.schema(KEPT_SCHEMA).parquet(late_dir).select(
        "trip_id", "feed_file", "event_time", "watermark"
    )
