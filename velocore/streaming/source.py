"""The trip feed as a file stream, and how stream jobs are run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from velocore.sources.csv import parse_trip_lines
from velocore.sources.schema import FEED_COLUMNS, FEED_SCHEMA, TRIP_COLUMNS

#: Longer than any two files' modification times can be apart, so that one wrong clock never hides other files.
ANY_AGE = "100000d"
EVERY_15_SECONDS = {"processingTime": "15 seconds"}


def read_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_trigger: int = 1,
    file_format: str = "csv",
) -> DataFrame:
    """Stream the feed files of ``landing_dir``, oldest modification time first.

    ``csv`` files have the sixteen trip fields, unquoted and without header;
    ``feed_file`` and ``landed_at`` come from the file's name and modification
    time.  Lines that do not fit are left out here and listed by
    ``rejected_feed_lines``.  ``parquet`` files have all eighteen columns.
    """
    if file_format == "parquet":
        files = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    else:
        files = spark.readStream.format("text")
    stream = files.option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", ANY_AGE).load(landing_dir)
    if file_format == "parquet":
        return stream.select(*FEED_COLUMNS)
    return parse_trip_lines(stream).where(F.col("reason").isNull()).select(
        *TRIP_COLUMNS,
        F.element_at(F.split("source_file", "/"), -1).alias("feed_file"),
        F.col("modified").alias("landed_at"),
    )


def rejected_feed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines of the landed CSV files that do not fit the trip schema, with file and reason."""
    lines = parse_trip_lines(spark.read.text(landing_dir))
    return lines.where(F.col("reason").isNotNull()).select("line", "source_file", "reason")


def run(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream with a trigger such as ``{"processingTime": "15 seconds"}``.

    Without one, process every file available now, in as many micro-batches as
    needed, then stop.  The checkpoint keeps what was read, so running again
    later picks up only files that landed since, and a run cut short resumes
    where it stopped.
    """
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_to_table(rows: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, each micro-batch once."""
    writer = rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return run(writer.outputMode("append"), trigger)
