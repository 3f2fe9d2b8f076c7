"""Loading trip exports: folders of headerless, unquoted, comma-separated files.

Each line is read as raw text and split on commas, so a line that does not
fit the sixteen-field schema is caught instead of being silently shifted or
padded (as a CSV reader with quoting off would do).  A line is good when it has
exactly sixteen fields and every non-empty numeric field parses as its type;
empty fields become null.  Bad lines are kept, with their raw text, file and a
reason, in a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from velocore.sources.schema import TRIP_SCHEMA

FIELDS = len(TRIP_SCHEMA.fields)


def parse_trip_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Split raw lines into the typed trip fields; adds ``reason`` (null for good lines).

    Each line is split once and each field parsed once, in steps that build on one
    another.  The last step hands over finished rows through a generator.  A filter on
    ``reason`` is thereby applied to them, where Spark would otherwise push it down to
    the raw lines and parse every field again to decide it.
    """
    split = lines.select(
        F.split(F.col(text), ",", -1).alias("_parts"),
        F.col(text).alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    numbers = {f.name: f.dataType for f in TRIP_SCHEMA.fields if not isinstance(f.dataType, StringType)}
    texts = split.select("*", *(F.nullif(F.get("_parts", F.lit(i)), F.lit("")).alias(f"_{f.name}") for i, f in enumerate(TRIP_SCHEMA.fields)))
    typed = texts.select("*", *(F.col(f"_{name}").try_cast(kind).alias(name) for name, kind in numbers.items()))
    unparsable = reduce(lambda a, b: a | b, (F.col(f"_{name}").isNotNull() & F.col(name).isNull() for name in numbers))
    reason = F.when(F.size("_parts") != FIELDS, "field_count").when(unparsable, "bad_number")
    fields = [F.col(f.name if f.name in numbers else f"_{f.name}").alias(f.name) for f in TRIP_SCHEMA.fields]
    return typed.select(F.inline(F.array(F.struct(*fields, reason.alias("reason"), "line", "source_file", "modified"))))


def read_trip_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read trip exports under ``path``; returns (good trip rows, quarantined lines)."""
    parsed = parse_trip_lines(spark.read.text(path))
    good = parsed.where(F.col("reason").isNull()).select(*[f.name for f in TRIP_SCHEMA.fields])
    quarantine = parsed.where(F.col("reason").isNotNull()).select("line", "source_file", "reason")
    return good, quarantine


def load_trip_csv(
    spark: SparkSession, path: str, good_out: str, quarantine_out: str
) -> DataFrame:
    """Load exports into a trip table and a quarantine table; returns the trip table."""
    good, quarantine = read_trip_csv(spark, path)
    good.write.mode("overwrite").parquet(good_out)
    quarantine.write.mode("overwrite").parquet(quarantine_out)
    return spark.read.schema(TRIP_SCHEMA).parquet(good_out)


def write_trip_csv(trips: DataFrame, path: str) -> None:
    """Write trips as headerless, unquoted lines of the sixteen fields, nulls empty."""
    fields = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in TRIP_SCHEMA.fields]
    trips.select(F.concat_ws(",", *fields).alias("value")).write.mode("overwrite").text(path)
