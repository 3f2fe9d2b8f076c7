"""Tables cut into parts by a counting key, of which an update rewrites only some.

Keys that count up, such as trip ids, fall into parts of ``PART_KEYS`` keys.  So
a part stays small however long the table grows, and new rows touch only its last
parts.  A changed part is written anew beside its old version; the list of
versions in use changes last, in one step.  Readers thereby see a whole update or
none of it.  Old versions stay until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocore.sources.sinks import read_latest, write_version

PART_KEYS = 250_000


def part_of(key: str) -> Column:
    """The number of the part that holds a key."""
    return F.floor(F.col(key) / PART_KEYS).cast("long")


def touched_parts(rows: DataFrame, key: str) -> set[int]:
    """The parts that the keys of ``rows`` belong to."""
    return {r["part"] for r in rows.select(part_of(key).alias("part")).distinct().collect()}


def parts_in_use(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The current version of each part: one entry for every ``PART_KEYS`` keys."""
    listed = read_latest(spark, f"{table_dir}/in_use")
    return {} if listed is None else {r["part"]: r["version"] for r in listed.collect()}


def read_parts(spark: SparkSession, table_dir: str, schema, parts: set[int] | None = None) -> DataFrame:
    """The table's rows, or those of some parts only."""
    used = parts_in_use(spark, table_dir)
    paths = [f"{table_dir}/rows/version={v}/part={p}" for p, v in sorted(used.items()) if parts is None or p in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, key: str, parts: set[int], table_dir: str) -> None:
    """Make ``rows`` the new content of ``parts``, which must hold all their keys."""
    # The hint lets adaptive execution give large parts several files and small ones a common task.
    write_parts(rows.withColumn("part", part_of(key)).hint("rebalance", "part"), parts, table_dir)


def write_parts(placed: DataFrame, parts: set[int], table_dir: str) -> None:
    """Like ``replace_parts``, for rows that have their ``part`` and are dealt out by it."""
    if not parts:
        return
    spark = placed.sparkSession
    version = uuid.uuid4().hex[:12]
    placed.write.partitionBy("part").parquet(f"{table_dir}/rows/version={version}")
    listed = sorted((parts_in_use(spark, table_dir) | dict.fromkeys(parts, version)).items())
    write_version(spark.createDataFrame(listed, "part long, version string").coalesce(1), f"{table_dir}/in_use")
