"""Readers for the Parquet tables of a data folder.

Each table is one ``<name>.parquet`` entry under the folder given by the
caller.  Trip tables are read with their fixed schema rather than an inferred
one, so a column added or retyped upstream fails loudly instead of silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from velocore.sources.schema import (
    BATCH_OUTPUT_SCHEMA,
    FEED_SCHEMA,
    STREAM_OUTPUT_SCHEMA,
    TRIP_SCHEMA,
)

_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_feed": FEED_SCHEMA,
    "batch_outputs": BATCH_OUTPUT_SCHEMA,
    "stream_outputs": STREAM_OUTPUT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, with its fixed schema if it has one."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def read_trip_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_feed")
