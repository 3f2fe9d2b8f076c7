"""Schemas, table readers, CSV loading and result sinks."""

from velocore.sources.schema import (
    BATCH_OUTPUT_SCHEMA,
    FEED_SCHEMA,
    STREAM_OUTPUT_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from velocore.sources.tables import read_table, read_trips, read_trip_feed

__all__ = [
    "BATCH_OUTPUT_SCHEMA",
    "FEED_SCHEMA",
    "STREAM_OUTPUT_SCHEMA",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "read_table",
    "read_trips",
    "read_trip_feed",
]
