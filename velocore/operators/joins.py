"""Joins with tables that are usually small, and joins on keys that may be null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocore.sources.sinks import shared_root

#: A table of at most so many rows is sent to every executor.
SMALL = 100_000


def broadcast_if_small(df: DataFrame, most: int = SMALL) -> DataFrame:
    """``df``, computed once, to be broadcast in joins unless it has more than ``most`` rows."""
    shared_root(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, null being equal to null; the right side's keys are dropped."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in keys})
    on = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys))
    return left.join(right, on, how).drop(*(f"_{c}" for c in keys))
