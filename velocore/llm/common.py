"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes that a Python step works on at a time.
CHUNK_BYTES = 2_000_000


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def partitions_of(df: DataFrame) -> int:
    """The number of tasks a shuffle of this session is set to use."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about ``limit`` bytes of ``column``.

    A piece has at least one row, so only a single longer value exceeds the limit.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if i > start and size + (n or 0) > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < len(sizes):
            yield batch.slice(start)
