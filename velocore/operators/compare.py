"""Comparing result tables on Spark: positional diffs and multiset diffs.

Results are tables, not text files: a positional
comparison is a full outer join on an explicit position column (a table has no
row order of its own), and a comparison that ignores order adds up the copies of
each row, those of one side as minus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positional_diff(
    expected: DataFrame,
    actual: DataFrame,
    keys: list[str],
    value: str,
) -> DataFrame:
    """Pair rows on ``keys`` and keep the positions whose ``value`` differs.

    Returns ``keys``, ``expected_<value>``, ``actual_<value>`` and ``change``:
    ``missing`` (only expected has the position), ``extra`` (only actual
    has it) or ``changed``.
    """
    e = expected.select(*keys, F.col(value).alias("_e"), F.lit(True).alias("_in_e"))
    a = actual.select(*keys, F.col(value).alias("_a"), F.lit(True).alias("_in_a"))
    paired = e.join(a, keys, "full")
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("missing"))
        .when(F.col("_in_e").isNull(), F.lit("extra"))
        .otherwise(F.lit("changed"))
    )
    differs = F.col("_in_e").isNull() | F.col("_in_a").isNull() | ~F.col("_e").eqNullSafe(F.col("_a"))
    return paired.where(differs).select(*keys, F.col("_e"), F.col("_a"), change.alias("change"))


def surplus_copies(rows: DataFrame, columns: list[str], copies: Column) -> DataFrame:
    """Rows of ``columns`` whose ``copies`` (1 if expected, -1 if found) do not add up to zero.

    One aggregation that combines map-side, however many copies there are.
    Each surplus copy comes back as its own row, with ``change`` = ``missing``
    (more expected) or ``extra`` (more found).
    """
    surplus = rows.groupBy(*columns).agg(F.sum(copies).alias("_surplus")).where(F.col("_surplus") != 0)
    change = F.when(F.col("_surplus") > 0, F.lit("missing")).otherwise(F.lit("extra"))
    return surplus.select(*columns, F.explode(F.array_repeat(change, F.abs("_surplus").cast("int"))).alias("change"))
