"""Distributed ranking without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  ``competition_rank`` instead ranks the *distinct values* of a column:
it range-partitions them in rank order, computes a running count inside each
range, and adds the counts of the ranges before it.  The per-range totals are
one row per partition, a bound set by the partition count and not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.sources.sinks import shared_root


def competition_rank(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    descending: bool = True,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` sorts strictly before.

    With ``descending`` the largest value ranks 1.  Nulls sort last, so a null
    ranks after every non-null row.  Equal values share a rank (1, 1, 3, ...).
    """
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)

    shared_root(spark)
    # The split into ranges is sampled, so it is written down once before it is used twice.
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(num_ranges, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # Rows before each value inside its own range.
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    # Rows in all earlier ranges: one row per range, so this window is tiny.
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_n").over(earlier), F.lit(0)).alias("_offset"))
    ranks = ranged.join(offsets, "_range").select(
        F.col(value).alias("_value"),
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(rank_col),
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"])).drop("_value")
