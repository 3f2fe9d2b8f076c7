"""Checks of stored job results: batch printouts and busy-station stream transcripts.

``batch_outputs`` holds the printed lines of an expected and a submitted run of
a batch job; ``stream_outputs`` holds the rows each micro-batch of a stream
printed.  The checks normalize text the way a reader would forgive it
(surrounding white space and blanks), then compare the two sides of every run
on Spark, one run per key, so a failing run never stops the others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocore.functions.text import normalize_line
from velocore.operators.compare import positional_diff, surplus_copies
from velocore.plans.sqltext import SQL_SPACE

EXPECTED, SUBMITTED = "expected", "submitted"


def _sql_norm(col: str) -> str:
    return f"replace(regexp_replace({col}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g'), ' ', '')"


# --------------------------------------------------------------- batch lines


def result_lines(batch_outputs: DataFrame) -> DataFrame:
    """One row per (run, side, line number); stored copies of a line collapse to one."""
    return batch_outputs.dropDuplicates(["run_id", "side", "line_no"])


def normalize_result_lines(batch_outputs: DataFrame) -> DataFrame:
    """Every stored line with ``norm_line``: surrounding white space and blanks removed."""
    return batch_outputs.select(
        "run_id", "side", "line_no", normalize_line("line").alias("norm_line")
    )


NORMALIZE_RESULT_LINES_SQL = f"""
SELECT run_id, side, line_no, {_sql_norm('line')} AS norm_line FROM batch_outputs
"""


def _sides(batch_outputs: DataFrame):
    lines = result_lines(batch_outputs).withColumn("norm_line", normalize_line("line"))
    expected = lines.where(F.col("side") == EXPECTED)
    submitted = lines.where(F.col("side") == SUBMITTED)
    return expected, submitted


def diff_result_lines(batch_outputs: DataFrame) -> DataFrame:
    """Per run, the line positions where the normalized expected and submitted lines differ."""
    expected, submitted = _sides(batch_outputs)
    diff = positional_diff(expected, submitted, ["run_id", "line_no"], "norm_line")
    return diff.select(
        "run_id",
        "line_no",
        F.col("_e").alias("expected_line"),
        F.col("_a").alias("submitted_line"),
        "change",
    )


_LINES_CTE = f"""
WITH l AS (
  SELECT run_id, side, line_no, ANY_VALUE(job) AS job, ANY_VALUE({_sql_norm('line')}) AS norm_line
  FROM batch_outputs GROUP BY run_id, side, line_no
), e AS (SELECT * FROM l WHERE side = 'expected'), s AS (SELECT * FROM l WHERE side = 'submitted'),
p AS (
  SELECT COALESCE(e.run_id, s.run_id) AS run_id, COALESCE(e.line_no, s.line_no) AS line_no,
         COALESCE(e.job, s.job) AS job, e.norm_line AS expected_line, s.norm_line AS submitted_line,
         e.run_id IS NOT NULL AS in_e, s.run_id IS NOT NULL AS in_s
  FROM e FULL JOIN s ON e.run_id = s.run_id AND e.line_no = s.line_no
)
"""

DIFF_RESULT_LINES_SQL = _LINES_CTE + """
SELECT run_id, line_no, expected_line, submitted_line,
       CASE WHEN NOT in_s THEN 'missing' WHEN NOT in_e THEN 'extra' ELSE 'changed' END AS change
FROM p WHERE NOT in_e OR NOT in_s OR expected_line IS DISTINCT FROM submitted_line
"""


def check_batch_results(batch_outputs: DataFrame) -> DataFrame:
    """Pass or fail per run: same number of lines and no differing position.

    One full outer join of the two sides on (run, line number) feeds one
    aggregation per run that counts each side and the differing positions.
    """
    expected, submitted = _sides(batch_outputs)
    e = expected.select("run_id", "line_no", "job", F.col("norm_line").alias("_e"), F.lit(1).alias("_in_e"))
    s = submitted.select("run_id", "line_no", F.col("job").alias("_job_s"), F.col("norm_line").alias("_s"), F.lit(1).alias("_in_s"))
    paired = e.join(s, ["run_id", "line_no"], "full")
    differs = F.col("_in_e").isNull() | F.col("_in_s").isNull() | ~F.col("_e").eqNullSafe(F.col("_s"))
    verdict = paired.groupBy("run_id").agg(
        F.max(F.coalesce("job", "_job_s")).alias("job"),
        F.count("_in_e").alias("expected_lines"),
        F.count("_in_s").alias("submitted_lines"),
        F.count_if(differs).cast("long").alias("differing_positions"),
    )
    return verdict.withColumn(
        "passed",
        (F.col("expected_lines") == F.col("submitted_lines")) & (F.col("differing_positions") == 0),
    )


CHECK_BATCH_RESULTS_SQL = _LINES_CTE + """
SELECT run_id, MAX(job) AS job, COUNT(*) FILTER (WHERE in_e) AS expected_lines,
       COUNT(*) FILTER (WHERE in_s) AS submitted_lines,
       COUNT(*) FILTER (WHERE NOT in_e OR NOT in_s OR expected_line IS DISTINCT FROM submitted_line) AS differing_positions,
       COUNT(*) FILTER (WHERE in_e) = COUNT(*) FILTER (WHERE in_s)
         AND COUNT(*) FILTER (WHERE NOT in_e OR NOT in_s OR expected_line IS DISTINCT FROM submitted_line) = 0 AS passed
FROM p GROUP BY run_id
"""


# ---------------------------------------------------------- stream transcripts


def _is_marker():
    return F.col("start_station_name").isNull() & F.col("num_departures").isNull()


def stream_rows(stream_outputs: DataFrame) -> DataFrame:
    """Data rows of stored transcripts: stored copies collapse and batch markers go."""
    return stream_outputs.dropDuplicates(["run_id", "side", "batch_id", "line_no"]).where(~_is_marker())


def compact_stream_batches(stream_outputs: DataFrame) -> DataFrame:
    """Drop empty micro-batches and renumber the rest from 0 per run and side.

    The renumbering ranks the distinct non-empty batch ids of a run and side,
    a set with one row per batch, then joins the new numbers back.
    """
    rows = stream_rows(stream_outputs)
    batches = rows.select("run_id", "side", "batch_id").distinct()
    numbering = Window.partitionBy("run_id", "side").orderBy("batch_id")
    renumbered = batches.withColumn("_new", (F.dense_rank().over(numbering) - 1).cast("int"))
    return rows.join(renumbered, ["run_id", "side", "batch_id"]).select(
        "run_id",
        "side",
        F.col("_new").alias("batch_id"),
        F.col("batch_id").alias("old_batch_id"),
        "line_no",
        "start_station_name",
        "num_departures",
    )


_STREAM_CTE = """
WITH d AS (
  SELECT run_id, side, batch_id, line_no, ANY_VALUE(start_station_name) AS start_station_name,
         ANY_VALUE(num_departures) AS num_departures
  FROM stream_outputs GROUP BY run_id, side, batch_id, line_no
), r AS (
  SELECT * FROM d WHERE NOT (start_station_name IS NULL AND num_departures IS NULL)
), c AS (
  SELECT r.*, CAST(DENSE_RANK() OVER (PARTITION BY run_id, side ORDER BY batch_id) - 1 AS INTEGER) AS new_batch
  FROM r
)
"""

COMPACT_STREAM_BATCHES_SQL = _STREAM_CTE + """
SELECT run_id, side, new_batch AS batch_id, batch_id AS old_batch_id, line_no,
       start_station_name, num_departures FROM c
"""


def order_stream_batches(stream_outputs: DataFrame) -> DataFrame:
    """Each data row's position when its batch is sorted by station name (null first), then line."""
    rows = stream_rows(stream_outputs)
    order = Window.partitionBy("run_id", "side", "batch_id").orderBy(
        F.col("start_station_name").asc_nulls_first(), "line_no"
    )
    return rows.select(
        "run_id",
        "side",
        "batch_id",
        F.row_number().over(order).alias("position"),
        "start_station_name",
        "num_departures",
    )


ORDER_STREAM_BATCHES_SQL = _STREAM_CTE + """
SELECT run_id, side, batch_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY run_id, side, batch_id
                               ORDER BY start_station_name NULLS FIRST, line_no) AS INTEGER) AS position,
       start_station_name, num_departures
FROM r
"""


def _side_sign() -> Column:
    """1 for a row of the expected transcript, -1 for one of the submitted."""
    return F.when(F.col("side") == EXPECTED, 1).when(F.col("side") == SUBMITTED, -1)


def diff_stream_batches(stream_outputs: DataFrame) -> DataFrame:
    """Rows by which a submitted transcript differs from the expected one, batch by batch."""
    rows = compact_stream_batches(stream_outputs).withColumn("start_station_name", normalize_line("start_station_name"))
    return surplus_copies(rows, ["run_id", "batch_id", "start_station_name", "num_departures"], _side_sign())


_STREAM_DIFF_CTE = _STREAM_CTE + f"""
, n AS (
  SELECT run_id, side, new_batch AS batch_id, {_sql_norm('start_station_name')} AS start_station_name,
         num_departures FROM c
), k AS (
  SELECT run_id, batch_id, start_station_name, num_departures,
         COUNT(*) FILTER (WHERE side = 'expected') - COUNT(*) FILTER (WHERE side = 'submitted') AS surplus
  FROM n GROUP BY ALL
)
"""

DIFF_STREAM_BATCHES_SQL = _STREAM_DIFF_CTE + """
SELECT run_id, batch_id, start_station_name, num_departures,
       CASE WHEN surplus > 0 THEN 'missing' ELSE 'extra' END AS change
FROM k, range(CAST(abs(surplus) AS BIGINT)) WHERE surplus <> 0
"""


def check_stream_results(stream_outputs: DataFrame) -> DataFrame:
    """Pass or fail per run: same number of non-empty batches, each with the same rows.

    Empty batches, batch numbering and row order inside a batch are ignored;
    names are compared after removing white space around them and blanks.
    Equal rows of both sides cancel out in one aggregation.
    """
    rows = compact_stream_batches(stream_outputs)
    batches = lambda side: F.max(F.when(F.col("side") == side, F.col("batch_id") + 1))
    per_row = rows.groupBy(
        "run_id", "batch_id", normalize_line("start_station_name").alias("name"), "num_departures"
    ).agg(F.sum(_side_sign()).alias("surplus"), batches(EXPECTED).alias("expected"), batches(SUBMITTED).alias("submitted"))
    found = per_row.groupBy("run_id").agg(
        F.max("expected").alias("expected"), F.max("submitted").alias("submitted"), F.max(F.abs("surplus")).alias("surplus")
    )
    # Runs that printed nothing but batch markers are judged too.
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return stream_outputs.select("run_id").distinct().join(found, "run_id", "left").select(
        "run_id",
        count("expected").alias("expected_batches"),
        count("submitted").alias("submitted_batches"),
        ((count("expected") == count("submitted")) & (count("surplus") == 0)).alias("passed"),
    )


CHECK_STREAM_RESULTS_SQL = _STREAM_DIFF_CTE + """
, runs AS (SELECT DISTINCT run_id FROM stream_outputs),
cnt AS (
  SELECT run_id, COUNT(DISTINCT batch_id) FILTER (WHERE side = 'expected') AS eb,
         COUNT(DISTINCT batch_id) FILTER (WHERE side = 'submitted') AS sb
  FROM n GROUP BY run_id
), bad AS (SELECT DISTINCT run_id FROM k WHERE surplus <> 0)
SELECT runs.run_id, COALESCE(eb, 0) AS expected_batches, COALESCE(sb, 0) AS submitted_batches,
       COALESCE(eb, 0) = COALESCE(sb, 0) AND bad.run_id IS NULL AS passed
FROM runs LEFT JOIN cnt ON runs.run_id = cnt.run_id LEFT JOIN bad ON runs.run_id = bad.run_id
"""


def common_in_order(a: list[str], b: list[str]) -> int:
    """The most lines of ``a`` and ``b`` that can be paired as equal without crossing.

    One whole number keeps a bit for each line of ``a``, so every line of ``b``
    costs a few operations on it.
    """
    where: dict[str, int] = {}
    for i, line in enumerate(a):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for line in b:
        hit = free & where.get(line, 0)
        free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


def explain_failed_results(batch_outputs: DataFrame) -> DataFrame:
    """For each run whose results differ: how many lines are missing, extra, or only in another place.

    Lines are compared as ``check_batch_results`` does, but by content, not by
    number, so one lost line does not count against those after it.
    """
    lines = result_lines(batch_outputs).withColumn("line", normalize_line("line"))
    side = lambda name: F.transform(
        F.array_sort(F.collect_list(F.when(F.col("side") == name, F.struct("line_no", "line")))), lambda x: x["line"]
    )
    runs = lines.groupBy("run_id").agg(side(EXPECTED).alias("expected"), side(SUBMITTED).alias("submitted"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for run_id, expected, submitted in batch.itertuples(index=False):
                shared = (Counter(expected) & Counter(submitted)).total()
                kept = common_in_order(list(expected), list(submitted))
                found.append((run_id, len(expected) - shared, len(submitted) - shared, shared - kept))
            yield pd.DataFrame(found, columns=["run_id", "missing_lines", "extra_lines", "moved_lines"])

    differing = runs.where("expected <> submitted")
    return differing.mapInPandas(compare, "run_id long, missing_lines long, extra_lines long, moved_lines long")
