"""The command-line runner in a process of its own, on CSV files written by the tests."""

import os
import subprocess
import sys

from tests.test_streaming import FILES, land
from velocore.streaming import deliveries, event_time


def _run(*args):
    settings = {"PYSPARK_SUBMIT_ARGS": "--conf spark.sql.shuffle.partitions=2 pyspark-shell"}
    command = [sys.executable, "-m", "velocore", *args, "--master", "local[2]"]
    subprocess.run(command, check=True, capture_output=True, env=os.environ | settings)


def test_a_batch_job_reads_a_folder_of_csv_exports(spark, tmp_path):
    land(tmp_path / "csv", FILES)
    _run("station_departures", "--csv", str(tmp_path / "csv"), "--out", str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("Alder", 19)]


def test_a_stream_job_reads_what_has_landed_and_resumes(spark, tmp_path):
    out = str(tmp_path / "out")
    args = "busy_stations_stream", "--feed", str(tmp_path / "feed"), "--checkpoint", str(tmp_path / "state"), "--out", out
    land(tmp_path / "feed", FILES[:1])
    _run(*args)
    land(tmp_path / "feed", FILES[1:])
    _run(*args)
    found = sorted(tuple(r) for r in deliveries.read_busy_stations(spark, out).collect())
    assert found == [("feed_1.csv", "Alder", 8), ("feed_2.csv", "Alder", 9)]


def test_an_event_time_job_judges_late_rows_first(spark, tmp_path):
    land(tmp_path / "feed", FILES)
    _run("busy_stations_event_time", "--feed", str(tmp_path / "feed"), "--checkpoint", str(tmp_path / "state"), "--out", str(tmp_path / "out"))
    found = event_time.read_window_counts(spark, str(tmp_path / "out")).collect()
    assert [(r["window_start"].hour, r["start_station_name"], r["num_departures"]) for r in found] == [(5, "Alder", 8)]
