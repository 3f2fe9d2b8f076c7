"""CSV exports, partitioned export and the result checks on planted differences."""

import os
import tempfile
from collections import Counter

from pyspark.sql import Row

from velocore.plans import checks
from velocore.sources.csv import load_trip_csv, read_trip_csv, write_trip_csv
from velocore.sources.schema import BATCH_OUTPUT_SCHEMA, STREAM_OUTPUT_SCHEMA
from velocore.sources.tables import read_trips


def test_csv_round_trip_equals_trips(spark, data_root):
    trips = read_trips(spark, os.path.join(data_root, "sf0.001"))
    work = tempfile.mkdtemp(prefix="csv-")
    write_trip_csv(trips.repartition(5), os.path.join(work, "in"))
    loaded = load_trip_csv(spark, os.path.join(work, "in"), os.path.join(work, "good"), os.path.join(work, "bad"))
    assert Counter(tuple(r) for r in loaded.collect()) == Counter(tuple(r) for r in trips.collect())
    assert spark.read.parquet(os.path.join(work, "bad")).count() == 0


def test_malformed_lines_are_quarantined_with_their_text(spark):
    work = tempfile.mkdtemp(prefix="csv-")
    good = "2020/03/02 08:00:00,2020/03/02 08:10:00,600,1,Alder,45.0,-93.0,2,Birch,45.01,-93.01,7,Subscriber,1980,1,1"
    lines = [
        good,
        # Made-up malformed lines for the test.
        "start_time,stop_time,trip_duration,start_station_id,start_station_name,a,b,c,d,e,f,g,h,i,j,trip_id",
        "2020/03/02 08:00:00,2020/03/02 08:10:00,600,1,Alder, Street,45.0,-93.0,2,Birch,45.01,-93.01,7,Subscriber,1980,1,2",
        "2020/03/02 08:00:00,2020/03/02 08:10:00,600",
        "2020/03/02 08:00:00,,,1,,45.0,-93.0,2,NULL,45.01,-93.01,7,Subscriber,1980,1,3",
        "",
    ]
    with open(os.path.join(work, "part-1.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    trips, quarantine = read_trip_csv(spark, work)
    got = {r["trip_id"]: r for r in trips.collect()}
    assert set(got) == {1, 3}
    assert got[3]["stop_time"] is None and got[3]["trip_duration"] is None
    assert got[3]["start_station_name"] is None and got[3]["stop_station_name"] == "NULL"
    reasons = {r["line"]: r["reason"] for r in quarantine.collect()}
    assert reasons[lines[1]] == "bad_number"
    assert reasons[lines[2]] == "field_count"
    assert reasons[lines[3]] == "field_count"
    assert reasons[""] == "field_count"


def test_lines_are_split_once_however_many_fields_and_checks_use_them(spark, tmp_path):
    (tmp_path / "part-1.csv").write_text("1,2\n")
    for table in read_trip_csv(spark, str(tmp_path)):
        assert table._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def _batch_rows(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], BATCH_OUTPUT_SCHEMA)


def test_batch_check_reports_planted_differences(spark):
    # Made-up printed lines for the test.
    rows = [
        (1, "expected", "top_bikes", 1, "Row(bike_id=1, totalTime=5)"),
        (1, "submitted", "top_bikes", 1, "  Row(bike_id=1,totalTime=5)\r"),
        (2, "expected", "top_bikes", 1, "Row(a=1)"),
        (2, "expected", "top_bikes", 2, "Row(a=2)"),
        (2, "submitted", "top_bikes", 1, "Row(a=2)"),
        (3, "expected", "top_bikes", 1, "Row(a=\t1)"),
        (3, "submitted", "top_bikes", 1, "Row(a=1)"),
        (3, "submitted", "top_bikes", 2, ""),
    ]
    df = _batch_rows(spark, rows)
    verdict = {r["run_id"]: tuple(r)[1:] for r in checks.check_batch_results(df).collect()}
    assert verdict == {
        1: ("top_bikes", 1, 1, 0, True),
        2: ("top_bikes", 2, 1, 2, False),
        3: ("top_bikes", 1, 2, 2, False),
    }
    diffs = sorted(tuple(r) for r in checks.diff_result_lines(df).collect())
    assert diffs == [
        (2, 1, "Row(a=1)", "Row(a=2)", "changed"),
        (2, 2, "Row(a=2)", None, "missing"),
        (3, 1, "Row(a=\t1)", "Row(a=1)", "changed"),
        (3, 2, None, "", "extra"),
    ]
    assert checks.diff_result_lines(_batch_rows(spark, rows[:2])).count() == 0


def test_stream_check_ignores_empty_batches_and_order(spark):
    # Made-up transcripts for the test.
    rows = [
        (1, "expected", 0, 1, None, None),
        (1, "expected", 1, 1, "Alder", 9),
        (1, "expected", 1, 2, "Birch", 8),
        (1, "submitted", 0, 1, "Birch ", 8),
        (1, "submitted", 0, 2, "Alder", 9),
        (1, "submitted", 1, 1, None, None),
        (2, "expected", 0, 1, "Alder", 9),
        (2, "expected", 0, 2, "Alder", 9),
        (2, "submitted", 0, 1, "Alder", 9),
        (2, "submitted", 0, 2, "Cedar Street Lon...", 8),
    ]
    df = spark.createDataFrame([Row(*r) for r in rows], STREAM_OUTPUT_SCHEMA)
    verdict = {r["run_id"]: tuple(r)[1:] for r in checks.check_stream_results(df).collect()}
    assert verdict == {1: (1, 1, True), 2: (1, 1, False)}
    diffs = sorted(tuple(r) for r in checks.diff_stream_batches(df).collect())
    assert diffs == [(2, 0, "Alder", 9, "missing"), (2, 0, "CedarStreetLon...", 8, "extra")]
    compact = sorted((r["run_id"], r["side"], r["batch_id"], r["old_batch_id"]) for r in checks.compact_stream_batches(df).collect())
    assert (1, "expected", 0, 1) in compact and (1, "submitted", 0, 0) in compact
