"""Jobs that keep tables of their own, each run twice on a folder of made-up trips."""

import datetime as dt

import pytest

from tests.rows import EDGE_TRIPS, frame, trip
from velocore import jobs
from velocore.sources.schema import FEED_SCHEMA

LANDED = dt.datetime(2020, 3, 3, tzinfo=dt.timezone.utc)
CORRECTED = trip(1, 1, "08:00:00", "08:10:00", 600, "Alder", "Dock")
ADDED = trip(9, 4, "11:00:00", "11:10:00", 600, "Dock", "Birch")


@pytest.fixture
def tables(spark, tmp_path):
    frame(spark, EDGE_TRIPS).write.parquet(str(tmp_path / "trips.parquet"))
    landed = [(*row, "f1.csv", LANDED) for row in (CORRECTED, ADDED)]
    spark.createDataFrame(landed, FEED_SCHEMA).write.parquet(str(tmp_path / "trip_feed.parquet"))
    return str(tmp_path)


def test_validation_stores_clean_and_quarantined_rows(spark, tables):
    out = f"{tables}/validated"
    for _ in range(2):
        found = {r["trip_id"]: r["reasons"] for r in jobs.validate_trips(spark, tables, out).collect()}
        assert found == {4: ["null_field"], 8: ["null_field"]}
        clean = spark.read.parquet(f"{out}/verdict=clean")
        assert sorted(r["trip_id"] for r in clean.collect()) == [1, 2, 3, 5, 6, 7]
        assert spark.read.parquet(f"{out}/verdict=quarantined").count() == 2


def test_the_feed_updates_the_stored_history(spark, tables):
    history = f"{tables}/history"
    for _ in range(2):
        merged = {r["trip_id"]: r["stop_station_name"] for r in jobs.merge_feed_into_trips(spark, tables, history).collect()}
        assert merged[1] == "Dock" and sorted(merged) == [*range(1, 10)]


def test_an_export_replaces_its_days(spark, tables):
    for _ in range(2):
        assert [r["rows"] for r in jobs.export_trips_by_day(spark, tables, f"{tables}/by_day").collect()] == [8]
