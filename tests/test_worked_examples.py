"""Results worked out by hand for two made-up trains, each from station 5 over 6 to 99, and a few reference rows."""

import datetime as dt

import pytest

from railpulse.plans import delays, feed, stations, weather
from railpulse.sources.readers import table_path
from railpulse.sources.schemas import MONTHLY_PUNCTUALITY_SCHEMA, STATION_SCHEMA
from tests.builders import feed_rows, straight_journey

FILE = "punctuality_raw_2022_01"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    trains = {10: straight_journey([5, 6, 99], 6, delays=[None, 60, 400]), 11: straight_journey([5, 6, 99], 8, delays=[None, 120, 30])}
    rows = feed_rows(spark, trains, FILE)
    rows.union(rows.where("record_id = 2")).write.parquet(table_path(path, "stop_events"))  # one record comes twice
    known = [(5, "Station", " station 5 ", 51.0, 4.0), (6, "Station", "Other", 51.1, 4.1)]
    spark.createDataFrame(known, STATION_SCHEMA).write.parquet(table_path(path, "stations"))
    spark.createDataFrame([(6, "2022-01", 88.5, 100), (6, "2022-02", 70.0, 90)], MONTHLY_PUNCTUALITY_SCHEMA).write.parquet(
        table_path(path, "monthly_punctuality"))
    return path


EXPECTED = {
    stations.add_monthly_punctuality: [(1, None, None), (2, 88.5, 100), (3, None, None), (4, None, None), (5, 88.5, 100), (6, None, None)],
    stations.unknown_station_report: [(99, 2, 2, 1)],
    stations.station_name_mismatch: [(6, "station 6", "other", 2)],
    weather.weather_time_bounds: [(FILE, dt.datetime(2022, 1, 3, 6), dt.datetime(2022, 1, 3, 8))],
    delays.station_month_delays: [(5, "2022-01", 0, None, None, None), (6, "2022-01", 2, 90.0, 90.0, 120), (99, "2022-01", 2, 215.0, 215.0, 400)],
    delays.station_month_punctuality: [(6, "2022-01", 2, 2, 100.0), (99, "2022-01", 2, 1, 50.0)],
    delays.compare_reported_punctuality: [(6, "2022-01", 88.5, 100.0, 2, 11.5), (6, "2022-02", 70.0, None, None, None)],
    delays.station_hourly_traffic: [(5, 6, 1, 1), (5, 8, 1, 1), (6, 6, 1, 1), (6, 8, 1, 1), (99, 6, 1, 1), (99, 8, 1, 1)],
    delays.dwell_time_deviation: [(6, 2, 1.0, 1.0, 0.0)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_results_worked_out_by_hand(spark, folder, query):
    assert sorted(map(tuple, query(spark, folder).collect()), key=repr) == sorted(EXPECTED[query], key=repr)


def test_first_rows_and_column_profile_worked_out_by_hand(spark, folder):
    sample = feed.sample_first_rows(spark, folder, n=4).collect()
    assert sorted(map(tuple, sample)) == [(1, FILE, 0, 0), (2, FILE, 0, 1), (3, FILE, 0, 2), (4, FILE, 1, 0)]
    profile = {r.column_name: (r.non_null, r.rows) for r in feed.profile_columns(spark, folder).collect()}
    assert profile["delay_arr"] == (5, 7) and profile["train_no"] == (7, 7) and profile["circ_typ"] == (0, 7)
