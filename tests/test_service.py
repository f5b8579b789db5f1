"""Broken transfers, cancelled calls and live forecasts on made-up trains and on the small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railpulse.operators.cancellations import cancelled_calls, usual_routes
from railpulse.operators.journeys import JOURNEY_KEYS, journey_table, sequence_stops, with_stop_times
from railpulse.operators.knock_on import knock_on_chains
from railpulse.operators.snapshots import hourly_snapshots, passed_calls, running_journeys
from railpulse.operators.transfers import missed_transfers
from railpulse.plans import service
from railpulse.sources.readers import table_path
from tests.builders import feed_rows


def times(spark, rows):
    """Stops with times given as minutes and seconds after ten o'clock."""
    clock = lambda t: None if t is None else dt.datetime(2022, 1, 3, 10) + dt.timedelta(minutes=t[0], seconds=t[1])
    return spark.createDataFrame(
        [("f", "03JAN2022", train, station, *map(clock, at)) for train, station, *at in rows],
        "source_file string, datdep string, train_no long, ptcar_no long, planned_arr timestamp_ntz, "
        "real_arr timestamp_ntz, planned_dep timestamp_ntz, real_dep timestamp_ntz")


@pytest.mark.parametrize(("leaves", "missed"), [((8, 59), 1), ((9, 0), 0)])
def test_a_transfer_is_missed_below_the_least_time(spark, leaves, missed):
    stops = times(spark, [(1, 7, (0, 0), (4, 0), None, None), (2, 7, None, None, (8, 0), leaves)])
    assert [tuple(r) for r in missed_transfers(stops).collect()] == [(7, "2022-01", 1, missed, float(missed))]


def test_transfers_leave_out_the_own_train_and_keep_both_ends_of_the_wait(spark):
    own = times(spark, [(1, 7, (0, 0), (0, 0), (10, 0), (10, 0))])
    assert missed_transfers(own).count() == 0
    rows = [(1, 7, (0, 0), (0, 0), (10, 0), (10, 0))]
    rows += [(2 + i, 7, None, None, at, at) for i, at in enumerate([(4, 59), (5, 0), (15, 0), (15, 1)])]
    assert missed_transfers(times(spark, rows)).first().connections == 2


def test_calls_left_out_are_found_on_the_usual_route(spark):
    runs = {1: [5, 9, 2, 7], 2: [5, 9, 2, 7], 3: [5, 2], 4: [5, 9, 8, 2, 7]}
    feed = None
    for day, stops in runs.items():
        rows = feed_rows(spark, {44: [(s, None, None, None) for s in stops]}, day=f"0{day}JAN2022", start_record=day * 10)
        feed = rows if feed is None else feed.unionByName(rows)
    found = cancelled_calls(journey_table(sequence_stops(feed, next_cols={})))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("03JAN2022", 44, 7, 3, "ended_early"), ("03JAN2022", 44, 9, 1, "skipped")]


def test_ties_between_usual_routes(spark):
    rows = [(1, [3, 4]), (1, [1, 9, 2]), (1, [1, 8, 5]), (2, [6, 5]), (2, [6, 5]), (2, [1, 2, 3])]
    found = usual_routes(spark.createDataFrame(rows, "train_no long, stop_sequence array<long>"))
    assert dict(map(tuple, found.collect())) == {1: [1, 8, 5], 2: [6, 5]}


def hour(n):
    return dt.datetime(2022, 1, 3, n)


def test_snapshots_know_only_passed_stops(spark):
    # Made-up times: the train is at its stops at 6:00, 7:30, 7:10 (out of order) and 9:00.
    feed = feed_rows(spark, {1: [(5, None, "6:00:00", None), (6, "7:30:00", "7:31:00", 40), (7, "7:10:00", "7:11:00", None),
                                 (8, "9:00:00", None, 90)]})
    found = hourly_snapshots(running_journeys(feed)).orderBy("as_of", "record_id")
    got = [(r.as_of, r.ptcar_no, r.stops_ahead, r.last_delay_arr) for r in found.collect()]
    assert got == [(hour(6), 6, 1, 0), (hour(6), 7, 2, 0), (hour(6), 8, 3, 0), (hour(7), 6, 1, 0), (hour(7), 7, 2, 0),
                   (hour(7), 8, 3, 0), (hour(8), 8, 1, 40)]
    early = passed_calls(running_journeys(feed), "2022-01-03 08:00:00")
    assert {c.ptcar_no for c in early.first().calls} == {5, 6, 7}


def test_live_forecasts_ignore_delays_still_ahead(spark, sf0001, tmp_path):
    first, last = "2022-03-01 08:00:00", "2022-03-03 20:00:00"
    before = service.forecast_running_trains(spark, sf0001, first, last).toPandas()
    assert len(before) > 0 and before.notna().drop(columns="planned_arr").all().all()
    assert not before.duplicated(["as_of", "record_id"]).any()
    # Stops still ahead at the last hour get other delays; no forecast may move.
    ahead = [int(r) for r in before[before.as_of == before.as_of.max()].record_id]
    assert ahead
    feed = spark.read.parquet(table_path(sf0001, "stop_events"))
    changed = F.when(F.col("record_id").isin(ahead), F.col("delay_arr") + 5000).otherwise(F.col("delay_arr")).cast("int")
    feed.withColumn("delay_arr", changed).write.parquet(table_path(str(tmp_path), "stop_events"))
    after = service.forecast_running_trains(spark, str(tmp_path), first, last).toPandas()
    key = ["as_of", "record_id"]
    both = before.merge(after, on=key)
    assert len(both) == len(before) == len(after)
    assert (both.predicted_x - both.predicted_y).abs().max() < 1e-9


def test_live_forecasts_beat_the_last_delay(spark, sf001):
    found = service.forecast_running_trains(spark, sf001)
    actual = spark.read.parquet(table_path(sf001, "stop_events")).dropDuplicates(["record_id"]).select("record_id", "delay_arr")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("delay_arr")))
    ours, carried = found.join(actual, "record_id").agg(error("predicted"), error("last_delay_arr")).first()
    print("live forecast error", ours, carried)
    assert ours < carried


def test_knock_on_delays_lead_back_to_the_first_train(spark):
    clock = lambda minute: dt.datetime(2022, 1, 3, 10) + dt.timedelta(minutes=minute)
    # Made-up calls: train 1 is late at 7 and holds up train 2, which then holds up train 3 at 8. Train 4 leaves 8
    # just after the window, train 5 lost too little, and train 6 has no known departure.
    rows = [(1, 1, 7, 0, 0, 300), (2, 2, 7, 5, 0, 60), (3, 2, 8, 9, 60, 60), (4, 3, 8, 19, 0, 90), (5, 4, 8, 30, 0, 90),
            (6, 5, 7, 6, 0, 59), (7, 6, 7, None, 0, 90)]
    stops = spark.createDataFrame([("f", "03JAN2022", train, i, at, arr, dep, None if m is None else clock(m))
                                   for i, train, at, m, arr, dep in rows],
                                  "source_file string, datdep string, train_no long, record_id long, ptcar_no long, "
                                  "delay_arr int, delay_dep int, real_dep timestamp_ntz")
    found = knock_on_chains(stops)
    assert found.columns == ["record_id", "ptcar_no", "lost_s", "blocker_id", "source_id", "links"]
    assert sorted(map(tuple, found.collect())) == [(2, 7, 60, 1, 1, 1), (4, 8, 90, 3, 1, 2)]
    assert knock_on_chains(stops.limit(0)).count() == 0
