"""Ingest, quarantine, rule checks and redelivery reports on small made-up feeds."""

import tempfile

from pyspark.sql import functions as F
from railpulse.operators.journeys import sequence_stops
from tests.builders import feed_rows, straight_journey


def _feed(spark):
    good = feed_rows(spark, {1: straight_journey([1, 2, 3]), 2: straight_journey([4, 5, 6])})
    # Made-up unreadable values for the test: a day that does not exist and hour 25.
    bad_day = feed_rows(spark, {3: straight_journey([7, 8])}, day="32JAN2022", start_record=100)
    bad_time = feed_rows(spark, {4: straight_journey([9, 10])}, start_record=200).withColumn(
        "planned_time_dep", F.when(F.col("record_id") == 200, "25:00:00").otherwise(F.col("planned_time_dep"))
    )
    other_file = feed_rows(spark, {5: straight_journey([1, 2])}, source_file="punctuality_raw_2022_02", start_record=300)
    return good.unionByName(bad_day).unionByName(bad_time).unionByName(other_file)


def test_no_python_and_no_single_task_window_in_core_plans(spark, sf0001):
    from railpulse.plans import journeys, stations

    for df in (journeys.sequence_stops(spark, sf0001), journeys.journey_summary(spark, sf0001),
               stations.median_delay_next_station(spark, sf0001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_rule_check_numbers_stops_once(spark, sf0001):
    from railpulse.plans.feed import validate_feed_batches

    assert "Window" not in validate_feed_batches(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
