"""Queries over the service that passengers got: broken transfers, cancelled calls and live forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.hashing import seeded_uniform
from railpulse.operators.cancellations import cancelled_calls as cancelled_calls_op
from railpulse.operators.forecast import fit_forecaster, predicted_delay
from railpulse.operators.journeys import JOURNEY_KEYS, journey_table, sequence_stops, with_stop_times
from railpulse.operators.knock_on import knock_on_chains
from railpulse.operators.ranking import small_table
from railpulse.operators.snapshots import SNAPSHOT_FEATURES, hourly_snapshots, passed_calls, running_journeys
from railpulse.operators.transfers import missed_transfers
from railpulse.plans import common
from railpulse.session import materialize, work_path

SEED = 42
VALIDATION_SHARE = 0.1


def missed_connections(spark: SparkSession, data_dir: str, transfer_min: int = 5, wait_max: int = 15) -> DataFrame:
    """Planned transfers between trains per station and month, and how many of them delays broke."""
    stops = with_stop_times(common.records(spark, data_dir)).select(
        *JOURNEY_KEYS, "ptcar_no", "planned_arr", "real_arr", "planned_dep", "real_dep")
    return missed_transfers(materialize(stops, spark, "stop-times"), transfer_min, wait_max)


def cancelled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of each train's usual route that single journeys skipped or no longer reached."""
    journeys = journey_table(sequence_stops(common.feed(spark, data_dir), next_cols={}))
    return cancelled_calls_op(materialize(journeys, spark, "journeys"))


def trace_knock_on_delays(spark: SparkSession, data_dir: str, late_s: int = 60, window_min: int = 10) -> DataFrame:
    """Calls that late trains held up, each traced back to the train where its chain of delays began."""
    return knock_on_chains(with_stop_times(common.records(spark, data_dir)), late_s, window_min)


def forecast_running_trains(spark: SparkSession, data_dir: str, first: str = "2022-06-01 00:00:00",
                            last: str = "2022-06-30 23:00:00", model_dir: str | None = None) -> DataFrame:
    """Forecast arrival delays at all stops ahead of the trains under way, for every hour from ``first`` to ``last``.

    The forecaster learns from snapshots of the time before: both what it sees and what it is to predict
    come from stops passed at ``first``. The same holds for the median delay of each station.
    """
    journeys = materialize(running_journeys(common.feed(spark, data_dir)), spark, "running-journeys")
    past = passed_calls(journeys, first)
    medians = small_table(past.select(F.explode("calls").alias("call")).groupBy("call.ptcar_no").agg(
        F.median("call.delay_arr").cast("double").alias("median_delay_here")), "past-medians")

    def with_median(snapshots: DataFrame) -> DataFrame:
        return snapshots.join(medians, "ptcar_no", "left").fillna({"median_delay_here": 0.0})

    held_back = seeded_uniform(SEED, "snapshot", *JOURNEY_KEYS) < VALIDATION_SHARE
    known = with_median(hourly_snapshots(past)).where("actual IS NOT NULL").withColumn(
        "split", F.when(held_back, "validation").otherwise("train"))
    known = materialize(known, spark, "past-snapshots")
    now = with_median(hourly_snapshots(journeys, first, last))
    predicted = F.col("last_delay")
    if known.where("split = 'train'").head(1):
        model = fit_forecaster(known, seed=SEED, features=SNAPSHOT_FEATURES, last_delay="last_delay")
        model.write().save(model_dir or work_path(spark, "running-trains-forecaster"))
        now, predicted = model.transform(now), predicted_delay("last_delay")
    return now.select("as_of", "record_id", "train_no", "ptcar_no", "stops_ahead", "planned_arr", "last_delay_arr",
                      predicted.alias("predicted"))
