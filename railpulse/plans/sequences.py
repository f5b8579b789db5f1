"""Sequence-dataset queries: splits, cuts, scaling bounds, batches and a persistence baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.timeparse import strip_space
from railpulse.operators.delays import refit_next_station_medians
from railpulse.operators.journeys import JOURNEY_KEYS, number_journeys
from railpulse.operators.metrics import padded_batch_metrics, paired_values, regression_metrics
from railpulse.operators.routes import route_stats, surviving_journeys
from railpulse.operators.sequences import (
    SPLITS,
    assign_splits,
    attach_splits,
    check_feature_text,
    journey_examples,
    minmax_bounds,
    padded_batches,
    scale_long,
    scale_wide,
)
from railpulse.operators.training import FEATURE_COLUMNS, ID_COLUMNS, SCALED_COLUMNS, TARGET_COLUMN, build_training_rows
from railpulse.plans import common
from railpulse.session import materialize, work_path

LOG = logging.getLogger(__name__)
EXAMPLE_KEYS = ["source_file", "journey_id"]
SEED = 42
MODEL_EXAMPLES = ("source_file string, journey_id bigint, split string, batch_no bigint, order_in_batch int, "
                  "input_length int, target_length int, inputs array<array<float>>, targets array<float>")


def surviving_journey_ids(spark: SparkSession, data_dir: str, seq: DataFrame | None = None) -> DataFrame:
    """Journey-level table of valid-route journeys with their per-file number over all journeys."""
    seq = common.enriched(spark, data_dir) if seq is None else seq
    journeys = number_journeys(common.stored_journeys(seq))
    return surviving_journeys(journeys, route_stats(journeys)).select(*JOURNEY_KEYS, "journey_id")


def valid_stops_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops of valid routes keyed by (file, journey number over all of the file's journeys)."""
    seq = common.enriched(spark, data_dir)
    return seq.join(surviving_journey_ids(spark, data_dir, seq), JOURNEY_KEYS)


def journey_splits(spark: SparkSession, data_dir: str, stops: DataFrame | None = None,
                   val_size: float = 0.1, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Split of the surviving journeys; the journey keys are written once and read for count and rank."""
    if stops is None:
        keys = surviving_journey_ids(spark, data_dir).select(*EXAMPLE_KEYS)
    else:
        keys = stops.select(*EXAMPLE_KEYS).distinct()
    keys = materialize(keys, spark, "journey-keys")
    return assign_splits(keys, EXAMPLE_KEYS, val_size, test_size, seed)


def split_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test membership of every surviving journey."""
    return journey_splits(spark, data_dir).select("source_file", "journey_id", "split")


def examples(spark: SparkSession, data_dir: str, stops: DataFrame | None = None, seed: int = SEED,
             feature_cols: list[str] | None = None) -> DataFrame:
    stops = valid_stops_with_ids(spark, data_dir) if stops is None else stops
    return journey_examples(stops, EXAMPLE_KEYS, seed, feature_cols=feature_cols)


def generate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per journey of ten or more stops: seeded cut, input length and target delays."""
    return examples(spark, data_dir).select(
        "source_file", "journey_id", "n_stops", "cut", "input_stops", "targets"
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, journeys, examples and target values per split."""
    stops = materialize(valid_stops_with_ids(spark, data_dir), spark, "valid-stops")
    splits = journey_splits(spark, data_dir, stops)
    rows = stops.join(splits, EXAMPLE_KEYS).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(*EXAMPLE_KEYS).alias("journeys")
    )
    ex = examples(spark, data_dir, stops).join(splits, EXAMPLE_KEYS).groupBy("split").agg(
        F.count(F.lit(1)).alias("examples"), F.sum(F.size("targets")).cast("bigint").alias("targets_total")
    )
    names = spark.createDataFrame([(name,) for name in SPLITS], "split string")
    return names.join(rows, "split", "left").join(ex, "split", "left").select(
        "split", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "journeys")),
        F.coalesce("examples", F.lit(0)).cast("bigint").alias("examples"),
        F.coalesce("targets_total", F.lit(0)).cast("bigint").alias("targets_total"),
    )


def _training_rows_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    from railpulse.plans.stages import training_table

    rows = training_table(spark, data_dir)
    return attach_splits(rows, journey_splits(spark, data_dir, rows), EXAMPLE_KEYS, SEED)


def fit_minmax_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of the nine scaled columns over training-split rows only, kept as a table."""
    rows = _training_rows_with_splits(spark, data_dir)
    bounds = minmax_bounds(rows.where(F.col("split") == "train"), SCALED_COLUMNS)
    return materialize(bounds, spark, "minmax-bounds")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine scaled columns of every stop row, using the training bounds, without clipping."""
    rows = materialize(_training_rows_with_splits(spark, data_dir), spark, "training-rows")
    bounds = materialize(minmax_bounds(rows.where(F.col("split") == "train"), SCALED_COLUMNS), spark, "minmax-bounds")
    return scale_long(rows, bounds, SCALED_COLUMNS)


def quarantine_bad_sequences(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Examples whose input feature text will not convert to numbers, with counts and the first bad column.

    ``table_dir`` holds a training table as delimited text with a header, in one folder per
    ``source_file`` or with a column of that name. Without it, the table is built from the feed and
    written there first. Bad examples are kept aside and their number is logged.
    """
    from railpulse.plans.stages import build_training_table

    if table_dir is None:
        table_dir = work_path(spark, "training-text")
        build_training_table(spark, data_dir, table_dir)
    stops = spark.read.option("header", True).csv(table_dir)
    features = [c for c in stops.columns if c not in (*ID_COLUMNS, "source_file")]
    stops = stops.withColumns({
        "stop_number": strip_space("current_stop_number").try_cast("int"),
        "journey_id": strip_space("journey_id").try_cast("bigint"),
        "delay_arr": strip_space(TARGET_COLUMN).try_cast("double"),
    })
    checked = check_feature_text(stops, journey_examples(stops, EXAMPLE_KEYS, SEED), EXAMPLE_KEYS, features)
    checked = materialize(checked, spark, "sequence-check")
    quarantine = checked.where(~F.col("valid"))
    quarantine.write.parquet(work_path(spark, "sequence-quarantine"))
    LOG.info("sequence examples that will not convert: %d", quarantine.count())
    return checked


def assign_padded_batches(spark: SparkSession, data_dir: str, batch_size: int = 256) -> DataFrame:
    """Batches of examples per split, longest input first, with padded sizes and target masks."""
    stops = materialize(valid_stops_with_ids(spark, data_dir), spark, "valid-stops")
    ex = examples(spark, data_dir, stops).join(journey_splits(spark, data_dir, stops), EXAMPLE_KEYS)
    return padded_batches(ex, EXAMPLE_KEYS, SEED, batch_size).select(
        "source_file", "journey_id", "split", "batch_no", "order_in_batch",
        "padded_input", "padded_target", "target_mask",
    )


def padded_training_batches(spark: SparkSession, data_dir: str, batch_size: int = 256) -> DataFrame:
    """Examples as a sequence model reads them, in batches.

    Each row has the scaled feature rows of its input stops and its target
    delays, both filled with zeros to the longest of the batch, and the lengths
    before filling.
    """
    rows = materialize(_training_rows_with_splits(spark, data_dir), spark, "training-rows")
    stops = scale_wide(rows, minmax_bounds(rows.where(F.col("split") == "train"), SCALED_COLUMNS), SCALED_COLUMNS)
    found = journey_examples(stops, EXAMPLE_KEYS, SEED, TARGET_COLUMN, "current_stop_number", FEATURE_COLUMNS)
    found = found.join(rows.select(*EXAMPLE_KEYS, "split").distinct(), EXAMPLE_KEYS)
    return padded_batches(found, EXAMPLE_KEYS, SEED, batch_size).select(
        *EXAMPLE_KEYS, "split", "batch_no", "order_in_batch", "input_stops", F.col("n_targets").alias("target_stops"),
        F.col("padded_inputs").alias("inputs"), F.col("padded_targets").alias("targets"),
    )


def build_model_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_size: int = 256) -> DataFrame:
    """Everything a sequence model reads, from the raw feed: scaled feature rows and target delays in padded batches.

    ``out_dir`` receives ``examples`` with a folder per split, and what was fitted: ``bounds`` of the
    scaled columns and ``medians`` of the stations. Both come from train journeys alone, so delays of
    other journeys change no train row.
    """
    from railpulse.plans.stages import stage_one_table

    out_dir = out_dir or work_path(spark, "model-dataset")
    stops = stage_one_table(spark, data_dir, with_route_strings=False)
    splits = materialize(journey_splits(spark, data_dir, stops), spark, "journey-splits")
    train = splits.where(F.col("split") == "train")
    stops, medians = refit_next_station_medians(stops, stops.join(train, EXAMPLE_KEYS, "left_semi"), ["source_file"])
    medians.withColumnsRenamed({"next_stop_encoded": "ptcar_no", "median_delay_next_station": "median_delay_arr"}
                               ).write.parquet(f"{out_dir}/medians")
    rows = materialize(build_training_rows(stops)[0], spark, "training-rows")
    minmax_bounds(rows.join(train, EXAMPLE_KEYS, "left_semi"), SCALED_COLUMNS).write.parquet(f"{out_dir}/bounds")
    scaled = scale_wide(rows, spark.read.parquet(f"{out_dir}/bounds"), SCALED_COLUMNS)
    found = journey_examples(scaled, EXAMPLE_KEYS, SEED, TARGET_COLUMN, "current_stop_number", FEATURE_COLUMNS)
    padded_batches(found.join(splits, EXAMPLE_KEYS), EXAMPLE_KEYS, SEED, batch_size).select(
        *EXAMPLE_KEYS, "split", "batch_no", "order_in_batch", F.col("input_stops").alias("input_length"),
        F.col("n_targets").alias("target_length"), F.col("padded_inputs").alias("inputs"),
        F.col("padded_targets").alias("targets"),
    ).write.partitionBy("split").parquet(f"{out_dir}/examples")
    return spark.read.schema(MODEL_EXAMPLES).parquet(f"{out_dir}/examples").select(*[c.split()[0] for c in MODEL_EXAMPLES.split(", ")])


def forecast_metrics_by_batch(spark: SparkSession, data_dir: str, batch_size: int = 256) -> DataFrame:
    """Errors of carrying the last delay forward as a training loop reports them.

    Each batch is measured on its own; a split's figures are the means over its
    batches, weighted by their examples.  They compare with a model's training log.
    """
    stops = materialize(valid_stops_with_ids(spark, data_dir), spark, "valid-stops")
    ex = examples(spark, data_dir, stops).join(journey_splits(spark, data_dir, stops), EXAMPLE_KEYS)
    forecasts = padded_batches(ex, EXAMPLE_KEYS, SEED, batch_size).withColumn(
        "forecast", F.array_repeat("last_input_delay", F.size("targets")))
    values = paired_values(forecasts, [*EXAMPLE_KEYS, "split", "batch_no"], "targets", "forecast")
    return padded_batch_metrics(values, ["split"], ["batch_no"])


def persistence_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R2 per split of carrying the last observed arrival delay forward."""
    stops = materialize(valid_stops_with_ids(spark, data_dir), spark, "valid-stops")
    ex = examples(spark, data_dir, stops).join(journey_splits(spark, data_dir, stops), EXAMPLE_KEYS)
    targets = ex.select("split", "last_input_delay", F.explode("targets").alias("actual")).withColumn(
        "predicted", F.col("last_input_delay")
    )
    return regression_metrics(targets, ["split"]).select("split", "targets", "mae", "mse", "rmse", "r2")
