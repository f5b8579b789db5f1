"""Model datasets and backtests: what is fitted comes from training data alone."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from railpulse.operators.training import FEATURE_COLUMNS
from railpulse.plans import sequences
from railpulse.sources.readers import table_path

KEYS = ["source_file", "journey_id"]


def with_other_delays(spark, source, target, chosen):
    """A copy of the tables in which the stops that ``chosen`` holds for have other, made-up delays."""
    os.makedirs(target, exist_ok=True)
    for name in ("stations", "weather_sites", "weather_hourly", "route_registry"):
        shutil.copy(table_path(source, name), table_path(target, name))
    feed = spark.read.parquet(table_path(source, "stop_events"))
    columns = {c: F.when(chosen, F.col(c) * 3 + 700).otherwise(F.col(c)).cast("int") for c in ("delay_arr", "delay_dep")}
    feed.withColumns(columns).write.parquet(table_path(target, "stop_events"))
    return target


@pytest.fixture(scope="module")
def dataset(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dataset") / "out")
    return sequences.build_model_dataset(spark, sf0001, folder, batch_size=16).toPandas(), folder


def test_model_dataset_has_padded_examples(spark, sf0001, dataset):
    rows, folder = dataset
    cuts = sequences.generate_sequences(spark, sf0001).toPandas()
    both = rows.merge(cuts, on=KEYS, suffixes=("", "_plain"))
    assert len(both) == len(rows) == len(cuts) > 0
    assert (both.input_length + both.target_length + 1 == both.n_stops).all() and (both.input_length == both.cut).all()
    for _, batch in both.groupby(["split", "batch_no"]):
        assert batch.sort_values("order_in_batch").input_length.is_monotonic_decreasing
        for r in batch.itertuples():
            inputs = np.array([list(x) for x in r.inputs])
            assert inputs.shape == (batch.input_length.max(), len(FEATURE_COLUMNS)) and not np.isnan(inputs).any()
            assert not inputs[r.input_length:].any()
            assert list(r.targets) == list(r.targets_plain) + [0.0] * (batch.target_length.max() - r.target_length)
    assert {f"split={s}" for s in set(rows.split)} <= set(os.listdir(f"{folder}/examples"))
    bounds = spark.read.parquet(f"{folder}/bounds")
    assert bounds.count() == 9 and spark.read.parquet(f"{folder}/medians").count() > 0


def test_delays_of_other_journeys_change_no_train_row(spark, sf0001, dataset, tmp_path):
    rows, _ = dataset
    others = spark.createDataFrame(sequences.split_journeys(spark, sf0001).where("split != 'train'").toPandas())
    stops = sequences.valid_stops_with_ids(spark, sf0001).join(others, KEYS).select("record_id").toPandas().record_id.tolist()
    changed = with_other_delays(spark, sf0001, str(tmp_path), F.col("record_id").isin(stops))
    after = sequences.build_model_dataset(spark, changed, batch_size=16).toPandas()
    content = lambda r: (r.source_file, r.journey_id, r.batch_no, r.order_in_batch, [list(x) for x in r.inputs], list(r.targets))
    of = lambda table, train: sorted(content(r) for r in table.itertuples() if (r.split == "train") == train)
    assert of(rows, True) == of(after, True)
    assert of(rows, False) != of(after, False)
