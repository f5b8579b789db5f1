"""Padded batches, their metrics, and the check of feature text."""

import numpy as np
import pytest

from railpulse.operators.metrics import paired_values
from railpulse.operators.sequences import check_feature_text
from railpulse.operators.training import FEATURE_COLUMNS
from railpulse.plans import sequences

KEYS = ["source_file", "journey_id"]


def test_feature_text_that_is_no_number_marks_its_example(spark):
    # Made-up text: "n/a" and "1,5" are the values that must be found; journey 3's one lies behind the cut.
    stops = spark.createDataFrame(
        [("f", 1, 0, "1.5", "2"), ("f", 1, 1, "1", "n/a"), ("f", 1, 2, "1,5", "n/a"), ("f", 2, 0, None, "NaN"),
         ("f", 3, 5, "x", "1")],
        "source_file string, journey_id long, stop_number int, a string, b string")
    examples = spark.createDataFrame([("f", 1, 3), ("f", 2, 3), ("f", 3, 3)], "source_file string, journey_id long, cut int")
    found = check_feature_text(stops, examples, KEYS, ["a", "b"]).orderBy("journey_id").collect()
    assert [tuple(r)[1:] for r in found] == [(1, False, 3, "a"), (2, True, 0, None), (3, True, 0, None)]


def test_arrays_of_different_length_stop_the_job(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], [3.0, 4.0]), (2, [], [])],
                                 "k int, actual array<double>, predicted array<double>")
    assert sorted(map(tuple, paired_values(rows, ["k"]).collect())) == [(1, 1.0, 3.0), (1, 2.0, 4.0)]
    uneven = spark.createDataFrame([(1, [1.0, 2.0], [3.0])], rows.schema)
    with pytest.raises(Exception, match="lengths differ"):
        paired_values(uneven, ["k"]).count()


def test_training_batches_are_filled_to_the_longest_of_each_batch(spark, sf0001):
    rows = sequences.padded_training_batches(spark, sf0001, batch_size=16).toPandas()
    sizes = sequences.assign_padded_batches(spark, sf0001, batch_size=16).toPandas()
    both = rows.merge(sizes, on=[*KEYS, "split", "batch_no", "order_in_batch"])
    assert len(both) == len(rows) == len(sizes) > 0
    for r in both.itertuples():
        inputs, targets = np.array([list(x) for x in r.inputs]), np.array(r.targets)
        assert inputs.shape == (r.padded_input, len(FEATURE_COLUMNS)) and targets.shape == (r.padded_target,)
        assert not inputs[r.input_stops:].any() and not targets[r.target_stops:].any()
        assert inputs[:r.input_stops].any(axis=1).all() and sum(r.target_mask) == r.target_stops


def test_batch_metrics_are_means_weighted_by_examples(spark, sf0001):
    stops = sequences.valid_stops_with_ids(spark, sf0001)
    last = sequences.examples(spark, sf0001, stops).select(*KEYS, "last_input_delay", "targets").toPandas()
    batches = sequences.assign_padded_batches(spark, sf0001, batch_size=16).toPandas().merge(last, on=KEYS)
    got = {r.split: r for r in sequences.forecast_metrics_by_batch(spark, sf0001, batch_size=16).collect()}
    assert set(got) == set(batches["split"])
    for split, of in batches.groupby("split"):
        errors = [np.concatenate([np.array(r.targets) - r.last_input_delay for r in b.itertuples()])
                  for _, b in of.groupby("batch_no")]
        sizes = of.groupby("batch_no").size()
        assert got[split].loss == pytest.approx(np.average([np.abs(e).mean() for e in errors], weights=sizes))
        assert got[split].rmse == pytest.approx(np.average([np.sqrt((e ** 2).mean()) for e in errors], weights=sizes))
