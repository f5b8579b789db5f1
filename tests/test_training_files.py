"""Folders of delimited training files, the typed store of months, and the check of any training table."""

import math

import pytest
from pyspark.sql import functions as F

from railpulse.plans import sequences, stages, training_files
from railpulse.sources.readers import read_delimited_folder


def write(folder, **files):
    for name, text in files.items():
        (folder / name.replace("_csv", ".csv").replace("_txt", ".txt")).write_text(text)
    return str(folder)


def test_values_stand_under_the_names_of_their_own_file(spark, tmp_path):
    folder = write(tmp_path, a_csv="x,y\n1,2\n1,2\n", b_csv='y,X,x\n3,"big, one",\n', c_csv="z\n5\n", d_csv="", notes_txt="x\n9\n")
    found = read_delimited_folder(spark, folder, {"x": "bigint", "y": "double"})
    assert found.columns == ["source_file", "x", "y", "X", "z"]
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", 1, 2.0, None, None), ("a", 1, 2.0, None, None), ("b", None, 3.0, "big, one", None), ("c", None, None, None, "5")]


def test_months_are_stored_narrow_and_widen(spark, tmp_path):
    store = str(tmp_path / "store")
    values = {"f1": 100.0, "f2": 300.0, "f3": 0.5, "f4": 7.0}
    for name, value in values.items():
        rows = spark.createDataFrame([(value, 1, None), (float("nan"), 2, None)], "a double, b long, c double")
        training_files.add_month(spark, store, name, rows)
        seen = training_files.read_months(spark, store)
        assert sorted(r.a for r in seen.where("a IS NOT NULL AND NOT isnan(a)").collect()) == sorted(
            list(values.values())[:list(values).index(name) + 1])
        assert seen.count() == 2 * (list(values).index(name) + 1) and dict(seen.dtypes)["c"] == "tinyint"
    training_files.add_month(spark, store, "f2", rows)
    assert training_files.read_months(spark, store).count() == 8
    types = training_files.stored_types(spark, store).where("column_name = 'a'").orderBy("place").collect()
    assert [r.needed_type for r in types] == ["tinyint", "smallint", "double", "tinyint"]
    assert [r.stored_type for r in types] == ["tinyint", "smallint", "double", "double"]


def test_the_edges_of_each_width(spark):
    from railpulse.operators.columns import needed_types

    rows = spark.createDataFrame([(-128, 127, 128, -32769, 2**31, 2.0**63, math.inf)],
                                 "a long, b long, c long, d long, e long, f double, g double")
    assert list(needed_types(rows, rows.columns).values()) == ["tinyint", "tinyint", "smallint", "int", "bigint", "double", "double"]


def test_the_store_keeps_the_training_table(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    types = training_files.store_narrow_months(spark, sf0001, store)
    kept, table = training_files.read_months(spark, store), stages.training_table(spark, sf0001).drop("record_id")
    assert types.count() == 34 * table.select("source_file").distinct().count()
    as_numbers = lambda df: df.select("source_file", *[F.col(c).cast("double").alias(c) for c in table.columns if c != "source_file"])
    assert as_numbers(kept).exceptAll(as_numbers(table)).count() == 0 and kept.count() == table.count()


@pytest.mark.parametrize("text", ["n/a", "1d"])
def test_any_training_table_can_be_checked(spark, tmp_path, text):
    # Made-up table: one stop of journey 1 holds text that is no number, journey 2 white space only.
    rows = ["source_file,journey_id,train_number,unique_journey_id,temperature,current_stop_number,arrival_delay_seconds"]
    rows += [f"f,{j},1,1,{ {(1, 0): text, (2, 0): '  ', (2, 1): ' 1.5 '}.get((j, s), 'NaN')},{s},60" for j in (1, 2) for s in range(12)]
    folder = write(tmp_path, t_csv="\n".join(rows) + "\n")
    found = sequences.quarantine_bad_sequences(spark, "", folder).orderBy("journey_id")
    assert [tuple(r) for r in found.collect()] == [("f", 1, False, 1, "temperature"), ("f", 2, True, 0, None)]


def test_the_built_table_gives_valid_examples_only(spark, sf0001):
    found = sequences.quarantine_bad_sequences(spark, sf0001)
    cuts = sequences.generate_sequences(spark, sf0001)
    keys = ["source_file", "journey_id"]
    assert found.where("NOT valid").count() == 0 and found.select(*keys).exceptAll(cuts.select(*keys)).count() == 0
    assert found.count() == cuts.count()
