"""Readers and writers: file order, delimited text folders and per-batch overwrites."""

import os
import tempfile

from pyspark.sql import functions as F

from railpulse.sources.readers import read_csv_directory, read_table
from railpulse.sources.sinks import write_csv, write_per_batch


def test_file_order_follows_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string").coalesce(1).write.parquet(f"{folder}/t")
    rows = read_table(spark, f"{folder}/t", with_file_order=True).orderBy("file_order").collect()
    assert [r.k for r in rows] == [3, 1, 2]


def test_csv_directory_reads_every_csv_file(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for i in range(2):
        with open(os.path.join(folder, f"part{i}.csv"), "w") as fh:
            fh.write("a,b\n" + f"{i},x\n")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a table\n")
    df = read_csv_directory(spark, folder, infer_schema=True)
    assert sorted(r.a for r in df.collect()) == [0, 1]


def test_per_batch_writes_replace_only_their_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([("b1", 1), ("b1", 2), ("b2", 3)], "source_file string, x int")
    write_per_batch(df, folder, sort_cols=["x"])
    write_per_batch(df.where("source_file = 'b2'").withColumn("x", F.lit(30)), folder)
    got = sorted((r.source_file, r.x) for r in spark.read.parquet(folder).collect())
    assert got == [("b1", 1), ("b1", 2), ("b2", 30)]


def test_delimited_text_refuses_to_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1,)], "a int")
    write_csv(df, f"{folder}/out")
    try:
        write_csv(df, f"{folder}/out")
        raised = False
    except Exception:
        raised = True
    assert raised
