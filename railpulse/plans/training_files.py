"""Training tables kept as files: folders of delimited text, and a typed store with narrow columns."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.operators.columns import WIDTHS, cast_types, needed_types, union_batches
from railpulse.operators.training import FRACTIONAL_COLUMNS, INTEGER_CODES, TRAINING_COLUMNS
from railpulse.session import materialize, work_path
from railpulse.sources.readers import read_delimited_folder

LOG_SCHEMA = "place int, source_file string, folder string, column_name string, needed_type string"


def read_training_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of monthly training files in delimited text as one table; unknown columns stay text."""
    fractional = FRACTIONAL_COLUMNS | set(INTEGER_CODES)
    return read_delimited_folder(spark, folder, {c: "double" if c in fractional else "bigint" for c in TRAINING_COLUMNS})


def stored_types(spark: SparkSession, store: str) -> DataFrame:
    """Per file of the store and column: where the file lies, the type that it needs, and the type of all files up to it."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    so_far = Window.partitionBy("column_name").orderBy("place")
    width = F.array_position(F.array(*map(F.lit, WIDTHS)), F.col("needed_type"))
    return log.withColumn("stored_type", F.element_at(F.array(*map(F.lit, WIDTHS)), F.max(width).over(so_far).cast("int")))


def add_month(spark: SparkSession, store: str, source_file: str, rows: DataFrame) -> None:
    """Add one file's rows to the store, each column as narrow as its values allow; a file that is there already stays.

    The rows are written to a folder of their own. They count from the moment that the log names them,
    so a run that stops half way leaves the store as it was.
    """
    log = stored_types(spark, store)
    known = {r.source_file: r.place for r in log.select("source_file", "place").distinct().collect()}
    if source_file in known:
        return
    types = needed_types(rows, rows.columns)
    folder = f"{store}/{work_path(spark, 'month').rsplit('/', 1)[1]}"
    cast_types(rows, types).write.parquet(folder)
    place = max(known.values(), default=-1) + 1
    spark.createDataFrame([(place, source_file, folder, c, t) for c, t in types.items()], LOG_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{store}/log")


def read_months(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the store as one table, with ``source_file`` and each column in the type that holds all its values."""
    log = stored_types(spark, store).collect()
    widest = {r.column_name: r.stored_type for r in sorted(log, key=lambda r: r.place)}
    files = {r.source_file: r.folder for r in log}
    months = [spark.read.parquet(folder).select(F.lit(name).alias("source_file"), "*") for name, folder in files.items()]
    return cast_types(union_batches(*months), widest)


def store_narrow_months(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add the training rows of every feed file to a typed store, one file after another, and report the column types."""
    from railpulse.plans.stages import training_table

    store = store or work_path(spark, "training-store")
    rows = materialize(training_table(spark, data_dir).select("source_file", *TRAINING_COLUMNS), spark, "training-rows")
    for file in [r[0] for r in rows.select("source_file").distinct().orderBy("source_file").collect()]:
        add_month(spark, store, file, rows.where(F.col("source_file") == file).drop("source_file"))
    return stored_types(spark, store).select("source_file", "column_name", "needed_type", "stored_type")
