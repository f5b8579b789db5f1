"""Readers for the feed and its dimension tables.

Every reader takes an explicit path.  Readers that need "file order" add
``file_order``: the file name and the row index inside the file, both read
from Parquet's hidden ``_metadata`` column, so "the last row wins" rules are
decided by data, not by task scheduling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railpulse.sources.schemas import (
    MONTHLY_PUNCTUALITY_SCHEMA,
    ROUTE_REGISTRY_SCHEMA,
    STATION_SCHEMA,
    STOP_EVENT_SCHEMA,
    WEATHER_HOURLY_SCHEMA,
    WEATHER_SITE_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               with_file_order: bool = False) -> DataFrame:
    """Read a Parquet table, optionally under a declared schema and with file order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if with_file_order:
        df = df.withColumn(
            "file_order",
            F.struct(
                F.col("_metadata.file_name").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
    return df


def read_stop_feed(spark: SparkSession, path: str, with_file_order: bool = False) -> DataFrame:
    """Raw per-stop feed records under the declared feed schema."""
    return read_table(spark, path, STOP_EVENT_SCHEMA, with_file_order)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Station dimension rows with their file order (later rows are re-surveys)."""
    return read_table(spark, path, STATION_SCHEMA, with_file_order=True)


def read_weather_sites(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, WEATHER_SITE_SCHEMA)


def read_weather_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Hourly observations with file order; a later row for one hour is a correction."""
    return read_table(spark, path, WEATHER_HOURLY_SCHEMA, with_file_order=True)


def read_monthly_punctuality(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MONTHLY_PUNCTUALITY_SCHEMA)


def read_route_registry(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ROUTE_REGISTRY_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer_schema: bool = False) -> DataFrame:
    """Delimited text with a header row; a declared schema unless inference is asked for."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def read_csv_directory(spark: SparkSession, directory: str, schema: StructType | None = None,
                       infer_schema: bool = False) -> DataFrame:
    """Every ``*.csv`` file of a directory as one table."""
    reader = spark.read.option("header", True).option("pathGlobFilter", "*.csv")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(directory)


def read_delimited_folder(spark: SparkSession, folder: str, types: dict[str, str] | None = None) -> DataFrame:
    """Every ``*.csv`` file of a folder as one table, whatever columns each file has and in whatever order.

    Each value stands under the name that its own file's header gives it; case matters in names. A column
    that a file lacks is null in its rows, as is an empty value. ``source_file`` is the file's name without
    its ending. ``types`` gives the types of columns; the others stay text, and a value that does not fit
    its type stops the job. Files with the same header are read together.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path").orderBy("path")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in [r.path for r in found.collect()]:
        header = spark.read.csv(path).first()
        if header:
            layouts.setdefault(tuple(name or f"column_{i}" for i, name in enumerate(header)), []).append(path)
    names = list(dict.fromkeys(name for header in layouts for name in header if name != "source_file"))
    types = types or {}
    source = F.regexp_replace(F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))), r"\.csv$", "")
    table = spark.createDataFrame([], "source_file string").select(
        "source_file", *[F.lit(None).cast(types.get(name, "string")).alias(name) for name in names])
    for header, paths in layouts.items():
        # Columns are read by position, because names may differ in case only.
        rows = spark.read.schema(", ".join(f"`{i}` string" for i in range(len(header)))).option("header", True).csv(paths)
        places = {name: F.nullif(F.col(f"`{i}`"), F.lit("")).cast(types.get(name, "string")) for i, name in enumerate(header)}
        table = table.union(rows.select(source.alias("source_file"), *[
            places.get(name, F.lit(None).cast(types.get(name, "string"))).alias(name) for name in names]))
    return table
