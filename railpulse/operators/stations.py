"""Station dimension: current rows, lookups and reports.

The dimension holds re-surveys: a later row for the same id replaces the
earlier one.  "Later" is the file order recorded by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.timeparse import strip_space
from railpulse.operators.ranking import broadcast_small

STATION_ATTRIBUTES = {
    "classification": "classification_en",
    "station_name": "complete_name_in_dutch",
    "latitude": "latitude",
    "longitude": "longitude",
}


def latest_rows(df: DataFrame, key: str, order_col: str = "file_order") -> DataFrame:
    """One row per ``key``: every column of its last row in ``order_col`` order.

    The later row wins even where it holds nulls.  ``max_by`` keeps a single
    row per key in the aggregation buffer, so a key repeated many times still
    aggregates map-side.
    """
    payload = [c for c in df.columns if c not in (key, order_col)]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*payload), F.col(order_col)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in payload])
    )


def current_stations(stations: DataFrame) -> DataFrame:
    """The station dimension with one current row per ``ptcar_id``."""
    return latest_rows(stations, "ptcar_id")


def merge_station_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current station table; later rows win.

    ``current`` rows sort before every update row, so the result equals
    ``current_stations`` over the old and new rows concatenated in order.
    """
    cur = current.withColumn(
        "file_order",
        F.struct(F.lit(0).alias("batch"), F.lit("").alias("file"), F.lit(-1).cast("bigint").alias("row")),
    )
    upd = updates.withColumn(
        "file_order",
        F.struct(F.lit(1).alias("batch"), F.col("file_order.file").alias("file"),
                 F.col("file_order.row").alias("row")),
    )
    return latest_rows(cur.unionByName(upd), "ptcar_id")


def add_station_attributes(stops: DataFrame, stations_current: DataFrame,
                           station_col: str = "ptcar_no", next_col: str | None = "next_ptcar_id",
                           attributes: dict[str, str] | None = None,
                           max_broadcast_rows: int | None = None) -> DataFrame:
    """Attach class, name and coordinates of the stop's station and of the next stop's station.

    Two left lookups against a size-checked broadcast of the dimension: the
    stop rows are not shuffled, and the row count never changes.
    """
    attributes = attributes or STATION_ATTRIBUTES
    dim = stations_current.select(
        "ptcar_id", *[F.col(src).alias(out) for out, src in attributes.items()]
    )
    dim = broadcast_small(dim) if max_broadcast_rows is None else broadcast_small(dim, max_broadcast_rows)
    here = dim.withColumnRenamed("ptcar_id", "_st_id")
    nxt = dim.select(
        F.col("ptcar_id").alias("_nx_id"),
        *[F.col(c).alias(f"next_{c}") for c in attributes],
    )
    out = stops.join(here, stops[station_col] == here["_st_id"], "left").drop("_st_id")
    if next_col is not None:
        out = out.join(nxt, out[next_col] == nxt["_nx_id"], "left").drop("_nx_id")
    return out


def unknown_stations(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids of the feed with no row in the dimension, with usage counts."""
    known = broadcast_small(stations.select(F.col("ptcar_id").alias("ptcar_no")).distinct())
    missing = stops.join(known, "ptcar_no", "left_anti")
    return missing.groupBy("ptcar_no").agg(
        F.count_distinct("record_id").alias("rows"),
        F.count_distinct("source_file", "datdep", "train_no").alias("journeys"),
        F.count_distinct("source_file").alias("batches"),
    )


def station_name_mismatch(stops: DataFrame, stations_current: DataFrame) -> DataFrame:
    """Feed names that differ from the dimension name beyond case and outer white space.

    ``stops`` must hold one row per record (see ``distinct_records``).
    """
    feed = (
        stops.where(F.col("ptcar_lg_nm_nl").isNotNull())
        .select("record_id", "ptcar_no", F.lower(strip_space("ptcar_lg_nm_nl")).alias("feed_name"))
    )
    dim = broadcast_small(
        stations_current.select(
            F.col("ptcar_id").alias("ptcar_no"),
            F.lower(strip_space("complete_name_in_dutch")).alias("dimension_name"),
        )
    )
    joined = feed.join(dim, "ptcar_no")
    # ``stops`` holds one row per record, so counting rows counts distinct records.
    return (
        joined.where(~F.col("feed_name").eqNullSafe(F.col("dimension_name")))
        .groupBy("ptcar_no", "feed_name", "dimension_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
