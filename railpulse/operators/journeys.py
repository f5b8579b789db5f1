"""Journeys: stops sharing a service day and train number in one feed file.

A journey's stops are ordered by the feed's record number; redelivered copies
of a record count once.  All journey-level work shares one hash partitioning
on the journey key, so numbering stops, looking ahead to the next stop and
collecting the route cost a single shuffle of the stop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.timeparse import (
    combine_date_time,
    minutes_between,
    parse_service_date,
)
from railpulse.operators.ranking import two_phase_index

JOURNEY_KEYS = ["source_file", "datdep", "train_no"]
ORDER_COL = "record_id"

# Train numbers per ranking bucket of one service day.
TRAIN_BLOCK = 1000

# Next-stop columns attached by default: output name -> source column.
DEFAULT_NEXT = {"next_ptcar_id": "ptcar_no", "next_station_name": "ptcar_lg_nm_nl"}

# Timestamp columns built from the feed's date and time text.
STOP_TIMESTAMPS = {
    "planned_arr": ("planned_date_arr", "planned_time_arr"),
    "real_arr": ("real_date_arr", "real_time_arr"),
    "planned_dep": ("planned_date_dep", "planned_time_dep"),
    "real_dep": ("real_date_dep", "real_time_dep"),
}


def distinct_records(feed: DataFrame, key: str = ORDER_COL) -> DataFrame:
    """One row per record number; redelivered exact copies count once."""
    return feed.dropDuplicates([key])


def distinct_stops(feed: DataFrame, keys: list[str] | None = None, order_col: str = ORDER_COL) -> DataFrame:
    """One row per record, gathered by journey: copies of a record belong to the same journey."""
    keys = keys or JOURNEY_KEYS
    return feed.repartition(*keys).dropDuplicates([*keys, order_col])


def distinct_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """One whole row per ``key``, for rows that are needed with all their columns.

    Rows travel as one value each, which costs about half of ``dropDuplicates``; but all columns are read.
    """
    row = F.first(F.struct(*[c for c in rows.columns if c not in key])).alias("_row")
    return rows.groupBy(*key).agg(row).select(*[c if c in key else f"_row.{c}" for c in rows.columns])


def with_stop_times(df: DataFrame) -> DataFrame:
    """Add ``service_day`` and the four zone-less stop timestamps."""
    cols = {"service_day": parse_service_date("datdep")}
    cols.update({name: combine_date_time(d, t) for name, (d, t) in STOP_TIMESTAMPS.items()})
    return df.withColumns(cols)


def journey_window(keys=None, order_col: str = ORDER_COL):
    return Window.partitionBy(*(keys or JOURNEY_KEYS)).orderBy(order_col)


def sequence_stops(feed: DataFrame, keys: list[str] | None = None, order_col: str = ORDER_COL,
                   next_cols: dict[str, str] | None = None) -> DataFrame:
    """Drop repeated records and number each journey's stops.

    Adds ``stop_number`` (0-based), ``remaining_stops`` (0 at the last stop),
    ``n_stops`` and one ``lead`` column per ``next_cols`` entry (null at the
    last stop).  Copies of a record belong to the same journey, so the rows
    are shuffled once, by journey; dropping copies and all window columns share
    that partitioning and its sort, which needs no more memory for a record
    delivered a huge number of times.
    """
    keys = keys or JOURNEY_KEYS
    next_cols = DEFAULT_NEXT if next_cols is None else next_cols
    w = journey_window(keys, order_col)
    first_copies = distinct_stops(feed, keys, order_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {
        "stop_number": (F.row_number().over(w) - 1).cast("int"),
        "n_stops": F.count(F.lit(1)).over(whole).cast("int"),
    }
    cols.update({out: F.lead(src).over(w) for out, src in next_cols.items()})
    seq = first_copies.withColumns(cols)
    return seq.withColumn("remaining_stops", (F.col("n_stops") - 1 - F.col("stop_number")).cast("int"))


def with_planned_legs(seq: DataFrame, keys: list[str] | None = None,
                      order_col: str = ORDER_COL) -> DataFrame:
    """Add ``next_planned_arr`` and ``planned_leg_min`` (planned departure to next planned arrival)."""
    w = journey_window(keys, order_col)
    out = seq
    if "planned_arr" not in out.columns:
        out = with_stop_times(out)
    out = out.withColumn("next_planned_arr", F.lead("planned_arr").over(w))
    return out.withColumn("planned_leg_min", minutes_between("planned_dep", "next_planned_arr"))


def journey_table(seq: DataFrame, keys: list[str] | None = None,
                  extra_aggs: dict | None = None, with_names: bool = False, order_col: str = "stop_number") -> DataFrame:
    """One row per journey with its station list, ordered by ``order_col``, and stop count.

    Aggregating a frame already partitioned by the journey key reuses that
    partitioning, so this adds no shuffle after ``sequence_stops``.  With
    ``with_names`` the station names are collected too (``stop_names``).
    """
    keys = keys or JOURNEY_KEYS
    fields = [order_col, "ptcar_no"] + (["ptcar_lg_nm_nl"] if with_names else [])
    # sort_array compares values directly, where array_sort calls a function for each pair.
    stops = F.sort_array(F.collect_list(F.struct(*fields)))
    aggs = [F.count(F.lit(1)).cast("int").alias("stops")]
    for name, expr in (extra_aggs or {}).items():
        aggs.append(expr.alias(name))
    out = seq.groupBy(*keys).agg(stops.alias("_stops"), *aggs)
    cols = {"stop_sequence": F.transform("_stops", lambda x: x["ptcar_no"])}
    if with_names:
        cols["stop_names"] = F.transform("_stops", lambda x: x["ptcar_lg_nm_nl"])
    return out.withColumns(cols).drop("_stops")


def summarize_journeys(seq: DataFrame) -> DataFrame:
    """One row per journey: ends, stop count, planned duration, final and worst arrival delay.

    Expects the columns of ``sequence_stops`` and the planned timestamps.
    """
    last = F.col("remaining_stops") == 0
    first = F.col("stop_number") == 0
    j = seq.groupBy(*JOURNEY_KEYS).agg(
        F.max(F.when(first, F.col("ptcar_no"))).alias("first_ptcar"),
        F.max(F.when(last, F.col("ptcar_no"))).alias("last_ptcar"),
        F.count(F.lit(1)).cast("int").alias("stops"),
        F.max(F.when(first, F.col("planned_dep"))).alias("_start"),
        F.max(F.when(last, F.col("planned_arr"))).alias("_end"),
        F.max(F.when(last, F.col("delay_arr"))).alias("final_delay_arr"),
        F.max("delay_arr").alias("max_delay_arr"),
    )
    return j.withColumn("planned_minutes", minutes_between("_start", "_end")).select(
        *JOURNEY_KEYS, "first_ptcar", "last_ptcar", "stops", "planned_minutes",
        "final_delay_arr", "max_delay_arr",
    )


def number_journeys(journeys: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Add ``journey_id``: dense and 0-based within a batch, by service day then train number.

    Service days are compared as dates, not as text.  Each (batch, day,
    block of train numbers) is ranked in its own task and shifted by the
    journeys of earlier buckets, so even a day holding most journeys is
    spread over many tasks.
    """
    df = journeys
    if "service_day" not in df.columns:
        df = df.withColumn("service_day", parse_service_date("datdep"))
    df = df.withColumn("_train_block", F.floor(F.col("train_no") / TRAIN_BLOCK))
    return two_phase_index(
        df,
        partition_cols=[batch_col],
        bucket_cols=["service_day", "_train_block"],
        order_cols=["train_no", "datdep"],
        out="journey_id",
    ).drop("_train_block")


def route_strings(journeys: DataFrame) -> DataFrame:
    """Arrow-joined station ids and names (``'5->9->2'``); a missing name reads 'None'.

    Expects ``journey_table(..., with_names=True)``.  The strings live on the
    journey table rather than on every stop, which would grow quadratically
    with journey length.
    """
    return journeys.withColumns(
        {
            "route_ids": F.array_join(F.transform("stop_sequence", lambda x: x.cast("string")), "->"),
            "route_names": F.array_join("stop_names", "->", "None"),
        }
    )
