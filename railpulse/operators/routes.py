"""Routes: the exact ordered station list of a journey.

Many journeys share a route.  Route statistics are aggregated from the
journey table (one row per journey), with map-side partial aggregation, so a
route that carries a large share of all journeys does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.timeparse import parse_service_date
from railpulse.operators.journeys import JOURNEY_KEYS
from railpulse.operators.ranking import two_phase_index

# A valid route has at least this many stops.
MIN_ROUTE_STOPS = 7


def journey_validity(seq: DataFrame, keys: list[str] | None = None) -> dict:
    """Per-journey aggregates that decide route validity.

    ``seq`` must hold ``planned_leg_min`` and station ``latitude``/``longitude``.
    """
    return {
        "min_leg_min": F.min("planned_leg_min"),
        "missing_coords": F.max(
            (F.col("latitude").isNull() | F.col("longitude").isNull()).cast("int")
        ).cast("boolean"),
    }


def route_stats(journeys: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Per batch and route: journeys, highest stop number, shortest planned leg.

    ``journeys`` is one row per journey with ``stop_sequence``, ``stops`` and
    ``min_leg_min`` (and optionally ``missing_coords``).
    """
    aggs = [
        F.count(F.lit(1)).alias("journeys"),
        (F.max("stops") - 1).cast("int").alias("max_stop_number"),
        F.min("min_leg_min").alias("min_leg_min"),
    ]
    if "missing_coords" in journeys.columns:
        aggs.append(F.max(F.col("missing_coords").cast("int")).cast("boolean").alias("missing_coords"))
    return journeys.groupBy(batch_col, "stop_sequence").agg(*aggs)


def invalid_routes(stats: DataFrame, min_stops: int = MIN_ROUTE_STOPS) -> DataFrame:
    """Routes with a stop lacking coordinates, fewer than ``min_stops`` stops, or a negative leg.

    A leg of exactly 0 minutes is valid; null legs never make a route invalid.
    """
    bad = (F.col("max_stop_number") < (min_stops - 1)) | F.coalesce(F.col("min_leg_min") < 0, F.lit(False))
    if "missing_coords" in stats.columns:
        bad = bad | F.coalesce(F.col("missing_coords"), F.lit(False))
    return stats.where(bad)


def surviving_journeys(journeys: DataFrame, stats: DataFrame, batch_col: str = "source_file",
                       min_stops: int = MIN_ROUTE_STOPS) -> DataFrame:
    """Journeys whose route is valid in their batch: one bad journey removes its whole route."""
    bad = invalid_routes(stats, min_stops).select(batch_col, "stop_sequence")
    return journeys.join(bad, [batch_col, "stop_sequence"], "left_anti")


def new_routes(registry: DataFrame, journeys: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Every stop sequence not yet registered, numbered in first-seen order.

    A new route's first journey is the smallest (batch, service day, train
    number).  Ids continue after the registry's maximum.
    """
    j = journeys
    if "service_day" not in j.columns:
        j = j.withColumn("service_day", parse_service_date("datdep"))
    firsts = j.groupBy("stop_sequence").agg(
        F.min(F.struct(F.col(batch_col).alias("b"), F.col("service_day").alias("d"),
                       F.col("train_no").alias("t"), F.col("datdep").alias("x"))).alias("_first")
    )
    new = firsts.join(registry.select("stop_sequence"), "stop_sequence", "left_anti").select(
        "stop_sequence",
        F.col("_first.b").alias("first_seen_batch"),
        F.col("_first.d").alias("_day"),
        F.col("_first.t").alias("_train"),
        F.col("_first.x").alias("_datdep"),
    )
    next_id = registry.select(F.coalesce(F.max("route_id") + 1, F.lit(0))).scalar()
    numbered = two_phase_index(
        new.withColumn("_block", F.floor(F.col("_train") / 1000)),
        partition_cols=[],
        bucket_cols=["first_seen_batch", "_day", "_block"],
        order_cols=["_train", "_datdep"],
        out="_pos",
    )
    return numbered.select(
        (next_id + F.col("_pos")).cast("bigint").alias("route_id"),
        "stop_sequence",
        "first_seen_batch",
    )


def update_route_registry(registry: DataFrame, journeys: DataFrame,
                          batch_col: str = "source_file") -> DataFrame:
    """The registry with its new routes; a second run over the same feed adds nothing."""
    return registry.select("route_id", "stop_sequence", "first_seen_batch").unionByName(
        new_routes(registry, journeys, batch_col))


def route_catalog(registry: DataFrame, journeys: DataFrame, relations: DataFrame,
                  keys: list[str] | None = None, batch_col: str = "source_file") -> DataFrame:
    """Per registry route: length, journeys running it, their batches and relations.

    ``relations`` holds the journey keys and ``relation`` for every stop row.
    """
    keys = keys or JOURNEY_KEYS
    per_route = journeys.groupBy("stop_sequence").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_distinct(batch_col).alias("batches"),
    )
    rel = (
        relations.where(F.col("relation").isNotNull())
        .select(*keys, "relation").distinct()
        .join(journeys.select(*keys, "stop_sequence"), keys)
        .select("stop_sequence", "relation").distinct()
        .groupBy("stop_sequence").agg(F.count(F.lit(1)).alias("relations"))
    )
    return (
        registry.join(per_route, "stop_sequence", "left")
        .join(rel, "stop_sequence", "left")
        .select(
            "route_id",
            F.size("stop_sequence").cast("int").alias("stops"),
            F.coalesce("journeys", F.lit(0)).cast("bigint").alias("journeys"),
            F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
            F.coalesce("relations", F.lit(0)).cast("bigint").alias("relations"),
        )
    )


def route_variants_by_relation(journeys: DataFrame) -> DataFrame:
    """Per relation: journeys, distinct routes and the share of the commonest route.

    ``journeys`` holds ``relation`` of each journey's first stop.
    """
    per_route = (
        journeys.where(F.col("relation").isNotNull())
        .groupBy("relation", "stop_sequence").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_route.groupBy("relation").agg(
        F.sum("n").alias("journeys"),
        F.count(F.lit(1)).alias("routes"),
        (F.max("n") / F.sum("n")).cast("double").alias("top_share"),
    )
