"""Queries over routes: statistics, validation, the route registry and catalogues."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.timeparse import parse_service_date, year_month
from railpulse.operators.journeys import JOURNEY_KEYS, journey_table, sequence_stops
from railpulse.operators.routes import (
    new_routes,
    route_catalog as route_catalog_op,
    route_stats as route_stats_op,
    route_variants_by_relation as route_variants_op,
    update_route_registry as update_registry_op,
)
from railpulse.plans import common
from railpulse.session import materialize


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and route: journeys, highest stop number and shortest planned leg."""
    seq = common.sequenced(spark, data_dir)
    journeys = journey_table(seq, extra_aggs={"min_leg_min": F.min("planned_leg_min")})
    return route_stats_op(journeys).select(
        "source_file", "stop_sequence", "journeys", "max_stop_number", "min_leg_min"
    )


def remove_invalid_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop rows of journeys whose route is valid in their batch."""
    return common.valid_stops(spark, data_dir).select(
        "record_id", "source_file", "datdep", "train_no", "ptcar_no"
    )


def _feed_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = sequence_stops(common.feed(spark, data_dir), next_cols={})
    return journey_table(seq)


def extended_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = common.route_registry(spark, data_dir)
    return update_registry_op(registry, _feed_journeys(spark, data_dir))


def update_route_registry(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Store the registry, append every new stop sequence of the feed to it, and read it back.

    A folder without a registry starts with the given one.  Stored rows are never rewritten: new routes are appended as new files.
    """
    from railpulse.session import work_path
    from railpulse.sources.schemas import ROUTE_REGISTRY_SCHEMA

    registry_dir = registry_dir or work_path(spark, "route-registry")
    try:
        spark.read.parquet(registry_dir)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        common.route_registry(spark, data_dir).write.mode("append").parquet(registry_dir)
    stored = spark.read.schema(ROUTE_REGISTRY_SCHEMA).parquet(registry_dir)
    new_routes(stored, _feed_journeys(spark, data_dir)).write.mode("append").parquet(registry_dir)
    return spark.read.schema(ROUTE_REGISTRY_SCHEMA).parquet(registry_dir)


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry route with its length and how often, in how many files and relations it runs."""
    seq = sequence_stops(common.feed(spark, data_dir), next_cols={})
    journeys = journey_table(seq)
    registry = update_route_registry(spark, data_dir)
    return route_catalog_op(registry, journeys, seq.select(*JOURNEY_KEYS, "relation"))


def route_variants_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation: journeys, distinct stop sequences and the commonest sequence's share."""
    seq = sequence_stops(common.feed(spark, data_dir), next_cols={})
    journeys = journey_table(
        seq, extra_aggs={"relation": F.min_by("relation", "stop_number")}
    )
    return route_variants_op(journeys).select("relation", "journeys", "routes", "top_share")


def valid_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and consecutive station pair of valid routes: legs run, mean planned minutes, median delay ahead."""
    from railpulse.operators.delays import attach_next_station_median, station_medians

    valid = materialize(
        common.valid_stops(spark, data_dir).select(
            "source_file", "ptcar_no", "next_ptcar_id", "delay_arr", "planned_leg_min"
        ),
        spark, "valid-stops",
    )
    stops = attach_next_station_median(valid, station_medians(valid)).where(F.col("next_ptcar_id").isNotNull())
    return stops.groupBy(
        "source_file", F.col("ptcar_no").alias("from_ptcar"), F.col("next_ptcar_id").alias("to_ptcar")
    ).agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg("planned_leg_min").alias("avg_planned_min"),
        F.max("median_delay_next_station").alias("median_delay_ahead"),
    )


def route_punctuality_ranking(spark: SparkSession, data_dir: str, threshold_s: int = 360,
                              min_journeys: int = 5) -> DataFrame:
    """Routes of each service month ranked by their share of final arrivals under ``threshold_s`` seconds late.

    Routes with fewer than ``min_journeys`` measured journeys in a month are left out; equal shares
    have one rank.  Ranks come from the number of routes at each share, so no task sees all routes.
    """
    seq = sequence_stops(common.feed(spark, data_dir), next_cols={})
    last_delay = F.max(F.when(F.col("remaining_stops") == 0, F.col("delay_arr")))
    journeys = journey_table(seq, extra_aggs={"final_delay": last_delay}).withColumn(
        "month", year_month(parse_service_date("datdep"))
    ).where("final_delay IS NOT NULL AND month IS NOT NULL")
    shares = materialize(journeys.groupBy("month", "stop_sequence").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if(F.col("final_delay") < threshold_s).alias("on_time")
    ).where(F.col("journeys") >= min_journeys).withColumn(
        "punctuality", F.lit(100.0) * F.col("on_time") / F.col("journeys")), spark, "route-punctuality")
    better = Window.partitionBy("month").orderBy(F.desc("punctuality")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = shares.groupBy("month", "punctuality").agg(F.count(F.lit(1)).alias("routes")).select(
        "month", "punctuality", (F.coalesce(F.sum("routes").over(better), F.lit(0)) + 1).cast("int").alias("rank"))
    return shares.join(ranks, ["month", "punctuality"]).select(
        "month", "rank", "stop_sequence", "journeys", "on_time", "punctuality")
