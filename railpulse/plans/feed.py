"""Feed ingest and quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from railpulse.operators.ingest import ingest_batches, read_clean, resume_ingest
from railpulse.operators.journeys import journey_table, number_journeys, sequence_stops
from railpulse.operators.quality import (
    enforce_rules,
    missing_measurements,
    profile,
    redelivery_report,
    rule_flags,
    rule_report,
)
from railpulse.plans import common
from railpulse.session import materialize, work_path
from railpulse.sources.sinks import write_csv

# What each rule does when it fails while checking a feed.
DEFAULT_RULE_POLICY = {
    "bad_service_day": "quarantine",
    "bad_date": "quarantine",
    "bad_time": "quarantine",
    "missing_first_arrival": "report",
    "delay_mismatch": "report",
}


def ingest_stop_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated stop table written per feed file; unreadable rows quarantined."""
    out_dir = out_dir or work_path(spark, "stop-ingest")
    ingest_batches(common.feed(spark, data_dir), out_dir)
    return read_clean(spark, out_dir)


def resume_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       interrupt_after: int | None = 2) -> DataFrame:
    """Resumable ingest: an interrupted run, a resumed run and an idle rerun give one full run's state."""
    out_dir = out_dir or work_path(spark, "stop-ingest-resumable")
    feed = common.feed(spark, data_dir)
    if interrupt_after is not None:
        resume_ingest(feed, out_dir, stop_after=interrupt_after)
    resume_ingest(feed, out_dir)
    log = resume_ingest(feed, out_dir)
    return log.select("source_file", "rows_read", "rows_written", "rows_quarantined")


def validate_feed_batches(spark: SparkSession, data_dir: str,
                          policy: dict[str, str] | None = None) -> DataFrame:
    """Rows failing each schema rule per feed file, before processing."""
    seq = sequence_stops(common.feed(spark, data_dir), next_cols={})
    # Only rows that break a rule are kept, once, for both the quarantine and the report.
    broken = rule_flags(seq).select("source_file", "record_id", "failed_rules").where(F.size("failed_rules") > 0)
    flagged = materialize(broken, spark, "feed-rule-flags")
    _, held = enforce_rules(flagged, policy or DEFAULT_RULE_POLICY)
    held.select("source_file", "record_id", "failed_rules").write.parquet(work_path(spark, "feed-rule-quarantine"))
    return rule_report(flagged).select("source_file", "rule", "failing", "example_record")


def duplicate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: redelivered records and whether every repeat is an exact copy."""
    return redelivery_report(common.feed(spark, data_dir)).select(
        "source_file", "rows", "distinct_records", "repeated_rows", "conflicting_ids"
    )


def missing_measurement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: stops missing real times, delays or names."""
    return missing_measurements(common.records(spark, data_dir)).select(
        "source_file", "stops", "missing_arr", "missing_dep", "missing_name"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every column of the stored feed."""
    return profile(common.feed(spark, data_dir))


SAMPLE_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("source_file", StringType()),
    StructField("journey_id", LongType()),
    StructField("stop_number", IntegerType()),
])


def sample_first_rows(spark: SparkSession, data_dir: str, n: int = 50_000,
                      out_dir: str | None = None) -> DataFrame:
    """First ``n`` stop rows by file, journey number and stop number, written as delimited text."""
    seq = sequence_stops(common.feed(spark, data_dir), next_cols={})
    ids = number_journeys(journey_table(seq)).select("source_file", "datdep", "train_no", "journey_id")
    rows = seq.join(ids, ["source_file", "datdep", "train_no"]).select(
        "record_id", "source_file", "journey_id", "stop_number"
    )
    sample = rows.orderBy("source_file", "journey_id", "stop_number").limit(n)
    out_dir = out_dir or work_path(spark, "stop-sample")
    write_csv(sample.coalesce(1), out_dir)
    return spark.read.option("header", True).schema(SAMPLE_SCHEMA).csv(out_dir)
