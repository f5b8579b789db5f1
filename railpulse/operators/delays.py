"""Delay statistics per station, month, relation and weather band.

All groupings aggregate map-side before the exchange; the exact median keeps
a value-count map per group (delays are whole seconds, so the map stays small
even for a hub station that carries a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.ranking import small_table


def station_medians(stops: DataFrame, batch_col: str = "source_file",
                    station_col: str = "ptcar_no", value_col: str = "delay_arr") -> DataFrame:
    """Exact median of non-null ``value_col`` per batch and station; 0 when all are null."""
    return stops.groupBy(batch_col, station_col).agg(
        F.coalesce(F.median(value_col).cast("double"), F.lit(0.0)).alias("median_delay_arr")
    )


def attach_next_station_median(stops: DataFrame, medians: DataFrame, batch_col: str = "source_file",
                               next_col: str = "next_ptcar_id") -> DataFrame:
    """Add ``median_delay_next_station``: the next station's median in the same batch; null at the last stop."""
    m = small_table(
        medians.select(
            F.col(batch_col).alias("_mb"),
            F.col("ptcar_no").alias("_mp"),
            F.col("median_delay_arr").alias("median_delay_next_station"),
        ),
        "station-medians",
    )
    cond = (stops[batch_col] == m["_mb"]) & (stops[next_col] == m["_mp"])
    return stops.join(m, cond, "left").drop("_mb", "_mp")


def refit_next_station_medians(stops: DataFrame, fitted_on: DataFrame, scope: list[str]) -> tuple[DataFrame, DataFrame]:
    """``stops`` with ``median_delay_next_station`` taken from the rows of ``fitted_on`` alone, and these medians.

    Both frames hold first-stage features. Medians are kept apart by ``scope`` (for example the feed
    file). A next station without arrivals in ``fitted_on`` gets 0, the last stop of a journey null.
    """
    medians = small_table(fitted_on.groupBy(*scope, F.col("ptcar_id").alias("next_stop_encoded")).agg(
        F.coalesce(F.median("delay_arr").cast("double"), F.lit(0.0)).alias("median_delay_next_station")), "fitted-medians")
    filled = F.when(F.col("next_stop_encoded").isNotNull(), F.coalesce("median_delay_next_station", F.lit(0.0)))
    return stops.drop("median_delay_next_station").join(medians, [*scope, "next_stop_encoded"], "left").withColumn(
        "median_delay_next_station", filled), medians


def on_time_share(arrivals: DataFrame, group_cols: list, threshold_s: int = 360) -> DataFrame:
    """Arrivals, on-time arrivals (delay below ``threshold_s``) and their percentage per group."""
    return (
        arrivals.where(F.col("delay_arr").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count(F.when(F.col("delay_arr") < threshold_s, 1)).alias("on_time"),
        )
        .withColumn("punctuality", F.lit(100.0) * F.col("on_time") / F.col("arrivals"))
    )


def precipitation_band(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), "unknown")
        .when(c <= 0, "none")
        .when(c <= 1, "light")
        .otherwise("heavy")
    )


def temperature_band(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), "unknown")
        .when(c < 0, "below_0")
        .when(c < 10, "0_to_10")
        .when(c < 20, "10_to_20")
        .otherwise("above_20")
    )
