"""Hourly weather: site matching, a dense hourly grid, gap filling and stop lookups.

Stations are matched to observation sites with a radius search on a 3-D grid
(an equi-join on grid cells, not a cross product), observations are put on a
complete hourly grid in one aggregation, gaps are filled per site, and stops
look the weather up by (site, hour).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.geo import haversine_km, unit_vector_cell
from railpulse.functions.timeparse import floor_hour
from railpulse.operators.ranking import broadcast_small, small_table
from railpulse.sources.schemas import WEATHER_MEASURES

# Default period of the feed, inclusive whole hours.
DEFAULT_START = "2022-01-01 00:00:00"
DEFAULT_END = "2022-06-30 23:00:00"
# Stations further than this from every site get no weather.
DEFAULT_RADIUS_KM = 35.0
# Measures carried forward over gaps, and measures whose gaps mean zero.
FORWARD_FILLED = ("prcp", "coco", "wpgt")
ZERO_FILLED = ("snow",)


def ntz(ts) -> F.Column:
    """A zone-less timestamp literal from ``'yyyy-MM-dd HH:mm:ss'`` text or a column."""
    return F.lit(ts).cast("timestamp_ntz") if isinstance(ts, str) else ts


def arrival_time_bounds(stops: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Per batch, the first and last real arrival, each floored to its hour."""
    return (
        stops.where(F.col("real_arr").isNotNull())
        .groupBy(batch_col)
        .agg(F.min("real_arr").alias("_lo"), F.max("real_arr").alias("_hi"))
        .select(batch_col, floor_hour("_lo").alias("start_hour"), floor_hour("_hi").alias("end_hour"))
    )


def nearest_sites(stations_current: DataFrame, sites: DataFrame,
                  radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Nearest site within ``radius_km`` of each station with coordinates; ties to the lower site id.

    Stations and sites are placed on a cubic grid of ``radius_km`` cells; a
    station only meets sites in its own and the 26 adjacent cells, so the
    work grows with stations times nearby sites, not with all pairs.
    """
    located = stations_current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sx, sy, sz = unit_vector_cell("latitude", "longitude", radius_km)
    offsets = F.array(*[
        F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
        for a, b, c in itertools.product((-1, 0, 1), repeat=3)
    ])
    probes = located.select(
        "ptcar_id",
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        (sx).alias("_x"), (sy).alias("_y"), (sz).alias("_z"),
    ).select("*", F.explode(offsets).alias("_o")).select(
        "ptcar_id", "_lat", "_lon",
        (F.col("_x") + F.col("_o.dx")).alias("cx"),
        (F.col("_y") + F.col("_o.dy")).alias("cy"),
        (F.col("_z") + F.col("_o.dz")).alias("cz"),
    )
    gx, gy, gz = unit_vector_cell("latitude", "longitude", radius_km)
    cells = sites.select(
        "site_id", F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"),
        gx.alias("cx"), gy.alias("cy"), gz.alias("cz"),
    )
    pairs = probes.join(cells, ["cx", "cy", "cz"]).withColumn(
        "distance_km", haversine_km("_lat", "_lon", "_slat", "_slon")
    ).where(F.col("distance_km") <= radius_km)
    best = pairs.groupBy("ptcar_id").agg(
        F.min(F.struct("distance_km", "site_id")).alias("_best")
    )
    return (
        located.select("ptcar_id")
        .join(best, "ptcar_id", "left")
        .select("ptcar_id", F.col("_best.site_id").alias("site_id"),
                F.col("_best.distance_km").alias("distance_km"))
    )


def densify_hourly(hourly: DataFrame, sites: DataFrame, start: str = DEFAULT_START,
                   end: str = DEFAULT_END, measures=WEATHER_MEASURES) -> DataFrame:
    """Every site and whole hour from ``start`` to ``end``; later corrections win.

    Grid rows and observations are unioned and reduced in one aggregation by
    (site, hour): the observation latest in file order wins and an hour
    without one keeps the grid row's nulls (``observed`` false).  Only one
    shuffle, with map-side reduction of repeated observations.
    """
    lo, hi = ntz(start), ntz(end)
    grid = sites.select(
        "site_id",
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("time"),
    ).select(
        "site_id", "time",
        F.lit(True).alias("_grid"),
        F.struct(F.lit(0).alias("k"), F.lit("").alias("file"), F.lit(-1).cast("bigint").alias("row")).alias("_ord"),
        F.struct(*[F.lit(None).cast("double").alias(m) for m in measures],
                 F.lit(False).alias("observed")).alias("_v"),
    )
    obs = hourly.where(F.col("time").between(lo, hi)).select(
        "site_id", "time",
        F.lit(False).alias("_grid"),
        F.struct(F.lit(1).alias("k"), F.col("file_order.file").alias("file"),
                 F.col("file_order.row").alias("row")).alias("_ord"),
        F.struct(*[F.col(m) for m in measures], F.lit(True).alias("observed")).alias("_v"),
    )
    merged = grid.unionByName(obs).groupBy("site_id", "time").agg(
        F.max("_grid").alias("_on_grid"), F.max_by("_v", "_ord").alias("_v")
    )
    return merged.where("_on_grid").select(
        "site_id", "time", *[F.col(f"_v.{m}").alias(m) for m in measures], F.col("_v.observed").alias("observed")
    )


def forward_fill(grid: DataFrame, measures=FORWARD_FILLED, zero_measures=ZERO_FILLED,
                 key: str = "site_id", order: str = "time") -> DataFrame:
    """Carry the latest earlier non-null value forward per site; zero the ``zero_measures``.

    One window per site ordered by time: values never cross sites and leading
    gaps stay null.  A site's window is one series, bounded by the period's
    hours, however many sites there are.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cols = {m: F.last(m, ignorenulls=True).over(w) for m in measures}
    cols.update({m: F.coalesce(F.col(m), F.lit(0.0)) for m in zero_measures})
    return grid.withColumns(cols)


def attach_weather(stops: DataFrame, site_map: DataFrame, filled: DataFrame,
                   measures=WEATHER_MEASURES, stop_time_zone: str | None = None) -> DataFrame:
    """Weather at the stop's site and hour, and at the next stop's site at its planned arrival hour.

    The current hour is the real arrival, else the real departure, floored;
    the next hour is the next stop's planned arrival, floored.  By default
    stop times and weather times are matched as they stand; with
    ``stop_time_zone`` (e.g. ``'Europe/Brussels'``) local stop times are
    converted to UTC first, for observation tables kept in UTC.
    """
    def to_weather_clock(c):
        if stop_time_zone is None:
            return c
        return F.convert_timezone(F.lit(stop_time_zone), F.lit("UTC"), c)

    sites = broadcast_small(site_map.select("ptcar_id", "site_id").where(F.col("site_id").isNotNull()))
    here = sites.select(F.col("ptcar_id").alias("_p"), F.col("site_id").alias("_site"))
    nxt = sites.select(F.col("ptcar_id").alias("_np"), F.col("site_id").alias("_nsite"))
    s = (
        stops.join(here, stops["ptcar_no"] == here["_p"], "left").drop("_p")
        .join(nxt, F.col("next_ptcar_id") == nxt["_np"], "left").drop("_np")
        .withColumns({
            "_hour": floor_hour(to_weather_clock(F.coalesce("real_arr", "real_dep"))),
            "_nhour": floor_hour(to_weather_clock(F.col("next_planned_arr"))),
        })
    )
    # The filled grid of the sites in use is written once; when it is small
    # enough it is broadcast and the stop rows are not shuffled at all,
    # otherwise both lookups are shuffle joins on (site, hour).
    used = filled.join(sites.select("site_id").distinct(), "site_id", "left_semi")
    filled = small_table(used.select("site_id", "time", *measures), "weather-grid")
    cur = filled.select(
        F.col("site_id").alias("_site"), F.col("time").alias("_hour"), *[F.col(m) for m in measures]
    )
    nxw = filled.select(
        F.col("site_id").alias("_nsite"), F.col("time").alias("_nhour"),
        *[F.col(m).alias(f"{m}_next") for m in measures],
    )
    return (
        s.join(cur, ["_site", "_hour"], "left")
        .join(nxw, ["_nsite", "_nhour"], "left")
        .drop("_site", "_hour", "_nsite", "_nhour")
    )
