"""Hand-computed cases for the operators."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railpulse.functions.timeparse import clock_minutes, combine_date_time, minutes_between
from railpulse.operators.encoding import encode_categories
from railpulse.operators.journeys import journey_table, route_strings, sequence_stops, with_planned_legs
from railpulse.operators.metrics import regression_metrics
from railpulse.operators.ranking import drop_most_others, two_phase_index
from railpulse.operators.routes import route_stats, surviving_journeys, update_route_registry
from railpulse.operators.sequences import (
    assign_splits, attach_splits, journey_examples, minmax_bounds, padded_batches, scale_long,
)
from railpulse.operators.stations import current_stations
from railpulse.operators.training import fill_stop_times
from railpulse.operators.weather import forward_fill
from railpulse.sources.schemas import ROUTE_REGISTRY_SCHEMA
from tests.builders import feed_rows, straight_journey


def test_sequence_numbers_next_stop_and_route_string(spark):
    feed = feed_rows(spark, {1: straight_journey([5, 9, 2])})
    seq = sequence_stops(feed).orderBy("record_id").collect()
    assert [r.stop_number for r in seq] == [0, 1, 2]
    assert [r.remaining_stops for r in seq] == [2, 1, 0]
    assert [r.next_ptcar_id for r in seq] == [9, 2, None]
    routes = route_strings(journey_table(sequence_stops(feed), with_names=True)).first()
    assert routes.route_ids == "5->9->2"


def test_repeated_records_count_once(spark):
    feed = feed_rows(spark, {1: straight_journey([5, 9, 2])})
    doubled = feed.unionByName(feed.where("record_id = 2"))
    seq = sequence_stops(doubled).orderBy("record_id").collect()
    assert [r.stop_number for r in seq] == [0, 1, 2]


def test_route_ids_in_first_seen_order(spark):
    feed = feed_rows(spark, {1: straight_journey([1, 2, 3]), 2: straight_journey([3, 2, 1]),
                             3: straight_journey([1, 2, 3])})
    empty = spark.createDataFrame([], ROUTE_REGISTRY_SCHEMA)
    reg = update_route_registry(empty, journey_table(sequence_stops(feed)))
    ids = {tuple(r.stop_sequence): r.route_id for r in reg.collect()}
    assert ids == {(1, 2, 3): 0, (3, 2, 1): 1}
    again = update_route_registry(reg, journey_table(sequence_stops(feed)))
    assert again.count() == 2


def test_category_codes(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id int, v string")
    coded, _ = encode_categories(df, {"code": "v"})
    assert [r.code for r in coded.orderBy("id").collect()] == [1, 0, -1, 1]


def test_clock_and_leg_minutes(spark):
    df = spark.createDataFrame([("6:05:59", "31JAN2022", "23:58:00", "01FEB2022", "0:03:30")],
                               "t string, d1 string, t1 string, d2 string, t2 string")
    r = df.select(
        clock_minutes("t").alias("m"),
        minutes_between(combine_date_time("d1", "t1"), combine_date_time("d2", "t2")).alias("leg"),
    ).first()
    assert r.m == 365 and r.leg == 5.5


def _validity(spark, feed, stations_rows):
    seq = with_planned_legs(sequence_stops(feed))
    st = spark.createDataFrame(stations_rows, "ptcar_id long, latitude double, longitude double")
    seq = seq.join(st.withColumnRenamed("ptcar_id", "ptcar_no"), "ptcar_no", "left")
    j = journey_table(seq, extra_aggs={
        "min_leg_min": F.min("planned_leg_min"),
        "missing_coords": F.max((F.col("latitude").isNull()).cast("int")).cast("boolean"),
    })
    return surviving_journeys(j, route_stats(j))


def test_short_routes_are_removed(spark):
    feed = feed_rows(spark, {1: straight_journey(range(1, 7)), 2: straight_journey(range(11, 18))})
    st = [(i, 50.0, 4.0) for i in list(range(1, 7)) + list(range(11, 18))]
    assert [r.train_no for r in _validity(spark, feed, st).collect()] == [2]


@pytest.mark.parametrize("leg,survivors", [(-1, 0), (0, 2)])
def test_one_bad_journey_removes_its_route(spark, leg, survivors):
    good = straight_journey(range(1, 8))
    bad = list(good)
    # Stop 3 departs at 6:20 and stop 4 is planned ``leg`` minutes later.
    bad[3] = (4, "6:18:00", "6:20:00", 0)
    bad[4] = (5, f"6:{20 + leg:02d}:00", "6:25:00", 0)
    feed = feed_rows(spark, {1: good, 2: bad})
    st = [(i, 50.0, 4.0) for i in range(1, 8)]
    assert _validity(spark, feed, st).count() == survivors


def test_later_station_row_wins(spark):
    rows = spark.createDataFrame(
        [(7, "old", 1.0, ("f", 0)), (7, "new", None, ("f", 1)), (8, "x", 2.0, ("f", 2))],
        "ptcar_id long, complete_name_in_dutch string, latitude double, file_order struct<file:string,row:bigint>",
    )
    cur = {r.ptcar_id: r for r in current_stations(rows).collect()}
    assert cur[7].complete_name_in_dutch == "new" and cur[7].latitude is None and len(cur) == 2


def test_forward_fill_stays_within_a_site(spark):
    grid = spark.createDataFrame(
        [(1, 0, None), (1, 1, 2.0), (1, 2, None), (2, 0, None)],
        "site_id long, time int, prcp double",
    ).withColumns({"coco": F.lit(None).cast("double"), "wpgt": F.lit(None).cast("double"),
                   "snow": F.lit(None).cast("double")})
    out = {(r.site_id, r.time): r for r in forward_fill(grid).collect()}
    assert [out[(1, t)].prcp for t in range(3)] == [None, 2.0, 2.0]
    assert out[(2, 0)].prcp is None and out[(2, 0)].snow == 0.0


def test_time_fills(spark):
    df = spark.createDataFrame([(None, 365, None, None)],
                               "real_time_arr int, real_time_dep int, delay_arr int, delay_dep int")
    kept, quarantine = fill_stop_times(df)
    r = kept.first()
    assert (r.arrival_hour, r.arrival_minute, r.departure_hour, r.departure_minute) == (6, 5, 6, 5)
    assert (r.arrival_delay_seconds, r.departure_delay_seconds) == (0, -1)
    both = spark.createDataFrame([(None, None, 1, 1)], df.schema)
    assert fill_stop_times(both)[0].count() == 0 and fill_stop_times(both)[1].count() == 1


@pytest.mark.parametrize("n,sizes", [(10, (7, 1, 2)), (90, (62, 9, 19))])
def test_split_sizes(spark, n, sizes):
    keys = spark.createDataFrame([("f", i) for i in range(n)], "source_file string, journey_id long")
    counts = {r.split: r["count"] for r in assign_splits(keys, ["source_file", "journey_id"]).groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == sizes


def test_split_ignores_partitioning(spark):
    keys = spark.createDataFrame([("f", i) for i in range(200)], "source_file string, journey_id long")
    a = assign_splits(keys, ["source_file", "journey_id"]).collect()
    b = assign_splits(keys.repartition(7), ["source_file", "journey_id"]).collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("n", [1, 9, 200])
def test_rows_find_their_split_without_a_shuffle(spark, n):
    keys = ["source_file", "journey_id"]
    rows = spark.createDataFrame([(f"f{i % 3}", i, stop) for i in range(n) for stop in range(2)], "source_file string, journey_id long, stop int")
    splits = assign_splits(rows, keys).collect()
    found = attach_splits(rows, spark.createDataFrame(splits), keys)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == sorted((r.source_file, r.journey_id, stop, r.split) for r in splits for stop in range(2))


@pytest.mark.parametrize("max_words", [1, 1000])
def test_rows_with_a_kept_key_are_never_dropped(spark, max_words):
    rows = spark.range(20_000).selectExpr("concat('f', id % 7) AS file", "id AS train", "id * 2 AS value")
    kept = rows.where("train % 10 = 3").select("file", "train")
    found = drop_most_others(rows, kept, ["file", "train"], max_words)
    assert found.columns == rows.columns
    assert found.join(kept, ["file", "train"]).count() == kept.count() == 2000
    if max_words > 1:
        assert found.count() < 6000
    assert drop_most_others(rows, kept.limit(0), ["file", "train"]).count() == 0


def test_minmax_scaling(spark):
    train = spark.createDataFrame([(1, 10.0, 5.0), (2, 20.0, 5.0)], "record_id long, a double, c double")
    bounds = minmax_bounds(train, {"a": "a", "c": "c"})
    test = spark.createDataFrame([(3, 25.0, 7.0)], train.schema)
    out = {(r.record_id, r.column_name): r.scaled for r in scale_long(train.union(test), bounds, {"a": "a", "c": "c"}).collect()}
    assert out[(1, "a")] == 0 and out[(2, "a")] == 1 and out[(3, "a")] == 1.5
    assert out[(1, "c")] == 0 and out[(3, "c")] == 2


def test_examples_cut_range(spark):
    stops = spark.createDataFrame(
        [("f", j, s, float(s)) for j in range(40) for s in range(10 + j % 3)] + [("f", 99, s, 0.0) for s in range(9)],
        "source_file string, journey_id long, stop_number int, delay_arr double",
    )
    ex = journey_examples(stops, ["source_file", "journey_id"]).collect()
    assert 99 not in {r.journey_id for r in ex}
    for r in ex:
        assert 3 <= r.cut <= r.n_stops - 6
        assert r.targets == [float(s) for s in range(r.cut + 1, r.n_stops)]


def test_batches_longest_input_first(spark):
    ex = spark.createDataFrame(
        [("f", 0, "validation", 3, [1.0] * 5), ("f", 1, "validation", 5, [1.0] * 6), ("f", 2, "validation", 3, [1.0] * 5)],
        "source_file string, journey_id long, split string, input_stops int, targets array<float>",
    )
    out = padded_batches(ex, ["source_file", "journey_id"]).orderBy("order_in_batch").collect()
    assert [r.journey_id for r in out] == [1, 2, 0]
    assert {r.padded_input for r in out} == {5} and out[2].target_mask == [True] * 5 + [False]


def test_batch_positions_follow_key_order_across_blocks(spark):
    numbers = [0, 99_999, 100_000, 250_000, 1_000_000]
    ex = spark.createDataFrame([(f, n, "test", 3, [1.0] * 5) for f in "ba" for n in numbers],
                               "source_file string, journey_id long, split string, input_stops int, targets array<float>")
    out = padded_batches(ex.repartition(4), ["source_file", "journey_id"], batch_size=1).orderBy("batch_no").collect()
    assert [(r.source_file, r.journey_id) for r in out] == [(f, n) for f in "ab" for n in numbers]


def test_metrics_hand_computed(spark):
    rows = spark.createDataFrame([("t", 20.0, 25.0), ("t", 30.0, 25.0), ("c", 5.0, 4.0), ("c", 5.0, 6.0)],
                                 "split string, actual double, predicted double")
    m = {r.split: r for r in regression_metrics(rows, ["split"]).collect()}
    assert (m["t"].mae, m["t"].mse, m["t"].rmse, m["t"].r2) == (5.0, 25.0, 5.0, 0.0)
    assert m["c"].r2 is None


def test_two_phase_index_matches_a_global_rank(spark):
    df = spark.createDataFrame([(i % 5, (i * 37) % 101, i) for i in range(300)], "b int, o int, id int")
    got = {r.id: r.idx for r in two_phase_index(df.repartition(4), [], ["b"], ["o", "id"], out="idx").collect()}
    want = {r.id: r.idx for r in df.withColumn("idx", F.row_number().over(Window.orderBy("b", "o", "id")) - 1).collect()}
    assert got == want


def test_nearest_site_matches_brute_force(spark):
    from railpulse.functions.geo import haversine_km
    from railpulse.operators.weather import nearest_sites

    stations = spark.createDataFrame(
        [(i, 49.5 + (i * 7 % 23) / 10, 2.5 + (i * 11 % 37) / 10) for i in range(60)] + [(999, None, 4.0)],
        "ptcar_id long, latitude double, longitude double",
    )
    sites = spark.createDataFrame([(100 + k, 49.6 + k * 0.37 % 2.2, 2.6 + k * 0.53 % 3.6) for k in range(15)],
                                  "site_id long, latitude double, longitude double")
    got = {r.ptcar_id: (r.site_id, r.distance_km) for r in nearest_sites(stations, sites).collect()}
    pairs = stations.where("latitude is not null").crossJoin(sites.withColumnsRenamed({"latitude": "la", "longitude": "lo"}))
    pairs = pairs.withColumn("d", haversine_km("latitude", "longitude", "la", "lo")).where("d <= 35")
    best = pairs.groupBy("ptcar_id").agg(F.min(F.struct("d", "site_id")).alias("b")).collect()
    want = {r.ptcar_id: (r.b.site_id, r.b.d) for r in best}
    assert 999 not in got
    for pid, (site, d) in got.items():
        if pid in want:
            assert site == want[pid][0] and math.isclose(d, want[pid][1])
        else:
            assert site is None and d is None


def test_checked_projection_and_union(spark):
    from railpulse.operators.columns import project_columns, union_batches

    a = spark.createDataFrame([(1, "x")], "journey_id long, source_file string")
    b = spark.createDataFrame([(1, 5)], "journey_id long, extra int")
    with pytest.raises(KeyError):
        project_columns(a, drop=["nope"])
    u = union_batches(a, b)
    assert u.count() == 2 and set(u.columns) == {"journey_id", "source_file", "extra"}


def test_narrow_types(spark):
    from railpulse.operators.columns import narrow_types

    df = spark.createDataFrame([(1.0, 100000, 2.5), (3.0, 7, None)], "a double, b long, c double")
    types = dict(narrow_types(df).dtypes)
    assert types == {"a": "tinyint", "b": "int", "c": "double"}


def test_batch_name_and_padding(spark):
    from railpulse.functions.timeparse import batch_name, pad_to

    r = spark.createDataFrame([("/x/Data_raw_punctuality_202201.parquet", [1.0, 2.0])], "p string, a array<float>").select(
        batch_name("p", {"raw": "processed"}).alias("n"), pad_to("a", 4).alias("padded")
    ).first()
    assert r.n == "Data_processed_punctuality_202201" and r.padded == [1.0, 2.0, 0.0, 0.0]


def test_distinct_trains_sketch_is_exact_when_small(spark, sf001):
    from railpulse.plans import delays
    from railpulse.plans.common import feed
    from railpulse.functions.timeparse import parse_service_date, year_month

    approx = delays.distinct_trains_by_station(spark, sf001)
    exact = feed(spark, sf001).withColumn("month", year_month(parse_service_date("datdep"))).groupBy(
        "ptcar_no", "month").agg(F.count_distinct("train_no").alias("exact"))
    rows = approx.join(exact, ["ptcar_no", "month"]).collect()
    assert all(r.trains_approx == r.exact for r in rows if r.exact <= 100)
    assert sum(abs(r.trains_approx - r.exact) <= 0.05 * r.exact for r in rows) >= 0.95 * len(rows)


def test_delay_percentiles_rank_tolerance(spark, sf001):
    from collections import defaultdict

    from railpulse.plans import delays
    from railpulse.plans.common import records
    from railpulse.functions.timeparse import parse_service_date, year_month

    rows = records(spark, sf001).where("delay_arr is not null and relation is not null").select(
        "relation", year_month(parse_service_date("datdep")).alias("month"), "delay_arr").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.relation, r.month)].append(r.delay_arr)
    for r in delays.delay_percentiles_by_relation(spark, sf001).collect():
        vals = sorted(groups[(r.relation, r.month)])
        n = len(vals)
        assert r.arrivals == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_weather_lookup_with_stop_time_zone(spark):
    from railpulse.operators.weather import attach_weather

    stops = spark.createDataFrame(
        [(1, 10, None, "2022-07-01 10:30:00", None)],
        "record_id long, ptcar_no long, next_ptcar_id long, real_arr string, next_planned_arr string",
    ).select("record_id", "ptcar_no", "next_ptcar_id",
             F.col("real_arr").cast("timestamp_ntz").alias("real_arr"),
             F.lit(None).cast("timestamp_ntz").alias("real_dep"),
             F.col("next_planned_arr").cast("timestamp_ntz").alias("next_planned_arr"))
    site_map = spark.createDataFrame([(10, 1)], "ptcar_id long, site_id long")
    grid = spark.createDataFrame([(1, "2022-07-01 08:00:00", 1.0), (1, "2022-07-01 10:00:00", 2.0)],
                                 "site_id long, time string, temp double").withColumn("time", F.col("time").cast("timestamp_ntz"))
    same = attach_weather(stops, site_map, grid, measures=("temp",)).first()
    utc = attach_weather(stops, site_map, grid, measures=("temp",), stop_time_zone="Europe/Brussels").first()
    assert same.temp == 2.0 and utc.temp == 1.0


def test_weather_lookup_holds_only_sites_near_a_station(spark, monkeypatch):
    from railpulse.operators import weather

    stored = []

    def keep(table, name):
        stored.append(table)
        return table

    monkeypatch.setattr(weather, "small_table", keep)
    hour = F.lit("2022-07-01 08:00:00").cast("timestamp_ntz")
    stops = spark.range(1).select(F.lit(10).alias("ptcar_no"), F.lit(11).alias("next_ptcar_id"), hour.alias("real_arr"),
                                  hour.alias("real_dep"), hour.alias("next_planned_arr"))
    site_map = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "ptcar_id long, site_id long")
    grid = spark.range(1, 6).select(F.col("id").alias("site_id"), hour.alias("time"), F.col("id").cast("double").alias("temp"))
    found = weather.attach_weather(stops, site_map, grid, measures=("temp",)).first()
    assert (found.temp, found.temp_next) == (1.0, 2.0)
    assert sorted(r.site_id for r in stored[0].collect()) == [1, 2]


def test_padded_batch_metrics_weight_by_batch_size(spark):
    from railpulse.operators.metrics import padded_batch_metrics

    rows = spark.createDataFrame(
        [("f", 1, "t", 0, 10.0, 12.0, False), ("f", 1, "t", 0, 0.0, 0.0, True),
         ("f", 2, "t", 1, 20.0, 30.0, False), ("f", 3, "t", 1, 40.0, 40.0, False)],
        "source_file string, journey_id long, split string, batch_no long, actual double, predicted double, pad boolean",
    )
    m = padded_batch_metrics(rows, ["split"], ["batch_no"], is_padding="pad").first()
    # Batch 0: errors 2 and 0 (padding), one example; batch 1: errors 10 and 0, two examples.
    assert math.isclose(m.loss, (1 * 1.0 + 2 * 5.0) / 3)


def test_two_phase_index_with_null_buckets_and_partitions(spark):
    rows = [(None if i % 7 == 0 else i % 3, "f" if i % 2 else "g", (i * 13) % 17, i) for i in range(120)]
    df = spark.createDataFrame(rows, "b int, p string, o int, id int")
    got = {r.id: r.idx for r in two_phase_index(df.repartition(5), ["p"], ["b"], ["o", "id"], out="idx").collect()}
    w = Window.partitionBy("p").orderBy(F.col("b").asc_nulls_first(), "o", "id")
    want = {r.id: r.idx for r in df.withColumn("idx", F.row_number().over(w) - 1).collect()}
    assert got == want


def test_sequencing_ignores_partitioning_and_keeps_invariants(spark, sf0001):
    from railpulse.plans.common import feed

    raw = feed(spark, sf0001)
    a = sequence_stops(raw).select("record_id", "stop_number", "remaining_stops", "n_stops", "next_ptcar_id")
    b = sequence_stops(raw.repartition(7, "record_id")).select(*a.columns)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where(F.col("stop_number") + F.col("remaining_stops") != F.col("n_stops") - 1).count() == 0
    assert a.count() == raw.select("record_id").distinct().count()


def test_clock_parsing_against_a_plain_parser(spark):
    import random
    import re

    rng = random.Random(7)
    texts = [f"{rng.randint(0, 25)}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}" for _ in range(300)]
    # Made-up malformed clock texts for the test.
    texts += ["7:5:00", " 6:05:00", "06:05", "", "ab:cd:ef", "006:05:00", None]

    def plain(t):
        m = re.fullmatch(r"(\d{1,2}):(\d{2}):(\d{2})", t) if t is not None else None
        if not m:
            return None
        h, mi, s = map(int, m.groups())
        return h * 60 + mi if h < 24 and mi < 60 and s < 60 else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", clock_minutes("t").alias("m")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_date_time_parsing_against_a_plain_parser(spark):
    import datetime as dt
    import random
    import re

    months = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
    rng = random.Random(11)
    pairs = []
    for _ in range(300):
        day = rng.randint(1, 31)
        mon = rng.choice(months)
        mon = mon if rng.random() < 0.7 else mon.lower()
        d = f"{day:02d}{mon}2022" if rng.random() < 0.5 else f"{day}{mon}2022"
        t = f"{rng.randint(0, 23)}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}"
        pairs.append((d, t))
    # Made-up unreadable values for the test.
    pairs += [("30FEB2022", "6:00:00"), ("01XYZ2022", "6:00:00"), (None, "6:00:00"), ("01JAN2022", None)]

    def plain(d, t):
        if d is None or t is None:
            return None
        m = re.fullmatch(r"(\d{1,2})([A-Za-z]{3})(\d{4})", d)
        c = re.fullmatch(r"(\d{1,2}):(\d{2}):(\d{2})", t)
        if not m or not c or m.group(2).upper() not in months:
            return None
        try:
            return dt.datetime(int(m.group(3)), months.index(m.group(2).upper()) + 1, int(m.group(1)),
                               *map(int, c.groups()))
        except ValueError:
            return None

    df = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(pairs)], "i int, d string, t string")
    got = {r.i: r.ts for r in df.select("i", combine_date_time("d", "t").alias("ts")).collect()}
    assert got == {i: plain(d, t) for i, (d, t) in enumerate(pairs)}


def test_hourly_grid_applies_corrections_and_fills_missing_hours(spark):
    from railpulse.operators.weather import densify_hourly

    sites = spark.createDataFrame([(1,), (2,)], "site_id long")
    obs = spark.createDataFrame(
        [(1, "2022-01-01 00:00:00", 1.0, ("f", 0)), (1, "2022-01-01 00:00:00", 5.0, ("f", 9)),
         (1, "2022-01-01 02:00:00", 2.0, ("f", 1)), (1, "2022-01-01 05:00:00", 9.0, ("f", 2)),
         (3, "2022-01-01 01:00:00", 7.0, ("f", 3))],
        "site_id long, time string, temp double, file_order struct<file:string,row:bigint>",
    ).withColumn("time", F.col("time").cast("timestamp_ntz"))
    grid = densify_hourly(obs, sites, "2022-01-01 00:00:00", "2022-01-01 03:00:00", measures=("temp",))
    got = {(r.site_id, r.time.hour): (r.temp, r.observed) for r in grid.collect()}
    assert len(got) == 8
    assert got[(1, 0)] == (5.0, True) and got[(1, 1)] == (None, False) and got[(1, 2)] == (2.0, True)
    assert all(got[(2, h)] == (None, False) for h in range(4))


def test_station_medians_and_next_station_lookup(spark):
    from railpulse.operators.delays import attach_next_station_median, station_medians

    stops = spark.createDataFrame(
        [(1, "f", 9, 5, 1), (2, "f", 9, 5, 2), (3, "f", 9, 5, 3), (4, "f", 9, 5, 10), (5, "f", 9, 5, None),
         (6, "f", 8, None, None), (7, "f", 5, 9, 4)],
        "record_id long, source_file string, ptcar_no long, next_ptcar_id long, delay_arr int",
    )
    medians = {r.ptcar_no: r.median_delay_arr for r in station_medians(stops).collect()}
    assert medians == {9: 2.5, 8: 0.0, 5: 4.0}
    out = {r.record_id: r.median_delay_next_station for r in attach_next_station_median(stops, station_medians(stops)).collect()}
    assert out[1] == 4.0 and out[6] is None and out[7] == 2.5


def test_examples_keep_input_feature_rows(spark):
    stops = spark.createDataFrame(
        [("f", 1, s, float(s * 10), float(s), float(-s)) for s in range(12)],
        "source_file string, journey_id long, stop_number int, delay_arr double, a double, b double",
    )
    ex = journey_examples(stops, ["source_file", "journey_id"], feature_cols=["a", "b"]).first()
    assert len(ex.inputs) == ex.cut and ex.inputs[0] == [0.0, -0.0]
    assert ex.inputs[-1] == [float(ex.cut - 1), float(-(ex.cut - 1))]
    assert ex.last_input_delay == float((ex.cut - 1) * 10)
    assert len(ex.targets) == ex.n_stops - ex.cut - 1


def test_great_circle_distance(spark):
    from railpulse.functions.geo import haversine_km

    # One degree of latitude on a 6371 km sphere, and a point to itself.
    r = spark.range(1).select(
        haversine_km(F.lit(50.0), F.lit(4.0), F.lit(51.0), F.lit(4.0)).alias("deg"),
        haversine_km(F.lit(50.0), F.lit(4.0), F.lit(50.0), F.lit(4.0)).alias("zero"),
    ).first()
    assert math.isclose(r.deg, 6371.0 * math.pi / 180, rel_tol=1e-12) and r.zero == 0.0


def test_merging_updates_equals_one_pass_over_all_rows(spark):
    from railpulse.operators.stations import merge_station_updates

    schema = ("ptcar_id long, classification_en string, complete_name_in_dutch string, latitude double, "
              "longitude double, file_order struct<file:string,row:bigint>")
    old = spark.createDataFrame([(1, "Station", "A", 50.0, 4.0, ("a", 0)), (2, "Junction", "B", 51.0, 4.5, ("a", 1)),
                                 (1, "Station", "A2", 50.1, 4.0, ("a", 2))], schema)
    new = spark.createDataFrame([(2, None, "B new", None, 4.6, ("b", 0)), (3, "Stop", "C", 49.0, 5.0, ("b", 1))], schema)
    step = merge_station_updates(current_stations(old), new)
    once = current_stations(old.unionByName(new))
    cols = ["ptcar_id", "classification_en", "complete_name_in_dutch", "latitude", "longitude"]
    assert sorted(step.select(*cols).collect()) == sorted(once.select(*cols).collect())
    assert {r.ptcar_id: r.complete_name_in_dutch for r in step.collect()} == {1: "A2", 2: "B new", 3: "C"}


def test_registry_extends_after_its_highest_id(spark):
    feed = feed_rows(spark, {9: straight_journey([4, 5]), 8: straight_journey([1, 2, 3]),
                             7: straight_journey([6, 7])})
    registry = spark.createDataFrame([(0, [1, 2, 3], "old"), (5, [9, 9], "old")], ROUTE_REGISTRY_SCHEMA)
    out = {tuple(r.stop_sequence): (r.route_id, r.first_seen_batch)
           for r in update_route_registry(registry, journey_table(sequence_stops(feed))).collect()}
    # New routes follow train-number order within the day: train 7 first, then train 9.
    assert out == {(1, 2, 3): (0, "old"), (9, 9): (5, "old"),
                   (6, 7): (6, "punctuality_raw_2022_01"), (4, 5): (7, "punctuality_raw_2022_01")}


def test_codes_are_per_file_in_code_point_order(spark):
    df = spark.createDataFrame(
        [(1, "f1", "a"), (2, "f1", "B"), (3, "f1", " a"), (4, "f2", "a"), (5, "f2", None)],
        "id int, source_file string, v string",
    )
    coded, dictionaries = encode_categories(df, {"code": "v"}, ["source_file"])
    assert {r.id: r.code for r in coded.collect()} == {1: 2, 2: 1, 3: 0, 4: 0, 5: -1}
    assert dictionaries.count() == 4


def test_late_delivered_journeys_months(spark, tmp_path):
    from railpulse.plans.journeys import late_delivered_journeys

    on_time = feed_rows(spark, {1: straight_journey([1, 2])}, source_file="punctuality_raw_2022_02", day="03FEB2022")
    late = feed_rows(spark, {2: straight_journey([3, 4, 5])}, source_file="punctuality_raw_2022_02",
                     day="28JAN2022", start_record=10)
    (on_time.unionByName(late)).write.parquet(str(tmp_path / "stop_events.parquet"))
    rows = late_delivered_journeys(spark, str(tmp_path)).collect()
    assert [(r.train_no, r.service_month, r.months_late, r.stops) for r in rows] == [(2, "2022-01", 1, 3)]


def test_negative_leg_journeys_on_a_made_up_feed(spark, tmp_path):
    from railpulse.plans.journeys import negative_leg_journeys

    bad = straight_journey([1, 2, 3, 4])
    # Stop 1 departs at 6:08 but stop 2 is planned at 6:05: a backwards leg from stop 1.
    bad[1] = (2, "6:06:00", "6:08:00", 0)
    bad[2] = (3, "6:05:00", "6:13:00", 0)
    feed = feed_rows(spark, {1: straight_journey([1, 2, 3, 4]), 2: bad})
    feed.write.parquet(str(tmp_path / "stop_events.parquet"))
    rows = negative_leg_journeys(spark, str(tmp_path)).collect()
    assert [(r.train_no, r.min_leg_min, r.bad_legs, r.first_bad_stop) for r in rows] == [(2, -3.0, 1, 1)]


def test_stops_are_shuffled_once_to_drop_copies_and_number_them(spark, capsys):
    feed = feed_rows(spark, {1: straight_journey([5, 9, 2])})
    seq = sequence_stops(feed.union(feed))
    assert sorted((r.ptcar_no, r.stop_number, r.next_ptcar_id) for r in seq.collect()) == [(2, 2, None), (5, 0, 9), (9, 1, 2)]
    sequence_stops(feed).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
