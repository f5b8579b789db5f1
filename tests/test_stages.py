"""Stage outputs, training table round trip and forecaster checks on the small tables."""

from pyspark.sql import functions as F

from railpulse.operators.training import TRAINING_COLUMNS
from railpulse.plans import journeys, routes, stages


def test_first_stage_columns_and_rows(spark, sf0001):
    out = stages.process_raw_batches(spark, sf0001)
    assert out.columns == stages.STAGE_ONE_COLUMNS and len(out.columns) == 71
    assert out.count() == routes.remove_invalid_routes(spark, sf0001).count()
    ends = out.groupBy("source_file", "journey_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("stop_number").alias("first"), F.max("stop_number").alias("last"),
        F.min("remaining_stops").alias("rest"))
    assert ends.where("first != 0 OR last != n - 1 OR rest != 0").count() == 0


def test_weather_joins_stops_before_other_columns(spark, sf0001, monkeypatch):
    seen, attach = [], stages.attach_weather

    def look(stops, *others):
        seen.extend(stops.columns)
        return attach(stops, *others)

    monkeypatch.setattr(stages, "attach_weather", look)
    out, _ = stages.stage_one(*stages._stage_one_inputs(spark, sf0001))
    assert "ptcar_no" in seen and not {"latitude", "journey_route", "relation_encoded", "median_delay_next_station"} & set(seen)
    assert out.where("planned_datetime_arr_next IS NOT NULL").count() > 0


def test_training_table_round_trip_is_numeric_and_complete(spark, sf0001):
    table = stages.build_training_table(spark, sf0001)
    assert table.columns == ["source_file"] + TRAINING_COLUMNS and len(TRAINING_COLUMNS) == 34
    nulls = table.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in TRAINING_COLUMNS]).first()
    assert all(v == 0 for v in nulls)
    assert table.count() == stages.training_table(spark, sf0001).count()


def test_training_table_keeps_whole_journeys(spark, sf0001):
    rows = stages.training_table(spark, sf0001)
    assert rows.count() == routes.remove_invalid_routes(spark, sf0001).count()
    assert rows.where("arrival_hour = -1").count() > 0  # stops without real times stay


def test_registry_can_be_extended_again(spark, sf0001, tmp_path):
    stored = str(tmp_path / "registry")
    once = routes.update_route_registry(spark, sf0001, stored).count()
    assert routes.update_route_registry(spark, sf0001, stored).count() == once


def test_first_stage_stores_stops_without_derived_columns(spark, sf0001, monkeypatch):
    stored, write = {}, stages.materialize

    def record(df, *args, name="stage"):
        stored[name] = set(df.columns)
        return write(df, *args, name=name)

    monkeypatch.setattr(stages, "materialize", record)
    stages.stage_one(*stages._stage_one_inputs(spark, sf0001))
    assert not stored["stage-one-stops"] & {"planned_arr", "latitude", "next_latitude", "relation_encoded"}


def test_first_stage_stores_stops_of_valid_routes_only(spark, sf0001, monkeypatch):
    stored, write = {}, stages.materialize

    def record(df, *args, name="stage"):
        stored[name] = write(df, *args, name=name)
        return stored[name]

    monkeypatch.setattr(stages, "materialize", record)
    out, _ = stages.stage_one(*stages._stage_one_inputs(spark, sf0001))
    assert 0 < out.count() == stored["stage-one-stops"].count() < journeys.sequence_stops(spark, sf0001).count()


def test_first_stage_drops_most_stops_of_invalid_routes_before_gathering_them(spark, sf0001, monkeypatch):
    gathered, gather = [], stages.sequence_stops
    monkeypatch.setattr(stages, "sequence_stops", lambda rows, **kw: gathered.append(rows) or gather(rows, **kw))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more journeys than can be broadcast
    try:
        inputs = stages._stage_one_inputs(spark, sf0001)
        out, _ = stages.stage_one(*inputs)
        whole_rows = gathered[-1]
        assert "SortMergeJoin" not in whole_rows._jdf.queryExecution().executedPlan().toString()
        assert out.count() <= whole_rows.count() < 0.7 * inputs[0].count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
