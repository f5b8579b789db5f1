"""Sequence datasets: whole-journey splits, seeded cuts, scaling and padded batches.

Randomness comes from an md5 of the seed and the journey key, so splits and
cuts are the same whatever the partitioning, and ranks are computed with the
two-phase index instead of a single-task window.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.hashing import stable_hash
from railpulse.functions.timeparse import pad_to, strip_space
from railpulse.operators.ranking import broadcast_small, two_phase_index

SPLITS = ("train", "validation", "test")
# Leading hash bits used as rank buckets: 2**12 buckets of the 60-bit hash.
_BUCKET_SHIFT = 2**48
# Journey numbers per ranking bucket of one feed file.
JOURNEY_BLOCK = 100_000
# A journey needs this many stops to give an example.
MIN_SEQUENCE_STOPS = 10
# Inputs have at least this many stops, targets at least this many.
MIN_INPUT_STOPS = 3
MIN_TARGET_STOPS = 5


def seeded_rank(df: DataFrame, key_cols: list[str], seed: int, tag: str,
                partition_cols: list[str] | None = None, out: str = "position") -> DataFrame:
    """0-based rank of rows in a seeded pseudo-random order, independent of row order."""
    h = stable_hash(seed, tag, *key_cols)
    keyed = df.withColumns({"_h": h, "_hb": F.floor(h / F.lit(float(_BUCKET_SHIFT))).cast("long")})
    ranked = two_phase_index(keyed, list(partition_cols or []), ["_hb"], ["_h", *key_cols], out=out)
    return ranked.drop("_h", "_hb")


def assign_splits(journeys: DataFrame, key_cols: list[str], val_size: float = 0.1,
                  test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Whole-journey split: train gets floor((1 - val - test) * n), validation floor(val * n), test the rest.

    Sizes are computed in doubles.  Membership follows a seeded shuffle of the
    journey keys.
    """
    keys = journeys.select(*key_cols).distinct()
    n = keys.select(F.count(F.lit(1)).cast("double")).scalar()
    train_fraction = 1 - val_size - test_size
    n_train = F.floor(F.lit(train_fraction) * n)
    n_val = F.floor(F.lit(float(val_size)) * n)
    ranked = seeded_rank(keys, key_cols, seed, "split", out="_rank")
    split = (
        F.when(F.col("_rank") < n_train, "train")
        .when(F.col("_rank") < n_train + n_val, "validation")
        .otherwise("test")
    )
    return ranked.withColumn("split", split).drop("_rank")


def attach_splits(rows: DataFrame, splits: DataFrame, key_cols: list[str], seed: int = 42) -> DataFrame:
    """``rows`` with the ``split`` of their journey; ``splits`` comes from ``assign_splits`` with the same seed.

    Every split is one stretch of the seeded shuffle, so a row finds its own from where the validation and
    test splits begin. No row is shuffled, however many journeys there are.
    """
    place = F.struct(stable_hash(seed, "split", *key_cols).alias("_h"), *key_cols)
    begin = splits.agg(*[F.min(F.when(F.col("split") == name, place)).alias(f"_{name}") for name in SPLITS[1:]])
    split = F.when(place >= F.col("_test"), "test").when(place >= F.col("_validation"), "validation").otherwise("train")
    return rows.crossJoin(F.broadcast(begin)).withColumn("split", split).drop("_validation", "_test")


def journey_examples(stops: DataFrame, key_cols: list[str], seed: int = 42,
                     delay_col: str = "delay_arr", order_col: str = "stop_number",
                     feature_cols: list[str] | None = None, min_stops: int = MIN_SEQUENCE_STOPS) -> DataFrame:
    """One example per journey of ``min_stops`` or more stops, cut at a seeded stop.

    ``cut`` is drawn from 3 to n - 6 inclusive; stops before the cut are the
    input, stop ``cut`` belongs to neither side, and the arrival delays (null
    as 0) of the stops after it are the targets.  With ``feature_cols`` the
    input feature rows are kept as ``inputs`` (array of float arrays).
    """
    fields = [F.col(order_col).alias("o"), F.coalesce(F.col(delay_col), F.lit(0)).cast("float").alias("d")]
    if feature_cols:
        fields.append(F.array(*[F.col(c).cast("float") for c in feature_cols]).alias("f"))
    per_journey = stops.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("_rows")
    )
    n = F.size("_rows")
    examples = per_journey.where(n >= min_stops).withColumn("n_stops", n.cast("int"))
    span = F.col("n_stops") - (MIN_INPUT_STOPS + MIN_TARGET_STOPS)
    cut = F.when(span > 0, F.lit(MIN_INPUT_STOPS) + F.pmod(stable_hash(seed, "cut", *key_cols), span))
    examples = examples.withColumn("cut", cut.cast("int")).withColumns({
        "input_stops": F.col("cut"),
        "delays": F.transform("_rows", lambda r: r["d"]),
    })
    examples = examples.withColumns({
        "targets": F.slice("delays", F.col("cut") + 2, F.col("n_stops") - F.col("cut") - 1),
        "last_input_delay": F.element_at("delays", F.col("cut")),
    })
    if feature_cols:
        examples = examples.withColumn(
            "inputs", F.transform(F.slice("_rows", F.lit(1), F.col("cut")), lambda r: r["f"])
        )
    return examples.drop("_rows")


def minmax_bounds(train_rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per scaled column (named by the mapping's values): min and max over the train rows."""
    aggs = []
    for src, name in columns.items():
        aggs += [F.min(src).cast("double").alias(f"lo_{name}"), F.max(src).cast("double").alias(f"hi_{name}")]
    wide = train_rows.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"lo_{name}").alias("lo"), F.col(f"hi_{name}").alias("hi"))
        for name in columns.values()
    ]))
    return wide.select(entries.alias("_e")).select("_e.*")


def scale_long(rows: DataFrame, bounds: DataFrame, columns: dict[str, str], key: str = "record_id") -> DataFrame:
    """(key, column_name, scaled) for every row and scaled column; no clipping.

    ``(x - lo) / (hi - lo)``, or ``x - lo`` when the train column is constant.
    """
    long = rows.select(key, F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(src).cast("double").alias("x"))
        for src, name in columns.items()
    ])).alias("_e")).select(key, "_e.column_name", "_e.x")
    b = broadcast_small(bounds)
    span = F.col("hi") - F.col("lo")
    scaled = F.when(span == 0, F.col("x") - F.col("lo")).otherwise((F.col("x") - F.col("lo")) / span)
    return long.join(b, "column_name").select(key, "column_name", scaled.alias("scaled"))


def scale_wide(rows: DataFrame, bounds: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each scaled column in place using the bounds table (bounds read once)."""
    b = bounds.collect()
    lookup = {r.column_name: (r.lo, r.hi) for r in b}
    cols = {}
    for src, name in columns.items():
        lo, hi = lookup[name]
        if lo is None or hi is None:
            continue
        span = hi - lo
        cols[src] = (F.col(src) - F.lit(lo)) / F.lit(span) if span != 0 else F.col(src) - F.lit(lo)
    return rows.withColumns(cols)


def padded_batches(examples: DataFrame, key_cols: list[str], seed: int = 42, batch_size: int = 256,
                   shuffled_splits: tuple[str, ...] = ("train",)) -> DataFrame:
    """Batch number, order inside the batch, padded sizes and target mask of each example.

    Positions follow a seeded shuffle for ``shuffled_splits`` and key order
    otherwise, ranked in blocks of the last key column, which must be a number.
    Inside a batch the longest input comes first; ties put the later position
    first.  Feature rows in ``inputs`` are padded with rows of zeros.
    """
    ex = examples.withColumn("n_targets", F.size("targets"))
    shuffled = seeded_rank(
        ex.where(F.col("split").isin(list(shuffled_splits))), key_cols, seed, "batch", ["split"]
    )
    ordered = two_phase_index(
        ex.where(~F.col("split").isin(list(shuffled_splits)))
        .withColumn("_block", F.floor(F.col(key_cols[-1]) / JOURNEY_BLOCK)),
        ["split"], [*key_cols[:-1], "_block"], key_cols[-1:], out="position",
    ).drop("_block")
    positioned = shuffled.unionByName(ordered)
    positioned = positioned.withColumn("batch_no", F.floor(F.col("position") / batch_size).cast("bigint"))
    in_batch = Window.partitionBy("split", "batch_no")
    ordered_w = in_batch.orderBy(F.desc("input_stops"), F.desc("position"))
    out = positioned.withColumns({
        "order_in_batch": (F.row_number().over(ordered_w) - 1).cast("int"),
        "padded_input": F.max("input_stops").over(in_batch).cast("int"),
        "padded_target": F.max("n_targets").over(in_batch).cast("int"),
    })
    mask = F.transform(
        F.array_repeat(F.lit(0), F.col("padded_target")), lambda _, i: i < F.col("n_targets")
    )
    padded = {"target_mask": mask, "padded_targets": pad_to("targets", F.col("padded_target"))}
    if "inputs" in examples.columns:
        zeros = F.transform(F.element_at("inputs", 1), lambda _: F.lit(0.0).cast("float"))
        padded["padded_inputs"] = pad_to("inputs", F.col("padded_input"), zeros)
    return out.withColumns(padded)


def check_feature_text(stops: DataFrame, examples: DataFrame, key_cols: list[str], feature_cols: list[str],
                       order_col: str = "stop_number") -> DataFrame:
    """Which examples have input features, given as text, that will not convert to numbers.

    One row per example: ``valid``, the number of ``bad_values`` in the stops
    before its cut, and the first bad column in the order of ``feature_cols``.
    Missing values and white space alone are no errors, nor is white space around a number.
    """
    inputs = stops.join(examples.select(*key_cols, "cut"), key_cols).where(F.col(order_col) < F.col("cut"))
    # A cast alone would read "1d" and "1f" as numbers.
    fails = [((strip_space(c) != "") & (F.col(c).try_cast("double").isNull() | strip_space(c).rlike("[0-9.][dDfF]$"))).cast("int")
             for c in feature_cols]
    fails = [F.coalesce(bad, F.lit(0)) for bad in fails]
    places = [F.when(bad == 1, F.lit(i)) for i, bad in enumerate(fails)]
    report = inputs.groupBy(*key_cols).agg(
        F.sum(reduce(add, fails)).cast("int").alias("_bad"), F.min(F.coalesce(*places)).alias("_first")
    )
    bad = F.coalesce("_bad", F.lit(0))
    return examples.select(*key_cols).join(report, key_cols, "left").select(
        *key_cols, (bad == 0).alias("valid"), bad.alias("bad_values"),
        F.get(F.array(*map(F.lit, feature_cols)), "_first").alias("first_bad_column"),
    )
