"""Distributed dense numbering and size-checked broadcasts.

An unpartitioned ``row_number()`` moves every row into one task.  The
two-phase index below ranks rows inside small buckets (for example one
service day of one file) in parallel, then adds the running row count of the
earlier buckets, computed over the bucket table, which has one row per
bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions above this many rows are joined with a shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and the optimizer plans
    a shuffle join, so a dimension that grows never overruns executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_table(df: DataFrame, name: str = "small-table",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Write a derived lookup table once, then broadcast it if its row count allows.

    Counting a derived table before broadcasting would compute its whole
    lineage twice; writing it first means the count reads the stored rows.
    """
    from railpulse.session import materialize

    return broadcast_small(materialize(df, name=name), max_rows)


def drop_most_others(rows: DataFrame, kept: DataFrame, keys: list[str],
                     max_words: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are missing in ``kept``; a row whose keys are there always stays.

    For rows that are about to be shuffled and joined with ``kept``, which may be too large to broadcast.
    Each key of ``kept`` is one bit of a table that takes a byte per key and at most ``max_words`` rows
    of 64 bits. The more keys share it beyond that, the fewer rows it drops.
    """
    words = min(kept.count() // 8 + 1, max_words)
    place = F.pmod(F.xxhash64(*keys), F.lit(words * 64))
    word, bit = F.shiftright(place, 6).alias("_word"), F.pmod(place, F.lit(64)).cast("int").alias("_bit")
    marks = kept.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word")
    return found.where(F.getbit("_bits", F.col("_bit")) == 1).select(*rows.columns)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond: Column = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def two_phase_index(df: DataFrame, partition_cols: list[str], bucket_cols: list[str],
                    order_cols: list, out: str = "index", start: int = 0) -> DataFrame:
    """Add ``out``: 0-based position of each row within ``partition_cols``.

    Rows are ordered by ``bucket_cols`` and then ``order_cols``; ``order_cols``
    must make the order total for the numbering to be reproducible.  Each
    bucket (``partition_cols + bucket_cols``) is ranked in its own task.
    """
    bucket = list(partition_cols) + list(bucket_cols)
    w = Window.partitionBy(*bucket).orderBy(*order_cols)
    ranked = df.withColumn("_pos_in_bucket", F.row_number().over(w) - 1)
    counts = df.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*partition_cols).orderBy(
        *[F.col(c).asc_nulls_first() for c in bucket_cols]
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))
    ).drop("_bucket_rows")
    joined = _null_safe_join(ranked, offsets, bucket)
    return joined.withColumn(
        out, (F.col("_offset") + F.col("_pos_in_bucket") + F.lit(start)).cast("bigint")
    ).drop("_offset", "_pos_in_bucket")
