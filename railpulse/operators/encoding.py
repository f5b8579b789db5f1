"""Sorted-dictionary category codes.

A value's code is its 0-based position among the distinct non-null values of
its column within a scope (by default one feed file), in code-point order;
null is -1.  All dictionaries of a frame are built in one pass and kept as a
table (scope, column_name, value, code), so they can be stored, inspected and
re-applied to new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.ranking import broadcast_small, small_table


def build_dictionaries(df: DataFrame, columns: list[str], scope: list[str] | None = None) -> DataFrame:
    """Dictionary table for ``columns``: one row per (scope, column, distinct value) with its code."""
    scope = list(scope or [])
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                  for c in columns])
    ).alias("_p")
    distinct = (
        df.select(*scope, pairs)
        .select(*scope, "_p.column_name", "_p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy(*scope, "column_name").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_dictionaries(df: DataFrame, dictionaries: DataFrame, columns: dict[str, str],
                       scope: list[str] | None = None) -> DataFrame:
    """Add one code column per ``{output: source column}``; unknown or null values get -1.

    The dictionary is broadcast after a size check, so the coded frame keeps
    its partitioning.
    """
    scope = list(scope or [])
    out = df
    dictionaries = broadcast_small(dictionaries)
    for target, source in columns.items():
        d = dictionaries.where(F.col("column_name") == source).select(
            *[F.col(s).alias(f"_d_{s}") for s in scope],
            F.col("value").alias("_d_value"),
            F.col("code").alias(target),
        )
        cond = F.col(source).cast("string") == F.col("_d_value")
        for s in scope:
            cond = cond & (F.col(s) == F.col(f"_d_{s}"))
        out = (
            out.join(d, cond, "left")
            .drop("_d_value", *[f"_d_{s}" for s in scope])
            .withColumn(target, F.coalesce(F.col(target), F.lit(-1)).cast("int"))
        )
    return out


def encode_categories(df: DataFrame, columns: dict[str, str], scope: list[str] | None = None,
                      dictionaries: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Encode ``{output: source}`` columns; returns the coded frame and the dictionary table."""
    if dictionaries is None:
        dictionaries = small_table(
            build_dictionaries(df, list(dict.fromkeys(columns.values())), scope), "dictionaries"
        )
    return apply_dictionaries(df, dictionaries, columns, scope), dictionaries
