"""Column housekeeping: checked projections, batch unions and opt-in type narrowing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep or drop columns by name; an unknown name raises instead of being ignored."""
    names = set(df.columns)
    unknown = [c for c in (keep or []) + (drop or []) if c not in names]
    if unknown:
        raise KeyError(f"unknown columns: {unknown}")
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# From narrow to wide: each type holds all values of those before it. Whole numbers beyond bigint need double.
WIDTHS = ("tinyint", "smallint", "int", "bigint", "double")
_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def needed_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest of ``WIDTHS`` that holds all values of each column, found in one pass.

    Whole numbers count as whole even if they are stored as floating point. Nulls and NaN don't count;
    a column without values is tinyint.
    """
    aggs = []
    for c in columns:
        value = F.when(~F.isnan(F.col(c).cast("double")), F.col(c))
        aggs += [F.min(value), F.max(value), F.bool_and(value == F.floor(value))]
    found = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(columns):
        low, high, whole = found[3 * i:3 * i + 3]
        fits = [t for t, bits in _BITS.items() if low is None or whole and -(2 ** (bits - 1)) <= low and high < 2 ** (bits - 1)]
        types[c] = (fits or ["double"])[0]
    return types


def cast_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``df`` with numeric columns cast to ``types``; NaN becomes null where the type has none."""
    return df.withColumns({c: (F.col(c) if t == "double" else F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).cast(t)
                           for c, t in types.items()})


def narrow_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast each numeric column to the narrowest type that holds its values."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (IntegralType, FractionalType))
               and (columns is None or f.name in columns)]
    return cast_types(df, needed_types(df, numeric)) if numeric else df
