"""Running plain Python functions over columns, batch by batch.

With ``per_value`` only the named column travels to Python; every other column stays in the JVM, so extra columns
cannot clash with anything an operator uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


# What Python makes of so many texts at once takes a few MB.
ROWS_AT_ONCE = 500


def small_batches(batches: Iterator[pa.RecordBatch | pa.Array], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch | pa.Array]:
    """The same rows, at most ``rows`` at a time, for work that makes much more of a row than it is given."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def per_value(column: Column, returns: DataType, build: Callable[[], Callable[[object], object]]) -> Column:
    """``build()(value)`` for every value of ``column``.

    ``build`` runs once per task and returns the function, so a task loads its model once. The
    expression is marked as not deterministic, which keeps Spark from running it twice when a
    query both filters on the result and returns it.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(returns)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = build()
        for values in batches:
            yield pa.array([work(v) for v in values.to_pylist()], kind)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returns).asNondeterministic()(column)
