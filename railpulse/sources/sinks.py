"""Writers for per-batch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_per_batch(df: DataFrame, path: str, batch_col: str = "source_file",
                    sort_cols: list[str] | None = None, fmt: str = "parquet",
                    header: bool = True) -> None:
    """Write one folder per batch; rewriting a batch replaces only that batch.

    Each task writes its own file per batch, so a batch that holds most of
    the rows is still written by many tasks in parallel; rows are sorted
    inside each task when ``sort_cols`` is given.
    """
    out = df.sortWithinPartitions(batch_col, *(sort_cols or []))
    writer = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
    )
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.format(fmt).save(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Delimited text with a header row; an existing folder is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).option("header", header).csv(path)
