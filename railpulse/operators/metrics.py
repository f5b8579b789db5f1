"""Regression metrics over (group, actual, predicted) rows.

Every metric is one aggregation: sums of errors and of actual values and
their squares, so a split with billions of targets is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(rows: DataFrame, group_cols: list[str], actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """targets, mae, mse, rmse and r2 per group; r2 is null when the actual values are constant."""
    err = F.col(actual).cast("double") - F.col(predicted).cast("double")
    y = F.col(actual).cast("double")
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("targets"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_ss_res"),
        (F.var_pop(y) * F.count(y)).alias("_ss_tot"),
    )
    return agg.select(
        *group_cols,
        "targets",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_ss_tot") > 0, 1 - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
    )


def weighted_epoch_metrics(batch_metrics: DataFrame, group_cols: list[str], size_col: str = "batch_size",
                           metrics: tuple[str, ...] = ("loss", "mse", "rmse", "r2")) -> DataFrame:
    """Batch-level metrics averaged with batch sizes as weights, per group (e.g. mode and epoch)."""
    return batch_metrics.groupBy(*group_cols).agg(*[
        (F.sum(F.col(m) * F.col(size_col)) / F.sum(size_col)).alias(m) for m in metrics
    ])


def paired_values(rows: DataFrame, keep: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row per position of two arrays; the job fails when an example's arrays differ in length."""
    same = F.size(actual) == F.size(predicted)
    # A filter, because an unused column would be pruned together with its check.
    checked = rows.where(F.assert_true(same, F.lit("actual and predicted lengths differ")).isNull())
    pairs = F.explode(F.arrays_zip(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")))
    return checked.select(*keep, pairs.alias("_pair")).select(*keep, "_pair.actual", "_pair.predicted")


def padded_batch_metrics(rows: DataFrame, group_cols: list[str], batch_cols: list[str],
                         actual: str = "actual", predicted: str = "predicted",
                         is_padding: str | None = None) -> DataFrame:
    """Per-batch metrics averaged over batches with batch sizes as weights.

    This is the form a batched training loop reports: each batch's loss,
    MSE, RMSE and R2 are computed on its own (padding positions included
    when ``is_padding`` marks them, as zeros against zeros), then averaged
    per group with the batch's example count as weight.  ``regression_metrics``
    is the exact whole-split form.
    """
    r = rows
    if is_padding is not None:
        r = r.withColumns({
            actual: F.when(F.col(is_padding), F.lit(0.0)).otherwise(F.col(actual)),
            predicted: F.when(F.col(is_padding), F.lit(0.0)).otherwise(F.col(predicted)),
        })
    per_batch = regression_metrics(r, group_cols + batch_cols, actual, predicted).withColumnRenamed("mae", "loss")
    sizes = rows.groupBy(*group_cols, *batch_cols).agg(F.count_distinct("source_file", "journey_id").alias("batch_size"))
    return weighted_epoch_metrics(per_batch.join(sizes, group_cols + batch_cols), group_cols)
