"""Model evaluation as single aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """mse, rmse, r2 = 1 - SSE/SST and explained variance = mean((p - mean(y))^2), in one pass.

    Without rows all metrics are null; r2 is also null where all labels are equal."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.var_pop(y).alias("_var_y"),
        F.avg(y).alias("_mean_y"),
        F.avg(p * p).alias("_p2"),
        F.avg(p).alias("_p"),
    )
    return stats.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        (1 - F.try_divide("mse", "_var_y")).alias("r2"),
        (F.col("_p2") - 2 * F.col("_p") * F.col("_mean_y") + F.col("_mean_y") * F.col("_mean_y")).alias(
            "explained_variance"
        ),
    )


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, correct and the share of correct predictions."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("long")
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")).select(
        "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy")
    )


def majority_share(df: DataFrame, label: str) -> float:
    """Share of the most frequent label; the accuracy of always guessing it."""
    counts = df.groupBy(label).count().collect()
    total = sum(r["count"] for r in counts)
    return max((r["count"] for r in counts), default=0) / total if total else 0.0
