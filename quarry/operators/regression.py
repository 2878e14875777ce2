"""Least-squares fits of one feature from a single pass of moments, and the
parameter-table form in which such a fitted line is stored and reloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _moments(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("cxy"),
    )


def elastic_net_line(df: DataFrame, x: str, y: str, reg: float = 0.3, l1_share: float = 0.8) -> DataFrame:
    """Slope, intercept and n of the one-feature elastic net on standardized data.

    With c = covar_pop(x, y) / sx, the solution is
    slope = sign(c) * max(|c| - reg*l1, 0) / (1 + reg*(1-l1) / sy) / sx and
    intercept = mean(y) - slope * mean(x); slope is 0 when sx or sy is 0.
    One aggregate pass, whatever the data size."""
    m = _moments(df, x, y)
    c = F.col("cxy") / F.col("sx")
    shrunk = F.signum(c) * F.greatest(F.abs(c) - F.lit(reg * l1_share), F.lit(0.0))
    slope = F.when((F.col("sx") == 0) | (F.col("sy") == 0), F.lit(0.0)).otherwise(
        shrunk / (1 + F.lit(reg * (1 - l1_share)) / F.col("sy")) / F.col("sx")
    )
    return m.select(slope.alias("slope"), "my", "mx", "n").select(
        "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "n"
    )


def ols_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares with an intercept: slope, intercept, n and r2.

    For this fit SSE/SST = 1 - corr^2, so r2 is the squared correlation."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.covar_pop(x, y).alias("cxy"),
        F.corr(x, y).alias("r"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return m.select(
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        "n",
        F.when(F.col("vx") > 0, F.col("r") * F.col("r")).alias("r2"),
    )


def save_line(params: DataFrame, path: str) -> str:
    """Store a fitted line (slope, intercept, n) as a one-row table."""
    params.select("slope", "intercept", "n").write.mode("overwrite").parquet(path)
    return path


def load_line(spark: SparkSession, path: str) -> tuple[float, float]:
    row = spark.read.parquet(path).first()
    return float(row["slope"]), float(row["intercept"])
