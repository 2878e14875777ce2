"""Online linear regression over the labelled-point stream.

A batch is the 10-second interval of arrival time.  Each model takes one
gradient step per batch with valid points, in time order:
w <- w - step * mean((w.x - y) x).  That mean equals (G w - h) / n with the
batch's Gram matrix G = sum x x^T, h = sum y x and n points, and the batch's
squared error before the step is (w.G.w - 2 w.h + sum y^2) / n.

So the stream job computes these sums per batch on the executors, each of them
fixed in size however many points a batch has, and only the sums of one batch at
a time reach the driver, where the recurrence is applied in order.

Weights and errors are stored with the number of points they rest on.  When
more points of a batch arrive later, the next run goes back to the weights
before that batch and applies it and all later ones anew; a repeated delivery
changes nothing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import point_fields
from quarry.functions.scalars import array_sum_agg, dot, interval_start
from quarry.session import work_dir
from quarry.streaming.runner import read_or_empty, run_available, stream_once

DIM = 100
STEPS = (0.01, 1.0)
STATS_SCHEMA = "batch_start timestamp, n long, yy double, xty array<double>, xtx array<double>"
#: A partition passes its sums on when it holds those of so many batches.
_HELD_BATCHES = 256
#: The sums of so many groups of partitions are added up apart.
_LANES = 100
MODEL_SCHEMA = "batch_start timestamp, step double, weights array<double>, mse double, rmse double, n long"


def point_stream(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None, dim: int = DIM) -> DataFrame:
    lines = stream_once(spark, root, "point_lines", "line_id", "arrived_at", out_dir, max_files)
    p = point_fields(F.col("line"), dim)
    return lines.select(
        "line_id", "arrived_at", "line",
        interval_start("arrived_at", 10).alias("batch_start"),
        p.valid.alias("valid"), p.label.alias("label"), p.features.alias("features"),
    )


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[pd.Timestamp, list] = {}

    def passed_on() -> pd.DataFrame:
        rows = [(start, n, yy, xty, xtx.reshape(-1)) for start, (n, yy, xty, xtx) in held.items()]
        held.clear()
        return pd.DataFrame(rows, columns=["batch_start", "n", "yy", "xty", "xtx"])

    for pdf in batches:
        for start, points in pdf.groupby("batch_start", sort=False):
            x, y = np.stack(points["features"].to_numpy()), points["label"].to_numpy(np.float64)
            sums = [len(y), float(y @ y), x.T @ y, x.T @ x]
            held[start] = [a + b for a, b in zip(held[start], sums)] if start in held else sums
            if len(held) >= _HELD_BATCHES:
                yield passed_on()
    if held:
        yield passed_on()


def batch_statistics(points: DataFrame, dim: int = DIM) -> DataFrame:
    """n, sum y^2, X^T y and X^T X per batch_start, added up inside each partition first."""
    partials = points.select("batch_start", "label", "features").mapInPandas(_partial_sums, STATS_SCHEMA)
    return combine_statistics(partials, dim)


def combine_statistics(partials: DataFrame, dim: int = DIM) -> DataFrame:
    """Add the partial sums of each batch, first within lanes and then across them.

    So no task gathers the matrices of all partitions that hold points of a batch."""
    laned = partials.withColumn("lane", F.spark_partition_id() % _LANES)
    for keys in (["batch_start", "lane"], ["batch_start"]):
        laned = laned.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum("yy").alias("yy"),
            array_sum_agg("xty", dim).alias("xty"), array_sum_agg("xtx", dim * dim).alias("xtx"),
        )
    return laned


class PointBatchWriter:
    """foreachBatch: store parsed points, quarantined lines and batch statistics
    of one micro-batch under its batch id (overwritten if the batch is replayed)."""

    def __init__(self, out_dir: str, dim: int = DIM):
        self.out_dir = out_dir
        self.dim = dim

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        df = df.persist()
        if df.isEmpty():
            df.unpersist()
            return
        valid = df.filter("valid")
        valid.select("line_id", "arrived_at", "batch_start", "label", "features").write.mode("overwrite").parquet(
            os.path.join(self.out_dir, "points", part)
        )
        df.filter(~F.col("valid")).select("line_id", "line").write.mode("overwrite").parquet(
            os.path.join(self.out_dir, "quarantine", part)
        )
        batch_statistics(valid, self.dim).write.mode("overwrite").parquet(os.path.join(self.out_dir, "stats", part))
        df.unpersist()


def run_point_stream(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None, dim: int = DIM) -> str:
    writer = point_stream(spark, root, out_dir, max_files, dim).writeStream.foreachBatch(PointBatchWriter(out_dir, dim))
    run_available(writer, os.path.join(out_dir, "checkpoint_points"))
    return out_dir


def _stored_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest row per batch and step size."""
    rows = read_or_empty(spark, os.path.join(out_dir, "models"), MODEL_SCHEMA + ", run int")
    newest = F.max_by(F.struct("weights", "mse", "rmse", "n", "run"), "run").alias("newest")
    return rows.groupBy("batch_start", "step").agg(newest).select("batch_start", "step", "newest.*")


def advance_models(
    spark: SparkSession, out_dir: str, steps: tuple[float, ...] = STEPS, dim: int = DIM, chunk: int = 500, iters: int = 1
) -> int:
    """Apply all batches from the first one with new points on, in time order, to every model.

    Starts from the weights stored before that batch (zero weights if none) and
    takes ``iters`` gradient steps per batch; the error is measured before the
    first.  Returns the number of batches applied."""
    stored = _stored_models(spark, out_dir)
    stats = read_or_empty(spark, os.path.join(out_dir, "stats"), STATS_SCHEMA)
    applied_points = stored.groupBy("batch_start").agg(F.max("n").alias("applied"))
    changed = stats.groupBy("batch_start").agg(F.sum("n").alias("n")).join(applied_points, "batch_start", "left")
    first = changed.where(~F.col("n").eqNullSafe(F.col("applied"))).agg(F.min(F.unix_micros("batch_start"))).first()[0]
    if first is None:
        return 0
    start = F.timestamp_micros(F.lit(int(first)))
    weights = {s: np.zeros(dim) for s in steps}
    before = stored.where(F.col("batch_start") < start).groupBy("step").agg(F.max_by("weights", "batch_start").alias("weights"))
    for row in before.collect():  # one row per step size
        weights[float(row["step"])] = np.array(row["weights"], dtype=np.float64)
    last_run = stored.agg(F.max("run")).first()[0]
    run = 0 if last_run is None else last_run + 1
    pending = combine_statistics(stats.where(F.col("batch_start") >= start), dim)
    rows: list[tuple] = []
    applied = 0

    def flush() -> None:
        if rows:
            spark.createDataFrame(rows, MODEL_SCHEMA).withColumn("run", F.lit(run)).write.mode("append").partitionBy(
                "run"
            ).parquet(os.path.join(out_dir, "models"))
            rows.clear()

    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for stat in pending.orderBy("batch_start").toLocalIterator():
            n = float(stat["n"])
            h = np.array(stat["xty"], dtype=np.float64)
            g = np.array(stat["xtx"], dtype=np.float64).reshape(dim, dim)
            for s in steps:
                w = weights[s]
                mse = None
                for _ in range(iters):
                    gw = g @ w
                    if mse is None:
                        mse = float((w @ gw - 2.0 * (w @ h) + stat["yy"]) / n)
                    w = w - s * (gw - h) / n
                if np.isfinite(mse) and mse < 0:
                    mse = 0.0
                weights[s] = w
                rows.append((stat["batch_start"], float(s), weights[s].tolist(), mse, float(np.sqrt(mse)), stat["n"]))
            applied += 1
            if applied % chunk == 0:
                flush()
    flush()
    return applied


def run_online_regression(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> str:
    run_point_stream(spark, root, out_dir, max_files)
    advance_models(spark, out_dir)
    return out_dir


def read_points(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(
        spark, os.path.join(out_dir, "points"),
        "line_id long, arrived_at timestamp, batch_start timestamp, label double, features array<double>",
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(out_dir, "quarantine"), "line_id long, line string").select("line_id", "line")


def read_weights(spark: SparkSession, out_dir: str, step: float = 0.01) -> DataFrame:
    return _stored_models(spark, out_dir).filter(F.col("step") == step).select("batch_start", "weights")


def read_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    return _stored_models(spark, out_dir).select("batch_start", "step", "mse", "rmse")


def read_predictions(spark: SparkSession, out_dir: str, step: float = 0.01) -> DataFrame:
    """Each point scored with its own batch's weights after that batch's step."""
    points = read_points(spark, out_dir)
    weights = read_weights(spark, out_dir, step)
    return points.join(weights, "batch_start").select(
        "line_id", "batch_start", "label", dot("weights", "features").alias("prediction")
    )


def parse_labeled_points(spark: SparkSession, root: str) -> DataFrame:
    """Valid points of the stream, one per line_id (invalid lines are quarantined)."""
    out = run_point_stream(spark, root, work_dir(spark, "points-parse"))
    return read_points(spark, out).select("line_id", "arrived_at", "label", "features")


def online_regression_train(spark: SparkSession, root: str) -> DataFrame:
    out = run_online_regression(spark, root, work_dir(spark, "online-train"))
    return read_weights(spark, out, 0.01)


def online_regression_predict(spark: SparkSession, root: str) -> DataFrame:
    out = run_online_regression(spark, root, work_dir(spark, "online-predict"))
    return read_predictions(spark, out, 0.01)


def online_model_monitor(spark: SparkSession, root: str) -> DataFrame:
    out = run_online_regression(spark, root, work_dir(spark, "online-monitor"))
    return read_monitor(spark, out)


# SQL stating the same results (DuckDB dialect), used by the tests to check the
# step-0.01 model: one recursive row per batch carries the weights.
def _online_sql(select: str) -> str:
    from quarry.plans.points import PARSED_POINTS_SQL

    return f"""
WITH RECURSIVE pts AS ({PARSED_POINTS_SQL}),
pb AS (SELECT line_id, label AS y, features AS x,
              make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start FROM pts),
b AS (SELECT batch_start, row_number() OVER (ORDER BY batch_start) AS k FROM (SELECT DISTINCT batch_start FROM pb)),
p AS (SELECT pb.*, b.k FROM pb JOIN b USING (batch_start)),
r(k, w) AS (
  SELECT 0, list_transform(range(0, {DIM}), lambda i: 0.0::DOUBLE)
  UNION ALL
  SELECT r.k + 1,
         (SELECT list(r.w[j] - 0.01 * g ORDER BY j)
          FROM (SELECT t.j, avg(q.res * q.x[t.j]) AS g
                FROM (SELECT list_dot_product(r.w, p.x) - p.y AS res, p.x FROM p WHERE p.k = r.k + 1) q,
                     range(1, {DIM + 1}) t(j)
                GROUP BY t.j))
  FROM r WHERE r.k < (SELECT max(k) FROM b)
)
{select}"""


ONLINE_WEIGHTS_SQL = _online_sql("SELECT b.batch_start, r.w AS weights FROM r JOIN b ON r.k = b.k")

ONLINE_PREDICTIONS_SQL = _online_sql(
    "SELECT p.line_id, p.batch_start, p.y AS label, list_dot_product(r.w, p.x) AS prediction "
    "FROM p JOIN r ON r.k = p.k"
)


def _step_sql(w: str, step: float) -> str:
    return f"""(SELECT list({w}[j] - {step} * g ORDER BY j)
          FROM (SELECT t.j, avg(q.res * q.x[t.j]) AS g
                FROM (SELECT list_dot_product({w}, p.x) - p.y AS res, p.x FROM p WHERE p.k = r.k + 1) q,
                     range(1, {DIM + 1}) t(j)
                GROUP BY t.j))"""


def _monitor_sql() -> str:
    from quarry.plans.points import PARSED_POINTS_SQL

    zeros = f"list_transform(range(0, {DIM}), lambda i: 0.0::DOUBLE)"
    return f"""
WITH RECURSIVE pts AS ({PARSED_POINTS_SQL}),
pb AS (SELECT line_id, label AS y, features AS x,
              make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start FROM pts),
b AS (SELECT batch_start, row_number() OVER (ORDER BY batch_start) AS k FROM (SELECT DISTINCT batch_start FROM pb)),
p AS (SELECT pb.*, b.k FROM pb JOIN b USING (batch_start)),
r(k, slow, fast) AS (
  SELECT 0, {zeros}, {zeros}
  UNION ALL
  SELECT r.k + 1, {_step_sql('r.slow', STEPS[0])}, {_step_sql('r.fast', STEPS[1])}
  FROM r WHERE r.k < (SELECT max(k) FROM b)
),
m AS (SELECT p.batch_start, s.step,
             avg(power(list_dot_product(CASE WHEN s.step = {STEPS[0]} THEN r.slow ELSE r.fast END, p.x) - p.y, 2)) AS mse
      FROM p JOIN r ON r.k = p.k - 1, (VALUES ({STEPS[0]}::DOUBLE), ({STEPS[1]}::DOUBLE)) s(step)
      GROUP BY p.batch_start, s.step)
SELECT batch_start, step, mse, sqrt(mse) AS rmse FROM m"""


MONITOR_SQL = _monitor_sql()
