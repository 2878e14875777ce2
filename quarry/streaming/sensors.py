"""Scoring arriving sensor readings with a flow model fitted on earlier ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.regression import elastic_net_line, load_line, save_line
from quarry.session import work_dir
from quarry.sources.tables import read_table, stream_table
from quarry.streaming.operators import score_line
from quarry.streaming.runner import read_or_empty, run_available

CUTOFF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def _cutoff_col(cutoff: dt.datetime):
    return F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))


def fit_flow_model(spark: SparkSession, root: str, model_path: str, cutoff: dt.datetime = CUTOFF) -> str:
    """Fit the elastic-net line of flow on speed on readings before ``cutoff`` and save it."""
    earlier = read_table(spark, root, "sensor_readings").filter(F.col("read_at") < _cutoff_col(cutoff))
    return save_line(elastic_net_line(earlier, "speed", "flow"), model_path)


def run_sensor_scoring(
    spark: SparkSession, root: str, out_dir: str, model_path: str, cutoff: dt.datetime = CUTOFF,
    max_files: int | None = None,
) -> str:
    """Load the saved line and append a prediction for every streamed reading
    at or after ``cutoff`` that has a speed."""
    slope, intercept = load_line(spark, model_path)
    readings = stream_table(spark, root, "sensor_readings", max_files)
    arriving = readings.filter((F.col("read_at") >= _cutoff_col(cutoff)) & F.col("speed").isNotNull())
    scored = score_line(arriving, "speed", slope, intercept).select("reading_id", "read_at", "prediction")
    out = os.path.join(out_dir, "scored")
    run_available(scored.writeStream.format("parquet").outputMode("append"), os.path.join(out_dir, "checkpoint_scored"), out)
    return out


def sensor_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "sensor-scoring")
    model_path = fit_flow_model(spark, root, os.path.join(folder, "model"))
    out = run_sensor_scoring(spark, root, folder, model_path)
    return read_or_empty(spark, out, "reading_id long, read_at timestamp, prediction double")
