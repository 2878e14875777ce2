"""Streaming jobs: a stop and restart between files, and a file delivered
twice, leave the same result as one uninterrupted run over the data."""

import os
import time

import pyarrow.parquet as pq
import pytest
from compare import assert_same

from quarry.plans import feeds, sensors
from quarry.streaming import feeds as feed_streams
from quarry.streaming import landing
from quarry.streaming import points as point_streams
from quarry.streaming import sensors as sensor_streams


def split_table(data_dir, table, order_col, folder, parts=3):
    """Copy a table into ``parts`` files (in ``order_col`` order) under a
    folder of the same name; returns the file paths, not yet all visible."""
    t = pq.read_table(os.path.join(data_dir, "sf0.01", f"{table}.parquet")).sort_by(order_col)
    size = -(-t.num_rows // parts)
    chunks = [t.slice(i * size, size) for i in range(parts)]
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    return target, chunks


def deliver(target, chunks, i, name=None):
    pq.write_table(chunks[i], os.path.join(target, name or f"part-{i:03d}.parquet"))
    time.sleep(0.05)


@pytest.fixture
def purchase_input(data_dir, scratch):
    target, chunks = split_table(data_dir, "purchase_lines", "arrived_at", os.path.join(scratch, "in"))
    return os.path.join(scratch, "in"), target, chunks


def duck_over(root):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}/*.parquet')")
    return con


def test_online_regression_resumes_from_stored_weights(spark, data_dir, scratch):
    root = os.path.join(scratch, "in")
    target, chunks = split_table(data_dir, "point_lines", "arrived_at", root)
    staged = os.path.join(scratch, "staged")
    single = os.path.join(scratch, "single")
    for i in (0, 2, 1):  # files end inside a batch, and the last comes before the second
        deliver(target, chunks, i)
        point_streams.run_online_regression(spark, root, staged)
    deliver(target, chunks, 0, "redelivered-000.parquet")
    point_streams.run_point_stream(spark, root, staged)
    assert point_streams.advance_models(spark, staged) == 0
    point_streams.run_online_regression(spark, root, single)
    a = {r["batch_start"]: r["weights"] for r in point_streams.read_weights(spark, staged).collect()}
    b = {r["batch_start"]: r["weights"] for r in point_streams.read_weights(spark, single).collect()}
    assert set(a) == set(b) and len(a) > 10
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12)


def test_feed_streams_survive_restart(spark, data_dir, scratch):
    root = os.path.join(scratch, "in")
    target, chunks = split_table(data_dir, "feed_messages", "received_at", root)
    out_dir = os.path.join(scratch, "out")
    for i in range(3):
        deliver(target, chunks, i)
        routed = feed_streams.run_topic_routing(spark, root, out_dir)
        ranged = feed_streams.run_value_range_filter(spark, root, out_dir)
    con = duck_over(root)
    assert_same(feed_streams.read_topic_routing(spark, routed), con, feeds.FEED_ROUTING_SQL)
    assert_same(spark.read.parquet(ranged).select("msg_id", "topic", "value"), con, feeds.FEED_RANGE_SQL)


def test_retail_landing_lands_each_file_once(spark, data_dir, scratch):
    root = os.path.join(scratch, "in")
    target, chunks = split_table(data_dir, "retail_records", "user_id", root)
    out_dir = os.path.join(scratch, "out")
    for i in range(3):
        deliver(target, chunks, i)
        out = landing.run_retail_landing(spark, root, out_dir)
        landing.run_retail_landing(spark, root, out_dir)
    assert_same(spark.read.parquet(out), duck_over(root), "SELECT * FROM retail_records")


def test_sensor_scoring_uses_saved_model_across_restart(spark, data_dir, scratch):
    root = os.path.join(scratch, "in")
    target, chunks = split_table(data_dir, "sensor_readings", "read_at", root)
    for i in range(3):
        deliver(target, chunks, i)
    model = sensor_streams.fit_flow_model(spark, root, os.path.join(scratch, "model"))
    out_dir = os.path.join(scratch, "out")
    out = sensor_streams.run_sensor_scoring(spark, root, out_dir, model, max_files=1)
    out = sensor_streams.run_sensor_scoring(spark, root, out_dir, model, max_files=1)
    assert_same(spark.read.parquet(out), duck_over(root), sensors.STREAM_SCORING_SQL)


def test_feeds_newest_file_first(spark, data_dir, scratch):
    root = os.path.join(scratch, "in")
    target, chunks = split_table(data_dir, "feed_messages", "received_at", root)
    for i in (2, 1, 0):
        deliver(target, chunks, i)
        routed = feed_streams.run_topic_routing(spark, root, os.path.join(scratch, "out"), max_files=1)
    assert_same(feed_streams.read_topic_routing(spark, routed), duck_over(root), feeds.FEED_ROUTING_SQL)


def test_many_points_in_one_batch(spark):
    import numpy as np
    from pyspark.sql import functions as F

    points = spark.range(12_000, numPartitions=3).select(
        F.lit("2026-01-01").cast("timestamp").alias("batch_start"), (F.col("id") % 7).cast("double").alias("label"),
        F.array((F.col("id") % 5).cast("double"), (F.col("id") % 3).cast("double")).alias("features"),
    )
    got = point_streams.batch_statistics(points, dim=2).first()
    ids = np.arange(12_000)
    x, y = np.stack([ids % 5, ids % 3], axis=1).astype(float), (ids % 7).astype(float)
    assert (got["n"], got["yy"]) == (12_000, y @ y)
    assert got["xty"] == (x.T @ y).tolist() and got["xtx"] == (x.T @ x).ravel().tolist()
