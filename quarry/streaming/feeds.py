"""Streaming jobs over the topic feeds: routing numbered feeds to one output
per topic, a value-range filter, and counts per one-second batch by key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import feed_payload
from quarry.functions.scalars import interval_start
from quarry.session import work_dir
from quarry.streaming.operators import count_by_key, filter_range, route_topics
from quarry.streaming.runner import BatchLog, latest_rows, read_or_empty, run_available, stream_once

# Numbered feeds routed by default.
FEED_TOPICS = ["feed1", "feed2", "feed3", "feed4", "feed5"]


def feed_stream(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    messages = stream_once(spark, root, "feed_messages", "msg_id", "received_at", out_dir, max_files)
    return messages.withColumn("_p", feed_payload(F.col("payload")))


def run_topic_routing(
    spark: SparkSession, root: str, out_dir: str, topics: list[str] | None = None, max_files: int | None = None
) -> str:
    """Append integer-valued messages of ``topics`` to a table partitioned by topic."""
    topics = topics or FEED_TOPICS
    routed = route_topics(feed_stream(spark, root, out_dir, max_files), "topic", topics).filter(
        F.col("_p.int_value").isNotNull()
    ).select(
        "topic", "msg_id", interval_start("received_at", 1).alias("batch_start"), F.col("_p.int_value").alias("value")
    )
    out = os.path.join(out_dir, "routed")
    writer = routed.writeStream.format("parquet").outputMode("append").partitionBy("topic")
    run_available(writer, os.path.join(out_dir, "checkpoint_routed"), out)
    return out


def read_topic_routing(spark: SparkSession, out: str) -> DataFrame:
    routed = read_or_empty(spark, out, "msg_id long, batch_start timestamp, value long, topic string")
    return routed.select(F.col("topic").cast("string").alias("topic"), "msg_id", "batch_start", "value")


def feed_topic_routing(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_routing(spark, run_topic_routing(spark, root, work_dir(spark, "feed-routing")))


def run_value_range_filter(
    spark: SparkSession, root: str, out_dir: str, lo: int = 120, hi: int = 150, max_files: int | None = None
) -> str:
    """Append messages whose integer value v has lo < v < hi."""
    v = F.col("_p.int_value")
    matches = filter_range(feed_stream(spark, root, out_dir, max_files), v, lo, hi).select("msg_id", "topic", v.alias("value"))
    out = os.path.join(out_dir, "in_range")
    writer = matches.writeStream.format("parquet").outputMode("append")
    run_available(writer, os.path.join(out_dir, "checkpoint_in_range"), out)
    return out


def feed_value_range_filter(spark: SparkSession, root: str) -> DataFrame:
    out = run_value_range_filter(spark, root, work_dir(spark, "feed-range"))
    return read_or_empty(spark, out, "msg_id long, topic string, value long")


def run_count_by_key(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> str:
    """Counts per one-second batch and key (value mod 10), fresh in each batch."""
    keyed = feed_stream(spark, root, out_dir, max_files).filter(F.col("_p.int_value").isNotNull())
    counts = count_by_key(keyed, "received_at", 1, F.pmod(F.col("_p.int_value"), F.lit(10)).cast("int"))
    out = os.path.join(out_dir, "key_counts")
    writer = counts.writeStream.outputMode("update").foreachBatch(
        BatchLog(out, lambda df: df.withColumn("batch_start", F.col("window.start")).drop("window"))
    )
    run_available(writer, os.path.join(out_dir, "checkpoint_key_counts"))
    return out


def feed_count_by_key(spark: SparkSession, root: str) -> DataFrame:
    out = run_count_by_key(spark, root, work_dir(spark, "feed-key-counts"))
    return latest_rows(spark, out, ["batch_start", "key"], "key int, n long, batch_start timestamp").select(
        "batch_start", "key", "n"
    )
