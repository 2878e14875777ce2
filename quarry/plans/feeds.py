"""Topic-feed jobs over the stored feed: JSON field extraction and encoding.
Delivered copies of a message are identical rows, so a ``distinct`` on the
needed columns collapses them with a hash aggregate.
The streaming jobs (routing, range filter, counts per key) live in
``quarry.streaming.feeds``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import feed_payload
from quarry.functions.scalars import json_encode
from quarry.sources.tables import read_table


def feed_json_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per message: topic, value text and seq from the payload, and whether
    the payload is not a valid JSON object."""
    msgs = read_table(spark, root, "feed_messages").select("msg_id", "payload").distinct()
    p = feed_payload(F.col("payload"))
    return msgs.select(
        "msg_id",
        p.topic.alias("p_topic"),
        p.value_text.alias("p_value"),
        p.seq.alias("p_seq"),
        p.corrupt.alias("corrupt"),
    )


def feed_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per message: compact JSON of msg_id and topic (a null topic is omitted)."""
    msgs = read_table(spark, root, "feed_messages").select("msg_id", "topic").distinct()
    return msgs.select("msg_id", json_encode("msg_id", "topic").alias("json"))


# SQL stating the same result (DuckDB dialect), used by the tests to check the jobs above
# and the streaming jobs over the same feed.

FEED_ENCODE_SQL = """
SELECT DISTINCT msg_id, CASE WHEN topic IS NULL THEN '{"msg_id":' || msg_id || '}'
                        ELSE '{"msg_id":' || msg_id || ',"topic":' || to_json(topic) || '}' END AS json
FROM feed_messages"""

FEED_INT_VALUES_SQL = """valid AS (
  SELECT DISTINCT msg_id, topic, received_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM feed_messages),
vals AS (
  SELECT msg_id, topic, received_at,
         CASE WHEN coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.value') AS BIGINT) END AS v
  FROM valid)"""

FEED_RANGE_SQL = f"WITH {FEED_INT_VALUES_SQL} SELECT msg_id, topic, v AS value FROM vals WHERE v > 120 AND v < 150"

FEED_ROUTING_SQL = f"""WITH {FEED_INT_VALUES_SQL}
SELECT topic, msg_id, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 1000000) AS batch_start, v AS value
FROM vals WHERE topic IN ('feed1', 'feed2', 'feed3', 'feed4', 'feed5') AND v IS NOT NULL"""

FEED_KEY_COUNTS_SQL = f"""WITH {FEED_INT_VALUES_SQL}
SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 1000000) AS batch_start,
       CAST(((v % 10) + 10) % 10 AS INTEGER) AS key, count(*) AS n
FROM vals WHERE v IS NOT NULL GROUP BY 1, 2"""

FEED_FIELDS_SQL = """
WITH d AS (SELECT DISTINCT msg_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM feed_messages),
o AS (SELECT msg_id, CASE WHEN coalesce(json_type(j) = 'OBJECT', false) THEN j END AS j FROM d)
SELECT msg_id,
       CASE WHEN json_type(j, '$.topic') = 'VARCHAR' THEN json_extract_string(j, '$.topic') END AS p_topic,
       CASE WHEN json_type(j, '$.value') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(j, '$.value') END AS p_value,
       CASE WHEN json_type(j, '$.seq') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.seq') AS BIGINT) END AS p_seq,
       j IS NULL AS corrupt
FROM o"""
