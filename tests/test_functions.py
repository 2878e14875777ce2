"""Column functions on hand-made values, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from quarry.functions import (
    basket_items, feed_payload, hour_of_day, interval_start, json_encode, keyed_bucket, number_or_zero,
    point_fields, purchase_fields, range_midpoint, strip_affix_int, time_of_day, whole_number, word_tokens,
    year_from_suffix,
)


def one_column(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_year_from_suffix(spark):
    values = ["01-Jan-1995", "12-Jun-95", "1995", "unknown", "", None, "00-000-0000", "x199a"]
    got = [r[0] for r in one_column(spark, values).select(year_from_suffix("v")).collect()]
    assert got == [1995, 1900, 1995, 1900, 1900, 1900, 0, 1900]


def test_whole_number(spark):
    values = [" 42 ", "-5", "4O", "unknown", "", None, "99999999999", "3.0"]
    got = [r[0] for r in one_column(spark, values).select(whole_number("v")).collect()]
    assert got == [42, -5, None, None, None, None, None, None]


def test_strip_affix_and_midpoint(spark):
    values = ["P007", "P4+", "4+", "X123", "P", "", None, " 10+ ", "0-17", "55+", "55 +", "17-"]
    rows = one_column(spark, values).select(strip_affix_int("v"), range_midpoint("v")).collect()
    assert [r[0] for r in rows] == [7, None, 4, None, None, None, 0, 10, None, 55, 55, None]
    assert [r[1] for r in rows] == [None, None, 4, None, None, None, None, 10, 8, 55, 55, None]


def test_number_or_zero(spark):
    values = ["?", " 1.5 ", "-1", "abc", "NaN", None, "1e3"]
    got = [r[0] for r in one_column(spark, values).select(number_or_zero("v")).collect()]
    assert got == [0.0, 1.5, -1.0, 0.0, 0.0, 0.0, 1000.0]


def test_hours_and_time_of_day(spark):
    epochs = [0, 7 * 3600, 11 * 3600 + 3599, 12 * 3600, 13 * 3600, 14 * 3600, 17 * 3600, 18 * 3600,
              22 * 3600, 23 * 3600, -1, None]
    rows = one_column(spark, epochs, "long").select(hour_of_day("v").alias("h")).select(
        "h", time_of_day("h")
    ).collect()
    assert [r[0] for r in rows] == [0, 7, 11, 12, 13, 14, 17, 18, 22, 23, 23, 0]
    assert [r[1] for r in rows] == ["night", "morning", "morning", "lunch", "lunch", "afternoon", "afternoon",
                                    "evening", "evening", "night", "night", "night"]


def test_time_of_day_hours_beyond_a_day(spark):
    rows = one_column(spark, [24, 25, None], "int").select(time_of_day("v")).collect()
    assert [r[0] for r in rows] == ["night", "night", None]


def test_hour_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_column(spark, [3600 * 5], "long").select(hour_of_day("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 5


def test_interval_start_is_epoch_aligned(spark):
    df = spark.createDataFrame([(1_700_000_007_123_456,)], "us long").select(F.timestamp_micros("us").alias("t"))
    got = df.select(F.unix_micros(interval_start("t", 10))).first()[0]
    assert got == 1_700_000_000_000_000


def test_purchase_fields(spark):
    # Made-up feed lines covering each way a line can be malformed.
    lines = [" a , b ,12.5 ", "a,b,12.", "a,b,N/A", "a,b", "a,b,c,1", "a, ,1", "a,b,50", "a,b,12,50", "", "a,b,1.234"]
    rows = one_column(spark, lines).select(purchase_fields(F.col("v")).alias("f")).select("f.*").collect()
    assert [r["valid"] for r in rows] == [True, True, False, False, False, False, True, False, False, False]
    assert rows[0]["user"] == "a" and rows[0]["product"] == "b" and float(rows[0]["price"]) == 12.5
    assert float(rows[6]["price"]) == 50.0


def test_point_fields(spark):
    lines = ["1.5\t1,2,3", "2\t1,2", "x\t1,2,3", "2 1,2,3", "NaN\t1,2,3", "1\t1,2,3\t4", "-1e1\t-1,0.5,+2"]
    rows = one_column(spark, lines).select(point_fields(F.col("v"), 3).alias("p")).select("p.*").collect()
    assert [r["valid"] for r in rows] == [True, False, False, False, False, False, True]
    assert rows[6]["label"] == -10.0 and rows[6]["features"] == [-1.0, 0.5, 2.0]


def test_feed_payload(spark):
    payloads = ['{"topic":"feed1","value":16,"seq":3}', '{"topic":"clock","value":"177","seq":2}',
                '{"topic": "t" , "value": 12.5, "x": 1}', '{"topic":"feed1","val', '[1,2]', '{"value":-7}']
    rows = one_column(spark, payloads).select(feed_payload(F.col("v")).alias("p")).select("p.*").collect()
    assert [r["corrupt"] for r in rows] == [False, False, False, True, True, False]
    assert [r["int_value"] for r in rows] == [16, None, None, None, None, -7]
    assert [r["value_text"] for r in rows] == ["16", "177", "12.5", None, None, "-7"]
    assert [r["seq"] for r in rows] == [3, 2, None, None, None, None]


def test_basket_items_and_tokens(spark):
    rows = one_column(spark, ["milk  Bread milk ", "", "b a"]).select(
        basket_items(F.col("v")), word_tokens(F.col("v"))
    ).collect()
    assert rows[0][0] == ["Bread", "milk"] and rows[1][0] == [] and rows[2][0] == ["a", "b"]
    assert rows[0][1] == ["milk", "", "bread", "milk"] and rows[1][1] == []


def test_tokens_lower_case_unicode(spark):
    got = one_column(spark, ["ÉCOLE\tStraße  X"]).select(word_tokens(F.col("v"))).first()[0]
    assert got == ["école", "straße", "", "x"]


def test_json_encode(spark):
    df = spark.createDataFrame([(1, "feed1"), (2, None), (3, 'é"x')], "msg_id long, topic string")
    got = [r[0] for r in df.select(json_encode("msg_id", "topic")).collect()]
    assert got == ['{"msg_id":1,"topic":"feed1"}', '{"msg_id":2}', '{"msg_id":3,"topic":"é\\"x"}']


@pytest.mark.parametrize("key", [1, 12345, 9_000_001])
def test_keyed_bucket_matches_md5(spark, key):
    import hashlib

    want = int(hashlib.md5(f"12345:{key}".encode()).hexdigest()[:8], 16) % 10000
    got = spark.createDataFrame([(key,)], "k long").select(keyed_bucket(12345, "k")).first()[0]
    assert got == want


def test_closing_line_breaks_and_type_suffixes_are_no_numbers(spark):
    values = ["25\n", "25\r", "3d", "2f", "1.50\r"]
    row = one_column(spark, values).select(whole_number("v"), range_midpoint("v"), number_or_zero("v")).collect()
    assert [tuple(r) for r in row] == [(None, None, 0.0)] * len(values)
    lines = one_column(spark, ["ann,cup,1.50\r", "ann,cup,1.50\n", "ann,cup,1.50"]).select(purchase_fields(F.col("v")).alias("f"))
    assert [r["f"]["valid"] for r in lines.collect()] == [False, False, True]


def test_payload_numbers_as_written_and_nothing_after_the_object(spark):
    payloads = {
        '{"value": 12.50}': (False, "12.50", None), '{"value":1e3}': (False, "1e3", None), '{"value":12.0}': (False, "12.0", None),
        '{"inner":{"value":7},"value":8}': (False, "8", 8), '{"inner":{"value":7}}': (False, None, None),
        r'{"a":"\"value\": 5, x-1","value":-0.50 }': (False, "-0.50", None),
        '{"value":1} x': (True, None, None), '{"value":1},{"value":2}': (True, None, None), "[1]": (True, None, None),
    }
    rows = one_column(spark, list(payloads)).select("v", feed_payload(F.col("v")).alias("p")).collect()
    assert {r["v"]: (r["p"]["corrupt"], r["p"]["value_text"], r["p"]["int_value"]) for r in rows} == payloads
