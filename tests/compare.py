"""Order-insensitive comparison of a Spark result with a DuckDB query stating the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "purchase_lines", "app_users", "films", "film_ratings", "retail_records", "credit_profiles", "page_stats",
    "text_snippets", "basket_lines", "point_lines", "feed_messages", "sensor_readings",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return "nonfinite"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of(values, digits: int) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in values), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
