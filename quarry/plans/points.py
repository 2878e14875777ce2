"""Labelled-point jobs over the stored feed: the parsed points and a ten-feature
logistic classifier by full-batch descent.  Online regression over the
point stream lives in ``quarry.streaming.points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import point_fields
from quarry.operators.classification import logistic_gradient_descent
from quarry.sources.tables import read_table

DIM = 100


def parsed_points(lines: DataFrame) -> DataFrame:
    """line_id, arrived_at, label and features of valid lines, plus ``valid`` and the raw line."""
    p = point_fields(F.col("line"), DIM)
    return lines.select(
        "line_id", "arrived_at", "line", p.valid.alias("valid"), p.label.alias("label"), p.features.alias("features")
    )


def valid_points(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "point_lines").distinct()
    return parsed_points(lines).filter("valid").select("line_id", "arrived_at", "label", "features")


def point_logistic_descent(spark: SparkSession, root: str, iters: int = 5) -> DataFrame:
    """Logistic weights for sign(label) on the first ten features, five full-batch steps from zero."""
    points = valid_points(spark, root).select(
        F.slice("features", 1, 10).alias("x"),
        F.when(F.col("label") > 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("y"),
    )
    w = logistic_gradient_descent(points, "x", "y", 10, iters)
    return spark.createDataFrame([(j + 1, float(v)) for j, v in enumerate(w)], "feature int, weight double")


# SQL stating the same result (DuckDB dialect), used by the tests to check parsing.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FINITE = f"(regexp_full_match(trim({{v}}), '{_NUMBER}') AND isfinite(TRY_CAST(trim({{v}}) AS DOUBLE)))"

PARSED_POINTS_SQL = f"""
WITH d AS (SELECT DISTINCT line_id, arrived_at, line FROM point_lines),
h AS (SELECT line_id, arrived_at, string_split(line, chr(9)) AS h FROM d),
x AS (SELECT line_id, arrived_at, h, string_split(h[2], ',') AS xs FROM h WHERE len(h) = 2)
SELECT line_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, CAST(trim(h[1]) AS DOUBLE) AS label,
       list_transform(xs, lambda v: CAST(trim(v) AS DOUBLE)) AS features
FROM x
WHERE {_FINITE.format(v='h[1]')} AND len(xs) = {DIM}
  AND list_bool_and(list_transform(xs, lambda v: {_FINITE.format(v='v')}))"""


def _logistic_steps_sql(steps: int, dim: int) -> str:
    ctes = [
        f"w0 AS (SELECT range + 1 AS j, 0.0 AS w FROM range(0, {dim}))",
    ]
    for k in range(1, steps + 1):
        ctes.append(
            f"m{k} AS (SELECT p.rid, p.y, sum(w.w * p.x[w.j]) AS margin FROM p, w{k - 1} w GROUP BY p.rid, p.y)"
        )
        ctes.append(
            f"w{k} AS (SELECT w.j, w.w - sum((1 / (1 + exp(-m.y * m.margin)) - 1) * m.y * p.x[w.j]) AS w "
            f"FROM w{k - 1} w, m{k} m JOIN p ON m.rid = p.rid GROUP BY w.j, w.w)"
        )
    return ",\n".join(ctes)


LOGISTIC_DESCENT_SQL = f"""
WITH pts AS ({PARSED_POINTS_SQL}),
p AS (SELECT line_id AS rid, CASE WHEN label > 0 THEN 1.0 ELSE -1.0 END AS y, features[1:10] AS x FROM pts),
{_logistic_steps_sql(5, 10)}
SELECT CAST(j AS INTEGER) AS feature, w AS weight FROM w5"""
