"""Sensor jobs: fits of flow on speed (elastic net, OLS, coefficient table),
held-out predictions and the time-ordered split.  Streaming scoring lives in
``quarry.streaming.sensors``."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import keyed_bucket
from quarry.operators.regression import elastic_net_line, ols_line, save_line
from quarry.operators.ranking import global_row_number
from quarry.operators.splits import ordered_split
from quarry.session import materialize
from quarry.sources.tables import read_table

SPLIT_SEED = 12345


def sensor_line_fit(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net line of flow on speed (penalty 0.3, L1 share 0.8)."""
    return elastic_net_line(read_table(spark, root, "sensor_readings"), "speed", "flow")


def run_sensor_line_fit(spark: SparkSession, root: str, model_path: str) -> str:
    """Fit and save the line as a one-row parameter table."""
    return save_line(sensor_line_fit(spark, root), model_path)


def sensor_ols_fit(spark: SparkSession, root: str) -> DataFrame:
    return ols_line(read_table(spark, root, "sensor_readings"), "speed", "flow")


def sensor_coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    """Estimates, standard errors, t values and two-sided p values of the OLS
    fit of flow on speed, from the normal-equation solver's summary."""
    pairs = read_table(spark, root, "sensor_readings").filter(
        F.col("speed").isNotNull() & F.col("flow").isNotNull()
    )
    data = VectorAssembler(inputCols=["speed"], outputCol="features").transform(pairs)
    model = LinearRegression(featuresCol="features", labelCol="flow", regParam=0.0, solver="normal").fit(data)
    s = model.summary
    se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    rows = [
        ("intercept", float(model.intercept), float(se[1]), float(tv[1]), float(pv[1])),
        ("speed", float(model.coefficients[0]), float(se[0]), float(tv[0]), float(pv[0])),
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, std_err double, t_value double, p_value double")


def sensor_single_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fit the elastic-net line on the keyed half of readings and predict the
    other half; the fitted line is a one-row scalar subquery."""
    readings = read_table(spark, root, "sensor_readings")
    bucket = keyed_bucket(SPLIT_SEED, "reading_id")
    line = elastic_net_line(readings.filter(bucket < 5000), "speed", "flow")
    slope = line.select("slope").scalar()
    intercept = line.select("intercept").scalar()
    test = readings.filter((bucket >= 5000) & F.col("speed").isNotNull())
    return test.select("reading_id", "flow", (intercept + slope * F.col("speed")).alias("prediction"))


def sensor_ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """Earliest 49% of readings (by read_at, then reading_id) train, the rest test."""
    readings = read_table(spark, root, "sensor_readings").select("reading_id", "read_at")
    split = ordered_split(readings, [F.col("read_at").asc(), F.col("reading_id").asc()], 49)
    return split.select("reading_id", "seq", "part")


def flag_glitches(pairs: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Add ``glitch``: whether a value lies over 1.5 quartile ranges outside its group's quartiles.

    Quartiles are exact.  They are read off one distributed ranking of all
    values, so a group may hold any share of the rows."""
    pairs = materialize(pairs, "pairs")
    values = pairs.select(group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_v")).select(group, "_v.*")
    ranked = global_row_number(values, [F.col(group), F.col("column"), F.col("value")], "_place")
    firsts = ranked.groupBy(group, "column").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    place = lambda q: F.col("_first") + q * (F.col("_n") - 1)
    at = lambda p: F.max(F.when(F.col("_place") == p, F.col("value")))
    quartiles = ranked.join(firsts, [group, "column"]).groupBy(group, "column", "_first", "_n").agg(
        *[at(f(place(q))).alias(f"_{name}{k}") for k, q in ((1, 0.25), (3, 0.75)) for name, f in (("low", F.floor), ("high", F.ceil))]
    )
    quartile = lambda k, q: F.col(f"_low{k}") + (F.col(f"_high{k}") - F.col(f"_low{k}")) * (place(q) - F.floor(place(q)))
    bounds = quartiles.select(group, "column", quartile(1, 0.25).alias("q1"), quartile(3, 0.75).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fences = bounds.groupBy(group).agg(*[
        F.max(F.when(F.col("column") == c, F.struct((F.col("q1") - reach).alias("least"), (F.col("q3") + reach).alias("most")))).alias(f"_{c}")
        for c in columns
    ])
    outside = [(F.col(c) < F.col(f"_{c}.least")) | (F.col(c) > F.col(f"_{c}.most")) for c in columns]
    return pairs.join(fences, group).select(*pairs.columns, reduce(or_, outside).alias("glitch"))


def well_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Readings with finite speed and flow, and whether they are glitches within their well."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("speed", "flow")]
    readings = read_table(spark, root, "sensor_readings").where(finite[0] & finite[1])
    return flag_glitches(readings.select("reading_id", "well_id", "speed", "flow"), "well_id", ["speed", "flow"])


def fit_wells(pairs: DataFrame) -> DataFrame:
    """Per well: readings kept and set aside, and the least-squares line of flow on speed over those kept."""
    kept = ~F.col("glitch")
    speed, flow = F.when(kept, F.col("speed")), F.when(kept, F.col("flow"))
    sums = pairs.groupBy("well_id").agg(
        F.count_if(kept).alias("n_kept"), F.count_if(F.col("glitch")).alias("n_glitches"),
        (F.min(speed) < F.max(speed)).alias("_speeds"), (F.min(flow) < F.max(flow)).alias("_flows"),
        F.avg(speed).alias("_x"), F.avg(flow).alias("_y"),
        F.covar_pop(speed, flow).alias("_xy"), F.var_pop(speed).alias("_xx"), F.var_pop(flow).alias("_yy"),
    )
    slope = F.when(F.col("_speeds"), F.try_divide("_xy", "_xx"))
    r2 = F.when(F.col("_speeds") & F.col("_flows"), F.try_divide(F.col("_xy") * F.col("_xy"), F.col("_xx") * F.col("_yy")))
    return sums.select(
        "well_id", "n_kept", "n_glitches", slope.alias("slope"), (F.col("_y") - slope * F.col("_x")).alias("intercept"), r2.alias("r2")
    )


def well_flow_models(spark: SparkSession, root: str) -> DataFrame:
    """A line of flow on speed for every well, without its glitch readings."""
    return fit_wells(well_pairs(spark, root))


def run_well_flow_models(spark: SparkSession, root: str, output: str) -> dict[str, int]:
    """Write the lines to ``models`` and the glitch readings to ``quarantine`` under ``output``."""
    pairs = materialize(well_pairs(spark, root), "well-pairs")
    fit_wells(pairs).write.mode("overwrite").parquet(f"{output}/models")
    glitches = pairs.where("glitch").drop("glitch")
    glitches.write.mode("overwrite").parquet(f"{output}/quarantine")
    return {"glitches": glitches.count()}


# SQL stating the same result (DuckDB dialect), used by the tests to check the jobs above.

_PAIR_MOMENTS = """SELECT count(*) AS n, avg(speed) AS mx, avg(flow) AS my, stddev_pop(speed) AS sx,
       stddev_pop(flow) AS sy, covar_pop(speed, flow) AS cxy"""

_ELASTIC_SLOPE = """CASE WHEN sx = 0 OR sy = 0 THEN 0.0
       ELSE sign(cxy / sx) * greatest(abs(cxy / sx) - 0.24, 0) / (1 + 0.06 / sy) / sx END"""

LINE_FIT_SQL = f"""
WITH m AS ({_PAIR_MOMENTS} FROM sensor_readings WHERE speed IS NOT NULL AND flow IS NOT NULL),
s AS (SELECT *, {_ELASTIC_SLOPE} AS slope FROM m)
SELECT slope, my - slope * mx AS intercept, n FROM s"""

OLS_FIT_SQL = """
WITH m AS (SELECT count(*) AS n, avg(speed) AS mx, avg(flow) AS my, var_pop(speed) AS vx,
                  covar_pop(speed, flow) AS cxy, corr(speed, flow) AS r
           FROM sensor_readings WHERE speed IS NOT NULL AND flow IS NOT NULL)
SELECT CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept, n,
       CASE WHEN vx > 0 THEN r * r END AS r2 FROM m"""

_BUCKET = "('0x' || substr(md5('12345:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT % 10000"

SINGLE_PREDICTIONS_SQL = f"""
WITH m AS ({_PAIR_MOMENTS} FROM sensor_readings
           WHERE speed IS NOT NULL AND flow IS NOT NULL AND {_BUCKET} < 5000),
s AS (SELECT *, {_ELASTIC_SLOPE} AS slope FROM m)
SELECT reading_id, flow, (my - slope * mx) + slope * speed AS prediction
FROM sensor_readings, s WHERE {_BUCKET} >= 5000 AND speed IS NOT NULL"""

ORDERED_SPLIT_SQL = """
WITH o AS (SELECT reading_id, row_number() OVER (ORDER BY read_at, reading_id) AS seq FROM sensor_readings),
n AS (SELECT count(*) AS n FROM sensor_readings)
SELECT reading_id, seq, CASE WHEN seq <= n * 49 // 100 THEN 'train' ELSE 'test' END AS part FROM o, n"""

STREAM_SCORING_SQL = f"""
WITH m AS ({_PAIR_MOMENTS} FROM sensor_readings
           WHERE speed IS NOT NULL AND flow IS NOT NULL AND read_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'),
s AS (SELECT *, {_ELASTIC_SLOPE} AS slope FROM m)
SELECT reading_id, make_timestamp(epoch_us(read_at)) AS read_at, (my - slope * mx) + slope * speed AS prediction
FROM sensor_readings, s WHERE read_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND speed IS NOT NULL"""

# OLS coefficient table; the two-sided p value of Student's t with df = n - 2
# is the regularized incomplete beta I_x(df/2, 1/2) at x = df / (df + t^2),
# evaluated by its continued fraction (one half-step per recursive row, using
# the symmetry I_x(a, b) = 1 - I_(1-x)(b, a) where the fraction converges slowly).
COEFFICIENT_TABLE_SQL = """
WITH RECURSIVE pairs AS (SELECT speed AS x, flow AS y FROM sensor_readings WHERE speed IS NOT NULL AND flow IS NOT NULL),
mom AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, covar_pop(x, y) AS cxy FROM pairs),
fit AS (SELECT n, mx, n * vx AS sxx, cxy / vx AS slope, my - cxy / vx * mx AS intercept FROM mom),
sse AS (SELECT sum(power(p.y - (f.intercept + f.slope * p.x), 2)) AS sse FROM pairs p, fit f),
terms AS (
  SELECT 'intercept' AS term, f.intercept AS coefficient,
         sqrt(s.sse / (f.n - 2) * (1.0 / f.n + f.mx * f.mx / f.sxx)) AS std_err, f.n - 2 AS df FROM fit f, sse s
  UNION ALL
  SELECT 'speed', f.slope, sqrt(s.sse / (f.n - 2) / f.sxx), f.n - 2 FROM fit f, sse s),
prm AS (SELECT term, coefficient, std_err, coefficient / std_err AS t_value, df / 2.0 AS a0, 0.5 AS b0,
               df / (df + power(coefficient / std_err, 2)) AS x0 FROM terms),
beta AS (SELECT *, x0 > (a0 + 1) / (a0 + b0 + 2) AS flip,
                CASE WHEN x0 > (a0 + 1) / (a0 + b0 + 2) THEN 1 - x0 ELSE x0 END AS x,
                CASE WHEN x0 > (a0 + 1) / (a0 + b0 + 2) THEN b0 ELSE a0 END AS a,
                CASE WHEN x0 > (a0 + 1) / (a0 + b0 + 2) THEN a0 ELSE b0 END AS b FROM prm),
start AS (SELECT term, 1 - (a + b) * x / (a + 1) AS d0 FROM beta),
cf(term, s, c, d, h) AS (
  SELECT term, 0, 1.0::DOUBLE, 1 / (sign(d0) * greatest(abs(d0), 1e-300)), 1 / (sign(d0) * greatest(abs(d0), 1e-300))
  FROM start
  UNION ALL
  SELECT cf.term, cf.s + 1, q.c, q.d, cf.h * q.d * q.c
  FROM cf JOIN beta USING (term),
       LATERAL (SELECT CASE WHEN abs(1 + k.aa * cf.d) < 1e-300 THEN 1e300 ELSE 1 / (1 + k.aa * cf.d) END AS d,
                       CASE WHEN abs(1 + k.aa / cf.c) < 1e-300 THEN 1e-300 ELSE 1 + k.aa / cf.c END AS c
                FROM (SELECT CASE WHEN (cf.s + 1) % 2 = 1
                             THEN ((cf.s + 2) // 2) * (beta.b - (cf.s + 2) // 2) * beta.x
                                  / ((beta.a - 1 + 2 * ((cf.s + 2) // 2)) * (beta.a + 2 * ((cf.s + 2) // 2)))
                             ELSE -(beta.a + (cf.s + 1) // 2) * (beta.a + beta.b + (cf.s + 1) // 2) * beta.x
                                  / ((beta.a + 2 * ((cf.s + 1) // 2)) * (beta.a + 1 + 2 * ((cf.s + 1) // 2))) END AS aa) k) q
  WHERE cf.s < 600
)
SELECT beta.term, coefficient, std_err, t_value, CASE WHEN flip THEN 1 - fr.v ELSE fr.v END AS p_value
FROM beta JOIN cf ON cf.term = beta.term AND cf.s = 600,
     LATERAL (SELECT exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * ln(x) + b * ln(1 - x)) * cf.h / a AS v) fr"""

WELL_MODELS_SQL = """
WITH p AS (SELECT well_id, speed, flow FROM sensor_readings WHERE isfinite(speed) AND isfinite(flow)),
q AS (SELECT well_id, quantile_cont(speed, 0.25) AS s1, quantile_cont(speed, 0.75) AS s3,
             quantile_cont(flow, 0.25) AS f1, quantile_cont(flow, 0.75) AS f3 FROM p GROUP BY well_id),
k AS (SELECT p.*, speed BETWEEN s1 - 1.5 * (s3 - s1) AND s3 + 1.5 * (s3 - s1)
                  AND flow BETWEEN f1 - 1.5 * (f3 - f1) AND f3 + 1.5 * (f3 - f1) AS kept FROM p JOIN q USING (well_id)),
m AS (SELECT well_id, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_glitches,
             min(speed) FILTER (kept) < max(speed) FILTER (kept) AS speeds, min(flow) FILTER (kept) < max(flow) FILTER (kept) AS flows,
             regr_slope(flow, speed) FILTER (kept) AS slope, regr_intercept(flow, speed) FILTER (kept) AS intercept,
             regr_r2(flow, speed) FILTER (kept) AS r2 FROM k GROUP BY well_id)
SELECT well_id, n_kept, n_glitches, CASE WHEN speeds THEN slope END, CASE WHEN speeds THEN intercept END,
       CASE WHEN speeds AND flows THEN r2 END FROM m"""
