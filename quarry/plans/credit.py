"""Card-holder jobs: frequency indexing of categories, feature vectors,
ordinary least squares of balance with one-hot categories, an elastic net on
the numeric attributes, and the keyed 80/20 split."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import keyed_bucket
from quarry.operators.evaluation import regression_metrics
from quarry.sources.tables import read_table

NUMERIC = ["income", "credit_limit", "rating", "cards", "age", "education"]
CATEGORICAL = ["gender", "student", "married", "ethnicity"]
SPLIT_SEED = 12345


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def category_indexer(handle_invalid: str = "error") -> StringIndexer:
    """Index each category column by row count, most frequent first, ties in
    ascending order of the value."""
    return StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
        stringOrderType="frequencyDesc", handleInvalid=handle_invalid,
    )


def credit_category_index(spark: SparkSession, root: str) -> DataFrame:
    holders = read_table(spark, root, "credit_profiles")
    indexed = category_indexer().fit(holders).transform(holders)
    return indexed.select("user_id", *[F.col(f"{c}_idx").cast("int").alias(f"{c}_idx") for c in CATEGORICAL])


def feature_pipeline(handle_invalid: str = "error") -> list:
    """Index and one-hot the categories (k-1 indicators; the last code is all
    zeros), then assemble the six numbers and the indicators in order."""
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        dropLast=True, handleInvalid=handle_invalid,
    )
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    return [category_indexer(handle_invalid), encoder, assembler]


def credit_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    holders = _complete(read_table(spark, root, "credit_profiles"), NUMERIC)
    model = Pipeline(stages=feature_pipeline()).fit(holders)
    return model.transform(holders).select("user_id", vector_to_array("features").alias("features"))


def balance_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    holders = _complete(read_table(spark, root, "credit_profiles"), NUMERIC + ["balance"])
    holders = holders.withColumn("label", F.col("balance").cast("double"))
    bucket = keyed_bucket(SPLIT_SEED, "user_id")
    return holders.filter(bucket < 8000), holders.filter(bucket >= 8000)


def fit_balance_model(train: DataFrame):
    """OLS of balance on numbers and one-hot categories learned on training
    rows; a category unseen in training gets its own slot."""
    ols = LinearRegression(regParam=0.0, solver="normal", labelCol="label")
    return Pipeline(stages=feature_pipeline("keep") + [ols]).fit(train)


def credit_balance_regression(spark: SparkSession, root: str) -> DataFrame:
    train, test = balance_split(spark, root)
    model = fit_balance_model(train)
    return model.transform(test).select("user_id", "balance", "prediction")


def run_credit_balance_regression(spark: SparkSession, root: str, model_path: str) -> dict[str, float]:
    """Fit, save the fitted pipeline and report R squared on the test rows."""
    train, test = balance_split(spark, root)
    model = fit_balance_model(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test)
    return regression_metrics(scored, "label", "prediction").first().asDict()


def credit_numeric_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic net (penalty 0.3, L1 share 0.8, 10 iterations) of balance on the
    six numbers; coefficients on the original scale plus the intercept."""
    holders = _complete(read_table(spark, root, "credit_profiles"), NUMERIC + ["balance"])
    data = VectorAssembler(inputCols=NUMERIC, outputCol="features").transform(holders).select(
        "features", F.col("balance").cast("double").alias("label")
    )
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(data)
    rows = [(t, float(c)) for t, c in zip(NUMERIC, model.coefficients.toArray())] + [
        ("intercept", float(model.intercept))
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def credit_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Errors on held-out card holders of the least-squares model, of an elastic
    net on the numeric attributes, and of always guessing the training mean."""
    train, test = (part.na.drop(subset=CATEGORICAL) for part in balance_split(spark, root))
    numbers = VectorAssembler(inputCols=NUMERIC, outputCol="numbers")
    net = LinearRegression(featuresCol="numbers", labelCol="label", maxIter=10, regParam=0.3, elasticNetParam=0.8)
    scored = {
        "ols": fit_balance_model(train).transform(test),
        "elastic_net": Pipeline(stages=[numbers, net]).fit(train).transform(test),
        "mean": test.withColumn("prediction", F.lit(train.agg(F.avg("label")).first()[0])),
    }
    rows = [regression_metrics(of, "label", "prediction").withColumn("model", F.lit(model)) for model, of in scored.items()]
    return reduce(DataFrame.union, rows).select(
        "model", F.col("n").alias("n_test"), "mse", "rmse", "r2", "explained_variance"
    )


def keyed_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 80/20 train/test label per holder from a hash of its key."""
    holders = read_table(spark, root, "credit_profiles").select("user_id")
    part = F.when(keyed_bucket(SPLIT_SEED, "user_id") < 8000, "train").otherwise("test")
    return holders.select("user_id", part.alias("part"))


# SQL stating the same result (DuckDB dialect), used by the tests to check the jobs above.

KEYED_SPLIT_SQL = """
SELECT user_id,
       CASE WHEN ('0x' || substr(md5('12345:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 8000
            THEN 'train' ELSE 'test' END AS part
FROM credit_profiles"""


def _frequency_code(col: str) -> str:
    return (
        f"(SELECT {col} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS INTEGER) AS code "
        f"FROM credit_profiles GROUP BY {col})"
    )


CATEGORY_INDEX_SQL = f"""
SELECT p.user_id, g.code AS gender_idx, s.code AS student_idx, m.code AS married_idx, e.code AS ethnicity_idx
FROM credit_profiles p
JOIN {_frequency_code('gender')} g ON p.gender = g.v
JOIN {_frequency_code('student')} s ON p.student = s.v
JOIN {_frequency_code('married')} m ON p.married = m.v
JOIN {_frequency_code('ethnicity')} e ON p.ethnicity = e.v"""


def _codes_sql(col: str) -> str:
    return (
        f"(SELECT {col} AS v, row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS code, "
        f"count(*) OVER () AS k FROM kept GROUP BY {col})"
    )


def _indicators_sql(alias: str) -> str:
    return f"list_transform(range(0, {alias}.k - 1), lambda i: CASE WHEN {alias}.code = i THEN 1.0 ELSE 0.0 END)"


FEATURE_VECTORS_SQL = f"""
WITH kept AS (SELECT * FROM credit_profiles WHERE {' AND '.join(f'{c} IS NOT NULL' for c in NUMERIC)})
SELECT kept.user_id,
       CAST([{', '.join(NUMERIC)}] AS DOUBLE[]) || {_indicators_sql('g')} || {_indicators_sql('s')}
         || {_indicators_sql('m')} || {_indicators_sql('e')} AS features
FROM kept
JOIN {_codes_sql('gender')} g ON kept.gender = g.v
JOIN {_codes_sql('student')} s ON kept.student = s.v
JOIN {_codes_sql('married')} m ON kept.married = m.v
JOIN {_codes_sql('ethnicity')} e ON kept.ethnicity = e.v"""
