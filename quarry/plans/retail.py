"""Retail purchase jobs: coding raw text rows and a regularized regression of
the purchase amount, fitted on labelled rows and applied to unlabelled ones."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import (
    binary_flag, category_code, int_or_default, int_or_zero, range_midpoint, strip_affix_int, whole_number,
)
from quarry.operators.effects import category_effects
from quarry.sources.tables import read_table

# Terms of the purchase model, in model order; age is coded but not a term.
RETAIL_TERMS = [
    "product_id", "gender", "occupation", "city_category", "stay_in_current_city_years",
    "marital_status", "product_category_1", "product_category_2", "product_category_3",
]


def clean_retail(df: DataFrame, carry: list | None = None) -> DataFrame:
    """Code raw text rows as integers in one projection.

    product_id and stay: strip a leading 'P' or else a trailing '+' (null 0);
    gender: 1 for exactly 'M'; age: midpoint of 'a-b' or n of 'n+';
    city: A/B/other as 0/1/2; occupation, marital status and category 1:
    whole number with null 0; categories 2 and 3: null 8; purchase: whole number."""
    return df.select(
        *(carry or []),
        "user_id",
        strip_affix_int("product_id").alias("product_id"),
        binary_flag("gender", "M").alias("gender"),
        range_midpoint("age").alias("age"),
        int_or_zero("occupation").alias("occupation"),
        category_code("city_category", {"A": 0, "B": 1}, 2).alias("city_category"),
        strip_affix_int("stay_in_current_city_years").alias("stay_in_current_city_years"),
        int_or_zero("marital_status").alias("marital_status"),
        int_or_zero("product_category_1").alias("product_category_1"),
        int_or_default("product_category_2", 8).alias("product_category_2"),
        int_or_default("product_category_3", 8).alias("product_category_3"),
        whole_number("purchase").alias("purchase"),
    )


def retail_sales_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return clean_retail(read_table(spark, root, "retail_records"))


def write_retail_predictions(spark: SparkSession, root: str, out_path: str) -> str:
    retail_purchase_regression(spark, root).write.mode("overwrite").parquet(out_path)
    return out_path


def retail_purchase_regression(spark: SparkSession, root: str) -> DataFrame:
    """Elastic net (penalty 0.3, L1 share 0.8, 10 iterations) of purchase on
    the nine coded terms, fitted once on labelled rows and applied to the
    unlabelled rows whose terms are all readable."""
    raw = read_table(spark, root, "retail_records")
    coded = clean_retail(raw, [F.col("product_id").alias("raw_product_id")])
    complete = F.lit(True)
    for t in RETAIL_TERMS:
        complete = complete & F.col(t).isNotNull()
    usable = coded.filter(complete)
    assembler = VectorAssembler(inputCols=RETAIL_TERMS, outputCol="features")
    train = assembler.transform(usable.filter(F.col("purchase").isNotNull())).select(
        "features", F.col("purchase").cast("double").alias("label")
    )
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(train)
    to_score = assembler.transform(usable.filter(F.col("purchase").isNull()))
    return model.transform(to_score).select(
        "user_id", F.col("raw_product_id").alias("product_id"), "prediction"
    )


EFFECTS_FORMULA = (
    "purchase ~ gender + age + occupation + city_category + stay_in_current_city_years + marital_status"
    " + product_category_1 + product_category_2 + product_category_3"
)


def retail_purchase_effects(spark: SparkSession, root: str, formula: str = EFFECTS_FORMULA) -> DataFrame:
    """How much each level of the formula's terms raises or lowers the purchase amount, other terms equal.

    Levels are the raw texts; rows count whose purchase is a whole number."""
    rows = read_table(spark, root, "retail_records").withColumn("purchase", whole_number("purchase"))
    return category_effects(rows, formula)


# SQL stating the same result (DuckDB dialect), used by the tests to check the cleaning job.

def _whole(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '-?[0-9]+') THEN TRY_CAST(trim({expr}) AS INTEGER) END"


def _affix(col: str) -> str:
    t = f"trim({col})"
    rest = (
        f"CASE WHEN starts_with({t}, 'P') THEN substr({t}, 2) "
        f"WHEN ends_with({t}, '+') THEN substr({t}, 1, length({t}) - 1) ELSE {t} END"
    )
    return f"CASE WHEN {col} IS NULL THEN 0 ELSE {_whole(rest)} END"


RETAIL_CLEANING_SQL = f"""
SELECT user_id, {_affix('product_id')} AS product_id,
  CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS gender,
  CASE WHEN regexp_full_match(age, ' *[0-9]+ *- *[0-9]+ *')
       THEN CAST((CAST(trim(split_part(age, '-', 1)) AS INTEGER) + CAST(trim(split_part(age, '-', 2)) AS INTEGER)) // 2 AS INTEGER)
       WHEN regexp_full_match(age, ' *[0-9]+ *\\+ *') THEN CAST(trim(replace(age, '+', '')) AS INTEGER) END AS age,
  CASE WHEN occupation IS NULL THEN 0 ELSE {_whole('occupation')} END AS occupation,
  CASE WHEN city_category = 'A' THEN 0 WHEN city_category = 'B' THEN 1 ELSE 2 END AS city_category,
  {_affix('stay_in_current_city_years')} AS stay_in_current_city_years,
  CASE WHEN marital_status IS NULL THEN 0 ELSE {_whole('marital_status')} END AS marital_status,
  CASE WHEN product_category_1 IS NULL THEN 0 ELSE {_whole('product_category_1')} END AS product_category_1,
  CASE WHEN product_category_2 IS NULL THEN 8 ELSE {_whole('product_category_2')} END AS product_category_2,
  CASE WHEN product_category_3 IS NULL THEN 8 ELSE {_whole('product_category_3')} END AS product_category_3,
  {_whole('purchase')} AS purchase
FROM retail_records"""
