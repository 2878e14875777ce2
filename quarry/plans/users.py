"""User-profile jobs: typed profiles, age histogram, occupation tables,
cardinality profile, one-of-k coding, and ratings by occupation and time of day."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import hour_of_day, time_of_day, whole_number
from quarry.operators.dedup import counted_ratings
from quarry.operators.profiling import cardinality_profile, histogram
from quarry.operators.ranking import ranked_counts
from quarry.plans.films import COUNTED_RATINGS_SQL
from quarry.sources.tables import read_table

PROFILE_COLUMNS = ["user_id", "age", "gender", "occupation", "zip_code"]


def typed_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id", whole_number("age").alias("age"), "gender", "occupation", "zip_code"
    )


def ingest_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Typed user table; an unreadable age becomes null."""
    return typed_users(read_table(spark, root, "app_users"))


def unreadable_ages(users: DataFrame) -> DataFrame:
    """Quarantine: rows whose age text is present but is not a whole number."""
    return users.filter(F.col("age").isNotNull() & whole_number("age").isNull())


def write_user_profiles(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    raw = read_table(spark, root, "app_users")
    typed_users(raw).write.mode("overwrite").parquet(f"{out_dir}/users")
    unreadable_ages(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {"users": f"{out_dir}/users", "quarantine": f"{out_dir}/quarantine"}


def user_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users per five-year age bin from 0 to 85, all seventeen bins kept."""
    ages = ingest_user_profiles(spark, root).select("age")
    return histogram(spark, ages, "age", lo=0, width=5, bins=17, count_name="users")


def occupation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per occupation, positions from least to most common."""
    counts = read_table(spark, root, "app_users").groupBy("occupation").agg(F.count(F.lit(1)).alias("users"))
    return ranked_counts(counts, "users", "occupation", ascending=True).select(
        F.col("position").cast("int").alias("position"), "occupation", "users"
    )


def user_cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and distinct values (null as one value) of every profile column."""
    return cardinality_profile(read_table(spark, root, "app_users"), PROFILE_COLUMNS)


def occupation_one_of_k(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical code per occupation and a full-width one-of-k indicator per user."""
    users = read_table(spark, root, "app_users").select("user_id", "occupation")
    indexer = StringIndexer(inputCol="occupation", outputCol="_code", stringOrderType="alphabetAsc")
    coded = indexer.fit(users).transform(users)
    encoded = OneHotEncoder(inputCol="_code", outputCol="_vec", dropLast=False).fit(coded).transform(coded)
    return encoded.select(
        "user_id",
        "occupation",
        F.col("_code").cast("int").alias("code"),
        vector_to_array("_vec").cast("array<int>").alias("indicator"),
    )


def occupation_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counted ratings and mean rating by rater occupation and time of day.

    Ratings are reduced to (user, time of day) sums before meeting the user
    table, and the occupation lookup is one row per user."""
    rated = counted_ratings(read_table(spark, root, "film_ratings")).select(
        "user_id", "rating", time_of_day(hour_of_day("rated_epoch")).alias("time_of_day")
    )
    per_user = rated.groupBy("user_id", "time_of_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    users = read_table(spark, root, "app_users").select("user_id", "occupation")
    joined = per_user.join(users, "user_id", "left")
    return joined.groupBy("occupation", "time_of_day").agg(
        F.sum("_n").alias("ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")
    )


# SQL stating the same result (DuckDB dialect), used by the tests to check the jobs above.

AGE_SQL = "CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END"

USER_PROFILES_SQL = f"SELECT user_id, {AGE_SQL} AS age, gender, occupation, zip_code FROM app_users"

AGE_HISTOGRAM_SQL = f"""
WITH a AS (SELECT {AGE_SQL} AS age FROM app_users),
b AS (SELECT CAST(range * 5 AS INTEGER) AS bin_start FROM range(0, 17))
SELECT b.bin_start, count(a.age) AS users
FROM b LEFT JOIN a ON a.age >= b.bin_start AND a.age < b.bin_start + 5 GROUP BY b.bin_start"""

OCCUPATION_COUNTS_SQL = """
WITH c AS (SELECT occupation, count(*) AS users FROM app_users GROUP BY occupation)
SELECT CAST(row_number() OVER (ORDER BY users, occupation) AS INTEGER) AS position, occupation, users FROM c"""

CARDINALITY_SQL = """
SELECT 'user_id' AS column_name, count(*) AS n_rows, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_groups FROM app_users
UNION ALL SELECT 'age', count(*), count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) FROM app_users
UNION ALL SELECT 'gender', count(*), count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) FROM app_users
UNION ALL SELECT 'occupation', count(*), count(DISTINCT occupation) + max(CASE WHEN occupation IS NULL THEN 1 ELSE 0 END) FROM app_users
UNION ALL SELECT 'zip_code', count(*), count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) FROM app_users"""

ONE_OF_K_SQL = """
WITH codes AS (SELECT occupation, CAST(row_number() OVER (ORDER BY occupation) - 1 AS INTEGER) AS code
               FROM (SELECT DISTINCT occupation FROM app_users)),
k AS (SELECT count(*) AS k FROM codes)
SELECT u.user_id, u.occupation, c.code,
       CAST(list_transform(range(0, k.k), lambda i: CASE WHEN i = c.code THEN 1 ELSE 0 END) AS INTEGER[]) AS indicator
FROM app_users u JOIN codes c ON u.occupation = c.occupation, k"""

OCCUPATION_TIME_SQL = f"""WITH {COUNTED_RATINGS_SQL},
t AS (SELECT c.rating, u.occupation,
             coalesce(CAST((c.rated_epoch % 86400 + 86400) % 86400 // 3600 AS INTEGER), 0) AS h
      FROM counted c LEFT JOIN app_users u ON c.user_id = u.user_id)
SELECT occupation,
       CASE WHEN h BETWEEN 7 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 13 THEN 'lunch'
            WHEN h BETWEEN 14 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END AS time_of_day,
       count(*) AS ratings, avg(rating) AS mean_rating
FROM t GROUP BY 1, 2"""
