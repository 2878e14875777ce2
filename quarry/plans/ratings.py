"""Rating jobs: statistics, value counts, activity per user, time-of-day tags,
keyed upserts, fact table, per-user holdouts and contiguous folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import epoch_to_timestamp, hour_of_day, time_of_day, whole_number
from quarry.operators.dedup import counted_ratings
from quarry.operators.profiling import activity_per_key
from quarry.operators.splits import holdout_per_user, kfold_contiguous
from quarry.plans.films import COUNTED_RATINGS_SQL, YEAR_SQL, typed_catalogue
from quarry.sources.storage import names_in, path_exists
from quarry.sources.tables import read_table
from quarry.sources.text import sql_over_view


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return counted_ratings(read_table(spark, root, "film_ratings"))


def rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max and mean of the counted ratings in one aggregate."""
    return ratings(spark, root).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("rating").alias("mean_rating"),
    )


def rating_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return ratings(spark, root).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def ratings_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Counted ratings per user, positions from least to most active."""
    ranked = activity_per_key(ratings(spark, root), "user_id", "ratings")
    return ranked.select("position", "user_id", "ratings")


def rating_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Each counted rating with its UTC hour and named time of day."""
    hour = hour_of_day("rated_epoch")
    return ratings(spark, root).select(
        "user_id", "movie_id", "rating", "rated_epoch", hour.alias("hour"), time_of_day(hour).alias("time_of_day")
    )


def merge_ratings(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge change records into a ratings table keyed by (user_id, movie_id).

    The merge keeps, per key, the latest rated_epoch (null times lose, ties to
    the highest rating).  That choice is associative and commutative, so the
    result is the same for any order or batching of the changes, and applying
    the same records again changes nothing."""
    cols = ["user_id", "movie_id", "rating", "rated_epoch"]
    union = changes.select(*cols) if current is None else current.select(*cols).unionByName(changes.select(*cols))
    merged = counted_ratings(union)
    return merged.select(*cols, epoch_to_timestamp("rated_epoch").alias("rated_at"))


def upsert_film_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The keyed ratings table after applying every change record once."""
    return merge_ratings(None, read_table(spark, root, "film_ratings"))


def apply_rating_changes(spark: SparkSession, changes: DataFrame, table_dir: str) -> str:
    """Merge ``changes`` into the newest finished version of the table under
    ``table_dir`` and write the result as a new version, whose path is returned.

    Versions are folders v0, v1 and so on.  One that a failed run left without
    its success marker is neither read nor overwritten."""
    numbers = sorted(int(name[1:]) for name in names_in(spark, table_dir) if name[:1] == "v" and name[1:].isdecimal())
    finished = [n for n in numbers if path_exists(spark, f"{table_dir}/v{n}/_SUCCESS")]
    current = spark.read.parquet(f"{table_dir}/v{finished[-1]}") if finished else None
    out = f"{table_dir}/v{numbers[-1] + 1 if numbers else 0}"
    merge_ratings(current, changes).write.parquet(out)
    return out


#: Over the views ``active_months`` (user_id, month) and ``user_cohorts`` (user_id, cohort_month).
RETENTION_QUERY = """
WITH counts AS (
  SELECT cohort_month, CAST(months_between(month, cohort_month) AS INT) AS months_since, count(*) AS active_users
  FROM active_months JOIN user_cohorts USING (user_id) GROUP BY cohort_month, month),
sizes AS (SELECT cohort_month, active_users AS cohort_users FROM counts WHERE months_since = 0)
SELECT cohort_month, months_since, cohort_users, active_users, active_users / cohort_users AS retention
FROM counts JOIN sizes USING (cohort_month)"""


def viewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first ratings: how many of its users rate in each month after.

    The activity and the cohorts stay available to SQL as temporary views."""
    timed = read_table(spark, root, "film_ratings").where("rated_epoch IS NOT NULL")
    day = F.date_from_unix_date(F.floor(F.col("rated_epoch") / 86400).cast("int"))
    active = timed.select("user_id", F.trunc(day, "month").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    return sql_over_view(spark, RETENTION_QUERY, active_months=active, user_cohorts=cohorts)


def rating_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Every counted rating with its rater's profile and its film's title and year."""
    users = read_table(spark, root, "app_users").select(
        "user_id", whole_number("age").alias("age"), "gender", "occupation"
    )
    films = typed_catalogue(read_table(spark, root, "films")).select("movie_id", "title", "release_year")
    facts = ratings(spark, root)
    return (
        facts.join(users, "user_id", "left")
        .join(films, "movie_id", "left")
        .select(
            "user_id", "movie_id", "rating", epoch_to_timestamp("rated_epoch").alias("rated_at"),
            "age", "gender", "occupation", "title", "release_year",
        )
    )


def write_rating_fact_table(spark: SparkSession, root: str, out_path: str) -> str:
    rating_fact_table(spark, root).write.mode("overwrite").parquet(out_path)
    return out_path


def rating_holdout_per_user(spark: SparkSession, root: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Each user's first ``start..stop`` counted ratings in time go to test, the rest to train."""
    order = [F.col("rated_epoch").asc_nulls_first(), F.col("movie_id").asc()]
    split = holdout_per_user(ratings(spark, root), "user_id", order, start, stop)
    return split.select("user_id", "movie_id", "rating", "rated_epoch", "seq", "split")


def write_rating_holdout(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    split = rating_holdout_per_user(spark, root)
    split.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    return {"test": f"{out_dir}/split=test", "train": f"{out_dir}/split=train"}


def rating_kfold(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Counted ratings in time order cut into k contiguous folds."""
    order = [F.col("rated_epoch").asc_nulls_first(), F.col("user_id").asc(), F.col("movie_id").asc()]
    return kfold_contiguous(ratings(spark, root), order, k).select("user_id", "movie_id", "rating", "fold")


def write_rating_folds(spark: SparkSession, root: str, out_dir: str, k: int = 5) -> list[str]:
    """Fold i's test set is fold i; its training set is every other fold."""
    folds = rating_kfold(spark, root, k)
    folds.write.mode("overwrite").partitionBy("fold").parquet(f"{out_dir}/folds")
    stored = spark.read.parquet(f"{out_dir}/folds")
    paths = []
    for i in range(1, k + 1):
        stored.filter(F.col("fold") == i).write.mode("overwrite").parquet(f"{out_dir}/test{i}")
        stored.filter(F.col("fold") != i).write.mode("overwrite").parquet(f"{out_dir}/train{i}")
        paths += [f"{out_dir}/test{i}", f"{out_dir}/train{i}"]
    return paths


# SQL stating the same result (DuckDB dialect), used by the tests to check the jobs above.


HOUR_SQL = "coalesce(CAST((rated_epoch % 86400 + 86400) % 86400 // 3600 AS INTEGER), 0)"
TIME_OF_DAY_SQL = """CASE WHEN h BETWEEN 7 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 13 THEN 'lunch'
  WHEN h BETWEEN 14 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END"""

RATING_STATS_SQL = f"""WITH {COUNTED_RATINGS_SQL}
SELECT count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating FROM counted"""

RATING_VALUE_COUNTS_SQL = f"WITH {COUNTED_RATINGS_SQL} SELECT rating, count(*) AS n FROM counted GROUP BY rating"

RATINGS_PER_USER_SQL = f"""WITH {COUNTED_RATINGS_SQL},
per AS (SELECT user_id, count(*) AS ratings FROM counted GROUP BY user_id)
SELECT row_number() OVER (ORDER BY ratings, user_id) AS position, user_id, ratings FROM per"""

RATING_TIME_OF_DAY_SQL = f"""WITH {COUNTED_RATINGS_SQL},
t AS (SELECT *, {HOUR_SQL} AS h FROM counted)
SELECT user_id, movie_id, rating, rated_epoch, h AS hour, {TIME_OF_DAY_SQL} AS time_of_day FROM t"""

UPSERT_RATINGS_SQL = f"""WITH {COUNTED_RATINGS_SQL}
SELECT user_id, movie_id, rating, rated_epoch, make_timestamp(rated_epoch * 1000000) AS rated_at FROM counted"""

RATING_FACT_SQL = f"""WITH {COUNTED_RATINGS_SQL}
SELECT c.user_id, c.movie_id, c.rating, make_timestamp(c.rated_epoch * 1000000) AS rated_at,
       CASE WHEN regexp_full_match(trim(u.age), '-?[0-9]+') THEN TRY_CAST(trim(u.age) AS INTEGER) END AS age,
       u.gender, u.occupation, f.title,
       CASE WHEN f.movie_id IS NULL THEN NULL ELSE ({YEAR_SQL}) END AS release_year
FROM counted c LEFT JOIN app_users u ON c.user_id = u.user_id LEFT JOIN films f ON c.movie_id = f.movie_id"""

HOLDOUT_SQL = f"""WITH {COUNTED_RATINGS_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_epoch ASC NULLS FIRST, movie_id) AS seq FROM counted)
SELECT user_id, movie_id, rating, rated_epoch, seq,
       CASE WHEN seq BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split FROM s"""

KFOLD_SQL = f"""WITH {COUNTED_RATINGS_SQL}
SELECT user_id, movie_id, rating,
       CAST(ntile(5) OVER (ORDER BY rated_epoch ASC NULLS FIRST, user_id, movie_id) AS INTEGER) AS fold
FROM counted"""

VIEWER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_epoch * 1000000))::DATE AS month
           FROM film_ratings WHERE rated_epoch IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM a),
n AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM c JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_users"""
