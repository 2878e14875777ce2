"""Film catalogue jobs: typed catalogue, release-year profiles, imputation,
title search, and rating profiles per film and per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import year_from_suffix
from quarry.operators.dedup import counted_ratings
from quarry.operators.profiling import count_by_year, item_age_counts, mean_median, truncated_median
from quarry.sources.tables import read_table

UNKNOWN_YEAR = 1900
GENRE_COUNT = 19  # genre positions 0-18


def typed_catalogue(films: DataFrame) -> DataFrame:
    """movie_id, title, release_year (sentinel 1900 when unknown), genres (the
    positions 0-18 whose flag is 1, ascending), url and video_release_date.
    The positions are read without leaving the JVM: a filter over 0..18."""
    flags = F.col("genre_flags")
    last = F.least(F.size(flags), F.lit(GENRE_COUNT)) - 1
    genres = F.filter(F.sequence(F.lit(0), last), lambda i: F.get(flags, i) == 1)
    genres = F.when(F.size(flags) > 0, genres).otherwise(F.array().cast("array<int>"))
    return films.select(
        "movie_id",
        "title",
        year_from_suffix("release_date").alias("release_year"),
        genres.alias("genres"),
        "url",
        "video_release_date",
    )


def known_years(films: DataFrame) -> DataFrame:
    return films.select(year_from_suffix("release_date").alias("year")).filter(F.col("year") != UNKNOWN_YEAR)


def ingest_movie_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalogue to the typed catalogue, one row per film."""
    return typed_catalogue(read_table(spark, root, "films"))


def write_movie_catalog(spark: SparkSession, root: str, out_path: str) -> str:
    ingest_movie_catalog(spark, root).write.mode("overwrite").parquet(out_path)
    return out_path


def movie_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films per release year, the sentinel year for unknown dates included."""
    counts = count_by_year(read_table(spark, root, "films"), "release_date", UNKNOWN_YEAR, "films")
    return counts.withColumnRenamed("year", "release_year")


def movie_age_counts(spark: SparkSession, root: str, as_of: int = 2026) -> DataFrame:
    """Films per age (as_of minus release year), unknown dates left out."""
    return item_age_counts(read_table(spark, root, "films"), "release_date", as_of, UNKNOWN_YEAR, "films")


def movie_year_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Unknown release years replaced by the exact median of the known years.

    The median is a scalar subquery: one aggregate value read by the catalogue scan."""
    films = read_table(spark, root, "films").select(
        "movie_id", year_from_suffix("release_date").alias("year")
    )
    median = films.filter(F.col("year") != UNKNOWN_YEAR).agg(truncated_median(F.col("year"))).scalar()
    impute = (F.col("year") == UNKNOWN_YEAR) & median.isNotNull()
    return films.select(
        "movie_id",
        F.when(impute, median).otherwise(F.col("year")).cast("int").alias("release_year"),
        impute.alias("imputed"),
    )


def movie_year_mean_median(spark: SparkSession, root: str) -> DataFrame:
    """Sum, count, integer mean and integer median of the known release years."""
    return mean_median(known_years(read_table(spark, root, "films")), "year").select(
        "total", "n", F.col("mean").cast("int").alias("mean"), F.col("median").cast("int").alias("median")
    )


def release_year_approx_median(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the known years from a mergeable quantile sketch:
    bounded memory per task, rank error at most n / accuracy."""
    years = known_years(read_table(spark, root, "films"))
    agg = years.agg(
        F.percentile_approx("year", 0.5, accuracy).alias("median_approx"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(F.col("median_approx").cast("int").alias("median_approx"), "n")


def film_title_search(spark: SparkSession, root: str, needle: str = "Harbor") -> DataFrame:
    """Films whose title contains ``needle``, exact characters and case."""
    films = read_table(spark, root, "films")
    return films.filter(F.col("title").contains(needle)).select("movie_id", "title")


def per_film_ratings(ratings: DataFrame) -> DataFrame:
    """Count and sum of the counted ratings per film: the fact table is reduced
    to one row per film before it meets the catalogue."""
    return counted_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_sum")
    )


def movie_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per rated film: title, release year, number and mean of counted ratings."""
    per_film = per_film_ratings(read_table(spark, root, "film_ratings"))
    films = typed_catalogue(read_table(spark, root, "films")).select("movie_id", "title", "release_year")
    return per_film.join(films, "movie_id", "left").select(
        "movie_id", "title", "release_year", "ratings", (F.col("_sum") / F.col("ratings")).alias("mean_rating")
    )


def genre_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean of counted ratings per genre position.

    Ratings are first summed per film, so the genre explode runs over films,
    not over ratings."""
    per_film = per_film_ratings(read_table(spark, root, "film_ratings"))
    films = typed_catalogue(read_table(spark, root, "films")).select("movie_id", "genres")
    exploded = per_film.join(films, "movie_id").select(F.explode("genres").alias("genre"), "ratings", "_sum")
    return exploded.groupBy("genre").agg(
        F.sum("ratings").alias("ratings"), (F.sum("_sum") / F.sum("ratings")).alias("mean_rating")
    )


# SQL stating the same results (DuckDB dialect, tables as views under their names), used by
# the tests to check the jobs above.

YEAR_SQL = (
    "CASE WHEN length(release_date) >= 4 AND regexp_full_match(right(release_date, 4), '[0-9]{4}') "
    "THEN CAST(right(release_date, 4) AS INTEGER) ELSE 1900 END"
)

COUNTED_RATINGS_SQL = """counted AS (
  SELECT user_id, movie_id, rating, rated_epoch FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC) AS rn
    FROM film_ratings) WHERE rn = 1)"""

MOVIE_CATALOG_SQL = f"""
SELECT movie_id, title, {YEAR_SQL} AS release_year,
       CAST(list_filter(range(0, least(len(genre_flags), 19)), lambda i: genre_flags[i + 1] = 1) AS INTEGER[]) AS genres,
       url, video_release_date
FROM films"""

FILMS_PER_YEAR_SQL = f"SELECT {YEAR_SQL} AS release_year, count(*) AS films FROM films GROUP BY 1"

FILMS_PER_AGE_SQL = f"""
SELECT 2026 - y AS age, count(*) AS films
FROM (SELECT {YEAR_SQL} AS y FROM films) WHERE y <> 1900 GROUP BY 1"""

YEAR_IMPUTATION_SQL = f"""
WITH y AS (SELECT movie_id, {YEAR_SQL} AS year FROM films),
     m AS (SELECT CAST(trunc(median(year)) AS INTEGER) AS med FROM y WHERE year <> 1900)
SELECT movie_id,
       CASE WHEN year = 1900 AND med IS NOT NULL THEN med ELSE year END AS release_year,
       (year = 1900 AND med IS NOT NULL) AS imputed
FROM y, m"""

YEAR_MEAN_MEDIAN_SQL = f"""
WITH y AS (SELECT {YEAR_SQL} AS year FROM films)
SELECT coalesce(sum(year), 0)::BIGINT AS total, count(year) AS n,
       CAST(trunc(sum(year) / count(year)) AS INTEGER) AS mean,
       CAST(trunc(median(year)) AS INTEGER) AS median
FROM y WHERE year <> 1900"""

TITLE_SEARCH_SQL = "SELECT movie_id, title FROM films WHERE contains(title, 'Harbor')"

FILM_RATING_PROFILE_SQL = f"""
WITH {COUNTED_RATINGS_SQL},
per AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM counted GROUP BY movie_id)
SELECT per.movie_id, f.title, CASE WHEN f.movie_id IS NULL THEN NULL ELSE ({YEAR_SQL}) END AS release_year,
       per.ratings, per.mean_rating
FROM per LEFT JOIN films f ON per.movie_id = f.movie_id"""

GENRE_RATING_PROFILE_SQL = f"""
WITH {COUNTED_RATINGS_SQL},
g AS (SELECT movie_id, unnest(list_filter(range(0, least(len(genre_flags), 19)), lambda i: genre_flags[i + 1] = 1)) AS genre FROM films)
SELECT CAST(g.genre AS INTEGER) AS genre, count(*) AS ratings, avg(c.rating) AS mean_rating
FROM counted c JOIN g ON c.movie_id = g.movie_id GROUP BY g.genre"""
