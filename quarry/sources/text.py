"""Readers for delimited text inputs: declared, untyped, inferred and raw-line forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import number_or_zero
from quarry.sources.schemas import PAGE_FEATURES

#: Stands for a quoted empty field while a file is read; Unicode keeps this code point out of texts.
_EMPTY = "\uffff"
GENRES = 19


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = False
) -> DataFrame:
    """Comma, tab or pipe separated text with a declared schema."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)


def read_csv_untyped(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Every column as text, named from the header or ``_c0, _c1, ...``."""
    return spark.read.option("header", header).option("sep", sep).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header row plus inferred types.  Inference costs an extra pass; prefer a declared schema."""
    return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)


def read_quoted(spark: SparkSession, path: str, sep: str, schema: T.StructType | None = None) -> DataFrame:
    """Delimited text whose quoted fields may hold separators, doubled quotes and line breaks.

    An empty field is null when bare and an empty text when quoted.  Without a
    schema, columns are texts named by the header.  A quoted line break may stand
    anywhere, so a file is read by one task: large tables need many files."""
    reader = spark.read.options(
        sep=sep, quote='"', escape='"', multiLine=True, lineSep="\n", emptyValue=_EMPTY, header=schema is None
    )
    rows = (reader.schema(schema) if schema else reader).csv(path)
    texts = {f.name for f in rows.schema if isinstance(f.dataType, T.StringType)}
    return rows.select(*[
        F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns
    ])


def load_films(spark: SparkSession, path: str) -> DataFrame:
    """The film catalogue from pipe-separated files without a header; the genre flags are the last fields."""
    flags = [f"flag_{i}" for i in range(GENRES)]
    texts = ["title", "release_date", "video_release_date", "url"]
    schema = ", ".join(["movie_id long", *(f"{c} string" for c in texts), *(f"{c} int" for c in flags)])
    rows = read_quoted(spark, path, "|", T.StructType.fromDDL(schema))
    return rows.select("movie_id", *texts, F.array(*flags).alias("genre_flags"))


def load_pages(spark: SparkSession, path: str) -> DataFrame:
    """Labelled page features with the page's texts, from tab-separated files with a header.

    Features are numbers in table order; an unreadable one is 0."""
    rows = read_quoted(spark, path, "\t")
    features = F.array(*[number_or_zero(c) for c in ["alchemy_category_score", *PAGE_FEATURES]])
    return rows.select(
        F.col("urlid").cast("long").alias("urlid"), "url", "boilerplate", "alchemy_category",
        features.alias("features"), F.col("label").try_cast("int").alias("label"),
    )


def rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each ``user::film::rating::time`` line with its fields and whether it is ``valid``: four whole numbers, the time may be empty."""
    fields = F.split("value", "::", -1)
    whole = F.col("value").rlike(r"\A(-?[0-9]+::){3}(-?[0-9]+)?\z")
    names = {"user_id": "long", "movie_id": "long", "rating": "float", "rated_epoch": "long"}
    typed = [F.get(fields, i).try_cast(kind).alias(name) for i, (name, kind) in enumerate(names.items())]
    return spark.read.text(path).select("value", whole.alias("valid"), *typed)


def load_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The ratings of all valid lines, repeats kept."""
    return rating_lines(spark, path).where("valid").drop("value", "valid")


def invalid_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines to set aside, as they were written."""
    return rating_lines(spark, path).where("not valid").select("value")


def read_text_records(spark: SparkSession, path: str, sep: str, names: list[str]) -> DataFrame:
    """Raw lines split into positional fields, with no quoting rules.

    Missing trailing fields become null rather than failing the job.
    """
    parts = F.split(F.col("value"), _regex_quote(sep), -1)
    return spark.read.text(path).select(
        *[F.get(parts, i).alias(n) for i, n in enumerate(names)]
    )


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Typed (userId int, movieId int, rating float, timestamp long) records."""
    raw = read_text_records(spark, path, sep, ["userId", "movieId", "rating", "timestamp"])
    return raw.select(
        F.col("userId").try_cast("int").alias("userId"),
        F.col("movieId").try_cast("int").alias("movieId"),
        F.col("rating").try_cast("float").alias("rating"),
        F.col("timestamp").try_cast("long").alias("timestamp"),
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """One basket per line, items separated by spaces."""
    from quarry.functions.parsing import basket_items

    return spark.read.text(path).select(basket_items(F.col("value")).alias("items"))


def read_labeled_tsv(spark: SparkSession, path: str, skip: int = 4) -> DataFrame:
    """Tab-separated rows: quotes stripped, the last field is the label, the
    fields from index ``skip`` up to it are features, and ``?`` becomes 0."""
    fields = F.split(F.regexp_replace(F.col("value"), '"', ""), "\t", -1)
    feats = F.slice(fields, skip + 1, F.size(fields) - skip - 1)
    return spark.read.text(path).select(
        F.element_at(fields, -1).try_cast("double").alias("label"),
        F.transform(
            feats, lambda v: F.when(v == "?", F.lit(0.0)).otherwise(v.try_cast("double"))
        ).alias("features"),
    )


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


def sql_over_view(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
