"""Descriptive statistics: counts, distinct counts, sums, frequency tables,
histograms and medians, each as a single aggregate where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import top_by


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_distinct(col).alias("n"))


def total_revenue(df: DataFrame, price: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(price), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def purchase_summary(events: DataFrame, user: str, product: str, price: str, by: list[str] | None = None) -> DataFrame:
    """Purchases, distinct users, exact revenue and the most bought product
    (ties to the smallest name), overall or per ``by`` group.

    The events are reduced once to one row per (group, user, product); the
    totals, the distinct users and the top product are all computed from that
    much smaller grain, whose shuffle is shared by the branches."""
    by = by or []
    grain = events.groupBy(*by, user, product).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(price).alias("_rev")
    )
    totals = grain.groupBy(*by).agg(
        F.sum("_n").alias("purchases"),
        F.count_distinct(user).alias("unique_users"),
        F.sum("_rev").alias("revenue"),
    )
    per_product = grain.groupBy(*by, product).agg(F.sum("_n").alias("_n"))
    top = per_product.groupBy(*by).agg(top_by(F.col("_n"), F.col(product)).alias("_top"))
    if by:
        joined = totals.join(top, by, "left")
    else:
        joined = totals.withColumn("_top", top.select("_top").scalar())
    return joined.select(
        *by,
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("unique_users", F.lit(0)).cast("long").alias("unique_users"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.col("_top.name").alias("top_product"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("top_count"),
    )


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """n, min, max and mean in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(col).alias("min_value"),
        F.max(col).alias("max_value"),
        F.avg(col).alias("mean_value"),
    )


def cardinality_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Row count and number of distinct values per column, null counting as a value.

    One aggregate: ``count_distinct`` of a one-field struct counts a null value
    as its own group, and every column is counted in the same pass."""
    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_distinct(F.struct(F.col(c))).alias(f"_g{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_g{i}").alias("n_groups")) for i, c in enumerate(cols)])
    )
    return wide.select(F.col("_rows").alias("n_rows"), stacked.alias("s")).select(
        "s.column_name", "n_rows", "s.n_groups"
    )


def histogram(
    spark: SparkSession, values: DataFrame, col: str, lo: int = 0, width: int = 5, bins: int = 17,
    count_name: str = "n",
) -> DataFrame:
    """Counts in half-open bins [lo + i*width, lo + (i+1)*width), every bin
    present (empty ones as 0), values outside the range left out.

    The data side is a partial-aggregated group-by on the bin; the bin list is
    generated with ``range`` and left-joined, so nothing depends on the data size."""
    hi = lo + width * bins
    v = F.col(col)
    counted = (
        values.filter((v >= lo) & (v < hi))
        .groupBy(((F.floor((v - lo) / width) * width) + lo).cast("int").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    all_bins = spark.range(bins).select((F.col("id") * width + lo).cast("int").alias("bin_start"))
    return all_bins.join(F.broadcast(counted), "bin_start", "left").select(
        "bin_start", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def truncated_median(col: Column) -> Column:
    """Exact median; for an even count, the mean of the two middle values
    truncated toward zero."""
    return F.median(col).cast("int")


def mean_median(df: DataFrame, col: str) -> DataFrame:
    """total, n, integer mean (truncated) and integer median of a column."""
    c = F.col(col)
    agg = df.agg(
        F.sum(c).cast("long").alias("total"),
        F.count(c).alias("n"),
        truncated_median(c).alias("median"),
    )
    return agg.select(
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        "n",
        F.when(F.col("n") > 0, (F.col("total") / F.col("n")).cast("int")).alias("mean"),
        "median",
    )


def top_products(df: DataFrame, product: str, k: int = 1) -> DataFrame:
    """The k most frequent values, ties by value ascending (a top-k report)."""
    counts = df.groupBy(product).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(product).asc()).limit(k)


def preview_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    return df.orderBy(*order).limit(n)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """All rows of both; columns are matched by position and keep the names of ``a``."""
    return a.union(b)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct().orderBy(col)


def count_by_year(df: DataFrame, date_col: str, default: int = 1900, name: str = "n") -> DataFrame:
    """Rows per year taken from the last four characters of a date text,
    the ``default`` year standing for unknown dates."""
    from quarry.functions.scalars import year_from_suffix

    return df.groupBy(year_from_suffix(date_col, default).alias("year")).agg(F.count(F.lit(1)).alias(name))


def item_age_counts(df: DataFrame, date_col: str, as_of: int, default: int = 1900, name: str = "n") -> DataFrame:
    """Rows per age (as_of minus year), unknown dates left out."""
    from quarry.functions.scalars import year_from_suffix

    year = year_from_suffix(date_col, default)
    return df.filter(year != default).groupBy((F.lit(as_of) - year).cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias(name)
    )


def activity_per_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key, positioned from least to most active (ties by key)."""
    from quarry.operators.ranking import ranked_counts

    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return ranked_counts(counts, name, key, ascending=True)
