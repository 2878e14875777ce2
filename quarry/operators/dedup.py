"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``time_col`` (null times
    lose), then the greatest ``tiebreak`` values.  Exact repeats collapse.

    A single hash aggregate: ``max`` over a struct is partial-aggregated on the
    map side, so a hot key is pre-combined before the shuffle."""
    ordered = F.struct(
        F.col(time_col).isNotNull().alias("_has_time"),
        F.col(time_col).alias("_t"),
        *[F.col(c).alias(f"_tb_{c}") for c in tiebreak],
        *[F.col(c).alias(f"_c_{c}") for c in carry],
    )
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(
        *keys,
        F.col("_best._t").alias(time_col),
        *[F.col(f"_best._tb_{c}").alias(c) for c in tiebreak],
        *[F.col(f"_best._c_{c}").alias(c) for c in carry],
    )


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """The rating that counts for each (user_id, movie_id): the latest by
    rated_epoch, null times losing, remaining ties keeping the highest rating."""
    return latest_per_key(ratings, ["user_id", "movie_id"], "rated_epoch", ["rating"], []).select(
        "user_id", "movie_id", "rating", "rated_epoch"
    )


def top_by(count: Column, name: Column) -> Column:
    """Aggregate giving the struct (neg_count, name) of the most frequent name,
    ties to the smallest name in byte order: ``min`` of (-count, name)."""
    return F.min(F.struct((-count).alias("neg"), name.alias("name")))
