"""Repeatable splits: per-user holdouts, contiguous folds and ordered splits
(keyed random splits are ``quarry.operators.features.random_split``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_row_number


def holdout_per_user(
    df: DataFrame, user: str, order: list[Column], start: int = 1, stop: int = 10
) -> DataFrame:
    """Number each user's rows in ``order`` and put places ``start..stop`` in test.

    The numbering comes from one global distributed sort on (user, order...),
    which splits a very active user across partitions, minus the place of the
    user's first row.  No single task holds a whole user."""
    ranked = global_row_number(df, [F.col(user).asc(), *order], "_g")
    firsts = ranked.groupBy(user).agg(F.min("_g").alias("_first"))
    out = ranked.join(firsts, user).withColumn("seq", F.col("_g") - F.col("_first") + 1)
    return out.drop("_g", "_first").withColumn(
        "split", F.when((F.col("seq") >= start) & (F.col("seq") <= stop), "test").otherwise("train")
    )


def kfold_contiguous(df: DataFrame, order: list[Column], k: int = 5, name: str = "fold") -> DataFrame:
    """Cut the ordered rows into k consecutive blocks; the first n mod k blocks
    hold one extra row (the sizes ``ntile`` gives), numbered 1..k."""
    ranked = global_row_number(df, order, "_seq")
    n = ranked.count()
    q, r = divmod(n, k)
    seq = F.col("_seq")
    big = r * (q + 1)
    fold = F.when(seq <= big, F.floor((seq - 1) / F.lit(q + 1)) + 1)
    if q > 0:
        fold = fold.otherwise(F.floor((seq - big - 1) / F.lit(q)) + r + 1)
    return ranked.withColumn(name, fold.cast("int")).drop("_seq")


def ordered_split(df: DataFrame, order: list[Column], train_percent: int = 49) -> DataFrame:
    """The first floor(percent * n / 100) rows in ``order`` are train, the rest
    test; adds seq and part.  Integer arithmetic, so the cut is exact."""
    ranked = global_row_number(df, order, "seq")
    n = ranked.count()
    cut = (n * train_percent) // 100
    return ranked.withColumn("part", F.when(F.col("seq") <= cut, "train").otherwise("test"))
