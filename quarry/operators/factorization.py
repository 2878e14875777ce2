"""Alternating least squares with distributed factors.

Each half-sweep joins the rating cells to the current factors of one side and
solves, for every id of the other side, (sum u u^T + reg m I) v = sum r u over
its m cells.  The entries of the normal equations are plain sums.  There are
many more of them than components of a factor, so an id with few cells has them
sent with their factors and summed where they arrive.  Those of a very popular
film are summed before the shuffle, so its raw cells never reach a single task.
Factors are kept in single precision, which halves what is sent.  They stay distributed and are written to the checkpoint folder after
every half-sweep, which cuts the lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalars import dot
from quarry.session import materialize


#: Ids with more cells than this per partition have their sums combined before the shuffle.
CROWD = 12
#: Scores that a task holds at once.
_SCORES = 1 << 22


def initial_factors(ids: DataFrame, id_col: str, rank: int, seed: int) -> DataFrame:
    """Repeatable pseudo-random factors in [0, 1) from a hash of (seed, id, k)."""
    comps = [
        (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.lit(k)), F.lit(1_000_003)) / F.lit(1_000_003.0)).cast("float").cast("double")
        for k in range(rank)
    ]
    return ids.select(id_col, F.array(*comps).alias("factor"))


def _batched_solve(rank: int, reg: float, target: str):
    """mapInPandas body: solve (A + reg m I) v = b for every id of a batch at
    once, and the id's squared error over its cells, sum r^2 - 2 v.b + v^T A v."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        eye = np.eye(rank)
        for pdf in batches:
            if pdf.empty:
                continue
            m = pdf["m"].to_numpy(dtype=np.float64)
            gram = np.stack(pdf["ata"].to_numpy()).reshape(-1, rank, rank)
            b = np.stack(pdf["atb"].to_numpy())
            v = np.linalg.solve(gram + reg * m[:, None, None] * eye, b[:, :, None])[:, :, 0].astype(np.float32).astype(np.float64)
            sse = pdf["rr"].to_numpy(dtype=np.float64) - 2 * np.einsum("ij,ij->i", v, b) + np.einsum(
                "ij,ijk,ik->i", v, gram, v
            )
            yield pd.DataFrame({target: pdf[target].to_numpy(), "factor": list(v), "sse": sse})

    return run


def _equation_sums(joined: DataFrame, target: str, rank: int) -> DataFrame:
    """The entries of each ``target`` id's normal equations, from cells with the factors they meet."""
    u = [F.col(f"_u{i}") for i in range(rank)]
    r = F.col("rating")
    joined = joined.select(target, "rating", *[F.col("factor")[i].cast("double").alias(f"_u{i}") for i in range(rank)])
    return joined.groupBy(target).agg(
        F.count(F.lit(1)).alias("m"), F.sum(r * r).alias("rr"),
        *[F.sum(u[i] * u[j]).alias(f"_a{i}_{j}") for i in range(rank) for j in range(i, rank)],
        *[F.sum(r * u[i]).alias(f"_b{i}") for i in range(rank)],
    )


def lay_out(cells: DataFrame, fixed_id: str, target: str) -> DataFrame:
    """Cells kept by the id whose factors they meet, with ``crowded``: whether their ``target`` has very many."""
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = cells.groupBy(target).agg((F.count(F.lit(1)) > CROWD * parts).alias("crowded"))
    return cells.join(sizes, target).repartition(parts, fixed_id).persist()


def solve_side(cells: DataFrame, fixed: DataFrame, fixed_id: str, target: str, rank: int, reg: float) -> DataFrame:
    """New factors of every ``target`` id, and its squared error over its cells.

    Cells may have been through ``lay_out``; otherwise all are summed before the shuffle."""
    factors = fixed.select(fixed_id, F.col("factor").cast("array<float>").alias("factor"))
    joined = cells.join(factors.hint("shuffle_hash"), fixed_id)
    if "crowded" in cells.columns:
        few = joined.where("not crowded").select(target, "rating", "factor").repartition(target)
        sums = _equation_sums(few, target, rank).union(_equation_sums(joined.where("crowded"), target, rank))
    else:
        sums = _equation_sums(joined, target, rank)
    gram = F.array(*[f"_a{min(i, j)}_{max(i, j)}" for i in range(rank) for j in range(rank)])
    summed = sums.select(target, "m", "rr", gram.alias("ata"), F.array(*[f"_b{i}" for i in range(rank)]).alias("atb"))
    key_type = cells.schema[target].dataType.simpleString()
    return summed.mapInPandas(
        _batched_solve(rank, reg, target), f"{target} {key_type}, factor array<double>, sse double"
    )


def rmse(cells: DataFrame, users: DataFrame, items: DataFrame, user: str, item: str) -> float:
    """Root mean square of rating - u.v over all cells, by joining the cells to both factor tables."""
    u = users.select(user, F.col("factor").alias("_u"))
    v = items.select(item, F.col("factor").alias("_v"))
    err = cells.join(u, user).join(v, item).select((F.col("rating") - dot("_u", "_v")).alias("e"))
    return float(err.agg(F.sqrt(F.avg(F.col("e") * F.col("e")))).first()[0])


def alternating_least_squares(
    cells: DataFrame, user: str, item: str, rank: int = 10, reg: float = 0.01, sweeps: int = 5, seed: int = 42
) -> tuple[list[tuple[int, float]], DataFrame, DataFrame]:
    """Run ``sweeps`` sweeps (items first, then users) from random user factors.

    Returns [(sweep, rmse over all cells)], and the final user and item factors.
    The error after a sweep comes from the user solves themselves (each user's
    squared error from its normal-equation sums), so no extra pass is needed."""
    cells = cells.select(user, item, F.col("rating").cast("double").alias("rating")).persist()
    n_cells = cells.count()
    users = materialize(initial_factors(cells.select(user).distinct(), user, rank, seed), "als-users")
    by_user, by_item = lay_out(cells, user, item), lay_out(cells, item, user)
    items = None
    trace = []
    try:
        for sweep in range(1, sweeps + 1):
            items = materialize(solve_side(by_user, users, user, item, rank, reg), "als-items")
            users = materialize(solve_side(by_item, items, item, user, rank, reg), "als-users")
            sse = users.agg(F.sum("sse")).first()[0] or 0.0
            trace.append((sweep, float(np.sqrt(max(sse, 0.0) / n_cells)) if n_cells else float("nan")))
    finally:
        for kept in (cells, by_user, by_item):
            kept.unpersist()
    return trace, users, items


def best_unseen(
    users: DataFrame, items: DataFrame, cells: DataFrame, user: str, item: str, most: int = 10, block: int = 1 << 14
) -> DataFrame:
    """The ``most`` items per user with the highest products of factors, without those the user has a cell for.

    ``block`` users and four times as many items meet in a task, which scores a
    few users at a time and hands on at most ``most`` items per user, so the full
    user-by-item table never exists.  Ties go to the smaller item.  Returns the
    user, ``position``, the item and ``score``."""
    user_blocks, item_blocks = max(1, -(-users.count() // block)), max(1, -(-items.count() // (4 * block)))
    of_user, of_item = F.pmod(F.xxhash64(user), F.lit(user_blocks)), F.pmod(F.xxhash64(item), F.lit(item_blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rated = cells.groupBy(user, of_item.alias("item_block")).agg(F.collect_set(item).alias("rated"))  # at most a block of items
    waiting = users.select(user, "factor", of_user.alias("user_block"), every(item_blocks).alias("item_block"))
    waiting = waiting.join(rated, [user, "item_block"], "left")
    offered = items.select(item, "factor", of_item.alias("item_block"), every(user_blocks).alias("user_block"))

    def score(asking: pd.DataFrame, offer: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or offer.empty:
            return pd.DataFrame({user: [], item: [], "score": []})
        offer = offer.sort_values(item)
        ids = offer[item].to_numpy()
        names, rated = asking[user].to_numpy(), asking["rated"].to_numpy()
        wishes, offers = np.stack(asking["factor"].to_numpy()), np.stack(offer["factor"].to_numpy()).T
        found, rows = [], max(1, _SCORES // len(ids))
        for first in range(0, len(names), rows):
            scores = wishes[first : first + rows] @ offers
            for row, seen in zip(scores, rated[first : first + rows]):
                if seen is not None:
                    row[np.searchsorted(ids, seen)] = -np.inf
            tops = np.maximum.reduceat(scores, np.arange(0, len(ids), 64), axis=1)
            # the best items score at least as much as the last of the best runs of 64
            least = np.partition(tops, -most, axis=1)[:, -most, None] if tops.shape[1] >= most else -np.inf
            row, column = np.nonzero((scores >= least) & (scores > -np.inf))
            score = scores[row, column]
            order = np.lexsort((column, -score, row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < most]
            found.append(pd.DataFrame({user: names[first + row[order]], item: ids[column[order]], "score": score[order]}))
        return pd.concat(found)

    keys = ["user_block", "item_block"]
    schema = f"{user} long, {item} long, score double"
    near = waiting.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(score, schema)
    order = Window.partitionBy(user).orderBy(F.col("score").desc(), item)
    ranked = near.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return ranked.select(user, "position", item, "score")
