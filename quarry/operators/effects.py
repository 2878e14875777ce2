"""Effects of categories on an amount: least squares over the levels of many terms.

The model is a formula such as ``purchase ~ gender + age``, each term taken as
categories.  Its normal equations need only how often two levels occur
together and what the amounts of a level add up to.  Spark counts these in one
pass; no row is ever widened to a column per level.  The equations are as
sparse as the counts and are solved by conjugate gradients, which also finds a
solution where levels depend on each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most pairs of levels that the driver takes; about 1 GB.
MOST_PAIRS = 20_000_000
SCHEMA = "term string, level string, n_rows long, effect double"


def parse_formula(formula: str) -> tuple[str, list[str]]:
    """``amount ~ a + b`` as the amount's column and the terms' columns."""
    amount, tilde, right = (part.strip() for part in formula.partition("~"))
    terms = [term.strip() for term in right.split("+")]
    if not tilde or not amount or not all(terms) or len(set(terms)) < len(terms):
        raise ValueError(f"not a formula of different terms: {formula!r}")
    return amount, terms


def level_counts(rows: DataFrame, amount: str, terms: list[str]) -> DataFrame:
    """``n`` and ``total`` (of the amount) for all rows, each level, and each pair of levels that occurs.

    Column ``i`` has the level of term i, with = before it and nothing for null; it is
    null where the row of counts isn't about that term."""
    names = [f"t{i}" for i in range(len(terms))]
    level = lambda t: F.coalesce(F.concat(F.lit("="), F.col(t).cast("string")), F.lit(""))
    coded = rows.select(*(level(t).alias(n) for t, n in zip(terms, names)), F.col(amount).cast("double").alias("amount"))
    sets = [[], *([n] for n in names), *combinations(names, 2)]
    return coded.groupingSets([[F.col(c) for c in s] for s in sets], *names).agg(
        *(F.col(n) for n in names), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")
    ).select(*names, "n", "total")


def solve_sparse(size: int, i: np.ndarray, j: np.ndarray, value: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve the symmetric, positive semidefinite equations with entries ``value`` at (i, j), by conjugate gradients."""
    scale = np.zeros(size)
    scale[i[i == j]] = 1 / np.sqrt(value[i == j])
    value = value * scale[i] * scale[j]
    times = lambda x: np.bincount(i, value * x[j], size)
    x, left = np.zeros(size), right * scale
    step, error = left.copy(), left @ left
    goal = error * 1e-28
    for _ in range(50 * size + 100):
        if error <= goal:
            break
        moved = times(step)
        if not (bend := step @ moved) > 0:
            break
        x += error / bend * step
        left -= error / bend * moved
        step, error = left + (left @ left) / error * step, left @ left
    return x * scale


def category_effects(rows: DataFrame, formula: str) -> DataFrame:
    """``term``, ``level``, n_rows and ``effect`` for each level of the formula's terms, and the intercept.

    An effect is the difference from the term's baseline, its most frequent
    level (ties to the first in byte order, null last), with the other terms
    equal.  A null is a level of its own.  Without rows there are no effects."""
    spark = rows.sparkSession
    amount, terms = parse_formula(formula)
    counts = level_counts(rows.where(F.col(amount).isNotNull()), amount, terms)
    found = counts.limit(MOST_PAIRS + 1).toPandas()
    if len(found) > MOST_PAIRS:
        raise ValueError("too many levels occur together; group rare levels first")
    if not len(found) or not found["n"].sum():
        return spark.createDataFrame([], SCHEMA)
    levels, places, single = [], {}, {}
    whole, pairs = None, []
    for *held, n, total in found.itertuples(index=False, name=None):
        at = [(k, v) for k, v in enumerate(held) if isinstance(v, str)]
        if not at:
            whole = (n, total)
        elif len(at) == 1:
            single[at[0]] = (n, total)
        else:
            pairs.append((*at, n))
    for k in range(len(terms)):
        own = sorted((-n, v == "", v.encode(), v) for (term, v), (n, _) in single.items() if term == k)
        levels += [(k, v) for *_, v in own]
        places |= {(k, v): len(places) + 1 + i for i, (*_, v) in enumerate(own[1:])}  # the baseline has none; 0 is the intercept
    entries = [(0, 0, whole[0])]
    right = np.zeros(len(places) + 1)
    right[0] = whole[1]
    for level, place in places.items():
        n, right[place] = single[level]
        entries += [(place, place, n), (0, place, n), (place, 0, n)]
    for a, b, n in pairs:
        if a in places and b in places:
            entries += [(places[a], places[b], n), (places[b], places[a], n)]
    i, j, value = (np.array(c) for c in zip(*entries))
    solved = solve_sparse(len(right), i, j, value.astype(float), right)
    result = [(terms[k], v[1:] if v else None, int(single[k, v][0]), float(solved[places[k, v]]) if (k, v) in places else 0.0) for k, v in levels]
    return spark.createDataFrame([*result, ("intercept", None, int(whole[0]), float(solved[0]))], SCHEMA)
