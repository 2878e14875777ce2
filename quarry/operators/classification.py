"""Iterative linear classifiers written as distributed gradient aggregates.

Each step is one aggregate over the cached points; only the weight vector
lives on the driver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalars import dot_literal


def subgradient_svm(df: DataFrame, x: str, z: str, dim: int, iters: int = 10, reg: float = 0.01) -> list[float]:
    """Hinge-loss subgradient steps from zero weights, no intercept.

    Step t uses eta = 1/sqrt(t) and g = mean over all points of z x where
    z (w.x) < 1 (else zero); w becomes (1 - reg eta) w + eta g."""
    data = df.select(x, z).persist()
    w = [0.0] * dim
    try:
        for t in range(1, iters + 1):
            eta = 1.0 / math.sqrt(t)
            active = F.col(z) * dot_literal(x, w) < 1
            sums = data.agg(
                F.count(F.lit(1)).alias("_n"),
                *[
                    F.sum(F.when(active, F.col(z) * F.get(F.col(x), j)).otherwise(F.lit(0.0))).alias(f"g{j}")
                    for j in range(dim)
                ],
            ).first()
            n = sums["_n"]
            if not n:
                break
            w = [(1 - reg * eta) * w[j] + eta * (sums[f"g{j}"] / n) for j in range(dim)]
    finally:
        data.unpersist()
    return w


def logistic_gradient_descent(
    df: DataFrame, x: str, y: str, dim: int, iters: int = 5, w0: list[float] | None = None
) -> list[float]:
    """Full-batch logistic descent with labels y in {-1, 1}, step 1, no intercept:
    w becomes w - sum over points of (1 / (1 + exp(-y w.x)) - 1) y x."""
    data = df.select(x, y).persist()
    w = list(w0) if w0 is not None else [0.0] * dim
    try:
        for _ in range(iters):
            coef = (1 / (1 + F.exp(-F.col(y) * dot_literal(x, w))) - 1) * F.col(y)
            sums = data.agg(*[F.sum(coef * F.get(F.col(x), j)).alias(f"g{j}") for j in range(dim)]).first()
            w = [w[j] - (sums[f"g{j}"] or 0.0) for j in range(dim)]
    finally:
        data.unpersist()
    return w
