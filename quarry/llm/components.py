"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``: long) with one node of their component.

    In each round every node joins the neighbour, or itself, that a hash of the
    round ranks first, and the edges between the joined nodes remain.  Chains
    and stars both shrink by a constant share on average, so the rounds grow
    with the logarithm of the nodes.  Each round is a stored table, and joins
    merge sorted tables, so that none is gathered on the driver."""
    left = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps = []
    while not left.isEmpty():
        rank = lambda c: F.xxhash64(F.col(c), F.lit(len(steps)))
        both = left.union(left.select("b", "a"))
        near = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("to"))).alias("near"))
        own = F.struct(rank("a").alias("rank"), F.col("a").alias("to"))
        steps.append(stored(near.select(F.col("a").alias("node"), F.least("near", own)["to"].alias("label")), "joined"))
        to_a, to_b = (steps[-1].toDF(c, f"to_{c}").hint("merge") for c in "ab")
        moved = left.join(to_a, "a").join(to_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        left = stored(moved.where("a <> b").distinct(), "edges")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = steps[0]
    for step in steps[1:]:
        step = step.toDF("label", "next")
        labels = labels.join(step.hint("merge"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return labels
