"""Basket jobs: distinct items per basket and frequent itemsets."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import basket_items
from quarry.session import materialize
from quarry.sources.tables import read_table


def parse_baskets(spark: SparkSession, root: str) -> DataFrame:
    baskets = read_table(spark, root, "basket_lines")
    items = basket_items(F.col("line"))
    return baskets.select("basket_id", items.alias("items"), F.size(items).alias("n_items"))


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.3) -> DataFrame:
    """Every itemset contained in at least ceil(min_support * n) baskets, n counting empty baskets too.

    Baskets are cut to their frequent items and equal ones counted once, which
    leaves few.  Frequent sets are then extended item by item.  Counts are added
    up before each shuffle, so an item in nearly all baskets fills no task."""
    baskets = parse_baskets(spark, root).select("items")
    least = math.ceil(Decimal(str(min_support)) * baskets.count())
    frequent = baskets.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least)
    held = baskets.withColumn("basket", F.monotonically_increasing_id()).select("basket", F.explode("items").alias("item"))
    held = held.join(frequent.select("item"), "item", "left_semi").groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("rest"))
    rows = held.groupBy("rest").agg(F.count(F.lit(1)).alias("n")).withColumn("items", F.array().cast("array<string>"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        grown = rows.select("items", "n", "rest", F.posexplode("rest").alias("at", "item")).select(
            F.array_append("items", F.col("item")).alias("items"), "n", F.expr("slice(rest, at + 2, size(rest))").alias("rest")
        )
        grown = materialize(grown.groupBy("items", "rest").agg(F.sum("n").alias("n")), "grown-itemsets")
        levels.append(materialize(grown.groupBy("items").agg(F.sum("n").alias("freq")).where(F.col("freq") >= least), "itemsets"))
        rows = grown.join(levels[-1], "items", "left_semi")
    return reduce(DataFrame.union, levels)


def basket_association_rules(
    spark: SparkSession, root: str, min_support: float = 0.3, min_percent: int = 80
) -> DataFrame:
    """Single items that at least ``min_percent`` of the baskets with certain other items also hold.

    Lift compares that share with the item's share of all baskets.  Both come
    from the counts of frequent itemsets, without another pass over the baskets."""
    sets = materialize(frequent_itemsets(spark, root, min_support), "itemsets")
    n = read_table(spark, root, "basket_lines").count()
    splits = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    splits = splits.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    before = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_before"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_single"))
    rules = splits.join(before, "antecedent").where(F.col("freq") * 100 >= F.col("n_before") * min_percent)
    confidence = F.col("freq") / F.col("n_before")
    return rules.join(single, "consequent").select(
        "antecedent", "consequent", "freq", confidence.alias("confidence"), (confidence / (F.col("n_single") / n)).alias("lift")
    )


# SQL stating the same result (DuckDB dialect), used by the tests to check basket parsing.
BASKET_ITEMS_SQL = """
SELECT basket_id, list_sort(list_distinct(list_filter(string_split(line, ' '), lambda s: s <> ''))) AS items,
       CAST(len(list_distinct(list_filter(string_split(line, ' '), lambda s: s <> ''))) AS INTEGER) AS n_items
FROM basket_lines"""

# Every frequent itemset, level by level: a set is extended only by a larger
# frequent item, and kept while at least ceil(0.3 n) baskets contain it.
FREQUENT_ITEMSETS_SQL = """
WITH RECURSIVE baskets AS (SELECT list_distinct(list_filter(string_split(line, ' '), lambda s: s <> '')) AS items
                          FROM basket_lines),
need AS (SELECT ceil(0.3 * count(*)) AS m FROM baskets),
single AS (SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM baskets)
           GROUP BY item HAVING count(*) >= (SELECT m FROM need)),
sets(items, freq) AS (
  SELECT [item], freq FROM single
  UNION ALL
  SELECT c.items, c.freq FROM (
    SELECT list_append(s.items, x.item) AS items,
           (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(s.items, x.item))) AS freq
    FROM sets s JOIN single x ON x.item > s.items[-1]) c
  WHERE c.freq >= (SELECT m FROM need)
)
SELECT items, freq FROM sets"""

# Rules from every frequent itemset, counted anew in the baskets.
ASSOCIATION_RULES_SQL = FREQUENT_ITEMSETS_SQL.replace("SELECT items, freq FROM sets", """, parts AS (
  SELECT list_filter(items, lambda s: s <> c) AS antecedent, c AS consequent, freq
  FROM (SELECT items, freq, unnest(items) AS c FROM sets WHERE len(items) > 1)),
counted AS (
  SELECT *, (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, antecedent)) AS n_before,
         (SELECT count(*) FROM baskets b WHERE list_contains(b.items, consequent)) AS n_single,
         (SELECT count(*) FROM baskets) AS n
  FROM parts)
SELECT antecedent, consequent, freq, freq / n_before AS confidence, (freq / n_before) / (n_single / n) AS lift
FROM counted WHERE freq * 10 >= n_before * 8""")
