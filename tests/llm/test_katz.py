"""Katz backoff against a direct computation, and the sum of each history."""

import math
import os
from collections import Counter

import pytest
from corpus_rows import odd_documents
from pyspark.sql import functions as F

from quarry.llm import katz
from quarry.session import checkpoint_root

TEXTS = ["a b a b c", "A b a b d", "a b c", "b c a b", "a b a", None, "", "d d d d d d d d", "a b c d e f"] * 3 + ["x y a b", "b q"]


def direct_model(texts):
    """P(word | history) as a function, from plain counts."""
    tokens = [[w.lower() for w in (t or "").split()] + ["<end>"] for t in texts]
    words = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip(["<end>", *t], t))
    share = lambda counts: katz.good_turing_discounts(Counter(counts.values()))
    kept = lambda n, shares: n * (shares[n - 1] if n <= katz.RELIABLE else 1)
    of_words, of_pairs = share(words), share(pairs)
    mass = sum(kept(n, of_words) for n in words.values())
    total = max(sum(words.values()), mass + 0.5)
    single = {w: kept(n, of_words) / total for w, n in words.items()}
    pairs = {p: kept(n, of_pairs) for p, n in pairs.items()}

    def probability(word, history):
        backed_off = single.get(word, 1 - mass / total)
        after = {w: n for (h, w), n in pairs.items() if h == history}
        if not after:
            return backed_off
        total_after = max(words[history], sum(after.values()) + 0.5)
        if word in after:
            return after[word] / total_after
        return (1 - sum(after.values()) / total_after) / (1 - sum(single[w] for w in after)) * backed_off

    return words, probability


def test_scores_equal_the_direct_model(spark):
    learned = [t for i, t in enumerate(TEXTS) if i % 5]
    words, probability = direct_model(learned)
    for history in [*words, "unheard"]:
        assert sum(probability(w, history) for w in [*words, "unheard"]) == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    total = sum(words.values())
    for r in katz.train_and_score(docs, F.col("doc_id") % 5 != 0).collect():
        tokens = [w.lower() for w in (TEXTS[r["doc_id"]] or "").split()] + ["<end>"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in words for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens))
        assert r["score"] == pytest.approx(sum(math.log10(probability(w, h)) for h, w in zip(["<end>", *tokens], tokens)))


def test_pairs_seen_once_are_counted(spark):
    docs = spark.createDataFrame([("a b a b c",), ("a b d",)], "text string")
    found = katz.count_grams(docs, 3).where("history <> 0").groupBy("n").count().collect()
    assert {r["n"]: r["count"] for r in found} == {1: 5, 2: 1, 3: 1}  # b a, b c, b d, and the ends after c and d


def test_odd_rows_and_nothing_to_learn(spark):
    docs = odd_documents(spark)
    scored = katz.train_and_score(docs, F.lit(True)).collect()
    assert sorted(r["doc_id"] or -1 for r in scored) == sorted(r["doc_id"] or -1 for r in docs.collect())
    assert all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in scored)
    assert {(r["n_known"], r["score"]) for r in katz.train_and_score(docs, F.lit(False)).collect()} == {(0, 0.0)}
    assert katz.train_and_score(odd_documents(spark, []).where("doc_id > 0"), F.lit(True)).count() == 0


def test_blocks_are_stored_small(spark):
    words = [f"w{int(40 / (i * 0.618 % 1 + 0.01))}" for i in range(60_000)]  # made up: few words are common, most are rare
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    block = katz.text_blocks(docs, F.lit(True)).first()
    assert len(block["tokens"]) < 2 * block["n_tokens"][0]
    assert [*katz._unsqueezed(block["words"], "uint64")] == sorted({katz.xxhash.xxh64_intdigest(w) for w in [*words, "\n"]})


def test_only_the_scores_stay_stored(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    tables = os.path.join(checkpoint_root(spark).removeprefix("file:"), "tables")
    before = set(os.listdir(tables)) if os.path.isdir(tables) else set()
    assert katz.train_and_score(docs, F.lit(True)).count() == len(TEXTS)
    assert [name.split("-")[0] for name in set(os.listdir(tables)) - before] == ["scores"]
