"""SimHash groups against all pairs of a small corpus."""

import re

import numpy as np
import pytest
import xxhash
from corpus_rows import odd_documents, sample_documents
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.components import connected_components


def direct_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints, max_bits=2):
    parent = {p: p for p in prints}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    ordered = sorted(parent)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if (a ^ b).bit_count() <= max_bits:
                parent[top(a)] = top(b)
    return {p: top(p) for p in prints}


@pytest.mark.parametrize("kind", ["odd", "sample", "empty"])
def test_groups_match_all_pairs(spark, data_dir, kind):
    docs = sample_documents(spark, data_dir) if kind == "sample" else odd_documents(spark, [] if kind == "empty" else None)
    rows = [(r["doc_id"], direct_fingerprint(r["text"])) for r in docs.select("doc_id", "text").collect()]
    tops = direct_groups({p for _, p in rows})
    smallest = {}
    for doc_id, p in rows:
        if doc_id is not None:
            smallest[tops[p]] = min(smallest.get(tops[p], doc_id), doc_id)
    expected = sorted((-1 if d is None else d, p, smallest.get(tops[p], -1)) for d, p in rows)
    found = simhash.near_duplicate_groups(docs).collect()
    assert expected == sorted(
        (-1 if r["doc_id"] is None else r["doc_id"], r["bits"] % 2**64, -1 if r["component_id"] is None else r["component_id"])
        for r in found
    )


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_crowded_neighbourhoods(spark, max_bits):
    rng = np.random.default_rng(3)
    prints = {int(p) for p in rng.integers(0, 2**63, 40)}
    centre = 0x0F0F_3333_5555_00FF
    for _ in range(250):  # a crowd around one fingerprint, and chains away from it
        p = centre
        for bit in rng.integers(0, 63, rng.integers(0, 5)):
            p ^= 1 << int(bit)
        prints.add(p)
    df = spark.createDataFrame([(p,) for p in prints], "bits long")
    links = simhash.near_links(df, max_bits).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= max_bits for r in links)
    labels = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame([(r["a"], r["b"]) for r in links], "a long, b long")).collect()}
    tops = direct_groups(prints, max_bits)
    assert len({labels.get(p, p) for p in prints}) == len(set(tops.values()))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    labels = connected_components(spark.createDataFrame(chain + star, "a long, b long"))
    found = labels.groupBy("label").agg(F.min("node").alias("first"), F.count("*").alias("n")).collect()
    assert sorted((r["first"], r["n"]) for r in found) == [(0, 301), (1000, 400)]


def test_joins_gather_no_side_on_the_driver(spark):
    docs = spark.createDataFrame([(i, f"one two three four {i // 2}") for i in range(40)], "doc_id long, text string")
    prints = simhash.fingerprints(docs).select("bits").distinct()
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long")
    for found in (simhash.near_links(prints), simhash.near_duplicate_groups(docs), connected_components(edges)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
