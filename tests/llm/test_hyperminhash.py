"""HyperMinHash groups against the Jaccard similarity of all pairs."""

import re

import numpy as np
import pytest
from corpus_rows import odd_documents, sample_documents

from quarry.llm import hyperminhash


def direct_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def direct_rows(docs):
    """Components by comparing each distinct set with all others that share a shingle."""
    rows = [(r["doc_id"], frozenset(direct_shingles(r["text"]))) for r in docs.select("doc_id", "text").collect()]
    sets = sorted({s for _, s in rows if s}, key=lambda s: (len(s), sorted(s)))
    holders, top = {}, {s: s for s in sets}

    def root(s):
        while top[s] is not s:
            s = top[s]
        return s

    for s in sets:
        common = {}
        for shingle in s:
            for other in holders.setdefault(shingle, []):
                common[other] = common.get(other, 0) + 1
            holders[shingle].append(s)
        for other, n in common.items():
            if 100 * n >= 80 * (len(s) + len(other) - n):
                top[root(s)] = root(other)
    smallest = {}
    for doc_id, s in rows:
        if s and doc_id is not None:
            smallest[root(s)] = min(smallest.get(root(s), doc_id), doc_id)
    found = []
    for doc_id, s in rows:
        component = smallest.get(root(s)) if s else doc_id
        found.append((doc_id, len(s), component, doc_id == component))
    return sorted(found, key=repr)


def near_copies(spark):
    """Made up for the test: drifting copies, which link only by way of each other, and texts that share half their words."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(4000)]
    base = list(rng.choice(words, 120))
    texts = []
    for start in range(3):
        text = list(rng.choice(words, 120))
        for _ in range(60):
            text[int(rng.integers(120))] = str(rng.choice(words))
            texts.append(" ".join(text))
    texts += [" ".join(base[:80] + list(rng.choice(words, 40))) for _ in range(60)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("kind", ["odd", "sample", "copies", "empty"])
def test_components_match_all_pairs(spark, data_dir, monkeypatch, kind):
    monkeypatch.setattr(hyperminhash, "_BLOCK", 16)
    monkeypatch.setattr(hyperminhash, "_PAIRS_PER_COPY", 4)
    docs = {
        "odd": lambda: odd_documents(spark), "sample": lambda: sample_documents(spark, data_dir),
        "copies": lambda: near_copies(spark), "empty": lambda: odd_documents(spark, []),
    }[kind]()
    found = hyperminhash.near_duplicate_components(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=repr) == direct_rows(docs)


def test_estimates_follow_the_true_similarity():
    rng = np.random.default_rng(2)
    for size in (3, 40, 3000):
        errors = []
        for _ in range(60):
            pool = np.sort(rng.integers(0, 2**63, 2 * size, np.uint64) * np.uint64(2))
            a, b = pool[: int(1.8 * size)], pool[int(0.2 * size) :]
            equal = np.array([(hyperminhash.sketch(a) == hyperminhash.sketch(b)).sum()])
            true = len(np.intersect1d(a, b)) / len(pool)
            errors.append(hyperminhash.estimated_jaccard(equal, np.array([len(a)]), np.array([len(b)]))[0] - true)
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_registers_hold_leading_zeros_and_the_bits_after_them():
    least = 0b1011 << 40  # 16 leading zeros after the 7 bits that choose the bucket
    registers = hyperminhash.sketch(np.array([least], np.uint64))
    assert registers[0] == ((43 + 7 - 1) & 63) << 9 | 0b011000000
    assert (registers[1:] >> 15 == 1).all()
