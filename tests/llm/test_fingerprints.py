"""Spot fingerprints against a direct computation over the sorted corpus."""

import hashlib

import numpy as np
import pytest
from corpus_rows import odd_documents, sample_documents

from quarry.llm import spotsigs


@pytest.mark.parametrize("kind", ["odd", "sample", "one", "empty"])
def test_every_text_meets_its_successor(spark, data_dir, kind):
    docs = sample_documents(spark, data_dir) if kind == "sample" else odd_documents(spark, {"odd": None, "one": ["la casa es un mar azul"], "empty": []}[kind])
    docs = docs.where("doc_id <> 3") if kind != "sample" else docs  # that id is there twice
    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect())
    found = {r["doc_id"]: r for r in spotsigs.fingerprint_edits(docs).collect()}
    assert len(found) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        following, tail = rows[(i + 1) % len(rows)][1], len(text) // 4
        edited = text[: len(text) - tail] + following[:tail]
        r = found[doc_id]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        sets = [set(spotsigs.spot_signatures(t).tolist()) for t in (text, edited, following)]
        assert r["fingerprint"] == "".join(f"{s:08x}" for s in sorted(sets[0]))
        assert r["near_edited"] == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
        assert r["near_next"] == pytest.approx(len(sets[0] & sets[2]) / len(sets[0] | sets[2]))
    if kind == "sample":
        assert np.mean([r["near_edited"] for r in found.values()]) > 0.5 > 0.1 > np.median([r["near_next"] for r in found.values()])


def test_rows_without_id_and_repeated_rows_are_kept(spark):
    docs = odd_documents(spark)
    assert spotsigs.fingerprint_edits(docs).count() == docs.count()


def test_near_copies_meet_wherever_they_stand(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"the w{a} w{b}" for a, b in rng.integers(0, 60, (rng.integers(4, 40), 2))) for _ in range(120)]
    for i in range(0, 120, 3):  # made-up near copies, far from their originals
        words = texts[i].split()
        texts.append(" ".join(words[: len(words) - 3 * int(rng.integers(0, 4))]))
    sets = [spotsigs.spot_signatures(t) for t in texts]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if spotsigs.pruned_jaccard(sets[i], sets[j], 0.6):
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in spotsigs.fingerprint_edits(docs, least=0.6).collect()}
    assert found == dict(enumerate(classes)) and len(set(classes)) < 130


def test_links_connect_what_comparing_all_pairs_does():
    sets = [np.arange(a, a + 10, dtype=np.uint32) for a in (0, 2, 4, 50, 51, 90)]
    assert len(links := spotsigs.like_links(sets, 0.6)) == 3
    assert {frozenset(x) for x in links} == {frozenset(x) for x in ((0, 1), (1, 2), (3, 4))}


def test_edited_tables_stay_alike():
    cells = [str(n) for n in np.random.default_rng(1).integers(0, 10**6, 400)]
    table, edited = (spotsigs.spot_signatures(" | ".join(c)) for c in (cells, [*cells[:200], "new", *cells[201:]]))
    assert spotsigs.pruned_jaccard(table, edited) > 0.8
    assert spotsigs.pruned_jaccard(*(spotsigs.spot_signatures("word " * n) for n in (30, 40))) == 1


def test_spots_start_at_common_words():
    spots = spotsigs.spot_signatures("The old man is at the sea, the sea.")
    assert len(spots) == 3  # the old man; is at sea; the sea sea; the last anchor has no chain
    assert spotsigs.pruned_jaccard(spots, spots[:1], 0.8) == 0.0
    assert spotsigs.pruned_jaccard(spots, spots, 0.8) == 1.0
