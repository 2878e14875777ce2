"""Spelling variants against a direct computation over all pairs of words."""

import re
import zlib
from collections import Counter

import pytest
from corpus_rows import odd_documents, sample_documents

from quarry.llm import spelling


def direct_variants(rows, wear):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if wear and h % wear == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    shapes = {}
    for w in words:  # words one edit apart are equal, or one letter longer, once a letter is left out
        for i in range(len(w)):
            shapes.setdefault((i, w[:i] + w[i + 1 :]), set()).add(w)
    near = {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            near[w] |= shapes[i, w[:i] + w[i + 1 :]] - {w}
            if (shorter := w[:i] + w[i + 1 :]) in words:
                near[w].add(shorter)
                near[shorter].add(w)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    found = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found.append((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return sorted(found)


#: Made up for the test: forms that lead on to other forms, equal counts, accents, letters repeated and moved.
CHAINS = (
    ["wanderer " * 400, "wanderes " * 30, "wandeses " * 3, "xwanderer xwanderer", "Straßenbahn " * 20, "Strassenbahn strasenbahn strasenbahn " * 2]
    + ["aaaaaaaa aaaaaaaaa " * 2, "éclairée éclairées éclairée éclairées", "teacher " * 40 + "teached " * 40 + "teachex teachex", "x" * 3000 + " " + "x" * 3000]
)


@pytest.mark.parametrize("kind,wear", [("odd", 0), ("sample", 31), ("chains", 0), ("chains", 2), ("empty", 31)])
def test_variants_match_all_pairs(spark, data_dir, kind, wear):
    texts = {"odd": None, "chains": CHAINS, "empty": []}
    docs = sample_documents(spark, data_dir) if kind == "sample" else odd_documents(spark, texts[kind])
    expected = direct_variants([tuple(r) for r in docs.select("doc_id", "text").collect()], wear)
    found = spelling.spelling_variants(docs, wear=wear)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == expected
    if kind == "sample":
        assert sum(f is not None for _, f, *_ in expected) > 20
    if (kind, wear) == ("chains", 0):
        assert {r[0]: r[2] for r in expected}["wandeses"] == "wanderer"
