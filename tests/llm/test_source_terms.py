"""Differences between sources against a direct computation with exact numbers."""

import re
from collections import Counter

import pytest
from corpus_rows import odd_documents, sample_documents

from quarry.llm import source_terms


def direct_differences(rows, least_docs, most_terms):
    held, uses, groups = {}, {}, set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
        groups.add((lang, source))
        held.setdefault(lang, Counter()).update(terms.keys())
        uses.setdefault((lang, source), Counter()).update(terms)
    found = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        sources = sorted(s for g, s in groups if g == lang)
        whole = sum((uses[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        of = {s: shares(uses[lang, s]) for s in sources}
        of_lang = shares(whole)
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(of_lang[t] - of[s][t], t) for t in kept if uses[lang, s][t] and of[s][t] > of_lang[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:most_terms])):
                found += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)]
    return sorted(found)


def odd_sources(spark):
    """Made up for the test: empty and unknown sources, terms that start alike, one very long term, a language without frequent terms."""
    texts = [("pre prefix prefixes PREFIX", "a"), ("pre preface", "b"), ("prefixes ñandú 日本語", "b"), ("x" * 3000, "c"), ("", "d"), (None, None)]
    rows = [(t, "de", s) for t, s in texts * 3] + [("rare", "fr", "a"), ("words", "fr", "b"), ("no lang", None, "a")]
    return spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "'clash' AS prefix", "1 AS n")


@pytest.mark.parametrize("kind,least,most", [("rows", 3, 2), ("odd", 2, 50), ("sample", 30, 50), ("empty", 1, 5)])
def test_differences_match_a_direct_computation(spark, data_dir, monkeypatch, kind, least, most):
    if kind == "rows":
        monkeypatch.setattr(source_terms, "_SOURCES", 2)
        monkeypatch.setattr(source_terms, "_TERMS", 3)
    docs = {
        "rows": lambda: odd_sources(spark), "odd": lambda: odd_documents(spark), "sample": lambda: sample_documents(spark, data_dir),
        "empty": lambda: odd_documents(spark, []),
    }[kind]()
    found = source_terms.compare_sources(docs, least, most)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = direct_differences([tuple(r) for r in docs.select("text", "lang", "source").collect()], least, most)
    assert sorted(map(tuple, found.collect())) == expected
    if kind == "sample":
        assert len(expected) > 1000


def test_rare_prefixes_are_not_extended(spark):
    docs = spark.createDataFrame([("common word" if i % 2 else f"rari{'abcdefgh'[i]} common", "en", "s") for i in range(8)], "text string, lang string, source string")
    terms = source_terms.document_terms(docs)
    first = source_terms._prefix_counts(terms, 4).where("n >= 4").select("lang", "prefix")
    assert {bytes(r["prefix"]) for r in first.collect()} == {b"comm", b"word", b"rari"}
    known = source_terms.KnownTerms(first, 3)
    second = source_terms._prefix_counts(terms, 8, 4, known).where("n >= 4")
    assert {bytes(r["prefix"]) for r in second.collect()} == {b"common\0", b"word\0"}
    assert {bytes(r["prefix"]) for r in source_terms.frequent_terms(terms, 4).collect()} == {b"common\0", b"word\0"}


def test_rows_of_a_language_share_their_terms(spark):
    rows = [("b a B", "en", "t"), ("c, b", "en", "s"), ("", "en", "s"), ("a", "de", "s")]
    groups = source_terms.document_terms(spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)).collect()
    assert {r["lang"]: bytes(r["terms"]) for r in groups} == {"en": b"a\0b\0c\0", "de": b"a\0"}
    english = next(r for r in groups if r["lang"] == "en")
    assert dict(zip(english["sources"], english["rows"])) == {"s": 2, "t": 1}
    assert sorted(memoryview(bytes(english["counts"])).cast("I")) == [1, 1, 1, 2]
