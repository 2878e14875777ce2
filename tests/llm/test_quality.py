"""Quality counts against a direct computation, and verdicts against labels."""

import os
import re
from collections import Counter

import pytest
from corpus_rows import odd_documents, sample_documents

from quarry.llm import quality


def direct_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("kind", ["odd", "sample", "empty"])
def test_counts_match_direct_computation(spark, data_dir, kind):
    docs = sample_documents(spark, data_dir) if kind == "sample" else odd_documents(spark, [] if kind == "empty" else None)
    expected = sorted((str(r["doc_id"]), *direct_counts(r["text"])) for r in docs.select("doc_id", "text").collect())
    found = quality.judge_quality(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((str(r["doc_id"]), *(r[c] for c in columns)) for r in found) == expected
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_verdicts_agree_with_labels(spark, data_dir):
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    judged = quality.judge_quality(sample_documents(spark, data_dir, "sf0.1")).join(labels, "doc_id").where("not base_failed")
    counts = {(r["quality"], r["kept"]): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert counts[1, True] > 0.97 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] > 0.8 * (counts[0, False] + counts.get((0, True), 0))


def test_kept_rows_keep_their_columns(spark, data_dir):
    docs = sample_documents(spark, data_dir)
    kept = quality.keep_good_documents(docs)
    assert kept.schema == docs.schema
    judged = quality.judge_quality(docs).where("kept")
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in judged.select("doc_id").collect())
