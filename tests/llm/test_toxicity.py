"""Toxicity scores on texts that learning never saw."""

import numpy as np
from corpus_rows import odd_documents
from pyspark.sql import functions as F

from quarry.llm import toxicity

#: Made up for the test: one invented insult among invented words.
WORDS = ["bam", "dor", "lin", "mek", "sul", "tar", "vom", "zeg"]


def made_up_corpus(spark, rows=3000):
    rng = np.random.default_rng(11)
    docs, labels = [], []
    for i in range(rows):
        words = list(rng.choice(WORDS, rng.integers(5, 60)))
        toxic = i % 9 == 0
        if toxic:
            words[int(rng.integers(len(words)))] = "grubhead"
        docs.append((i, " ".join(words)))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(spark):
    docs, labels = made_up_corpus(spark)
    model = toxicity.train_toxicity_model(docs, labels, F.col("doc_id") % 3 != 1)
    scored = toxicity.score_toxicity(docs, model).where("doc_id % 3 = 1").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 9 == 0) for r in scored) and len(scored) == 1000


def test_odd_rows_and_missing_labels(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame([(0, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    assert all(r["score"] < 0.01 and r["predicted"] == 0 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.score_toxicity(odd_documents(spark, []), model).count() == 0


def test_corrected_risk_recovers_positives_among_unlabelled():
    rng = np.random.default_rng(2)
    toxic = rng.random(4000) < 0.3
    unlabelled = np.stack([toxic, rng.random(4000) < 0.5], axis=1)
    positive = np.stack([np.ones(500, bool), rng.random(500) < 0.5], axis=1)
    weights, bias = toxicity.fit_nonnegative_pu(positive, unlabelled, 0.3)
    assert (((unlabelled @ weights + bias) > 0) == toxic).all()
