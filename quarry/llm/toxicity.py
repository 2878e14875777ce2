"""Toxicity by non-negative positive-unlabelled learning.

Confirmed toxic texts are the positives; everything else is unlabelled, toxic
texts among it included.  The risk of calling unlabelled text toxic is
corrected by the share of toxic texts (the class prior), and where the
corrected part falls below zero, which means overfitting, the step is reversed.

Features are the words and word beginnings that confirmed toxic texts hold
significantly more often than unlabelled ones.  They are counted on a bounded sample of both, which
Spark draws by hash; scoring then covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import text_groups
from quarry.llm.corpus import held_out, read_corpus_table, stored, whole_text

_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _terms(text: str) -> set[bytes]:
    """The distinct words of a text, and their first four bytes marked with a star."""
    words = set(text.encode().lower().translate(_SPACED).split())
    return words | {w[:4] + b"*" for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the presence of terms; margin 0 parts toxic from clean at the score ``threshold``."""

    terms: tuple[bytes, ...]
    weights: tuple[float, ...]
    bias: float
    threshold: float = 0.7

    def score(self, texts: list[str]) -> np.ndarray:
        weight = dict(zip(self.terms, self.weights))
        known = weight.keys()
        even = np.log(self.threshold / (1 - self.threshold))
        margins = [even + self.bias + sum(weight[term] for term in known & _terms(t)) for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(margins, float), -500, 500)))


def fit_nonnegative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk by Adam.

    Risk: prior * loss(positives as toxic) + max(0, loss(unlabelled as clean) -
    prior * loss(positives as clean)).  The loss is the sigmoid of the margin:
    being bounded, no group of similar texts can outweigh the rest."""
    p, u = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    w[-1] = -1.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        as_p, as_u = 1 / (1 + np.exp(-(p @ w))), 1 / (1 + np.exp(-(u @ w)))
        slope_p, slope_u = (as_p * (1 - as_p)) @ p / len(p), (as_u * (1 - as_u)) @ u / len(u)
        clean_risk = as_u.mean() - prior * as_p.mean()
        clean_slope = slope_u - prior * slope_p
        slope = clean_slope - prior * slope_p if clean_risk >= 0 else -clean_slope
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    margin = _least_risk_margin(p @ w, u @ w, prior)
    return w[:-1].astype(float), float(w[-1] - margin)


def _least_risk_margin(at_p: np.ndarray, at_u: np.ndarray, prior: float) -> float:
    """The cut between margins with the least risk when every text is simply called toxic or clean."""
    at_p, at_u = np.sort(at_p), np.sort(at_u)
    seen = np.unique(np.concatenate([at_p, at_u]))
    cuts = (seen[:-1] + seen[1:]) / 2
    if not len(cuts):
        return 0.0
    missed = np.searchsorted(at_p, cuts) / len(at_p)
    called = 1 - np.searchsorted(at_u, cuts) / len(at_u)
    return float(cuts[np.argmin(prior * missed + np.maximum(0, called - prior * (1 - missed)))])


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [list(_terms(text.as_py())) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["positive"], pa.array(terms, pa.list_(pa.binary()))], names=["positive", "terms"])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    may_learn: Column | None = None,
    max_positive: int = 6_000,
    max_unlabelled: int = 18_000,
    max_terms: int = 200,
    least_surplus: float = 6.0,
) -> ToxicityModel:
    """Learn from texts whose label is toxic, against a sample of all texts.

    ``may_learn`` is a condition on ``doc_id``; other rows are never read.  At
    most ``max_positive`` and ``max_unlabelled`` texts are used, those with the
    smallest hash of their id.  A term becomes a feature if its surplus in the
    toxic texts is ``least_surplus`` standard errors.  Without any confirmed
    toxic text the model scores everything near zero.

    The class prior is the toxic share of the labelled rows that may be learned from."""
    may_learn = F.lit(True) if may_learn is None else may_learn
    marked = labels.select(F.col("doc_id").cast("long"), "toxic").where(may_learn & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg("toxic")).first()[0]
    if not prior:
        return ToxicityModel((), (), -20.0)
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).where(may_learn)
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    toxic_ids = marked.where("toxic = 1").select("doc_id").orderBy(*by_hash).limit(max_positive)
    any_ids = texts.select("doc_id").orderBy(*by_hash).limit(max_unlabelled).distinct()
    ids = toxic_ids.withColumn("positive", F.lit(1)).union(any_ids.withColumn("positive", F.lit(0)))
    drawn = texts.join(ids, "doc_id").select("positive", "text").mapInArrow(_with_terms, "positive int, terms array<binary>")
    sample = stored(drawn, "toxicity-sample")
    sizes = {r["positive"]: r["n"] for r in sample.groupBy("positive").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel((), (), -20.0)
    held = sample.select("positive", F.explode("terms").alias("term"))
    counts = held.groupBy("term").agg(F.sum("positive").alias("p"), F.sum(1 - F.col("positive")).alias("u"))
    share_p, share_u, share = F.col("p") / sizes[1], F.col("u") / sizes[0], (F.col("p") + F.col("u")) / sum(sizes.values())
    surplus = (share_p - share_u) / F.sqrt(share * (1 - share) * (1 / sizes[1] + 1 / sizes[0]))
    often = counts.where((share < 1) & (share_p > 2 * share_u)).select("term", surplus.alias("surplus"))
    often = often.where(F.col("surplus") > least_surplus).orderBy(F.desc("surplus"), "term").limit(max_terms)
    terms = [bytes(r["term"]) for r in often.collect()]
    place = {term: i for i, term in enumerate(terms)}
    known = F.array(*map(F.lit, terms)).cast("array<binary>")
    features = {k: np.zeros((n, len(terms)), bool) for k, n in sizes.items()}
    row = {0: 0, 1: 0}
    for r in sample.select("positive", F.array_intersect("terms", known).alias("hits")).collect():
        features[r["positive"]][row[r["positive"]], [place[bytes(t)] for t in r["hits"]]] = True
        row[r["positive"]] += 1
    weights, bias = fit_nonnegative_pu(features[1], features[0], prior)
    return ToxicityModel(tuple(terms), tuple(map(float, weights)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, ``score`` from 0 to 1 and ``predicted``, 1 from the model's threshold on, of every row.

    Null and empty texts get the score of a text without any known word."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(texts) for texts in text_groups(s.as_py() for s in batch["text"])]
            scores = np.concatenate(scores) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    scored = rows.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that the model doesn't call toxic, with all their columns."""

    @F.arrow_udf("boolean")
    def toxic(texts: pa.Array) -> pa.Array:  # a task holds one group of texts as strings, never a whole batch
        scores = map(model.score, text_groups(text.as_py() for text in texts))
        return pa.array(np.concatenate([np.empty(0), *scores]) >= model.threshold)

    return docs.where(~toxic(whole_text()))


def corpus_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    out = held_out(3, 1)
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"), ~out)
    return score_toxicity(docs, model).select("doc_id", out.alias("held_out"), "score", "predicted")
