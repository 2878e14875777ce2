"""Spelling variants: words one edit apart, and the common form that a rare spelling stands for.

Each word is cut into two disjoint chunks, its first and its last half.  One
inserted, deleted or replaced letter leaves one of the two whole, and at most
one place from where it was.  So the shorter word offers its chunks, the other
its grams at those places, and equal ones meet in a join.  In the other half, one
edit can't change both the letter next to the chunk and the outermost one.  Words
that agree in either are verified by their edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus_table, stored, whole_text

#: A word is a run of Latin letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_HELD_WORDS = 200_000


def worn_word(word: str, doc_prefix: int, every: int) -> str:
    """The word, without one letter in about one of ``every`` pairs of document and word.

    ``doc_prefix`` is the crc32 of the document's id and a colon."""
    mark = zlib.crc32(word.encode(), doc_prefix)
    if every and mark % every == 0:
        at = mark % len(word)
        return word[:at] + word[at + 1 :]
    return word


def count_words(docs: DataFrame, least_letters: int = 7, wear: int = 0) -> DataFrame:
    """``word`` and ``n``, its occurrences, for all words of enough letters; only A-Z are lowered.

    With ``wear``, one in so many words of a document loses a letter first, always the
    same one, which plants spelling variants at known places.  Tasks add up their own
    counts, so a very common word is sent once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(LETTERS.findall(text.as_py().encode().lower().decode())).items():
                    if len(word) >= least_letters and len(word := worn_word(word, prefix, wear)) >= least_letters:
                        held[word] += n
                if len(held) > _HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys()), pa.array(held.values())], names=["word", "n"])
                    held.clear()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held.keys()), pa.array(held.values())], names=["word", "n"])

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) one edit apart: ``word``, ``n``, ``near``, ``near_n``, each pair both ways."""
    sized = words.select("word", "n", F.length("word").alias("letters"))
    halves = lambda size: F.explode(F.array(F.lit(0), size - F.floor(size / 2).cast("int")))
    chunks = sized.select("word", "n", F.col("letters").alias("size"), halves(F.col("letters")).alias("place"))
    # the outermost letter is the last of the word for its first half, and the first one for its last half
    parts = lambda word, at: [
        F.expr(f"substring({word}, {at} + 1, size div 2)").alias("chunk"),
        F.expr(f"substring({word}, if(place = 0, {at} + size div 2 + 1, {at}), 1)").alias(f"{word}_next"),
        F.expr(f"if(place = 0, right({word}, 1), left({word}, 1))").alias(f"{word}_end"),
    ]
    chunks = chunks.select("word", "n", "size", "place", *parts("word", "place"))
    grams = sized.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "letters", F.explode(F.array(F.col("letters") - 1, "letters")).alias("size"))
    grams = grams.select("*", halves(F.col("size")).alias("place"))
    grams = grams.withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("letters") - F.col("size"))))
    grams = grams.select("near", "near_n", "letters", "size", "place", *parts("near", "(place + shift)"))
    met = chunks.join(grams, ["size", "place", "chunk"]).where((F.col("size") < F.col("letters")) | (F.col("word") < F.col("near")))
    met = met.where("word_next = near_next OR word_end = near_end")
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.  Each round doubles the steps taken."""
    reached = stored(forms.select("word", "form"), "forms")
    while True:
        onward = reached.join(reached.toDF("form", "next"), "form", "left")
        longer = stored(onward.select("word", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = longer.select("word", "form")
        if longer.where("moved").isEmpty():
            return reached.toDF("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_n: int = 2, times: int = 10, wear: int = 0) -> DataFrame:
    """All words of ``docs`` (``doc_id``, ``text``) with at least ``least_n`` occurrences, and what they are variants of.

    Returns word, form (the most frequent word one edit away, the first in
    code-point order among equals, if it occurs ``times`` as often; else null),
    root (the last form reached from word, or the word), n, n_near (words one
    edit away) and form_n.  Null and empty texts have no words, and an empty
    table gives none; repeated rows count each time; a null id reads as empty;
    other columns are ignored."""
    words = stored(count_words(docs, least_letters, wear).where(F.col("n") >= least_n), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    stands_for = -F.col("best.order") >= times * F.col("n")
    near = near.select("word", "n_near", F.when(stands_for, F.col("best.form")).alias("form"), F.when(stands_for, -F.col("best.order")).alias("form_n"))
    near = stored(near, "near-words")
    found = words.join(near, "word", "left").join(last_forms(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def corpus_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Variants among all words of the corpus, one in 31 of which loses a letter first to plant known variants."""
    return spelling_variants(read_corpus_table(spark, sf_dir, "documents"), wear=31)
