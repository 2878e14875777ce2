"""Language-model scores by Katz backoff over pairs of words.

Counts of words and word pairs are discounted by Good-Turing estimates, and the
mass taken from the pairs of a history goes to all other words in proportion to
their own probability, with a weight that makes each history sum to exactly one.
Pairs seen only once are most of the table, and keep their discounted count too.

The tables are never in one place.  Documents are read in blocks, which keep
their tokens as numbers of their own distinct words.  A block sends each of its
words and pairs once, with its count, to the part of the tables that holds it,
and gets the count in the whole corpus back.  With these it adds its share to
the sums of each history, gets those back too, and scores its texts.  A very
common word is sent once per block, so no part gets more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import text_groups
from quarry.llm.corpus import held_out, read_corpus_table, release_shuffles, stored, stored_for_now, whole_text

#: Ends a text and is the history of the first word of the next; no word has white space.
BOUNDARY = b"\n"
#: Counts above this are reliable and stay as they are.
RELIABLE = 5
_BLOCK_CHARS = 8_000_000
#: Characters of the corpus per part of the tables.
_PART_CHARS = 8_000_000
_HALF = np.uint64(32)
_BLOCKS = "block long, doc_ids array<long>, learned array<boolean>, n_tokens array<long>, words binary, tokens binary"
_ASKED = "single boolean, part long, block long, keys binary, first binary, second binary"
_ANSWERED = "single boolean, part long, block long, first binary, second binary, having array<long>"
_SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    names, types = zip(*(field.split(" ") for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], names=names)


def _packed(values: np.ndarray) -> bytes:
    """First all leading bytes, then all second ones and so on: sorted or small values compress well that way."""
    return values.view(np.uint8).reshape(len(values), values.itemsize)[:, ::-1].T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes[::-1].T).view(kind).ravel()


def _squeezed(values: np.ndarray) -> bytes:
    """Packed and compressed, for long arrays that are stored and sent several times."""
    return pa.compress(_packed(values), "zstd", asbytes=True)


def _unsqueezed(squeezed: bytes, kind: type) -> np.ndarray:
    return _unpacked(pa.input_stream(pa.py_buffer(squeezed), compression="zstd").read(), kind)


def text_blocks(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Blocks of texts: hashes of a block's distinct words, and its tokens as their numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            first = 0
            for texts in text_groups((t.as_py() for t in batch["text"]), _BLOCK_CHARS):
                hashes = []
                for text in texts:
                    words = text.encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space separates
                    words.append(BOUNDARY)
                    hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
                doc_ids, learned = (batch[c].slice(first, len(texts)).to_pylist() for c in ("doc_id", "learned"))
                yield _batch([(block, doc_ids, learned, [*map(len, hashes)], _squeezed(words), _squeezed(tokens.astype(np.uint32)))], _BLOCKS)
                first += len(texts)
                block += 1

    learned = F.coalesce(may_learn, F.lit(False)).alias("learned")
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), learned).mapInArrow(read, _BLOCKS)


class _Block:
    """The words and pairs of a block; ``keys`` are those of its distinct words, or of its distinct pairs, ascending."""

    def __init__(self, row: dict):
        self.number, self.doc_ids, self.n_tokens = row["block"], row["doc_ids"], np.array(row["n_tokens"])
        words, self.word = _unsqueezed(row["words"], np.uint64), _unsqueezed(row["tokens"], np.uint32).astype(np.int64)
        self.history = np.roll(self.word, 1)
        pairs, pair = np.unique(self.history * len(words) + self.word, return_inverse=True)
        history, word = np.divmod(pairs, len(words))
        keys = (words[history] << np.uint64(1) | words[history] >> np.uint64(63)) ^ words[word]
        order = np.argsort(keys)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.pair, self.history_of, self.word_of = place[pair], history[order], word[order]
        self.keys = {True: words, False: keys[order]}
        learned = np.repeat(np.array(row["learned"], bool), self.n_tokens)
        self.n = {s: np.bincount(of[learned], minlength=len(self.keys[s])) for s, of in ((True, self.word), (False, self.pair))}

    def ask(self, single: bool, parts: int, *values: np.ndarray) -> pa.RecordBatch:
        """One or two values of each key for the parts of the tables, which are ranges of keys."""
        keys = self.keys[single]
        found, starts = np.unique((keys >> _HALF) * np.uint64(parts) >> _HALF, return_index=True)
        columns = ([_packed(x) for x in np.split(c, starts[1:])] for c in (keys, *values))
        return _batch([(single, int(part), self.number, *c, *[b""] * (2 - len(values))) for part, *c in zip(found, *columns)], _ASKED)


def _add_up(kind: type, finish: Callable | None = None):
    """For each block the sums over all blocks, in the order of its keys; ``having`` counts the keys by their first sum, once per part.

    ``finish`` turns both sums into what the blocks get instead."""

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [_unpacked(x.as_py(), np.uint64) for x in asked["keys"]]
        ends = np.cumsum([*map(len, keys)])[:-1]
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals, having = [], None
        for column in ("first", "second"):
            values = np.concatenate([_unpacked(x.as_py(), kind) for x in asked[column]])
            total = np.bincount(at, values).astype(kind) if len(values) else values
            having = having or [*np.bincount(np.minimum(total, RELIABLE + 2).astype(int), minlength=RELIABLE + 3), int(total.sum())]
            totals.append(total)
        totals = finish(*totals) if finish else totals
        sums = [[_packed(x) for x in np.split(total[at] if len(total) else total, ends)] for total in totals]
        rows = zip(*(asked[c].to_pylist() for c in ("single", "part", "block")), *sums, [having, *[None] * len(ends)])
        return pa.Table.from_batches([_batch([*rows], _ANSWERED)])

    return add_up


def _answers(asked: DataFrame, kind: type, finish: Callable | None = None) -> DataFrame:
    return asked.groupBy("single", "part").applyInArrow(_add_up(kind, finish), _ANSWERED)


def _sums(answers: pa.Table, single: bool, kind: type = np.int64) -> list[np.ndarray]:
    """Both sums for all words or pairs of a block."""
    rows = sorted((r for r in answers.select(["single", "part", "first", "second"]).to_pylist() if r["single"] == single), key=lambda r: r["part"])
    return [np.concatenate([_unpacked(r[c], kind) for r in rows]) for c in ("first", "second")]


def count_grams(docs: DataFrame, parts: int) -> DataFrame:
    """``history``, ``word`` and ``n`` of all words (history 0) and of all pairs, in ``parts`` partitions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _Block(row)
            words = block.keys[True]
            history = np.concatenate([np.zeros_like(words), words[block.history_of]]).view(np.int64)
            word = np.concatenate([words, words[block.word_of]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (history, word, np.concatenate([block.n[True], block.n[False]])))], names=["history", "word", "n"])

    blocks = text_blocks(docs.select(F.lit(None).alias("doc_id"), "text"), F.lit(True))
    counts = blocks.mapInArrow(count, "history long, word long, n long").repartition(parts, "history", "word")
    return counts.groupBy("history", "word").agg(F.sum("n").alias("n"))


def good_turing_discounts(having: dict[int, int]) -> list[float]:
    """Share of a count from 1 to RELIABLE that is kept, given how many grams have each count.

    Where a small corpus has too few grams for the estimate, half an occurrence is taken off."""
    beyond = (RELIABLE + 1) * having.get(RELIABLE + 1, 0) / max(having.get(1, 0), 1)
    shares = []
    for n in range(1, RELIABLE + 1):
        turing = (n + 1) * having.get(n + 1, 0) / (n * max(having.get(n, 0), 1))
        share = (turing - beyond) / (1 - beyond) if beyond < 1 else 0.0
        shares.append(share if 0 < share < 1 else 1 - 0.5 / n)
    return shares


def _discounted(n: np.ndarray, shares: list[float]) -> np.ndarray:
    return n * np.array([1.0, *shares, 1.0])[np.minimum(n, RELIABLE + 1).astype(int)]


def _left_to_others(lost: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From the sums of a history: log10 of what it leaves to other words, relative to their own probability, and what is added to its count.

    At least half an occurrence is left.  The second is zero for most histories and takes hardly any space."""
    return np.log10(np.maximum(lost, 0.5) / (1 - known)), np.maximum(0.5 - lost, 0.0)


class KatzModel:
    """What all blocks need to know to turn counts into probabilities.

    ``tokens`` and ``words`` are the training totals, and ``unknown`` is the
    log10 probability of any word outside them."""

    def __init__(self, counts: DataFrame):
        having = counts.select("single", F.posexplode("having")).groupBy("single", "pos").agg(F.sum("col").alias("n")).collect()
        of_words, of_pairs = ({r["pos"]: r["n"] for r in having if r["single"] == single} for single in (True, False))
        self.tokens = of_words.get(RELIABLE + 3, 0)
        self.words = sum(of_words.get(n, 0) for n in range(1, RELIABLE + 3))
        self.of_words, self.of_pairs = good_turing_discounts(of_words), good_turing_discounts(of_pairs)
        mass = self.tokens - sum((1 - share) * n * of_words.get(n, 0) for n, share in enumerate(self.of_words, 1))
        self.total = max(self.tokens, mass + 0.5)  # something is left even where all counts are reliable
        self.unknown = math.log10(1 - mass / self.total)

    def history_shares(self, block: _Block, counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """What the pairs of a block add to the discount after each word, and to the words' own probability.

        A pair that several blocks have learned is shared out among them by their own counts."""
        (n_word, _), (n, _) = _sums(counts, True), _sums(counts, False)
        part = block.n[False] / np.maximum(n, 1)
        p = _discounted(n_word, self.of_words) / self.total
        values = n - _discounted(n, self.of_pairs), p[block.word_of]
        return tuple(np.bincount(block.history_of, v * part, len(n_word)) for v in values)

    def score(self, block: _Block, counts: pa.Table, histories: pa.Table) -> pa.Table:
        """One row per text of a block."""
        (n_word, _), (n_pair, _), (left, added) = _sums(counts, True), _sums(counts, False), _sums(histories, True, float)
        total = n_word + added
        weight = np.where(n_word > 0, left - np.log10(total), 0.0)
        p = np.full(len(n_word), self.unknown)
        p[n_word > 0] = np.log10(_discounted(n_word[n_word > 0], self.of_words) / self.total)
        pair = p[block.word_of] + weight[block.history_of]
        seen = n_pair > 0
        pair[seen] = np.log10(_discounted(n_pair[seen], self.of_pairs) / total[block.history_of[seen]])
        text = np.repeat(np.arange(len(block.doc_ids)), block.n_tokens)
        n_known, base, score = (np.bincount(text, v, len(block.doc_ids)) for v in ((n_word > 0)[block.word], np.log10(n_word + 1)[block.word], pair[block.pair]))
        base = base - block.n_tokens * math.log10(self.tokens + self.words + 1)
        columns = pa.array(block.doc_ids, pa.int64()), *map(pa.array, (block.n_tokens, n_known.astype(np.int64), base, score))
        return pa.table([*columns], names=[field.split(" ")[0] for field in _SCORED.split(", ")])


def train_and_score(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Learn from the rows of ``docs`` with ``may_learn`` and score all rows.

    Returns doc_id, n_tokens, n_known, ``base_score`` (counts plus one), ``score``
    (the model), both as log10 of the text's probability, and train_tokens.

    Null and empty texts are the closing boundary alone.  Repeated rows count as
    often as they occur and are each scored; other columns are ignored.  Without
    any row to learn from, every word is unknown and every score zero."""
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(2 * spark.sparkContext.defaultParallelism, chars // _PART_CHARS)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (_Block(batch.slice(i, 1).to_pylist()[0]) for batch in batches for i in range(batch.num_rows)):
            for single, n in block.n.items():
                yield block.ask(single, parts, n)

    with stored_for_now(text_blocks(docs, may_learn), "text-blocks") as blocks:
        with stored_for_now(_answers(blocks.mapInArrow(ask_counts, _ASKED), np.int64), "gram-counts", compression="zstd") as counts:
            release_shuffles(spark)
            model = KatzModel(counts)

            def ask_histories(texts: pa.Table, counts: pa.Table) -> pa.Table:
                block = _Block(texts.to_pylist()[0])
                return pa.Table.from_batches([block.ask(True, parts, *model.history_shares(block, counts))])

            def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
                of_history = answers["of_history"]
                return model.score(_Block(texts.to_pylist()[0]), answers.filter(pc.invert(of_history)), answers.filter(of_history))

            by_block = blocks.groupBy("block")
            asked = by_block.cogroup(counts.drop("having").groupBy("block")).applyInArrow(ask_histories, _ASKED)
            with ExitStack() as later:
                with stored_for_now(asked, "history-shares", compression="zstd") as shares:
                    release_shuffles(spark)  # the blocks were sent for the shares and go before these are sent
                    histories = later.enter_context(stored_for_now(_answers(shares, float, _left_to_others), "history-sums", compression="zstd"))
                release_shuffles(spark)
                answers = counts.withColumn("of_history", F.lit(False)).union(histories.withColumn("of_history", F.lit(True))).drop("having")
                scored = stored(by_block.cogroup(answers.groupBy("block")).applyInArrow(score, _SCORED), "scores")
    release_shuffles(spark)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document of the corpus; a seventh of the ids is held out from learning."""
    out = held_out(7, 2)
    scored = train_and_score(read_corpus_table(spark, sf_dir, "documents"), ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
