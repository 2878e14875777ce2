"""Packing of tokenized documents into fixed-length sequences.

Documents are cut into pieces of at most one sequence.  Shortest-pack-first
works on the histogram of piece lengths alone: lengths are placed longest
first, each onto the shortest pack so far, and only the counts of packing
patterns change.  Pieces then find their place by their rank among the pieces
of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.chunks import byte_level_table, text_groups
from quarry.llm.corpus import read_corpus_table, stored, tokenizer_file, whole_text


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (piece lengths in order) and how many sequences use each.

    The shortest pack has the most room: where it has none, no pack has."""
    open_packs: dict[int, list[list]] = {}  # total length -> [pattern, count]
    totals: list[int] = []

    def add(total: int, pattern: tuple[int, ...], count: int) -> None:
        if total not in open_packs:
            open_packs[total] = []
            heapq.heappush(totals, total)
        open_packs[total].append([pattern, count])

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if totals and totals[0] + length <= capacity:
                total = totals[0]
                pattern, count = open_packs[total].pop()
                used = min(left, count)
                if count > used:
                    open_packs[total].append([pattern, count - used])
                if not open_packs[total]:
                    heapq.heappop(totals)
                    del open_packs[total]
                add(total + length, (*pattern, length), used)
            else:
                used = -(-left // (capacity // length))
                add(length, (length,), used)
            left -= used
    return [(pattern, count) for total in sorted(open_packs) for pattern, count in open_packs[total]]


def _places(patterns: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """Per length: rows of (first rank, first sequence, offset), ascending by rank."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    ranks = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.setdefault(length, []).append((int(ranks[length]), sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: np.array(found, np.int64) for length, found in rows.items()}


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    ``task_no`` and ``task_rank`` number the pieces of one length within their task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task_no = byte_level_table(tokenizer_json), TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids_of = batch["doc_id"].to_pylist()
            first = 0
            for texts in text_groups(s.as_py() for s in batch["text"]):
                rows = []
                for doc_id, ids in zip(ids_of[first:], table.encode(texts)):
                    ids = np.append(ids, np.int32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        rank = int(ranks[len(piece)])
                        ranks[len(piece)] += 1
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), task_no, rank))
                first += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task_no", "task_rank"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(
        cut,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task_no long, task_rank long",
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Place every id of every document in exactly one sequence of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  A null or empty text is the end id alone; repeated
    rows are packed as often as they occur; an empty table gives no rows.  Only
    ``doc_id`` and ``text`` are read.  The driver holds one count per length."""
    pieces = stored(token_pieces(docs, tokenizer_json, end_id, capacity), "token-pieces")
    groups = pieces.groupBy("length", "task_no").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("task_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("length", "task_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(pack_histogram(counts, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                at, rows = lengths == length, places[int(length)]
                row = rows[np.searchsorted(rows[:, 0], ranks[at], side="right") - 1]
                sequence[at] = row[:, 1] + ranks[at] - row[:, 0]
                offset[at] = row[:, 2]
            kept = [batch[c] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    ranked = pieces.join(offsets, ["length", "task_no"]).withColumn("rank", F.col("_before") + F.col("task_rank"))
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInArrow(
        place,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def packed_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole corpus in sequences of 1,024 ids, each document ended by id 0."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
