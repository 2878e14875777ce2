"""Token ids of a corpus as ORC files.

Documents are written in ascending id order, one file per range of ids, so the
row indexes and Bloom filters on ``doc_id`` let a reader skip files, stripes
and row groups; integer run-length encoding packs the ids, and stripes are read
in parallel.  Each row carries the place of its ids in its file, from which
global positions follow without reading any ids.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.chunks import byte_level_table, text_groups
from quarry.llm.corpus import read_corpus_table, tokenizer_file, whole_text
from quarry.session import checkpoint_root

_FILE_COLUMNS = "doc_id long, file_no int, start_in_file long, n_tokens long, ids array<int>"


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, stripe_bytes: int = 16 << 20
) -> None:
    """Write the ids of each text, then ``end_id``, as ORC under ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and gives ``end_id`` alone.  Rows with the same id all
    stay, next to each other and ordered by a hash of their text; rows without
    an id come first.  An empty table gives a table without rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, file_no, place = byte_level_table(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for texts in text_groups(s.as_py() for s in batch["text"]):
                rows = [np.append(ids, np.int32(end_id)) for ids in table.encode(texts)]
                lengths = np.array([len(r) for r in rows], np.int64)
                ends = place + np.cumsum(lengths)
                offsets = np.concatenate([[0], ends - place]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(rows)),
                        pa.array(np.full(len(rows), file_no, np.int32)),
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows))),
                    ],
                    names=["doc_id", "file_no", "start_in_file", "n_tokens", "ids"],
                )
                first += len(rows)
                place = int(ends[-1])

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, _FILE_COLUMNS)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.stripe.size", stripe_bytes)
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; filters on ``doc_id`` reach the stripes' statistics and Bloom filters."""
    return spark.read.schema(_FILE_COLUMNS).orc(path)


def id_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of the ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before this one; only one total
    per file is summed up in order for it.  No ids are shuffled."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in places), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=[*places, "n_tokens", "ids_crc32"],
            )

    places = ["doc_id", "file_no", "start_in_file"]
    sums = tokens.select(*places, "ids").mapInArrow(
        digest, "doc_id long, file_no int, start_in_file long, n_tokens long, ids_crc32 long"
    )
    totals = tokens.groupBy("file_no").agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = totals.select("file_no", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    start = (F.col("_before") + F.col("start_in_file")).alias("start")
    return sums.join(offsets, "file_no").select("doc_id", start, "n_tokens", "ids_crc32")


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole corpus as token files and give each document's position, length and checksum from them."""
    path = posixpath.join(checkpoint_root(spark), "tables", f"token-ids-{uuid.uuid4().hex[:12]}")
    docs = read_corpus_table(spark, sf_dir, "documents")
    write_token_ids(docs, path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return id_checksums(read_token_ids(spark, path))
