"""SentencePiece ids and round-trip text by way of distinct marked words.

SentencePiece writes spaces as word markers.  Where no piece of the model has a
marker behind another character, no merge crosses from one marked word into the
next: each distinct marked word is segmented once and documents join the ids
back by position.  Models with crossing pieces are segmented text by text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import MARKED_WORD, ChunkTable, text_groups
from quarry.llm.corpus import read_corpus_table, tokenizer_file, whole_text

_workers: dict[str, "PieceCodec"] = {}


class PieceCodec:
    """Encodes and decodes lists of texts with one SentencePiece model."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        plain = self.model.encode("  a  b ") == self.model.encode("▁ a▁ b▁")  # spaces are kept, and only marked
        marks_start = self.model.id_to_piece(self.model.encode("a")[0]).startswith("▁")
        self.by_words = plain and marks_start and not any(re.search("[^▁]▁", p) for p in pieces)
        self.marker = [self.model.piece_to_id("▁")]
        self.table = ChunkTable(lambda text: MARKED_WORD.findall(" " + text), self._segment)

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The model marks the start of what it encodes, which stands for a word's first marker."""
        found = self.model.encode([w[1:] for w in words], num_threads=1)
        found = [ids if len(w) > 1 else self.marker for w, ids in zip(words, found)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.by_words:
            return [ids.tolist() for ids in self.table.encode(texts)]
        return self.model.encode(texts, num_threads=1)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.model.decode(ids, num_threads=1) if ids else []


def piece_codec(model_file: str) -> PieceCodec:
    """The worker's codec for a model file."""
    if model_file not in _workers:
        _workers[model_file] = PieceCodec(model_file)
    return _workers[model_file]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, the ids of the whole text, and the text decoded from them.

    A null or empty text has no ids and decodes to the empty text.  Every row
    gives one row, repeated ones too; other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for batch in batches:
            first = 0
            for texts in text_groups(s.as_py() for s in batch["text"]):
                ids = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(ids)), pa.array(ids, pa.list_(pa.int32())), pa.array(codec.decode(ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )
                first += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document of the corpus: number of ids, and digests of the ids and of the decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
