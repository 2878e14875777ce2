"""Near duplicates by SimHash, linked within a few differing bits.

A fingerprint's bits are counted per segment.  Two fingerprints differ in at
least as many bits as their segment counts do under Manhattan distance, so the
counts form a grid in which near fingerprints are near.  Fingerprints at most
two apart share a cell at most one step from each, which is where they meet;
the exact bit distance is then verified.

A cell that gathers many fingerprints, as a large group of near copies does, is
refined to segments of one bit.  There a cell holds at most 65 fingerprints,
all within two bits, and they link to the smallest one instead of in pairs.

Both sides of every join grow with the corpus, and stored fingerprints look small
beside the cells made from them.  The joins therefore ask for a merge, so that
no side is gathered on the driver to be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import text_groups
from quarry.llm.components import connected_components
from quarry.llm.corpus import read_corpus_table, stored, whole_text

#: Cells with more fingerprints than this are refined.
CELL_FINGERPRINTS = 4
_BLOCK = 1 << 16


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """Bit i is set if it is set in over half the shingles' hashes; a text without words has zero."""
    words = text.encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space separates
    if not words:
        return 0
    shingle_words = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[: len(words) - shingle_words] + 1]).tolist()
    stops = ends[shingle_words - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), "<u8", len(stops))
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[first : first + _BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and ``bits``, the 64-bit fingerprint as a long, of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(t, shingle_words) for g in text_groups(s.as_py() for s in batch["text"]) for t in g]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(bits, np.uint64).view(np.int64))], names=["doc_id", "bits"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, bits long")


def grid_cells(prints: DataFrame, segments: int, steps: int = 1) -> DataFrame:
    """``cell`` and ``bits``: the cell of each fingerprint's segment counts, and those one step away."""
    width = 64 // segments
    bits_of_count = width.bit_length()  # counts go from 0 to width

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["bits"].to_numpy().view(np.uint64)
            if width == 1:
                cells = [own, *(own ^ np.uint64(1 << i) for i in range(64))]
            else:
                bits = np.unpackbits(own.astype("<u8").view(np.uint8), bitorder="little").reshape(len(own), segments, width)
                counts = bits.sum(axis=2, dtype=np.uint64)
                unit = np.uint64(1) << (np.arange(segments, dtype=np.uint64) * np.uint64(bits_of_count))
                middle = (counts * unit).sum(axis=1, dtype=np.uint64)
                cells = [middle]
                for i in range(segments):  # counts outside the grid are no one's midpoint
                    cells += [np.where(counts[:, i] < width, middle + unit[i], middle), np.where(counts[:, i] > 0, middle - unit[i], middle)]
            cells = np.stack(cells)
            fresh = np.ones(cells.shape, bool)
            fresh[1:] = cells[1:] != cells[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells[fresh].view(np.int64)), pa.array(np.broadcast_to(own, cells.shape)[fresh].view(np.int64))],
                names=["cell", "bits"],
            )

    return prints.select("bits").mapInArrow(embed, "cell long, bits long")


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = 16) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints at most ``max_bits`` (0 to 2) apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints meet in cells one step away: max_bits is 0, 1 or 2")
    cells = grid_cells(prints, segments)
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(cells.join(sizes.hint("merge"), "cell"), "shared-cells")
    few = shared.where(F.col("n") <= CELL_FINGERPRINTS)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = few.select("cell", F.col("bits").alias("a")).join(few.select("cell", F.col("bits").alias("b")).hint("merge"), "cell")
    pairs = pairs.where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")
    many = shared.where(F.col("n") > CELL_FINGERPRINTS).select("bits").distinct()
    fine = grid_cells(many, 64).groupBy("cell").agg(F.collect_set("bits").alias("near")).where(F.size("near") > 1)
    if max_bits == 2:
        stars = fine.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    else:  # only a cell's own fingerprint is within one bit of the others
        own = fine.where(F.array_contains("near", F.col("cell")))
        stars = own.select(F.col("cell").alias("a"), F.explode("near").alias("b"))
    return pairs.union(stars.where((F.col("a") != F.col("b")) & (apart <= max_bits)))


def group_fingerprints(rows: DataFrame, max_bits: int = 2) -> DataFrame:
    """``bits`` and the ``label`` of its group, for each distinct fingerprint of ``rows``."""
    prints = stored(rows.select("bits").distinct(), "distinct-fingerprints")
    labels = stored(connected_components(near_links(prints, max_bits)), "components").toDF("bits", "label")
    return prints.join(labels.hint("merge"), "bits", "left").select("bits", F.coalesce("label", "bits").alias("label"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, ``bits`` and ``component_id``, the smallest doc_id that links reach from the row.

    Null and empty texts have fingerprint zero and link like any other.  Every
    row gives one row, repeated ones too; rows without an id take part, and a
    component of such rows alone has a null id.  Other columns are ignored."""
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    labels = group_fingerprints(rows, max_bits)
    firsts = rows.groupBy("bits").agg(F.min("doc_id").alias("first")).join(labels.hint("merge"), "bits")
    smallest = firsts.groupBy("label").agg(F.min("first").alias("component_id"))
    return rows.join(labels.join(smallest.hint("merge"), "label").select("bits", "component_id").hint("merge"), "bits")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest doc_id.

    Rows without an id stay only where their whole group has none."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col("bits").alias("bits"))
    best = rows.groupBy("bits").agg(F.min(order).alias("best")).join(group_fingerprints(rows, max_bits).hint("merge"), "bits")
    best = best.groupBy("label").agg(F.min("best").alias("best")).select(F.col("best.id").alias("best_id"), F.col("best.bits").alias("best_bits"))
    found = docs.select(F.struct("*").alias("row"), bits(whole_text()).alias("bits"))
    found = found.join(best.hint("merge"), (F.col("bits") == F.col("best_bits")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("best_id")))
    return found.select("row", "bits").dropDuplicates(["bits"]).select("row.*")


def corpus_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document, by three-word shingles and at most two differing bits."""
    groups = near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
