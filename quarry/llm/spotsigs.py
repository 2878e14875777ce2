"""Document fingerprints by spot signatures.

A spot is a very common word followed by a chain of content words; the set of a
text's spots is its fingerprint.  Running prose is full of them, while lists,
menus and markup hold few, so the fingerprint follows the article text.  In
long stretches without a common word, such as tables, chains start at the word
with the least hash instead, so that an edit changes only the spots near it.

Likeness is the Jaccard similarity of two sets.  Sets whose sizes differ too
much cannot be alike, which prunes most comparisons before any spot is read.

Near copies are found wherever they stand.  Fingerprints are partitioned by
size, so that like ones are in the same partition or the next.  Two like sets
share one of their rarest spots, and there they meet and are compared; links
between like sets then join them to classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.corpus import read_corpus_table, release_shuffles, stored, stored_for_now, whole_text

#: Articles and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = (
    "a", "an", "the", "is", "was", "der", "die", "das", "ist", "ein", "eine", "le", "la", "les", "est", "un", "une",
    "el", "los", "las", "es", "una",
)
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_hash = xxhash.xxh64_intdigest
_ANCHORS = np.sort(np.array([_hash(w.encode()) for w in COMMON_WORDS], np.uint64))
#: So many words without a common one are a stretch of their own.
_STRETCH = 16
_BLOCK = 1 << 16
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _starts_in_stretches(hashes: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Place of the least hash in every run of _STRETCH words without a common word."""
    if len(hashes) < _STRETCH:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, _STRETCH)
    common = np.concatenate([[0], np.cumsum(anchor)])
    free = np.flatnonzero(common[_STRETCH:] == common[:-_STRETCH])
    blocks = (free[i : i + _BLOCK] for i in range(0, len(free), _BLOCK))  # bounds the memory for long texts
    return np.unique(np.concatenate([np.empty(0, np.int64), *(b + runs[b].argmin(axis=1) for b in blocks)]))


def spot_signatures(text: str, chain: int = 2) -> np.ndarray:
    """The distinct spots of a text as sorted 32-bit hashes.

    A short text without any spot has its whole word sequence as its one spot, and a
    text without words the hash of nothing: equal texts are always alike."""
    words = text.encode().lower().translate(_SPACED).split()
    hashes = np.fromiter(map(_hash, words), np.uint64, len(words))
    anchor = _ANCHORS[np.searchsorted(_ANCHORS, hashes) % len(_ANCHORS)] == hashes
    content = np.flatnonzero(~anchor)
    followed = max(len(words) - chain, 0)
    at = np.concatenate([np.flatnonzero(anchor), _starts_in_stretches(hashes[:followed], anchor[:followed])])
    first = np.searchsorted(content, at, "right")
    at, first = at[first + chain <= len(content)], first[first + chain <= len(content)]
    if not len(at):
        return np.array([_hash(b" ".join(words)) >> 32], np.uint32)
    spots = hashes[at]
    for step in range(chain):
        spots = (spots ^ (spots >> np.uint64(29))) * _MIX[0] + hashes[content[first + step]] * _MIX[1]
    return np.unique((spots >> np.uint64(32)).astype(np.uint32))


def pruned_jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, or 0 if it is below ``least``; sizes are compared first."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (len(a) + len(b) - common)
    return found if found >= least else 0.0


def size_partitions(largest: int, least: float) -> np.ndarray:
    """The smallest set size of each partition: sets with a likeness of ``least`` are at most one partition apart."""
    starts = [1]
    while starts[-1] <= largest:
        size = int(starts[-1] / least)
        while starts[-1] >= least * size:
            size += 1
        starts.append(size)
    return np.array(starts)


def like_links(sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Pairs of places in ``sets`` that connect all sets with a likeness of ``least`` or more, without naming each pair."""
    if len(sets) == 2:
        return [(0, 1)] if pruned_jaccard(*sets, least) else []
    sizes = np.array(list(map(len, sets)))
    spots, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(spots, kind="stable")
    spots, owner = spots[order], owner[order]
    waiting, links = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        near = [first] if waiting[first] else []
        waiting[first] = False
        while near and len(spots):
            own = near.pop()
            starts, ends = (np.searchsorted(spots, sets[own], side) for side in ("left", "right"))
            lengths = ends - starts
            shared = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            common = np.bincount(owner[shared], minlength=len(sets))
            alike = np.flatnonzero(waiting & (common / (sizes + sizes[own] - common) >= least))
            if len(alike):
                waiting[alike] = False
                links += [(own, other) for other in alike.tolist()]
                near += alike.tolist()
                left = waiting[owner]
                spots, owner = spots[left], owner[left]
    return links


def _print_of(spots: np.ndarray) -> int:
    """One number for a whole fingerprint."""
    return int(np.uint64(_hash(spots.tobytes())).view(np.int64))


def _distinct_fingerprints(docs: DataFrame) -> DataFrame:
    """``print``, ``spots`` and the smallest doc_id of each distinct fingerprint."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [spot_signatures(t.as_py()) for t in batch["text"]]
            spots = pa.array([s.view(np.int32) for s in sets], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(_print_of, sets), pa.int64()), spots], names=["doc_id", "print", "spots"])

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(sign, "doc_id long, print long, spots array<int>")
    return rows.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("spots").alias("spots"))


def _meeting_places(prints: DataFrame, least: float) -> DataFrame:
    """``members``: fingerprints of fitting size that share one of their rarest spots; each group once.

    Two sets with this likeness share so many spots that one is among the rarest
    of both, as many as a like set may lack and one more."""
    size = F.size("spots")
    largest = prints.agg(F.max(size)).first()[0] or 0
    partition = sum((size >= int(start)).cast("int") for start in size_partitions(largest, least))
    rarest = size - F.ceil(size * least - 1e-9) + 1
    held = prints.select("print", partition.alias("partition"), (rarest - size).alias("spare"), F.explode("spots").alias("spot"))
    found = held.groupBy("spot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    by_print = held.join(found, "spot").groupBy("print", "partition", "spare").agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("shared"))
    reach = F.greatest(F.size("shared") + F.col("spare"), F.lit(0)).cast("int")  # spots of this set alone are the rarest
    meeting = by_print.select("print", "partition", F.explode(F.slice("shared", F.lit(1), reach)).alias("at"))
    meeting = meeting.select("print", "at.spot", F.explode(F.array("partition", F.col("partition") + 1)).alias("partition"))
    groups = meeting.groupBy("spot", "partition").agg(F.sort_array(F.collect_list("print")).alias("members"))
    return groups.where(F.size("members") > 1).select("members").distinct()


def near_copy_classes(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``print`` of each distinct fingerprint and ``class_id``, the smallest doc_id that links of at least this likeness reach.

    A class whose rows all lack an id has a null one."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for group in batch["sets"]:
                prints = group.values.field("print").to_numpy()
                sets = [s.values.to_numpy().view(np.uint32) for s in group.values.field("spots")]
                links += [(prints[a], prints[b]) for a, b in like_links(sets, least)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    with stored_for_now(_distinct_fingerprints(docs), "fingerprints") as prints:
        members = _meeting_places(prints, least).select(F.xxhash64("members").alias("place"), F.explode("members").alias("print"))
        groups = members.join(prints.select("print", "spots"), "print").groupBy("place").agg(F.collect_list(F.struct("print", "spots")).alias("sets"))
        labels = connected_components(groups.select("sets").mapInArrow(link, "a long, b long")).toDF("print", "label")
        rows = prints.select("print", "doc_id").join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
        classes = rows.join(rows.groupBy("label").agg(F.min("doc_id").alias("class_id")), "label").select("print", "class_id")
        classes = stored(classes, "near-copy-classes")
    release_shuffles(docs.sparkSession)
    return classes


def with_successor(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows sorted by id within ranges, each range closed by a copy of the next range's first row.

    Columns: doc_id, text, ``range_no`` and ``closes``, true for that copy.  The
    last range is closed by the first row of all.  Rows without an id come
    first, and rows with equal ids are ordered by a hash of their text.  The
    driver sees the range bounds and one id per range."""
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place")
    shares = [i / partitions for i in range(1, partitions)]
    bounds = sorted(set(rows.select(place).approxQuantile("place", shares, 0.1 / partitions))) if shares else []
    splits = [-float("inf"), *(bounds or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows.select("*", place))
    ranged = ranged.withColumn("range_no", F.col("range").cast("int")).drop("range", "place")
    tie = F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("hash"))
    firsts = ranged.groupBy("range_no").agg(F.min(tie).alias("first"))
    in_order = Window.orderBy("range_no")  # one row per range
    closing = firsts.select("first", F.coalesce(F.lag("range_no").over(in_order), F.max("range_no").over(Window.partitionBy())).alias("closed"))
    closing = {(r["first"]["id"], r["first"]["hash"]): r["closed"] for r in closing.collect()}
    return _close_ranges(ranged.withColumn("tie", tie), closing, len(splits) - 1)


def _close_ranges(ranged: DataFrame, closing: dict[tuple[int, int], int], partitions: int) -> DataFrame:
    spark = ranged.sparkSession
    heads = spark.createDataFrame([(*k, v) for k, v in closing.items()], "head_id long, head_hash long, closed int")
    on = (F.col("tie.id") == F.col("head_id")) & (F.col("tie.hash") == F.col("head_hash"))
    places = F.array(
        F.struct("range_no", F.lit(False).alias("closes")), F.struct(F.col("closed").alias("range_no"), F.lit(True).alias("closes"))
    )
    dealt = ranged.join(F.broadcast(heads), on, "left").select(  # one row per range is broadcast
        "doc_id", "text", "tie", F.explode(F.filter(places, lambda p: p["range_no"].isNotNull())).alias("to")
    )
    dealt = dealt.select("doc_id", "text", "tie", "to.range_no", "to.closes")
    return dealt.repartitionById(partitions, "range_no").sortWithinPartitions("range_no", "closes", "tie").drop("tie")


def fingerprint_edits(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Fingerprint every text and an edit of it whose last quarter comes from the next text by id.

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint
    (the spots as hexadecimal digits), and the likeness of the fingerprint to
    the edited text's and to the next text's; and ``class_id``, equal for near
    copies anywhere in the table, whose likeness is ``least`` or more.  Null texts count as empty;
    every row gives one row; a single row follows itself; an empty table gives none."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the row that waits for its successor
        for batch in batches:
            rows = []
            for doc_id, text, closes in zip(batch["doc_id"], batch["text"], batch["closes"]):
                text = text.as_py()
                spots = spot_signatures(text)
                if before is not None:
                    own_id, own, own_spots = before
                    tail = len(own) // 4
                    edited = own[: len(own) - tail] + text[:tail]
                    edited_spots = spot_signatures(edited) if edited != own else own_spots
                    rows.append((
                        own_id, len(own), hashlib.sha256(edited.encode()).digest(),
                        own_spots.astype(">u4").tobytes(), edited_spots.astype(">u4").tobytes(),
                        pruned_jaccard(own_spots, edited_spots), pruned_jaccard(own_spots, spots), _print_of(own_spots),
                    ))
                before = None if closes.as_py() else (doc_id.as_py(), text, spots)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "print"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int64()]
    classes = near_copy_classes(docs, least)
    compared = with_successor(docs).select("doc_id", "text", "closes").mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
        "near_edited double, near_next double, print long",
    )
    digits = [F.lower(F.hex(c)).alias(c) for c in names[2:5]]
    return compared.join(classes, "print", "left").select("doc_id", "n_chars", *digits, "near_edited", "near_next", "class_id")


def corpus_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus, with how well they survive an edit, and its classes of near copies."""
    return fingerprint_edits(read_corpus_table(spark, sf_dir, "documents"))
