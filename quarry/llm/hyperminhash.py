"""Near duplicates by HyperMinHash.

A document is the set of its distinct word shingles.  Its sketch has one small
register per bucket of the shingles' hashes: how many zeros lead the bucket's
least hash, and the bits that follow them.  Two sets agree in a register about
as often as their Jaccard similarity says, plus a few chance collisions that
the estimate takes off.

Bands of registers are the keys under which similar sets meet.  Sets that meet
are compared by their sketches first, and the pairs that may be similar enough
are verified on the full sets.  Where many sets share a band, each is compared
with a few hubs of the band; only the sets that this leaves in different
components are compared with each other, in blocks that name only the links
that join components.  So the pairs that are passed on grow with the number of
sets, not with the square of a group's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import text_groups
from quarry.llm.components import connected_components
from quarry.llm.corpus import read_corpus_table, release_shuffles, stored, stored_for_now, whole_text

REGISTERS = 128
BAND = 4  # registers of 16 bits: a band is exactly one 64-bit number
#: Bits of a register after the leading one; with 6 bits for the leading zeros.
MANTISSA = 9
#: Sets are verified when their estimate is at most this far below the threshold: over five standard errors.
MARGIN = 0.2
#: Bands shared by more sets than this have hubs.
FEW = 8
#: Most hubs that one set is compared with.
HUBS = 4
_PAIRS_PER_COPY = 256
_BLOCK = 1024
_OWN_HASH = np.uint16(1 << 15)
_SEEDS = np.random.default_rng(11).integers(0, 2**63, REGISTERS, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, shingle_words: int = 2) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = text.encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space separates
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    shingle_words = min(shingle_words, len(words))
    found = hashes[: len(words) - shingle_words + 1] if len(words) else hashes
    for step in range(1, shingle_words):
        found = _mixed(found) + hashes[step : len(words) - shingle_words + 1 + step]
    return np.unique(_mixed(found))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty.

    A bucket without a hash takes the least value that an own hash function of
    the bucket gives to the whole set, so sketches of small sets compare as well."""
    starts = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57))
    filled = np.diff(starts, append=len(shingles)) > 0
    least = np.zeros(REGISTERS, np.uint64)
    least[filled] = shingles[starts[filled]] << np.uint64(7)
    if not filled.all():
        least[~filled] = _mixed(shingles ^ _SEEDS[~filled, None]).min(axis=1)
    # the exponent and first digits of a float are the leading zeros and the bits after them
    registers = (least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)).astype(np.uint16) & ~_OWN_HASH
    return np.where(filled, registers, registers | _OWN_HASH)


def estimated_jaccard(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Similarity of sets with ``n`` and ``m`` shingles and ``equal`` common registers, without chance collisions."""
    chance = n * m / (n + m) ** 2 / (2 * np.log(2)) / 2**MANTISSA
    return (equal / REGISTERS - chance) / (1 - chance)


def _in_groups(run, names: list[str]):
    """A mapInArrow function that gives ``run`` the sets of some texts at a time; the first name is a column carried along."""

    def mapped(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for group in text_groups(t.as_py() for t in batch["text"]):
                carried = [batch[name].slice(first, len(group)) for name in batch.schema.names if name != "text"]
                first += len(group)
                yield pa.RecordBatch.from_arrays(carried + run([shingle_set(t, shingle_words) for t in group]), names=names)

    return mapped


def sketched_rows(docs: DataFrame, shingle_words: int = 2) -> DataFrame:
    """doc_id, ``node`` (a hash of the text), ``print`` (one of the whole set), n_shingles and ``registers`` of every row."""

    def sketches(sets: list[np.ndarray]) -> list[pa.Array]:
        prints = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
        return [prints, pa.array(map(len, sets), pa.int64()), pa.array([sketch(s).tobytes() if len(s) else b"" for s in sets], pa.binary())]

    run = _in_groups(sketches, ["doc_id", "node", "print", "n_shingles", "registers"])
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text()).alias("node"), whole_text().alias("text"))
    return rows.mapInArrow(lambda b: run(b, shingle_words), "doc_id long, node long, print binary, n_shingles long, registers binary")


def full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int = 2) -> DataFrame:
    """``node``, n_shingles, ``registers`` and all ``shingles`` of the texts that ``nodes`` names, each once.

    These few are made anew from their texts, so the sets of all texts are never stored."""

    def whole(sets: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array(map(len, sets), pa.int64()), pa.array([sketch(s).tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]

    run = _in_groups(whole, ["node", "n_shingles", "registers", "shingles"])
    nodes = stored(nodes.distinct(), "nodes")  # so Spark knows its size and can spare the texts a shuffle
    texts = docs.select(F.xxhash64(whole_text()).alias("node"), whole_text().alias("text")).join(nodes, "node", "left_semi")
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    return texts.mapInArrow(lambda b: run(b, shingle_words), "node long, n_shingles long, registers binary, shingles binary")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    """A number for each band of each sketch; its last five bits say which band it is."""
    bands = registers.view(np.uint64)
    return (_mixed(bands) & ~np.uint64(31) | np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)


def band_members(sets: DataFrame) -> DataFrame:
    """``key`` and ``node`` for each band of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _band_keys(_registers(batch["registers"]))
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), pa.array(nodes)], names=["key", "node"])

    return sets.select("node", "registers").mapInArrow(run, "key long, node long")


def _with_sets(pairs: DataFrame, sets: DataFrame, value: str) -> DataFrame:
    """``pairs`` with ``value`` of both nodes; a hub's value is copied for every few hundred of its pairs."""
    copy = ["hub", "copies", "copy"]
    pairs = pairs.withColumn("copy", F.pmod(F.xxhash64("node"), F.col("copies")))
    hubs = pairs.select(*copy).distinct().join(sets.select(F.col("node").alias("hub"), F.col(value).alias(f"hub_{value}"), F.col("n_shingles").alias("hub_n")), "hub")
    return pairs.join(sets.select("node", value, "n_shingles"), "node").join(hubs, copy).drop("copy")


def likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow a similarity of ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = (_registers(batch["registers"]) == _registers(batch["hub_registers"])).sum(axis=1)
            near = estimated_jaccard(equal, batch["n_shingles"].to_numpy(), batch["hub_n"].to_numpy()) >= percent / 100 - MARGIN
            yield batch.select(["node", "hub", "copies"]).filter(pa.array(near))

    return _with_sets(pairs, sets, "registers").mapInArrow(run, "node long, hub long, copies long")


def _alike(own: bytes, other: bytes, percent: int) -> bool:
    """Whether two full sets do have a Jaccard similarity of ``percent``."""
    own, other = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
    common = len(np.intersect1d(own, other, assume_unique=True))
    return 100 * common >= percent * (len(own) + len(other) - common)


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) between the sets that are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [_alike(a.as_buffer(), b.as_buffer(), percent) for a, b in zip(batch["shingles"], batch["hub_shingles"])]
            links = batch.select(["node", "hub"]).filter(pa.array(near, pa.bool_()))
            yield pa.RecordBatch.from_arrays(links.columns, names=["a", "b"])

    return _with_sets(pairs, sets, "shingles").mapInArrow(run, "a long, b long")


def _first_pairs(shared: DataFrame) -> DataFrame:
    """All pairs of sets that share a band with few others, and each other set with a few hubs of its bands."""
    few, many = shared.where(F.col("n") <= FEW), shared.where(F.col("n") > FEW)
    pairs = few.select("key", "node").join(few.select("key", F.col("node").alias("hub")), "key").where("node > hub")
    first = F.min(F.struct(F.xxhash64("hub").alias("order"), "hub", "n")).alias("first")
    hubs = many.where("node <> hub").groupBy("node", F.pmod("key", F.lit(HUBS))).agg(first).select("node", "first.hub", "first.n")
    pairs = pairs.select("node", "hub", F.lit(1).alias("n")).union(hubs)
    return pairs.groupBy("node", "hub").agg((F.max("n") / _PAIRS_PER_COPY + 1).cast("long").alias("copies"))


def _mixed_bands(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``node``, its ``label`` and a number of ``blocks`` for the bands that many sets of different components share.

    Of bands that hold the same sets only the first counts."""
    members = shared.where(F.col("n") > FEW).join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    digest = (F.sum(F.xxhash64("node").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("node", F.lit(1))))
    bands = members.groupBy("key").agg(
        (F.min("label") < F.max("label")).alias("mixed"), F.count(F.lit(1)).alias("n"), *(d.alias(f"digest_{i}") for i, d in enumerate(digest))
    )
    bands = bands.where("mixed").groupBy("n", "digest_0", "digest_1").agg(F.min(F.struct(F.pmod("key", F.lit(32)), "key"))["key"].alias("key"))
    return members.join(bands.select("key", F.ceil(F.col("n") / _BLOCK).alias("blocks")), "key")


def _joining_links(mixed: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Verified edges across components among the sets of each band.

    A pair is compared in the first band that it shares.  A band's sets are
    compared in blocks, so a task holds two blocks, whatever their number."""
    rows = mixed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).join(full, "node")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        shared_key, lower, upper = (k.as_py() for k in key)
        registers, shingles = _registers(table["registers"]), table["shingles"].to_pylist()
        keys = _band_keys(registers)
        node, label, n, block = (table[c].to_numpy().copy() for c in ("node", "label", "n_shingles", "block"))
        left, right = np.flatnonzero(block == lower), np.flatnonzero(block == upper)
        links = []
        for own in left:
            others = right[label[right] != label[own]]
            near = (registers[others] == registers[own]).sum(axis=1)
            others = others[estimated_jaccard(near, n[others], n[own]) >= percent / 100 - MARGIN]
            agree = keys[others] == keys[own]
            for other in others[keys[own][agree.argmax(axis=1)] == shared_key]:
                if label[other] != label[own] and _alike(shingles[own], shingles[other], percent):
                    links.append((node[own], node[other]))
                    label[label == label[other]] = label[own]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.groupBy("key", F.least("block", "other"), F.greatest("block", "other")).applyInArrow(compare, "a long, b long")


def _all_links(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges that connect all sets with a Jaccard similarity of ``percent`` or more."""
    spark = docs.sparkSession
    members = band_members(sets.where("n_shingles > 0"))
    hub = F.min(F.struct(F.xxhash64("node").alias("order"), "node")).alias("hub")
    bands = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), hub).where("n > 1")
    shared = stored(members.join(bands.select("key", "n", F.col("hub.node").alias("hub")), "key"), "shared-bands")
    release_shuffles(spark)
    likely = stored(likely_pairs(_first_pairs(shared), sets, percent), "likely-pairs")
    release_shuffles(spark)
    with stored_for_now(full_sets(docs, likely.select("node").union(likely.select("hub")), shingle_words), "full-sets") as full:
        links = stored(verified_links(likely, full, percent), "near-links")
    release_shuffles(spark)
    mixed = stored(_mixed_bands(shared, connected_components(links).toDF("node", "label")), "mixed-bands")
    with stored_for_now(full_sets(docs, mixed.select("node"), shingle_words), "full-sets") as full:
        release_shuffles(spark)
        return links.union(stored(_joining_links(mixed, full, percent), "joining-links"))


def near_duplicate_components(docs: DataFrame, shingle_words: int = 2, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and ``kept`` of every row of ``docs`` (``doc_id``, ``text``).

    component_id is the smallest doc_id that links of ``percent`` or more similarity reach,
    the row's own included; ``kept`` marks the row that has it.  Null texts and
    texts without words have no shingles and link with nothing.  Repeated rows
    are equal sets.  Rows without an id take part; where all of a component lack
    one, its id is null and they are kept.  Other columns are ignored, and an
    empty table gives none."""
    rows = stored(sketched_rows(docs, shingle_words), "sketches")
    same = rows.groupBy("print").agg(F.min(F.struct("node", "n_shingles", "registers")).alias("one"), F.min("doc_id").alias("first"))
    sets = stored(same.select("print", "first", "one.*"), "distinct-sets")
    labels = stored(connected_components(_all_links(docs, sets, shingle_words, percent)), "components").toDF("node", "label")
    named = sets.select("print", "first", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "print").join(named.join(smallest, "label").select("print", "component_id"), "print")
    found = found.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def corpus_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all documents that share four fifths of their two-word shingles."""
    return near_duplicate_components(read_corpus_table(spark, sf_dir, "documents"))
