"""How the sources of a language differ in their frequent terms.

A term is kept if enough documents of its language hold it.  Most distinct
terms of a large corpus are rare, and counting each of them takes the most
memory, so the terms grow out of their prefixes: the documents that hold a
prefix are counted, prefixes in too few documents go with all terms that start
with them, and the others are extended, level by level, until only complete
terms remain.

What a level keeps reaches the next as a bit table of bounded size.  A prefix
that passes it by chance is counted like any other and goes by its exact count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.chunks import text_groups
from quarry.llm.corpus import read_corpus_table, stored, stored_for_now, whole_text

#: Bytes of lowered terms, which are runs of ASCII letters and of all that isn't ASCII, in UTF-8.
_IN_TERM = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
#: Closes a complete term; no term holds it.
END = b"\0"
#: Bytes of the first level; each level has twice as many as the one before.
FIRST_LEVEL = 6
_MOST_BITS = 1 << 27
#: Bytes of the texts whose terms are looked at together.
_GROUP_BYTES = 8_000_000
_GROUP_COLUMNS = ["lang", "sources", "rows", "terms", "held", "codes", "counts"]
_TERMS, _SOURCES = 512, 64
SHARE = 1_000_000_000


def _bytes_array(joined: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])


def _numbered_terms(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, ascending and closed by END; for each text how many it holds, and their numbers, ascending, with their counts."""
    joined = np.frombuffer(bytearray(b"\n".join([*texts, b""]).lower()), np.uint8)  # bytes: only A-Z are lowered
    inside = _IN_TERM[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # the line break after each text is outside
    starts, ends = edges[::2], edges[1::2]
    joined[ends], inside[ends] = END[0], True
    found = _bytes_array(joined[inside], np.cumsum(ends - starts + 1)).dictionary_encode()
    order = pc.array_sort_indices(found.dictionary).to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    upto = np.searchsorted(ends, np.cumsum([len(t) + 1 for t in texts]))
    text = np.repeat(np.arange(len(texts)), np.diff(upto, prepend=0))
    held, counts = np.unique(text * max(len(order), 1) + number[found.indices.to_numpy()], return_counts=True)
    text, codes = np.divmod(held, max(len(order), 1))
    return found.dictionary.take(pa.array(order)), np.bincount(text, minlength=len(texts)), codes, counts


def document_terms(docs: DataFrame) -> DataFrame:
    """Groups of rows of one language, with the terms of each row.

    ``terms`` are the distinct ones of the group, ascending, each closed by END.
    ``held`` says how many of them each row holds, ``codes`` which ones, and
    ``counts`` how often.  Rows are in the order of their ``sources``, and
    ``rows`` says how many each source has.  Only A-Z are lowered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.select(["lang", "source"]), [("lang", "ascending"), ("source", "ascending")]))
            for lang in batch["lang"].unique():
                own = batch.filter(pc.equal(batch["lang"], lang))
                first = 0
                for texts in text_groups(own["text"].cast(pa.binary()).to_pylist(), _GROUP_BYTES):
                    sources = own["source"].slice(first, len(texts)).value_counts()
                    terms, *numbers = _numbered_terms(texts)
                    packed = [b"".join(terms.to_pylist()), *(x.astype(np.uint32).tobytes() for x in numbers)]
                    columns = [pa.array([lang.as_py()], pa.string()), *(pa.array([sources.field(i).to_pylist()], pa.list_(t)) for i, t in enumerate((pa.string(), pa.int64())))]
                    yield pa.RecordBatch.from_arrays([*columns, *(pa.array([x], pa.binary()) for x in packed)], names=_GROUP_COLUMNS)
                    first += len(texts)

    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), whole_text().alias("text"))
    return rows.mapInArrow(run, "lang string, sources array<string>, rows array<long>, terms binary, held binary, codes binary, counts binary")


class KnownTerms:
    """A bit table of (lang, prefix); it may know a few more than it was made from."""

    def __init__(self, kept: DataFrame, entries: int):
        self.size = min(1 << max(16 * entries, 64).bit_length(), _MOST_BITS)
        place = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(bytearray(END)), F.col("prefix"))) % self.size
        words = kept.select((place / 32).cast("long").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int")).alias("bit"))
        words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()  # at most 4 million words
        self.words = np.zeros(self.size // 32, np.uint32)
        self.words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    def holds(self, lang: str, prefixes: Iterable[bytes]) -> np.ndarray:
        """Whether the table knows each of the prefixes."""
        start = zlib.crc32(lang.encode() + END)
        place = np.fromiter((zlib.crc32(p, start) for p in prefixes), np.int64) % self.size
        return (self.words[place >> 5] >> (place & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def _prefix_counts(groups: DataFrame, level: int | None = None, before: int = 0, known: KnownTerms | None = None, uses: bool = False) -> DataFrame:
    """lang, ``prefix`` of ``level`` bytes (null level: the whole term) and ``n``, the rows that hold it.

    Terms of more than ``before`` bytes count, if ``known`` knows their first
    ``before`` (0: all).  With ``uses``, n adds up occurrences, and per source.  A task looks at
    each distinct term of a group once and sends one sum per group."""
    keys = ["lang", "source"] if uses else ["lang"]

    def begin(terms: pa.Array, size: int | None) -> pa.DictionaryArray:
        return (pc.binary_slice(terms, 0, size) if size else terms).dictionary_encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(b.num_rows)):
            joined = np.frombuffer(group["terms"], np.uint8)
            ends = np.flatnonzero(joined == END[0]) + 1
            terms = _bytes_array(joined, ends)
            wanted = np.flatnonzero(np.diff(ends, prepend=0) > before)
            if known is not None:
                starts = begin(terms.take(pa.array(wanted)), before)
                wanted = wanted[known.holds(group["lang"], starts.dictionary.to_pylist())[starts.indices.to_numpy()]]
            prefixes = begin(terms.take(pa.array(wanted)), level)
            number = np.full(len(terms), -1)
            number[wanted] = prefixes.indices.to_numpy()
            held, codes, counts = (np.frombuffer(group[c], np.uint32) for c in ("held", "codes", "counts"))
            prefix = number[codes]
            own = np.flatnonzero(prefix >= 0)
            prefix, row = prefix[own], np.repeat(np.arange(len(held)), held)[own]
            if uses:
                parts = np.searchsorted(row, np.cumsum([0, *group["rows"]]))
                sums = [(s, np.bincount(prefix[i:j], counts[own[i:j]])) for s, i, j in zip(group["sources"], parts, parts[1:])]
            else:  # a row that holds several terms with one prefix counts once; they are next to each other
                new = (np.diff(prefix, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
                sums = [(None, np.bincount(prefix[new]))]
            for source, n in sums:
                some = np.flatnonzero(n)
                found = {"lang": pa.array([group["lang"]] * len(some), pa.string()), "source": pa.array([source] * len(some), pa.string())}
                found |= {"prefix": prefixes.dictionary.take(pa.array(some)).cast(pa.binary()), "n": pa.array(n[some].astype(np.int64))}
                yield pa.RecordBatch.from_pydict({c: found[c] for c in (*keys, "prefix", "n")})

    schema = ", ".join(f"{k} string" for k in keys) + ", prefix binary, n long"
    return groups.mapInArrow(run, schema).groupBy(*keys, "prefix").agg(F.sum("n").alias("n"))


def frequent_terms(terms: DataFrame, least_docs: int = 30) -> DataFrame:
    """``lang`` and ``prefix``: all complete terms, with END, that ``least_docs`` documents of the language hold."""
    level, before, known, kept = FIRST_LEVEL, 0, None, None
    complete = F.endswith("prefix", F.lit(bytearray(END)))
    while True:
        found = stored(_prefix_counts(terms, level, before, known).where(F.col("n") >= least_docs).select("lang", "prefix"), "prefixes")
        kept = found.where(complete) if kept is None else kept.union(found.where(complete))
        growing = found.where(~complete)
        entries = growing.count()
        if not entries:
            return kept
        known, before, level = KnownTerms(growing, entries), level, 2 * level


def _share(n: Column, total: str = "total") -> Column:
    """1 + floor(SHARE * (n + 5) / (total + 5 * kept_terms)), exact; 1 and more where no term is kept."""
    exact = lambda c: c.cast("decimal(28,0)")
    below = F.greatest(exact(F.col(total) + 5 * F.col("kept_terms")), exact(F.lit(1)))
    return F.call_function("div", F.lit(SHARE).cast("decimal(10,0)") * exact(n + 5), below).cast("long") + 1


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of differences for each ordered pair of sources of a language.

    Terms and sources are dealt into blocks, and a task compares two blocks of
    sources over one block of terms, so its size doesn't grow with either."""
    blocks = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / _SOURCES).alias("source_blocks"))
    groups = groups.select("*", _share(F.lit(0)).alias("absent"), F.ceil(F.col("kept_terms") / _TERMS).alias("term_blocks")).join(blocks, "lang")
    dealt = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["lang", "source", "absent", "source_blocks", "term", "term_block", "share"]
    held = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n")))
    held = held.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks")).select(columns)
    # the empty term, which no one has, brings each source to every block
    absent = groups.where("kept_terms > 0").withColumn("term_block", dealt("term_blocks")).withColumn("share", F.col("absent"))
    rows = held.union(absent.withColumn("term", F.lit(bytearray())).select(columns))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks")).withColumn("other", dealt("source_blocks"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, _, lower, upper = key
        shares = rows.pivot(index=["source", "block", "absent"], columns="term", values="share").drop(columns=[b""])
        source, block, absent = (shares.index.get_level_values(i).to_numpy() for i in range(3))
        shares = np.where(shares.isna(), absent[:, None], shares.fillna(0).to_numpy(np.int64))
        apart = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
        met = (np.minimum.outer(block, block) == lower) & (np.maximum.outer(block, block) == upper)
        i, j = np.nonzero(met & ~np.eye(len(block), dtype=bool))
        return pd.DataFrame({"lang": lang, "source": source[i], "item": source[j], "apart": apart[i, j], "terms": shares.shape[1]})

    by_block = rows.groupBy("lang", "term_block", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"))
    sums = by_block.applyInPandas(compare, "lang string, source string, item string, apart long, terms long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("apart").alias("apart"), F.sum("terms").alias("terms"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = groups.join(others, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    unseen = F.col("kept_terms") - F.coalesce("terms", F.lit(0))  # terms that only other sources have
    value = F.coalesce("apart", F.lit(0)) + unseen * F.abs(F.col("absent") - F.col("other_absent"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))


def _leading_terms(counts: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms per source whose share exceeds that in the whole language the most."""
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    rows = counts.join(groups, ["lang", "source"]).join(whole, ["lang", "term"]).join(totals, "lang")
    value = _share(F.col("n")) - _share(F.col("lang_n"), "lang_total")
    rows = rows.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), value.alias("value"))
    return _ranked(rows.where("value > 0")).where(F.col("rank") <= most)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def compare_sources(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How far the sources of each language in ``docs`` (``text``, ``lang``, ``source``) are apart in their frequent terms.

    Returns lang, source, part, item, value and rank.  In part ``pair``, item is
    another source of the language, and value adds up how much their shares of
    all kept terms differ.  In part ``term``, item is a term that the source
    uses more than the language as a whole, and value says how much more.
    Shares are in billionths, with five occurrences added to each term.

    Nulls in the three columns read as empty; a source whose texts are empty is
    compared like any other.  Repeated rows count each time.  A language
    without kept terms has pairs with value 0 and no terms.  Other columns are
    ignored, and an empty table gives no rows."""
    with stored_for_now(document_terms(docs), "document-terms", compression="zstd") as terms:
        kept = stored(frequent_terms(terms, least_docs), "kept-terms")
        sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept_terms"))
        counts = _prefix_counts(terms, known=KnownTerms(kept, kept.count()), uses=True)
        counts = counts.join(kept, ["lang", "prefix"], "left_semi").withColumn("term", F.expr("substring(prefix, 1, length(prefix) - 1)"))
        counts = stored(counts.select("lang", "source", "term", "n"), "term-counts")
        totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        groups = terms.select("lang", F.explode("sources").alias("source")).distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        groups = stored(groups.fillna(0, ["total", "kept_terms"]), "source-groups")
    return _ranked(_source_pairs(counts, groups)).union(_leading_terms(counts, groups, most_terms))


def corpus_source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between all sources of each language of the corpus."""
    return compare_sources(read_corpus_table(spark, sf_dir, "documents"))
