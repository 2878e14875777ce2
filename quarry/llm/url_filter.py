"""URL filter: host and path rules first, then a list of blocked URLs.

The list may be far larger than memory.  A blocked Bloom filter of fixed size,
in which all bits of a URL lie in one block of 512, lets most unlisted URLs
pass without a shuffle.  Only possible hits meet the list in an exact hash
join, which removes the false ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path): a rule holds for the host and all its subdomains.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORDS = 8  # of 64 bits in a block
_PROBES = 6


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^(?:(?!://).)*+://([^/?#]*)", 1), F.lit("")), *_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "(?s)^(?:(?!://).)*+://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without www., m. and port, and path without a closing slash or .html: one text for all spellings of a page."""
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.|:[0-9]+$", "")
    return F.when(url_host(url) == "", F.coalesce(url, F.lit(""))).otherwise(F.concat(host, F.regexp_replace(url_path(url), r"(?:\.html?|/+)$", "")))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Index of the longest rule that holds, or null."""
    found = F.lit(None).cast("int")
    for k, (_, rule_host, rule_path) in sorted(enumerate(rules), key=lambda r: len(r[1][1] + r[1][2])):
        holds = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(holds, k).otherwise(found)
    return found


def _bits(hashed: Column, blocks: int) -> list[tuple[Column, Column]]:
    """Word number and bit of each probe."""
    block = F.pmod(hashed, F.lit(blocks))
    probe = lambda i: F.pmod(F.shiftright(F.xxhash64(hashed), 9 * i), F.lit(512))
    return [((block * _WORDS + F.shiftright(probe(i), 6)).cast("long"), probe(i) % 64) for i in range(_PROBES)]


def blocked_bloom_filter(keys: DataFrame, filter_bytes: int) -> np.ndarray:
    """The filter of all ``url`` in ``keys``, as 64-bit words; Spark combines the bits before they are fetched."""
    blocks = filter_bytes // (8 * _WORDS)
    places = F.array(*(F.struct(w.alias("word"), b.cast("int").alias("bit")) for w, b in _bits(F.xxhash64("url"), blocks)))
    set_bits = keys.select(F.explode(places).alias("p")).select("p.word", F.expr("shiftleft(1L, p.bit)").alias("mask"))
    words = set_bits.groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    filled = np.zeros(blocks * _WORDS, np.int64)
    filled[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return filled.view(np.uint64)


def possibly_listed(url: Column, filled: np.ndarray) -> Column:
    """False if the URL is certainly not in the filter."""
    blocks = len(filled) // _WORDS

    @F.pandas_udf("boolean")
    def probe(words: pd.Series, bits: pd.Series) -> pd.Series:
        words, bits = (np.stack(x.to_numpy()) if len(x) else np.zeros((0, _PROBES), np.int64) for x in (words, bits))
        return pd.Series((filled[words] >> bits.astype(np.uint64) & np.uint64(1)).all(axis=1))

    places = _bits(F.xxhash64(url), blocks)
    return probe(F.array(*(w for w, _ in places)), F.array(*(b.cast("long") for _, b in places)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES, filter_bytes: int = 1 << 20) -> DataFrame:
    """page_id, host, path, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    ``listed`` has the blocked URLs in ``url``, in any spelling.  The longest
    rule decides; without one, listed URLs are blocked and others allowed.  A
    null URL has an empty host and path and is allowed.  ``filter_bytes`` bounds
    what is broadcast: a longer list only sends more URLs to the exact join."""
    listed = listed.where("url is not null").select(canonical_url(F.col("url")).alias("url")).distinct()
    filled = blocked_bloom_filter(listed, filter_bytes)
    url = F.col("url")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("url"))
    rows = rows.withColumn("k", matching_rule(F.col("host"), F.col("path"), rules))
    names = F.array(*(F.lit(h + p) for _, h, p in rules))
    verdicts = F.array(*(F.lit(v) for v, _, _ in rules))
    result = lambda verdict: ("page_id", "host", "path", F.get(names, F.col("k")).alias("rule"), verdict.alias("verdict"))
    ruled = rows.where("k is not null").select(*result(F.get(verdicts, F.col("k"))))
    open_rows = rows.where("k is null").withColumn("possible", possibly_listed(F.col("url"), filled))
    passed = open_rows.where("not possible").select(*result(F.lit("allow")))
    hits = open_rows.where("possible").join(listed.withColumn("listed", F.lit(True)), "url", "left")
    return ruled.union(passed).union(hits.select(*result(F.when(F.col("listed"), "block").otherwise("allow"))))
