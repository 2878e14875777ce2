"""URL verdicts against a direct reading of each URL."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import url_filter

URLS = [
    None, "", "no scheme", "http://a.net", "http://A.NET/x?y#z", "https://m.example.net/en/1", "http://example.net/de/", "http://badexample.com/de/1",
    "http://www.example.com/de/a://b", "http://x.org/fr/", "http://x.org/en/7.html", "http://m.x.org/en/7?utm=1", "http://x.org?q=/fr/", "://h/p",
    "http://x.org/en/8/", "HTTP://X.org:80/en/7", "http://y.org/\n/en",
]


def direct(url, listed):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "block" if url in listed else "allow"


@pytest.mark.parametrize("filter_bytes", [64, 1 << 16])
def test_verdicts(spark, filter_bytes):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS + URLS)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://x.org/en/7/",), ("http://x.org/en/7",), (None,)], "url string")
    same_page = {"http://x.org/en/7.html", "http://m.x.org/en/7?utm=1", "HTTP://X.org:80/en/7"}
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, listed, filter_bytes=filter_bytes).collect()}
    assert found == {i: direct(u, same_page) for i, u in enumerate(URLS + URLS)}
    assert url_filter.judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_filter_has_few_false_hits(spark):
    keys = spark.range(20000).select(F.concat(F.lit("h/"), "id").alias("url"))
    filled = url_filter.blocked_bloom_filter(keys, 1 << 15)
    probed = spark.range(40000).select("id", url_filter.possibly_listed(F.concat(F.lit("h/"), "id"), filled).alias("hit"))
    assert probed.where("id < 20000 and hit").count() == 20000
    assert probed.where("id >= 20000 and hit").count() < 1200
