"""Operators on web pages and embeddings, against plain calculations over small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payprep.llm import queries, url_filter, vector_search, warc

URLS = [
    "http://www.Example.com/en/1?x=/fr/", "https://example.com/en/2", "http://a.example.com/en/", "http://shop.com/", "http://shop.com", "https://b.net/es/9#top",
    "https://net/fr/", "http://b.net/de/1", "http://planet/es/", "no address", "", None, "http://x.org/fr?/", "://com/", "http://example.com/en", "HTTP://A.COM/ä\nb",
]


def test_urls_follow_the_longest_rule(spark):
    def expected(url):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in queries.URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(str(r)), default=None)
        return host, path, best and str(best), best and best.verdict

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(pages, queries.URL_RULES).collect()}
    for i, url in enumerate(URLS):
        host, path, rule, verdict = expected(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")
    assert url_filter.judge(pages.where("false"), queries.URL_RULES).count() == 0


def test_unknown_urls_are_judged_by_their_spelling(spark):
    pages = [(i, f"http://site{i % 50}.{'good' if i % 2 else 'bad'}/{'article' if i % 2 else 'casino'}/{i}") for i in range(600)]
    pages += [(1000, "http://new.org/article/7"), (1001, "http://new.org/casino/7")]
    rules = (url_filter.Rule("allow", "good", "/"), url_filter.Rule("block", "bad", "/"))
    got = {r.page_id: r.verdict for r in url_filter.judge(spark.createDataFrame(pages, "page_id long, url string"), rules).where("page_id >= 1000").collect()}
    assert got == {1000: "allow", 1001: "block"}


def test_queries_and_urls_without_a_scheme_are_read(spark):
    pages = [(i, f"http://site{i % 50}.{'good' if i % 2 else 'bad'}/{i // 2}?topic={'article' if i % 2 else 'casino'}") for i in range(600)]
    pages += [(1000, "http://new.org/7?topic=article"), (1001, "http://new.org/7?topic=casino"), (1002, "new.org/7?topic=casino"), (1003, "")]
    rules = (url_filter.Rule("allow", "good", "/"), url_filter.Rule("block", "bad", "/"))
    got = {r.page_id: r.verdict for r in url_filter.judge(spark.createDataFrame(pages, "page_id long, url string"), rules).where("page_id >= 1000").collect()}
    assert got == {1000: "allow", 1001: "block", 1002: "block", 1003: "allow"}


def test_models_count_every_context_on_its_own(spark):
    draw = random.Random(6)
    made = [(i, f"http://a.{'good' if i % 2 else 'bad'}/" + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40))) for i in range(5000)]
    pages = spark.createDataFrame(made, "page_id long, url string")
    taught = {r.page_id for r in pages.where(F.pmod(F.xxhash64("url"), F.lit(url_filter.CALIBRATION_SHARE)) != 0).collect()}

    def grams(url):
        padded = "\0" * url_filter.ORDER + url
        return [[(padded[i - k : i], padded[i]) for k in range(url_filter.ORDER + 1)] for i in range(url_filter.ORDER, len(padded))]

    joint, alone = (Counter(), Counter()), (Counter(), Counter())
    for i, url in made:
        for context, byte in (g for at in grams(url) for g in at if i in taught):
            joint[i % 2][context, byte] += 1
            alone[i % 2][context] += 1

    def log_likelihood(url, model):
        total = 0.0
        for at in grams(url):
            chance = 1 / 256
            for context, byte in at:
                chance = (joint[model][context, byte] + url_filter.SMOOTHING * chance) / (alone[model][context] + url_filter.SMOOTHING)
            total += math.log(chance)
        return total / len(url)

    rules = (url_filter.Rule("allow", "good", "/"), url_filter.Rule("block", "bad", "/"))
    got = {r.page_id: r.difference for r in url_filter.judge(pages, rules).collect()}
    assert len(got) == len(made)
    for i, url in made[:300]:
        assert got[i] == pytest.approx(log_likelihood(url, 1) - log_likelihood(url, 0), abs=1e-6)


@pytest.fixture(scope="module")
def pages():
    large, small = "päge " * 300, "short"
    html = [large, small, None, "", large, small, "other " * 200, large, "\r\n\r\nWARC/1.1\r\n" * 100]
    return [(i, f"http://a.b/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(html)]


def test_archives_read_back(spark, pages):
    got = {r.page_id: r for r in warc.archive_and_read(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        last = max(j for j, _, other in pages if (other or "") == (html or ""))
        revisit = len(payload) >= 1000 and last != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", last) if revisit else ("response", None))


def test_no_pages_make_no_records(spark):
    assert warc.archive_and_read(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_records_of_one_stream_and_of_members(pages):
    made = [warc.record(i, url or "", (html or "").encode(), None) for i, url, html in pages]
    assert list(warc.records(io.BytesIO(gzip.compress(b"".join(made))))) == made
    assert list(warc.records(io.BytesIO(b"".join(map(gzip.compress, made))))) == made
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.records(io.BytesIO(gzip.compress(b"".join(made)[:-1]))))


def test_nearest_vectors_match_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in draw.normal(0, 0.2, 6)] for _ in range(120)] + [[0.5] * 6] * 30
    vectors += [None, [0.1, None, 0.1, 0.1, 0.1, 0.1], [math.nan] * 6, [math.inf] + [0.0] * 5, [], [-1.5, 2.0]]
    rows = [(i, v, i) for i, v in enumerate(vectors)]
    table = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score long"))
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (6 - len(v)) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    got = vector_search.nearest(table, table.where("vec_id % 10 = 0"), 5).collect()
    expected = []
    for query in (i for i in whole if i % 10 == 0):
        products = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(products[:5], 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(expected)
    assert vector_search.nearest(table.where("false"), table.where("false")).count() == 0
