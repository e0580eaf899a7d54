"""URL rules against a plain reading of them, and host reputation on made-up outcomes."""

from __future__ import annotations

import re

import numpy as np
import pytest

from keelson.llm import url_reputation
from keelson.llm.url_reputation import RULES

URLS = [
    None, "", "example.net/en/1", "http://", "http://example.net", "HTTP://Blog.EXAMPLE.net/en/7?a=/de/", "https://example.net/EN/7",
    "https://a.example.com/de/5#x", "https://notexample.com/de/5", "https://x.org/fr/9", "https://org/fr/", "https://org/fr",
    "https://example.net?x=/en/", "https://a.net#/en/", "ftp://u@b.net:80/x", "https://ÄB.net/é", "x://y://z.net/", "https://a\n.net/\nb?",
]


def plain(url):
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if found else ""
    path = re.split("[?#]", rest[len(host):])[0] if found else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0].split("/")[0] or host.endswith("." + r[0].split("/")[0]))
            and path.startswith(r[0][r[0].index("/"):])]
    return host, path, *max(fits, key=lambda r: len(r[0]), default=(None, None))


def test_rules_equal_a_plain_reading(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("http://q.com/1", False), (None, None)], "url string, bad boolean")
    rows = url_reputation.judge_urls(pages, outcomes).orderBy("page_id").collect()
    assert len(rows) == len(URLS)
    for row, url in zip(rows, URLS):
        host, path, rule, verdict = plain(url)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict or "allow"), url


def test_reputation_passes_from_domains_to_hosts_without_labels(spark):
    outcomes = []  # one bad site, many good ones, one good host with a single bad page
    outcomes += [(f"http://s{i % 4}.bad-site.com/{i}", i % 10 > 0) for i in range(80)]
    outcomes += [(f"http://www.site{i % 40}.com/{i}", i % 20 == 0) for i in range(800)]
    outcomes += [("http://once.good.com/1", True)]
    pages = [(1, "http://new.bad-site.com/"), (2, "http://new.site3.com/"), (3, "http://once.good.com/2"),
             (4, "http://never-seen.com/"), (5, "http://s1.bad-site.com/x"), (None, "http://s1.bad-site.com/x"), (5, "http://s1.bad-site.com/x")]
    found = url_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "url string, bad boolean"), rules=())
    verdicts = [(r["page_id"], r["verdict"]) for r in found.collect()]
    assert sorted(verdicts, key=str) == sorted(
        [(1, "block"), (2, "allow"), (3, "allow"), (4, "allow"), (5, "block"), (5, "block"), (None, "block")], key=str)
    by_id = {r["page_id"]: r for r in found.collect()}
    assert by_id[5]["n_labelled"] == 20 and by_id[1]["n_labelled"] == 0
    assert by_id[2]["bad_share"] < by_id[4]["bad_share"] < by_id[1]["bad_share"]


def test_no_pages_and_no_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.com/1")], "page_id long, url string")
    none = spark.createDataFrame([], "url string, bad boolean")
    assert [r["verdict"] for r in url_reputation.judge_urls(pages, none).collect()] == ["allow"]
    assert url_reputation.judge_urls(pages.filter("false"), none).count() == 0


@pytest.mark.parametrize("a, b", [(0.3, 4.0), (2.0, 2.0), (40.0, 160.0), (5000.0, 12.0)])
def test_quantiles_equal_those_of_drawn_numbers(a, b):
    drawn = np.random.default_rng(1).beta(a, b, 400_000)
    for q in (0.05, 0.5, 0.9):
        found = url_reputation.beta_quantile(np.array([a]), np.array([b]), q)[0]
        assert abs((drawn < found).mean() - q) < 0.01


def test_outcomes_come_from_the_documents_that_urls_name(spark):
    pages = spark.createDataFrame([("http://a.com/en/12.html",), ("http://a.com/en/13?p=12",), ("http://a.com/x12/",), (None,)], "url string")
    labels = spark.createDataFrame([(12, 1, 1), (13, 1, 0)], "doc_id long, quality int, toxic int")
    rows = {r["url"]: r["bad"] for r in url_reputation.document_outcomes(pages, labels).collect()}
    assert rows == {"http://a.com/en/12.html": True, "http://a.com/en/13?p=12": False}
