"""Url verdicts against a plain comparison with every rule; all urls are made up for the test."""

import re

from pyspark.sql import functions as F

from linkrank.llm import url_filter as U

URLS = [None, "", "no scheme", "http://a.net", "http://a.net/", "HTTP://WWW.Example.NET/en/x?y#z", "http://example.net/en",
        "http://xexample.net/en/", "https://b.example.com/de/a/b", "http://example.com/DE/", "http://fr.org/fr/", "http://org/fr/",
        "http://org?x/fr/", "x://net/a://b", "http://a.b.c.net\n/x", "http://É.net/é", "http://.net/", "http:///en/", "http://a.orgs/fr/"]


def brute(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts(spark):
    many = [(f"site{i}.net", f"/d{i % 7}/", ("allow", "block")[i % 2]) for i in range(300)]
    urls = URLS + [f"http://www.site{i}.net/d{i % 9}/page" for i in range(1200)]
    rules = U.RULES + many
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("mine"))
    rows = U.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == brute(r["doc"]["url"], rules)


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame(U.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert U.judge_urls(pages, rules.limit(0)).first()["verdict"] == "allow"
    assert U.judge_urls(pages.limit(0), rules).count() == 0


def test_filter_grows_when_too_many_keys_pass(spark):
    universe = spark.range(100_000).selectExpr("concat('key', id) AS key")
    listed = universe.limit(0).union(spark.range(0, 100_000, 500).selectExpr("concat('key', id)"))
    cascade = U.Cascade(listed, universe, max_keys=200)
    assert cascade.filters[0][1] > 200 * U.BITS_PER_KEY + 64
    found = universe.filter(cascade.contains(F.col("key")))
    assert sorted(r["key"] for r in found.collect()) == sorted(f"key{i}" for i in range(0, 100_000, 500))
