"""Url rules against a plain loop over every rule; the urls below are made up for the test."""

import re

import pyarrow.parquet as pq

from thermoflow.llm.url_filter import PLAIN_RULES, PREFIX_RULES, judge_urls, prefix_rule, url_verdicts_query

URLS = [
    None, "", "no scheme", "http://", "http://Example.COM", "http://example.com/", "https://WWW.example.com/en/x?q#f",
    "http://a.example.com/en/", "http://badexample.com/en/", "http://x.net/es/1", "http://net/fr/", "http://x.net/est/",
    "http://É.net/es/?a=/fr/", "ftp://a.net/EN/", "a://b://c.com/", "http://casino.org/", "http://x.com/casino",
    "http://ads.site.org/x", "http://y.org/wp-login.php", "http://x.net\n/es/", "http://x.com/" + "a/" * 50_000,
]


def _verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule in PREFIX_RULES:
        h, _, p = rule.name.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((-len(rule.name), rule.name, rule.action))
    if not fits:
        fits = [(0, r.name, r.action) for r in PLAIN_RULES if re.search(r.pattern, host + path)]
    return (host, path, *(min(fits)[1:] if fits else (None, "allow")))


def test_against_every_rule(spark):
    rows = [(i % 7, u, "x") for i, u in enumerate(URLS + URLS[:3])]
    df = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = sorted(map(tuple, judge_urls(df, PREFIX_RULES + PLAIN_RULES).collect()), key=repr)
    assert got == sorted([(k, *_verdict(u)) for k, u, _ in rows], key=repr)
    assert judge_urls(df.limit(0), PREFIX_RULES).count() == 0
    assert {r.verdict for r in judge_urls(df, []).collect()} == {"allow"}


def test_prefix_inside_a_word(spark):
    df = spark.createDataFrame([(1, "http://x.org/shop-old/"), (2, "http://x.org/shopping")], "page_id long, url string")
    assert {r.verdict for r in judge_urls(df, [prefix_rule("block", "x.org/shop")]).collect()} == {"block"}


def test_pages(spark, sf001):
    urls = {r["page_id"]: r["url"] for r in pq.read_table(f"{sf001}/pages.parquet").to_pylist()}
    rows = url_verdicts_query(spark, sf001).collect()
    assert len(rows) == len(urls)
    assert all((r.host, r.path, r.rule or r.pattern, r.verdict) == _verdict(urls[r.page_id]) for r in rows)
