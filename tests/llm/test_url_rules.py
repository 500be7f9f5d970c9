"""URL rules against a plain reading of each rule."""

import re

from chargeflow.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
URLS = [None, "", "no scheme", "http://", "http://Example.ORG", "http://a.example.org/es/x?q#f", "http://example.org/es",
        "https://badexample.org/es/", "x://b.example.org/en/17#/es/", "http://a.com/de/?/", "http://com/de/1", "http://a.com:80/de/1",
        "http://É.org/", "http://a.org?x/y", "http://u@a.org/p\nq", "http://a.org/://b.com/de/"]


def plain(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_same_as_reading_every_rule(spark):
    pages = spark.createDataFrame([(i % 14, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert found == sorted(((i % 14, *plain(u)) for i, u in enumerate(URLS)), key=str)
    assert judge_urls(pages, rules.limit(0)).where("rule is not null or verdict <> 'allow'").count() == 0
    assert judge_urls(pages.limit(0), rules).count() == 0
