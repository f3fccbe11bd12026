import random
import re

from pyspark.sql import functions as F

from tessera.llm import url_filter

URLS = [None, "", "no scheme/path", "http://", "http://Example.NET/en/1?x=/de/", "https://a.b.example.net/en", "x://example.net#/en/",
        "http://example.com/de/", "http://notexample.com/de/", "http://.net", "http://net./", "http://org/fr/?q", "http://a..org/fr/x",
        "a://b://c.net/", "http://Ä.NET/ä", "http://example.net/en/\n/x", "http://" + "a." * 500 + "net/" + "p/" * 5000]


def plain_verdict(url, rules):
    at = (url or "").find("://")
    rest = url[at + 3:] if at >= 0 else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def judged(spark, urls, rules):
    host, path = url_filter.url_parts(F.col("url"))
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, found string")
    rows = rows.select("page_id", "found", F.col("found").alias("stack"), host.alias("host"), path.alias("path"))
    found = url_filter.judge_urls(rows, spark.createDataFrame(rules, "host string, path string, verdict string"))
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}


def test_odd_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    assert judged(spark, URLS * 2, rules) == {i: plain_verdict(u, rules) for i, u in enumerate(URLS * 2)}
    assert judged(spark, [], rules) == {}
    assert judged(spark, URLS, []) == {i: plain_verdict(u, []) for i, u in enumerate(URLS)}


def test_nested_rules_equal_plain_search(spark):
    """Rules and URLs made up for the test, so that many rules lie inside each other."""
    draw = random.Random(4)
    host = lambda: ".".join(draw.choices(["a", "b", "com"], k=draw.randrange(1, 5)))
    path = lambda: "/" + "".join(draw.choices(["a", "b/", "-", "~"], k=draw.randrange(6)))
    rules = [(h, p, draw.choice(["allow", "block"])) for h, p in {(host(), path()) for _ in range(300)}]
    urls = [f"http://{host()}{path()}{path()}" for _ in range(2000)]
    found = judged(spark, urls, rules)
    for i, url in enumerate(urls):
        assert found[i] == plain_verdict(url, rules)
