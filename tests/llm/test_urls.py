"""Canonical urls and long lists of them; the urls are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.llm.url_filter import canonical_url, judge_urls, listed_urls, with_address

SPELLINGS = {
    "http://example.com/": ["HTTP://Example.COM", "http://example.com:80/", " http://example.com./#top", "http://me@example.com:/",
                            "http://example.com/a/..", "http://example.com/../.", "http://ex%61mple.com"],
    "https://example.com/a/~b?q=%2F&r=1": ["https://example.com:443/a/%7Eb?q=%2f&r=1#x", "https://example.com/x/%2e%2E/a/./~b?q=%2f&r=1"],
    "http://example.com:443/a/": ["http://example.com:443/a/b/..", "http://example.com:443/a/."],
    "https://[::1]:8080/?": ["https://[::1]:8080?"],
    "http://example.com/A//b%": ["http://example.com/A//b%"],
    "http://example.com/%C3%A9%ZZ": ["http://EXAMPLE.com/%c3%a9%ZZ"],
    None: [None, "", "example.com/a", "://example.com"],
}


def test_spellings_of_one_address(spark):
    rows = [(url, want) for want, urls in SPELLINGS.items() for url in [*urls, want]]
    table = spark.createDataFrame(rows, "url string, want string").withColumn("got", canonical_url(F.col("url")))
    assert [tuple(r) for r in table.where("NOT got <=> want").collect()] == []


def test_only_listed_urls_are_found(spark):
    listed = spark.range(0, 60_000, 3).select(F.concat(F.lit("HTTP://site.example:80/x/../"), "id").alias("url"))
    pages = spark.range(3_000).select("id", F.concat(F.lit("http://site.example/"), "id").alias("url"), F.lit("own").alias("is_listed"))
    odd = [(3, "http://site.example/3#again", ""), (-1, None, ""), (-2, "junk", "")]
    pages = pages.union(spark.createDataFrame(odd, "id long, url string, is_listed string"))
    found = listed_urls(pages, listed)
    assert found.count() == 3_003 and found.where("is_listed != (id >= 0 AND id % 3 = 0)").count() == 0
    assert listed_urls(pages, listed.limit(0)).where("is_listed").count() == 0
    assert listed_urls(pages.limit(0), listed).count() == 0


def test_rules_against_a_plain_search(spark):
    rules = [(host, path, verdict) for host, path, verdict in [
        ("com", "/", "block"), ("a.com", "/x", "allow"), ("a.com", "/x/y", "block"), ("b.a.com", "/x", "block"), ("org", "/x", "allow")]]
    urls = [f"http://{host}{path}" for host in ("com", "a.com", "B.a.com", "ba.com", "c.org", "net", "") for path in ("", "/", "/x", "/x/y/z", "/y?x")]

    def verdict(host, path):
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return max(fits)[2:] if fits else (None, "allow")

    pages = with_address(spark.createDataFrame([(u,) for u in [*urls, None, "no url"]], "url string"))
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(judged) == len(urls) + 2
    for r in judged:
        assert (r.rule, r.verdict) == verdict(r.host, r.path)
