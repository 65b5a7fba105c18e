"""Globs against fnmatch-like regexes, and the rules on hand-made addresses."""

from __future__ import annotations

import random
import re

from quarry.llm.url_filter import GlobSet, filter_urls


def test_globs_equal_regexes():
    rng = random.Random(3)
    globs = ["".join(rng.choices("ab*.", k=rng.randint(0, 9))) for _ in range(60)] + ["*" * 3, "a" * 70 + "*b"]
    texts = ["".join(rng.choices("ab.", k=rng.randint(0, 12))) for _ in range(400)] + ["a" * 70 + "xxb", ""]
    got = GlobSet(globs).matches(texts)
    regexes = [re.compile(".*".join(map(re.escape, g.split("*"))), re.S) for g in globs]
    for i, text in enumerate(texts):
        assert got[i].tolist() == [bool(r.fullmatch(text)) for r in regexes]


def test_rules(spark):
    urls = {"http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.net/de": ("example.net", "/de", "net/", "block"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
            "http://www.example.com/dex": ("www.example.com", "/dex", None, "allow"),
            "x://org/fr/#http://b.net/": ("org", "/fr/", "org/fr/", "allow"),
            "http://big-casino.example.com/a": ("big-casino.example.com", "/a", None, "block"),
            "http://b.net?q": ("b.net", "", None, "allow"), "b.net/en/": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://a.com/" + "y" * 20000: ("a.com", "/" + "y" * 20000, None, "allow")}
    df = spark.createDataFrame([(u, "old") for u in urls] + [("http://b.net?q", "old")], "url string, host string")
    got = filter_urls(df).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]
    assert filter_urls(df.limit(0)).count() == 0
