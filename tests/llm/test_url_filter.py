"""URL rules and the exact host list against plain code, over addresses made up for the test."""

import numpy as np

from tidemark.llm import bloom, url_filter


def plain_verdict(url):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut].lower(), rest[cut:]
    path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    listed = bool(set(host.replace("-", ".").split(".")) & set(url_filter.LISTED_WORDS))
    _, rule, verdict = max(fits, default=(0, None, "block" if listed else "allow"))
    return host, path, rule, verdict


def test_verdicts_match_plain_rules(spark):
    hosts = ["Example.COM", "www.example.com", "a.www.example.com", "x.net", "notexample.com", "spam-x.org", "spam-x.net", "a.casino.org", "com", "spammy.org", ""]
    tails = ["", "/", "/en/1", "/en", "/es/?q=/x", "?a=/en/", "#://y/", "/fr/a://b"]
    urls = ["http://" + h + t for h in hosts for t in tails] + [None, "", "no scheme.com/en/", "a\nb://c.net/es/", "http://x.net/es/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for max_bytes in (1 << 20, 0):
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, max_filter_bytes=max_bytes).collect()}
        assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 30_000)
    universe = spark.createDataFrame([(int(k), i % 5 == 0) for i, k in enumerate(keys)], "key long, listed boolean")
    cascade = url_filter.build_cascade(universe, bits_per_key=1)
    assert len(cascade.levels) > 2
    assert (cascade.contains(keys) == (np.arange(len(keys)) % 5 == 0)).all()


def test_filter_errs_only_on_other_keys(spark):
    keys = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 40_000)
    held = bloom.build(spark.createDataFrame([(int(k),) for k in keys[:20_000]], "key long"), 20_000)
    found = held.contains(keys)
    assert found[:20_000].all() and found[20_000:].mean() < 0.02
