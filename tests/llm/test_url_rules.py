"""URL verdicts against trying every rule on every URL."""

import random
import re

from centroidal.llm import url_rules


def plain_parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if c.isascii() else c for c in m[1]) if m else ""
    return host, m[2] if m else ""


def plain_verdict(url, rules, default="allow"):
    host, path = plain_parts(url)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, default))
    return host, path, best[3], best[4]


def test_verdicts_equal_trying_every_rule(spark, tables):
    rng = random.Random(1)
    urls = [None, "", "example.org/es/1", "http://", "HTTPS://WWW.Example.ORG/es/?x", "http://example.org", "http://com/de/",
            "http://org?x=/y", "a://b://example.com/fr/", "http://notexample.org/es/1", "http://x.org:80/es/", "ftp://É.com/de/#"]
    for _ in range(300):
        urls.append("http://" + rng.choice(["", "www.", "m.a."]) + rng.choice(["example", "other"]) + rng.choice([".org", ".com", ".net"])
                    + "/" + rng.choice(["es", "en", "fr", "de"]) + "/" + str(rng.randrange(30)) + rng.choice(["", "?q", "#t", "/"]))
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.page_verdicts(spark, tables(pages=pages)).collect()}
    assert got == {i: plain_verdict(u, url_rules.RULES) for i, u in enumerate(urls)}


def test_ties_nulls_and_clashing_columns(spark):
    rules = [("a.com", "/x", "allow"), ("a.com", "/x", "block"), ("com", None, "block"), (None, "/", "block"), ("com", "/x", None)]
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.com/x", 1), ("http://b.com", 2), (None, 3), (None, 3)], "url string, host int")
    got = [(r.url, r.rule, r.verdict) for r in url_rules.judge_urls(pages, frame, "skip").orderBy("url").collect()]
    assert got == [(None, None, "skip")] * 2 + [("http://a.com/x", "a.com/x", "block"), ("http://b.com", "com", "block")]
    assert {r.verdict for r in url_rules.judge_urls(pages, frame.where("false")).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.where("false"), frame).collect() == []


def test_rules_that_share_a_hash_prefix_are_told_apart(spark):
    rules = [(f"h{i}.com", f"/{i % 7}", "block" if i % 2 else "allow") for i in range(40)]
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    urls = [f"http://{sub}h{i}.com/{i % 5}/x" for i in range(40) for sub in ("", "www.")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    want = {u: plain_verdict(u, rules)[2:] for u in urls}
    for digits in (0, 1, 64):
        assert {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, frame, prefix_digits=digits).collect()} == want
