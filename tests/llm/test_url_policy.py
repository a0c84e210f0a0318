from __future__ import annotations

import random
import time

from tallystream.llm.url_policy import judge_pages

SCHEMA = "page_id bigint, url string, html string, node string, verdict int"


def _judge(spark, pages, redirects=None):
    rows = [(i, url, html, "x", 1) for i, (url, html) in enumerate(pages)]
    return [tuple(r)[1:] for r in judge_pages(spark.createDataFrame(rows, SCHEMA), redirects=redirects).orderBy("page_id").collect()]


def test_longest_rule_decides(spark):
    pages = [
        ("http://WWW.Example.com/en/1?x=/", None),
        ("https://m.example.com/en/1#top", ""),
        ("https://m.example.com/de/1", "<p>"),
        ("http://a.net/es/1", None),
        ("http://a.net/ES/1", None),
        ("http://example.com", None),
        (None, None),
        ("no address", None),
        ("http://notexample.com/en/", None),
    ]
    assert _judge(spark, pages) == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("m.example.com", "/en/1", "example.com/en/", "block"),
        ("m.example.com", "/de/1", "com/", "allow"),
        ("a.net", "/es/1", "net/es/", "block"),
        ("a.net", "/ES/1", None, "allow"),
        ("example.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
    ]


def test_blocks_reach_aliases_but_not_explicit_allows(spark):
    pages = [
        ("http://a.org/1", '<link href="http://b.net/es/1" rel="canonical">'),
        ("http://c.org/x/2", "<meta http-equiv='refresh' content='0; url=/1'>"),
        ("http://c.org/1", '<LINK rel=canonical href="https://a.org/1#part">'),
        ("http://d.com/1", '<link rel="canonical" href="http://a.org/1">'),
        ("http://e.org/1", '<link rel="canonical" href="http://d.com/9">'),
        ("https://c.org/1#again", None),
    ]
    assert [v for *_, v in _judge(spark, pages)] == ["block", "block", "block", "allow", "allow", "block"]
    log = spark.createDataFrame([("e.org/1", "a.org/1")], "address string, target string")
    assert _judge(spark, pages, log)[4][-1] == "block"


def test_aliases_equal_a_walk_over_the_links(spark):
    """Random canonical links and redirects; a block reaches whatever is linked
    with it, in either direction."""
    rng = random.Random(12)
    hosts = ["a.org", "b.org", "x.net", "y.com"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['es', 'de'])}/{k}" for k in range(300)]
    targets = [rng.choice(urls) if rng.random() < 0.5 else None for _ in urls]
    tag = lambda to: rng.choice([f'<p><link rel="canonical" href="{to}">', f"<meta http-equiv=refresh content='1; url={to}'>"])
    pages = [(u, tag(t) if t else "<p>") for u, t in zip(urls, targets)]

    near = {u: {u} for u in urls}
    for u, t in zip(urls, targets):
        if t:
            near[u].add(t)
            near[t].add(u)
    own = lambda u: "allow" if ".com/" in u else "block" if ".net/es/" in u else None

    def verdict(url):
        reached, waiting = {url}, [url]
        while waiting:
            for v in near[waiting.pop()] - reached:
                reached.add(v)
                waiting.append(v)
        return own(url) or ("block" if any(own(v) == "block" for v in reached) else "allow")

    assert [v for *_, v in _judge(spark, pages)] == [verdict(u) for u in urls]


def test_unclosed_tags_take_linear_time(spark):
    """Made-up pages of a megabyte that no pattern matches."""
    broken = ["<link rel=canonical " * 50_000, "<meta " + "http-equiv= " * 80_000, "<link rel" + " " * 1_000_000]
    _judge(spark, [("http://a.org/1", "x")])
    begin = time.monotonic()
    few = _judge(spark, [(f"http://a.org/{k}", "x") for k in range(3)])
    usual = time.monotonic() - begin
    assert _judge(spark, [(f"http://a.org/{k}", t) for k, t in enumerate(broken)]) == few
    assert time.monotonic() - begin < 3 * usual + 10


def test_no_rows(spark):
    assert _judge(spark, []) == []
