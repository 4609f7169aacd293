import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import url_filter, warc
from fleetscope.llm.graph import connected_components


def brute_components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (3, None), (1, 2), (2, 1)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == brute_components(edges) and len(got) == len(brute_components(edges))
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_aliases(spark):
    rows = [(1, "https://A.Example.NET/en/x?q=1#f"), (2, "http://b.net/x"), (3, "http://badexample.com/de/"), (4, "http://example.com/de/a"),
            (5, None), (6, "no scheme"), (7, "http://x.org/fr"), (8, "http://x.org/fr/?a"), (9, "http://b.net"), (10, "ftp://other.info/page"),
            (11, "http://both.info/p"), (12, "http://tie.info/?x://y/z"), (13, "ftp://other.info/page")]
    links = [("http://b.net/x", "mid"), ("mid", "ftp://other.info/page"), ("http://both.info/p", "http://b.net/y"), ("http://both.info/p", "http://q.org/fr/z"), (None, "mid")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit("old"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES, spark.createDataFrame(links, "a string, b string")).collect()}
    assert len(got) == len(rows)
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [got[i].rule for i in range(2, 10)] == ["net/", None, "example.com/de/", None, None, None, "org/fr/", None]
    assert [got[i].verdict for i in (2, 3, 4, 5, 6, 7, 8, 9)] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
    assert got[10].verdict == got[13].verdict == "block" and got[10].via_alias
    assert got[11].verdict == "allow" and got[11].via_alias
    assert (got[12].host, got[12].path) == ("tie.info", "/")
    assert (got[5].host, got[5].path, got[6].host, got[6].path) == ("", "", "", "")


def test_links_of_pages(spark):
    # Made-up pages.
    rows = [("http://a.info/d/x", '<link rel="stylesheet" href="/s.css"><link href="/index.html" rel="canonical">'),
            ("http://b.info/d/x", "<LINK REL=canonical HREF=../index.html>"), ("http://c.info/x", "<link rel='canonical' href='http://b.net/y'>"),
            ("http://d.info/x", """<meta content="0; url='//e.info/z'" http-equiv="refresh">"""), ("http://f.info/x", None), (None, "<link rel=canonical href=/q>"),
            ("http://g.info/x", '<link rel="canonical" href="http://[bad/">')]
    got = {(r.a, r.b) for r in url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    own = {(f"http://{h}.info/{p}", f"{h}.info/{p}") for h, p in [("a", "d/x"), ("b", "d/x"), ("c", "x"), ("d", "x"), ("f", "x"), ("g", "x")]}
    assert got - own == {("http://a.info/d/x", "http://a.info/index.html"), ("http://b.info/d/x", "http://b.info/index.html"),
                         ("http://c.info/x", "http://b.net/y"), ("http://d.info/x", "http://e.info/z")}
    assert own <= got


def test_archives_round_trip(spark, scratch):
    long = "é<p>" * 50
    rows = [(3, "http://a/\n x", long), (1, "http://b", long), (2, None, "short"), (4, "u", "short"), (5, "v", None), (6, "w", ""), (7, "x", "\x1f\x8b" + "z" * 300_000), (8, "y", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(3)
    warc.archive_pages(pages, f"{scratch}/warc")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        r, data = got[f"urn:page:{i}"], (html or "").encode()
        assert r.digest_ok and r.payload_bytes == len(data) and r.payload_digest == hashlib.sha256(data).hexdigest()
        revisit = html == long and i != 1
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:1") if revisit else ("response", None))
        assert r.payload == (None if revisit else data)


def test_broken_archives_are_refused():
    digest = hashlib.sha256(b"abc").hexdigest()
    record = warc.build_record("urn:page:1", "response", "u", "2000-01-01T00:00:00Z", b"abc", digest)
    whole = warc.gzip_member(record) * 2 + warc.END_MEMBER
    assert [r[4] for r in warc.read_records(whole)] == [b"abc"] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(whole[:-30]))
    with pytest.raises(ValueError):
        list(warc.read_records(warc.gzip_member(record[:-6])))
    changed = next(warc.read_records(warc.gzip_member(record.replace(b"abc", b"abd"))))
    assert not changed[-1]
