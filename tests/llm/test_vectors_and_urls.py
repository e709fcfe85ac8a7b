"""Vector search against all inner products, and URL verdicts on a small web."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayscope.llm import pivot_search, url_verdicts


def test_top_k_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 8)
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(400, 16)).round(2).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(i, vectors[7], "x") for i in range(500, 540)]
    odd = [(600, None, "x"), (601, [1.0] * 15 + [None], "x"), (602, [math.nan] * 16, "x"), (603, [math.inf] * 16, "x"), (604, [], "x"), (None, vectors[0], "x")]
    table = spark.createDataFrame(rows + odd + [rows[20], rows[33]], "vec_id long, embedding array<double>, score string")
    got = pivot_search.exact_top_k(table, F.col("vec_id") % 20 == 0)
    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in [*rows, rows[20], rows[33]]]
    want = set()
    for q, v in {i: v for i, v in usable if i % 20 == 0}.items():
        best = sorted((-int(v @ w), i) for i, w in usable if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert pivot_search.exact_top_k(few, F.col("vec_id") == 0).count() == 1
    assert pivot_search.exact_top_k(few.limit(0), F.col("vec_id") == 0).count() == 0
    mixed = few.unionAll(spark.createDataFrame([(2, [1.0])], few.schema))
    with pytest.raises(ValueError, match="from 1 to 2"):
        pivot_search.exact_top_k(mixed, F.col("vec_id") == 0)


def test_rules_and_url_parts(spark):
    rows = [
        ("http://WWW.Example.NET/en/1?x=/a#b", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("https://a.example.com/de/x", "a.example.com", "/de/x", "example.com/de/", "block"),
        ("https://notexample.com/de/x", "notexample.com", "/de/x", None, "allow"),
        ("x://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.org?u=http://b.net/", "a.org", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], None, "x") for i, r in enumerate(rows)], "page_id long, url string, html string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_verdicts.judge_urls(pages).collect()}
    assert got == {i: r[1:] for i, r in enumerate(rows)}
    assert url_verdicts.judge_urls(pages.limit(0)).count() == 0


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = lambda *hosts: "".join(f'<a class=x href="http://{h}/p">x</a>' for h in hosts)
    rows = [
        (1, "http://bad.net/x", link("far.com")), (2, "http://farm.com/x", link("bad.net")), (3, "http://farm.com/y", link("bad.net", "www.bad.net")),
        (4, "http://news.com/x", link("calm.com", "good.org")), (5, "http://good.org/fr/x", link("news.com")), (6, "http://far.com/x", ""), (7, "http://calm.com/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_verdicts.judge_urls(pages).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}


def test_distrust_does_not_fade_with_the_number_of_linking_hosts(spark):
    rows = [(0, "http://bad.net/x", "")] + [(i, f"http://farm{i}.com/", '<a href="http://bad.net/x">x</a>') for i in range(1, 41)]
    pages = spark.createDataFrame([*rows, (41, "http://calm.com/", '<a href="http://other.com/">x</a>')], "page_id long, url string, html string")
    assert {r.page_id for r in url_verdicts.judge_urls(pages).where("verdict = 'block'").collect()} == set(range(41))


def test_blocked_hosts_without_pages_spread_distrust(spark):
    hrefs = ["http://Bad.NET/x", "//bad.net", "https://shop.example.com/de/a?b=/c", "https://shop.example.com/en/", "http://net.com/x"]
    pages = spark.createDataFrame([(i, f"http://host{i}.com/", f'<a href="{h}">x</a>') for i, h in enumerate(hrefs)], "page_id long, url string, html string")
    # Links name as many blocked as other addresses of shop.example.com, so it is no seed.
    assert {r.page_id for r in url_verdicts.judge_urls(pages).where("verdict = 'block'").collect()} == {0, 1}
    assert {r.page_id for r in url_verdicts.judge_urls(pages.where("page_id <> 3")).where("verdict = 'block'").collect()} == {0, 1, 2}
