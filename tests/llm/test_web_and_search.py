"""Main text, URL verdicts, web archives and exact search on built rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixcast.llm import top_k, url_filter, warc
from fixcast.llm.extraction import extract, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href=/a>Menu</a></ul></nav><!-- <p>old</p> --><div id="cookie-notice"><p>We use cookies, many, many cookies.</p></div>
<div class="content with-sidebar"><h1>A&nbsp;title &amp; more</h1><p><b>First, longer   paragraph<br>with a break.<p>Second &lt;one&gt;
<blockquote>Quoted</blockquote><form><input name=q><p>Search, find, see</p></form><div class="comments"><p>Nice, very, very nice!</p></div></div>
<aside><p>Read this, too, please</p></aside><div class=ad>Buy, buy, buy</div><footer>&copy; us</footer>"""


def test_the_article_is_kept_and_everything_around_it_goes():
    assert main_text(PAGE) == "A title & more\nFirst, longer paragraph with a break.\nSecond <one>\nQuoted"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("<p> </p>", ""), ("just\n text", "just text"), ("<article><p>cut o&am", "cut o&am"),
        ("<p>a < b<p title='x>y'>c", "a < b\nc"), ("<script>never closed <p>x</p>", ""), ("</div></p><p>stray</p>", "stray"),
        ("<head><title>T <b>x</title><meta a=b><body><p>no end of head</p>", "no end of head"), ("<head><link a=b><p>no body", "no body"),
        ("<head><title>T</title> bare text", "bare text"), ("<head><title>T<body><p>no end of title", "no end of title"),
        ("<p>a<svg/>b</p><svg a='>' /><p>c</p><svg><text>d</text></svg>", "ab\nc"),
    ],
)
def test_odd_pages_have_a_defined_text(page, text):
    assert main_text(page) == text


def test_very_deep_and_very_long_pages_are_extracted(spark):
    deep = "<div>" * 3000 + "<p>deep down</p>"
    long = "<article>" + "<p>One more sentence, as before.</p>" * 20_000
    rows = spark.createDataFrame([(1, deep), (2, long)], "id int, page string").select("id", extract(F.col("page"))).collect()
    assert rows[0][1] == "deep down" and rows[1][1].count("\n") == 19_999


def test_an_introduction_beside_the_body_stays():
    body = "<p>" + "A long sentence, with a comma. " * 9 + "</p>"
    page = f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div><div>First, in short.</div><div><div>{body * 3}</div></div></div></body>"
    assert main_text(page).startswith("First, in short.\nA long sentence,")


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>x", "<a x=\"", "<a x=\">", "<a x=\"'<b y='>\" ", "<script ", "<svg \"></svg>", "<a title='x\"><i "])
def test_time_grows_with_length_only(part):
    def took(n: int) -> float:
        start = time.process_time()
        main_text(part * n + "<p>text</p>")
        return time.process_time() - start

    took(1000)
    assert took(80_000) < 0.5 + 40 * took(8_000)


def test_paths_of_any_depth_are_generalised(spark):
    names = "anna bert carl dora emil fritz gerda".split()
    rows = [("h", f"/a/b/c/d/e/f/g/h/{n}/end") for n in names] + [("h", "/a/" + "x/" * 3000)]
    found = {r["template"] for r in url_filter.templates(spark.createDataFrame(rows, "host string, path string")).collect()}
    assert found == {"/a/b/c/d/e/f/g/h/*/end", "/a" + "/x" * 3000}


def test_rules_and_learned_templates_decide_on_addresses(spark):
    urls = {
        1: ("http://EXAMPLE.com/en/5?q", "example.com", "/en/5", "example.com/en/", "block"),
        2: ("https://a.www.example.com/en/5#x", "a.www.example.com", "/en/5", "www.example.com/en/", "allow"),
        3: ("x://notexample.com/EN/", "notexample.com", "/EN/", "com/", "allow"),
        4: ("https://b.net/fr/1", "b.net", "/fr/1", "net/fr/", "block"),
        5: ("https://example.com", "example.com", "", None, "allow"),
        6: ("no scheme.com/", "", "", None, "allow"), 7: (None, "", "", None, "allow"), 8: ("", "", "", None, "allow"),
        9: ("a://b://c/d", "b:", "//c/d", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, template string")
    got = {r.page: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_a_template_with_mostly_blocked_examples_is_rejected(spark):
    rules = tuple(url_filter.Rule("block", "shop.org", f"/item/{i}0") for i in range(1, 10)) + (url_filter.Rule("allow", "shop.org", "/about"),)
    urls = [f"http://shop.org/item/{i}" for i in range(10, 100)] * 2 + ["http://shop.org/about"] * 40 + ["http://shop.org/news"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.path.split("/")[1], r.verdict) for r in url_filter.judge(pages, rules).where("rule is null").collect()}
    assert verdicts == {("item", "block"), ("news", "allow")}


def test_places_with_many_segments_become_wildcards(spark):
    names = "anna bert carl dora emil fritz gerda".split()
    rows = [("h", f"/user/{n}/posts") for n in names] + [("h", "/about"), ("g", "/user/anna/posts")]
    found = url_filter.templates(spark.createDataFrame(rows, "host string, path string")).select("host", "template").distinct()
    assert {tuple(r) for r in found.collect()} == {("h", "/user/*/posts"), ("h", "/about"), ("g", "/user/anna/posts")}


def test_blocked_segments_say_nothing_of_the_others_on_a_wide_host(spark):
    urls = [f"http://wide.net/{a}/{i}" for a in ("es", "fr") for i in range(50)]
    urls += [f"http://wide.net/{a}{b}/{i}" for a in "abcdghij" for b in "klmnopqr" for i in range(3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {(r.path[1:3], r.verdict) for r in url_filter.judge(pages).collect()}
    assert {p for p, v in got if v == "block"} == {"es", "fr"} and len(got) == 66


def test_alike_branches_pass_their_verdict_to_those_without_examples(spark):
    rules = tuple(url_filter.Rule("allow" if i == 9 else "block", "shop.org", f"/{a}/{i}") for a in ("red", "blue") for i in range(1, 10))
    urls = [f"http://shop.org/{a}/{i}" for a in ("red", "blue") for i in range(10, 100)] + ["http://shop.org/green/5", "http://shop.org/news/list/all"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.path: (r.template, r.verdict) for r in url_filter.judge(pages, rules).where("rule is null").collect()}
    assert got == {"/green/5": ("/*/#", "block"), "/news/list/all": ("/news/list/all", "allow")}


def test_archives_keep_every_payload_of_a_page_that_was_crawled_again(spark, tmp_path):
    a, b, c = "a" * 200, "b" * 200, "c" * 200
    rows = [(1, a), (2, b), (3, a), (3, c), (4, a), (4, b)]
    pages = spark.createDataFrame([(i, "http://h/", t) for i, t in rows], "page_id long, url string, html string")
    got = sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in warc.archive_and_read(pages, str(tmp_path)).collect())
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in (a, b, c)}
    assert got == sorted([(1, digest[a], 0), (2, digest[b], 0), (3, digest[a], 1), (3, digest[c], 0), (4, digest[a], 1), (4, digest[b], 2)])


def test_archives_store_each_payload_once_and_give_back_every_page(spark, tmp_path):
    trap = "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n\r\n\r\n" * 9
    texts = {7: "é" * 60, 3: "é" * 60, 5: "é" * 60, 1: "short", 2: "short", 4: None, 6: trap, 8: trap, 9: "x" * 3_000_000}
    pages = spark.createDataFrame([(i, "http://h/\r\nEvil: 1", t, "d") for i, t in texts.items()], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in warc.archive_and_read(pages, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        payload = (text or "").encode()
        first = min(j for j, t in texts.items() if t == text) if len(payload) >= 100 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    assert warc.archive_and_read(pages.limit(0), str(tmp_path)).count() == 0


def test_search_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, 500)] + rng.normal(scale=0.05, size=(500, 8))).round(2).tolist()
    vectors[100:160] = [vectors[0]] * 60  # ties
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (None, vectors[1]), (900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (910, [1.0])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5).collect()
    x = np.floor(1024 * np.array(vectors)).astype(np.int64)
    expected = set()
    for q in range(0, 500, 10):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected


def test_integer_products_stay_exact_for_large_components():
    x = np.array([[2.0**40 + 1, 3.0]])
    assert top_k._exact(x, np.array([[2.0**20, 1.0]]))[0, 0] == (2**40 + 1) * 2**20 + 3


def test_large_ids_and_the_payloads_of_revisits_come_back(spark, tmp_path):
    first = 2**60 + 1
    pages = [(first, "a", "x" * 200), (first + 1, "b", "x" * 200), (first + 2, "c", None), (first + 3, None, "é\r\n\r\n" * 50), (first + 3, None, "x" * 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{tmp_path}/w")
    refers = {r.refers_to for r in warc.read_archives(spark, f"{tmp_path}/w").where("record_type = 'revisit'").collect()}
    assert refers == {first}
    back = sorted(tuple(r) for r in warc.restore(spark, f"{tmp_path}/w").collect())
    assert back == sorted((i, u or "", p or "") for i, u, p in pages)


def test_payloads_are_shuffled_once(spark):
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 50).alias("payload"))
    resolved = warc.resolve_revisits(pages, archives=2)
    resolved.collect()
    plan = resolved._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "REPARTITION_BY_NUM" not in plan
