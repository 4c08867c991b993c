"""Page text and url rules on hand-worked pages and urls made up for the tests."""

import pytest
from pyspark.sql import functions as F

from revmine.llm import page_text, url_rules


def page(article, notice="We use cookies"):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            f"<article><h1>Head &amp; line</h1>{article}<div class='comments'><p>First!</p></div></article><aside>more</aside><footer>{notice}</footer></body>")


def test_main_text(spark):
    rows = [(1, "http://a.example/1", page("<p>One  <b>two</b>\n three&nbsp;four<p>five &lt;six&gt;<ul><li>x<li>y</ul>")), (2, None, None), (3, "no url", ""), (4, "http://b.example/", "plain text")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Head & line\nOne two three four\nfive <six>\nx\ny", 2: "", 3: "", 4: "plain text"}


def test_the_site_decides_on_unnamed_elements(spark):
    rows = [(i, f"http://Site.example/{i}", f"<body><div class='top'>Call us today</div><div class='text'>Story number {i} tells of {i * 7}</div></body>") for i in range(12)]
    rows += [(100, "http://lonely.example/", "<body><div class='top'>Call us today</div></body>")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story number {i} tells of {i * 7}" for i in range(12))
    assert found[100] == "Call us today"  # one page tells nothing about its site


def texts_of(spark, bodies):
    rows = [(i, f"http://site.example/{i}", f"<html><body>{body}") for i, body in enumerate(bodies)]
    found = page_text.main_text(spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string").withColumn("host", F.lit("clash")))
    return [r.text for r in found.orderBy("page_id").collect()][1:]


@pytest.mark.parametrize("most", [page_text.BROADCAST_CHARS, 0])
def test_dull_branches_go_with_all_they_hold(spark, monkeypatch, most):
    monkeypatch.setattr(page_text, "BROADCAST_CHARS", most)
    # every page names the inner element anew, so only the branch around it can be compared
    found = texts_of(spark, [f"<div class='x'><div class='x{i}'>Call us today</div></div><div class='y'><div class='y{i}'>Story {i}</div></div>" for i in range(8)])
    assert found == [f"Story {i}" for i in range(8)]


def test_varied_presentation_keeps_a_branch(spark):
    # the texts are the same few everywhere; only the sequence of elements differs from page to page
    def body(i, tags):
        return f"<div class='x'>{''.join(f'<{tag} class=c{i}>Stir well</{tag}>' for tag in tags)}</div><div class='y'>Story {i}</div>"

    varied = ["p", "pp", "ppp", ("h2", "p"), ("p", "h2"), ("h2", "p", "p"), ("p", "h2", "p"), ("h2", "h2")]
    assert texts_of(spark, [body(i, tags) for i, tags in enumerate(varied)]) == ["\n".join([*["Stir well"] * len(tags), f"Story {i}"]) for i, tags in enumerate(varied)]
    assert texts_of(spark, [body(i, "pp") for i in range(8)]) == [f"Story {i}" for i in range(8)]


def test_two_pages_are_enough_and_repeated_pages_keep_their_text(spark):
    assert texts_of(spark, ["<div>Call us</div><p>One", "<div>Call us</div><p>Two"]) == ["One", "Two"]
    assert texts_of(spark, ["<p>One", "<p>One", "<p>One<!-- later -->"]) == ["One"] * 3


def test_very_deep_and_very_long_pages(spark):
    deep, long = "<div>x" * 20_000, "<p>word</p>" * 100_000
    assert [len(t.split("\n")) for t in texts_of(spark, [deep, long])] == [20_000, 100_000]


def test_no_pages(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("body,text", [
    ("<article><p>One</p><svg viewBox='0 0 1 1'/><p>Two</p></article>", "One\nTwo"),
    ("<div class='layout has-sidebar'><article><p>One</p></article><div class='sidebar'>no</div></div>", "One"),
    ("<div class='sidebar'><main><p>One</p><p class='ads'>no</p></main></div>", "One"),
    ("<article><p>One</p></article><div id='comments'><article><p>no</p></article></div>", "One"),
    ("<article><p class='share-price'>Up 3%</p><ul class='share-links'><li>no</ul></article>", "Up 3%"),
    ("<article><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math> then</p></article>", "If x=1 then"),
    ("<article><header><h1>Head</h1><p>by no one</p></header><p>One</p></article>", "Head\nOne"),
    ("<article><p>One <span class='ad'>no <b>no</b></span>two</p></article>", "One two"),
    ("<article><p>One <span class='ad'>no</p><p>Two</p></article>", "One\nTwo"),
    ("<article><p>One <span class='ad'>no", "One"),
])
def test_articles_survive_common_markup(body, text):
    assert "\n".join(b[2] for b in page_text.blocks(f"<html><body>{body}")) == text


def test_url_rules(spark):
    expected = {
        "http://www.Example.NET/en/x?q=1": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"), "http://example.net": (None, "allow"),
        "https://notexample.com/de/1": (None, "allow"), "https://a.b.example.com/de/1#x": ("example.com/de/", "block"), "http://x.org/fr/": ("org/fr/", "allow"),
        "http://net/": ("net/", "block"), "http://internet/": (None, "allow"), "example.net/en/": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "x://": (None, "allow")}
    urls = spark.createDataFrame([(i, u) for i, u in enumerate([*expected, "http://net/"])], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(urls, url_rules.rule_table(spark)).collect()}
    assert found == dict(enumerate([*expected.values(), ("net/", "block")]))


def test_nested_rules_match_brute_force(spark):
    rules = tuple((host, path, verdict) for verdict, host, path in [
        ("block", "a", "/"), ("allow", "b.a", "/"), ("block", "c.b.a", "/x"), ("allow", "c.b.a", "/xy"), ("block", "z.a", "/"), ("block", "b", "/q"), ("allow", "b0.a", "/")])
    hosts = ["a", "b.a", "c.b.a", "d.c.b.a", "y.a", "z.a", "zz.a", "b", "c.b", "b0.a", "b-1.a", "q"]
    urls = [(i, f"http://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in ("", "/", "/x", "/xyz", "/q"))]
    found = {r.page_id: r.rule for r in url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), url_rules.rule_table(spark, rules)).collect()}
    for i, url in urls:
        host, _, path = url[7:].partition("/")
        path = "/" + path if "/" in url[7:] else ""
        fitting = [h + p for h, p, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert found[i] == max(fitting, key=len, default=None), url
