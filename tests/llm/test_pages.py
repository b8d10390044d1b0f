"""Operators on web pages."""

from __future__ import annotations

import time

import pytest

from lexigraph.llm import html_text, url_filter

ARTICLE = "<h1>Tea &amp; time</h1><p>Water  boils\n at<br>sea level, <a href='/x'>slowly</a>.<p>Short.</p>"


@pytest.mark.parametrize("around", [
    "<body><nav><a href='/'>Home</a></nav><article>{}</article><footer>(c)</footer></body>",
    "<header>Site</header><div id='main'>{}</div><aside>More</aside><script>var a='<p>x</p>'</script>",
    "<div class='cookie-notice'>We use cookies</div><main>{}<section class='comments'><p>First!</p></section></main>",
    "<div class=page><div class=body>{}</div><form><p>Sign up</p></form><div class='ad'>Buy now</div></div>",
])
def test_main_text(around):
    assert html_text.main_text(around.format(ARTICLE)) == "Tea & time\n\nWater boils at sea level, slowly.\n\nShort."


@pytest.mark.parametrize("around", [
    "<div class='site has-sidebar'><article>{}</article><div class='sidebar'>More</div></div>",
    "<div id='content' class='no-sidebar'>{}</div><div class='ad'>Buy now</div>",
])
def test_layout_names_drop_no_article(around):
    assert html_text.main_text(around.format(ARTICLE)) == "Tea & time\n\nWater boils at sea level, slowly.\n\nShort."


def test_every_article_section_is_kept():
    part = "<article><h2>{0}</h2><p>{0} water boils at sea level, and slowly so.</p><p>It takes {0} minutes.</p></article>"
    links = "<ul>" + "<li><a href='/x'>Elsewhere</a></li>" * 9 + "</ul>"
    text = html_text.main_text(f"<body><main>{part.format('One')}{part.format('Two')}{links}</main></body>")
    assert "One water" in text and "Two water" in text and "Elsewhere" not in text


PARTS = {
    "headline": "<h1>Tea</h1>",
    "text": "<div>" + "<p>Water boils at sea level, and it does so slowly, as everyone knows.</p>" * 3 + "</div>",
    "section": "<section><h2>More</h2><p>Milk comes last.</p></section>",
    "table": "<table><tr><td>Green</td><td>80</td></tr></table>",
    "sources": "<ul><li><a href='/a'>First source</a></li><li><a href='/b'>Second source</a></li></ul>",
}


@pytest.mark.parametrize("around", [
    "<body><nav><a href='/'>Home</a></nav><article>{}</article><footer>(c)</footer></body>",
    "<body><div class='menu'><a href='/'>Home</a></div><div id='content'>{}</div><footer>(c)</footer></body>",
    "<body><main>{}<aside>Elsewhere</aside></main></body>",
])
def test_articles_keep_all_their_parts(around):
    text = html_text.main_text(around.format("".join(PARTS.values()))).split("\n\n")
    line = "Water boils at sea level, and it does so slowly, as everyone knows."
    assert text == ["Tea", line, line, line, "More", "Milk comes last.", "Green", "80", "First source", "Second source"]


def test_deep_pages_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert html_text.main_text("<div>" * n + "Deep text") == "Deep text"
        return time.process_time() - start

    seconds(2000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.01)


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "<p>", "c"), (4, "just text", "d")], "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.extracted(pages).orderBy("page_id").collect()] == [
        (1, "", 0), (2, "", 0), (3, "", 0), (4, "just text", 9),
    ]
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_url_verdicts(spark):
    cases = [
        ("http://A.example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("https://w.example.org/fr/2", "w.example.org", "/fr/2", "org/fr/", "allow"),
        ("https://badexample.com/de/2", "badexample.com", "/de/2", None, "allow"),
        ("https://x.spam.test?q=/a", "x.spam.test", "", None, "allow"),
        ("https://x.spam.test/a", "x.spam.test", "/a", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    judged = url_filter.judge(pages, url_filter.RULES, ["spam.test/"]).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in judged] == cases
    assert url_filter.judge(pages.limit(0), {}, []).count() == 0


def test_unwanted_sites_are_blocked_under_any_domain(spark):
    cases = {
        "https://m.casino-win.example.com/a": "block", "https://spam-farm.example.com": "block",
        "https://www.bet365.com/": "block", "https://ad.doubleclick.net/x": "block", "https://some.site.xxx/": "block",
        "https://casino-winter.example.com/": "allow", "https://example.com/casino-win": "allow",
    }
    pages = spark.createDataFrame([(url,) for url in cases], "url string")
    judged = url_filter.judge(pages, url_filter.RULES, url_filter.BLOCKED_SITES).collect()
    assert {r.url: r.verdict for r in judged} == cases


def test_collisions_are_confirmed(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda e: len(e))
    path = tmp_path / "list"
    path.write_bytes(url_filter.DigestArray.packed(["aa/", "bb/", "ccc/"]))
    assert url_filter.DigestArray(str(path)).find([b"bb/", b"aa/", b"zz/", b"c/"]).tolist() == [True, True, False, False]
