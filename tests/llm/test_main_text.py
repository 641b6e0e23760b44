"""Main text of pages made up for the tests."""

import time

import pytest

from velomart.llm.main_text import extract_main_text, main_text

STORY = "The river rose in the night, and by the morning the lower meadows were under water."


def test_article_among_other_parts():
    page = f"""<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header><h1>Site</h1></header>
    <ul class="menu"><li><a href="/a">News from all over the country</a></li></ul><div id="cookie-notice">We use cookies a lot.</div>
    <div><div class="story"><h2>The &amp; flood</h2><p>{STORY}<p>{STORY} <a href="/b">More</a><ul><li>one<li>two</ul></div>
    <div class="comments"><p>{STORY} {STORY} {STORY}</p></div></div><form>Name <input></form><aside>{STORY}</aside>
    <footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"The & flood\n{STORY}\n{STORY} More\none\ntwo"


def test_density_finds_unmarked_article():
    links = "".join(f'<li><a href="/{i}">Another headline {i}</a></li>' for i in range(40))
    page = f"<body><div><ul>{links}</ul></div><div><p>{STORY}</p><p>{STORY}</p><p>{STORY}</p></div></body>"
    assert main_text(page) == "\n".join([STORY] * 3)


def test_keeps_all_sections_of_unmarked_article():
    long = " ".join([STORY] * 4)
    section = f"<div>{f'<p>{long}</p>' * 3}</div>"
    links = "".join(f'<li><a href="/{i}">Another headline {i}</a></li>' for i in range(40))
    whole = "\n".join(["The flood", *[long] * 3, "The day after", *[long] * 3])
    article = f"<div><h2>The flood</h2>{section}<h3>The day after</h3>{section}</div>"
    assert main_text(f"<body>{article}</body>") == whole
    assert main_text(f"<body><div><ul>{links}</ul></div>{article}</body>") == whole
    assert main_text(f"<body><div>{section}<div><ul>{links}</ul></div>{section}</div></body>") == "\n".join([long] * 6)


def test_odd_markup():
    assert main_text("<article><p><b>a  b<br><p>c\n d</p></article>") == "a b\nc d"
    assert main_text("<article>&lt;p&gt; 1 < 2 <!-- x --><p>é</article") == "<p> 1 < 2\né</article"
    assert [main_text(x) for x in (None, "", "<br>", "<script>x", "</p></div>")] == [""] * 5
    assert main_text("plain text") == "plain text"


def test_rows(spark):
    rows = [(1, None, None, 1), (2, "u", "", 1), (3, "u", "<p>a</p>", 1), (3, "u", "<p>a</p>", 1),
            (4, "u", "<article>" + "<p>word</p>" * 50000 + "</article>", 1), (5, "u", "<div>" * 3000 + "deep", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert got == [(1, ""), (2, ""), (3, "a"), (3, "a"), (4, "\n".join(["word"] * 50000)), (5, "deep")]
    assert extract_main_text(pages.where("page_id < 0")).count() == 0


@pytest.mark.parametrize("wrap", [
    '<div class="layout has-sidebar">{}</div>', '<article><div class="entry no-comments">{}</div></article>',
    '<article><div class="market-share">{}</div></article>', '<form id="aspnetForm">{}</form>', '<div class="page-container banner">{}</div>'])
def test_telling_names_of_wrappers(wrap):
    story = f"<h1>The flood</h1><p>{STORY}</p><p>{STORY}</p>"
    others = "".join(f'<div {mark}><p>{STORY}</p></div>' for mark in ('class="right sidebar"', 'id="commentsSection"', "class=ads-box", "role=navigation"))
    whole = f"The flood\n{STORY}\n{STORY}"
    assert main_text(f"<body>{wrap.format(story)}</body>") == whole
    if "form" not in wrap and "banner" not in wrap:
        assert main_text(f"<body>{wrap.format(story)}{others}</body>") == whole


@pytest.mark.parametrize("broken", ["<a ", "<a '", "<!", "</b>", "<div></b></i>", "<li>", "<p>", "<td><b>", "&amp", "<div class='x"])
def test_broken_pages_of_a_megabyte(broken):
    start = time.process_time()
    main_text(f"<p>{STORY}</p>" + "<div>" * 20000 + broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 30
