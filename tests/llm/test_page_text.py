"""Main text of pages: the article and nothing around it."""

import time

import pytest

from paperlens.llm.page_text import extract_page_text, main_text

STORY = ["The river rose overnight, and the town woke to wet streets.",
         "By noon the bridge was closed; nobody could say for how long.",
         "In the evening, the water fell again. People went home."]


def page(body, head="<title>Flood</title><style>p{color:red}</style>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


AROUND = """<header class="site"><a href="/">Daily</a></header>
<nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies. Do you agree, dear reader, with all of them?</div>
{story}
<aside class="sidebar"><h3>Most read</h3><p>Ten tips for a better garden, and more.</p></aside>
<div id="comments"><p>I was there, it was terrible, truly terrible, believe me.</p></div>
<form><label>Mail</label><button>Subscribe</button></form><script>var p = "<p>no</p>";</script>
<footer>&copy; Daily. All rights reserved.</footer>"""


@pytest.mark.parametrize("frame", [
    "<article><h1>Flood in town</h1>{}</article>",
    '<main><div class="story"><h1>Flood in town</h1>{}</div></main>',
    '<div class="content"><h1>Flood in town</h1>{}</div>',
    '<table><tr><td><h1>Flood in town</h1>{}</td></tr></table>',
])
def test_the_article_stays_and_what_surrounds_it_goes(frame):
    story = frame.format("".join(f"<p>{line}</p>" for line in STORY))
    assert main_text(page(AROUND.format(story=story))) == "\n".join(["Flood in town", *STORY])


@pytest.mark.parametrize("long_block", ["<blockquote>{}</blockquote>", '<div class="quote"><p>{}</p></div>', "<pre>{}</pre>"])
@pytest.mark.parametrize("paragraph", ["<p>{}</p>", '<div class="par">{}</div>'])
@pytest.mark.parametrize("times", [25, 1000])
def test_one_long_block_does_not_displace_the_others(long_block, paragraph, times):
    lines = [" ".join(STORY) + f" Day {i}." for i in range(20)]
    long_text = " ".join(STORY[:1] * times)
    items = ["First", "Second"]
    story = ("<h1>Flood in town</h1>" + "".join(map(paragraph.format, lines[:10])) + long_block.format(long_text)
             + "<ul><li>First</li><li>Second</li></ul>" + "".join(map(paragraph.format, lines[10:])))
    links = '<div class="more"><a href="/x">More of this</a></div>'
    html = page(AROUND.format(story=f'<div class="text">{story}{links}</div>') + "<div><div>Printed in town</div></div>")
    assert main_text(html) == "\n".join(["Flood in town", *lines[:10], long_text, *items, *lines[10:]])


@pytest.mark.parametrize("frame", [
    '<div class="layout has-sidebar">{}</div>',
    '<main class="with-banner">{}</main>',
    '<article class="post category-social">{}</article>',
    '<article class="social">{}</article>',
    '<div class="sidebar"><p>Not this, reader.</p><main>{}</main></div>',
    '<main><div class="widget"><article>{}</article></div></main>',
    '<form id="page"><article>{}</article></form>',
])
def test_names_of_wrappers_do_not_hide_the_article(frame):
    story = frame.format("".join(f"<p>{line}</p>" for line in STORY))
    comments = '<section id="comments"><article class="comment"><p>I was there, too.</p></article></section>'
    html = page(AROUND.format(story=story) + comments + '<div class="ad-slot"><p>Buy boats, now.</p></div>')
    assert main_text(html) == "\n".join(STORY)


def test_white_space_references_and_unclosed_tags():
    html = page("<article><p>A &amp;amp; <b>bold</b>\n\t word&nbsp;here<br>next<p>Second &lt;p&gt;, <i>open. <p>Third, end.")
    assert main_text(html) == "A &amp; bold word here next\nSecond <p>, open.\nThird, end."


@pytest.mark.parametrize("html, text", [
    ("<p title=it's>One, two.</p><p>It's three.</p>", "One, two.\nIt's three."),
    ('<p>A <img alt="5" tall"> tree, seen.</p>', "A tree, seen."),
    ("<p title='a>b' data-x = \"c>d\">One, two.</p>", "One, two."),
    ('<h2><a href="/x">A linked heading</a></h2><p>One, two.</p>', "A linked heading\nOne, two."),
    ('<p>One, two.</p><ol><li><a href="/1">First source</a></li><li><a href="/2">Second source</a></li></ol>',
     "One, two.\nFirst source\nSecond source"),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds, <svg><path/></svg>always.</p>",
     "So x=2 holds, always."),
    ("<p>One<script>var a = '<p>';</script>, two.</p>", "One, two."),
])
def test_markup_inside_an_article(html, text):
    assert main_text(page(f"<nav><a href='/'>Home</a></nav><article>{html}</article><p>It's over.</p>")) == text


@pytest.mark.parametrize("tag", ["span", "div", "ul"])
def test_time_does_not_grow_with_open_elements(tag):
    start = time.perf_counter()
    text = main_text(page("<article>" + f"<{tag}>One, two. " * 20000 + "<div>x</div>" * 20000 + "</article>"))
    assert text.count("One, two.") == 20000 and time.perf_counter() - start < 3


@pytest.mark.parametrize("html", [None, "", "   ", "<", "<!-- open", "<script>x", "<nav><a href='/'>Home</a></nav>"])
def test_pages_without_content_are_empty(html):
    assert main_text(html).strip("<") == ""


def test_extraction_keeps_ids_and_counts_code_points(spark):
    rows = [(1, "u", page("<article><p>Été, 漢字.</p></article>"), "x"), (2, None, None, "x"), (2, None, None, "x"),
            (3, "v", page("<article>" + "<p>word, word.</p>" * 20000 + "</article>"), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = extract_page_text(pages)
    got = sorted((r.page_id, r.url or "", r.text[:9], r.n_chars) for r in out.collect())
    assert got == [(1, "u", "Été, 漢字.", 8), (2, "", "", 0), (2, "", "", 0), (3, "v", "word, wor", 20000 * 12 - 1)]
    assert extract_page_text(pages.limit(0)).count() == 0
