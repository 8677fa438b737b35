"""The test pages are synthetic: the same article embedded in common site layouts."""

from __future__ import annotations

import html
import re

import pytest

from reelhouse.llm.html_extraction import extract_main_text, main_text
from reelhouse.llm.queries import page_texts
from tests.llm.support import create_df, read_sample_rows
from tests.support import assert_rows, get_physical_plan

SENTENCE = "The harbour opened in spring, and the first boats, heavy with salt, came in by noon."
PARAGRAPH = f"{SENTENCE} {SENTENCE}"
BODY = (
    f"<p>{PARAGRAPH}</p><h2>Later</h2><p>Then <a href='/x'>rain</a>.</p>"
    f"<ul><li>nets<li>ropes</ul><blockquote><p>Go on</p></blockquote><p>{PARAGRAPH}</p>"
    "<table><tr><th>Year<td>1901</table><pre>x  =\n1</pre>"
)
ARTICLE = (
    f"Harbour {PARAGRAPH} Later Then rain. nets ropes Go on {PARAGRAPH} Year 1901 x = 1"
)

PARTS = {
    "title": "<h1>Harbour</h1>",
    "body": BODY,
    "menu": "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News, views.</a></li></ul>",
    "blurb": "<p>Noise: we use cookies, and sell boats. Buy one today!</p>",
    "talk": "<div><b>Reader</b><p>Noise: I was there, too, and it was cold, wet and loud.</p></div>"
    * 12,
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>
        <header>{title}</header>{body}<aside>{blurb}</aside><footer>{blurb}</footer></article>
        <section>{talk}</section></main><form>{blurb}</form><footer>{blurb}</footer>""",
    "named": """<div id=header><h1>Site</h1>{menu}</div><div class=cookieNotice>{blurb}</div>
        <div class='wrap has-sidebar'><div class=post>{title}<div class=post-body>{body}
        <div class=ad>{blurb}</div></div><div id=comments>{talk}</div></div>
        <div class=sidebar>{blurb}{blurb}</div></div><div class=site-footer>{blurb}</div>""",
    "obscure": """<div class=k1>{menu}</div><div class=qq>{blurb}</div><div class=zx>
        <div class=vb>{title}{body}<div class=pp>{blurb}</div></div><div class=mm>{talk}</div></div>
        <div class=ww>{blurb}{menu}</div>""",
    "unnamed": """<div>{menu}</div><div><div>{title}<div>{body}</div></div>
        <div><h3>About</h3>{blurb}</div></div><div>{talk}</div><div>{blurb}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{blurb}{menu}<td>{title}{body}
        <tr><td>{blurb}</table>""",
    "one form": "<form><div class=nav>{menu}</div><div>{title}{body}</div>{blurb}</form>",
    "bare": "{menu}{title}{body}<div>{blurb}</div>",
    "teasers": """<article><h2>Other</h2>{blurb}</article><article>{title}{body}
        <article class=comment>{talk}</article></article><article>{blurb}</article>""",
    "misleading name": """<div class='post comments-open'>{title}{body}<ins class=ad>Noise</ins>
        </div><div class=comments>{talk}{talk}</div>""",
    "inner links": "<article>{title}{body}<div>{menu}</div><p hidden>Noise</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Noise</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
    assert main_text(page)[0] == ARTICLE


@pytest.mark.parametrize(
    ("names", "lead"),
    [
        ("", "Lead."),
        ("class=article-body", "Lead."),
        ("class=article-body", PARAGRAPH),
        ("itemprop=articleBody", PARAGRAPH),
    ],
    ids=["unnamed", "named", "long lead", "property"],
)
def test_keeps_body_that_is_sibling_of_headline_article(names, lead):
    layout = """<main><article>{title}<p>{lead}</p></article><div {names}>{body}</div>
        <div class=comments>{talk}</div></main><div>(c) 1901.</div>"""
    page = layout.format(names=names, lead=lead, **PARTS)
    assert main_text(page)[0] == ARTICLE.replace("Harbour", f"Harbour {lead}")


def test_text_ratios_detect_prose_without_semantic_markup():
    labels = "<p>boats nets ropes salt harbour spring</p>" * 8
    page = f"<div>{labels}</div><div><h2>Harbour</h2><p>{PARAGRAPH}<p>Yes</div><div>(c) 1901.</div>"
    assert main_text(page) == (f"Harbour {PARAGRAPH} Yes", 12, 3)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>bro</b>ken &amp;lt; &#233;&nbsp;\t x<br>y</p>",
            "unbroken &lt; é x y",
        ),
        (
            "<P TITLE='a > b'>1 < 2<!-- <p>no</p> --></P><SCRIPT>a='</p>'</SCRIPT>",
            "1 < 2",
        ),
        ("<p>open <i>ends<p>more</span></div><style>p{", "open ends more"),
        (
            "<p>a <span style='display: none'>b<span>c</span>d</span> e <button>f</button>",
            "a e",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        pytest.param(
            f"<p title='&#{'9' * 5000};'>a&#{'9' * 5000};", "a\ufffd", id="long number"
        ),
        ("just text", "just text"),
        ("<nav>Home</nav><footer>All of it is ours.</footer>", ""),
    ],
)
def test_parsing_matches_browser_behavior(page, text):
    assert main_text(page)[0] == text


@pytest.mark.parametrize(
    "unit", ["<div>x ", "<a href='", "<!--", "<script ", "</p>", "<h1>x<p>y"]
)
def test_parses_pathological_markup_in_linear_time_without_recursion(unit):
    main_text(unit * 30_000)


def test_preserves_null_empty_duplicate_and_long_rows(spark):
    long_html = "<article>" + f"<p>{SENTENCE}" * 20_000
    rows = [(1, None), (2, ""), (3, "<p>x"), (3, "<p>x"), (None, long_html)]
    pages_df = create_df(
        spark, "page_id long, html string, text int", [(*row, 0) for row in rows]
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (None, " ".join([SENTENCE] * 20_000)),
    ]
    assert_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert_rows(extract_main_text(pages_df.limit(0)), [])


def test_query_extracts_sample_articles_without_shuffle(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = page_texts(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)
