"""Tests for main text extraction from HTML. Pages outside the sample corpus are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quirelab.llm import queries
from quirelab.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpora import documents

FIRST_PARAGRAPH = "The harbour froze early that year, and the boats, twelve in all, stayed where they lay. Nobody minded much."
SECOND_PARAGRAPH = "By March the ice had gone; the nets were mended, the hulls were tarred, and the first crew went out again."
MENU = "<ul>" + "<li><a href='/x'>Another section</a>" * 12 + "</ul>"


def test_removes_labelled_boilerplate_and_keeps_short_article_blocks():
    page = f"""<header><h1>Site</h1><p>{FIRST_PARAGRAPH}</p></header><nav>{MENU}</nav>
        <div class="cookieNotice"><p>{SECOND_PARAGRAPH * 3}</p></div>
        <main class="has-sidebar"><article><header><h1>Ice</h1></header><p>{FIRST_PARAGRAPH}<h2>Spring</h2>
        <div class="ad-slot">{FIRST_PARAGRAPH}</div><ul><li>one<li>two</ul><table><tr><td>3<td>4</table>
        <blockquote><p>So.</p></blockquote><form><p>Sign up.</p></form></article>
        <section id="comments">{f"<article><p>{SECOND_PARAGRAPH}</p></article>" * 9}</section></main>
        <aside><p>{SECOND_PARAGRAPH}</p></aside><footer>{FIRST_PARAGRAPH}</footer>"""
    assert extract_page_text(page).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        "Spring",
        "one",
        "two",
        "3",
        "4",
        "So.",
    ]


def test_detects_article_by_density_alone():
    page = f"""<div class="w"><div class="a">{MENU}</div><div class="b">Buy now, pay later!</div>
        <div class="c"><h2>Ice</h2><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div>
        <div class="d"><div><p>Nice story, thanks.</p></div><div><p>I agree.</p></div></div>
        <div class="e"><p>All rights reserved.</p></div></div>"""
    assert extract_page_text(page).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        "No.",
        SECOND_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<table><tr><td>{menu}<td><h1>Ice</h1>{body}<td><p>{other}</table>",
        "<div><div>{menu}</div><div><header><h1>Ice</h1></header>{body}</div><div><p>{other}<p>{other}</div></div>",
        "<h1>Site</h1><article><h1>Ice</h1><div class='x7'>Buy now!</div>{body}</article><div>{other}</div>",
        "<section><h1>Ice</h1>{body}</section><section><p>All rights reserved.</p></section>",
        "<div>{menu}</div><div><div class='top'><h2>Ice</h2></div>{body}<div><h3>See also</h3>{menu}</div></div>",
    ],
)
def test_extracts_article_without_class_or_id_hints(layout):
    page = layout.format(
        menu=MENU,
        body=f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
        other="Well said, and high time too. " * 4,
    )
    assert extract_page_text(page).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<nav>{menu}</nav><article class='post comments-open'><h2>Ice</h2>{body}</article>",
        "<div class='content-sidebar-wrap'><div class='content'><h2>Ice</h2>{body}</div><div>{menu}</div></div>",
        "<form><div>{menu}</div><div id='content'><h2>Ice</h2>{body}</div></form>",
        "<div role='main'><h1>Ice</h1>{body}</div><div id='comments'><h2>Comments</h2>{comments}</div>",
        "<div class='post'><h2>Ice</h2>{body}</div><div class='post-comments'><h2>Comments</h2>{comments}</div>",
        "<article><h1>Ice</h1>{body}</article><div>{comments}</div>",
        "<main><h2>Ice</h2>{body}</main><div>{comments}</div>",
        "<div><h1>Ice</h1>{body}<ol class='commentlist'><li>{comments}</ol></div>",
    ],
)
def test_extracts_article_despite_misleading_markup_and_many_comments(layout):
    page = layout.format(
        menu=MENU,
        body=f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
        comments=f"<p>{'Well said, and so true. ' * 5}" * 40,
    )
    assert extract_page_text(page).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("inserted", "kept"),
    [
        ("<span class='advert'>Buy now, pay later!</span>", []),
        ("<video src='x'>This cannot be played.</video>", []),
        ("<label>Your address <input></label>", []),
        ("<button><p>Share</button>", []),
        ("<p>One <button>Copy</button> line.</p>", ["One line."]),
        ("<h2><a href='#spring'>Spring</a></h2>", ["Spring"]),
        ("<h2 id='social-life'>Social life</h2>", ["Social life"]),
        (
            "<pre>x <span class='comment'># the unknown</span></pre>",
            ["x # the unknown"],
        ),
        (f"<div class='lead'>{FIRST_PARAGRAPH}</div>", [FIRST_PARAGRAPH]),
        (
            f"<section id='related-work'><h2>Related work</h2><p>{FIRST_PARAGRAPH}</section>",
            ["Related work", FIRST_PARAGRAPH],
        ),
        (
            f"<section id='related'><h2>Related</h2><p><a href='/x'>A winter at the harbour</a><p>{FIRST_PARAGRAPH}</section>",
            [],
        ),
        ("<section id='share'><h2>Share this</h2><a href='/x'><img></a></section>", []),
        (
            f"<section class='related'><h2>Related</h2><p>{FIRST_PARAGRAPH}</section>",
            [],
        ),
        (f"<section id='comments'><h2>Comments</h2><p>{FIRST_PARAGRAPH}</section>", []),
    ],
)
def test_filters_elements_inside_article(inserted, kept):
    page = (
        f"<article><h1>Ice</h1>{inserted}{f'<p>{SECOND_PARAGRAPH}</p>' * 9}</article>"
    )
    assert extract_page_text(page).split("\n\n") == [
        "Ice",
        *kept,
        *[SECOND_PARAGRAPH] * 9,
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;lt; b&#233;&#x21; <i>c</i>d\n\t e<br>f 1 < 2</p>",
            "a &lt; bé! cd e f 1 < 2",
        ),
        (
            "<script>x = '</p><p>no'</script><!-- <p>no --><P title='a>b'>yes<style>p{}</STYLE>",
            "yes",
        ),
        (
            "<p>seen<span hidden>no</span><p style='display: none'>no<p><b>open<p>next",
            "seen\n\nopen\n\nnext",
        ),
        (
            f"<form><div><h1>Ice</h1><div><p>{FIRST_PARAGRAPH}</div></div></form>",
            f"Ice\n\n{FIRST_PARAGRAPH}",
        ),
        ("just text", "just text"),
        (f"<nav>{MENU}</nav>", ""),
        ("<p>cut off<a href='", "cut off"),
    ],
)
def test_handles_markup_edge_cases(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "part",
    [
        "<h2>Spring</h2>",
        "<div><pre>Spring</pre></div>",
        "<table><tr><td>Spring</table>",
        "<blockquote>Spring",
    ],
)
def test_keeps_nested_blocks_in_unlabelled_article(part):
    page = f"<div><h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><div class='wide'>{part}</div><p>{SECOND_PARAGRAPH}</p></div>"
    assert extract_page_text(page).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        "Spring",
        SECOND_PARAGRAPH,
    ]


def test_article_can_span_top_level_sections():
    with_headings = f"<section><h1>Ice</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><section><h2>Spring</h2><p>So.</section>"
    assert extract_page_text(with_headings).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Spring",
        "So.",
    ]
    without_headings = f"<h1>Ice</h1><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><section><p>So.</section>"
    assert extract_page_text(without_headings).split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "So.",
    ]


@pytest.mark.parametrize(
    "name",
    ["story-body ad-free", "entry-content topic-social-science", "texte sans-promo"],
)
@pytest.mark.parametrize(
    "layout",
    ["<article><h1>{}</h1><div class='{}'>{}", "<div><h1>{}</h1><div class='{}'>{}"],
)
def test_high_text_density_overrides_misleading_class_name(layout, name):
    title = "The winter in which the harbour froze, and what came of it"
    page = layout.format(
        title,
        name,
        f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<div class='ad'>{FIRST_PARAGRAPH}</div>",
    )
    assert extract_page_text(
        f"<div class='cookie'>{SECOND_PARAGRAPH * 3}</div>{page}"
    ).split("\n\n") == [title, FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<nav>{MENU}</nav><article class='post share-enabled'><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<article><header><h1>Ice</h1><p>By Ann<p>It froze.</header><p>{FIRST_PARAGRAPH}",
            ["Ice", "It froze.", FIRST_PARAGRAPH],
        ),
        (
            "<p>Start. <span class='advert'>Buy now, pay later!</span> End.</p>",
            ["Start. End."],
        ),
        (
            f"<nav>{MENU}</nav><div class='cookie'><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
            [""],
        ),
        (
            f"<article><h1>Ice</h1><p>{FIRST_PARAGRAPH}<div id='comments'>{f'<p>{SECOND_PARAGRAPH}' * 900}</div></article>",
            ["Ice", FIRST_PARAGRAPH],
        ),
        (
            f"<div><h1>Ice</h1><div>{f'<div><p>{FIRST_PARAGRAPH}</div>' * 5}</div></div>",
            ["Ice", *[FIRST_PARAGRAPH] * 5],
        ),
    ],
    ids=range(6),
)
def test_handles_lead_paragraphs_inline_ads_and_homogeneous_pages(page, expected):
    assert extract_page_text(page).split("\n\n") == expected


@pytest.mark.parametrize("box", ["div", "article"])
@pytest.mark.parametrize(
    "layout",
    [
        "<div><h2>Ice</h2>{body}</div><div>{boxes}</div>",
        "<div><div><h2>Ice</h2>{body}</div><div id='disqus_thread'>{boxes}</div></div>",
        "<article><h1>Ice</h1>{body}<section id='kommentare'><h2>Kommentare</h2>{boxes}</section></article>",
        "<main><h1>Ice</h1>{body}<div id='avis'>{boxes}</div></main>",
        "<article><h1>Ice</h1>{body}<article>{boxes}</article></article>",
    ],
)
def test_removes_comment_threads_regardless_of_container_name(layout, box):
    comments = f"<{box}><b>Ann</b><p>{'Well said, and so true. ' * 9}</p></{box}>" * 12
    assert extract_page_text(
        layout.format(body=f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}", boxes=comments)
    ).split("\n\n") == ["Ice", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_handles_deep_nesting_and_oversized_character_references():
    assert extract_page_text("<div><b>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract_page_text(f"<p>&#{'9' * 5000};") == "�"


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<p> </p> <div> </div> </a> <h1> <li> <td> <nav> <!-- < & x.".split(),
                "<a href>",
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text(" ".join(fragments)).split("\n\n")
    )


def test_extracts_articles_from_corpus_pages(spark, corpus):
    expected = {}
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        parts = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:] for row in queries.page_texts(spark, corpus).collect()
    } == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>x"),
        (3, "<p>x"),
        (None, "<p>x"),
        (4, f"<p>{FIRST_PARAGRAPH}" * 12_000),
    ]
    pages = (
        documents(spark, rows)
        .withColumnRenamed("text", "html")
        .selectExpr("*", "'extra' as text")
    )
    actual = sorted(
        (row.text for row in extract_main_text(pages, ["doc_id", "text"]).collect()),
        key=len,
    )
    assert actual == ["", "", "x", "x", "x", "\n\n".join([FIRST_PARAGRAPH] * 12_000)]
    assert extract_main_text(pages.limit(0), ["doc_id"]).collect() == []
