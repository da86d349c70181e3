"""Tests for main text extraction on synthetic HTML layouts and the sample pages."""

import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import create_df
from tests.comparing import collect_tuples
from tests.llm.corpus import random_text, with_conflicting_columns
from tillhouse.llm.html_text import composite_density, extract_main_text, main_text
from tillhouse.llm.queries import page_texts

ONE = random_text(1, 60)
TWO = random_text(2, 45)
THREE = random_text(3, 30)
OTHER = random_text(4, 25)
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(10, 18))
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}<p>{THREE}</p>"

LAYOUTS = {
    "semantic tags": f"""<head><title>Site</title><script>let end = "</p>";</script></head><header>{OTHER}</header>
        <nav><ul>{LINKS}</ul></nav><main><article><header><h1>Title</h1></header>{PARAGRAPHS}<aside>{OTHER}</aside>
        <form><label>{OTHER}</label></form></article></main><footer>{OTHER}</footer>""",
    "unnamed boxes": f"""<div><ul>{LINKS}</ul></div><div>{random_text(5, 12)} <a href="/ok">OK</a></div>
        <div><div><h1>Title</h1>{PARAGRAPHS}</div><div><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div>&copy; Site</div>""",
    "longer comments": f"""<div class="post with-sidebar"><h1>Title</h1><div>{PARAGRAPHS}</div></div>
        <div id="readerComments">{f"<article><p>{random_text(6, 400)}</p></article>" * 3}</div>""",
    "unnamed comments": f"""<div><h1>Title</h1>{PARAGRAPHS}</div>
        <div>{f'<div><a href="/u">reader</a><p>{OTHER}</p><a href="/r">Answer</a></div>' * 9}</div>""",
    "split by an advert": f"""<ul>{LINKS}</ul><div class="part"><h1>Title</h1><p>{ONE}<p>{TWO}</div>
        <div class="ad-slot">{OTHER}</div><div class="part"><p>{THREE}</div>""",
    "layout table": f"""<table><tr><td><ul>{LINKS}</ul><td><b>Title</b><br>{ONE}<br><br>{TWO}<br>{THREE}
        <tr><td>Imprint</table>""",
    "form around the page": f"<form><div><h1>Title</h1>{PARAGRAPHS}<ul>{LINKS}</ul><p hidden>{OTHER}</div></form>",
    "comments within the article": f"""<article><h1>Title</h1>{PARAGRAPHS}<article><p>{random_text(6, 400)}</article>
        <div><h3>2 Comments</h3><p>{OTHER}<p>{OTHER}</div></article>""",
    "longer unnamed notice": f"<h1>Site</h1><div><h1>Title</h1>{PARAGRAPHS}</div><div><p>{random_text(6, 250)}</div>",
    "cut off in a tag": f'<![if !old]><div><h1>Title</h1>{PARAGRAPHS}<a href="/ne',
    "boxed headline": f"""<div class="site-header"><h1>Site</h1></div><div><div class="post-header"><h1>Title</h1></div>
        <div><p>{ONE} <span class="ad">{OTHER}</span><p>{TWO}<p>{THREE}</div></div>""",
    "teaser marked as an article": f"<div><h2>Title</h2>{PARAGRAPHS}</div><article><p>{OTHER}</article>",
    "bare paragraphs": f"<h1>Title{PARAGRAPHS}<!-- {OTHER} -->",
    "boxed paragraphs": f"<ul>{LINKS}</ul><div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div></div>",
    "classes that describe the article": f"""<div class="has-sidebar"><article class="tag-ads comments-open">
        <h2>Title</h2>{PARAGRAPHS}</article><div class="sidebar2">{OTHER}</div></div>""",
    "form around a lesser heading": f"<form><ul>{LINKS}</ul><div><h2>Title</h2>{ONE}<br>{TWO}<br>{THREE}</div></form>",
    "longer form": f"<div><h2>Title</h2>{PARAGRAPHS}</div><form><h2>Join</h2><p>{random_text(6, 400)}</form>",
    "unclosed header": f"<header><ul>{LINKS}</ul><article><h1>Title</h1>{PARAGRAPHS}</article>",
    "names run together": f"""<div><h1>Title</h1>{PARAGRAPHS}<ol class="commentlist"><li><p>{random_text(6, 400)}</ol>
        <div class="cookiebar">{OTHER}</div><ins class="adbox">{OTHER}</ins></div>""",
    "labels for screen readers": f"""<a class="skip-link" href="#text">Skip</a><h1>Title</h1>{PARAGRAPHS}
        <div aria-label="Advertisement">{OTHER}</div><div aria-hidden="true">{OTHER}</div>""",
    "comments between headings": f"""<article><h1>Title</h1><p>{ONE}<h2>3 Comments</h2><h3>Reader</h3><p>{OTHER}
        <h2>{TWO}</h2><p>{THREE}</article>""",
    "discussion inside and outside": f"""<article><h1 id="social-notice">Title</h1><p>{ONE}<p>{TWO}
        <section id="discussion"><p>{THREE}</section></article><div class="discussion"><p>{random_text(6, 4000)}</div>""",
    "linked site name": f'<div><div><h1><a href="/">Site</a></h1></div><div><h2>Title</h2>{PARAGRAPHS}</div></div>',
    "lesser heading and a notice": f"<article><h2>Title</h2>{PARAGRAPHS}</article><div><p>{random_text(6, 200)}</div>",
}


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_text(page):
    assert main_text(page) == f"Title {ONE} {TWO} {THREE}"


def test_preserves_text_around_long_table_cell():
    cell = random_text(7, 2000)
    page = f'<div><h1>Title</h1><p>{THREE}<table><td>{cell}</table><div><a href="/buy">{OTHER}</a></div><p>End</div>'
    assert main_text(page) == f"Title {THREE} {cell} End"


def test_strips_markup_and_decodes_entities():
    page = """<article><h2>A &amp;amp; B</h2><p>un<b>brok</b>en <a href="/x">link</a>&#33;\n\t&lt;i&gt; caf&eacute;
        <ul><li>one<li>two</ul>after<table><tr><td>left<td>right</table><p><a href="/y">Only a link</a></article>"""
    assert (
        main_text(page)
        == "A &amp; B unbroken link! <i> café one two after left right Only a link"
    )


def test_density_matches_formula_and_decreases_with_links():
    log_base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    assert composite_density(200, 4, 50, 2, 0.1) == pytest.approx(
        50 * math.log(4 * 2, log_base)
    )
    assert composite_density(200, 4, 0, 0, 0.1) > composite_density(200, 4, 50, 2, 0.1)
    assert composite_density(200, 4, 200, 4, 0.1) == 0


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> <li> <td> <h1> </h2> <nav> <![ <!-- &# x".split()
        )
    )
)
@settings(deadline=None)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "opening", ["<div>", "<li><ul><b>", '<div class="post sidebar-left">']
)
@pytest.mark.parametrize(
    "repeated", ["<article></article>", "<header></header>", "<li></li>"]
)
def test_runtime_scales_linearly_with_nesting_depth(opening, repeated):
    def measure_cpu_seconds(depth: int) -> float:
        start_time = time.process_time()
        assert (
            main_text(f"{opening * depth}{repeated * depth}<div><h1>Title</h1><p>{ONE}")
            == f"Title {ONE}"
        )
        return time.process_time() - start_time

    assert measure_cpu_seconds(4000) < 32 * measure_cpu_seconds(500) + 0.5


def test_handles_edge_case_deeply_nested_and_long_pages(spark):
    long_text = random_text(1, 200_000)
    expected_by_page = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain": "plain",
        f"&#{'9' * 5000};": "\ufffd",
    }
    expected_by_page |= {
        "<div>" * 30_000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    df = create_df(
        spark,
        "page_id long, url string, html string",
        [(None, None, page) for page in expected_by_page],
    )
    df = with_conflicting_columns(df)
    assert extract_main_text(df).collect() == [
        (None, None, text) for text in expected_by_page.values()
    ]
    assert extract_main_text(df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, corpus_dir, corpus_database):
    expected = []
    for page_id, url, page in corpus_database.sql(
        "FROM pages ORDER BY page_id"
    ).fetchall():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(page_texts(spark, corpus_dir)) == expected
