"""Test main text extraction on synthetic pages with known article text."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns
from tests.made_up import create_df
from tillroll.llm import queries
from tillroll.llm.html_extraction import (
    composite_density,
    extract_main_text,
    with_main_text,
)

PAGES_SCHEMA = "page_id bigint, html string"
BLOCKS = [
    "A headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 50),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
FIRST_HALF = "".join(PARAGRAPHS[:2])
SECOND_HALF = "".join(PARAGRAPHS[2:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">user</a> <span>1 May</span><p>{generate_text(n, 25)}</p></div>'
    for n in range(6)
)
NOISE = generate_text("noise", 30)
SUBHEADLINE = f"<h2>{BLOCKS[0]}</h2>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{HEADLINE}</header>{BODY}"
    f"<footer>{NOISE}</footer></article><section>{COMMENTS}</section></main><aside><p>{NOISE * 20}</p></aside>",
    "class names": f'<div class="page has-sidebar"><div id="cookieNotice">{NOISE}</div><div class="post">{HEADLINE}'
    f'{FIRST_HALF}<div class="ad-slot">{NOISE}</div>{SECOND_HALF}<div id="comments">{COMMENTS * 9}</div></div></div>',
    "unlabelled": f"<div>{MENU}</div><div>{NOISE}</div><div><div>{HEADLINE}{BODY}{MENU}</div><div>{COMMENTS}</div>"
    f'</div><div><p>{NOISE}</p><a href="/">Legal</a></div>',
    "long thread": f"{MENU}<article>{HEADLINE}{BODY}</article><div>{COMMENTS * 20}</div><div><p>{NOISE * 9}</div>",
    "headline apart": f"{MENU}<div><div>{HEADLINE}</div><div>{BODY}</div></div><div>{NOISE}</div>",
    "split": f'{MENU}{HEADLINE}<div class="c">{FIRST_HALF}</div><div>Buy!</div><div class="c">{SECOND_HALF}</div>',
    "table": f"<table><tr><td>{MENU}<td>{'<br><br>'.join(BLOCKS)}<tr><td>Contact us</table>",
    "wrapped in a form": f"<form>{MENU}<div>{HEADLINE}{BODY}<form>Search <button>Go</button></form></div></form>",
    "left open": f"<title>Title</title>{MENU}<article>{HEADLINE}<p><b>{'<p><i>'.join(BLOCKS[1:])}</article>"
    f"<footer>{NOISE}",
    "unseen": f'<article>{HEADLINE}<script>a="</p>"</script><!-- <p>x --><style>p{{}}</style><p hidden>x</p>{BODY}'
    '<div style="display: none"><p>x</div><noscript><p>x</p></noscript></article>',
    "form without h1": f"<form>{MENU}<div>{SUBHEADLINE}{BODY}</div><footer>{NOISE * 20}</footer></form>",
    "nested wrappers": f'<form>{MENU}<div class="layout sidebar-right"><article>{SUBHEADLINE}{BODY}</article><aside>'
    f'{NOISE}</aside></div><div class="comments">{COMMENTS * 9}</div></form>',
    "wordy sidebar": f'<div>{SUBHEADLINE}{BODY}</div><div class="sidebar"><h3>About</h3><p>{NOISE * 20}</p>'
    f'<div class="ad">{NOISE}</div></div>',
    "state in a class": f'<article class="post comments-open">{SUBHEADLINE}{BODY}</article><div>{COMMENTS * 9}</div>',
    "captioned thread": f"{MENU}<div>{HEADLINE}{BODY}</div><div> <h3>54 Comments</h3>{COMMENTS * 9}</div>",
    "boxes in the article": f'<article>{HEADLINE}{FIRST_HALF}<div aria-label="Advertisement">{NOISE}</div>'
    f'<ins class="adsbygoogle">{NOISE}</ins>{SECOND_HALF}<article itemprop="comment">{NOISE}</article></article>',
    "own header": f"<header>{NOISE}</header><article><header>{SUBHEADLINE}</header>{BODY}</article>",
    "own header by class": f'{MENU}<div><div class="post-header">{HEADLINE}</div><div class="text">{BODY}</div></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_boilerplate_only_page_returns_empty_text():
    header = f'<div class="header"><h1>Site</h1><nav>{MENU}</nav></div>'
    widgets = f'<div class="sidebar"><h3>About</h3><p>{NOISE}</p></div><form><h2>Sign up</h2>{NOISE}</form>'
    assert (
        extract_main_text(
            f'{header}{widgets}<div class="comments"><article>{NOISE}</article><form></form></div>'
        )
        == ""
    )


def test_inline_markup_entities_and_whitespace():
    paragraph = (
        "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x41;&nbsp;<a href=x>li<b>nk</b></a>. </p>"
    )
    page = f"<article>{paragraph}<ul><li>x<li>y</ul>z</article>"
    assert extract_main_text(page) == "a&b <i> éA link.\nx\ny\nz"


def test_ignores_class_names_inside_code_blocks():
    assert (
        extract_main_text(
            '<article><pre>x = 1 <span class="comment"># one</span></pre></article>'
        )
        == "x = 1 # one"
    )


def test_composite_density_matches_manual_calculation():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(1 + 5 * 2) / math.log(base)
    )
    assert composite_density(100, 4, 0, 0, 0.25) > composite_density(
        100, 4, 20, 2, 0.25
    )
    assert composite_density(100, 4, 100, 4, 0.25) == 0


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>&;#x/ "=![]-9p',
                "<a href>",
                "</p>",
                "<li>",
                "<td>",
                "<!--",
                "<script>",
                "<h1>",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


def test_edge_case_pages(spark):
    long_text = generate_text("long", 60_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>x</footer>", ""),
        ("plain 🎁", "plain 🎁"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{long_text}", long_text),
        (f"<![x]>&#{'9' * 5000};", "\ufffd"),
    ]
    rows = [*enumerate(cases), (3, cases[3]), (None, cases[3])]
    pages = with_conflicting_columns(
        create_df(
            spark, [(page_id, page) for page_id, (page, _) in rows], PAGES_SCHEMA
        ),
        "text",
        "n_chars",
    )
    assert_same_rows(
        with_main_text(pages).drop("html"),
        [(page_id, text, len(text)) for page_id, (_, text) in rows],
    )
    assert collect_rows(with_main_text(create_df(spark, [], PAGES_SCHEMA))) == []


def test_query_extracts_article_text_from_sample_pages(spark, larger_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        larger_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, larger_dir), expected)
