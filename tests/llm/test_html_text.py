"""Tests for article extraction on synthetic and sample HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions.frames import create_local_dataframe
from adlens.llm import jobs
from adlens.llm.html_text import extract_articles, extract_main_text
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_as_dict

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 12)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<p>{FIRST}<h2>Part two</h2><p>Yes.<ul><li>one<li>two</ul><table><tr><td>cell</table><p>{SECOND}</p>"
ARTICLE_LINES = ["Title", FIRST, "Part two", "Yes.", "one", "two", "cell", SECOND]
FRAGMENTS = [
    " ",
    *"< > </ <p> <li> <ul> </ul> <h1> <td> <article> <a href = ' & # x . <svg/>".split(),
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{NOISE}</header><nav>{MENU}</nav><main><article><header><h1>Title</h1>
        </header><div>{ARTICLE_HTML}</div><aside><p>{NOISE}</aside><form>{NOISE}</form></article></main><footer>{NOISE}""",
    "named divisions": f"""<div id=cookieNotice>{NOISE}</div><div class="page has-sidebar"><div class=story>
        <h1>Title</h1>{ARTICLE_HTML}<div class='ad-slot'>{NOISE}</div><p hidden>{NOISE}</div>
        <div id="comments"><article><p>{generate_text(4, 400)}</article></div></div>""",
    "meaningless names": f"""<div class=a>{MENU}Sign in</div><div class=b><h1><a href=/>Title</a></h1></div>
        <div class=c>{ARTICLE_HTML}</div><div class=d><h3>More</h3><p>Buy now</p>{MENU}</div><div class=e>{NOISE}</div>""",
    "one wrapper": f"""<div class=w><div class=a>Sign in</div><div class=c><h1>Title</h1>{ARTICLE_HTML}</div>
        <div class=e>{NOISE}</div></div>""",
    "numbered names": f"""<div class=c1><p>{NOISE}</div><div class=c2><h1>Title</h1>{ARTICLE_HTML}<div class=c3>Buy now</div>
        </div><div class=c4><h3>3 opinions</h3>{f"<div class=c5><b>Ann</b><p>{generate_text(5, 40)}</div>" * 3}</div>""",
    "no names": f"""<div><div><p>{NOISE}</div><div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div><h3>About us</h3><p>{generate_text(6, 50)}</div></div><div><p>{NOISE}</div>""",
    "headline with its own division": f"""<div class=top><h1>Title</h1></div>
        <div class=text>{"".join(f"<div>{line}</div>" for line in ARTICLE_LINES[1:])}</div><div class=end>Imprint""",
    "no structure": f"<div>Sign in</div>{MENU}<h1>Title</h1>{ARTICLE_HTML}<div>All rights reserved</div>",
    "layout table in a form": f"<form><table><tr><td class=l>{MENU}<td class=r><h1>Title</h1>{ARTICLE_HTML}</table></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>T</title><style>p{}</style><script>s = '<p>no</p>'</script></head><!-- <p>x -->"
    assert (
        extract_main_text(f"{head}<body>{LAYOUTS[layout]}").split("\n") == ARTICLE_LINES
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &lt;b&gt; &amp;amp; &#233;&#x1F600; &copy", "a <b> &amp; é😀 ©"),
        (
            "<P title='>'>  un<B>bro</b>ken \n\t <a href=x>link</a>, 1 < 2<br>next",
            "unbroken link, 1 < 2\nnext",
        ),
        (
            f"<div class=ad>{FIRST}</div><article><h1>Hi</h1><p><b>Hi<br></article>",
            "Hi\nHi",
        ),
        (f"<nav>{MENU}</nav><article></article><footer>{FIRST}</footer>", ""),
        (f"<p>a&#{'9' * 5000};</span></div>b<script>never closed", "a�b"),
        ("plain text", "plain text"),
    ],
    ids=[
        "references",
        "inline markup",
        "tiny article",
        "no article",
        "broken markup",
        "no markup",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize(
    "repeated", ["<div>x", "<a ", "<!--", "<p a='", "</p>", "<li><ul>y"]
)
def test_deep_or_unclosed_markup_takes_linear_time(repeated):
    assert extract_main_text(f"<p>{FIRST}</p>{repeated * 30_000}").startswith(FIRST)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_returns_non_null_text_for_every_row(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "v", "<p>x"),
        (None, "v", "<p>x"),
        (3, "w", f"<p>{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (None, "v", "x"),
        (None, "v", "x"),
        (3, "w", long_text),
    ]
    assert [tuple(row) for row in extract_articles(pages_df).collect()] == expected
    assert extract_articles(pages_df.limit(0)).collect() == []


def test_job_extracts_article_text_from_sample_pages(spark, datasets):
    expected = {}
    for page in jobs.read_table(spark, datasets["sample"], "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert (
        collect_as_dict(
            jobs.html_extraction(spark, datasets["sample"]),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )
