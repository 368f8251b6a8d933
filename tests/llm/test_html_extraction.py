"""Test main text extraction on synthetic HTML pages with known article text."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendgrid.llm import queries
from spendgrid.llm.html_blocks import extract_tag_paths
from spendgrid.llm.html_extraction import extract_main_text
from tests.llm.support import collect_multiset, make_pages_df, generate_text
from tests.support import get_physical_plan


def generate_sentences(seed, n):
    return " ".join(
        f"{generate_text(100 * seed + i, 5)}, {generate_text(i, 4)}." for i in range(n)
    )


FIRST = generate_sentences(1, 6)
SECOND = generate_sentences(2, 5)
OTHER = generate_sentences(3, 2)
BODY = f"<p>{FIRST}<h2>Part</h2><ul><li>one<li>two</ul><p>No.<p><a href=x>link</a><p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\nPart\none\ntwo\nNo.\nlink\n{SECOND}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{i}>{generate_text(i, 4)}.</a>" for i in range(9))
    + "</ul>"
)

CASES = {
    "landmarks": (
        f"<header><h1>Site</h1>{OTHER}</header><nav>{LINKS}</nav><main><article><header><h1>Title"
        f"</h1></header>{BODY}<aside>{OTHER}</aside><footer>{OTHER}</footer></article></main>",
        ARTICLE,
    ),
    "meaningless classes": (
        f"<div class=a>{LINKS}</div><div class=b>We use cookies.</div><div class=c><h1>Title</h1>"
        f"<div class=d>{BODY}</div></div><div class=e><p>{OTHER}</p></div><div>© Site</div>",
        ARTICLE,
    ),
    "one paragraph beside longer unnamed comments": (
        f"<div class=a><h1>Title</h1><p>{OTHER}</p></div><div class=b><p>{SECOND[:150]}</p></div>",
        f"Title\n{OTHER}",
    ),
    "a headline known from the title": (
        f"<title>Title | Site</title><div class=a><h1>Site</h1>{LINKS}</div>"
        f"<div class=b><h2>Title</h2>{BODY}</div><div class=c><p>{FIRST}<p>{SECOND}</div>",
        ARTICLE,
    ),
    "no headline": (
        f"<div class=a>{LINKS}</div><div class=b>{BODY}</div><div class=c><p>Buy now.</p></div>",
        ARTICLE.removeprefix("Title\n"),
    ),
    "comments longer than the article": (
        f"<div><h1>Title</h1>{BODY}"
        f"<div id=readerComments>{f'<p>{generate_sentences(4, 30)}</p>' * 9}</div></div>",
        ARTICLE,
    ),
    "teasers and nested comments": (
        f"<article><h2>Teaser</h2><p>{FIRST}</p></article>"
        f"<article><h1>Title</h1>{BODY}<article><p>{OTHER}</p></article></article>",
        ARTICLE,
    ),
    "furniture inside the article": (
        f"<article><h1>Title</h1><div class='ad-slot'>{OTHER}</div>{BODY}<div>{LINKS}</div><form>"
        "<label>Name.</label></form><p hidden>x</p><p style='display: none'>x</p>"
        "<button>Go</button>",
        ARTICLE,
    ),
    "a wrapper that looks like furniture": (
        f"<form><div class=has-sidebar><h1>Title</h1>{BODY}</div>"
        f"<div class=sidebar>{OTHER}</div></form>",
        ARTICLE,
    ),
    "a table layout": (
        f"<table><tr><td class=l>{LINKS}<td class=m>{FIRST}<br><br>{SECOND}"
        "<tr><td class=n>Imprint</table>",
        f"{FIRST}\n{SECOND}",
    ),
    "references, scripts and white space": (
        "<title>No</title><script>let p = '</p>';</script><style>p {}</style><!-- <p>no</p> -->"
        "<p>\n a &amp;amp;\t&lt;b&gt; caf&eacute; <b>in</b>line &#x68A6;&nbsp;end ",
        "a &amp; <b> café inline 梦 end",
    ),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
    "no markup": ("just words", "just words"),
    "deep nesting": ("<div>" * 5_000 + "bottom", "bottom"),
    "very long": ("<article>" + f"<p>{OTHER}" * 5_000, "\n".join([OTHER] * 5_000)),
    "tied paths": (
        "<p class=a>One, two.</p><p class=b>Six, ten.</p>",
        "One, two.\nSix, ten.",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = make_pages_df(
        spark, [(None, name, markup) for name, (markup, _) in CASES.items()]
    )
    return {row.url: row for row in extract_main_text(pages_df).collect()}


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_article_text(extracted, name):
    _, expected = CASES[name]
    assert (extracted[name].text, extracted[name].n_chars) == (expected, len(expected))


def test_query_extracts_article_from_every_sample_page(spark, sample_tables):
    expected = Counter()
    for page_id, url, markup in spark.read.parquet(
        f"{sample_tables}/pages.parquet"
    ).collect():
        article = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert collect_multiset(queries.main_texts(spark, sample_tables)) == expected


def test_handles_duplicates_and_empty_input_without_shuffle(spark):
    result_df = extract_main_text(make_pages_df(spark, [(1, None, "<p>a</p>")] * 2))
    assert collect_multiset(result_df) == Counter({(1, None, "a", 1): 2})
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


FRAGMENTS = "<p> </p> <div> </div> <article> <h1> </html> <li> <td> <a> <![ <! < > &# x . <script>"


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS.split()), max_size=30))
def test_malformed_html_parses_with_unique_block_positions(fragments):
    positions = [
        block["position"]
        for path in extract_tag_paths("".join(fragments))
        for block in path["blocks"]
    ]
    assert len(positions) == len(set(positions))
