"""Tests for main text extraction from HTML. All pages are synthetic."""

from itertools import product

import pytest

from gridreach.llm.html_extraction import extract_main_text, extract_page_text
from gridreach.operators.joins import BROADCAST_LIMIT_CONF
from gridreach.session import overridden
from tests.llm.corpus import with_clashing_columns, check_and_drop_clashing_columns
from tests.support import assert_same_rows, create_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_TEXT = " ".join(["The river rose through the night."] * 8)
BOILERPLATE_HTML = """
<header><h1><a href=/>Site</a></h1></header><nav><a href=/a>Home</a></nav><div id="cookieNotice">We use cookies</div>
<aside>Also read</aside><div class="ad-slot">Buy</div><form><label>Mail</label><button>Send</button></form>
<script>let end = "</p>";</script><style>p > b {}</style><!-- <p>hidden</p> --><div role="contentinfo">Small print</div>
<div><a href=1>First link</a> | <a href=2>Second link</a> | <a href=3>Third link</a></div><p hidden>Unseen</p>
<section class="comments"><article><p>A reader goes on and on and on.</p></article></section><footer>Imprint</footer>
"""


@pytest.mark.parametrize(
    "layout",
    [
        "{furniture}<article><h1>Flood</h1><p>{story}</p><p>End.</p></article>",
        "<div class='post'><h1>Flood</h1><div class='text'><p>{story}<p>End.</div></div>{furniture}",
        "<main><section><h1>Flood</h1><p>{story}</p></section>{furniture}<section><p>End.</p></section></main>",
        "<form><div class='page with-sidebar'>{furniture}<div><h1>Flood</h1>{story}<p>End.</div></div></form>",
        "<table><tr><td class=menu>Menu<td><h2>Flood</h2>{story}<ul><li>End.</ul></table>{furniture}",
        "<title>Flood!</title><h1>Flood</h1>{furniture}<p>{story}<p>End.",
        "<article><header><h1>Flood</h1></header><p>{story}</p><div class=ad>Buy</div>End.<footer>Tags</footer>",
        "<div class=part><h1>Flood</h1>{story}</div><div class=promo>Buy</div><div class=part>End.</div>",
    ],
)
def test_extracts_article_across_layouts(layout):
    assert (
        extract_page_text(layout.format(furniture=BOILERPLATE_HTML, story=ARTICLE_TEXT))
        == f"Flood\n\n{ARTICLE_TEXT}\n\nEnd."
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a\n\t<b>b</b>c<br>d&nbsp;e </p><p> </p><P>f", "a bc d e\n\nf"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &unknown; 1 < 2",
            "<b> &amp; é😀 &unknown; 1 < 2",
        ),
        (
            "<p title='a > b'>see <a href=x>this</a><p><b>open<br><p>same<p>same",
            "see this\n\nopen\n\nsame\n\nsame",
        ),
        (
            "<h2 id=related-work>Related</h2><pre><span class=comment># note</span></pre>",
            "Related\n\n# note",
        ),
        ("</div></p>stray<!-- never closed", "stray"),
        ("<nav>only a menu</nav><div class=ad>and an advert</div>", ""),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=[
        "white space",
        "references",
        "inline tags",
        "names that mislead",
        "stray tags",
        "no article",
        "huge number",
    ],
)
def test_text_is_decoded_and_joined(source, text):
    assert extract_page_text(source) == text


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_host_consensus_selects_article_over_longer_unlabelled_comments(
    spark, broadcast_limit
):
    def make_page(page_id, article, comments):
        return f"<div class='x n{page_id}'><p>{article}</p></div><div class=y><p>{comments}</p></div>"

    typical_rows = [
        (
            page_id,
            f"https://News.example/{page_id}",
            make_page(page_id, ARTICLE_TEXT, "Nice."),
        )
        for page_id in range(5)
    ]
    short_article = make_page(77, "Brief.", ARTICLE_TEXT)
    edge_cases = [
        (5, "http://www.news.example:80/b", short_article),
        (6, "https://other.example/", short_article),
        (7, None, short_article),
    ]
    edge_cases += [(8, "//news.example", make_page(8, "", "Nothing here."))]
    edge_cases += [(9, "https://news.example/", "<article>Own.</article>")]
    with overridden(spark, BROADCAST_LIMIT_CONF, broadcast_limit):
        extracted = extract_main_text(
            create_dataframe(spark, PAGES_SCHEMA, typical_rows + edge_cases)
        )
    assert_same_rows(
        extracted.select("page_id", "text"),
        enumerate(
            [*[ARTICLE_TEXT] * 5, "Brief.", ARTICLE_TEXT, ARTICLE_TEXT, "", "Own."]
        ),
    )


def test_host_consensus_covers_every_layout_and_prefers_most_votes(spark):
    def make_page(author, article, comments):
        return f"<div class=by-{author}><p>{article}</p></div><div class=y><p>{comments}</p></div>"

    authors = list(map("".join, product("klmnopq", repeat=2)))
    cases = [
        (make_page(author, ARTICLE_TEXT, "Nice."), ARTICLE_TEXT)
        for author in authors * 3 + ["qq"]
    ]
    cases += [
        (make_page(author, "Brief.", ARTICLE_TEXT), "Brief.") for author in authors
    ]
    cases += [
        (
            make_page("kk", "Fewer votes.", "Nice.")
            + make_page("qq", "More votes.", ARTICLE_TEXT),
            "More votes.",
        )
    ]
    pages = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "https://news.example/", html)
            for page_id, (html, _) in enumerate(cases)
        ],
    )
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text"),
        enumerate(text for _, text in cases),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "no url", ""),
        *[(2, "http://a.example", "<p>twice")] * 2,
    ]
    rows += [
        (3, "", "<div><b>" * 30_000 + "deep"),
        (4, "http://a.example", "<p>long" * 100_000),
    ]
    rows += [
        (
            5,
            None,
            "<div class=a><div>tie one</div></div><div class=b><div>tie two</div></div>",
        )
    ]
    actual = check_and_drop_clashing_columns(
        extract_main_text(
            with_clashing_columns(create_dataframe(spark, PAGES_SCHEMA, rows))
        )
    )
    expected_texts = [
        "",
        "",
        "twice",
        "twice",
        "deep",
        "\n\n".join(["long"] * 100_000),
        "tie one",
    ]
    assert_same_rows(
        [(row["page_id"], row["text"]) for row in actual],
        zip([row[0] for row in rows], expected_texts),
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_dataframe(spark, PAGES_SCHEMA, [])).collect() == []
