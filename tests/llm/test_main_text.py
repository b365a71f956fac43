"""Tests for main text extraction on synthetic sites with known article text."""

import html
import random
import re

import pytest

from driftmend.llm import queries
from driftmend.llm.main_text import extract_main_text
from tests.llm.corpus import (
    create_documents_df,
    generate_random_words,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# These layouts have no semantic tags or class names, so only template detection can find the article.
LAYOUTS = [
    """<body><div class=q1><p>Welcome to our site</p><p>{noise}</p></div>
    <div class="q x{number}"><div class=zz>{article}<p>Tell your friends!</p></div>
    <div class=k>{comments}</div></div><div class=w>{legal}</div></body>""",
    """<body><table><tr><td>{noise}<td>{article}<td>{noise}</table></body>""",
]


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = create_documents_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]


def test_templates_extract_articles_from_host_with_two_non_semantic_layouts(spark):
    rng = random.Random(5)

    def generate_sentence(word_count: int) -> str:
        return " ".join(generate_random_words(rng, word_count))

    pages, articles = [], []
    for page_id in range(40):
        # A line shared by many articles is not part of the template unless it is on every page.
        blocks = [generate_sentence(20) for _ in range(rng.randint(1, 5))] + [
            "Amen."
        ] * (page_id % 3)
        article = (
            f"<h1>{blocks[0]}</h1>"
            + "".join(f"<p>{block}" for block in blocks[1:])
            + "</p>"
        )
        replies = [
            f"<div class=r><p>{generate_sentence(15)}</div>"
            for _ in range(rng.randrange(7))
        ]
        parts = {
            "noise": generate_sentence(9),
            "comments": "".join(replies),
            "legal": "Small print. " * 200,
        }
        body = LAYOUTS[page_id % 2].format(number=page_id, article=article, **parts)
        pages.append((f"https://Site.example.com:80/{page_id}", f"<html>{body}</html>"))
        articles.append("\n".join(blocks))
    assert extract_texts(spark, pages) == articles


def test_article_on_duplicate_pages_is_not_treated_as_boilerplate(spark):
    page = "<html><body><div class=ad>{}</div><div><p>The one article</p></div></body></html>"
    pages = [("http://example.com/", page.format(i)) for i in range(9)]
    assert extract_texts(spark, pages) == ["The one article"] * 9


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "no markup, 1 < 2": "no markup, 1 < 2",
    "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp; \n c</p>": "a&b <i> é\U0001f600 c",
    "<P>in<B>line</b><br>next<p title='a>b'>last<p": "inline\nnext\nlast",
    "<title>t</title><script>x='</p><p>no'</script><style>p{}</style>a<!-- <p>no -->b": "ab",
    "<ul><li>one<li>two<ul><li>three</ul></ul></div>four": "one\ntwo\nthree\nfour",
    "<header>no</header><div><a href=/>Home</a></div><p>yes <a>link</a>": "yes link",
    "<p>no</p><article><header><h1>Head</h1></header><div>Body</div></article>": "Head\nBody",
    "<main>a<form>no</form><aside>no</aside><div id=comments>no</div><p hidden>no</main>": "a",
    "<div class='has-sidebar'>yes<div class='cookie-notice'>no</div></div>": "yes",
    "<p>an <svg/>icon<button>no</button>.</p><script>never closed": "an icon.",
    "<div>" * 5000 + "deep": "deep",
    "<ul><li>unclosed" * 30_000: "\n".join(["unclosed"] * 30_000),
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}66; &#0; &#065": "\ufffd B \ufffd A",
    "<p>long</p>" * 20_000: "\n".join(["long"] * 20_000),
}


def test_falls_back_to_markup_for_pages_without_template(spark):
    pages = [(None, page) for page in SINGLE_PAGE_CASES]
    assert extract_texts(spark, pages) == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("copies", [0, 2])
def test_returns_one_row_per_input_row(spark, copies):
    pages_df = create_documents_df(
        spark, [(None, "not a URL", "<p>text")] * copies, PAGES_SCHEMA
    )
    actual = collect_sorted_rows(extract_main_text(pages_df), "page_id", "text", "host")
    assert actual == [(None, "text", "own")] * copies


def test_html_extraction_query_returns_sample_articles(spark, sample_tables):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", inner_html)
        ]
        return "\n".join(filter(None, blocks))

    pages = read_sample_rows(sample_tables / "sf0.1", "pages")
    expected = [
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    ]
    actual = collect_sorted_rows(
        queries.html_extraction(spark, str(sample_tables / "sf0.1"))
    )
    assert actual == sorted((*row, len(row[2])) for row in expected)
