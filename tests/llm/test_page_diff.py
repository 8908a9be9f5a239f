"""Test main-text extraction. All sites, articles and comments are synthetic."""

import html
import random
import re
from functools import cache

import pytest

from patentloom.llm import queries
from patentloom.llm.html_lines import FURNITURE, page_lines
from patentloom.llm.page_diff import find_common_lines, extract_main_text
from tests.llm.support import read_input_rows, table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def build_page_without_content_hints(site, article_lines):
    """Build a page whose template can only be separated from the article by diffing against neighbouring pages."""
    blocks = [
        f"Welcome to {site}",
        "We value your privacy",
        *article_lines,
        "More soon",
        f"All rights with {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>T</title><style>p{}</style><script>x='</p>'</script><p>text",
            ["text"],
        ),
        ("<p>a<b>b</b>\n c<br>d<p>&lt;e&#233;&nbsp;f", ["ab c", "d", "<eé f"]),
        (
            "<div><a href=/>Home</a> | <a href=/b>More</a></div><div>text</div>",
            ["text"],
        ),
        (
            '<div class="sidebar-wrap"><article>text<nav>n</nav></article>other</div>',
            ["text"],
        ),
        (
            "<nav>n</nav><header>h</header><p>text</p><aside>s</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            '<div class="cookieNotice">n</div><div id="top-ad">a</div><p class="shadow has-sidebar">text',
            ["text"],
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>B</a></ul><p><a href=/c>Linked</a> words</p>",
            ["Linked words"],
        ),
        (
            "<p>teaser</p><article><header><h1>Title</h1><p>By me</p></header><p>text</article>after",
            ["Title", "text"],
        ),
        (
            '<article><p>text<section class="comments"><article><p>first!</article></section><p>more',
            ["text", "more"],
        ),
        (
            '<form><div class="sidebar-layout"><main><p class=ad>buy<p>text<p hidden>h</main></div></form>',
            ["text"],
        ),
        (
            "<!-- note --><![odd[ x ]]></div></p>stray <button>go</button>text",
            ["stray text"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_detects_boilerplate_from_markup(page, expected):
    assert [
        line for line, label in zip(*page_lines(page)) if label != FURNITURE
    ] == expected


def test_common_lines_are_a_longest_common_subsequence():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    rng = random.Random(6)
    for _ in range(500):
        left, right = (
            "".join(rng.choices("abcde", k=rng.randrange(14))) for _ in range(2)
        )
        positions, right_iter = sorted(
            find_common_lines(list(left), list(right))
        ), iter(right)
        assert len(positions) == lcs_length(left, right)
        assert all(left[position] in right_iter for position in positions)


def test_diff_removes_unmarked_template_across_block_boundaries(spark):
    sites = ["hot.net"] * 300 + [f"site{i // 2}.net" for i in range(200)]
    articles = [[f"Story number {i} begins", f"End {i}"] for i in range(500)]
    # A template line quoted in an article is out of template order, so it is preserved.
    articles[0].insert(1, "Welcome to hot.net")
    urls = [f"http://{site}/{i // 2:03}/{i % 2}" for i, site in enumerate(sites)]
    pages = [
        (i, urls[i], build_page_without_content_hints(sites[i], articles[i]))
        for i in range(500)
    ]
    rows = extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect()
    assert_same_rows(
        rows, [(i, urls[i], articles[i], urls[i ^ 1], 4) for i in range(500)]
    )


def test_duplicate_page_is_not_treated_as_template(spark):
    articles = ["The same story", "The same story", "A different tale"]
    urls = ["http://a.net/x", "http://a.net/x?ref", "http://a.net/y"]
    pages = [
        (i, url, build_page_without_content_hints("a", [articles[i]]))
        for i, url in enumerate(urls)
    ]
    rows = sorted(extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect())
    assert [row.lines for row in rows] == [[article] for article in articles]
    assert [row.partner_url for row in rows] == [urls[2], urls[2], urls[1]]


@pytest.mark.parametrize("other_path", ["/a", "/z"], ids=["before", "after"])
def test_duplicates_spanning_multiple_blocks_are_diffed_against_distinct_page(
    spark, other_path
):
    urls = [
        f"http://a.net{other_path}",
        *(f"http://a.net/m?ref={i}" for i in range(600)),
    ]
    articles = ["A different tale"] + ["The same story"] * 600
    pages = [
        (i, url, build_page_without_content_hints("a", [articles[i]]))
        for i, url in enumerate(urls)
    ]
    rows = sorted(
        extract_main_text(
            table(spark, [*pages, (601, "http://a.net/n", "")], PAGES_SCHEMA)
        ).collect()
    )
    assert [row.lines for row in rows] == [*([article] for article in articles), []]
    assert {row.partner_url for row in rows[1:-1]} == {urls[0]}


def test_short_articles_in_long_template_are_not_treated_as_duplicates(spark):
    notice = "<div>" + "Terms apply. " * 100 + "</div>"
    articles = ["Shop closed", "Rain ahead", "We won"]
    pages = [
        (
            i,
            f"http://a.net/{i}",
            build_page_without_content_hints("a", [article]) + notice,
        )
        for i, article in enumerate(articles)
    ]
    rows = sorted(extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect())
    assert [row.lines for row in rows] == [[article] for article in articles]


def test_near_duplicate_pages_keep_article_text(spark):
    body = "The same story goes on. " * 10 + "It ends."
    articles = {
        **{
            f"a.net/x?{i}": [body, f"Seen {i} times", f"Buy {product}"]
            for i, product in enumerate(["hats", "tea", "ink"])
        },
        **{f"b.net/{i}": [body, f"Served at 10:0{i}"] for i in range(3)},
        **{"c.net/x": [body], "c.net/x/print": [body, "Print version"]},
        **{f"{site}.net/y": ["A different tale"] for site in "abc"},
    }
    pages = [
        (i, f"http://{url}", build_page_without_content_hints("a", lines))
        for i, (url, lines) in enumerate(articles.items())
    ]
    rows = sorted(extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect())
    assert [row.lines for row in rows] == list(articles.values())


def test_handles_edge_case_rows(spark):
    long_article = [f"line {i % 1000}" for i in range(20_000)]
    pages = [
        (1, None, None),
        (2, "http://a.net/", ""),
        (None, None, "<p>no host</p><p>one</p>"),
        (None, "no scheme", "<p>no host</p><p>another</p>"),
        *[(3, "http://b.net/", "<p>".join(long_article))] * 2,
    ]
    expected = [
        [],
        [],
        ["no host", "one"],
        ["no host", "another"],
        long_article,
        long_article,
    ]
    rows = extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*page[:2], lines) for page, lines in zip(pages, expected)],
    )


def test_query_returns_exact_article_text(spark, given_folder):
    def extract_article_text(page_html):
        article_html = re.search(r"(?s)<article>(.*)</article>", page_html)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_input_rows(given_folder, "pages")
    ]
    rows = queries.page_texts(spark, given_folder).collect()
    assert_same_rows(
        [row[:4] for row in rows], [(*row, len(row[2])) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
