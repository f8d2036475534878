import re
from functools import cache
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmap.frames import create_small_dataframe
from cohortmap.llm import jobs
from cohortmap.llm.html_lines import FURNITURE, parse_page
from cohortmap.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support.compare import rows

# All pages and hosts in these tests are synthetic.
PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(template_name: str, *paragraphs: str) -> str:
    """Build an HTML page whose markup does not distinguish the template from the article."""
    lines = [
        f"Welcome to {template_name}",
        "Home Shop Help",
        *paragraphs,
        f"{template_name} owns this site",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def collect_main_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = create_small_dataframe(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
    ).repartition(3)
    return [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp;amp; b&#233;\n\t c&nbsp;<b>d</b>e<br>f<p>1 < 2 &lt;p&gt;",
            ["a &amp; bé c de", "f", "1 < 2 <p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><style>p{}</style><P title="a>b">yes',
            ["yes"],
        ),
        (
            "<header>h</header><nav>n</nav><p>yes</p><aside>a</aside><form>f</form><footer>c</footer>",
            ["yes"],
        ),
        (
            '<div class="top-ad">a</div><p class="read">yes<span hidden>h</span></p><div id="userComments">c',
            ["yes"],
        ),
        (
            "<div>x</div><article><header><h1>Head</h1></header><ul><li>a<li>b</ul></article>y",
            ["Head", "a", "b"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Shop</a></div><p>See <a href="/c">this</a>.',
            ["See this."],
        ),
        (
            '<body class="has-sidebar"><form><h1>Head</h1><p>All text</p><nav>n</nav></form>',
            ["Head", "All text"],
        ),
        (
            '<div id="no-ads"><article><h1>Head</h1>a</article></div><article>A long teaser</article>',
            ["Head", "a"],
        ),
        (
            "<p>x</p><main><h1>Head</h1><article>Body text</article><p>y</p></main>",
            ["Head", "Body text"],
        ),
        (
            f"<div class=a><div class=b><h1>Head</h1></div><div class=c><p>{generate_text(1)}<ul><li>b</ul></div></div>"
            "<div class=d><div class=e><b>A reader</b><p>Well said</div></div>",
            ["Head", generate_text(1), "b"],
        ),
        (
            f"<section><h1>Head</h1><p>{generate_text(1)}</section><section><p>b</section><div>x</div>",
            ["Head", generate_text(1), "b"],
        ),
        ("<p>cut off <a hre", ["cut off"]),
        ("<p>a</i></div>b<script>never closed", ["a", "b"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(14),
)
def test_parses_html_into_content_lines(html, expected):
    page = parse_page(html)
    assert [
        line for line, zone in zip(page.lines, page.zones) if zone != FURNITURE
    ] == expected


def test_removes_per_section_templates_on_large_host(spark, without_broadcast):
    sections = ["blog", "news", "shop"] * 60
    pages = [
        (
            f"https://a.example/{section}/{n}?x=1",
            make_non_semantic_page(section, generate_text(n), generate_text(n + 500)),
        )
        for n, section in enumerate(sections)
    ]
    assert collect_main_texts(spark, pages) == [
        f"{generate_text(n)}\n{generate_text(n + 500)}" for n in range(180)
    ]


def test_compares_pages_only_within_same_host(spark):
    urls = [
        "http://A.example:80/x",
        "https://a.example/y",
        "https://b.example/x",
        None,
        None,
    ]
    actual = collect_main_texts(
        spark,
        [
            (url, make_non_semantic_page("site", generate_text(n)))
            for n, url in enumerate(urls)
        ],
    )
    assert actual[:2] == [generate_text(0), generate_text(1)] and all(
        text.startswith("Welcome") for text in actual[2:]
    )


def test_keeps_out_of_order_template_line_as_article_text(spark):
    html_quoting_template = make_non_semantic_page(
        "site", "They greet you with", "Welcome to site", "and no more"
    )
    actual = collect_main_texts(
        spark,
        [
            ("//a.example/1", html_quoting_template),
            ("//a.example/2", make_non_semantic_page("site", "other")),
        ],
    )
    assert actual == ["They greet you with\nWelcome to site\nand no more", "other"]


def test_preserves_article_in_duplicate_pages(spark):
    pages = [
        (f"//a.example/story?ref={n}", make_non_semantic_page("site", "The story"))
        for n in range(4)
    ]
    pages.append(("//a.example/z", make_non_semantic_page("site", "Other")))
    assert collect_main_texts(spark, pages) == ["The story"] * 4 + ["Other"]


def test_removes_template_from_many_exact_duplicates(spark, without_broadcast):
    pages = [
        (f"//a.example/story?ref={n}", make_non_semantic_page("site", "The story"))
        for n in range(300)
    ]
    pages.append(("//a.example/z", make_non_semantic_page("site", "Other")))
    assert collect_main_texts(spark, pages) == ["The story"] * 300 + ["Other"]


def test_preserves_article_and_removes_template_in_many_near_duplicates(spark):
    pages, expected = [], []

    def add_page(url: str, title: str, *paragraphs: str, advert: str = "") -> None:
        pages.append(
            (
                url,
                f"<title>{title}</title><aside>{advert}</aside>{make_non_semantic_page('site', *paragraphs)}",
            )
        )
        expected.append("\n".join(paragraphs))

    for n in range(300):
        add_page(
            f"//titled.example/story?ref={n}",
            "Story",
            *["Updated"] * (n % 2),
            "The story",
            f"Read {n} times",
        )
        add_page(
            f"//titled.example/tale/{n}",
            "Tale",
            generate_text(1),
            generate_text(2),
            generate_text(n + 10),
        )
        add_page(
            f"//alternating.example/{n:03}",
            f"Story {n % 2}",
            generate_text(n % 2),
            f"Read {n} times",
        )
        add_page(
            f"//adverts.example/story?ref={n}", "", "The story", advert=f"Offer {n}"
        )
        add_page(
            f"//untitled.example/story?ref={n}", "", generate_text(1), f"Read {n} times"
        )
        add_page(
            f"//one-title.example/story?ref={n}",
            "Site",
            generate_text(1),
            f"Read {n} times",
        )
    for host, title in {
        "titled": "Other",
        "adverts": "",
        "untitled": "",
        "one-title": "Site",
    }.items():
        add_page(f"//{host}.example/z", title, "Other")
    assert collect_main_texts(spark, pages) == expected


def test_preserves_article_when_host_has_only_near_duplicates(spark):
    html_pages = [
        f"<title>Story</title>{make_non_semantic_page('site', generate_text(1), f'Read {n} times')}"
        for n in range(100)
    ]
    assert all(
        generate_text(1) in text
        for text in collect_main_texts(
            spark, [("//a.example/story", html) for html in html_pages]
        )
    )


def test_removes_template_from_distinct_articles_with_same_title(spark):
    sections = [("a", "blog"), ("b", "news"), ("b", "shop")] * 20
    pages = [
        (
            f"//{host}.example/{section}/{n}",
            f"<title>{section}</title>{make_non_semantic_page(host, generate_text(n))}",
        )
        for n, (host, section) in enumerate(sections)
    ]
    assert collect_main_texts(spark, pages) == [generate_text(n) for n in range(60)]


def test_removes_lines_inside_article_tag_only_if_shared_by_all_compared_pages(spark):
    bodies = [[generate_text(n), *["A saying"] * (n < 4)] for n in range(7)]
    pages = [
        (f"//a.example/{n}", f"<article><p>{'<p>'.join(body)}<p>Tell a friend")
        for n, body in enumerate(bodies)
    ]
    assert collect_main_texts(spark, pages) == list(map("\n".join, bodies))


def test_handles_edge_case_rows(spark):
    long_article_lines = [generate_text(n, 8) for n in range(20_000)]
    page_rows = [
        (1, "//a.example/1", None),
        (2, "//a.example/2", ""),
        (None, "//a.example/3", make_non_semantic_page("site", "x")),
    ]
    page_rows += [(4, "//a.example/4", make_non_semantic_page("site", "y"))] * 2 + [
        (4, "no url at all", "plain")
    ]
    page_rows.append(
        (5, "//a.example/4", make_non_semantic_page("site", *long_article_lines))
    )
    pages_df = with_colliding_columns(
        create_small_dataframe(spark, page_rows, PAGE_SCHEMA)
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == [*pages_df.drop("html").columns, "text", "n_shared"]
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (4, "plain"),
        (4, "y"),
        (4, "y"),
        (5, "\n".join(long_article_lines)),
    ]
    assert rows(result_df, "page_id", "text") == expected


def test_job_extracts_exact_article_text_from_sample_pages(spark, medium):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>",
            html.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = rows(spark.read.parquet(f"{medium}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert rows(jobs.html_extraction(spark, medium).drop("n_shared")) == expected
