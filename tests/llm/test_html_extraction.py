"""Tests for HTML main-text extraction. The pages and sites are synthetic."""

import html
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskgrove.llm import queries
from riskgrove.llm.alignment import longest_common_subsequence
from riskgrove.llm.html_extraction import extract_main_text
from riskgrove.llm.html_lines import extract_page_lines
from riskgrove.llm.ranges import with_neighbours
from riskgrove.sources.tables import create_local_df
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = "url string, html string, expected string"
lines_strategy = st.lists(st.integers(0, 4), max_size=14)


def make_non_semantic_page(section: str, content: str) -> str:
    """Build a page with no semantic markup to identify its main content."""
    blocks = [
        "Acme Daily",
        f"All about {section}",
        content,
        "Printed on recycled pixels",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def assert_extracts(spark, pages: list[tuple]) -> list:
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, PAGES_SCHEMA), "text", "host", "digest"
    )
    rows = extract_main_text(pages_df).collect()
    assert_same_rows(
        [(row.url, row.text) for row in rows], [(url, text) for url, _, text in pages]
    )
    assert preserves_conflicting_columns(rows)
    return rows


@given(lines_strategy, lines_strategy)
def test_alignment_is_a_longest_common_subsequence(first, second):
    lengths = [0] * (len(second) + 1)
    for first_value in first:
        prev_lengths, lengths = lengths, [0]
        for j, second_value in enumerate(second):
            lengths.append(
                max(
                    lengths[-1],
                    prev_lengths[j + 1],
                    prev_lengths[j] + (first_value == second_value),
                )
            )
    indices = longest_common_subsequence(first, second)
    second_iter = iter(second)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(first[i] in second_iter for i in indices)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c --><p>x',
            ["x"],
        ),
        (
            "<p> a\n &amp;amp;&nbsp;<b>b</b>c <p>1 < 2<br>&#233;&lt;i&gt;",
            ["a &amp; bc", "1 < 2", "é<i>"],
        ),
        ('<p title="a>b">x<img alt=it\'s>y</i></p></div>z<a href="', ["xy", "z"]),
        (
            '<p class="ad">buy<p>story<ul><li id=shareBar>post<li>item</ul>',
            ["story", "item"],
        ),
        (
            "<nav>m</nav><form>f</form><div hidden>h</div><div class='load has-sidebar'>x",
            ["x"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>By me</header>",
            ["Title"],
        ),
        ("<section id=comments><article>First!</article></section>", []),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div>See <a href=/y>it</a>",
            ["See it"],
        ),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(9),
)
def test_extracts_lines_from_messy_html(markup, lines):
    assert [line.text for line in extract_page_lines(markup)] == lines


def test_removes_boilerplate_shared_with_neighbouring_pages(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sections = ["cars"] * 3 + ["food"] * 14 + ["maps"] * 3
    pages = [
        (
            f"http://a.test/{section}/{i}",
            make_non_semantic_page(section, prose(i, 9)),
            prose(i, 9),
        )
        for i, section in enumerate(sections)
    ]
    unfiltered_text = "Acme Daily\nAll about cars\nNews\nPrinted on recycled pixels"
    rows = assert_extracts(
        spark,
        [
            *pages,
            (
                "http://b.test/cars/1",
                make_non_semantic_page("cars", "News"),
                unfiltered_text,
            ),
        ],
    )
    assert sorted(row.n_shared_lines for row in rows) == [0] + [3] * 20


def test_removes_article_text_only_if_shared_by_all_neighbours(spark):
    def make_page(host: str, i: int, last_line: str, is_retained: bool) -> tuple:
        markup = (
            f"<div>Offer {i}</div><article><p>{prose(i, 30)}<p>{last_line}</article>"
        )
        return (
            f"http://{host}/{i}",
            markup,
            prose(i, 30) + f"\n{last_line}" * is_retained,
        )

    pages = [
        make_page("a.test", i, "Please subscribe", not 2 <= i < 5) for i in range(7)
    ]
    assert_extracts(
        spark,
        pages + [make_page("b.test", i, f"Quote {i // 3}", True) for i in range(7)],
    )


def test_handles_edge_case_pages(spark):
    content = prose(1, 200)
    other_content = prose(2, 200)
    many_lines = [prose(i, 5) + str(i) for i in range(9000)]
    duplicate_page = ("http://a.test/1", make_non_semantic_page("x", content), content)
    assert_extracts(
        spark,
        [
            duplicate_page,
            duplicate_page,
            (
                "http://A.test/1?print",
                make_non_semantic_page("x", f"{content}<br>Note"),
                f"{content}\nNote",
            ),
            (
                "http://a.test/2",
                make_non_semantic_page("x", other_content),
                other_content,
            ),
            (
                "http://a.test/3",
                make_non_semantic_page("x", "<br>".join(many_lines)),
                "\n".join(many_lines),
            ),
            ("http://a.test/4", None, ""),
            ("http://a.test/5", "", ""),
            (None, "<p>same<p>one thing", "same\none thing"),
            ("nonsense", "<p>same<p>another", "same\nanother"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_extracts(spark, [])


def test_neighbours_are_independent_of_range_boundaries(spark):
    range_ids = [0] * 7 + [1] + [2] * 3 + [5] * 9
    ranged_df = create_local_df(
        spark,
        [(i // 17, i, r) for i, r in enumerate(range_ids)],
        "g int, i int, range int",
    )
    neighbours_df = with_neighbours(ranged_df, "g", ["i"], "i", 2).select(
        "i", "neighbours"
    )
    expected = [
        [j for j in (i - 1, i + 1, i - 2, i + 2) if j < 20 and j // 17 == i // 17]
        for i in range(20)
    ]
    assert_same_rows(neighbours_df, enumerate(expected))


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page in pd.read_parquet(f"{sample_tables}/pages.parquet").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        queries.main_texts(spark, sample_tables).drop("n_shared_lines"), expected
    )
