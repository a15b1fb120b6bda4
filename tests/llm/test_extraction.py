from __future__ import annotations

import re
from functools import cache
from html import unescape
from random import Random

import pytest

from cartwake.llm.extraction import longest_common_subsequence, extract_main_text
from cartwake.llm.jobs import read_corpus_table, report_main_texts
from cartwake.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    random_text,
    records,
    with_extra_columns,
)
from tests.support import settings


def extract_texts(spark, pages) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    df = create_literal_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    return [row["text"] for row in records(extract_main_text(df).orderBy("page_id"))]


def make_non_semantic_page(site: str, section: str, blocks: list[str]) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    lines = [
        f"Welcome to {site}",
        f"All about {section}",
        *blocks,
        "We use cookies",
        f"(c) {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize("seed", range(20))
def test_longest_common_subsequence_matches_reference(seed):
    rng = Random(seed)
    left, right = (
        [rng.randrange(5) for _ in range(rng.randrange(25))] for _ in range(2)
    )

    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(positions) == lcs_length(0, 0)
    assert positions == sorted(set(positions))
    assert all(left[pos] in right_iter for pos in positions)


def test_diffing_alone_removes_site_and_section_boilerplate(spark):
    rng, pages, expected = Random(1), [], []
    for site, section, num_pages in [
        ("big", "cars", 150),
        ("big", "food", 40),
        ("small", "cars", 2),
    ]:
        for n in range(num_pages):
            blocks = [random_text(rng, 12) for _ in range(3)]
            pages.append(
                (
                    f"http://{site}.org/{section}/{n}",
                    make_non_semantic_page(site, section, blocks),
                )
            )
            expected.append("\n\n".join(blocks))
    assert extract_texts(spark, pages) == expected


def test_preserves_article_when_adjacent_pages_are_exact_or_near_duplicates(spark):
    articles = [
        ["one", "two"],
        ["one", "two"],
        ["three"],
        ["four", "five"],
        ["four", "six"],
        ["end"],
    ]
    pages = [
        (f"http://a.org/{n}", make_non_semantic_page("a", "x", article))
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == ["\n\n".join(article) for article in articles]


def test_removes_boilerplate_from_long_runs_of_duplicates(spark):
    pages, expected = [], []
    for n in range(150):
        pages += [
            (f"http://a.org/1/{n}", make_non_semantic_page("a", "x", ["sibling"])),
            (
                "http://a.org/2",
                make_non_semantic_page("a", "x", ["script"]) + f"<script>{n}</script>",
            ),
            (
                f"http://a.org/3/{n}",
                f"<nav>{n}</nav>" * (n % 3) + make_non_semantic_page("a", "x", ["nav"]),
            ),
        ]
        expected += ["sibling", "script", "nav"]
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_partition_conf):
        actual = extract_texts(spark, pages)
    assert (
        sum(
            text == expected_text
            for text, expected_text in zip(actual, expected, strict=True)
        )
        == 450
    )


def test_neighbour_search_skips_all_pages_quoting_the_article(spark):
    articles = [
        ["post"] if n in (70, 90) else ["post", f"reply {n}"] for n in range(160)
    ]
    articles.append(["other"])
    pages = [
        (f"http://a.org/{n:03}", make_non_semantic_page("a", "x", article))
        for n, article in enumerate(articles)
    ]
    actual = extract_texts(spark, pages)
    assert (actual[70], actual[90], len(actual)) == ("post", "post", 161)


def test_uses_markup_for_pages_without_neighbours(spark):
    cases = {
        "<title>t</title><p>a &amp;\n <b>b</b>c<br>&#233;&lt;i&gt;<p> 1 < 2 ": "a & bc é<i>\n\n1 < 2",
        '<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes': "yes",
        "<header><h1>site</h1></header><article><header><h1>title</h1></header>body": "title\n\nbody",
        "<nav>menu</nav><p>text</p><aside>side</aside><form><p>name</form><footer>end": "text",
        '<article><p>text<div class="ad-slot">buy</div><p>more<div id=comments><article>hi': "text\n\nmore",
        '<body class="sidebar"><div class="has-sidebar"><p>text<p hidden>no</div>': "text",
        '<ul><li><a href="/">home</a><li><a href="/x">x</a></ul><p>see <a href=/>this</a>': "see this",
        f"<article>teaser</article><div>{'long ' * 20}</div>": "teaser\n\n"
        + "long " * 19
        + "long",
        "<form><div>login</div><main><p>text</main></form>": "text",
        "</div></p><p>open <b>never closed <a href='": "open never closed",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<div>" * 20_000 + "<p>x" * 20_000: "\n\n".join("x" * 20_000),
    }
    assert extract_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )


def test_handles_edge_cases(spark):
    page = make_non_semantic_page("a", "x", ["own"])
    pages = [("http://a.org/1", page)] * 2 + [
        ("http://a.org/1", make_non_semantic_page("a", "x", ["other"]))
    ]
    pages += [("http://a.org/2", None), ("http://a.org/3", ""), (None, None)]
    assert extract_texts(spark, pages) == ["own", "own", "other", "", "", ""]
    assert extract_texts(spark, []) == []
    extra_columns = ("host", "path", "digest", "template")
    df = with_extra_columns(
        create_literal_df(spark, pages, "url STRING, html STRING"),
        *extra_columns,
        "text",
    )
    assert_extra_columns_preserved(records(extract_main_text(df)), *extra_columns)


def test_report_matches_article_text_in_sample_data(spark, sample):
    expected = {}
    for page in records(read_corpus_table(spark, sample, "pages")):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    rows = records(report_main_texts(spark, sample))
    assert {row["page_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
