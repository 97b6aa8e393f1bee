"""Tests for HTML parsing, tree matching and article extraction. All pages and URLs are synthetic."""

from __future__ import annotations

import html
import random
import re
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.dom import match_trees, parse_html, slot_paths
from shelfcast.llm.wrappers import extract_articles
from tests.llm.samples import prose, read_sample_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def line(seed: object, n_words: int) -> str:
    return " ".join(prose(seed, n_words).split())


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p><b>one<br>two<p>th<i>ree</i> &amp;amp;&nbsp;\n&#x1F600;</div>",
            ["one two", "three &amp; 😀"],
        ),
        ("a<br> <br>b<hr>c < d", ["a", "b", "c < d"]),
        (
            "<title>no</title><SCRIPT>x='</p><p>no'</script ><!-- <p>no --><style>p{}</style>yes<script>no",
            ["yes"],
        ),
        (
            "<p title='a>b'>yes <span class=ad>no</span><button>no</button>too<div hidden><p>no</div>end",
            ["yes too", "end"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("<div>x" * 3000, ["x"] * 3000),
    ],
    ids=["unclosed", "breaks", "raw text", "hidden", "lists", "deep"],
)
def test_extracts_visible_text_blocks(page, blocks):
    assert [block.text for block in parse_html(page)[1]] == blocks


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'= x&#;",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<li>",
                "<svg>",
                "</body>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_parses_and_matches_itself(fragments):
    layout, blocks = parse_html("".join(fragments))
    paths = list(slot_paths(layout, match_trees(layout, layout)[1]))
    assert {block.leaf for block in blocks} == set(range(len(paths)))


def test_inserted_element_does_not_shift_subsequent_slots():
    template = parse_html("<div><h1>a</h1><p>b</p><p>c</p></div><div>d</div>")[0]
    variant = parse_html(
        "<div><ul><li>new</ul></div><div><h1>a</h1><p>b</p></div><div>d</div>"
    )[0]
    n_matched, matching = match_trees(variant, template)
    assert n_matched == 8
    assert list(slot_paths(variant, matching))[1:] == list(
        slot_paths(template, match_trees(template, template)[1])
    )


def naive_tree_matching(left: tuple, right: tuple) -> tuple[int, dict]:
    """Run simple tree matching, storing the full matching in each DP cell. Assumes layout nodes are unnamed."""
    row = [(1, {})] * (len(right) - 1)
    for i, left_child in enumerate(left[2:]):
        prev_row, row = row, [(1, {})]
        for j, right_child in enumerate(right[2:]):
            score, child_matching = (
                naive_tree_matching(left_child, right_child)
                if left_child[0] == right_child[0]
                else (0, {})
            )
            candidate = (
                prev_row[j][0] + score,
                prev_row[j][1] | {i: (j, child_matching)},
            )
            row.append(
                max(prev_row[j + 1], row[j], candidate, key=lambda cell: cell[0])
            )
    return row[-1]


@pytest.mark.parametrize(
    "widths",
    [(0, 70), (70, 0), (9, 12), (64, 63), (65, 64), (200, 20), (20, 200), (128, 150)],
)
def test_tree_matching_agrees_with_naive_reference_for_narrow_and_wide_trees(widths):
    rng = random.Random(str(widths))

    def make_tree(width: int, depth: int) -> tuple:
        return (
            rng.choice(["div", "p"]),
            "",
            *(make_tree(rng.randint(0, depth), depth - 1) for _ in range(width)),
        )

    left, right = (make_tree(width, 3) for width in widths)
    assert match_trees(left, right) == naive_tree_matching(left, right)
    assert match_trees(left, left) == naive_tree_matching(left, left)


def make_striped_table(n_rows: int) -> str:
    """Build an HTML table with alternating row classes so that adjacent rows are not collapsed."""
    return (
        "<table>"
        + "".join(
            f"<tr class={'odd' if n % 2 else 'even'}><td>row {n}" for n in range(n_rows)
        )
        + "</table>"
    )


def test_matching_long_tables_avoids_quadratic_memory():
    longer, shorter = (
        parse_html(make_striped_table(n_rows))[0] for n_rows in (401, 400)
    )
    tracemalloc.start()
    try:
        n_matched, _ = match_trees(longer, shorter)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_matched == 2 + 3 * 400
    assert peak_bytes < 4 << 20


def test_long_table_boilerplate_is_not_duplicated_per_row_in_shuffle(
    spark, configure, plans
):
    configure({"spark.shelfcast.maxBroadcastBytes": 0})
    articles = [line(n, 20) for n in range(7)]
    rows = [
        (
            n,
            "https://tables.example.org/",
            f"<article><p>{text}</p>{make_striped_table(3000) * (n < 3)}</article>",
        )
        for n, text in enumerate(articles)
    ]
    actual = sorted(
        extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    )
    assert [row.text for row in actual] == articles
    assert plans.task_total("Shuffle Write Metrics", "Shuffle Bytes Written") < 4 << 20


def bare_page(n: int, title: str, paragraphs: list[str]) -> str:
    """Build a page with no semantic tags or class names, where the longest text block is boilerplate."""
    menu = "".join(
        f'<li><a href="/{k}">{line(f"menu {n} {k}", 2)}</a>' for k in range(3 + n % 3)
    )
    first, *rest = (f"<p>{text}</p>" for text in paragraphs)
    return (
        f'<div class="a"><ul>{menu}</ul></div>{f"<div class=z>{line(-n, 5)}</div>" * (n % 2)}'
        f'<div class="b"><div class="c"><h1>{title}</h1>{first}<p>Please tell your friends.</p>{"".join(rest)}</div>'
        f'<div class="d">{line(f"offer {n}", 8)}</div></div><div class="e"><p>{line("small print", 400)}</p></div>'
    )


def marked_page(n: int, title: str, paragraphs: list[str]) -> str:
    comments = "".join(
        f'<article id="comment-{k}"><p>{line(f"reader {n} {k}", 90)}</p></article>'
        for k in range(4)
    )
    return (
        '<body class="no-ads"><header><h1>Site</h1></header><div id="cookieNotice">We use cookies.</div>'
        f'<div class="page has-sidebar"><main><article class="tag-social"><header><h1>{title}</h1></header>'
        f'<p>{paragraphs[0]}<div class="advert">{line(-n, 9)}</div>'
        f'<blockquote>{"</blockquote><p>".join(paragraphs[1:])}'
        f'<form><label>Your address</label></form><section class="comments">{comments}</section></article></main>'
        f"<aside>{line(f'side {n}', 70)}</aside></div><footer>{line(f'foot {n}', 9)}</footer>"
    )


def table_page(n: int, title: str, paragraphs: list[str]) -> str:
    """Build a table-layout page whose reader comments are longer than the article and have no identifying markup."""
    replies = "".join(
        f"<div><b>Reader {k}</b><p>{line(f'reply {n} {k}', 50)}</p></div>"
        for k in range(3)
    )
    return (
        f'<table><tr><td><a href="/">Home</a> <a href="/{n}">Next</a><td><div><header><h1>{title}</h1></header>'
        f'<div class="post-body share-on"><p>{"<p>".join(paragraphs)}</div></div><div>{replies}</div></table>'
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_separates_articles_from_boilerplate_with_and_without_semantic_markup(
    spark, configure, plans, broadcast_bytes
):
    configure({"spark.shelfcast.maxBroadcastBytes": broadcast_bytes})
    sites = (
        [("bare", bare_page)] * 12
        + [("marked", marked_page)] * 5
        + [("single", marked_page)]
    )
    sites += [("table", table_page)] * 4
    articles = [
        [line(f"{n} {k}", 30 if k else 4) for k in range(3 + n % 3)]
        for n in range(len(sites))
    ]
    articles[0][1:], articles[1][1], articles[2][1] = (
        ["Short."],
        "A line in two articles.",
        "A line in two articles.",
    )
    rows = [
        (
            n,
            f"https://{host.upper() if n % 2 else host}.example.org/{n}",
            build_page(n, articles[n][0], articles[n][1:]),
        )
        for n, (host, build_page) in enumerate(sites)
    ]
    actual = sorted(
        extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    )
    assert [row.text.split("\n") for row in actual] == articles
    plans.assert_scalable()


def test_job_extracts_article_element_from_each_sample_page(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert sorted(
        map(tuple, jobs.page_articles(spark, sample_dir).collect())
    ) == sorted((*row, len(row[2])) for row in expected)


def test_handles_edge_case_pages_and_duplicate_articles(spark):
    long_page_lines = [line(n, 6) for n in range(20_000)]
    long_page = "".join(
        f"<{'p' if n % 2 else 'h2'}>{text}" for n, text in enumerate(long_page_lines)
    )
    duplicate_html = "<h1>Same</h1><p>Same again</p>"
    cases = [
        (1, "https://odd.example.org/", None, ""),
        (2, None, "", ""),
        (None, "not an address", "plain text", "plain text"),
        (3, None, "<nav><a href=/>only a menu</a></nav>", ""),
        (4, "https://long.example.org/", long_page, "\n".join(long_page_lines)),
        *[(5, "https://copies.example.org/", duplicate_html, "Same\nSame again")] * 2,
        *(
            (
                6 + n,
                "https://copies.example.org/",
                f"<div class=ad>{n}</div>{duplicate_html}",
                "Same\nSame again",
            )
            for n in range(4)
        ),
    ]
    actual = extract_articles(
        with_conflicting_columns(
            spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
        )
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
