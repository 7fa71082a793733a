import html
import re
from contextlib import nullcontext
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm import plans
from clickflow.llm.html_containers import ScoredPage
from clickflow.llm.html_extraction import (
    MAX_LISTED_PATHS,
    extract_main_text,
    vote_on_paths,
)
from clickflow.sources.frames import read_dataset, create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)
from tests.support import large_scale_plans, collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
LONG_PARAGRAPH = "A sentence of some length, as articles have them. " * 4 + "End."
LINKS = "".join(f'<li><a href="/{k}">Section {k}</a>' for k in range(5))


def own_text(page):
    scored_page = ScoredPage(page)
    return scored_page.text(scored_page.best_path())


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "plain &lt;b&gt; &amp;amp; &#233;&#x41;&nbsp; \n text",
            ["plain <b> &amp; éA text"],
        ),
        (
            "<p>a<b>b</b> <i>c<br>d<p>e < f<ul><li>g<li>h</ul>i",
            ["ab c d", "e < f", "g", "h", "i"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p</style><!--<p>x--><p t="a>b">y',
            ["y"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></span>", ["a", "b", "c"]),
        (
            f"<nav>{LONG_PARAGRAPH}</nav><header>{LONG_PARAGRAPH}</header><footer>{LONG_PARAGRAPH}</footer>",
            [],
        ),
        (
            f"<div class=cookie-notice>{LONG_PARAGRAPH}</div><article><header><h1>T</h1><p>by X</header>"
            f"<p>a<span class=ad>buy</span><div id=adSlot3>{LONG_PARAGRAPH}</div><aside>{LONG_PARAGRAPH}</aside>"
            f"<p hidden>x<p><a href=/b>b</a><form><p>{LONG_PARAGRAPH}<button>Go</button></form>"
            f"<ul>{LINKS}</ul><section id=comments><article>{LONG_PARAGRAPH}</article></section></article>",
            ["T", "a", "b"],
        ),
        (
            f"<form><div class=content-sidebar-wrap><div class='post tag-ads'><h1>T</h1>"
            f"<div class=body><p>{LONG_PARAGRAPH}</div></div><div class=sidebar>x</div></div></form>",
            ["T", LONG_PARAGRAPH],
        ),
        (
            f"<div>top</div><article><section><p>{LONG_PARAGRAPH}</section><section><p>b</section></article>",
            [LONG_PARAGRAPH, "b"],
        ),
        (
            f"<div class=sidebar-layout><div class=k><h1>T</h1><p>{LONG_PARAGRAPH}</div>"
            f"<div class=comments><p>{LONG_PARAGRAPH * 9}</div></div>",
            ["T", LONG_PARAGRAPH],
        ),
        (
            f"<table><tr><td><ul>{LINKS}</ul><td>{LONG_PARAGRAPH}<br>a<br> <br>b<tr><td>(c) us</table>",
            [f"{LONG_PARAGRAPH} a", "b"],
        ),
        ("<div class=banner><h1>Site</h1>Motto</div><article></article>", []),
        (
            f"<p>top</p><app-post><h1>T</h1><div><p>{LONG_PARAGRAPH}</div></app-post>",
            ["T", LONG_PARAGRAPH],
        ),
        (
            f"<ul><li><h1>T</h1><section><p>{LONG_PARAGRAPH}</section></ul>",
            ["T", LONG_PARAGRAPH],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>a</p>" + "<b c='" * 20_000, ["a"]),
    ],
    ids=range(15),
)
def test_extracts_main_text_from_single_page(page, blocks):
    assert own_text(page) == "\n\n".join(blocks)


FRAGMENTS = """
    <p> </p> <div> </div> <li> <td> <tr> <a <a/href=x> </a> <nav> <!-- --> > x &# <main>
    <h1>x</h1> <header> <article> <x-y> <div>xxxxxxxx</div>
"""


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS.split() + [" "])).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(page):
    text = own_text(page)
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def render_site_page(page_id, article, boilerplate):
    """Render a page whose class names do not identify the main content."""
    return (
        f'<div class="w{page_id} c"><div class="k post-{page_id}" id="n{page_id}x{page_id}"><p>{article}</div>'
        f'<div class="z"><p>{boilerplate}</div></div>'
    )


def generate_site_pages():
    """Generate (page_id, url, html, expected text) rows."""

    def generate_line(seed, n_words):
        return generate_text(Random(seed), n_words).replace("\n", " ")

    rows = []
    for k in range(12):
        article = generate_line(k, 5 if k < 3 else 200)
        boilerplate = generate_line(-k, 300 if k < 3 else 5)
        url = (
            f"HTTP://www.News.example.org:80/{k}"
            if k % 2
            else f"https://news.example.org/{k}"
        )
        rows.append((k, url, render_site_page(k, article, boilerplate), article))
    for k in range(12, 16):
        page = f"<main><p>{generate_line(k, 90)}</main><div>other template</div>"
        rows.append((k, "https://news.example.org/b", page, generate_line(k, 90)))
    long_text = generate_line(99, 40_000)
    return rows + [
        rows[0],
        (16, "https://news.example.org/c", render_site_page(1, "", "only chatter"), ""),
        (
            17,
            "https://news.example.org/d",
            "<section>one of a kind</section>",
            "one of a kind",
        ),
        (
            18,
            "https://other.example.org/",
            render_site_page(1, "teaser", long_text),
            long_text,
        ),
        (None, None, "<p>no address", "no address"),
        (19, "not a url", None, ""),
        (20, "https://news.example.org/e", "", ""),
    ]


def test_host_consensus_overrides_page_scores_and_handles_edge_cases(spark):
    pages = create_small_dataframe(
        spark, generate_site_pages(), SCHEMA + ", expected string"
    )
    assert collect_sorted_rows(vote_on_paths(pages)) == [
        ("news.example.org", "body>div.c.w>div.k.post", 9),
        ("news.example.org", "body>main", 4),
    ]
    assert own_text(generate_site_pages()[0][2]) != generate_site_pages()[0][3]
    with large_scale_plans(spark):
        result = extract_main_text(
            add_conflicting_columns(pages, "text", "host")
        ).collect()
    assert len(result) == len(generate_site_pages())
    assert [row.text for row in result] == [row.expected for row in result]
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("sized_plans", [nullcontext, large_scale_plans])
def test_consensus_applies_to_every_template_when_host_exceeds_path_limit(
    spark, sized_plans
):
    rows = generate_site_pages()
    for template_id in range(1, 3 * MAX_LISTED_PATHS):
        for article, boilerplate in [
            (LONG_PARAGRAPH, "hi"),
            (f"{LONG_PARAGRAPH} More.", "hi"),
            ("short", LONG_PARAGRAPH),
        ]:
            page = f"<div class={'t' * template_id}>{render_site_page(0, article, boilerplate)}</div>"
            rows.append(
                (100 + len(rows), "https://news.example.org/blog", page, article)
            )
    pages = create_small_dataframe(spark, rows, SCHEMA + ", expected string")
    with sized_plans(spark):
        result = extract_main_text(
            add_conflicting_columns(pages, "page", "votes", "count", "host")
        ).collect()
    assert len(result) == len(rows)
    assert [row.text for row in result] == [row.expected for row in result]
    assert all(row.by_consensus for row in result if row.expected == "short")
    assert_conflicting_columns_preserved(result)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    html_by_page_id = {
        row.page_id: row.html
        for row in read_dataset(spark, sample_dir, "pages").collect()
    }
    for row in plans.page_main_text(spark, sample_dir).collect():
        article = re.search(
            "<article>(.*)</article>", html_by_page_id.pop(row.page_id), re.S
        )[1]
        blocks = [
            html.unescape(re.sub("<.*?>", "", part)).split()
            for part in article.split("<p>")
        ]
        assert row.text == "\n\n".join(" ".join(words) for words in blocks if words)
        assert row.n_chars == len(row.text)
    assert not html_by_page_id


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_small_dataframe(spark, [], SCHEMA)).collect() == []
