"""Test main-text extraction on synthetic pages with and without semantic markup."""

import html
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_sorted_by_id, generate_prose
from tests.support import read_rows
from wallchart.llm import queries
from wallchart.llm.pages.dom import parse_page
from wallchart.llm.pages.main_text import (
    DensityStats,
    composite_density,
    extract_main_text,
    main_text,
    measure_densities,
)

BLOCKS = [
    "A headline",
    generate_prose(1, 40),
    "Short.",
    generate_prose(2, 45),
    generate_prose(3, 30),
    generate_prose(4, 35),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, SECOND = (
    "".join(f"<p>{block}</p>" for block in part) for part in (BLOCKS[1:4], BLOCKS[4:])
)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(8))
    + "</ul>"
)
FILLER_HTML = "".join(
    f"<div><p>{generate_prose(20 + number, 47)}</p></div>" for number in range(8)
)
ARTICLE_HTML = HEADLINE + FIRST + SECOND
SECTIONS = f"{HEADLINE}<section id=side-effects>{FIRST}</section><section id=related-work>{SECOND}</section>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}</article></main><aside>{FILLER_HTML}</aside>",
    "no hints": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS}</div></div><div>© Us <a href=/>Terms</a></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> and more</table>",
    "two parts": f"{LINKS}<div>{HEADLINE}{FIRST}</div><div>{LINKS}</div><div>{SECOND}</div>",
    "headline apart": f"{LINKS}<div>{HEADLINE}<div>{FIRST}{SECOND}</div></div>",
    "longer comments": f"<div class='post has-comments'>{ARTICLE_HTML}</div><section id='userComments'>{FILLER_HTML}</section>",
    "unnamed longer comments": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>{FILLER_HTML}</div>",
    "comments as a list": f"{LINKS}<article>{ARTICLE_HTML}</article><ol>{FILLER_HTML.replace('div', 'li')}</ol>",
    "unnamed advert inside": f"{LINKS}<div>{HEADLINE}{FIRST}<div><a href=/buy>Buy this now</a></div>{SECOND}</div>",
    "furniture inside": (
        f"<article><header>{HEADLINE}<p>By somebody</p></header>{FIRST}<div class='ad-slot'>Buy now</div>{LINKS}"
        f"<form><label>Join</label><input></form><p hidden>Unseen{SECOND}<footer>Share</footer></article>"
    ),
    "wrapped in a form": f"<form>{LINKS}<div class='sidebar-layout'>{ARTICLE_HTML}</div></form><p role=alert>{generate_prose(9, 30)}",
    "unnamed notice": f"<div><p>{generate_prose(8, 30)}</p></div>{LINKS}<div>{ARTICLE_HTML}</div><div>{generate_prose(9, 25)}</div>",
    "open for comments": f"{LINKS}<article class='post comments-open'>{ARTICLE_HTML}</article><div>© Us, rights kept</div>",
    "beside a sidebar": f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article><aside>{FILLER_HTML}</aside></div>",
    "article in a form": f"<form>{LINKS}<article>{ARTICLE_HTML}</article><footer>{generate_prose(9, 30)}</footer></form>",
    "misnamed wrapper": f"<div class=sidebar>{LINKS}<div>{ARTICLE_HTML}</div></div>",
    "telling sections": f"{LINKS}<article>{SECTIONS}</article>",
    "telling sections in a box": f"{LINKS}<div>{SECTIONS}</div>",
    "inline adverts": (
        f"<article>{HEADLINE}<span class=advert>Buy</span>{FIRST[:-4]} <ins class='ad'>now</ins></p>{SECOND}</article>"
    ),
    "comments inside": f"{LINKS}<article>{ARTICLE_HTML}<section id=comments>{FILLER_HTML}</section></article>",
    "boxed paragraphs": f"<div>{ARTICLE_HTML.replace('<p>', '<div><p>').replace('</p>', '</div>')}</div><ol>{FILLER_HTML}</ol>",
    "no container": f"<title>Title</title>{ARTICLE_HTML}<script>var end = '</p>';</script>",
}


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, heading):
    page = f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page.replace("h1>", f"{heading}>")).split("\n") == BLOCKS


@pytest.mark.parametrize("count", [2, 8, 50, 500])
@pytest.mark.parametrize(
    "post",
    ["<div><p>{}</p></div>", "<li>{}", "<div><h4>A reader</h4><p>{0}<p>{0}</div>"],
)
@pytest.mark.parametrize(
    "page", ["<article>{}</article><div>{}</div>", "<main><div>{}</div>{}</main>"]
)
def test_excludes_comment_thread_of_any_length(page, post, count):
    thread = "".join(
        post.format(generate_prose(20 + number, 20 + number % 70))
        for number in range(count)
    )
    assert (
        main_text(
            LINKS + page.format(ARTICLE_HTML.replace("h1>", "h2>"), thread)
        ).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("count", [2, 8, 500])
@pytest.mark.parametrize(
    "post",
    ["<div><p>{}</p></div>", "<li>{}", "<article><h4>A reader</h4><p>{}</article>"],
)
@pytest.mark.parametrize(
    "thread",
    [
        "<h3>Comments</h3>{}",
        "<section><h2>Replies (8)</h2>{}</section>",
        "<h2>8 responses to “It”</h2><ol>{}</ol>",
    ],
)
def test_excludes_comment_thread_with_heading_inside_article(thread, post, count):
    posts = "".join(
        post.format(generate_prose(20 + number, 20 + number % 70))
        for number in range(count)
    )
    assert (
        main_text(
            f"{LINKS}<article>{ARTICLE_HTML}{thread.format(posts)}</article>"
        ).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    "ending",
    [
        "<h2>Comments</h2><p>{0}</p><p>{1}</p>",
        "<h2>Comments</h2><ul><li>{0}</li><li>{1}</li></ul><h2>Strings</h2><p>{0}</p>",
        "<h2>3 responses to the flood</h2><ul><li>{0}</li><li>{1}</li></ul>",
    ],
)
def test_keeps_article_section_with_comment_like_heading(ending):
    ending = ending.format(generate_prose(5, 30), generate_prose(6, 30))
    expected = [*BLOCKS, *filter(None, re.split("<.*?>", ending))]
    assert (
        main_text(f"{LINKS}<article>{ARTICLE_HTML}{ending}</article>").split("\n")
        == expected
    )


@pytest.mark.parametrize("seed", range(40))
def test_densest_subtree_matches_brute_force(seed):
    rng = random.Random(seed)

    def generate_tree(depth):
        """Return a list of subtrees, or a paragraph as a tuple of plain and link character counts."""
        if depth == 0 or rng.random() < 0.3:
            return rng.randint(2, 300), rng.choice([0, 0, rng.randint(1, 60)])
        return [generate_tree(depth - 1) for _ in range(rng.randint(1, 4))]

    def render_html(tree):
        if isinstance(tree, list):
            return f"<div>{''.join(map(render_html, tree))}</div>"
        return (
            f"<p>{'x' * tree[0]}{f'<a href=/>{'y' * tree[1]}</a>' * bool(tree[1])}</p>"
        )

    def compute_density(tree):
        markup = render_html(tree)
        plain_chars = markup.count("x")
        link_chars = markup.count("y")
        links = markup.count("<a")
        chars = plain_chars + link_chars
        tags = max(markup.count("</") - 1, 1)
        page_link_ratio = max(page.count("y"), 1) / (page.count("x") + page.count("y"))
        inverse_link_ratio = max(chars / max(link_chars, 1) * tags / max(links, 1), 2)
        return (
            chars
            / tags
            * math.log(
                inverse_link_ratio,
                math.log(
                    chars / plain_chars * link_chars + page_link_ratio * chars + math.e
                ),
            )
        )

    def list_containers(tree):
        return (
            [
                tree,
                *(container for child in tree for container in list_containers(child)),
            ]
            if isinstance(tree, list)
            else []
        )

    body = [generate_tree(3) for _ in range(3)]
    page = "".join(map(render_html, body))
    expected_subtree = max(
        list_containers(body),
        key=lambda container: sum(map(compute_density, container)),
    )
    nodes = parse_page(page)
    stats = measure_densities(nodes, posts=set())
    densest_stats = stats[stats[nodes[0]].densest]
    assert densest_stats.density_sum == pytest.approx(
        sum(map(compute_density, expected_subtree))
    )
    assert densest_stats.chars == len(
        re.sub("<.*?>", "", render_html(expected_subtree))
    )


def test_parses_list_after_many_unclosed_tags_in_linear_time():
    start_time = time.perf_counter()
    assert (
        main_text("<ul><li><ul>" + "<b>" * 40_000 + "<li>x</li>" * 20_000).count("x")
        == 20_000
    )
    assert time.perf_counter() - start_time < 10


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&copy; <a href=x>link</a> </p>",
            "a bc &lt; é© link",
        ),
        (
            "<div><p><b>one<br><p>two</b></i><!-- not this --><p>cut off",
            "one\ntwo\ncut off",
        ),
        (
            "<div>one<br>two<ul><li>three<li>four</ul>five</div>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        ("plain words", "plain words"),
        (f"<nav>{LINKS}</nav><div class=ad>Buy</div><article></article>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>a &#" + "9" * 5000 + "; <![odd]> b", "a � b"),
        (
            '<p title="a > b">1 < 2 <svg/>ok<script>"<p>no"</SCRIPT > <a href="/cut',
            "1 < 2 ok",
        ),
        ("kept" + "<!--" * 200_000, "kept"),
        ("kept" + "<a " * 200_000, "kept"),
    ],
    ids=range(10),
)
def test_handles_edge_case_markup(markup, expected):
    assert main_text(markup) == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^<>]*>", "".join(LAYOUTS.values())),
                *"<>&![-x ",
                "<svg>",
                "</h2>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in main_text("".join(fragments)).splitlines()
    )


def test_composite_density_matches_hand_computed_value():
    node = DensityStats(chars=100, link_chars=20, tags=4, links=1)
    body = DensityStats(chars=400, link_chars=100)
    assert composite_density(node, body) == pytest.approx(
        25 * math.log(5 * 4, math.log(25 + 25 + math.e))
    )


def test_null_empty_and_very_long_pages(spark):
    blocks = [generate_prose(seed, 20) for seed in range(5000)]
    pages = spark.createDataFrame(
        list(enumerate([None, "", "<p>".join(["<div>", *blocks])])),
        "id int, html string",
    )
    assert [row.text for row in collect_sorted_by_id(extract_main_text(pages))] == [
        "",
        "",
        "\n".join(blocks),
    ]


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    pages = sorted(read_rows(sample_dir, "pages"), key=lambda page: page.page_id)
    for page, row in zip(
        pages, collect_sorted_by_id(queries.page_texts(spark, sample_dir)), strict=True
    ):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        assert tuple(row) == (page.page_id, page.url, text, len(text))
