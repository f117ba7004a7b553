"""Tests for template inference and text extraction. All pages are synthetic, and many are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint
from pumpcast.llm.markup import Page
from pumpcast.llm.queries import page_texts
from pumpcast.llm.slots import main_text
from pumpcast.llm.templates import infer_templates, extract_main_text, place_classes
from tests.llm.corpus import make_df, generate_text, read_sample
from tests.llm.sites import STYLES, site

SCHEMA = "page_id bigint, url string, html string"
ONE = generate_text(1, 30)
TWO = generate_text(2, 25)
OTHER = generate_text(3, 60)
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
STORY_TEXT = f"Title\n{ONE}\n{TWO}"
LINKS = '<ul><li><a href="/a">First page</a><li><a href="/b">Second page</a></ul>'
FRAGMENTS = '<p> </p> <div> </div> <article> <h1> <a\thref> </a> <nav> <td> <li> < <!-- x comments &# "'.split(
    " "
)


@pytest.mark.parametrize(
    "markup",
    [
        STORY,
        f"<header><h1>Site</h1>{LINKS}</header><main>{STORY}</main><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
        f'<div class="cookie-notice">{OTHER}</div><div id="c">{STORY}</div><div id="comments"><p>{OTHER}</div>',
        f"<div class=x1>{LINKS}</div><div class=x2>{STORY}</div><div class=x3><p>{OTHER}<p>{OTHER}</div>",
        f'<article>{STORY}<section class="comments"><article><p>{OTHER}</article></section></article>',
        f"<article><header><h1>Title</h1><p>By me</header><p>{ONE}<div class=ad>Buy</div><p>{TWO}{LINKS}</article>",
        f'<form><div class="has-sidebar"><article>{STORY}<form><label>Mail</label></form></article></div></form>',
        f"<table><tr><td class=l>{LINKS}<td class=m>{STORY}<td class=r>{TWO}</table>",
        f"<div class=t><h1>Title</h1></div><div class=b><div class=p>{ONE}</div><div class=p>{TWO}</div></div>",
        f"<nav>{LINKS}<article>{STORY}",
        f"<div><h1>Title</h1><div class=css-3ad9><p>{ONE}<p>{TWO}</div></div>",
        f"<div><h1>Site</h1></div><div><p>{TWO}<p>More</div><div>{STORY}</div><div><p>{OTHER}<p>{OTHER}</div>",
        f"<div>{STORY}<div><h3>Comments (2)</h3><p>{OTHER}<p>{OTHER}</div></div>",
        f"<div class=a><p>{OTHER}<p>{OTHER}</div><div class=b>{STORY.replace('h1', 'h2')}</div>",
        f"<article><p>{OTHER}</article><article>{STORY}<p hidden>{OTHER}<p style='display: none'>x</article>",
        f'<script>var t = "<p>x</p>";</script><style>p {{}}</style><!-- <p>x</p> --><div title="a > b">{STORY}</div>',
    ],
)
def test_extracts_article_across_layouts(markup):
    page = Page(
        f"<!DOCTYPE html><html><head><title>Title | Site</title></head><body>{markup}"
    )
    assert main_text(page, ()) == STORY_TEXT


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (None, ""),
        ("<p> </p><script>never closed", ""),
        ("bare  text", "bare text"),
        (
            "<p>a &amp;lt; <b>b</b>c\n&eacute;&#x41;&#000000000066;&nbsp; 1 < 2<br>next",
            "a &lt; bc éAB 1 < 2\nnext",
        ),
        (
            '<article><p>same<p>same<p><a href="/">a link</a><ul><li>item</ul></article>',
            "same\nsame\na link\nitem",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=range(7),
)
def test_handles_blocks_html_entities_and_whitespace(markup, text):
    assert main_text(Page(markup), ()) == text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_tolerates_malformed_markup(fragments):
    assert "\n\n" not in main_text(Page("".join(fragments)), ())


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_duplicated_across_host_is_not_removed_as_boilerplate(tag):
    page = Page(f"<div class=z>Offer of the day</div><{tag}>{STORY}</{tag}>")
    assert main_text(page, {block.token for block in page.blocks[1:]}) == STORY_TEXT


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_revisions_keep_shared_paragraphs(spark, tag):
    notice = "<p>Printed from our pages with kind permission</p>"
    cases = []

    def add_page(host, headline, lines, heading_tag="h1", lead_tag="p", footer=""):
        body = f"<{lead_tag}>{lines[0]}</{lead_tag}>{''.join(f'<p>{line}</p>' for line in lines[1:])}{footer}"
        markup = f"<title>{headline}</title><{tag}><{heading_tag}>{headline}</{heading_tag}>{body}</{tag}>"
        cases.append(
            (f"https://{host}.test/{len(cases)}", markup, "\n".join([headline, *lines]))
        )

    def add_host(host, n_versions, n_others, headline="Storm", lead_tag="p", **layout):
        for n in [*range(n_versions)] * 2:
            lines = [
                ONE,
                generate_text(10 + n, 40),
                TWO,
                generate_text(20 + n, 40),
                generate_text(30 + n, 40),
            ]
            add_page(host, headline.format(n), lines, lead_tag=lead_tag, **layout)
        for n in range(n_others):
            add_page(
                host,
                generate_text(40 + n, 4),
                [generate_text(100 + 10 * n + i, 30) for i in range(2 + n % 3)],
                **layout,
            )

    add_host("two", 2, 8, footer=notice)
    add_host("three", 3, 12, heading_tag="h2", footer=notice)
    add_host("numbered", 2, 8, headline="Storm closes {} roads", footer=notice)
    add_host("quoting", 2, 8, lead_tag="blockquote")
    add_host("nothing-else", 3, 0)
    pages = make_df(
        spark, SCHEMA, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
    )
    actual = dict(extract_main_text(pages).select("url", "text").collect())
    assert [url for url, _, article in cases if actual[url] != article] == []


def test_shared_site_heading_does_not_mark_unique_page_as_duplicate():
    page = Page(f"<h1>Site</h1>{STORY.replace('h1', 'h2')}<p>All rights reserved")
    assert main_text(page, {page.blocks[0].token, page.blocks[-1].token}).endswith(
        STORY_TEXT
    )


def test_token_classes_must_be_ordered_and_nested():
    outer = [2, 4, 6]
    inner = [10, 12]
    overlapping = [20, 22]
    unordered = [30, 32]
    tokens = [2, 4, 10, 99, 12, 10, 12, 20, 6, 22, 30, 32, 32, 30]
    assert sorted(
        place_classes(tokens, [outer, inner, overlapping, unordered, [40]])
    ) == [
        (2, None, None, outer),
        (10, 2, 2, inner),
        (20, None, None, None),
        (30, None, None, None),
    ]


def test_template_removes_boilerplate_undetectable_from_markup(spark, no_broadcasts):
    notice = "Printed from our pages with kind permission"
    quote = "A line that some of the articles quote"

    def make_lines(seed):
        return [
            f"Title {seed}",
            *(generate_text(10 * seed + i, 20) for i in range(2 + seed % 3)),
            *[quote] * (seed % 2),
        ]

    def make_page(seed):
        title, *body = make_lines(seed)
        return f"<div class=k><h1>{title}</h1>{''.join(f'<p>{line}</p>' for line in body)}<p>{notice}</p></div>"

    long_text = generate_text(99, 40_000)
    cases = [
        (f"https://News.test/{seed}", make_page(seed), make_lines(seed))
        for seed in range(10)
    ]
    cases += [
        ("https://news.test/0", make_page(0), make_lines(0)),
        ("https://news.test/gone", None, []),
    ]
    cases += [
        (url, make_page(4), [*make_lines(4), notice])
        for url in ["https://alone.test/", None, "no url"]
    ]
    cases += [
        (f"https://copies.test/{n}", make_page(2), [*make_lines(2), notice])
        for n in range(5)
    ]
    cases += [("https://long.test/", f"<p>{long_text}", [long_text])]
    pages = make_df(
        spark, SCHEMA, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
    )
    pages = pages.withColumns({"host": F.lit(1), "_fixed": F.lit(2), "text": F.lit(3)})

    templates = checkpoint(infer_templates(pages))
    root_class, paragraph_class = dict(templates.collect())["news.test"]
    assert (
        root_class.parent_id,
        paragraph_class.parent_id,
        len(paragraph_class.tokens),
    ) == (None, root_class.class_id, 2)
    result = sorted(extract_main_text(pages, templates).drop("url", "html").collect())
    assert result == [
        (n, 1, 2, "\n".join(expected)) for n, (_, _, expected) in enumerate(cases)
    ]


def test_template_labels_separate_comments_teasers_and_ads_from_article(spark):
    hosts = [(style, seed) for style in STYLES for seed in range(100, 110)]
    cases = [
        (f"https://{style}{seed}.test/", *page)
        for style, seed in hosts
        for page in site(style, seed)
    ]
    pages = make_df(
        spark, SCHEMA, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
    )
    actual = dict(extract_main_text(pages).select("page_id", "text").collect())
    assert all(
        set(article.split("\n")) <= set(actual[n].split("\n"))
        for n, (_, _, article) in enumerate(cases)
    )
    assert sum(
        actual[n] == article for n, (_, _, article) in enumerate(cases)
    ) >= 0.98 * len(cases)
    assert sum(
        main_text(Page(markup), ()) == article for _, markup, article in cases
    ) < 0.8 * len(cases)


@pytest.mark.parametrize(
    "body",
    [
        f"<p>{OTHER}<div><h2>Method</h2><p>{ONE}<p>{TWO}</div>",
        f"<p>{OTHER}<div><h2>You need</h2><ul><li>salt<li>{ONE}<li>{TWO}</ul></div>",
        f"<p>{OTHER}<div><h2>Method</h2><div><h3>First</h3><p>{ONE}</div><div><h3>Then</h3><p>{TWO}</div></div>",
        f"<p>By me<div><p>Listen to this<p>{ONE}<p>{TWO}</div>",
        f"<p>{TWO}{f'<div class=part><p>{ONE}<p>{OTHER}</div>' * 4}",
    ],
    ids=["section", "list", "subsections", "labelled_body", "light_opening"],
)
def test_article_sections_under_template_labels_are_preserved(body):
    page = Page(f"<div class=k><h1>Title</h1>{body}</div>")
    assert {"Title", ONE, TWO} <= set(
        main_text(page, {block.label for block in page.blocks} - {None}).split("\n")
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample(sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, SCHEMA, [])).collect() == []
