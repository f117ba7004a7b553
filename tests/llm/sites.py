"""Synthetic websites, each with its own layout and ground-truth article text for every page."""

from __future__ import annotations

import random
import zlib

from tests.llm.corpus import generate_text

STYLES = ("semantic", "named", "opaque", "bare")

_TAGS = {
    "header": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}


def site(style: str, seed: int, n_pages: int = 8) -> list[tuple[str, str]]:
    """Generate a site's pages as (html, article text) pairs.

    ``style`` selects the markup for page sections: semantic tags, descriptive classes, opaque classes or bare divs.
    """
    layout_rng = random.Random(seed)
    has_body_wrapper, has_advert, has_sections, comments_inside, sidebar_first = (
        layout_rng.random() < 0.5 for _ in range(5)
    )
    headline_tag = layout_rng.choice(["h1", "h1", "h2"])

    def render_block(part: str, *content: str) -> str:
        if style == "semantic" and part in _TAGS:
            return f"<{_TAGS[part]}>{''.join(content)}</{_TAGS[part]}>"
        class_attrs = {
            "bare": "",
            "opaque": f' class="q{zlib.crc32(part.encode(), seed):x}"',
        }
        return (
            f"<div{class_attrs.get(style, f' class={part}')}>{''.join(content)}</div>"
        )

    def make_boilerplate(part: str, n_words: int) -> str:
        return generate_text(zlib.crc32(part.encode(), seed), n_words)

    def generate_page(rng: random.Random) -> tuple[str, str]:
        def random_text(min_words: int, max_words: int) -> str:
            return generate_text(rng.getrandbits(31), rng.randint(min_words, max_words))

        def add_line(tag: str, min_words: int, max_words: int) -> str:
            article_lines.append(random_text(min_words, max_words))
            return f"<{tag}>{article_lines[-1]}</{tag}>"

        def add_paragraphs() -> str:
            return "".join(add_line("p", 8, 70) for _ in range(rng.randint(1, 3)))

        article_lines = []
        headline = add_line(headline_tag, 4, 9)
        body = [add_paragraphs()]
        if has_advert:
            body.append(
                render_block(
                    "advert",
                    f"<p>{make_boilerplate('advert', 2)}</p><p>{random_text(6, 20)}</p>",
                )
            )
        for _ in range(rng.randint(0, 3)):
            section = add_line("h3", 2, 5) + add_paragraphs()
            if rng.random() < 0.3:
                section += f"<ul>{add_line('li', 2, 9)}{add_line('li', 2, 9)}</ul>"
            body.append(render_block("chapter", section) if has_sections else section)

        def render_reply() -> str:
            return render_block(
                "entry",
                render_block("who", random_text(2, 2)),
                f"<p>{random_text(10, 120)}</p><a href=#r>{make_boilerplate('answer', 1)}</a>",
            )

        replies = [render_reply() for _ in range(rng.randint(0, 7))]
        comments = (
            render_block(
                "comments",
                f"<h3>{len(replies)} {make_boilerplate('comments', 2)}</h3>",
                *replies,
            )
            if replies
            else ""
        )
        article = render_block(
            "story",
            headline,
            render_block("text", *body) if has_body_wrapper else "".join(body),
            comments * comments_inside,
        )
        teasers = (
            render_block(
                "teaser",
                f"<a href=/t>{random_text(3, 6)}</a><p>{random_text(15, 40)}</p>",
            )
            for _ in range(4)
        )
        sidebar = render_block(
            "sidebar", f"<h3>{make_boilerplate('sidebar', 2)}</h3>", *teasers
        )
        columns = [
            render_block("column", article, comments * (not comments_inside)),
            sidebar,
        ]
        parts = [
            f"<html><head><title>{article_lines[0]} | Site</title></head><body>",
            render_block(
                "notice", f"<p>{make_boilerplate('notice', 25)}</p><button>OK</button>"
            ),
            render_block(
                "header", f"<a href=/>Site</a><p>{make_boilerplate('motto', 6)}</p>"
            ),
            render_block(
                "menu",
                *(
                    f"<a href=/{n}>{make_boilerplate(f'menu{n}', 1)}</a> "
                    for n in range(5)
                ),
            ),
            render_block("advert", random_text(5, 25)),
            render_block("page", *(reversed(columns) if sidebar_first else columns)),
            f"<form><p>{make_boilerplate('form', 12)}</p><input name=mail></form>",
            render_block(
                "footer",
                f"<p>{make_boilerplate('footer', 15)}</p><p>{random_text(5, 15)}</p>",
            ),
        ]
        return "".join(parts), "\n".join(article_lines)

    return [
        generate_page(random.Random(f"{seed} {page_number}"))
        for page_number in range(n_pages)
    ]
