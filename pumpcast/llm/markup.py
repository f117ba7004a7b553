"""Parse a page of possibly malformed HTML into text blocks and a token sequence. Runs on executors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Standard HTML elements, grouped by how they affect text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure hgroup li menu ol p pre summary table th tr ul".split()
    )
)
_INLINE_TAGS = frozenset(
    "a audio button canvas ins label object select small span svg video".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Matches the nesting limit in browsers. Text in deeper elements is still kept.
_MAX_DEPTH = 512
# Maximum length of a caption or byline, in characters.
MAX_LABEL_LENGTH = 60

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*>?
      | <(script|style|title|textarea|noscript|noframes|iframe|template)(?=[\s/>])[^>]*>?(.*?)(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|))*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+(?![\da-zA-Z])")
_DIGITS = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element.

    ``role`` is a hash of its DOM path of tags, classes and ids. ``names`` holds its own class, id and ARIA role.
    """

    tag: str
    parent: Element | None
    role: int
    names: str = ""
    hidden: bool = False
    in_link: bool = False
    n_blocks_before: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """Text between block-level tags, split into ``pieces`` by innermost element.

    A short block at the start of a container gets a second token, ``label``, hashed with its numbers normalised.
    Headlines get no label; otherwise text shared by versions of an article would be mistaken for template boilerplate.
    """

    element: Element
    pieces: list[tuple[Element, str]]
    token: int
    label: int | None


class Page:
    """A parsed page with ``title``, ``elements``, ``blocks`` and ``tokens`` (a hash per block and block-level tag).

    Tokens hash both content and DOM path, so the same tag or text at a different path gets a different token. Text
    tokens are odd and start-tag tokens are multiples of four. A label distinguishes its container from others with
    the same path, so it counts as a tag and uses the remaining even numbers, as end tags do. Missing end tags are
    inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str | None) -> None:
        self.elements = [Element("body", None, 0)]
        self.blocks = []
        self.tokens = [0]
        self.title, self._open, self._pieces, self._first_h1 = (
            "",
            self.elements.copy(),
            [],
            None,
        )
        html, offset = html or "", 0
        for match in _MARKUP.finditer(html):
            start, end = match.span()
            if start > offset:
                self._add_text(html[offset:start])
            offset = end
            if match[4]:
                self._add_tag(match[4].lower(), bool(match[3]), match[5])
            elif not self.title and (match[1] or "").lower() == "title":
                self.title = " ".join(_decode_entities(match[2]).split())
        self._add_text(html[offset:])
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        self._pieces.append((self._open[-1], _decode_entities(text)))

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in _BREAK_TAGS:
            self._end_block()
        if not is_block and tag not in _INLINE_TAGS:
            return
        if is_end_tag:
            self._close_nearest(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                () if is_block else CONTAINER_TAGS,
            )
            return
        if is_block:
            self._close_nearest(("p",), _BLOCK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if len(self._open) >= _MAX_DEPTH or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._open[-1]
        names, is_hidden, has_href = _parse_attributes(attributes)
        path_hash = xxh3_64_intdigest(f"<{tag} {names}".encode(), parent.role) >> 3
        in_link = parent.in_link or (has_href and tag == "a")
        element = Element(
            tag, parent, path_hash, names, is_hidden, in_link, len(self.blocks)
        )
        self.elements.append(element)
        self._open.append(element)
        if tag == "h1" and self._first_h1 is None:
            self._first_h1 = element
        if is_block:
            self.tokens.append(4 * path_hash)

    def _close_nearest(self, tags, boundary_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                self._close_from(depth)
            if tag in tags or tag in boundary_tags:
                return

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag not in _INLINE_TAGS:
                self._end_block()
                self.tokens.append(4 * self._open[-1].role + 2)
            self._open.pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        pieces, self._pieces = self._pieces, []
        if text := "".join([piece for _, piece in pieces]).strip():
            element = self._open[-1]
            while element.tag in _INLINE_TAGS:
                element = element.parent
            token = xxh3_64_intdigest(text.encode(), element.role) >> 1 | 1
            label = None
            if (
                len(text) <= MAX_LABEL_LENGTH
                and self._opens_division(element)
                and not self._is_headline(element, text)
            ):
                label = (
                    4
                    * (
                        xxh3_64_intdigest(_DIGITS.sub("0", text).encode(), element.role)
                        >> 3
                    )
                    + 2
                )
                self.tokens.append(label)
            self.blocks.append(Block(element, pieces, token, label))
            self.tokens.append(token)

    def _opens_division(self, element: Element) -> bool:
        while element.parent is not None and element.n_blocks_before == len(
            self.blocks
        ):
            if element.tag in CONTAINER_TAGS:
                return True
            element = element.parent
        return False

    def _is_headline(self, element: Element, text: str) -> bool:
        return element is self._first_h1 or (
            element.tag in HEADING_TAGS
            and matches_title(" ".join(text.split()), self.title)
        )


def matches_title(heading: str, title: str) -> bool:
    """Return whether the heading appears in the page title and makes up more than a third of it."""
    return heading in title and 3 * len(heading) > len(title)


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's class, id and ARIA role without serial numbers, plus is-hidden and has-``href`` flags."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    is_hidden = "hidden" in values or (
        "style" in values and bool(_HIDDEN_STYLE.search(values["style"]))
    )
    return names and _SERIAL_NUMBER.sub("", names), is_hidden, "href" in values
