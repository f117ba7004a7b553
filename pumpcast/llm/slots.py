"""Main-content extraction: identify which of a page's slots contain its article. Runs on executors.

A template covers the content shared by a host's pages. Menus, ads and comments also vary between pages, so those
slots are detected from context: the template's label on their enclosing element, the surrounding markup, their link
density, and their position outside the main container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

from pumpcast.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    MAX_LABEL_LENGTH,
    Element,
    Page,
    matches_title,
)

# Tags, and words in classes, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Captions that start a boilerplate section, with an optional count.
_BOILERPLATE_CAPTION = re.compile(
    r"[\s\d]*(?:(?:reader |user )?comments|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement"
    r"|sponsored|share this|kommentare|anzeige|comentarios|publicidad|commentaires|publicité)[\s\d():]*",
    re.IGNORECASE,
)
# Letters after a digit belong to a generated name, such as css-3ad9, and are not treated as a word.
_NAME_WORD = re.compile(r"\d[\da-z]*|[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS = re.compile(r"(?<!\S)\S*\b(?:has|no|with|without|tag|category)[-_]\S*")
_MENU_LINK_DENSITY = 0.8
# Weight multiplier for the text that follows the headline.
_HEADLINE_BOOST = 5
# Maximum number of blocks in an ad or notice, including its label.
_INSET_BLOCKS = 4


class Slot(NamedTuple):
    element: Element
    text: str
    weight: int
    is_fixed: bool
    is_label: bool


def main_text(page: Page, template: Container[int]) -> str:
    """Extract the article text, one block per line. ``template`` holds the tokens of the host's template."""
    blocks = _get_content_blocks(page, template)
    slots = [block for block in blocks if not block.is_fixed and block.weight]
    is_copy = _is_copied_article(blocks, slots, page.title)
    if not slots or is_copy:
        slots = blocks
    elif any(block.is_label for block in blocks):
        blocks = _drop_labelled_boilerplate(blocks, _find_headline(slots, page.title))
        slots = [block for block in blocks if not block.is_fixed and block.weight]
    region = (
        _find_main_region(blocks, slots, _find_headline(slots, page.title))
        if slots
        else []
    )
    fixed = [b for b in region if b.is_fixed]
    variable = [b for b in region if not b.is_fixed]
    # Pages of a host that share the article's headline or most of its text are duplicates, so keep the whole article.
    if not is_copy and (
        len(fixed) < len(variable) or _total_weight(fixed) < _total_weight(variable)
    ):
        region = [
            block for block in region if not block.is_fixed or block.element.tag == "h1"
        ]
    return "\n".join([block.text for block in region])


def _get_content_blocks(page: Page, template: Container[int]) -> list[Slot]:
    boilerplate, blocks = _find_boilerplate(page), []
    for block in page.blocks:
        pieces = [
            (element, text)
            for element, text in block.pieces
            if element not in boilerplate
        ]
        if text := " ".join("".join([text for _, text in pieces]).split()):
            weight = max(
                0,
                len(text)
                - sum([len(piece) for element, piece in pieces if element.in_link]),
            )
            blocks.append(
                Slot(
                    block.element,
                    text,
                    weight,
                    block.token in template,
                    block.label in template,
                )
            )
    return blocks


def _drop_labelled_boilerplate(blocks: list[Slot], headline: Slot | None) -> list[Slot]:
    """Drop boxes that have a template label and contain comments, teasers or an ad.

    A template heading above body text, such as "Method", starts an article section, which is kept. Boxes are also
    kept if they contain the headline or if dropping them would remove all of the page-specific text.
    """
    for is_boilerplate in (_is_record_list, _is_inset):
        weights, dropped_indices = Counter(), set()
        for block in filter(_is_body_text, blocks):
            weights.update(
                dict.fromkeys(_iter_self_and_ancestors(block.element), block.weight)
            )
        for box, span in _find_labelled_boxes(blocks):
            content = blocks[span.start : span.stop]
            if headline not in content and is_boilerplate(box, content, weights):
                dropped_indices.update(span)
        remaining = [
            block for i, block in enumerate(blocks) if i not in dropped_indices
        ]
        blocks = remaining if any(map(_is_body_text, remaining)) else blocks
    return blocks


def _find_labelled_boxes(blocks: list[Slot]) -> Iterator[tuple[Element, range]]:
    """Yield the smallest element that starts with each label and contains other blocks, with its block index range."""
    for start, label in enumerate(blocks[:-1]):
        if not label.is_label:
            continue
        box = _lowest_common_ancestor(label, blocks[start + 1])
        if box.parent is not None and (
            start == 0 or box not in _iter_self_and_ancestors(blocks[start - 1].element)
        ):
            outside_indices = (
                i
                for i in range(start, len(blocks))
                if box not in _iter_self_and_ancestors(blocks[i].element)
            )
            yield box, range(start, next(outside_indices, len(blocks)))


def _is_record_list(box: Element, content: list[Slot], weights: Counter) -> bool:
    """Return whether the label is followed by an entry with its own byline or link above its text."""
    if len(content) < 3 or content[1].weight > MAX_LABEL_LENGTH:
        return False
    entry = _lowest_common_ancestor(content[1], content[2])
    is_byline = (
        content[1].element.role != content[2].element.role
        and content[1].element.tag not in HEADING_TAGS
    )
    return (
        entry is not box
        and (entry.tag in CONTAINER_TAGS or entry.tag == "li")
        and (is_byline or not content[1].weight)
    )


def _is_inset(box: Element, content: list[Slot], weights: Counter) -> bool:
    """Return whether the box is a few blocks under a non-heading label, embedded in text of greater weight."""
    is_small = (
        len(content) <= _INSET_BLOCKS
        and 2 * weights[box] < weights[_find_container(box.parent)]
    )
    return (
        is_small
        and content[0].element.tag not in HEADING_TAGS
        and box.tag in CONTAINER_TAGS
    )


def _is_body_text(block: Slot) -> bool:
    return (
        block.weight > 0
        and not block.is_fixed
        and block.element.tag not in HEADING_TAGS
    )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose text is not part of an article."""
    text_lengths = Counter()
    link_lengths = Counter()
    link_counts = Counter()
    for block in page.blocks:
        for element, text in block.pieces:
            (link_lengths if element.in_link else text_lengths)[element] += len(
                text.strip(" \t\r\n|·•/>»,-")
            )
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths.get(element, 0)
        if element in link_lengths:
            link_lengths[element.parent] += link_lengths[element]
            link_counts[element.parent] += link_counts.get(element, 0) + (
                element.tag == "a"
            )

    wrappers, headlines = _find_wrappers_and_headlines(page, text_lengths)
    boilerplate = set(_find_captioned_boilerplate(page)) - wrappers
    headers = set()
    for element in page.elements:
        if element in wrappers:
            continue
        is_menu = link_counts.get(element, 0) > 1 and link_lengths[
            element
        ] > _MENU_LINK_DENSITY * (link_lengths[element] + text_lengths[element])
        is_boilerplate, is_header = _classify_element(element.tag, element.names)
        if (
            is_boilerplate
            or element.hidden
            or element.parent in boilerplate
            or (is_menu and element.tag != "p")
        ):
            boilerplate.add(element)
        elif (is_header or element.parent in headers) and element not in headlines:
            headers.add(element)
    return boilerplate | headers


def _find_wrappers_and_headlines(
    page: Page, text_lengths: Counter
) -> tuple[set[Element], set[Element]]:
    """Return the elements that wrap the declared main content, and its ``h1`` headlines.

    A wrapper is never boilerplate, even if it is a form, has a boilerplate-like name or is left unclosed.
    """
    body = page.elements[0]
    wrappers, headlines = {body}, set()
    for element in page.elements:
        if element.tag == "main":
            wrappers.update(_iter_self_and_ancestors(element))
        elif element.tag == "h1":
            for ancestor in _iter_self_and_ancestors(element):
                if ancestor.tag in ("aside", "nav", "footer", "body"):
                    break
                if (
                    ancestor.tag in ("article", "main")
                    or 2 * text_lengths[ancestor] > text_lengths[body]
                ):
                    wrappers.update(_iter_self_and_ancestors(ancestor))
                    headlines.add(element)
                    break
    return wrappers, headlines


def _find_captioned_boilerplate(page: Page) -> Iterator[Element]:
    """Yield the containers that start with a boilerplate caption."""
    seen = set()
    for block in page.blocks:
        if (
            _BOILERPLATE_CAPTION.fullmatch(block.pieces[0][1])
            and len(block.pieces) == 1
            and _find_container(block.element) not in seen
        ):
            yield _find_container(block.element)
        seen.update(
            takewhile(
                lambda element: element not in seen,
                _iter_self_and_ancestors(block.element),
            )
        )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, names: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_header)``. Within a header, only the article's headline counts as content."""
    words = (
        {word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))}
        if tag not in HEADING_TAGS
        else set()
    )
    return (
        tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS),
        tag == "header" or "header" in words,
    )


def _find_main_region(
    blocks: list[Slot], slots: list[Slot], headline: Slot | None
) -> list[Slot]:
    """Return the blocks of the container with the highest slot weight, preceded by the headline and lead text."""
    containers = {block.element: _find_container(block.element) for block in blocks}
    block_counts = Counter(containers[block.element] for block in blocks)

    def get_group_key(container: Element) -> int | Element:
        """Group containers by role, except unnamed ones with multiple blocks, which each form their own group."""
        is_anonymous = container.tag in ("div", "td") and not container.names
        return (
            container
            if is_anonymous and block_counts[container] > 1
            else container.role
        )

    weights = Counter()
    for slot in slots:
        weights[get_group_key(containers[slot.element])] += slot.weight
    if headline and containers[headline.element].tag == "article":
        selected = {containers[headline.element]}
    else:
        after_headline = (
            [
                containers[slot.element]
                for slot in slots[slots.index(headline) + 1 :][:1]
            ]
            if headline
            else []
        )
        for group in set(
            map(
                get_group_key,
                after_headline
                or [
                    container
                    for container in block_counts
                    if container.tag == "article"
                ],
            )
        ):
            weights[group] *= _HEADLINE_BOOST
        best_group = max(weights, key=weights.get)
        selected = {
            container
            for container in block_counts
            if get_group_key(container) == best_group
        }
        # Nested sections can outweigh the opening paragraphs in their enclosing container, but both are one article.
        ancestors = {
            ancestor
            for container in selected
            for ancestor in _iter_self_and_ancestors(container)
            if ancestor.parent is not None
        }
        selected |= ancestors.intersection(after_headline)

    if any(container.parent is None for container in selected):
        region_indices = [
            i for i, block in enumerate(blocks) if containers[block.element] in selected
        ]
    else:
        region_indices = [
            i
            for i, block in enumerate(blocks)
            if not selected.isdisjoint(_iter_self_and_ancestors(block.element))
        ]
    preceding = blocks[blocks.index(headline) : region_indices[0]] if headline else []
    lead = [
        block
        for block in preceding
        if containers[block.element] is containers[headline.element]
    ]
    return lead + blocks[region_indices[0] : region_indices[-1] + 1]


def _is_copied_article(blocks: list[Slot], slots: list[Slot], title: str) -> bool:
    """Return whether the article is duplicated on so many of the host's pages that it became part of the template."""
    headline = _find_headline(blocks, title)
    if headline is None or not headline.is_fixed:
        return False
    container = _find_container(headline.element)
    if container.tag == "article":
        return True
    container_blocks = [
        block for block in blocks if _find_container(block.element) is container
    ]
    # A template heading above a page-specific heading, with no text between them, is the site name.
    first_content = next(
        (
            block
            for block in container_blocks
            if not block.is_fixed or block.weight > MAX_LABEL_LENGTH
        ),
        headline,
    )
    is_site_name = (
        not first_content.is_fixed
        and first_content.element.tag in HEADING_TAGS
        and not matches_title(headline.text, title)
    )
    return not is_site_name and _total_weight(container_blocks) > _total_weight(slots)


def _find_headline(slots: list[Slot], title: str) -> Slot | None:
    """Return the longest heading that matches the page title, falling back to the first ``h1``."""
    headings = [slot for slot in slots if slot.element.tag in HEADING_TAGS]
    title_matches = [slot for slot in headings if matches_title(slot.text, title)]
    first_h1 = next((slot for slot in headings if slot.element.tag == "h1"), None)
    return max(title_matches, key=lambda slot: len(slot.text), default=first_h1)


def _find_container(element: Element) -> Element:
    """Return the nearest enclosing ``article``, falling back to the nearest container element, then the body."""
    nearest_container = None
    while element.tag != "article":
        if element.parent is None:
            return nearest_container or element
        if nearest_container is None and element.tag in CONTAINER_TAGS:
            nearest_container = element
        element = element.parent
    return element


def _lowest_common_ancestor(a: Slot, b: Slot) -> Element:
    ancestors = set(_iter_self_and_ancestors(a.element))
    return next(
        element
        for element in _iter_self_and_ancestors(b.element)
        if element in ancestors
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _total_weight(slots: list[Slot]) -> int:
    return sum(slot.weight for slot in slots)
