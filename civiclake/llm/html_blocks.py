"""Flat text blocks of a web page, with what surrounds them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|textarea|select|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+)>
    |<[a-z/!?][^>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
# Tags that stand inside a line of text; every other one ends a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside div footer form header main menu nav section ul ol table dialog".split())
_MARKED_TAGS = frozenset("aside footer form header menu nav dialog".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Words in class, id or role that name parts of a page around its main text.
# A layout that "has-sidebar" is not the sidebar.
_MARKED_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:nav\w*|menus?|footer|sidebar|aside|cookies?|consent|notices?|banner|ads?|advert\w*|promo\w*|sponsor\w*"
    r"|share|social|comments?|replies|disqus|newsletter|subscribe|breadcrumbs?|related(?![-_]work)|login|signup|search|popup|modal"
    r"|widgets?|copyright|complementary|contentinfo|form)(?![a-z])", re.IGNORECASE)
_HEADER_NAME = re.compile(r"(?<![a-z])(?:header|masthead|topbar)(?![a-z])", re.IGNORECASE)


class Block(NamedTuple):
    """One run of text; ``place`` is 1 inside an article, -1 inside a part named as surroundings, else 0."""

    text: str
    words: int
    linked: int
    place: int


_IN_FORM = -2  # some sites wrap the whole page, article included, in one form


def _marked(attributes: str, pattern: re.Pattern = _MARKED_NAME) -> bool:
    return "=" in attributes and bool(pattern.search(" ".join("".join(found) for found in _NAMES.findall(attributes))))


def _place(tag: str, attributes: str, current: int) -> int:
    """The place of what a container holds, given the place of the container itself."""
    if tag == "main" or tag == "article" and current in (_IN_FORM, 0, 1):
        return 1
    if current == -1:
        return current
    heading = tag == "header" or _marked(attributes, _HEADER_NAME)  # inside an article it holds the title
    if tag in _MARKED_TAGS and tag not in ("header", "form") or _marked(attributes) or heading and current <= 0:
        return -1
    return _IN_FORM if tag == "form" else current


def page_blocks(html: str) -> list[Block]:
    """The page's text in order, cut at block-level tags; scripts, styles, titles and comments are left out."""
    blocks: list[Block] = []
    open_containers: list[tuple[str, int]] = []
    parts: list[str] = []
    place = links = linked = done = 0
    aside = False  # whether the open block itself is named as surroundings

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text.split()) if links else 0

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), -1 if aside else max(place, -1)))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        add(html[done:token.start()])
        done = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            links = 0 if token["end"] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in _INLINE:
            close()
            aside = tag not in _CONTAINERS and not token["end"] and _marked(token["attributes"])
            if tag in _CONTAINERS and not token["end"]:
                open_containers.append((tag, place))
                place = _place(tag, token["attributes"], place)
            elif tag in _CONTAINERS and any(name == tag for name, _ in open_containers):
                while True:
                    name, place = open_containers.pop()
                    if name == tag:
                        break
                links = 0
    add(html[done:])
    close()
    return blocks
