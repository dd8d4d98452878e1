"""Cut an HTML page into text blocks, each with its place in the page's element tree.

A small scanner for tag soup: unclosed and wrongly nested elements are closed the way
browsers do for paragraphs, list items and table cells, and what cannot be read as a
tag is text.  It runs once over the page, whatever the page holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from zlib import crc32

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?]|<(/?)([a-zA-Z][^\s/<>]*)", re.DOTALL)
#: What matters on the way to a tag's end: its end, another tag, or a quoted value.
STOP = re.compile(r"""[<>]|=\s*(["'])""")
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
MAIN = frozenset("article main".split())
#: Elements whose id only says what their text is about.
WRITTEN = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote caption figcaption".split())
#: What each of these elements ends when it starts inside it, and the elements that shield it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that are never the page's main text.
ASIDE = frozenset("head nav footer aside button select dialog menu svg object canvas audio video map".split())
#: Words in class, id or role that speak against a branch, as a form element does; the article may be in it all the same.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert newsletter subscribe subscription comment comments disqus reply replies respond sidebar complementary menu nav "
    "navbar navigation breadcrumb breadcrumbs footer contentinfo masthead share sharing social related popup modal overlay login "
    "signup search pagination pager skip toolbar widget".split()
)


@dataclass
class Block:
    text: str
    node: int  # number of the element's path in its site: tags and classes from the root down
    parent: int  # the same for the element around it
    doubt: int = 0  # number of the innermost branch around it that a name speaks against, 0 for none
    article: int | None = None  # the same for the outermost article element around it, if there is one
    main: int | None = None  # the same for the outermost article or main element


def _shown_names(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The class, whether the element is hidden, and whether class, id or role call it something other than main text."""
    style, hidden, aside = "", False, False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), next(filter(None, values), "")
        if name == "hidden":
            hidden = True
        elif name == "class":
            style = " ".join(value.split())
        if name in ("class", "role") or (name == "id" and tag not in WRITTEN):
            aside = aside or any(part.lower() in ASIDE_NAMES for part in NAME_PART.findall(value))
    return style, hidden, aside


class TagEnds:
    """Finds where tags end.  A closed quoted value may hold anything, also ``<`` and ``>``.

    A ``<`` outside of quotes means that the tag never ended and is text.  Places that led
    there are remembered, so no part of a page is read again and again.
    """

    def __init__(self, html: str):
        self.html = html
        self.dead: set[int] = set()
        self.last = {mark: html.rfind(mark) for mark in "\"'>"}

    def find(self, at: int) -> int:
        """Place of the ``>`` that ends the tag whose name ends at ``at``, or -1."""
        seen = []
        while at not in self.dead:
            seen.append(at)
            stop = STOP.search(self.html, at) if at <= self.last[">"] else None
            if stop is None or stop[0] == "<":
                break
            if stop[0] == ">":
                return stop.start()
            closed = self.last[stop[1]] >= stop.end()
            at = self.html.index(stop[1], stop.end()) + 1 if closed else stop.end()
        self.dead.update(seen)
        return -1


def main_blocks(blocks: list[Block], around: list[int]) -> list[Block]:
    """The blocks of a page's main text.

    ``around`` has, for each branch that a name speaks against, the next such branch around
    it.  A name is believed unless its branch holds more text than is left without it: then
    the article is in there.  Only text inside article elements, or else main elements, is
    weighed where there are any.
    """
    trusted = {0}
    while True:
        outermost = [0] * len(around)  # of the doubted branches around each
        for branch in range(1, len(around)):
            outermost[branch] = outermost[around[branch]] or (0 if branch in trusted else branch)
        inside = [b for b in blocks if b.main is not None and not outermost[b.main]] or blocks
        weighed = [b for b in inside if b.article is not None and not outermost[b.article]] or inside
        sizes = {0: 0}
        for b in weighed:
            sizes[outermost[b.doubt]] = sizes.get(outermost[b.doubt], 0) + len(b.text)
        largest = max(sizes, key=lambda branch: (sizes[branch], -branch))
        if not largest:
            return [b for b in inside if not outermost[b.doubt]]
        trusted.add(largest)


def page_blocks(html: str) -> tuple[list[Block], list[int]]:
    """Text blocks of a page in order, and the doubted branches as ``main_blocks`` takes them.

    Only elements that are never main text, and hidden ones, are left out here.

    Character references are decoded, white space inside a block becomes one space, and
    blocks without text are left out.
    """
    blocks: list[Block] = []
    around = [0]
    # tag, path number, set aside, then doubt, article and main of its blocks
    stack: list[tuple[str, int, bool, int, int | None, int | None]] = [("", 0, False, 0, None, None)]
    places: dict[str, list[int]] = {}  # of each open tag on the stack
    block_places = [0]
    words: list[str] = []
    ends = TagEnds(html)

    def flush() -> None:
        if words:
            text = " ".join(unescape("".join(words)).split())
            words.clear()
            if text:
                at = block_places[-1]
                blocks.append(Block(text, stack[at][1], stack[max(at - 1, 0)][1], *stack[at][3:]))

    def innermost(tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of these tags, 0 for none."""
        return max((places[tag][-1] for tag in tags if places.get(tag)), default=0)

    def close(depth: int) -> None:
        for tag, *_ in stack[depth:]:
            places[tag].pop()
        del stack[depth:]
        while block_places[-1] >= depth:
            block_places.pop()

    at, end = 0, len(html)
    while at < end:
        tag = TAG.search(html, at)
        if not stack[-1][2]:
            words.append(html[at : tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        if tag[0].startswith("<!--"):
            continue
        if tag[2]:
            closing = ends.find(at)
        else:
            closing = html.find(">", at) if at <= ends.last[">"] else -1
        if closing < 0:  # never ends: text after all
            if not stack[-1][2]:
                words.append(tag[0])
            continue
        attributes, at = html[at:closing], closing + 1
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br" and words:
            words.append(" ")
        if name in BLOCK:
            flush()
        if tag[1]:
            if places.get(name):
                close(places[name][-1])
            continue
        if name in RAW:
            closed = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(html, at)
            at = closed.start() if closed else end
            continue
        if name in VOID:
            continue
        if name in BLOCK and places.get("p"):
            close(places["p"][-1])
        if name in ENDS:
            ended, shields = ENDS[name]
            depth = innermost(ended)
            if depth > innermost(shields):
                close(depth)
        if name == "body" and places.get("head"):
            close(places["head"][-1])
        _, path, aside, doubt, article, main = stack[-1]
        style, hidden, named_aside = _shown_names(name, attributes) if attributes.strip() else ("", False, False)
        if name not in ("html", "body"):
            aside = aside or hidden or name in ASIDE or (name == "header" and main is None)
            if named_aside or name == "form":
                around.append(doubt)
                doubt = len(around) - 1
        if name == "article" and article is None:
            article = doubt
        if name in MAIN and main is None:
            main = doubt
        places.setdefault(name, []).append(len(stack))
        if name in BLOCK:
            block_places.append(len(stack))
        stack.append((name, crc32(f"{path}>{name}.{style}".encode()), aside, doubt, article, main))
    flush()
    return blocks, around
