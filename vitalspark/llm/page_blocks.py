"""Text blocks of a web page, each with the elements that it stands in.

A block is a run of text between two borders of block elements; inline
elements and line breaks do not end it. Markup may be broken: elements left
open are closed where the next one of their kind begins, and end tags without
a start are passed over. Time and memory grow with the length of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

MARK = "data-main"  # on labelled pages this attribute tells the main text ("1") from the rest ("0")
MAX_DEPTH = 500     # deeper elements count as part of the one at this depth

_TAG = re.compile(
    r"<!--(?:-?>|.*?--!?>|.*)"                                                    # comment
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)"  # tag
    r"|<[!?/][^>]*>?", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARKED = re.compile(MARK + r'="([01])"')
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr acronym".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I)
       for name in ("script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")}
HIDDEN = frozenset("template noscript svg math object audio video canvas select button datalist".split())
PLAIN = frozenset("html body div p span ul ol li a b i em strong br tr td th tbody thead".split())
# An element of the first kind ends an open one of the second kind that it would stand in directly.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    text: str
    tag: str               # the block element that holds it
    around: frozenset[str]  # names of all elements around it: tags and words of class, id and role
    nearest: tuple[str, ...]  # names of the closest element that tells more than a plain one
    linked: int            # characters inside links
    main: bool             # marked as main text


class _Element(NamedTuple):
    tag: str
    block: int             # place of the nearest block element on the stack
    around: frozenset[str]
    nearest: tuple[str, ...]
    hidden: bool
    link: bool
    main: bool


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    if tag in ("html", "body"):  # their classes describe the page, not what the text is
        return ()
    words = [w.lower() for m in _NAMES.finditer(attributes) for w in _WORD.findall(m[1] or m[2] or m[3] or "")] if attributes else []
    return tuple(dict.fromkeys(words if tag in PLAIN else [tag, *words]))


def blocks_of(html: str) -> Iterator[Block]:
    """The page's blocks in order, white space inside them as single spaces."""
    stack = [_Element("body", 0, frozenset(), (), False, False, False)]
    counts: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0

    def close(height: int) -> None:
        for element in stack[height:]:
            counts[element.tag] -= 1
        del stack[height:]

    def ended() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            holder = stack[-1]
            yield Block(text, stack[holder.block].tag, holder.around, holder.nearest, linked, holder.main)
        pieces.clear()
        linked = 0

    while at < len(html):
        found = _TAG.search(html, at)
        start = found.start() if found else len(html)
        if start > at and not stack[-1].hidden:
            text = unescape(html[at:start])
            pieces.append(text)
            linked += len(text) if stack[-1].link else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            pieces.append(" ")
        elif tag not in INLINE:
            yield from ended()
        if found[1]:
            if counts[tag]:
                height = len(stack) - 1
                while stack[height].tag != tag:
                    height -= 1
                close(height)
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in EMPTY:
            continue
        while tag not in INLINE and stack[-1].block and stack[stack[-1].block].tag in CLOSES.get(tag, {"p"}):
            close(stack[-1].block)
        top = stack[-1]
        names = _names(tag, found[3]) if len(stack) < MAX_DEPTH else ()
        marked = _MARKED.search(found[3]) if found[3] else None
        stack.append(_Element(
            tag, top.block if tag in INLINE else len(stack), top.around if top.around.issuperset(names) else top.around.union(names),
            names or top.nearest, top.hidden or tag in HIDDEN, top.link or tag == "a",
            marked[1] == "1" if marked else top.main))
        counts[tag] += 1
    yield from ended()
