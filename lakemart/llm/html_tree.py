"""A forgiving reader of HTML pages: block elements with their text, in page order."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no page text.
HIDDEN = frozenset("script style title noscript template svg math iframe object textarea select button canvas audio video".split())
#: Of these, the ones that a browser reads to the end of the page if they are never closed.
UNENDING = frozenset(("script", "style"))
#: Where an unclosed one of the others ends.
_BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|div|dl|figure|footer|form|h[1-6]|header|hr|html|main|nav|ol|p|pre|section|table|td|tr|ul|li)\b", re.I
)
#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: An opening tag ends these open elements, if they are the innermost block.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    names: frozenset[str]
    main: bool = False
    children: int = 0


@dataclass
class Page:
    """``nodes`` in page order, parents first; ``runs`` of text as (node, text, characters in links)."""

    nodes: list[Node] = field(default_factory=list)
    runs: list[tuple[int, str, int]] = field(default_factory=list)


def _names(attributes: str) -> frozenset[str]:
    found = " ".join("".join(m) for m in _NAMES.findall(attributes))
    return frozenset(p.lower() for p in _PARTS.findall(found))


def read_page(html: str) -> Page:
    """Read a page; broken or missing tags never fail, and text keeps its order."""
    page = Page([Node("body", -1, 0, frozenset())])
    stack, pieces, linked, links, at = [0], [], 0, 0, 0

    def close_run() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.runs.append((stack[-1], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) if links else 0

    while match := _TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, tag, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                if not end and tag not in UNENDING:
                    end = _BLOCK.search(html, at)
                    at = end.start() if end else len(html)
                else:
                    at = end.end() if end else len(html)
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
        elif tag in VOID:
            pieces.append(" ")
        elif tag in ("html", "body", "head"):
            close_run()
        elif closing:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if page.nodes[stack[i]].tag == tag), 0)
            if opened:
                close_run()
                del stack[opened:]
        else:
            close_run()
            ends = _ENDS.get(tag, set()) | {"p"}
            while len(stack) > 1 and page.nodes[stack[-1]].tag in ends:
                stack.pop()
            page.nodes[stack[-1]].children += 1
            page.nodes.append(Node(tag, stack[-1], len(stack), _names(attributes), "data-main" in attributes))
            stack.append(len(page.nodes) - 1)
    add(html[at:])
    close_run()
    return page
