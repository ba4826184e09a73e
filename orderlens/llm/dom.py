"""A small HTML tree: enough structure to align pages and read their text."""

from __future__ import annotations

import html
import re

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.DOTALL)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_RAW = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
        for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp")}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
# What a start tag ends without an end tag, up to the nearest of the elements that confine it.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
         "option": ({"option"}, {"select"})}


class Node:
    """An element with its attributes and its children, which are elements or strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []


def parse(source: str) -> Node:
    """Build the tree. Missing end tags are supplied, and surplus ones ignored."""
    root = Node("#root", {})
    stack, at = [root], 0
    while match := _TOKEN.search(source, at):
        if match.start() > at:
            stack[-1].children.append(html.unescape(source[at:match.start()]))
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        given = match[3] or match[6] or ""
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(given)} if given else {}
        if tag in BLOCKS:
            _end(stack, {"p"}, {"table", "td", "th", "li", "div", "article", "section", "body"})
        if tag in _ENDS:
            _end(stack, *_ENDS[tag])
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in _RAW:
            end = _RAW[tag].search(source, at)
            at = end.end() if end else len(source)
        elif tag not in VOID:
            stack.append(node)
    if at < len(source):
        stack[-1].children.append(html.unescape(source[at:]))
    return root


def _end(stack: list[Node], tags: set[str], within: set[str]) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in within:
            return


def blocks(node: Node, skip) -> list[str]:
    """The texts of the blocks below a node in page order, without the elements that `skip` accepts.

    White space within a block becomes one space, and blocks without text are left out.
    """
    found: list[str] = []
    line: list[str] = []

    def flush():
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()

    # An explicit stack, as pages may nest deeper than Python calls.
    waiting: list = [node]
    while waiting:
        item = waiting.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            line.append(item)
        elif item is node or not skip(item):
            if item.tag in BLOCKS:
                flush()
                waiting.append(None)
            elif item.tag == "br":
                line.append(" ")
            waiting.extend(reversed(item.children))
    flush()
    return found
