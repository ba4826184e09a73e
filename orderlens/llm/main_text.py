"""Extract the article text of web pages with wrappers induced from their hosts.

Pages of a host are aligned with one of them by simple tree matching. Text that
fills the same slot on many different pages belongs to the host's template and
is removed wherever it stands; what varies is content. Menus, adverts or reader
comments vary too, so elements that name themselves as such are left out as
well, unless they hold most of the page and its heading or article.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.dom import Node, blocks, parse
from orderlens.llm.tables import store

# Text is template if it fills a slot on at least so many different pages, and on this share of the host's pages.
# Articles may quote each other, so paragraphs and headings need a larger share.
LEAST_PAGES = 5
TEMPLATE_SHARE = 0.1
PROSE_SHARE = 0.5
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li blockquote pre".split())
# Elements with more slots than this are aligned by label only, so that aligning stays fast on long pages.
MOST_SLOTS = 64
# Below this depth elements are not aligned, only read.
ALIGNED_DEPTH = 100
LEFT_OUT = frozenset("nav footer aside script style noscript template iframe title textarea xmp head button "
                     "select dialog menu svg object audio video canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert "
    "popup modal overlay newsletter subscribe subscription signup login comment comments disqus reply replies respond "
    "share sharing social related recommended recommendations widget toolbar pagination pager search".split())
COMMENTS = frozenset("comment comments disqus reply replies respond".split())
INLINE = frozenset("br b i a em strong span".split())
_PARTS = re.compile(r"[a-z]+")


def _names(node: Node) -> set[str]:
    """The words of an element's classes and id."""
    named = f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}".lower().split()
    return {part for name in named if not name.startswith(("has-", "with-", "no-")) for part in _PARTS.findall(name)}


def holders_of(page: Node) -> set[int]:
    """The elements that hold most of a page's text together with a heading, article or main element.

    Whatever their names say, these are no boilerplate. Reader comments marked
    up as articles do not make their parent a holder.
    """
    order, waiting = [], [(page, None)]
    while waiting:
        node, parent = waiting.pop()
        order.append((node, parent))
        waiting.extend((child, node) for child in node.children if not isinstance(child, str) and child.tag not in LEFT_OUT)
    size = {id(node): sum(len(child) for child in node.children if isinstance(child, str)) for node, _ in order}
    marked = {id(node) for node, _ in order if node.tag in ("h1", "article", "main") and not COMMENTS & _names(node)}
    for node, parent in reversed(order):
        if parent is not None:
            size[id(parent)] += size[id(node)]
            if id(node) in marked and not COMMENTS & _names(parent):
                marked.add(id(parent))
    return {number for number in marked if 2 * size[number] > size[id(page)]}


def is_boilerplate(node: Node, inside_article: bool = False, holders: set[int] | frozenset[int] = frozenset()) -> bool:
    """Whether an element says by its tag, role, class or id that it is not article text."""
    if node.tag in LEFT_OUT:
        return True
    if id(node) in holders or node.tag in ("html", "body", "main"):
        return False
    if node.tag == "form" or node.tag == "header" and not inside_article:
        return True
    given = node.attributes
    if not given:
        return False
    if given.get("role", "").lower() in ROLES or given.get("aria-hidden") == "true":
        return True
    if "display:none" in given.get("style", "").replace(" ", "").lower():
        return True
    found = NAMES & _names(node)
    return bool(found - {"header", "masthead"} if inside_article else found)


class Slot:
    """Like elements below one parent, which a template repeats as often as it needs."""

    __slots__ = ("label", "nodes", "slots")

    def __init__(self, label: str, nodes: list[Node], holders: set[int], depth: int):
        self.label, self.nodes = label, nodes
        self.slots = slots_of([child for node in nodes for child in node.children], holders, depth + 1)


def slots_of(children: list, holders: set[int], depth: int = 0) -> list[Slot]:
    """Group neighbouring children of one kind into slots, without text, boilerplate and inline elements.

    If that leaves more than `MOST_SLOTS`, all children of one kind share a slot.
    """
    if depth >= ALIGNED_DEPTH:
        return []
    kept = [child for child in children
            if not isinstance(child, str) and child.tag not in INLINE and not is_boilerplate(child, True, holders)]
    labels = [f"{child.tag}.{child.attributes.get('class', '')}" for child in kept]
    groups = [(label, [node for _, node in run]) for label, run in groupby(zip(labels, kept), key=lambda pair: pair[0])]
    if len(groups) > MOST_SLOTS:
        if len(set(labels)) > MOST_SLOTS:
            labels = [child.tag for child in kept]
        together: dict[str, list[Node]] = {}
        for label, node in zip(labels, kept):
            together.setdefault(label, []).append(node)
        groups = list(together.items())
    return [Slot(label, nodes, holders, depth) for label, nodes in groups]


def outline(slots: list[Slot]) -> list:
    """The labels of slots and the slots within them, as nested lists."""
    return [[slot.label, outline(slot.slots)] for slot in slots]


def align(slots: list[Slot], reference: list, path: str = "") -> tuple[int, list[tuple[str, Slot]]]:
    """Simple tree matching: the most slots that can be paired in order, and the pairs.

    Slots pair only with those of the same label whose parents are paired. A
    pair names the reference slot by its path.
    """
    best = [[(0, None)] * (len(reference) + 1) for _ in range(len(slots) + 1)]
    for i, slot in enumerate(slots, 1):
        for j, (label, inner) in enumerate(reference, 1):
            choice = max(best[i - 1][j], best[i][j - 1], key=lambda x: x[0])
            choice = (choice[0], "up" if choice is best[i - 1][j] else "left")
            if slot.label == label:
                size, pairs = align(slot.slots, inner, f"{path}/{j - 1}")
                if best[i - 1][j - 1][0] + 1 + size > choice[0]:
                    choice = (best[i - 1][j - 1][0] + 1 + size, pairs)
            best[i][j] = choice
    i, j, found = len(slots), len(reference), []
    while i and j:
        step = best[i][j][1]
        if isinstance(step, list):
            found += [(f"{path}/{j - 1}", slots[i - 1]), *step]
            i, j = i - 1, j - 1
        elif step == "up":
            i -= 1
        else:
            j -= 1
    return best[-1][-1][0], found


def filled_slots(page: Node, template: list, holders: set[int]) -> Iterator[tuple[str, Node]]:
    """Every element that fills a slot of the host's template, named by the slot's path and a digest of its text."""
    for path, slot in align(slots_of(page.children, holders), template)[1]:
        for node in slot.nodes:
            text = "\n".join(blocks(node, lambda inner: is_boilerplate(inner, True, holders)))
            if text:
                kind = "prose" if node.tag in PROSE else "other"
                yield f"{kind}{path}:{zlib.crc32(text.encode('utf-8', 'replace')):x}", node


def subject(page: Node, holders: set[int]) -> int:
    """A number that edited copies of a page mostly share: its first heading and how its longest block begins."""
    heading, waiting = "", [page]
    while waiting and not heading:
        node = waiting.pop()
        if node.tag in ("h1", "h2"):
            heading = " ".join(blocks(node, lambda _: False))
        waiting.extend(child for child in reversed(node.children) if not isinstance(child, str) and child.tag not in LEFT_OUT)
    longest = max(blocks(page, lambda inner: is_boilerplate(inner, True, holders)), key=len, default="")
    return zlib.crc32(f"{heading}\n{longest[:40]}".encode("utf-8", "replace"))


def article_text(page: Node, template: list, constant: frozenset[str]) -> str:
    """The text of a page's articles, without what the host's template puts there.

    Articles are joined in page order. If they hold less than half of the main
    element's text (without one, of the page's), they are teasers beside it,
    and the whole of it is returned.
    """
    holders = holders_of(page)
    fixed = {id(node) for name, node in filled_slots(page, template, holders) if name in constant} if constant else set()
    articles, mains, waiting = [], [], [(page, False)]
    while waiting:
        node, inside = waiting.pop()
        if node is not page and (id(node) in fixed or is_boilerplate(node, inside, holders)):
            continue
        if node.tag == "article":
            articles.append(node)
            continue
        if node.tag == "main" or node.attributes.get("role") == "main":
            mains.append(node)
            inside = True
        waiting.extend((child, inside) for child in reversed(node.children) if not isinstance(child, str))

    def text(node: Node) -> str:
        return "\n".join(blocks(node, lambda inner: id(inner) in fixed or is_boilerplate(inner, node is not page, holders)))

    joined = "\n".join(filter(None, map(text, articles)))
    region = text(mains[0] if mains else page)
    return joined if 2 * len(joined) >= len(region) else region


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """The template of each host: its reference outline and the texts that fill its slots on many pages.

    `pages` has host and html. The reference is the host's most common outline;
    every page is aligned with it. Copies of a page, edited ones included,
    count as one page, so an article does not become template by being copied.
    """
    def outlines(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            trees = [parse(source) for source in batch.column(1).to_pylist()]
            made = [json.dumps(outline(slots_of(tree.children, holders_of(tree)))) for tree in trees]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.string())], names=["host", "template"])

    references = store(pages.select("host", "html").mapInArrow(outlines, "host string, template string")
                       .groupBy("host", "template").agg(F.count("*").alias("pages"))
                       .groupBy("host").agg(F.max_by("template", F.struct("pages", "template")).alias("template")), "outlines")

    def texts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row, filled, about = [], [], []
            for at, (source, template) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                tree = parse(source)
                holders = holders_of(tree)
                # The empty name stands for the page itself.
                names = {"", *(name for name, _ in filled_slots(tree, json.loads(template), holders))}
                row += [at] * len(names)
                filled += names
                about += [subject(tree, holders)] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(filled, pa.string()), pa.array(about, pa.int64())],
                names=["host", "filled", "subject"])

    seen = (pages.join(references, "host").select("host", "html", "template")
            .mapInArrow(texts, "host string, filled string, subject long").distinct()
            .groupBy("host", "filled").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES))
    seen = store(seen, "slots")
    every = seen.where("filled = ''").select("host", F.col("pages").alias("all_pages"))
    # At most 1 / TEMPLATE_SHARE texts a slot pass, so a host's list is as short as its template.
    share = F.when(F.col("filled").startswith("prose"), PROSE_SHARE).otherwise(TEMPLATE_SHARE)
    constant = (seen.where("filled != ''").join(every, "host").where(F.col("pages") >= share * F.col("all_pages"))
                .groupBy("host").agg(F.collect_list("filled").alias("constant")))
    return store(references.join(constant, "host"), "wrappers")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page: page_id, url, text and n_chars, one row per input row.

    `pages` has page_id, url and html; other columns are ignored. Blocks are joined
    by line breaks. A null or empty page has an empty text, and
    pages without a url form a host of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    joined = rows.join(induce_wrappers(rows), "host", "left").select("page_id", "url", "html", "template", "constant")

    def extract(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = []
            for source, template, constant in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                found.append(article_text(parse(source), json.loads(template or "[]"), frozenset(constant or ())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
