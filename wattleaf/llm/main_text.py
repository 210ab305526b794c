"""Main text of web pages by wrapper induction over the pages of each host.

The block elements of a page form a small tree in which repeated siblings, such
as paragraphs or list items, are one node. Simple tree matching aligns the trees
of a host's pages into its wrapper, which records how much text each node
holds and how it varies. What stays the same on all pages is template. The
article is the part that varies, apart from nodes that name another role, such
as ``nav`` or ``class="ad"``. Each page is then aligned with the wrapper of its
host and gives the text of the nodes that the wrapper marks as content.

A host may hold a third of all pages, so every task first merges its own pages,
then groups of tasks are merged, and only then the host as a whole.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.session import run_dir

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption".split())
BLOCKS = LEAVES | frozenset(
    "html head body div article section main header footer nav aside form fieldset table caption thead tbody tfoot tr "
    "td th ul ol dl menu figure address details summary dialog hgroup center hr".split())
# Elements that never hold article text, and words in class, id and role that say the same.
OTHER_TAGS = frozenset("head nav footer aside form menu dialog script style template noscript iframe object svg canvas "
                       "button select textarea audio video".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
# An open element that a start tag of the same row closes, unless one of the second set lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NOT_P = BLOCKS - {"p"}
KEPT_HASHES = 16
DEEPEST = 100


@dataclass(slots=True)
class Node:
    """Equally labelled elements at one place; a label of another role than the article starts with '-'."""

    label: str
    kids: list[Node] = field(default_factory=list)
    pages: int = 1
    size: int = 0
    seen: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)


@lru_cache(10_000)
def _label(tag: str, names: tuple[str, ...], in_article: bool) -> str:
    other = tag in OTHER_TAGS or (tag == "header" and not in_article)
    if tag not in ("html", "body", "main", "article", "h1"):
        for name in " ".join(names).split():
            words = re.findall(r"[a-z]+", name)
            if words and words[0] not in ("has", "no", "with", "without", "is") and OTHER_WORDS & {words[0], words[-1]}:
                other = True
    elif tag == "article" and any("comment" in name for name in names):
        other = True
    shown = "text" if tag in LEAVES and not names else ".".join([tag, *re.findall(r"[a-z]+", " ".join(names))[:4]])
    return f"-{shown}" if other else shown


class PageTree(HTMLParser):
    """Reads a page into ``root`` and its text blocks, in page order, into ``texts``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root, self.texts, self._held = Node("page"), [], []
        self._open = [("", self.root, 0)]
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._held).split())
        self._held = []
        if text:
            self._open[-1][1].blocks.append(len(self.texts))
            self.texts.append(text)

    def _close_to(self, place: int) -> None:
        if any(tag in BLOCKS or node is not self._open[place - 1][1] for tag, node, _ in self._open[place:]):
            self._flush()
        del self._open[place:]

    def _close_open(self, tags: set[str], bounds: set[str]) -> None:
        for place in range(len(self._open) - 1, 0, -1):
            tag = self._open[place][0]
            if tag in tags:
                self._close_to(place)
                return
            if tag in bounds:
                return

    def handle_starttag(self, tag, attrs):
        block = tag in BLOCKS
        if block:
            self._close_open({"p"}, NOT_P)
            if tag in CLOSES:
                self._close_open(*CLOSES[tag])
        elif tag == "br":
            self._held.append(" ")
        _, inside, depth = self._open[-1]
        names = tuple(value.lower() for key, value in attrs if value and key in ("class", "id", "role"))
        if block or names or tag in OTHER_TAGS:
            in_article = tag == "header" and any(name in ("article", "main") for name, *_ in self._open)
            label = _label(tag, names, in_article)
            if block or label[0] == "-":
                self._flush()
                # Deeper elements count as part of the one that holds them, for trees are walked recursively.
                if inside.label[0] != "-" and (depth < DEEPEST or label[0] == "-"):
                    outside, inside, depth = inside, Node(label), depth + 1
                    outside.kids.append(inside)
        if tag not in VOID:
            self._open.append((tag, inside, depth))

    def handle_endtag(self, tag):
        for place in range(len(self._open) - 1, 0, -1):
            name = self._open[place][0]
            if name == tag:
                self._close_to(place)
                return
            if name in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data):
        self._held.append(data)

    def updatepos(self, i, j):  # line numbers are not needed
        return j


def _match(a: Node, b: Node) -> int:
    """Simple tree matching: the most nodes that two trees share with their order kept."""
    return 0 if a.label != b.label else 1 + _align(a.kids, b.kids)[0]


def _align(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[int, int]]]:
    """The best matching of two lists of siblings: its number of nodes and its pairs of places."""
    if [node.label for node in a] == [node.label for node in b] and len({node.label for node in a}) == len(a):
        return len(a), [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    gain = {}
    for i, left in enumerate(a):
        for j, right in enumerate(b):
            gain[i, j] = _match(left, right)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i, j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def merge(a: Node, b: Node) -> Node:
    """Add ``b``, which has the same label, to ``a``: matched nodes become one, others are put in at their place."""
    a.pages, a.size = a.pages + b.pages, a.size + b.size
    a.seen = sorted({*a.seen, *b.seen})[:KEPT_HASHES]
    a.blocks += b.blocks
    if b.kids:
        matched = {j: a.kids[i] for i, j in _align(a.kids, b.kids)[1]}
        place = 0
        for j, kid in enumerate(b.kids):
            if j in matched:
                merge(matched[j], kid)
                place = next(i for i in range(place, len(a.kids)) if a.kids[i] is matched[j]) + 1
            else:
                a.kids.insert(place, kid)
                place += 1
    return a


def _fold(node: Node, texts: list[str]) -> None:
    """Make repeated siblings one node, and note the text of each node."""
    kinds: dict = {}
    for kid in node.kids:
        _fold(kid, texts)
        kind = (kid.label, *sorted({own.label for own in kid.kids}))
        if kind in kinds:
            merge(kinds[kind], kid).pages = 1
        else:
            kinds[kind] = kid
    node.kids = list(kinds.values())
    own = [texts[i] for i in node.blocks]
    node.pages, node.size = 1, sum(map(len, own))
    node.seen = [zlib.crc32("\n".join(own).encode("utf-8", "replace"))] if own else []


def page_tree(html: str | None) -> tuple[Node, list[str]]:
    """The tree of a page and its text blocks."""
    page = PageTree(html or "")
    _fold(page.root, page.texts)
    return page.root, page.texts


def _weight(node: Node) -> float:
    """Characters of article text below a node, counted by the share of pages on which they differ."""
    if node.label[0] == "-":
        return 0.0
    full = len(node.seen) == KEPT_HASHES
    different = (KEPT_HASHES - 1) * 2**32 / (node.seen[-1] + 1) if full else len(node.seen)
    return node.size * min(1.0, different / node.pages) + sum(map(_weight, node.kids))


def _outermost(node: Node, tag: str) -> Iterator[Node]:
    if node.label.split(".")[0] == tag:
        yield node
    elif node.label[0] != "-":
        for kid in node.kids:
            yield from _outermost(kid, tag)


def content_nodes(wrapper: Node) -> set[int]:
    """Identities of the nodes whose text belongs to the article.

    The article lies in ``article`` or ``main`` elements if they hold half of the varying text, else in
    the smallest node that holds nearly all of it.
    """
    total = _weight(wrapper)
    for tag in ("article", "main"):
        tops = list(_outermost(wrapper, tag))
        if tops and sum(map(_weight, tops)) >= total / 2:
            break
    else:
        top = wrapper
        while narrower := [kid for kid in top.kids if total and _weight(kid) >= 0.9 * total]:
            top = narrower[0]
        tops = [top]
    kept: set[int] = set()
    varies = max((len(kid.seen) for top in tops for kid in [top, *top.kids]), default=0) > 4

    def keep(node: Node) -> None:
        if node.label[0] != "-":
            if not (varies and node.pages > 4 and len(node.seen) == 1):
                kept.add(id(node))
            for kid in node.kids:
                keep(kid)

    for top in tops:
        keep(top)
    return kept


def main_text(html: str | None, wrapper: Node, content: set[int]) -> str:
    """The article of a page, given the wrapper of its host; a page unlike the others is its own wrapper."""
    tree, texts = page_tree(html)

    def blocks(node: Node, model: Node | None, inside: bool) -> Iterator[int]:
        inside = node.label[0] != "-" and (id(model) in content if model else inside)
        if inside:
            yield from node.blocks
        pairs = {i: model.kids[j] for i, j in _align(node.kids, model.kids)[1]} if model else {}
        for i, kid in enumerate(node.kids):
            yield from blocks(kid, pairs.get(i), inside)

    found = sorted(blocks(tree, wrapper, False))
    if not found:
        content = content_nodes(tree)
        found = sorted(blocks(tree, tree, False))
    return "\n\n".join(texts[i] for i in found)


def _dump(node: Node) -> list:
    return [node.label, node.pages, node.size, node.seen, [_dump(kid) for kid in node.kids]]


def _load(parts: list) -> Node:
    label, pages, size, seen, kids = parts
    return Node(label, [_load(kid) for kid in kids], pages, size, seen)


def merge_all(trees: Iterable[str]) -> str:
    """Merge written trees, in an order that does not depend on how they arrived."""
    first, *rest = map(json.loads, sorted(trees))
    total = _load(first)
    for tree in rest:
        merge(total, _load(tree))
    return json.dumps(_dump(total), separators=(",", ":"))


def host(url: Column) -> Column:
    """Host name of an address in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_wrappers(pages: DataFrame, hosts_held: int = 2000, groups: int = 256) -> DataFrame:
    """The wrapper of each host: host, tree. ``pages`` has host and html."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held = TaskContext.get().partitionId() % groups, {}

        def written() -> pd.DataFrame:
            return pd.DataFrame({"host": list(held), "part": part,
                                 "tree": [json.dumps(_dump(tree), separators=(",", ":")) for tree in held.values()]})

        for batch in batches:
            for name, html in zip(batch["host"], batch["html"], strict=True):
                tree = page_tree(html)[0]
                held[name] = merge(held[name], tree) if name in held else tree
            if len(held) > hosts_held:
                yield written()
                held.clear()
        if held:
            yield written()

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "part": 0, "tree": [merge_all(rows["tree"])]})

    schema = "host string, part int, tree string"
    return (pages.select("host", "html").mapInPandas(learn, schema).groupBy("host", "part").applyInPandas(join, schema)
            .groupBy("host").applyInPandas(join, schema).select("host", "tree"))


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    ``pages`` needs page_id, url and html; other columns are not read. Null and empty pages, and those without an
    article, have empty text. Pages without a host count as pages of one host. Repeated rows each give a row, and
    an empty table gives an empty result.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "host_wrappers")
    rows = pages.select(F.col("page_id").cast("string"), "url", host(F.col("url")).alias("host"), "html")
    host_wrappers(rows).write.parquet(folder)  # its size then tells Spark whether it can be broadcast
    wrappers = spark.read.schema("host string, tree string").parquet(folder)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            known = {}
            for tree in set(batch["tree"]):
                wrapper = _load(json.loads(tree))
                known[tree] = wrapper, content_nodes(wrapper)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [
                main_text(html, *known[tree]) for html, tree in zip(batch["html"], batch["tree"], strict=True)]})

    return (rows.join(wrappers, "host").select("page_id", "url", "html", "tree")
            .mapInPandas(extract, "page_id string, url string, text string")
            .select(F.col("page_id").cast("long"), "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return extract_texts(spark.read.parquet(f"{base}/pages.parquet"))
