"""Extract the main text of web pages by comparing pages of the same host.

Pages of one host share a template. One page per host serves as the reference: every
other page's tree is aligned with it by simple tree matching, and each place of
the reference counts how many aligned pages hold the same text there. Places where
nearly all do are template; varying places are content. Parts that are
furniture by tag or class name (menus, adverts, forms, comments) never count as content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shelfmark.llm.tables import stored

# Elements that hold no text of their own, in the order of their names.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that run within a line of text; all others begin a block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that are never part of an article.
FURNITURE = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea".split())
# Names in class, id or role that mark such parts, unless these hold most of a page's paragraphs.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies footer menu nav"
    " navbar navigation newsletter notice notices popup promo related search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements treated like marked ones: a form may wrap a whole page, and a header outside the article belongs to the site.
DOUBTFUL = frozenset(["form", "header"])
ARTICLE = frozenset(["main", "article"])
# Elements that hold the article, whatever they are called.
WHOLE = frozenset(["html", "body", "main", "article"])
# Elements that end an open one of the same set, as their closing tags may be left out.
SIBLINGS = [frozenset(s.split()) for s in ("li", "dt dd", "td th", "tr", "option")]
PARAGRAPH, HOLDERS, LISTS = frozenset(["p"]), frozenset(["article", "div", "section", "table", "td"]), frozenset(["ul", "ol", "dl", "table", "select"])
CUT_TAG = re.compile(r"<[!/a-zA-Z][^<>]*$")
SHARE, PAGES = 0.8, 5
BROADCAST_BYTES = 32 << 20  # up to this size, reference pages go to the pages instead of the pages to them


class Node:
    """An element: its label, whether its name marks furniture, its parts (texts and elements) and, once closed, the shape and size of its tree."""

    __slots__ = ("tag", "marked", "parts", "children", "shape", "size")

    def __init__(self, tag: str, marked: bool = False):
        self.tag, self.marked, self.parts, self.children = tag, marked, [], []

    def close(self) -> None:
        self.shape = hash((self.tag, *[c.shape for c in self.children]))
        self.size = 1 + sum(c.size for c in self.children)

    def text(self) -> str:
        return " ".join("".join(p for p in self.parts if isinstance(p, str)).split())


class Tree(HTMLParser):
    """Parses a page into nodes, closing what the page leaves open and leaving out furniture."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Node("page")
        self.open = [self.root]
        self.feed(CUT_TAG.sub("", html))
        self.close()
        self.leave_out_marked()
        for node in reversed([*nodes(self.root)]):
            node.close()

    def leave_out_marked(self) -> None:
        """Drop marked parts, except those with over half of the text in paragraphs."""
        letters, told = {}, {}
        for node in reversed([*nodes(self.root)]):
            letters[node] = sum(letters[p] if isinstance(p, Node) else len(p) for p in node.parts)
            told[node] = letters[node] if node.tag == "p" else sum(told[c] for c in node.children)
        for node in nodes(self.root):
            if gone := {c for c in node.children if c.marked and 2 * told[c] <= told[self.root]}:
                node.parts = [p for p in node.parts if p not in gone]
                node.children = [c for c in node.children if c not in gone]

    def up_to(self, depth: int) -> None:
        del self.open[depth:]

    def end(self, tags: Container[str], within: Container[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return self.up_to(depth)
            if self.open[depth].tag in within:
                return None

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end(PARAGRAPH, HOLDERS)
        for group in SIBLINGS:
            if tag in group:
                self.end(group, LISTS)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
        doubtful = tag in DOUBTFUL and (tag == "form" or all(n.tag not in ARTICLE for n in self.open))
        node = Node(tag, doubtful or tag not in WHOLE and not MARKS.isdisjoint(names))
        if tag not in FURNITURE:
            self.open[-1].parts.append(node)
            self.open[-1].children.append(node)
        if tag not in EMPTY:
            self.open.append(node)

    def handle_endtag(self, tag):
        self.end((tag,), ())

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def alike_first(a: list[Node], b: list[Node]) -> int:
    """How many trees at the beginning have the same shape; matching these with each other is never worse."""
    n = 0
    while n < min(len(a), len(b)) and a[n].shape == b[n].shape:
        n += 1
    return n


def known(a: Node, b: Node, memo: dict) -> int | None:
    """How many nodes of two trees correspond, if that is clear at once or in ``memo``."""
    if a.tag != b.tag:
        return 0
    return a.size if a.shape == b.shape else memo.get((a.shape, b.shape))


def table(a: list[Node], b: list[Node], memo: dict) -> np.ndarray:
    """Cell i, j: the most nodes that the first i trees of ``a`` and the first j of ``b`` match in order."""
    best = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i, x in enumerate(a):
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + [matched(x, y, memo) for y in b]))
    return best


def matched(a: Node, b: Node, memo: dict) -> int:
    """Simple tree matching: how many nodes of two trees correspond. Pairs of inner trees wait on a stack, however deep they lie."""
    waiting = [(a, b)]
    while (found := known(a, b, memo)) is None:
        x, y = waiting[-1]
        n = alike_first(x.children, y.children)
        left, right = x.children[n:], y.children[n:]
        inner = {(c.shape, d.shape): (c, d) for c in left for d in right if known(c, d, memo) is None}
        if inner:
            waiting += inner.values()
        else:
            waiting.pop()
            memo[x.shape, y.shape] = 1 + sum(c.size for c in x.children[:n]) + int(table(left, right, memo)[-1, -1])
    return found


def aligned(a: Node, b: Node, memo: dict) -> Iterator[tuple[Node, Node]]:
    """The corresponding nodes of two trees whose roots correspond."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        yield a, b
        n = alike_first(a.children, b.children)
        waiting += zip(a.children[:n], b.children[:n])
        left, right = a.children[n:], b.children[n:]
        best, i, j = table(left, right, memo), len(left), len(right)
        while i and j:
            if best[i, j] == best[i - 1, j]:
                i -= 1
            elif best[i, j] == best[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((left[i], right[j]))


def nodes(root: Node) -> Iterator[Node]:
    """All nodes of a tree in page order."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack += reversed(node.children)


def places(root: Node) -> dict[int, int]:
    """The number of each node, by identity, in page order."""
    return {id(node): i for i, node in enumerate(nodes(root))}


def main_text(html: str | None, reference: str | None = None, template: list[int] | None = None) -> str:
    """The content blocks of a page, joined by line breaks; ``template`` numbers places of ``reference`` with constant text."""
    root = Tree(html or "").root
    constant = set()
    if reference is not None and template is not None and len(template):
        other = Tree(reference).root
        numbers, wanted = places(other), set(template)
        constant = {id(a) for a, b in aligned(root, other, {}) if numbers[id(b)] in wanted and a.text() == b.text()}
    blocks, line = [], []

    def flush():
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    stack = [("open", root)]
    while stack:
        kind, item = stack.pop()
        if kind == "flush":
            flush()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif id(item) not in constant:
            if item.tag not in INLINE:
                flush()
                stack.append(("flush", None))
            stack += [("open", p) for p in reversed(item.parts)]
    return "\n".join(blocks)


def constant_places(compared: DataFrame) -> DataFrame:
    """Per ``host``, the places of its reference whose text nearly all aligned pages share; columns ``host``, ``html``, ``reference``."""

    def agree(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, same = Counter(), Counter()
            for (host, reference), pages in batch.groupby(["host", "reference"]):
                other = Tree(reference).root
                numbers, memo = places(other), {}
                texts = [b.text() for b in nodes(other)]
                whole = [*filter(None, texts)]
                for html in pages["html"]:
                    root = Tree(html).root
                    if [*filter(None, (a.text() for a in nodes(root)))] == whole:
                        continue  # a copy of the reference tells nothing about its template
                    pairs = [(numbers[id(b)], a.text() == texts[numbers[id(b)]]) for a, b in aligned(root, other, memo)]
                    pairs = [(place, equal) for place, equal in pairs if texts[place]]
                    seen.update((host, place) for place, _ in pairs)
                    same.update((host, place) for place, equal in pairs if equal)
            yield pd.DataFrame([(*k, n, same[k]) for k, n in seen.items()], columns=["host", "place", "seen", "same"])

    counted = compared.mapInPandas(agree, "host string, place int, seen long, same long")
    sums = counted.groupBy("host", "place").agg(F.sum("seen").alias("seen"), F.sum("same").alias("same"))
    return sums.where((F.col("seen") >= PAGES) & (F.col("same") >= SHARE * F.col("seen"))).groupBy("host").agg(F.collect_list("place").alias("template"))


@pandas_udf(StringType())
def extracted(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """``main_text`` of a batch of pages."""
    for html, reference, template in batches:
        yield pd.Series([main_text(*row) for row in zip(html, reference, template)], dtype=object)


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` (the content blocks, joined by line breaks) and ``n_chars`` of every page.

    A null page has an empty text. Pages without a readable host are compared
    with each other. Null and repeated keys keep their rows, other columns are
    ignored, and no rows give no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    readable = rows.where("html IS NOT NULL").select("host", "html")
    references = stored(readable.groupBy("host").agg(F.min_by("html", F.xxhash64("html")).alias("reference")))
    small = (references.agg(F.sum(F.octet_length("reference"))).first()[0] or 0) <= BROADCAST_BYTES
    send = F.broadcast if small else lambda side: side
    templates = send(constant_places(readable.join(send(references), "host")).join(references, "host"))
    text: Column = extracted("html", "reference", "template")
    found = rows.join(templates, "host", "left").select("key", "url", text.alias("text"))
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
