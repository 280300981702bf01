"""Main text of web pages, from a graphical model over the page's element tree.

Every block element is a node that is either content or not. A node's own signs
(tag, class words, length of text, share of links) speak for one or the other,
and potentials between parent and child carry the answer down and up the tree:
what stands in a comment section is a comment, however much it reads like an
article. Messages passed upward, then downward, give each node's probability. The
potentials are fitted to labelled pages (``labelled_pages``).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.labelled_pages import LABELLED_PAGES
from stockroom.llm.text import slices

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = set("script style template noscript head title svg iframe object annotation annotation-xml".split())
#: Elements that may stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that run inside a line of text; all others are blocks.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements of a formula, which runs inside a line as well.
INLINE |= set("math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Blocks that end at the next one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements inside which those endings stay.
SCOPES = {"ul", "ol", "dl", "table", "select", "body", "article", "section", "div", "blockquote"}

#: Words of class, id and role that tell what a block is for.
PURPOSES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs tabs toc pagination pager",
    "frame": "header footer masthead banner foot head copyright legal topbar bottom",
    "side": "sidebar side aside widget related recommended recommendations more popular trending tags share social",
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr message paywall",
    "advert": "ad ads advert adverts advertisement sponsored sponsor promo promotion banner-ad teaser outbrain taboola",
    "form": "form search login signup subscribe newsletter register",
    "comment": "comment comments reply replies respond discussion disqus feedback reviews",
    "main": "article content main post entry story body text prose markdown page-content post-body entry-content",
}
#: Elements that stand apart from an article, as do those with a purpose other than "main".
APART = {"tag:nav", "tag:footer", "tag:aside", "tag:form"} | {f"is:{purpose}" for purpose in PURPOSES if purpose != "main"}
PURPOSE_OF = {word: purpose for purpose, words in PURPOSES.items() for word in words.split()}


@dataclass
class Node:
    tag: str
    parent: int
    signs: list[str]
    main: bool = False
    apart: bool = False  # it or an element around it stands apart
    chars: int = 0
    link_chars: int = 0


@lru_cache(10_000)
def element_signs(tag: str, named: str) -> tuple[str, ...]:
    """Signs of an element by its tag and by the purposes that its class, id and role name."""
    words = re.findall(r"[a-z]+(?:-[a-z]+)*", named.lower())
    purposes = {PURPOSE_OF[p] for w in words for p in (w, *w.split("-")) if p in PURPOSE_OF}
    return (f"tag:{tag}", *(f"is:{p}" for p in sorted(purposes)))


@dataclass
class Page(HTMLParser):
    """Nodes of a page, and its blocks of text with the node that owns each."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]  # open elements, each with the node its text belongs to
        self.hidden, self.links, self.fresh = 0, 0, True
        self.nodes.append(Node("page", -1, ["tag:page"]))

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.fresh = True
        if tag in VOID:
            return
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.links += 1
        if tag in INLINE or tag in HIDDEN or self.hidden:
            self.open.append((tag, self.open[-1][1]))
            return
        self.fresh = True
        if any(x[0] == "p" for x in self.open):
            self._close("p")
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in ENDS.get(tag, ()):
                self._cut(i)
                break
            if self.open[i][0] in SCOPES:
                break
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        parent, signs = self.open[-1][1], element_signs(tag, named)
        apart = self.nodes[parent].apart or not APART.isdisjoint(signs)
        self.nodes.append(Node(tag, parent, [*signs, "apart" if apart else "open"], ("data-main", None) in attrs, apart))
        self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math") or any(x[0] in ("svg", "math") for x in self.open):  # elsewhere the slash means nothing
            self._close(tag)

    def _end_head(self) -> None:
        """Close an open head, unless the place is inside one of its elements, such as a template."""
        if self.open[-1][0] == "head":
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        self._close(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._cut(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def _cut(self, start: int) -> None:
        for tag, _ in self.open[start:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[start:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.hidden:
            return
        owner = self.open[-1][1]
        if self.fresh or not self.blocks or self.blocks[-1][0] != owner:
            self.blocks.append((owner, []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        size = len(data.strip())
        self.nodes[owner].chars += size
        self.nodes[owner].link_chars += size if self.links else 0


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    for node in page.nodes:
        if node.chars:
            node.signs.append(f"length:{min(3, len(str(node.chars)) - 1)}")
            node.signs.append(f"links:{round(2 * node.link_chars / node.chars)}")
    return page


@dataclass
class ContentModel:
    weights: dict[str, float]
    pairs: np.ndarray  # log potential of (parent's state, child's state)

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list]:
        """Probability that each node is content, and of each pair of states along its edge to the parent.

        Children come after their parents, so one pass backward and one forward reach every node.
        """
        n, table = len(nodes), np.exp(self.pairs).tolist()
        up = [[1.0, math.exp(min(30.0, sum(self.weights.get(s, 0.0) for s in node.signs)))] for node in nodes]
        sent = [[1.0, 1.0]] * n
        for i in range(n - 1, 0, -1):
            a, b = up[i]
            message = [table[0][0] * a + table[0][1] * b, table[1][0] * a + table[1][1] * b]
            scale = message[0] + message[1]
            sent[i] = message = [message[0] / scale, message[1] / scale]
            above = up[nodes[i].parent]
            x, y = above[0] * message[0], above[1] * message[1]
            up[nodes[i].parent] = [x / (x + y), y / (x + y)]
        belief, edges = [[0.0, 0.0]] * n, [[[0.0, 0.0], [0.0, 0.0]]] * n
        total = sum(up[0])
        belief[0] = [up[0][0] / total, up[0][1] / total]
        for i in range(1, n):
            above = belief[nodes[i].parent]
            rest = [above[0] / max(sent[i][0], 1e-300), above[1] / max(sent[i][1], 1e-300)]
            pair = [[rest[s] * table[s][t] * up[i][t] for t in (0, 1)] for s in (0, 1)]
            total = sum(map(sum, pair))
            edges[i] = [[x / total for x in row] for row in pair]
            belief[i] = [(pair[0][0] + pair[1][0]) / total, (pair[0][1] + pair[1][1]) / total]
        return [b[1] for b in belief], edges


def train(pages: list[str], rounds: int = 150, rate: float = 0.5) -> ContentModel:
    """Fit the potentials by gradient descent: expected signs and state pairs move towards those of the labels.

    In a labelled page, ``data-main`` marks the elements that are content.
    """
    trees = [read_page(html).nodes for html in pages]
    model = ContentModel({s: 0.0 for tree in trees for node in tree for s in node.signs}, np.zeros((2, 2)))
    for _ in range(rounds):
        change, pairs = dict.fromkeys(model.weights, 0.0), np.zeros((2, 2))
        for tree in trees:
            content, edges = model.marginals(tree)
            for i, node in enumerate(tree):
                for sign in node.signs:
                    change[sign] += node.main - content[i]
                if i:
                    pairs[int(tree[node.parent].main), int(node.main)] += 1
            pairs -= np.sum(edges, axis=0)
        for sign, value in change.items():
            model.weights[sign] += rate * (value / len(trees) - 0.003 * model.weights[sign])
        model.pairs += rate * (pairs / len(trees) - 0.003 * model.pairs)
    return model


def main_text(html: str, model: ContentModel) -> str:
    """Blocks of the content nodes in page order; white space inside and between them is one space."""
    page = read_page(html)
    content, _ = model.marginals(page.nodes)
    return " ".join(t for owner, parts in page.blocks if content[owner] >= 0.5 and (t := " ".join("".join(parts).split())))


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Per page: page_id, url, ``text`` and ``n_chars``, its code points.

    Null and empty pages, and pages without an article, have empty text. Repeated rows give repeated results;
    further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html, model) if html else "" for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {ids}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page of the folder's ``pages`` table."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"), train(LABELLED_PAGES))
