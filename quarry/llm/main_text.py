"""Main text of web pages by a graphical model over the page's tree.

Each block element is a node that is main text or not.  Potentials tie a node to its parent and
to what can be seen of it: its tag, its names, the length of its own text and how much of that
is links.  Messages passed from the leaves to the root and back give every node's probability
exactly.  The potentials are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import whole_text
from quarry.llm.labelled_pages import labelled_pages
from quarry.sources.tables import read_table

# Comments, empty drawings, elements whose text is never shown as text, tags, other markup, text.
_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<=/)>"
                     r"|<(script|style|title|noscript|template|svg|textarea|select|button|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                     r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
           "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
           "table", "td", "th", "tr", "ul"}
_CLOSED_BY_SAME = {"dd", "dt", "li", "p", "td", "th", "tr"}
_GROUPS = {"h1": "heading", "h2": "heading", "h3": "heading", "h4": "heading", "h5": "heading", "h6": "heading", "ul": "list", "ol": "list",
           "td": "cell", "th": "cell", "tr": "cell", "table": "cell", "section": "div"}
_MAIN_NAMES = {"article", "content", "entry", "main", "post", "story", "text"}
_OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
                "copyright", "disqus", "disclaimer", "footer", "form", "login", "menu", "nav", "navigation", "newsletter", "notice", "pagination",
                "popup", "promo", "related", "reply", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}


@dataclass
class PageTree:
    """Nodes in page order (parents first), and the text blocks with their nodes."""

    parents: list[int] = field(default_factory=list)
    seen: list[list[str]] = field(default_factory=list)         # what is visible of each node
    marks: list[int] = field(default_factory=list)              # 1: main text, in labelled pages
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _name_hint(tag: str, attributes: str) -> str:
    """Whether an element's tag, class, id or role calls it main text, a header, or something else."""
    words = {w for m in _NAMES.finditer(attributes) for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", m[1] or m[2] or m[3] or "").lower())} | {tag}
    return ("names:other" if words & _OTHER_NAMES else "names:header" if "header" in words
            else "names:main" if words & _MAIN_NAMES else "names:none")


def parse_page(html: str) -> PageTree:
    """Read a page into a tree of block elements; missing and stray end tags are tolerated."""
    tree, stack, is_open = PageTree([-1], [["tag:page", "names:none"]], [0], []), [(0, "page")], Counter()
    lengths, pieces, links, in_link = [[0, 0]], [], 0, False

    def end_block() -> None:
        nonlocal links
        words = unescape("".join(pieces)).split()
        if words:
            node = stack[-1][0]
            tree.blocks.append((node, " ".join(words)))
            lengths[node][0] += len(words)
            lengths[node][1] += min(links, len(words))
        pieces.clear()
        links = 0

    def close_top() -> None:
        is_open[stack.pop()[1]] -= 1

    for m in _TOKENS.finditer(html):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                pieces.append(m[0])
                links += len(m[0].split()) if in_link else 0
        elif tag == "a":
            in_link = not m[2]
        elif tag == "br":
            pieces.append(" ")
        elif tag in _BLOCKS:
            end_block()
            if m[2]:
                if is_open[tag]:
                    while stack[-1][1] != tag:
                        close_top()
                    close_top()
                continue
            if stack[-1][1] == "p" or (stack[-1][1] == tag and tag in _CLOSED_BY_SAME):
                close_top()
            if tag == "hr":
                continue
            parent = stack[-1][0]
            tree.parents.append(parent)
            tree.seen.append([f"tag:{_GROUPS.get(tag, tag)}", _name_hint(tag, m[4])])
            tree.marks.append(1 if "data-main" in m[4] else 0 if "data-other" in m[4] else tree.marks[parent])
            lengths.append([0, 0])
            stack.append((len(lengths) - 1, tag))
            is_open[tag] += 1
    end_block()
    for seen, parent, (words, linked) in zip(tree.seen, tree.parents, lengths):
        # Long text speaks for an article, but not in an element that is called a notice; a heading
        # in a header may be the title, a paragraph there is not the story.
        names = tree.seen[parent][1] if seen[1] == "names:none" and parent >= 0 else seen[1]
        seen[0] = f"{names} {seen[0]}"
        seen.append(f"{names} length:{0 if not words else 1 if words < 6 else 2 if words < 20 else 3}")
        seen.append("links:none" if not words else f"links:{int(2.9 * linked / words)}")
    return tree


class PageModel:
    """Potentials of a page's nodes, counted on labelled pages."""

    def __init__(self, pages: Iterable[str]):
        links, seen, labels = Counter(), Counter(), Counter()
        for tree in map(parse_page, pages):
            for node, parent in enumerate(tree.parents):
                label = tree.marks[node]
                labels[label] += 1
                if node:
                    links[tree.seen[parent][1], tree.marks[parent], label] += 1
                for feature in tree.seen[node]:
                    seen[feature, label] += 1
        # potential of (parent's label, label) for parents with such names, and of a feature with each label
        self.links = {names: [[(links[names, a, b] + 0.5) / (links[names, a, 0] + links[names, a, 1] + 1) for b in (0, 1)] for a in (0, 1)]
                      for names in ("names:none", "names:main", "names:header", "names:other")}
        self.potentials = {f: tuple((seen[f, b] + 0.5) / (labels[b] + 2) for b in (0, 1)) for f, _ in seen}

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability of each node to be main text, by sum-product message passing."""
        n, own = len(tree.parents), []
        links = [self.links[tree.seen[parent][1]] for parent in tree.parents]
        for features in tree.seen:
            no = yes = 1.0
            for feature in features:
                p = self.potentials.get(feature, (1.0, 1.0))
                no, yes = no * p[0], yes * p[1]
            own.append([no / (no + yes), yes / (no + yes)])
        up = [(1.0, 1.0)] * n
        for node in range(n - 1, 0, -1):                        # leaves first
            (no, yes), ((a00, a01), (a10, a11)) = own[node], links[node]
            m0, m1 = a00 * no + a01 * yes, a10 * no + a11 * yes
            up[node] = (m0 / (m0 + m1), m1 / (m0 + m1))
            above = own[tree.parents[node]]
            total = above[0] * up[node][0] + above[1] * up[node][1]
            above[0], above[1] = above[0] * up[node][0] / total, above[1] * up[node][1] / total
        out = [0.0] * n                                         # the page itself is not main text
        for node in range(1, n):
            parent, ((a00, a01), (a10, a11)) = out[tree.parents[node]], links[node]
            # what the parent believes without this node's own message
            no, yes = (1 - parent) / max(up[node][0], 1e-300), parent / max(up[node][1], 1e-300)
            b0, b1 = own[node][0] * (no * a00 + yes * a10), own[node][1] * (no * a01 + yes * a11)
            out[node] = b1 / (b0 + b1)
        return out


def main_text(html: str, model: PageModel) -> str:
    """Blocks of ``html`` that are probably main text, joined by spaces."""
    tree = parse_page(html)
    chances = model.marginals(tree)
    return " ".join(text for node, text in tree.blocks if chances[node] >= 0.5)


def _extract(model: PageModel) -> Callable:
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(html, model) for html in batch], dtype=object)

    return extract


def extract_main_text(pages: DataFrame, html_column: str = "html", labelled: Iterable[str] | None = None) -> DataFrame:
    """Replace or add ``text``, the main text of each page.

    ``labelled`` are pages marked like those of :mod:`quarry.llm.labelled_pages`, the default.
    A null page and one without main text have an empty text; repeated rows each keep their row.
    """
    model = PageModel(labelled_pages() if labelled is None else labelled)
    return pages.withColumn("text", F.pandas_udf(_extract(model), "string")(whole_text(pages[html_column])))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
