"""The main text of web pages, by message passing over the tree of their blocks.

Whether a block is main text shows in its tag, its class names, its length and
its share of links, and in what surrounds it: an article's paragraphs are text
and a menu's entries are not.  So each block element of a page is a node that
is either content or not, tied to its parent; the top node is the page itself,
for text that stands directly in its body.  Sum-product message passing, up
to the root and down again, gives every node's exact probability of being
content.  Evidence and ties are counted from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.llm.labelled_pages import KEEP, PAGES

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript title textarea select button svg iframe object canvas".split())
RAW = frozenset("script style title textarea".split())
BLOCKS = frozenset("head address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element of these that is still open ends where a sibling starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Node:
    parent: int
    tag: str
    attributes: str
    chars: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """Block elements in page order, parents first, and the text blocks with the element each stands in."""
    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "", "")])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """A forgiving reader: end tags may be missing or too many, and nothing makes it fail."""
    page, open_tags, now = Page(), [], 0  # open: (tag, node to go back to)
    n_open: Counter[str] = Counter()
    pieces: list[str] = []
    at = links = silent = 0

    def say(text: str) -> None:
        if text and not silent:
            pieces.append(text)
            if links:
                page.nodes[now].link_chars += len(text)

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append((now, text))
            page.nodes[now].chars += len(text)

    def close(to: int) -> None:
        nonlocal now, links, silent
        for tag, back in reversed(open_tags[to:]):
            if tag in BLOCKS:
                end_block()
            n_open[tag] -= 1
            links -= tag == "a"
            silent -= tag in SILENT
            now = back
        del open_tags[to:]

    def last_open(tags: set[str], within: set[str]) -> int | None:
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in tags:
                return i
            if open_tags[i][0] in within:
                return None
        return None

    while token := _TOKEN.search(html, at):
        say(html[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if n_open[tag]:
                close(last_open({tag}, set()))
            continue
        if tag in BLOCKS:
            if (p := last_open({"p"}, BLOCKS - {"p"})) is not None:
                close(p)
            if tag in SIBLINGS and (s := last_open(SIBLINGS[tag], {"ul", "ol", "dl", "table"})) is not None:
                close(s)
            end_block()
        elif tag == "br":
            say(" ")
        if tag in VOID or token[0].endswith("/>") and tag not in BLOCKS | SILENT:
            continue
        open_tags.append((tag, now))
        n_open[tag] += 1
        links += tag == "a"
        silent += tag in SILENT
        if tag in BLOCKS:
            page.nodes.append(Node(now, tag, token[3]))
            now = len(page.nodes) - 1
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
    say(html[at:])
    close(0)
    end_block()
    return page


def _names(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    return {w for m in _NAMES.finditer(attributes) for w in re.findall("[a-z]+", " ".join(filter(None, m.groups())).lower())}


def _features(node: Node) -> tuple[str, ...]:
    size = min(int(math.log2(node.chars + 1)) // 2, 5)
    links = round(2 * node.link_chars / node.chars) if node.chars else "none"
    return f"size {size}", f"links {links}"


class ContentModel:
    """Log-odds of the evidence, and the ties between a node and its parent, from labelled pages."""

    def __init__(self, pages: Iterable[str] = PAGES, smooth: float = 0.3):
        seen, ties, self.known = (Counter(), Counter()), Counter(), {}
        totals, roots, n_roots = [0, 0], (Counter(), Counter()), [0, 0]
        for html in pages:
            page, labels = parse(html), [int(html.startswith(KEEP))]
            roots[labels[0]].update(_features(page.nodes[0]))
            n_roots[labels[0]] += 1
            for node in page.nodes[1:]:
                above = labels[node.parent]
                own = 1 if re.search(r"\bkeep\b", node.attributes) else 0 if re.search(r"\bdrop\b", node.attributes) else above
                labels.append(own)
                ties[above, own] += 1
                totals[own] += 1
                seen[own].update([*_features(node), f"<{node.tag}>", *_names(node.attributes)])

        def weights(seen: tuple[Counter, Counter], totals: list[int]) -> dict[str, float]:
            return {f: math.log((seen[1][f] + smooth) / (totals[1] + 2 * smooth) * (totals[0] + 2 * smooth) / (seen[0][f] + smooth))
                    for f in seen[0] | seen[1]}

        self.weight, self.root_weight = weights(seen, totals), weights(roots, n_roots)
        self.root_odds = (n_roots[1] + smooth) / (n_roots[0] + smooth)
        self.tie = [[(ties[a, b] + smooth) / (ties[a, 0] + ties[a, 1] + 2 * smooth) for b in (0, 1)] for a in (0, 1)]

    def evidence(self, node: Node) -> float:
        """How much more likely the node looks as it does if it is content."""
        key = node.tag, node.attributes
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = sum(self.weight.get(f, 0.0) for f in (f"<{node.tag}>", *_names(node.attributes)))
        return math.exp(max(-30.0, min(30.0, self.known[key] + sum(self.weight.get(f, 0.0) for f in _features(node)))))

    def marginals(self, page: Page) -> list[float]:
        """Each node's probability of being content, given the whole page."""
        n, tie = len(page.nodes), self.tie
        below = [[1.0, 1.0] for _ in range(n)]  # evidence of the subtree, for each state
        sent = [(1.0, 1.0)] * n  # what a node tells its parent
        for i in range(n - 1, 0, -1):
            b = below[i]
            b[1] *= self.evidence(page.nodes[i])
            total = b[0] + b[1]
            b[0], b[1] = b[0] / total, b[1] / total
            sent[i] = up = (tie[0][0] * b[0] + tie[0][1] * b[1], tie[1][0] * b[0] + tie[1][1] * b[1])
            above = below[page.nodes[i].parent]
            scale = up[0] + up[1]
            above[0], above[1] = above[0] * up[0] / scale, above[1] * up[1] / scale
            if above[0] + above[1] < 1e-200:
                above[0], above[1] = above[0] * 1e200, above[1] * 1e200
        # the page itself: text outside all block elements
        root = self.root_odds * math.exp(sum(self.root_weight.get(f, 0.0) for f in _features(page.nodes[0])))
        result = [root * below[0][1] / (below[0][0] + root * below[0][1])] * n
        for i in range(1, n):
            p = result[page.nodes[i].parent]
            without = ((1 - p) / sent[i][0], p / sent[i][1])  # the parent's belief without this node's message
            no = below[i][0] * (without[0] * tie[0][0] + without[1] * tie[1][0])
            yes = below[i][1] * (without[0] * tie[0][1] + without[1] * tie[1][1])
            result[i] = yes / (no + yes)
        return result

    def main_text(self, html: str) -> str:
        """The content blocks in page order, one to a line."""
        page = parse(html)
        content = self.marginals(page)
        return "\n".join(text for node, text in page.blocks if content[node] > 0.5)


def main_texts(pages: DataFrame, html_col: str = "html", out: str = "text", model: ContentModel | None = None) -> DataFrame:
    """``pages`` with the page source replaced by its main text in ``out``; NULL and empty pages have an empty one."""
    columns = [c for c in pages.columns if c not in (html_col, out)]
    model = model or ContentModel()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(h or "") for h in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), texts], names=[*columns, out])

    schema = pages.select(*columns, pages[html_col].cast("string").alias(out)).schema
    return pages.select(*columns, html_col).mapInArrow(extract, schema)


def page_report(pages: DataFrame) -> DataFrame:
    """Per page: its main text and the text's length."""
    return main_texts(pages.select("page_id", "url", "html")).selectExpr("page_id", "url", "text", "cast(length(text) as bigint) AS n_chars")
