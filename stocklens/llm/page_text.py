"""Main text of web pages by a tree-structured graphical model over their elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stocklens.llm.sample_pages import labelled_pages
from stocklens.sources.tables import read_table

# Elements that begin a block of their own. All others are part of the text around them.
BLOCKS = frozenset(
    "html head title body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol "
    "li dl dt dd table caption thead tbody tfoot tr th td blockquote pre figure figcaption address "
    "details summary form fieldset legend label button select option textarea dialog hr".split())
VOID = frozenset(("hr",))
# Elements whose open element of the same group ends where the next one begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
INSIDE_PARAGRAPH = frozenset(("label", "button", "select", "option", "textarea"))

# Texts are told apart by length in steps of so many characters; from three steps on, they are rare
# outside of the main text.
LENGTH_STEP = 80

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
CUES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
CUE_WORDS = re.compile(r"[a-z]+")


class Node(NamedTuple):
    """An element, or a run of text (``tag`` "#text"), with the number of its parent."""

    parent: int
    tag: str
    features: tuple[str, ...]
    text: str


def parse(html: str) -> list[Node]:
    """The page's block elements and their texts, parents before children.

    Scripts, styles and comments are left out, missing end tags are supplied and markup cut
    off at the end of the page is dropped. White space is reduced to single spaces.
    """
    nodes = [Node(-1, "#page", (), "")]
    stack = [0]
    pieces: list[str] = []
    linked = 0
    in_link = False

    def end_text() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            share = "most" if 2 * linked > len(text) else "some" if linked else "none"
            nodes.append(Node(stack[-1], "#text", (
                f"links {share}", f"length {min(len(text) // LENGTH_STEP, 3)}"), text))
        pieces.clear()
        linked = 0

    def close(tags: set[str] | frozenset[str], until: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                return
            if tag in until:
                return

    at = 0
    for match in MARKUP.finditer(html):
        if match.start() > at:
            pieces.append(html[at:match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            in_link = not match[2]
        elif tag in ("br", "img"):
            pieces.append(" ")
        elif tag in BLOCKS:
            end_text()
            in_link = False
            if match[2]:
                close({tag}, frozenset())
                continue
            if tag not in INSIDE_PARAGRAPH:
                close({"p"}, frozenset(("table", "div", "li", "td")))
            if tag in SIBLINGS:
                close(SIBLINGS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
            cues = {word for value in CUES.findall(match[4]) for word in CUE_WORDS.findall(value.lower())}
            nodes.append(Node(stack[-1], tag, (f"tag {tag}", *(f"cue {c}" for c in sorted(cues))), ""))
            if tag not in VOID:
                stack.append(len(nodes) - 1)
    pieces.append(html[at:])
    end_text()
    return nodes


class PageModel:
    """Content or boilerplate for each node of a page, tied along parent-child edges.

    Potentials are smoothed counts over labelled pages: how often a feature occurs in nodes
    of either state, and how often a child is content given its parent's tag and state. An
    element is content if it holds main text.
    """

    def __init__(self, pages: Iterable[tuple[str, list[str]]]):
        states, features, edges = Counter(), Counter(), Counter()
        for html, blocks in pages:
            nodes, main = parse(html), set(blocks)
            state = [node.text in main if node.text else False for node in nodes]
            for i in range(len(nodes) - 1, 0, -1):
                state[nodes[i].parent] |= state[i]
            for node, content in zip(nodes[1:], state[1:]):
                states[content] += 1
                features.update((f, content) for f in node.features)
                edges[nodes[node.parent].tag, state[node.parent], content] += 1
        self.features = {
            f: tuple((features[f, s] + 0.5) / (states[s] + 1.0) for s in (False, True))
            for f, _ in features}
        tags = {tag for tag, _, _ in edges}
        self.edges = {tag: self._edge(edges, (tag,)) for tag in tags}
        self.any_edge = self._edge(edges, tags)

    @staticmethod
    def _edge(edges: Counter, tags: Iterable[str]) -> tuple[tuple[float, float], ...]:
        """``[parent state][child state]`` probabilities over parents with these tags."""
        rows = []
        for parent in (False, True):
            no, yes = (sum(edges[tag, parent, child] for tag in tags) + 0.1 for child in (False, True))
            rows.append((no / (no + yes), yes / (no + yes)))
        return tuple(rows)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of content for each node, by sum-product up and down the tree."""
        belief = []
        for node in nodes:
            no = yes = 1.0
            for feature in node.features:
                a, b = self.features.get(feature, (1.0, 1.0))
                no, yes = no * a, yes * b
            belief.append([no / (no + yes), yes / (no + yes)])
        table = [self.edges.get(nodes[node.parent].tag, self.any_edge) for node in nodes]
        upward: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (a, b), (c, d) = table[i]
            no, yes = belief[i]
            up = upward[i] = (a * no + b * yes, c * no + d * yes)
            above = belief[nodes[i].parent]
            no, yes = above[0] * up[0], above[1] * up[1]
            above[:] = no / (no + yes), yes / (no + yes)
        for i in range(1, len(nodes)):
            (a, b), (c, d) = table[i]
            above, up = belief[nodes[i].parent], upward[i]
            no, yes = above[0] / up[0], above[1] / up[1]
            down = (no * a + yes * c, no * b + yes * d)
            no, yes = belief[i][0] * down[0], belief[i][1] * down[1]
            belief[i] = [no / (no + yes), yes / (no + yes)]
        return [yes for _, yes in belief]

    def extract(self, html: str) -> str:
        """The page's main text, one line for each block."""
        nodes = parse(html)
        return "\n".join(node.text for node, content in zip(nodes, self.marginals(nodes))
                         if node.text and content >= 0.5)


def extract_pages(pages: DataFrame, labelled: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page, empty if there is none.

    The model is trained on ``labelled`` pages, pairs of html and main text blocks, by
    default on made-up ones in common layouts. A null or empty page has an empty text.
    """
    model = pages.sparkSession.sparkContext.broadcast(PageModel(labelled or labelled_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.value.extract(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all stored pages, with its length in characters."""
    return extract_pages(read_table(spark, data_dir, "pages"))
