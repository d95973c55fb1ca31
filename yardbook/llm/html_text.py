"""Main text of web pages, by a graphical model over the page's tree.

Every block element of a page is main content, or around it, or aside from it.  What an
element looks like speaks for one of these, and so does its parent.  Messages passed from the leaves to the
root and back give each element its marginal probability of being content.  Both kinds
of potentials are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.layouts import LABELLED_PAGES
from yardbook.llm.tables import hashed_sample, read_corpus

# Pages that the potentials are learned from, at most, besides the labelled ones.
SAMPLE = 500

_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    # A self-closed <svg/> is empty; the other elements cannot be closed that way.
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*+(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Words of a name, also of one like mainContent.
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Elements that stand apart from the text around them; all others, unknown ones too, are part of a line.
BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd dt td th".split())
# A start tag closes an open element of these kinds, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

MAIN_TAGS = {"article", "main"}
SIDE_TAGS = set("nav header footer aside form menu dialog button fieldset".split())
# Those of them that may also hold a title or the whole page.
LOOSE_TAGS = {"header", "form", "fieldset"}
MAIN_WORDS = set("article main content post entry story body text".split())
SIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs cookie cookies consent copyright disclaimer footer form header legal "
    "login masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo recommended related search share "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
TALK_WORDS = set("comment comments disqus reply replies respond".split())
# Names of readers' comments, but also of chapters.
UNSURE_WORDS = set("discussion feedback responses".split())
# What follows these in a name, as in has-comments, is something else on the page.
RELATING_WORDS = set("has with without no".split())


def words_of_names(attrs: str) -> set[str]:
    """The words of an element's classes, id and role that say what it is itself."""
    words = set()
    for value in _NAMED.findall(attrs):
        for name in value.strip("\"'").split():
            for word in _WORD.findall(name):
                if word.lower() in RELATING_WORDS:
                    break
                words.add(word.lower())
    return words


@dataclass
class Node:
    """A block element; ``chars`` counts the characters of text directly in it, ``linked`` those in links."""

    tag: str
    parent: int
    names: set[str] = field(default_factory=set)
    attrs: str = ""
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    nodes: list[Node]
    blocks: list[tuple[int, str]]  # node and text of each run between block boundaries, in page order


def parse(html: str | None) -> Page:
    """The block elements and text runs of a page, however badly its tags are nested."""
    html = html or ""
    nodes, blocks, parts = [Node("html", -1)], [], []
    open_nodes, link, at = [0], False, 0
    open_tags = Counter()

    def flush() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append((open_nodes[-1], text))
        parts.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            size = len(text) - text.count(" ")
            nodes[open_nodes[-1]].chars += size
            nodes[open_nodes[-1]].linked += size * link

    for match in _TAG.finditer(html):
        add(html[at : match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if name not in BLOCK:
            if name == "a":
                link = not match["end"]
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        link = False
        if match["end"]:
            while open_tags[name]:
                closed = nodes[open_nodes.pop()].tag
                open_tags[closed] -= 1
                if closed == name:
                    break
            continue
        ended = CLOSES.get(name, set())
        if nodes[open_nodes[-1]].tag == "p" or nodes[open_nodes[-1]].tag in ended:
            open_tags[nodes[open_nodes.pop()].tag] -= 1
        if name in ("hr", "html", "body", "head"):
            continue
        attrs = match["attrs"]
        nodes.append(Node(name, open_nodes[-1], words_of_names(attrs) if attrs else set(), attrs))
        open_nodes.append(len(nodes) - 1)
        open_tags[name] += 1
    add(html[at:])
    flush()
    return Page(nodes, blocks)


FEATURES = 17


def features(page: Page, named: bool = True) -> np.ndarray:
    """One row per element.  Without ``named``, tags that say what they hold count as plain divisions.

    Names alone don't decide: an element named for a sidebar or a form that holds most of the
    page's text is likely the frame around it.
    """
    count = len(page.nodes)
    chars, linked = np.array([n.chars for n in page.nodes], float), np.array([n.linked for n in page.nodes], float)
    for at in range(count - 1, 0, -1):
        chars[page.nodes[at].parent] += chars[at]
        linked[page.nodes[at].parent] += linked[at]
    rows = np.zeros((count, FEATURES))
    for at, node in enumerate(page.nodes):
        side, main, talk = bool(node.names & SIDE_WORDS), bool(node.names & MAIN_WORDS), bool(node.names & TALK_WORDS)
        side_tag = named and node.tag in SIDE_TAGS
        rows[at, :12] = (
            1,
            named and node.tag in MAIN_TAGS,
            side_tag,
            side and not main,
            main and not (side or talk),
            main and (side or talk),
            talk and not main,
            bool(node.names & UNSURE_WORDS),
            node.tag in TEXT_TAGS,
            node.tag in ("li", "ul", "ol"),
            node.chars > 0,
            (side or (side_tag and node.tag in LOOSE_TAGS)) and not talk,
        )
    share = (chars - linked) / max(chars[0] - linked[0], 1)
    rows[:, 11] *= share**3
    rows[:, 12] = share
    rows[:, 13] = linked / np.maximum(chars, 1)
    rows[:, 14] = np.log1p(chars) / 5
    rows[0, 15] = 1
    rows[:, 16] = [named and node.tag in LOOSE_TAGS for node in page.nodes]
    return rows


AROUND, CONTENT, ASIDE = range(3)


def labels(page: Page, marked: bool = False) -> np.ndarray | None:
    """The state of each element, by its marks if the page is ``marked``, else as tags that name their content tell.

    Elements are content, or around content, or aside from it.  None if no element is content.
    """
    states, apart = np.full(len(page.nodes), ASIDE), [False] * len(page.nodes)
    for at, node in enumerate(page.nodes[1:], 1):
        inherited = states[node.parent] == CONTENT
        if marked:
            marks = node.attrs.split()
            content = "y" in marks or (inherited and "n" not in marks)
        else:
            named_apart = node.names & (SIDE_WORDS | TALK_WORDS) and not node.names & MAIN_WORDS
            apart[at] = apart[node.parent] or node.tag in SIDE_TAGS or bool(named_apart)
            content = not apart[at] and (inherited or node.tag in MAIN_TAGS)
        states[at] = CONTENT if content else ASIDE
    for at in range(len(page.nodes) - 1, 0, -1):
        parent = page.nodes[at].parent
        if states[at] != ASIDE and states[parent] == ASIDE:
            states[parent] = AROUND
    return states if (states == CONTENT).any() else None


@dataclass
class TreeModel:
    """Potentials of a page's tree.

    ``weights`` has a column of feature weights per state, whose sums are log potentials;
    ``pairs`` the potential of each child's state below each parent's.
    """

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, page: Page) -> np.ndarray:
        """The probability of each state for each element, by passing messages up the tree and down again."""
        scores = features(page) @ self.weights
        belief = np.exp(scores - scores.max(axis=1, keepdims=True)).tolist()
        (aa, ac, ad), (ca, cc, cd), (da, dc, dd) = self.pairs.tolist()
        parents, up = [n.parent for n in page.nodes], [(1.0, 1.0, 1.0)] * len(belief)
        for at in range(len(belief) - 1, 0, -1):
            a, c, d = belief[at]
            x, y, z = aa * a + ac * c + ad * d, ca * a + cc * c + cd * d, da * a + dc * c + dd * d
            top = max(x, y, z)
            x, y, z = up[at] = max(x / top, 1e-9), max(y / top, 1e-9), max(z / top, 1e-9)
            a, c, d = belief[parents[at]]
            top = max(a * x, c * y, d * z)
            belief[parents[at]] = [max(a * x / top, 1e-99), max(c * y / top, 1e-99), max(d * z / top, 1e-99)]
        for at in range(1, len(belief)):
            (a, c, d), (x, y, z) = belief[parents[at]], up[at]
            a, c, d = a / x, c / y, d / z
            x, y, z = a * aa + c * ca + d * da, a * ac + c * cc + d * dc, a * ad + c * cd + d * dd
            a, c, d = belief[at]
            top = max(a * x, c * y, d * z)
            belief[at] = [max(a * x / top, 1e-99), max(c * y / top, 1e-99), max(d * z / top, 1e-99)]
        total = np.array(belief)
        return total / total.sum(axis=1, keepdims=True)

    def extract(self, html: str | None) -> str:
        """The text of the content elements, a line per block."""
        page = parse(html)
        if not page.blocks:
            return ""
        content = self.marginals(page).argmax(axis=1) == CONTENT
        return "\n".join(text for node, text in page.blocks if content[node])


def fit(pages: list[str]) -> TreeModel:
    """Learn the potentials from ``LABELLED_PAGES`` and from pages in which some tag says what is content.

    Each page is used twice, the second time as if its telling tags were plain divisions,
    so that pages without such tags can be read too.  Pages that tell nothing are skipped.
    """
    rows, known, weight, pairs = [], [], [], np.full((3, 3), 0.002)
    share_of_labelled = max(1.0, len(pages) / len(LABELLED_PAGES))
    for given, share, marked in [*((p, 1.0, False) for p in pages), *((p, share_of_labelled, True) for p in LABELLED_PAGES)]:
        page = parse(given)
        if (states := labels(page, marked)) is None:
            continue
        for named, part in ((True, 0.8), (False, 0.2)):
            rows.append(features(page, named))
            known.append(states)
            weight.append(np.full(len(states), part * share / len(states)))
        np.add.at(pairs, (states[[n.parent for n in page.nodes[1:]]], states[1:]), share / len(states))
    x, y, w = np.concatenate(rows), np.eye(3)[np.concatenate(known)], np.concatenate(weight)
    w = w / w.sum()
    weights, speed, size = (np.zeros((FEATURES, 3)) for _ in range(3))
    for step in range(1, 401):
        chance = np.exp(x @ weights)
        slope = x.T @ (w[:, None] * (chance / chance.sum(axis=1, keepdims=True) - y)) + 1e-5 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    # An element's features and its parent both tell how common a state is: count that once.
    weights[0] -= np.log(w @ y)
    return TreeModel(weights, pairs / pairs.sum(axis=1, keepdims=True))


def learn_layout(pages: DataFrame, sample: int = SAMPLE) -> TreeModel:
    """``fit`` on up to ``sample`` pages, those with the smallest hashes of their markup."""
    chosen = hashed_sample(pages.where("html is not null").select("html"), "html", sample)
    return fit([row.html for row in chosen.collect()])


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are
    left out.  White space within a block is one space, and blocks are lines.  Null or
    empty pages, and pages without content, have an empty text.  Other columns are ignored.
    """

    def extract(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            texts = [model.extract(html.as_py()) for html in table.column("html")]
            kept = [table.column("page_id"), table.column("url")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], ["page_id", "url", "text"])

    given = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    texts = given.mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``extract_text`` over the whole ``pages`` table of a folder."""
    pages = read_corpus(spark, tables_dir, "pages")
    return extract_text(pages, learn_layout(pages))
