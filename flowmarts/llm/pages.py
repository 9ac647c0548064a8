"""Extracting the main text of web pages with a tree-structured graphical model.

A page is a tree of blocks. Each node is content or not, hidden from us; what we see of it (its
tag, its class names, how much of its text is links) speaks for one or the other, and a node
mostly is what its parent is, depending on its tag. Sum-product messages, first from the leaves up and then from the
root down, give every node its probability given all that is seen on the page. So a short
paragraph is kept inside an article and dropped inside a menu.

The potentials are counted on labelled pages: pages whose main blocks carry the attribute
``data-main``. A set of composed pages in common layouts is included (see :func:`labelled_pages`).
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that only mark up text inside a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no page text. Browsers read the raw ones as plain characters up to their own closing tag, or
#: to the end of the page; the hidden ones hold elements, and mostly end with the element around them at the latest.
RAW = frozenset("script style noscript textarea title iframe".split())
HIDDEN = frozenset("template svg datalist select optgroup option".split())
#: HTML elements that cannot stand in a drawing, so that opening one ends it.
ENDS_SVG = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu "
                     "meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
TABLE = frozenset("caption table tbody tfoot thead tr td th".split())
#: Opening one of these ends an open paragraph; a list item ends the one before it, and so on.
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*+>|<[!/?A-Za-z][^>]*+\Z""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile("[a-z]+")


@dataclass
class Node:
    """A block element, or (without a tag) a run of text directly inside one."""

    tag: str
    parent: int
    names: str = ""
    marked: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def _last(tags: list[str], *wanted: str) -> int:
    """Place of the last of ``tags`` that is wanted, or -1."""
    return next((i for i in range(len(tags) - 1, -1, -1) if tags[i] in wanted), -1)


def _in_drawing(inside: list[str]) -> bool:
    """Whether the innermost rules are those of SVG, not those of HTML."""
    at = _last(inside, "svg", "foreignobject", "desc", "title", "select", "template")
    return at >= 0 and inside[at] == "svg"


def _stays_hidden(inside: list[str], tag: str, closing: bool, is_empty: bool, is_open: Callable[[str], bool]) -> bool:
    """Follow a tag met in hidden elements; ``inside`` has the open ones, outermost first. False
    if the tag ends them all and belongs to the page around them, where ``is_open`` looks."""
    while inside:
        wall = _last(inside, "select", "template")
        in_select = wall >= 0 and inside[wall] == "select" and not _in_drawing(inside)
        if in_select and (tag in TABLE and is_open("table") or not closing and tag in ("select", "input")):
            del inside[wall:]
            if tag == "select":
                return True
        elif closing:
            at = _last(inside, tag)
            if at >= max(wall, 0) or at >= 0 and tag == "template":
                del inside[at:]
                return True
            if wall >= 0 or not is_open(tag):
                return True
            inside.clear()
        elif _in_drawing(inside) and tag in ENDS_SVG:
            del inside[_last(inside, "svg"):]
        else:
            if tag in ("option", "optgroup") and inside[-1] == "option":
                inside.pop()
            if not (is_empty and (tag == "svg" or _in_drawing(inside)) or tag in VOID and not _in_drawing(inside)):
                inside.append(tag)
            return True
    return False


def block_tree(page: str) -> list[Node]:
    """The blocks and text runs of a page, parents before children. Never fails: unclosed and
    stray tags are handled as browsers do, in rough."""
    nodes, open_ = [Node("", -1)], [0]
    run: Node | None = None
    at, inline, inside = 0, Counter(), []
    blocks: Counter[str] = Counter()

    def is_open(tag: str) -> bool:
        return inline[tag] > 0 or blocks[tag] > 0

    def close(depth: int) -> None:
        blocks.subtract(nodes[i].tag for i in open_[depth:])
        del open_[depth:]

    def add_text(text: str) -> None:
        nonlocal run
        if inside:
            return
        if run is None:
            if not text.strip():
                return
            run = Node("", open_[-1])
            nodes.append(run)
        run.pieces.append(text)
        run.linked += len(text) if inline["a"] else 0

    while match := _TAG.search(page, at):
        add_text(page[at:match.start()])
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not closing and not _in_drawing(inside):
            run = None
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        is_empty = match[3].endswith("/")
        if inside and _stays_hidden(inside, tag, bool(closing), is_empty, is_open):
            continue
        if tag in INLINE:
            inline[tag] = max(0, inline[tag] + (-1 if closing else 1))
            if tag == "br":
                add_text(" ")
            continue
        run = None
        if closing:
            if blocks[tag]:
                close(next(i for i in range(len(open_) - 1, 0, -1) if nodes[open_[i]].tag == tag))
                inline.clear()
            continue
        if tag in HIDDEN:
            if not (tag == "svg" and is_empty):
                inside.append(tag)
            continue
        ends = SAME.get(tag, set()) | {"p"}
        if len(open_) > 1 and nodes[open_[-1]].tag in ends:
            close(-1)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[3])).lower()
        nodes.append(Node(tag, open_[-1], names, "data-main" in match[3]))
        if tag not in VOID:
            open_.append(len(nodes) - 1)
            blocks[tag] += 1
    add_text(page[at:])
    return nodes


def seen(node: Node) -> list[str]:
    """What the model sees of a node, apart from its tag."""
    if node.tag or node.parent < 0:
        return [f".{name}" for name in sorted(set(_WORD.findall(node.names)))]
    text = "".join(node.pieces)
    share = node.linked / max(len(text), 1)
    return [f"links {round(3 * share)}", f"length {min(len(text).bit_length(), 10) // 2}",
            f"ends {text.rstrip()[-1:] in tuple('.!?:;')}"]


def kind_of(nodes: list[Node], i: int) -> str:
    """A node's tag, and whether it stands directly on the page: there a paragraph may be part of
    an article that has no element of its own."""
    return nodes[i].tag + (" on page" if nodes[i].tag and nodes[nodes[i].parent].tag in ("", "html", "body") else "")


@dataclass(frozen=True)
class PageModel:
    """Log-odds of content for everything seen, and the chance that a node is content by its kind
    and by whether its parent is: an article may begin inside a page, a heading may not."""

    evidence: dict[str, float]
    follows: dict[str, tuple[float, float]]

    def content(self, nodes: list[Node]) -> list[float]:
        """Probability of being content for each node, by sum-product on the tree."""
        local = [math.exp(max(-12.0, min(12.0, sum(self.evidence.get(s, 0.0) for s in seen(n))))) for n in nodes]
        # A pair (not content, content) per node; the root is never content itself.
        own = [(1.0, odds) for odds in local]
        own[0] = (1.0, 0.0)
        up = [(1.0, 1.0)] * len(nodes)
        chances = [self.follows.get(kind_of(nodes, i), self.follows["*"]) for i in range(len(nodes))]
        for i in range(len(nodes) - 1, 0, -1):
            message = [(1 - p) * own[i][0] + p * own[i][1] for p in chances[i]]
            total = sum(message)
            up[i] = (message[0] / total, message[1] / total)
            above = own[nodes[i].parent]
            mixed = (above[0] * up[i][0], above[1] * up[i][1])
            scale = sum(mixed)
            own[nodes[i].parent] = (mixed[0] / scale, mixed[1] / scale)
        belief = own[:]
        for i in range(1, len(nodes)):
            parent = belief[nodes[i].parent]
            rest = [parent[s] / up[i][s] if up[i][s] else 0.0 for s in (0, 1)]
            inside = rest[0] * chances[i][0] + rest[1] * chances[i][1]
            down = (sum(rest) - inside, inside)
            mixed = (own[i][0] * down[0], own[i][1] * down[1])
            scale = sum(mixed) or 1.0
            belief[i] = (mixed[0] / scale, mixed[1] / scale)
        return [b[1] for b in belief]

    def main_text(self, page: str | None) -> str:
        """The main text: content blocks in page order, two line feeds between them."""
        nodes = block_tree(page or "")
        kept = [n.text for n, p in zip(nodes, self.content(nodes), strict=True) if not n.tag and n.parent >= 0 and p > 0.5]
        return "\n\n".join(text for text in kept if text)


def learn_pages(pages: Iterable[str]) -> PageModel:
    """Count the potentials on labelled pages. A node is content if it carries ``data-main`` or
    lies inside one that does."""
    counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    totals: Counter[bool] = Counter()
    pairs: Counter[tuple[str, bool, bool]] = Counter()
    for page in pages:
        nodes, state = block_tree(page), []
        for i, node in enumerate(nodes):
            above = node.parent >= 0 and state[node.parent]
            # An unmarked block inside the article is a foreign body; text is what its block is.
            state.append(above if not node.tag else node.marked)
            if node.parent >= 0:
                pairs.update([(kind_of(nodes, i), above, state[-1]), ("*", above, state[-1])])
            totals[state[-1]] += 1
            counts[state[-1]].update(seen(node))
    evidence = {s: math.log((counts[True][s] + 0.5) / (totals[True] + 1)) - math.log((counts[False][s] + 0.5) / (totals[False] + 1))
                for s in counts[True] | counts[False]}
    follows = {tag: tuple((pairs[tag, s, True] + 0.1) / (pairs[tag, s, True] + pairs[tag, s, False] + 0.2) for s in (False, True))
               for tag, _, _ in pairs}
    return PageModel(evidence, follows)


def labelled_pages(count: int = 2000, seed: int = 5) -> Iterator[str]:
    """Composed pages in common layouts, with made-up words, to learn from."""
    draw = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(draw.choices("aeiounrstlhdm", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))]
        return " ".join(words).capitalize() + draw.choice([".", ".", ".", "", "?"])

    def links(low: int, high: int) -> str:
        return "".join(f'<li><a href="/x">{text(1, 3)}</a></li>' for _ in range(draw.randint(low, high)))

    def named(tags: str, names: str, inner: str) -> str:
        tag, name = draw.choice(tags.split()), draw.choice(names.split())
        return f'<{tag} {draw.choice(["class", "id"])}="{name}">{inner}</{tag}>'

    def prose(low: int, high: int) -> str:
        return "".join(f"<p>{text(2, 40)}</p>" for _ in range(draw.randint(low, high)))

    def other() -> str:
        return draw.choice([
            lambda: f"<nav><ul>{links(2, 8)}</ul></nav>", lambda: f"<header><{(h := draw.choice(['h1', 'h2', 'p']))}>{text(1, 5)}</{h}><ul>{links(0, 4)}</ul></header>",
            lambda: f"<footer>{text(3, 25)}</footer>", lambda: f"<footer><p>{text(3, 25)}</p><ul>{links(0, 4)}</ul></footer>",
            lambda: f"<aside><h3>{text(1, 4)}</h3>{prose(1, 3)}</aside>", lambda: f"<form><p>{text(1, 6)}</p><button>Go</button></form>",
            lambda: named("div ul", "menu nav navbar navigation breadcrumb breadcrumbs", links(2, 8)),
            lambda: named("div section", "ad ads advert advertisement banner sponsor sponsored promo", text(3, 30)),
            lambda: named("div section", "cookie cookies consent notice alert popup modal newsletter subscribe", prose(1, 2)),
            lambda: named("div section", "sidebar widget related recommended share social", f"<h4>{text(1, 4)}</h4>{prose(0, 2)}<ul>{links(1, 5)}</ul>"),
            lambda: named("div section ol", "comments comment replies discussion responses", "".join(
                named("div li", "comment reply user", f"<p>{text(3, 40)}</p>") for _ in range(draw.randint(1, 5)))),
            lambda: named("div", "header footer masthead copyright topbar bottom", f"<{(h := draw.choice(['h1', 'h2', 'p']))}>{text(1, 12)}</{h}>"),
        ])()

    def main_block() -> str:
        return draw.choice([
            lambda: f"<p data-main>{text(1, 80)}</p>", lambda: f"<p data-main>{text(1, 80)}</p>", lambda: f"<p data-main>{text(1, 80)}</p>",
            lambda: f"<h2 data-main>{text(1, 8)}</h2>", lambda: f"<blockquote data-main><p data-main>{text(4, 40)}</p></blockquote>",
            lambda: f"<{(tag := draw.choice(['ul', 'ol']))} data-main>" + "".join(
                f"<li data-main>{text(2, 15)}</li>" for _ in range(draw.randint(2, 6))) + f"</{tag}>",
            lambda: f"<{(tag := draw.choice(['section', 'section', 'div']))} data-main><h2 data-main>{text(1, 8)}</h2>" + "".join(
                f"<p data-main>{text(2, 60)}</p>" for _ in range(draw.randint(1, 4))) + f"</{tag}>",
            lambda: f"<pre data-main>{text(3, 20)}</pre>",
            lambda: f"<table data-main><tr data-main><td data-main>{text(1, 4)}</td><td data-main>{text(1, 4)}</td></tr></table>",
        ])()

    for _ in range(count):
        title = f"<h1 data-main>{text(2, 12)}</h1>"
        if draw.random() < 0.25:
            title = f"<header data-main>{title}{f'<p data-main>{text(3, 20)}</p>' if draw.random() < 0.3 else ''}</header>"
        blocks = [title] + [main_block() for _ in range(draw.randint(1, 12))]
        if draw.random() < 0.25:
            blocks.insert(draw.randint(1, len(blocks)), other())
        tag = draw.choice(["article", "article", "main", "div", "section"])
        name = draw.choice(["content", "article", "post", "entry", "story", "main", "text"])
        label = f' class="{name}"' if tag in ("div", "section") or draw.random() < 0.3 else ""
        article = f"<{tag}{label} data-main>{''.join(blocks)}</{tag}>"
        if draw.random() < 0.15:
            yield f"<html><body>{other()}{''.join(blocks)}{''.join(other() for _ in range(draw.randint(1, 4)))}</body></html>"
            continue
        around = [other() for _ in range(draw.randint(2, 7))]
        around.insert(draw.randint(0, len(around)), article)
        body = "".join(around)
        yield f"<html><body>{body if draw.random() < 0.6 else f'<div class=wrapper>{body}</div>'}</body></html>"


@cache
def page_model() -> PageModel:
    """The model learned from the included pages."""
    return learn_pages(labelled_pages())


def main_text(page: str | Column, model: PageModel | None = None) -> Column:
    """Column function: the main text of an HTML page; empty if it has none."""
    model = model or page_model()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(p) for p in pages], dtype=object)

    return extract(F.col(page) if isinstance(page, str) else page)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, its main ``text`` and ``n_chars``."""
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
