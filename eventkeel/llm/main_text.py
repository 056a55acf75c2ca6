"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page becomes a flat list of blocks.  Each block is described by its number of
words and its link density, by those of its neighbours, and by whether the page's
own markup places it in the article or among menus, notices and the like.  The
tree learns from the labelled blocks of a few example pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventkeel.llm.tables import read

# Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|svg|iframe|object|canvas|title|select|textarea|button|math|video|audio"
# The attributes of a tag; possessive, and ended by the next tag, so that broken markup is passed over once.
_REST = r"(?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})(?=[\s/>]){_REST}(?:(?<=/)>|>.*?(?:</(?P=silent)\s*+>|\Z))"
    rf"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>{_REST})>|<[!?][^<>]*+>", re.S | re.I)
# Elements inside a line of text; every other element starts a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form menu dialog fieldset".split())
_MAIN = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Parts of the names that pages give to what surrounds an article, and parts that say nothing about it.
_APART = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
                   "promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored "
                   "subscribe toolbar topbar widget".split())
_NEUTRAL = frozenset("area articles bar block body bottom box buttons column container content form global group header inner item left "
                     "links list main outer page panel posts primary right secondary section site slot stories thread top unit widgets wrap "
                     "wrapper".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
_LABEL = "data-main"


def _names_surroundings(rest: str) -> bool:
    """Whether a class, id or role among the attributes names surroundings as a whole, as in "site-footer"."""
    if "=" not in rest:
        return False
    for found in _NAMED.findall(rest):
        for name in "".join(found).split():
            parts = {part.lower().rstrip("0123456789") for part in _PART.split(name)} - {""}
            if parts & _APART and parts <= _APART | _NEUTRAL:
                return True
    return False


class Block(NamedTuple):
    """A block's text, words, words in links, whether in an article and a heading, what sets it apart, its label in examples."""

    text: str
    words: int
    linked: int
    main: bool
    heading: bool
    apart: int  # number of the outermost element that sets it apart, 0 for none
    label: bool


class _Element(NamedTuple):
    name: str = ""
    main: bool = False
    heading: bool = False
    apart: int = 0
    label: bool = False


def blocks(page: str) -> list[Block]:
    """Flat text blocks of a page in their order; broken markup is read as far as it goes."""
    found: list[Block] = []
    stack = [_Element()]
    unclosed: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = position = elements = 0

    def text_until(end: int) -> None:
        nonlocal linked
        if end > position:
            piece = html.unescape(page[position:end])
            parts.append(piece)
            if links:
                linked += len(piece.split())

    def finish() -> None:
        nonlocal linked
        if parts:
            words = "".join(parts).split()
            if words:
                found.append(Block(" ".join(words), len(words), min(linked, len(words)), *stack[-1][1:]))
            parts.clear()
        linked = 0

    def leave() -> str:
        name = stack.pop().name
        unclosed[name] -= 1
        return name

    for token in _TOKEN.finditer(page):
        text_until(token.start())
        position = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if token["close"] else 1
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        finish()
        if token["close"]:
            while unclosed[name] and leave() != name:
                pass
            continue
        if name in _VOID or token["rest"].endswith("/"):
            continue
        if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1].name == name:
            leave()  # these end where the next one begins
        around, elements = stack[-1], elements + 1
        sets_apart = name in _ASIDE or (name == "header" and not around.main) or (
            name not in ("html", "body") and _names_surroundings(token["rest"]))
        stack.append(_Element(name, around.main or name in _MAIN, around.heading or name in _HEADINGS,
                              around.apart or (elements if sets_apart else 0), around.label or _LABEL in token["rest"]))
        unclosed[name] += 1
    text_until(len(page))
    finish()
    return found


def _around_the_page(found: list[Block]) -> set[int]:
    """Elements that seem to set blocks apart but hold most of the page's text and a heading, like a form around it all."""
    words, headings = Counter(), set()
    for block in found:
        words[block.apart] += block.words
        if block.heading:
            headings.add(block.apart)
    return {apart for apart in headings if 2 * words[apart] > words.total()}


def features(found: list[Block]) -> np.ndarray:
    """Per block: words and link density of itself, the one before and the one after; where it lies; set apart; heading.

    It lies in an article (0), on a page without one (1), or outside the page's article (2).
    """
    own = np.array([(b.words, b.linked / b.words) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    has_main, pages = any(b.main for b in found), _around_the_page(found)
    place = np.array([(0 if b.main else 1 + has_main, b.apart > 0 and b.apart not in pages, b.heading) for b in found], float).reshape(-1, 3)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), place]) if len(own) else np.zeros((0, 9))


class Node(NamedTuple):
    """A split (feature, limit, lower and higher branch), or a leaf whose ``feature`` is None."""

    keep: bool
    feature: int | None = None
    limit: float = 0.0
    lower: "Node | None" = None
    higher: "Node | None" = None


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5) -> Node:
    """Decision tree that splits where the Gini impurity falls most."""
    keep = bool(y.mean() >= 0.5)
    best = (0.0, 0, 0.0)
    for feature in range(x.shape[1]) if depth and 0 < y.sum() < len(y) else ():
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            gain = y.sum() * (1 - y.mean()) - impurity
            if gain > best[0] + 1e-9:
                best = (gain, feature, limit)
    gain, feature, limit = best
    if not gain:
        return Node(keep)
    low = x[:, feature] <= limit
    return Node(keep, feature, limit, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1))


def decide(node: Node, x: np.ndarray) -> np.ndarray:
    """The tree's verdict for every row of ``x``."""
    if node.feature is None:
        return np.full(len(x), node.keep)
    low = x[:, node.feature] <= node.limit
    result = np.empty(len(x), bool)
    result[low], result[~low] = decide(node.lower, x[low]), decide(node.higher, x[~low])
    return result


# Made-up pages for training.  Elements marked data-main hold the main text.
EXAMPLES = (
    """<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport and leisure</a></ul></nav>
    <div class="ad">Buy two pairs of shoes today and get the third one free of charge.</div>
    <article data-main><h1>Bridge reopens</h1><p>The old bridge over the river opened again on Monday after two years of work.
    <p>Yes.<p>Traffic is expected to return to normal within a week, the town said, and <a href="/b">buses</a> run again.
    <aside>Three more stories about bridges</aside></article>
    <footer>&copy; 2020 The Town Paper. All rights reserved. Printed in the old mill by the river.</footer>""",
    """<header><h2>My garden diary</h2><p>Notes on soil, seeds and weather by an amateur</p></header>
    <div id="content" data-main><h1>Planting beans</h1><p>Beans like warm soil, so wait until the last frost has passed before you sow.</p>
    <p>Sow them two fingers deep.</p><p>Water the row well and keep the birds away with a net until the leaves are out.</p></div>
    <div class="comments"><p>Great advice, I tried this last year and we had beans until October!</p><p>Thanks.</p></div>
    <div class="sidebar"><p><a href="/1">Older notes</a></p><p>Written by somebody who likes gardens, rain and long walks.</p></div>""",
    """<div class="cookie-notice"><p>We use cookies to make this site work and to learn how it is used by our visitors.</p></div>
    <main data-main><h1>Opening hours</h1><p>Monday to Friday</p><ul><li>Nine to five</li><li>Closed at noon</li></ul>
    <p>The library is closed on public holidays and during the first week of August.</p></main>
    <form><p>Send us a message and we will answer within two working days if we can.</p></form>
    <footer><a href="/imprint">Imprint</a> <a href="/privacy">Privacy</a></footer>""",
    """<table><tr><td><a href="/a">Archive</a> <a href="/l">Links</a> <a href="/c">Contact</a></td></tr></table>
    <p data-main>This page has no markup to speak of, yet it tells a short story about a fox that lived near a farm.</p>
    <p data-main>The fox was careful and came only at night, when the dogs were asleep and the moon was hidden.</p>
    <p><a href="/next">Next story</a></p><p><a href="/top">Back to the top</a></p>""",
    """<div>The valley's own magazine for walkers, riders and readers since the year of the flood</div>
    <article data-main><h1>Short</h1><p>To.</p><p>One line.</p><ul><li><a href="/x">A linked source of the article</a></li></ul>
    <p>Another paragraph that closes the text with a few more words than before.</p></article>
    <div class="related"><p>You may also like these long and interesting articles from our archive of the past ten years.</p></div>
    <div>Made with care in the valley by a small team of friends and volunteers.</div>""",
    """<form id="page"><div class="layout-sidebar-right"><div data-main><h1><a href="/p">Paint that lasts</a></h1>
    <p>Wood that stands outside needs a new coat every few years, or it turns grey and begins to crack.</p>
    <p>Sand it first.</p><p>Then put on two thin coats and let each one dry for a day, as thick ones never dry.</p></div>
    <p><a href="/q">How to choose the right brush for every kind of paint</a></p><p><a href="/r">Doors</a></p></div></form>""",
    """<p><a href="/t">Ten quiet places for a walk with your dog this weekend</a></p>
    <article class="post category-social" data-main><h2><a href="/w">Where the path ends</a></h2><p>The path ends at a gate that has been shut since the storm.</p>
    <p><a href="/m">See the map</a></p><p>Walkers can go round by the mill, which takes half an hour more.</p></article>
    <p><a href="/u">What to pack when you stay out overnight in the hills</a></p><p>Copyright of the hiking club</p>""",
    """<div class="entry"><div data-main><h2><a href="/s">Soup for cold days</a></h2><p>Cut the onions and fry them slowly in butter until they are soft and
    golden, then add the flour, stir for a minute, pour in the stock and let everything simmer for at least half an hour.</p>
    <p>Serve hot.</p></div><p><a href="/b">Bread that needs no kneading</a></p><p><a href="/j">Plum jam</a></p></div>
    <p><a href="/all">All recipes from this kitchen in one long list</a></p>""",
)


def train(pages: tuple[str, ...] = EXAMPLES) -> Node:
    """Learn the tree from pages whose main text is marked."""
    found = [blocks(page) for page in pages]
    x = np.vstack([features(own) for own in found])
    y = np.array([b.label and (not b.apart or b.apart in _around_the_page(own)) for own in found for b in own], float)
    # Every block is also shown between neighbours of other blocks, or chance neighbours on a few pages would become rules.
    mixed = [np.hstack([x[:, :2], np.roll(x[:, 2:6], shift, axis=0), x[:, 6:]]) for shift in range(0, len(x), 5)]
    return grow(np.vstack(mixed), np.tile(y, len(mixed)))


def main_text(page: str, tree: Node) -> str:
    """Main text of a page: its kept blocks, one per line."""
    found = blocks(page)
    return "\n".join(b.text for b, keep in zip(found, decide(tree, features(found))) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars.  White space within a block becomes
    one blank and blocks are joined by line feeds.  A null or empty html, or a
    page without main text, gives an empty text.  Repeated rows stay.
    """
    tree = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return extract(read(spark, folder, "pages"))
