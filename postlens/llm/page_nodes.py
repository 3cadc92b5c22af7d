"""Web pages as trees of block elements, with the text runs and features of each element."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

# Elements that begin and end blocks of text; all others are part of the text around them.
BLOCKS = frozenset(
    "html body main article section div header footer nav aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption blockquote pre figure figcaption details summary address hr dialog menu".split())
HIDDEN = frozenset("head title script style noscript template svg math iframe object select option textarea button input".split())
# What can stand in a head; anything else ends one that is still open.
IN_HEAD = frozenset("title base link meta script style noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening element closes an open one of these kinds, when no other container lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = BLOCKS - {"p", "h1", "h2", "h3", "h4", "h5", "h6", "hr"}

# Words in tag names, classes, ids and roles that hint at text or at what surrounds it.
TEXT_WORDS = frozenset("article main content contents post entry story text body prose page blog news wiki reader".split())
FRAME_WORDS = frozenset(
    "nav navigation navbar menu header footer aside sidebar side rail breadcrumb breadcrumbs toolbar pagination pager "
    "ad ads advert advertisement adverts sponsor sponsored promo promotion banner teaser related recommended "
    "cookie cookies consent notice alert popup modal overlay newsletter subscribe signup login search form widget "
    "share sharing social comment comments reply replies disqus respond discussion copyright legal masthead skip".split())
PARAGRAPHS = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 figure figcaption".split())
_WORDS = re.compile(r"[a-z]+")
LABEL = "data-is-text"

FEATURES = (
    "depth", "log_chars", "link_share", "log_chars_per_tag", "log_own_chars", "children", "siblings", "share_of_parent",
    "place_among_siblings", "text_words", "frame_words", "text_words_above", "frame_words_above", "is_paragraph",
    "is_list", "share_of_page", "paragraphs_inside", "commas_per_100_chars")


@dataclass
class Node:
    tag: str
    parent: int
    words: frozenset[str]
    label: int
    chars: int = 0
    link_chars: int = 0
    commas: int = 0
    tags: int = 1
    paragraphs: int = 0
    own_chars: int = 0
    children: list[int] = field(default_factory=list)


class Page(HTMLParser):
    """Parses a page into ``nodes``, parents first, and ``runs`` of text as (node, text) in page order."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, frozenset(), 0)]
        self.runs: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]  # every open element with its nearest block
        self.hidden = self.links = 0
        self.pending: list[str] = []
        self.feed(html or "")
        self.close()
        self._end_run()
        self._sum_up()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head(tag == "body")
        if tag in VOID:
            if tag == "hr":
                self._end_run()
            elif tag == "br":
                self.pending.append(" ")
            self.nodes[self.open[-1][1]].tags += 1
            return
        block = self.open[-1][1]
        if tag in BLOCKS:
            self._end_run()
            self._close_open({"p", *CLOSES.get(tag, ())})
            values = dict(attrs)
            named = " ".join(values.get(x) or "" for x in ("class", "id", "role")).lower()
            parent, block = self.open[-1][1], len(self.nodes)
            self.nodes.append(Node(tag, parent, frozenset((tag, *_WORDS.findall(named))), int(LABEL in values)))
            self.nodes[parent].children.append(block)
        else:
            self.nodes[block].tags += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        self.open.append((tag, block))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_run()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close_from(at)
                break
            if tag not in CONTAINERS and self.open[at][0] in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.hidden:
            return
        self.pending.append(data)
        if self.links:
            self.nodes[self.open[-1][1]].link_chars += len(data)

    def _end_head(self, with_contents: bool = False) -> None:
        """Close a head that has no end tag; one with an open element inside only ``with_contents``."""
        if self.open[-1][0] == "head":
            self._close_from(len(self.open) - 1)
        elif with_contents and self.hidden:
            at = next((i for i, (tag, _) in enumerate(self.open) if tag == "head"), None)
            if at is not None:
                self._close_from(at)

    def _close_open(self, tags: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self._close_from(at)
                break
            if self.open[at][0] in CONTAINERS:
                break

    def _close_from(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def _end_run(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending.clear()
        if text:
            node = self.open[-1][1]
            self.runs.append((node, text))
            self.nodes[node].own_chars += len(text)
            self.nodes[node].commas += text.count(",")

    def _sum_up(self) -> None:
        for node in reversed(self.nodes):
            node.chars += node.own_chars
            node.paragraphs += node.tag == "p"
            if node.parent >= 0:
                parent = self.nodes[node.parent]
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.commas += node.commas
                parent.tags += node.tags
                parent.paragraphs += node.paragraphs

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` per node."""
        rows, above = [], []
        total = max(self.nodes[0].chars, 1)
        places = {child: i for node in self.nodes for i, child in enumerate(node.children)}
        for i, node in enumerate(self.nodes):
            depth, text_above, frame_above = above[node.parent] if node.parent >= 0 else (0, 0, 0)
            parent = self.nodes[max(node.parent, 0)]
            text, frame = len(node.words & TEXT_WORDS), len(node.words & FRAME_WORDS)
            above.append((depth + 1, text_above + text, frame_above + frame))
            rows.append((
                depth, node.chars, node.link_chars / max(node.chars, 1), node.chars / node.tags, node.own_chars, len(node.children),
                len(parent.children), node.chars / max(parent.chars, 1), places.get(i, 0) / max(len(parent.children), 1), text, frame,
                text_above, frame_above, node.tag in PARAGRAPHS, node.tag in ("ul", "ol", "li"), node.chars / total,
                node.paragraphs, 100 * node.commas / max(node.chars, 1)))
        out = np.array(rows, np.float64)
        out[:, [1, 3, 4]] = np.log1p(out[:, [1, 3, 4]])
        return out
