"""Block elements of a web page as a tree, with their text and features."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var del".split()
)
# Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript title head iframe object svg math select textarea button option".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul figure".split()
)
CLOSES_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

# Elements and words in class, id and role attributes that name page furniture.
FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
FURNITURE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu menubar "
    "breadcrumb breadcrumbs header masthead footer sidebar aside complementary widget comment comments disqus reply replies "
    "respond cookie cookies consent gdpr notice notices alert popup modal overlay dialog share sharing social related "
    "recommended newsletter subscribe subscription signup login search form pagination pager toolbar copyright legal "
    "disclaimer contentinfo".split()
)
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content main post entry story body text".split())

FEATURES = (
    "bias", "page furniture by tag or name", "article by tag or name", "root", "heading", "paragraph", "list", "table",
    "container", "no own text", "own words", "own words of links", "own sentence marks", "all words", "all words of links",
    "share of page's words", "siblings of its kind", "inside page furniture",
)


def inside(parent: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Flags of the nodes with a marked ancestor."""
    above = parent.copy()
    out = (above >= 0) & marked[above]
    while (above >= 0).any():  # the ancestors looked at double each time
        inner = np.flatnonzero(above >= 0)
        out[inner] |= out[above[inner]]
        above[inner] = above[above[inner]]
    return out


class PageTree(HTMLParser):
    """Block elements in page order.  Text of inline elements belongs to the
    block around them; missing end tags are supplied as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names = [-1], ["body"], [frozenset()]
        self.pieces: list[tuple[int, str]] = []  # block and text; a border between blocks is (-1, " ")
        self.stats = [[0, 0, 0]]  # own words, own words of links, own sentence marks
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.blocks = [0]  # the open elements that are blocks
        self.hidden = 0
        self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.open.append((tag, -1))
            self.hidden += 1
            return
        if self.hidden and tag not in ("body", "article", "main"):
            if tag not in VOID:
                self.open.append((tag, -2))
            return
        if tag in ("html", "body"):
            self._leave_hidden()
            return
        if tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, -2))
            return
        self.pieces.append((-1, " "))
        if tag in CLOSES_PARAGRAPH:
            self._end(("p",), CLOSES_PARAGRAPH - {"p"} | {"td", "th", "li"})
        if tag in CLOSES_SAME:
            self._end(CLOSES_SAME[tag], {"ul", "ol", "menu", "dl", "table"})
        if tag in VOID:
            return
        self.parent.append(self._block())
        self.tags.append(tag)
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        self.names.append(frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower())))
        self.stats.append([0, 0, 0])
        self.open.append((tag, len(self.tags) - 1))
        self.blocks.append(len(self.tags) - 1)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section of an unknown kind, such as <![x y]>, is a comment that ends
        at its first >."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in HIDDEN:
            self.pieces.append((-1, " "))
        if tag not in ("html", "body"):
            self._end((tag,), frozenset() if tag not in INLINE else {"article", "td", "th", "div", "section"})

    def handle_data(self, data: str) -> None:
        if self.hidden or not data:
            return
        block = self._block()
        self.pieces.append((block, data))
        words = len(data.split())
        own = self.stats[block]
        own[0] += words
        own[1] += words if self.links else 0
        own[2] += sum(map(data.count, ".,;:?!"))

    def _block(self) -> int:
        return self.blocks[-1]

    def _leave_hidden(self) -> None:
        while self.open[-1][1] < 0:
            self._pop()

    def _pop(self) -> None:
        tag, kind = self.open.pop()
        if kind >= 0:
            self.blocks.pop()
        self.hidden -= kind == -1
        self.links -= tag == "a" and kind == -2 and self.links > 0

    def _end(self, tags: tuple[str, ...], limits: frozenset[str] | set[str]) -> None:
        """Close the innermost open element of the tags, and all inside it,
        unless an element of limits lies between."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                while len(self.open) > k:
                    self._pop()
                return
            if self.open[k][0] in limits:
                return

    def features(self) -> np.ndarray:
        """A row of FEATURES per block."""
        n = len(self.tags)
        own = np.array(self.stats, dtype=np.float64)
        whole = own.copy()
        for k in range(n - 1, 0, -1):  # children come after their parents
            whole[self.parent[k]] += whole[k]
        out = np.zeros((n, len(FEATURES)))
        kinds: dict[tuple[int, str], int] = {}
        for p, t in zip(self.parent, self.tags, strict=True):
            kinds[p, t] = kinds.get((p, t), 0) + 1
        for k, (tag, names) in enumerate(zip(self.tags, self.names, strict=True)):
            furniture = tag in FURNITURE_TAGS or bool(names & FURNITURE_WORDS)
            out[k, :9] = (
                1, furniture, not furniture and (tag in ARTICLE_TAGS or bool(names & ARTICLE_WORDS)), k == 0,
                len(tag) == 2 and tag[0] == "h" and tag[1].isdigit(), tag in ("p", "blockquote", "pre"),
                tag in ("ul", "ol", "li", "dl", "dt", "dd"), tag in ("table", "tbody", "tr", "td", "th"),
                tag in ("div", "section"),
            )
            out[k, 16] = np.log(kinds[self.parent[k], tag]) / 3
        out[:, 9] = own[:, 0] == 0
        out[:, 10] = np.log1p(own[:, 0]) / 4
        out[:, 11] = own[:, 1] / np.maximum(own[:, 0], 1)
        out[:, 12] = np.minimum(own[:, 2] / np.maximum(own[:, 0], 1), 1)
        out[:, 13] = np.log1p(whole[:, 0]) / 4
        out[:, 14] = whole[:, 1] / np.maximum(whole[:, 0], 1)
        out[:, 15] = whole[:, 0] / max(whole[0, 0], 1)
        out[:, 17] = inside(np.array(self.parent), out[:, 1] == 1)
        return out

    def text(self, content: np.ndarray) -> str:
        """Text of the blocks marked as content, white space made single."""
        return " ".join("".join(t if k < 0 or content[k] else " " for k, t in self.pieces).split())
