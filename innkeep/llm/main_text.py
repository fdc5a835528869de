"""Main text of web pages by composite text density.

Every node of a page gets its characters per tag, lowered where much of its text are
links.  The block whose children add up to the highest density lies in the article.  All
text of the article or main element around it is kept.  The least density on the way from
there up to the body is the threshold: along that way, neighbouring blocks at least as
dense belong to the article too.  On pages without such an element, neighbours are only
left out if they are also mostly links.  Elements that never hold article text (menus,
forms, scripts and the like, by tag or by class and id) are left out before.  Names can
mislead, and some pages lie in one form, so an element with the page's article or most of the
article's text stays all the same.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from innkeep.operators.admission import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNWANTED_TAGS = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas dialog".split()
)
# These may also wrap the whole article, or hold its title.
DOUBTFUL_TAGS = frozenset("form header".split())
PROSE = frozenset("article main p".split())
UNWANTED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A name's last word says what an element is, apart from words for its place or shape.
SHAPES = frozenset("area bar block body bottom box container content inner item items left links list outer right section slot top unit wrap wrapper".split())
ABSENT = frozenset("has no non with without hide hidden".split())  # "has-sidebar" names a neighbour
SITE = frozenset("blog global main masthead nav site top web".split())  # other headers than the site's hold titles
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
HEAD = frozenset("base link meta noscript script style template title".split())  # any other element ends an open head
# An opening tag of the key ends open elements of the values.
_ROWS = {"p", "td", "th", "tr"}
_GROUPS = _ROWS | {"caption", "colgroup", "thead", "tbody", "tfoot"}
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": _ROWS | {"caption", "colgroup"},
    "thead": _GROUPS, "tbody": _GROUPS, "tfoot": _GROUPS, "option": {"option"}, "optgroup": {"option", "optgroup"},
}


def unwanted_name(name: str) -> bool:
    """Whether one class, id or role is that of an element without article text."""
    words = re.findall(r"[a-z]+", re.sub(r"\d+x\d+", " ", name.lower()))
    if not words or not ABSENT.isdisjoint(words[:-1]):
        return False
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return words[-1] in UNWANTED_NAMES and (words[-1] != "header" or SITE.issuperset(words[:-1]))


class _Node:
    __slots__ = ("tag", "parent", "parts", "chars", "link_chars", "tags", "link_tags", "density", "total", "unwanted", "named")

    def __init__(self, tag: str, parent: _Node | None, unwanted: bool = False, named: bool = False):
        self.tag, self.parent, self.parts, self.unwanted, self.named = tag, parent, [], unwanted, named
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    """Nodes in page order; unwanted elements are parsed like others, but neither they nor what they hold are listed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("body", None)
        self.nodes = [self.root]
        self.feed(html)
        self.close()
        if any(n.named or n.tag in DOUBTFUL_TAGS for n in self.nodes):
            self._drop_doubtful()

    def _drop_doubtful(self) -> None:
        """Takes out elements with unwanted names or doubtful tags, but none that holds the article or most of its text.

        The article is the largest article element, else the largest main element, else the page.
        A form without paragraphs holds no article.  The header of an article, of a main element or
        of an element with paragraphs of its own holds a title.
        """
        size = {id(n): sum(len("".join(x.split())) for x in n.parts if isinstance(x, str)) for n in self.nodes}
        for node in reversed(self.nodes[1:]):
            size[id(node.parent)] += size[id(node)]
        largest = [max((n for n in self.nodes if n.tag == tag and not n.named), key=lambda n: size[id(n)], default=None) for tag in ("article", "main")]
        largest = [n for n in largest if n and size[id(n)]]
        article, needed, inside, prose = (largest or [self.root])[0], set(), set(), {id(n) for n in self.nodes if n.tag in PROSE}
        for node in reversed(self.nodes[1:]):
            if id(node) in prose:
                prose.add(id(node.parent))
        for node in largest:
            while node:
                needed.add(id(node))
                node = node.parent
        for node in self.nodes:
            if node is article or (node.parent and id(node.parent) in inside):
                inside.add(id(node))
            most = id(node) in inside and 2 * size[id(node)] > size[id(article)] and (node.tag != "form" or id(node) in prose)
            doubtful = node.named or (node.tag in DOUBTFUL_TAGS and not _holds_title(node))
            node.unwanted = bool(node.parent and node.parent.unwanted) or (doubtful and id(node) not in needed and not most)
        for node in self.nodes:
            node.parts = [x for x in node.parts if isinstance(x, str) or not x.unwanted]
        self.nodes = [n for n in self.nodes if not n.unwanted]

    def _end_head(self) -> None:
        node = self.at
        while node and node.tag != "head":
            node = node.parent
        if node:
            self.at = node.parent

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.at.tag == "head" and tag not in HEAD):
            self._end_head()
        if tag in ("html", "body"):
            return
        closes = ENDS.get(tag, set()) | (set() if tag in INLINE else {"p"})
        node = self.at
        while node.parent and (node.tag in closes or node.tag in INLINE):
            if node.tag in closes:
                self.at = node.parent
            node = node.parent
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split()
        child = _Node(tag, self.at, self.at.unwanted or tag in UNWANTED_TAGS, any(map(unwanted_name, names)))
        if not child.unwanted:
            self.at.parts.append(child)
            self.nodes.append(child)
        if tag not in VOID:
            self.at = child

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        node = self.at
        while node.parent and node.tag != tag:
            if tag in INLINE and tag not in ("td", "th") and node.unwanted and _is_block(node):
                return  # a stray end tag of a line's part ends no block
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self._end_head()
        if not self.at.unwanted:
            self.at.parts.append(data)


def _holds_title(node: _Node) -> bool:
    """Whether a header belongs to an article rather than to the page."""
    if node.tag != "header":
        return False
    if any(isinstance(x, _Node) and x.tag == "p" for x in node.parent.parts):
        return True
    while node and node.tag not in ("article", "main"):
        node = node.parent
    return node is not None


def _measure(nodes: list[_Node]) -> None:
    """Counts from the leaves up, then densities: children come after their parents in `nodes`."""
    for node in reversed(nodes):
        own = sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if not node.chars:
            continue
        c, lc, t, lt = node.chars, max(node.link_chars, 1), max(node.tags, 1), max(node.link_tags, 1)
        base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + linked * c + math.e)
        node.density = c / t * math.log(max(c / lc * t / lt, 1.0)) / max(math.log(base), 1.0)
        node.total = max(node.total, node.density if not any(_is_block(x) for x in node.parts) else 0.0)
        if node.parent and _is_block(node):
            node.parent.total += node.density


def _is_block(part: _Node | str) -> bool:
    return isinstance(part, _Node) and part.tag not in INLINE


def _mostly_links(parts: list[_Node | str]) -> bool:
    chars = sum(len("".join(x.split())) if isinstance(x, str) else x.chars for x in parts)
    return 2 * sum(x.link_chars for x in parts if isinstance(x, _Node)) > chars


def _beside(node: _Node, way: set[int], belongs: Callable[[_Node], bool]) -> list[_Node | str]:
    """Parts of a node on the way to the article: the way, blocks that belong to it, and lines of text that are not mostly links."""
    kept, line = [], []
    for part in node.parts:
        if id(part) in way or _is_block(part):
            kept += [] if _mostly_links(line) else line
            line = []
            if id(part) in way or belongs(part):
                kept.append(part)
        else:
            line.append(part)
    return kept + ([] if _mostly_links(line) else line)


def _blocks(start: _Node, way: set[int], belongs: Callable[[_Node], bool]) -> list[str]:
    """Texts of block elements in page order; on the way to the article, only of neighbours that belong to it."""
    blocks, text = [], []

    def flush() -> None:
        if line := " ".join("".join(text).split()):
            blocks.append(line)
        text.clear()

    todo = [start]
    while todo:
        part = todo.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            text.append(part)
        else:
            inside = _beside(part, way, belongs) if id(part) in way else part.parts
            if part.tag in INLINE:
                gap = [" "] if part.tag in ("br", "td", "th") else []
                todo += [*gap, *reversed(inside)]
            else:
                flush()
                todo += [None, *reversed(inside)]
    flush()
    return blocks


def extract(html: str | None) -> str:
    """Article text of one page, blocks joined by an empty line; empty if there is none.

    White space in a block counts as one space.  Pages without markup give their text.
    """
    tree = _Tree(html or "")
    _measure(tree.nodes)
    best = max(filter(_is_block, tree.nodes), key=lambda n: n.total)
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    threshold = min(n.density for n in way)
    article = max((i for i, n in enumerate(way) if n.tag in ("article", "main")), default=None)
    outside = {id(n) for n in way[(article or 0) + 1 :]}

    def belongs(block: _Node) -> bool:
        return block.density >= threshold or (article is None and not _mostly_links([block]))

    return "\n\n".join(_blocks(tree.root, outside, belongs))


def main_text(html: str = "html") -> Column:
    """The article text of each whole page; empty for null pages."""
    ship_package()

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(x) for x in pages.to_pylist()], pa.string())

    return text(F.col(html))
