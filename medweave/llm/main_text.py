"""Main text of web pages by composite text density.

Every node of the page's tree gets a density: its characters per tag, scaled
down by the share that stands in links. Menus and notices have many tags and
links for little text. The node whose children's densities sum highest holds
the article, and the least density on its path up to the body is the
threshold that link lists inside it must reach to count as content.

Names such as "sidebar" and elements such as forms mark blocks as furniture.
They are hints: a marked block that holds nearly all of a page's text stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
NEVER_TEXT = frozenset(
    "head script style noscript template iframe button select textarea input svg canvas object audio video".split()
)
#: Elements that mark a block as page furniture.
FURNITURE_TAGS = frozenset("nav header footer aside form dialog menu".split())
#: Names that say what stands beside or inside a block, not what it is.
MODIFIER = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+", re.IGNORECASE)
#: A marked block stays if it holds this many times the unlinked text outside of marked blocks.
OUTWEIGHS = 10
#: Links that make a list a menu.
MENU_LINKS = 3
#: Words in class, id or role that mark a block as page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|banner|cookies?|consent|notices?|popup|modal|newsletter|"
    r"subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|footer|header|masthead|related|recommended|share|"
    r"sharing|social|comments?|replies|disqus|promo|widget|toolbar|pagination|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements that start a new block of text. Others, and line breaks, stay inside their block.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: A start tag that ends an open element of these kinds, as browsers do for omitted end tags.
CLOSES = {
    **{tag: ("p",) for tag in BLOCKS - {"body", "html"}},
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
    "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",),
}
#: Elements that such an implied end never reaches across.
WALLS = frozenset("ul ol dl table div section article main aside body html blockquote button td th".split())


class Node:
    """An element with its text and child elements in page order, and the counts below it."""

    __slots__ = ("tag", "parent", "content", "dropped", "marked", "plain", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, marked: bool = False):
        self.tag, self.parent, self.dropped, self.marked = tag, parent, dropped, marked
        self.content: list[Node | str] = []
        self.plain = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree; ``nodes`` lists it parents first. Forgives missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = Node("html", None, False)
        self.nodes = [self.open]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends = CLOSES.get(tag, ())
        node = self.open
        while ends and node.parent is not None:
            if node.tag in ends:
                self.open = node.parent
            elif node.tag in WALLS:
                break
            node = node.parent
        names = " ".join(value for key, value in attrs if value and key in ("class", "id", "role"))
        marked = tag in FURNITURE_TAGS or (
            bool(names) and tag not in ("html", "body", "main") and FURNITURE.search(MODIFIER.sub(" ", names)) is not None
        )
        new = Node(tag, self.open, self.open.dropped or tag in NEVER_TEXT, marked)
        self.open.content.append(new)
        self.nodes.append(new)
        if tag not in VOID:
            self.open = new

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.open
        while node.parent is not None and node.tag != tag:
            if node.tag in WALLS and tag not in WALLS:
                return
            node = node.parent
        if node.parent is not None:
            self.open = node.parent

    def handle_data(self, data: str) -> None:
        self.open.content.append(data)


def drop_furniture(nodes: list[Node]) -> None:
    """Drop the marked blocks with all they hold, but for those that hold nearly all of the page's unlinked text."""
    linked = {id(nodes[0]): False}
    for node in nodes[1:]:
        linked[id(node)] = node.tag == "a" or linked[id(node.parent)]
    for node in reversed(nodes):
        if not node.dropped and not linked[id(node)]:
            node.plain += sum(len(part.strip()) for part in node.content if type(part) is str)
        if node.parent is not None and not node.marked:
            node.parent.plain += node.plain
    outside = nodes[0].plain
    for node in nodes[1:]:
        if node.parent.dropped:
            node.dropped = True
        elif node.marked and node.plain > OUTWEIGHS * outside:
            outside += node.plain
        elif node.marked:
            node.dropped = True


def measure(nodes: list[Node]) -> None:
    """Composite text density of every node that may hold text, and the sum over its children."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        node.chars += sum(len(part.strip()) for part in node.content if type(part) is str)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page_links = nodes[0].link_chars / max(1, nodes[0].chars)
    for node in nodes:
        if node.chars and not node.dropped:
            tags, links, plain = max(1, node.tags), max(1, node.link_chars), max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + page_links * node.chars + math.e)
            ratio = node.chars / links * tags / max(1, node.link_tags)
            node.density = node.chars / tags * max(0.0, math.log(max(1.0, ratio)) / max(1.0, math.log(base + math.e - 1)))
            if node.parent is not None:
                node.parent.sum += node.density


def article_of(nodes: list[Node]) -> Node:
    """The node that holds the article: the largest sum, widened to its equally dense siblings. Menus inside it are dropped."""
    best = max((n for n in nodes if not n.dropped), key=lambda n: n.sum)
    path = [best]
    while path[-1].parent is not None and path[-1].tag != "body":
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    for node in nodes:
        if node.link_tags >= MENU_LINKS and node.density < threshold and node.link_chars * 2 > node.chars and node not in path:
            node.dropped = True
    for outer in reversed(path):
        if outer.tag in ("article", "main"):
            return outer
    for inner, outer in zip(path, path[1:]):
        parts = [p for p in outer.content if type(p) is Node and p is not inner and p.tag == inner.tag]
        if any(p.density >= threshold and p.link_chars * 2 < p.chars for p in parts):
            best = outer
    return best


def text_of(top: Node) -> str:
    """Text of a subtree: one line per block, with single spaces inside."""
    blocks: list[list[str]] = [[]]
    waiting: list[Node | str | None] = [top]
    while waiting:
        part = waiting.pop()
        if part is None:
            blocks.append([])
        elif type(part) is str:
            blocks[-1].append(part)
        elif not part.dropped:
            if part.tag in BLOCKS:
                blocks.append([])
                waiting.append(None)
            elif part.tag == "br":
                blocks[-1].append(" ")
            waiting.extend(reversed(part.content))
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(page: str) -> str:
    """The article of one page, without menus, headers, footers, adverts, forms, scripts and comments."""
    builder = TreeBuilder()
    builder.feed(page)
    builder.close()
    drop_furniture(builder.nodes)
    measure(builder.nodes)
    return text_of(article_of(builder.nodes))


def main_text(page: Column) -> Column:
    """The main text of each page; an empty string for a null page or one without text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract_main_text(page) for page in batch], dtype=object)

    return extract(F.coalesce(page, F.lit("")))
