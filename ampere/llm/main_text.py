"""Extract the main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quote counts only right after an equals sign. A tag that never ends reaches to the end of the page.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')?|[^=>])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold article text, and names that mark such elements if they hold little of the page's text.
OUTSIDE = RAW | frozenset("head nav footer aside button select option menu dialog svg canvas object video audio".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert "
    "popup modal overlay newsletter subscribe signup sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer "
    "header masthead topbar toolbar comment comments disqus reply replies respond share sharing social related recommended widget "
    "search login complementary contentinfo".split())
REMARKS = frozenset("comment comments disqus reply replies respond".split())
LOOSE = frozenset("banner complementary form header widget".split())  # also usual on the article's own elements
LAYOUT = frozenset("container content has layout main no page site with without wrap wrapper".split())  # "has-sidebar" is no sidebar
LITTLE = 1 / 3  # share of the page's text
TEASER = 1 / 10  # an article element with less of the page's text says nothing about the rest
CONTENT = frozenset({"article", "main"})
# An open element of the second kind ends where one of the first kind begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
SCOPES = frozenset("ul ol dl table article main section div body td th blockquote".split())
STOPS = SCOPES | frozenset("p li dt dd tr option".split())


class Node:
    __slots__ = ("tag", "parent", "children", "begin", "end", "chars", "tags", "link_chars", "link_tags", "density", "total", "skip", "marks",
                 "firm", "content", "stop")

    def __init__(self, tag: str, parent: "Node | None", begin: int, skip: bool = False):
        self.tag, self.parent, self.begin, self.end, self.skip = tag, parent, begin, begin, skip
        self.children, self.chars, self.tags, self.link_chars, self.link_tags = [], 0, 0, 0, 0
        self.density = self.total = 0.0
        self.marks = self.firm = frozenset()
        self.content = tag in CONTENT or parent is not None and parent.content  # in an article or main element
        self.stop = self if tag in STOPS or parent is None else parent.stop  # the nearest element that may end, or keeps others from it


def _outside(tag: str, attributes: str, content: bool) -> bool:
    if tag in OUTSIDE or tag == "header" and not content:
        return True
    return bool(attributes) and tag not in CONTENT and tag not in ("html", "body") and bool(_HIDDEN.search(attributes))


def _mark(node: Node, attributes: str) -> None:
    """Note what speaks for an element lying outside the article: words of its names, and being a form.

    Marks are firm if the name says what the element is, and not how the page around it is laid out.
    """
    if node.tag in CONTENT or node.tag in ("html", "body"):
        return
    marks, firm = {"form"} if node.tag == "form" else set(), set()
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = {w.lower() for w in _WORD.findall(name)}
            found = words & MARKS
            marks |= found
            if not words & LAYOUT:
                firm |= found - LOOSE
    node.marks, node.firm = frozenset(marks - {"header"} if node.content else marks), frozenset(firm)


def drop_marked(root: Node, runs: list[str]) -> None:
    """Take out the marked elements and their text, unless the page's text is in them.

    Reader comments go whenever the page has other text, and elements with other firm marks if enough is left
    without them, however long they are. Themes also put such names on what wraps the article ("has-sidebar") or
    on each of its blocks ("widget"). So any other mark counts only where all elements that have it, at the same
    depth among their like, hold little of the page's text together, or where the page has an article or main
    element elsewhere that is more than a teaser. What the longest such element lies in always stays.
    """
    order = [root]
    for node in order:
        order.extend(node.children)
    if not any(n.marks for n in order):
        return
    chars = {id(n): n.chars for n in order}
    for node in reversed(order[1:]):
        chars[id(node.parent)] += chars[id(node)]
    article = node = max((n for n in order if n.tag in CONTENT), key=lambda n: chars[id(n)], default=None)
    known, around = article is not None and chars[id(article)] > TEASER * chars[id(root)], set()
    while node is not None:
        around.add(id(node))
        node = node.parent

    gone, left = set(), chars[id(root)]
    for marks, least in ((REMARKS, 0.0), (MARKS, TEASER)):
        inside, outermost = set(gone), []
        for node in order:
            if node.parent is not None and id(node.parent) in inside:
                inside.add(id(node))
            elif node.firm & marks and id(node) not in around and id(node) not in gone:
                inside.add(id(node))
                outermost.append(node)
        rest = left - sum(chars[id(n)] for n in outermost)
        if rest > least * left:
            gone, left = inside, rest

    above, together = {id(root): Counter()}, Counter()
    for node in order[1:]:
        depths = above[id(node.parent)]
        if node.marks:
            depths = depths + Counter(node.marks)
            together.update({(m, depths[m]): chars[id(node)] for m in node.marks})
        above[id(node)] = depths
    for node in order[1:]:
        if id(node.parent) in gone:
            gone.add(id(node))
        elif node.marks and id(node) not in around and id(node) not in gone:
            elsewhere = known and not article.begin <= node.begin < article.end
            if elsewhere or any(together[m, above[id(node)][m]] <= LITTLE * chars[id(root)] for m in node.marks):
                gone.add(id(node))
    for node in order:
        if id(node) in gone:
            if id(node.parent) not in gone:
                runs[node.begin : node.end] = [r if r == " " else "" for r in runs[node.begin : node.end]]
        elif node.children:
            node.children = [c for c in node.children if id(c) not in gone]


def parse(page: str) -> tuple[Node, list[str]]:
    """The page's elements and its text runs; a node covers the runs from ``begin`` to ``end``.

    Unclosed and stray tags are tolerated. Elements outside the article (menus, adverts, comments and the
    like) keep no text.
    """
    root = Node("html", None, 0)
    node, runs, at, size, opened_tags = root, [], 0, len(page), Counter()

    def close(upto: Node) -> Node:
        nonlocal node
        while node is not upto.parent:
            node.end = len(runs)
            opened_tags[node.tag] -= 1
            node = node.parent
        return node

    def text(piece: str) -> None:
        if not node.skip and piece:
            runs.append(html.unescape(piece) if "&" in piece else piece)
            if not piece.isspace():
                node.chars += len(runs[-1].strip())

    while at < size:
        found = _TOKEN.search(page, at)
        if found is None:
            text(page[at:])
            break
        if found.start() > at:
            text(page[at : found.start()])
        if found.end() == size and page[-1] != ">" and not found[0].startswith("<!--"):
            text(found[0])
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            runs.append(" ")
        if found[1]:
            if opened_tags[tag] > 0:
                opened = node
                while opened.tag != tag:
                    opened = opened.parent
                close(opened)
            continue
        if tag in BLOCKS and tag != "br":
            opened = node.stop
            ends = ENDS.get(tag, set()) | {"p"}
            while opened is not root and opened.tag not in ends and opened.tag not in SCOPES:
                opened = opened.parent.stop
            if opened is not root and opened.tag in ends:
                close(opened)
        if tag in ("html", "body") and node is root:
            continue
        child = Node(tag, node, len(runs), node.skip or _outside(tag, found[3], node.content))
        if not child.skip:
            _mark(child, found[3])
        if child.skip and not node.skip and tag == "head":
            child.skip = False  # an unclosed head must not swallow the page; what it holds is skipped by itself
        if not child.skip:
            node.children.append(child)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else size
        if tag not in VOID:
            opened_tags[tag] += 1
            node = child
    close(root)
    root.end = len(runs)
    drop_marked(root, runs)
    return root, runs


def weigh(root: Node) -> list[Node]:
    """Fill in the densities, bottom up; returns the nodes, parents first.

    Density is characters per tag, raised or lowered by how the share of link text compares with that of
    the whole page. A node's total is the sum of its children's densities.
    """
    order = [root]
    for node in order:
        order.extend(node.children)
    for node in reversed(order):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(order):
        if node.chars:
            c, t, lc, lt = node.chars, max(node.tags, 1), node.link_chars, node.link_tags
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            node.density = c / t * max(math.log(c / max(lc, 1) * t / max(lt, 1)), 0.0) / math.log(max(base, 1.0) + 1)
        if node.parent is not None:
            node.parent.total += node.density
    return order


def extract(page: str | None) -> str:
    """Main text of a page: the subtree with the largest total of densities, and what is as dense.

    The threshold is the lowest density on the path from that subtree to the body. An article or main
    element is taken whole, so short headings and paragraphs inside it stay. Blocks are joined by one
    space, as is white space within them. Null, empty and text-free pages give an empty text.
    """
    if not page:
        return ""
    root, runs = parse(page)
    order = weigh(root)
    best = max(order, key=lambda n: n.total)
    path, node = [best], best
    while node.parent is not None:
        node = node.parent
        path.append(node)
    whole = [n for n in path if n.tag in CONTENT]
    best = whole[-1] if whole else best
    if best.total == 0:
        best = root
    threshold = min((n.density for n in path if n is not root), default=0.0)
    above = set(map(id, path))
    spans = [(best.begin, best.end)]
    waiting = [root] if best is not root else []
    while waiting:
        for child in waiting.pop().children:
            if child is best:
                continue
            if id(child) in above:
                waiting.append(child)
            elif child.tag in CONTENT or not whole and child.density >= threshold > 0:
                spans.append((child.begin, child.end))
    return " ".join(" ".join("".join(runs[a:b]) for a, b in sorted(spans)).split())


@F.pandas_udf(T.StringType())
def main_text(pages: pd.Series) -> pd.Series:
    """Column with the main text of each whole page."""
    return pd.Series([extract(p) for p in pages], dtype=object)
