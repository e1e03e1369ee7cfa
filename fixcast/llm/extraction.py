"""The main text of web pages, found by scoring the page's tree.

Menus, headers, footers, sidebars, notices, adverts, forms, comments and hidden parts are
cut off by element, role and class name. Each remaining paragraph earns points for its
length and commas. They pass to its ancestors, halved at every step, and a container loses
points by the share of its text that is links. The best container is widened to the article or main
element around it, or else while what lies beside it is not mostly links. It is kept together
with those siblings that read like text.

Defined results: null and empty pages, and pages without text, give an empty text. Unclosed
and stray tags, cut-off pages and unknown character references do no harm. Only elements whose
content is no markup, such as scripts, run to the end of the page if nothing closes them. The
time grows with the page's length only, however its tags are nested or left open.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:\"[^\"<]*\"|'[^'<]*'|[^'\"<>])*+(?<=/)>"
    r"|<title(?=[\s/>])[^>]*>.*?(?:</title\s*>|(?=<body\b)|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:\"[^\"<]*\"|'[^'<]*'|[^'\"<>])*+)>"
    r"|(?P<open><)(?=[a-z/!?])",
    re.S | re.I,
)
#: A tag whose quoted values may hold tags themselves, and one whose quotes are out of order.
LONG_TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>", re.I)
BROKEN_TAG = re.compile(r"<[^<>]*>")
ATTRIBUTE = re.compile(r"(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

#: Elements that only style text within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param track".split())
#: Elements that leave the page's head open; any other begins the body.
HEAD_TAGS = frozenset("html head base link meta".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements and roles that hold no part of an article.
CUT_TAGS = frozenset("head nav header footer aside form button select menu dialog object canvas audio video".split())
CUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
#: Parts of class names and ids that mark such elements.
CUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|sidebar|nav|navbar|navigation|"
    r"menu|breadcrumbs?|footer|header|masthead|comments?|disqus|replies|respond|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"newsletter|subscribe|signup|share|sharing|social|related|recommended|widget|toolbar|pagination|pager|copyright)(?=$|[\s_-])",
    re.I,
)
LAYOUT_NAMES = re.compile(r"\b(?:with|has|no|without)[_-][\w-]*", re.I)


class _Node:
    __slots__ = ("tag", "parent", "cut", "score", "size", "links", "kept")

    def __init__(self, tag: str, parent: _Node | None, cut: bool):
        self.tag, self.parent, self.cut, self.kept = tag, parent, cut, False
        self.score, self.size, self.links = 0.0, 0, 0

    def worth(self) -> float:
        return self.score * (1 - self.links / max(1, self.size))


class _Tags:
    """The markup of a page, token by token.

    A tag with markup in its quoted values is read up to a ``>`` outside quotes, which may not exist.
    Such a search goes through the page in one of three states: outside quotes, in double or
    in single ones. A quote swaps two of them, so searches never fall into step. Once one has
    failed, every tag that starts in its state outside quotes must fail too.
    """

    def __init__(self, page: str):
        self.page = page + ">"  # so that every tag has an end
        self.failed: set[str] = set()  # states of the searches that failed, at ``seen``
        self.seen = 0

    def __iter__(self) -> Iterator[re.Match]:
        at = 0
        while m := TOKEN.search(self.page, at):
            if m["open"]:
                m = self._long_tag(m.start()) or BROKEN_TAG.match(self.page, m.start()) or m
                at = m.end()
                if m.re is TOKEN:  # a bare sign that is text
                    continue
            yield m
            at = m.end()

    def _long_tag(self, start: int) -> re.Match | None:
        if self.failed:
            for quote in re.findall("[\"']", self.page[self.seen : start]):
                swap = {"": quote, quote: ""}
                self.failed = {swap.get(state, state) for state in self.failed}
        self.seen = start
        if "" in self.failed:
            return None
        found = LONG_TAG.match(self.page, start)
        if not found:
            self.failed.add("")
        return found


def _is_cut(tag: str, attrs: str) -> bool:
    if tag in CUT_TAGS:
        return True
    if not attrs or tag in HEADINGS or tag in ("html", "body", "main", "article"):
        return False
    for name, *values in ATTRIBUTE.findall(attrs):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id") and CUT_NAMES.search(LAYOUT_NAMES.sub("", value)):
            return True
        if name == "role" and value.lower() in CUT_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def _blocks(page: str) -> tuple[list[_Node], list[tuple[_Node, str]]]:
    """The page's elements, parents first, and its blocks of text with the elements they stand in.

    Cut parts have no blocks.
    """
    here = _Node("", None, False)
    nodes, opened = [here], Counter([""])
    found: list[tuple[_Node, str]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        if parts and not here.cut:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append((here, text))
                here.size += len(text)
                here.links += min(linked, len(text))
        parts.clear()
        linked = 0

    def leave() -> None:
        nonlocal here
        opened[here.tag] -= 1
        here = here.parent

    def add_text(text: str) -> None:
        if here.tag == "head" and text.strip():
            leave()
        parts.append(text)

    for m in _Tags(page):
        if m.start() > at:
            add_text(page[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m.groupdict().get("tag") or "").lower()
        if not tag:
            continue
        if here.tag == "head" and not m["end"] and tag not in HEAD_TAGS:
            leave()
        if tag in INLINE:
            in_link = not m["end"] if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if m["end"]:
            if opened[tag]:
                while here.tag != tag:
                    leave()
                leave()
        elif tag not in VOID:
            if here.tag == "p" or here.tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                leave()
            here = _Node(tag, here, here.cut or _is_cut(tag, m["attrs"]))
            nodes.append(here)
            opened[tag] += 1
        in_link = in_link and bool(m["end"])
    add_text(page[at:])
    close_block()
    return nodes, found


def _best(nodes: list[_Node], blocks: list[tuple[_Node, str]]) -> _Node:
    """The element that holds the article."""
    for node, text in blocks:
        (node.parent or node).score += 1 + text.count(",") + min(len(text) / 100, 10)
    for node in reversed(nodes):
        if node.parent:
            node.parent.score += node.score / 2
            node.parent.size += node.size
            node.parent.links += node.links
    best = max(nodes, key=_Node.worth)
    article, above = None, best
    while above:
        article = above if above.tag in ("main", "article") else article
        above = above.parent
    if article:
        return article
    while best.parent and best.parent.links - best.links <= (best.parent.size - best.size) / 2:
        best = best.parent
    return best


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line per block."""
    nodes, blocks = _blocks(page or "")
    if not blocks:
        return ""
    best = _best(nodes, blocks)
    for node in nodes:
        # a sibling stays if it reads like text
        reads = node.parent is best.parent and node.links < 0.3 * node.size and (node.worth() >= 0.2 * best.worth() or node.tag in HEADINGS | {"p"})
        node.kept = node is best or reads or bool(node.parent and node.parent.kept)
    return "\n".join(text for node, text in blocks if node.kept)


def extract(page: Column) -> Column:
    """The main text of a column of HTML pages."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return extracted(page)
