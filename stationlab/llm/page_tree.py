"""Reading web pages into trees of block elements, and what describes each element."""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import numpy as np

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
UNSEEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SCOPES = {"article", "aside", "body", "div", "footer", "header", "main", "nav", "section", "table", "td", "th", "form"}
CLOSED_BY_SAME = {"li", "td", "th", "tr", "dt", "dd", "option"}

LOOSE = "#text"
TAGS = (
    {"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
    {"table", "tbody", "thead", "tr", "td", "th"}, {"blockquote", "pre", "figure", "figcaption"},
    {"article", "main"}, {"section", "div"}, {"nav", "menu"}, {"aside"}, {"header"}, {"footer"},
    {"form", "fieldset", "button", "input"}, {LOOSE},
)
NAMES = (
    {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination"},
    {"sidebar", "side", "aside", "widget", "rail", "complementary"},
    {"footer", "foot", "copyright", "contentinfo", "legal"},
    {"header", "masthead", "banner", "topbar", "logo"},
    {"ad", "ads", "advert", "advertisement", "promo", "promotion", "sponsor", "sponsored"},
    {"cookie", "cookies", "consent", "notice", "alert", "gdpr", "popup", "modal", "disclaimer"},
    {"comment", "comments", "reply", "replies", "disqus", "respond", "discussion"},
    {"form", "search", "login", "signup", "subscribe", "newsletter", "contact"},
    {"share", "social", "related", "recommended", "tags", "more", "trending"},
    {"article", "content", "post", "entry", "story", "body", "main", "text", "page"},
)
AROUND_TAGS = frozenset().union(*TAGS[8:-1])
AROUND_NAMES = frozenset().union(*NAMES[:-1])


@dataclass
class Page:
    """``parent``, ``tag`` and ``names`` describe the block elements in page order; element 0
    is the page. ``blocks`` are its texts with the element each stands in. A run of text
    directly in the page's body has an element of its own, with the tag ``LOOSE``."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["body"])
    names: list[frozenset] = field(default_factory=lambda: [frozenset()])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=lambda: [0])  # characters in links


def read_page(source: str) -> Page:
    """Parse any text as a page. Missing end tags are supplied as browsers do for paragraphs,
    items and cells; stray end tags are ignored; scripts, styles and the like are left out."""
    page = Page()
    stack: list[tuple[str, int]] = [("body", 0)]
    text: list[str] = []
    links = at = 0

    def add(tag: str, names: frozenset, linked: int = 0) -> int:
        page.parent.append(stack[-1][1])
        page.tag.append(tag)
        page.names.append(names)
        page.linked.append(linked)
        return len(page.tag) - 1

    def end_block() -> None:
        if text:
            words = html.unescape("".join(text)).split()
            if words:
                node = stack[-1][1] or add(LOOSE, frozenset(), page.linked[0])
                page.blocks.append((node, " ".join(words)))
            page.linked[0] = 0
            text.clear()

    def close(tag: str, scopes: set) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if stack[i][0] in scopes:
                return

    while at < len(source):
        found = MARKUP.search(source, at)
        piece = source[at : found.start()] if found else source[at:]
        if piece:
            text.append(piece)
            if links:
                page.linked[stack[-1][1]] += len(piece)
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag, ends = found[2].lower(), found[1]
        if tag == "a":
            links = 0 if ends else 1
        elif tag == "br":
            text.append(" ")
        elif tag in UNSEEN:
            if not ends and not found[3].endswith("/"):
                close_tag = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                at = close_tag.end() if close_tag else len(source)
        elif tag in INLINE:
            pass
        elif ends:
            end_block()
            close(tag, set() if tag in SCOPES else SCOPES)
        elif tag not in ("html", "head", "body"):
            end_block()
            close("p", SCOPES)
            if tag in CLOSED_BY_SAME:
                close(tag, SCOPES | {"ul", "ol", "dl", "tr"} - {tag})
            named = " ".join(filter(None, (v for m in ATTRIBUTE.findall(found[3]) for v in m)))
            node = add(tag, frozenset(re.findall(r"[a-z]+", named.lower())))
            if tag not in EMPTY:
                stack.append((tag, node))
    end_block()
    return page


def describe(page: Page) -> np.ndarray:
    """One row of numbers for each element: its tag and attribute names, the density of text,
    links and sentences in its subtree, its depth, and how it compares with its siblings."""
    n = len(page.tag)
    chars, marks, tags = [0] * n, [0] * n, [1] * n
    linked, depth = list(page.linked), [0] * n
    for node, text in page.blocks:
        chars[node] += len(text)
        marks[node] += text.count(".") + text.count(",")
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        chars[up] += chars[i]
        marks[up] += marks[i]
        tags[up] += tags[i]
        linked[up] += linked[i]
    children, child_tags, order = [0] * n, [{} for _ in range(n)], [0] * n
    for i in range(1, n):
        up = page.parent[i]
        depth[i] = depth[up] + 1
        order[i] = children[up]
        children[up] += 1
        child_tags[up][page.tag[i]] = child_tags[up].get(page.tag[i], 0) + 1
    # The nearest element, itself included, that says what it is for: 1 the article, -1 else.
    setting = [0] * n
    for i in range(1, n):
        if page.tag[i] in AROUND_TAGS or not page.names[i].isdisjoint(AROUND_NAMES):
            setting[i] = -1
        elif page.tag[i] in TAGS[6] or not page.names[i].isdisjoint(NAMES[-1]):
            setting[i] = 1
        else:
            setting[i] = setting[page.parent[i]]
    rows = []
    for i in range(n):
        up = max(page.parent[i], 0)
        c = chars[i]
        siblings = max(1, children[up])
        rows.append((
            *(page.tag[i] in group for group in TAGS),
            *(not page.names[i].isdisjoint(group) for group in NAMES),
            page.tag[i] in AROUND_TAGS, not page.names[i].isdisjoint(AROUND_NAMES),
            math.log1p(c), min(1.0, linked[i] / (c + 1)), c / tags[i], marks[i] / (c + 1) * 100,
            depth[i], order[i] / siblings, siblings, child_tags[up].get(page.tag[i], 1),
            c / (chars[up] + 1), math.log1p(chars[up] / siblings), children[i], setting[i],
        ))
    return np.array(rows, np.float32)
