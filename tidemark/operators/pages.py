"""Extraction of links and article fields from stored HTML pages.

Pages are parsed once each inside ``mapInPandas`` (Arrow batches, one Python
worker per task) with the standard library's HTML parser.  Only the fixed
selectors the collectors use are matched; this is not a general CSS engine.
Text is the visible text: entities decoded, script and style skipped,
whitespace runs collapsed to one blank and trimmed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset(("script", "style"))
_WS = re.compile(r"\s+")
CONTENT_NOT_AVAILABLE = "Content not available"


def visible(text: str) -> str:
    return _WS.sub(" ", text).strip()


class _Node:
    __slots__ = ("tag", "classes", "attrs", "parent", "child_counts", "index")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(attrs)
        self.classes = frozenset((self.attrs.get("class") or "").split())
        self.parent = parent
        self.child_counts: dict[str, int] = {}
        self.index = 0
        if parent is not None:
            parent.child_counts[tag] = parent.child_counts.get(tag, 0) + 1
            self.index = parent.child_counts[tag]

    def is_(self, tag, *classes) -> bool:
        return self.tag == tag and all(c in self.classes for c in classes)


class _PageParser(HTMLParser):
    """Walks a page keeping the open-element stack; subclasses react to elements and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", [], None)
        self.stack: list[_Node] = [self.root]
        self.captures: dict[str, list[str]] = {}
        self.capture_nodes: dict[str, _Node] = {}
        self.hidden = 0

    def ancestors(self):
        return reversed(self.stack)

    def has_ancestor(self, pred, above: _Node | None = None) -> _Node | None:
        """The nearest open element (the new element included) matching ``pred``;
        with ``above``, only elements strictly enclosing that one are searched."""
        end = len(self.stack)
        if above is not None and above in self.stack:
            end = self.stack.index(above)
        for i in range(end - 1, -1, -1):
            if pred(self.stack[i]):
                return self.stack[i]
        return None

    def opened(self, node: _Node) -> None:
        pass

    def start_capture(self, name: str, node: _Node) -> None:
        if name not in self.captures:
            self.captures[name] = []
            self.capture_nodes[name] = node

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, self.stack[-1])
        if tag in VOID_TAGS:
            self.opened(node)
            return
        self.stack.append(node)
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        self.opened(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, attrs, self.stack[-1])
        self.opened(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for node in self.stack[i:]:
                    if node.tag in HIDDEN_TAGS:
                        self.hidden -= 1
                    for name, cap in list(self.capture_nodes.items()):
                        if cap is node:
                            self.capture_nodes[name] = None
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.hidden:
            return
        for name, node in self.capture_nodes.items():
            if node is not None:
                self.captures[name].append(data)

    def text(self, name: str) -> str | None:
        parts = self.captures.get(name)
        return None if parts is None else visible("".join(parts))


class _IndexParser(_PageParser):
    def __init__(self):
        super().__init__()
        self.links: list[str | None] = []

    def opened(self, node):
        if node.is_("a", "click-area") and self.has_ancestor(
                lambda n: n.is_("div", "news-row") and ("news-row-link" in n.classes or "news-row-reddit" in n.classes),
                above=node):
            self.links.append(node.attrs.get("href"))


class _ArticleParser(_PageParser):
    def __init__(self):
        super().__init__()
        self.title_h1: _Node | None = None
        self.loader = False
        self.tweet_href_found = False
        self.tweet_href: str | None = None

    def opened(self, node):
        tag = node.tag
        if tag == "h1" and "post-title" in node.classes and self.title_h1 is None:
            self.title_h1 = node
        if (tag == "span" and "text" in node.classes and "title" not in self.captures
                and self.title_h1 is not None and self.title_h1 in self.stack
                and self.has_ancestor(lambda n: n.tag == "a", above=node)):
            self.start_capture("title", node)
        if tag == "time" and self.has_ancestor(lambda n: n.is_("span", "post-source"), above=node):
            self.start_capture("age", node)
        if node.is_("span", "text"):
            nowrap = self.has_ancestor(lambda n: n.is_("span", "text-nowrap") and n is not node)
            if nowrap is not None and self.has_ancestor(lambda n: n.is_("span", "post-source"), above=nowrap):
                self.start_capture("source", node)
        if tag == "p" and "paragraph" not in self.captures:
            body = self.has_ancestor(lambda n: n.is_("div", "description-body"))
            if body is not None and self.has_ancestor(lambda n: n.is_("div", "description"), above=body):
                self.start_capture("paragraph", node)
        if node.is_("div", "description-body") and "body" not in self.captures:
            if self.has_ancestor(lambda n: n.is_("div", "description"), above=node):
                self.start_capture("body", node)
        if node.is_("span", "post-body-inner"):
            post_body = self.has_ancestor(lambda n: n.is_("div", "post-body"), above=node)
            if post_body is not None and self.has_ancestor(lambda n: n.is_("a", "reddit-post"), above=post_body):
                self.start_capture("forum", node)
        if node.is_("span", "loader", "loader-sm") and self.has_ancestor(
                lambda n: n.is_("div", "tweet-container"), above=node):
            self.loader = True
        if (tag == "a" and node.index == 2 and not self.tweet_href_found):
            h1 = node.parent
            div = h1.parent if h1 is not None else None
            pane = div.parent if div is not None else None
            if (h1 is not None and h1.tag == "h1" and h1.index == 1 and div is not None and div.tag == "div"
                    and div.index == 1 and pane is not None and pane.attrs.get("id") == "detail_pane"):
                self.tweet_href_found = True
                self.tweet_href = node.attrs.get("href")

    def content(self) -> str | None:
        for name in ("paragraph", "body", "forum"):
            if name in self.captures:
                return self.text(name)
        if self.loader:
            return self.tweet_href
        return CONTENT_NOT_AVAILABLE


def parse_index(html: str | None) -> list[str | None]:
    parser = _IndexParser()
    parser.feed(html or "")
    parser.close()
    return parser.links


def parse_article(html: str | None) -> dict:
    parser = _ArticleParser()
    parser.feed(html or "")
    parser.close()
    return {"title": parser.text("title"), "age": parser.text("age"), "source": parser.text("source"),
            "content": parser.content()}


INDEX_LINK_SCHEMA = "crawl_id long, symbol string, page_url string, fetched_at timestamp, pos int, link string"
ARTICLE_SCHEMA = ("article_id long, url string, fetched_at timestamp, title string, age string, source string, "
                  "content string")


def absolute_link(page: str, href: str | None) -> str | None:
    """The link's full address; one that is no valid address stays as written."""
    try:
        return None if href is None else urljoin(page, href)
    except ValueError:
        return href


def index_links_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one crawl per row -> one row per followed link, with its 1-based position."""
    for pdf in batches:
        picks, positions, links = [], [], []
        for i, (url, html) in enumerate(zip(pdf["url"], pdf["html"])):
            for pos, href in enumerate(parse_index(html), start=1):
                picks.append(i)
                positions.append(pos)
                links.append(absolute_link(url, href))
        out = pdf.iloc[picks][["crawl_id", "symbol", "url", "fetched_at"]].reset_index(drop=True)
        out = out.rename(columns={"url": "page_url"})
        out["pos"] = pd.Series(positions, dtype="int32")
        out["link"] = pd.Series(links, dtype="object")
        yield out


def article_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one stored page per row -> its extracted title, age, source and content."""
    for pdf in batches:
        rows = [parse_article(h) for h in pdf["html"]]
        out = pd.DataFrame(rows, columns=["title", "age", "source", "content"])
        out.insert(0, "fetched_at", pdf["fetched_at"].to_numpy())
        out.insert(0, "url", pdf["url"].to_numpy())
        out.insert(0, "article_id", pdf["article_id"].astype("int64").to_numpy())
        yield out
