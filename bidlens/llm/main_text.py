"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A small classifier prices each block as content and as boilerplate, by
the elements it lies in, its length and its links; these costs are the capacities to the two terminals.
Neighbouring blocks, and blocks that follow each other in one parent element, are tied by smoothness
edges, weaker the further apart they lie in the DOM. The minimum cut then labels all blocks at once.

Words in class, id and role say what an element is, but page wrappers and articles bear them too ("has-sidebar",
"category-privacy"). They don't count against an element that holds most of the page's prose.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WORD = re.compile(r"[a-z]+")
_CAPITAL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_RIGHTS = re.compile(r"^\W*(?:copyright|\(c\)|©)[\s©]*(?:\(c\)\s*)?\d{4}|\ball rights reserved\b", re.I)
#: elements whose text is never shown as prose
SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "title", "head", "textarea", "select", "button", "canvas", "audio", "video"}
#: elements without an end tag
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: elements that run within a line and end no block
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: elements that hold no main text
OUTER = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: words in class, id and role that name boilerplate, and those that name content
OUTER_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "privacy", "promo", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
INNER_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}
#: what stands before or after such a word in names written as one ("commentlist", "usercomments")
BEFORE = {"bottom", "page", "reader", "site", "top", "user"}
AFTER = {"area", "bar", "block", "box", "container", "form", "item", "list", "panel", "section", "slot", "thread", "unit", "wrap", "wrapper"}
#: first parts of class names that tell a subject or a layout, not what the element is
ABOUT = ("has-", "with-", "without-", "no-", "category-", "tag-", "topic-")
_PARAGRAPH = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "option"}


class _Block:
    __slots__ = ("text", "linked", "path", "kinds", "outer", "inner", "tag")

    def __init__(self, text, linked, stack):
        self.text, self.linked = text, linked
        self.path = tuple(e[1] for e in stack)
        self.kinds = tuple(e[2] for e in stack)
        self.outer = self.inner = False
        self.tag = next((e[0] for e in reversed(stack) if e[0] not in INLINE), "")


@lru_cache(4096)
def _said(name: str) -> tuple[bool, bool]:
    """Whether a class name, id or role speaks of boilerplate, and else whether it speaks of content."""
    name = _CAPITAL.sub("-", name).lower()
    words = _WORD.findall(name)
    whole = {*words, *(w.removeprefix(b) for w in words for b in BEFORE), *(w.removesuffix(a) for w in words for a in AFTER)}
    outer = not name.startswith(ABOUT) and not OUTER_WORDS.isdisjoint(whole)
    return outer, not outer and not INNER_WORDS.isdisjoint(words)


def _kind(tag: str, names: str) -> int:
    """What an element is by its tag and the names in its class, id and role: content (1), unknown (0),
    boilerplate by a name (-1) or by its tag (-2)."""
    if tag in OUTER:
        return -2
    said = [_said(name) for name in names.split()]
    outer, inner = any(o for o, _ in said), any(i for _, i in said)
    if tag in ("article", "main"):
        return -1 if outer and not inner else 1
    return -1 if outer and tag != "body" else int(inner)


def _place(blocks: list[_Block]) -> None:
    """Tell which blocks lie in content and which in boilerplate.

    An element that is boilerplate by name alone is excused if most of the page's prose lies in it and in no
    such element further in, and if that prose is marked as content or nothing else on the page is.
    """
    prose = [(b, max(len(b.text) - b.linked, 0)) for b in blocks if -2 not in b.kinds]
    total, excused, new = sum(n for _, n in prose), set(), True
    while new:
        held, clean = Counter(), False
        for b, n in prose:
            last = next((i for i in range(len(b.kinds) - 1, -1, -1) if b.kinds[i] < 0 and b.path[i] not in excused), -1)
            if last < 0:
                clean |= 1 in b.kinds
            else:
                held[b.path[last]] += n
                held[b.path[last], "content"] += n * (1 in b.kinds[last:])
        new = {e for e, n in held.items() if not isinstance(e, tuple) and 2 * (held[e, "content"] if clean else n) > total}
        excused |= new
    for b in blocks:
        b.outer = any(k == -2 or k == -1 and e not in excused for e, k in zip(b.path, b.kinds))
        b.inner = 1 in b.kinds


def blocks_of(html: str) -> list[_Block]:
    """Visible blocks of a page, in page order, with references decoded and white space made single."""
    blocks, stack, parts, linked = [], [], [], 0
    number = at = silent = 0

    def close():
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(_Block(text, linked, stack))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() < at:
            continue
        if not silent and m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * any(e[0] == "a" for e in stack[-3:])
        at = m.end()
        if not m[2]:
            if m[0].startswith("<![CDATA[") and not silent:
                parts.append(m[0][9:-3].replace("&", "&amp;"))
            continue
        tag = m[2].lower()
        if not silent and tag not in INLINE:
            close()
        if m[1]:
            if any(e[0] == tag for e in stack):
                while stack:
                    gone = stack.pop()
                    silent -= gone[3]
                    if gone[0] == tag:
                        break
            continue
        if tag in VOID or m[3].endswith("/") and tag in ("svg", "path"):
            continue
        if tag in ("script", "style", "textarea", "title"):  # nothing in them is markup
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _PARAGRAPH and tag not in ("td", "th", "tr"):  # a new paragraph ends an open one
            for i in range(len(stack) - 1, max(-1, len(stack) - 6), -1):
                if stack[i][0] == tag or stack[i][0] == "p":
                    silent -= sum(e[3] for e in stack[i:])
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        number += 1
        names, hidden = [], tag in SILENT
        for name, *values in _ATTRIBUTE.findall(m[3]) if m[3] else ():
            name, value = name.lower(), values[0] or values[1] or values[2]
            if name in ("class", "id", "role", "itemprop"):
                names.append(value)
            elif name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and "display:none" in value.lower().replace(" ", ""):
                hidden = True
        stack.append((tag, number, _kind(tag, " ".join(names)), hidden))
        silent += hidden
    if not silent:
        parts.append(html[at:])
        close()
    _place(blocks)
    return blocks


def costs(block: _Block) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content."""
    words = block.text.count(" ") + 1
    score = min(words, 30) / 10 - 1.0 - 4.0 * min(1.0, block.linked / len(block.text))
    score += 0.5 * (block.text[-1] in ".!?\"'") + (block.tag in ("p", "h1", "h2", "blockquote", "pre"))
    score += 12.0 * block.inner - 30.0 * block.outer - 8.0 * (words <= 30 and bool(_RIGHTS.search(block.text)))
    return max(score, 0.0), max(-score, 0.0)


def smoothness(blocks: list[_Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours and between successive blocks of one parent; nearer ones are stronger."""
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            a = blocks[i - 1]
            shared = next((k for k, (x, y) in enumerate(zip(a.path, b.path)) if x != y), min(len(a.path), len(b.path)))
            edges.append((i - 1, i, 2.0 / (1 + len(a.path) + len(b.path) - 2 * shared)))
        parent = b.path[-2] if len(b.path) > 1 else 0
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, 0.5))
        last[parent] = i
    return edges


def minimum_cut(terminals: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays on the source's side; terminals hold capacities from source and to sink.

    What both terminals can pass straight through a node is taken off first. Flow is then pushed along
    shortest paths from nodes with a surplus to nodes that can drain it. Nodes from which nothing can
    drain any more are the source's side and are never visited again.
    """
    left = [a - b for a, b in terminals]
    room: list[dict[int, float]] = [{} for _ in terminals]
    for a, b, c in edges:
        room[a][b] = room[a].get(b, 0.0) + c
        room[b][a] = room[b].get(a, 0.0) + c
    content = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, c in room[a].items():
                    if c > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in came:
                    content[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(room[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                room[b][a] -= flow
                room[a][b] = room[a].get(b, 0.0) + flow
            left[start] -= flow
            left[end] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by one space; empty if there is none."""
    blocks = blocks_of(html or "")
    content = minimum_cut([costs(b) for b in blocks], smoothness(blocks))
    return " ".join(b.text for b, c in zip(blocks, content) if c)


def extract_pages(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns to keep, its main text and n_chars, the text's length.

    Null and empty pages and pages without content give an empty text. Repeated rows are each extracted.
    """
    rows = pages.select(*keep, F.col(html_col).cast("string").alias("__html"))

    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["__html"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*keep, "text", "n_chars"])

    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(extract, f"{fields}, text string, n_chars long")
