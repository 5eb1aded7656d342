"""Main text of web pages, found by what the pages of a host have in common.

Every page names the container that looks most like an article, as a path of tags and classes without numbers. The pages of a
host vote, and all of them are read again with the winning path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.session import DEFAULT_BROADCAST_ROWS, materialize

_OPENING = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
_ATTRIBUTES = re.compile(r"""((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template", "svg", "annotation"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that do not end a block of text.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr br math semantics annotation mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle".split())
#: Elements that never belong to an article.
_ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head", "object", "video", "audio", "canvas"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in a class, id or role that mark what surrounds an article.
_ASIDE_NAMES = set(
    """ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright disqus disclaimer footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice
    overlay pagination pager popup promo promoted promotion related reply replies respond search share sharing sidebar signup
    social sponsor sponsored subscribe subscription toolbar topbar widget""".split()
)
#: Names that outweigh them: a container that also says it holds the article.
_ARTICLE_NAMES = {"article", "content", "main", "post", "entry", "story", "body", "text"}
#: An open element that a new one of the same group closes.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that such a closing does not reach out of.
_SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "blockquote"}


@dataclass
class _Element:
    tag: str
    container: int
    aside: int
    hidden: bool
    link: bool
    heading: bool
    in_article: bool


@dataclass
class _Block:
    """A run of text between two block borders, the container right around it, and the aside that it lies in (0: none)."""

    container: int
    aside: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


@dataclass
class _Page:
    """Blocks of text in page order, and containers as (number of the one around it, tag and class); number 0 is the page."""

    blocks: list[_Block]
    containers: list[tuple[int, str]]

    def path(self, container: int) -> str:
        names = []
        while container:
            container, name = self.containers[container]
            names.append(name)
        return "".join(f"/{name}" for name in reversed(names))

    def below(self, path: str) -> list[bool]:
        """For each container, whether it has the path or lies in one that has."""
        names = path.split("/")[1:]
        depth = [0] * len(self.containers)  # names of the path that lead to a container, or -1 off the path
        inside = [not names] * len(self.containers)
        for k, (outer, name) in enumerate(self.containers[1:], 1):
            on_path = 0 <= depth[outer] < len(names) and names[depth[outer]] == name
            depth[k] = depth[outer] + 1 if on_path else -1
            inside[k] = inside[outer] or depth[k] == len(names)
        return inside


def _names(attributes: str) -> tuple[str, set[str], bool]:
    """The first class without numbers, all words of class, id and role, and whether the element is hidden."""
    label, words, hidden = "", set(), False
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            hidden = True
        elif name != "aria-hidden":
            words.update(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
            if name == "class" and value.split():
                label = re.sub(r"[\d/]+", "", value.split()[0])
    return label, words, hidden


def _tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each tag; comments and the like have no name. No character is read twice.

    A tag whose quotes never close ends at the next ">", and so do all after it.
    """
    position, last, quoted = 0, html.rfind(">"), True
    while (start := html.find("<", position)) >= 0:
        name = slash = attributes = ""
        for opening, closing in (("<!--", "-->"), ("<![CDATA[", "]]>")):
            if html.startswith(opening, start):
                end = html.find(closing, start + len(opening))
                position = len(html) if end < 0 else end + len(closing)
                break
        else:
            if start > last:
                return
            if match := _OPENING.match(html, start):
                slash, name = match.groups()
                rest = _ATTRIBUTES.match(html, match.end()) if quoted else None
                quoted = rest is not None
                position = rest.end() if rest else html.index(">", match.end()) + 1
                attributes = html[match.end() : position - 1]
            elif html.startswith(("<!", "<?"), start):
                position = html.index(">", start) + 1
            else:
                position = start + 1
                continue
        moved = yield start, position, slash, name.lower(), attributes
        position = moved or position


def read_page(html: str) -> _Page:
    """The blocks of text outside menus, adverts and the like; tags may be unclosed or crossed.

    A form, or a container named like an aside, may also surround the whole page. It counts as an aside only if the main
    heading and the main element are elsewhere and there is running text outside.
    """
    stack = [_Element("", 0, 0, False, False, False, False)]
    opened: Counter[str] = Counter()
    blocks: list[_Block] = []
    containers = [(0, "")]
    asides, surrounds = [0], [False]  # the aside around each aside, and whether it holds the page's main part
    current: _Block | None = None
    at = 0

    def add(text: str) -> None:
        nonlocal current
        top = stack[-1]
        if not text or top.hidden or current is None and text.isspace():
            return
        if current is None:
            current = _Block(top.container, top.aside, top.heading)
            blocks.append(current)
        current.parts.append(text)
        if top.link:
            current.linked += len(text)

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    tags = _tags(html)
    tag_found = next(tags, None)
    while tag_found:
        start, end, slash, tag, attributes = tag_found
        skip_to = None
        add(html[at:start])
        at = end
        if not tag:
            if html.startswith("<![CDATA[", start):
                add(html[start + 9 : end].removesuffix("]]>").replace("&", "&amp;"))
        elif tag == "br":
            add(" ")
        else:
            if tag not in _INLINE:
                current = None
            if slash:
                for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                    if stack[depth].tag == tag:
                        close(depth)
                        break
                    if tag in _INLINE and stack[depth].tag not in _INLINE:
                        break
            elif tag in _RAW:
                closing = re.compile(rf"</{tag}\s*+>", re.I).search(html, at)
                at = skip_to = closing.end() if closing else len(html)
            elif tag not in _VOID:
                if tag not in _INLINE and stack[-1].tag == "p" and tag != "p":
                    close(len(stack) - 1)
                for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in _CLOSES.get(tag, ())) else ():
                    if stack[depth].tag in _CLOSES[tag]:
                        close(depth)
                        break
                    if stack[depth].tag in _SCOPES:
                        break
                label, words, hidden = _names(attributes)
                top = stack[-1]
                aside, container = top.aside, top.container
                hidden |= top.hidden or tag in _ASIDE or tag == "header" and not top.in_article
                named = tag not in ("html", "body", "article", "main") and words & _ASIDE_NAMES and not words & _ARTICLE_NAMES - {"text", "body", "content"}
                if not hidden and (tag == "form" or named):
                    asides.append(aside)
                    surrounds.append(False)
                    aside = len(asides) - 1
                if tag in ("h1", "main") and not hidden:
                    surrounds[aside] = True
                if tag not in _INLINE:
                    containers.append((container, tag + (f".{label}" if label else "")))
                    container = len(containers) - 1
                stack.append(_Element(tag, container, aside, hidden, top.link or tag == "a", top.heading or tag in _HEADINGS, top.in_article or tag in ("article", "main")))
                opened[tag] += 1
        try:
            tag_found = tags.send(skip_to)
        except StopIteration:
            break
    add(html[at:])
    return _Page(_outside_asides(blocks, asides, surrounds), containers)


def _outside_asides(blocks: list[_Block], asides: list[int], surrounds: list[bool]) -> list[_Block]:
    """Blocks in no aside; if that leaves no running text, also those of the outermost aside that has most of it."""
    for k in range(len(asides) - 1, 0, -1):
        surrounds[asides[k]] |= surrounds[k]
    outermost = [0] * len(asides)
    for k in range(1, len(asides)):
        outermost[k] = outermost[asides[k]] or (0 if surrounds[k] else k)
    running: Counter[int] = Counter()
    for block in blocks:
        if not block.heading:
            running[outermost[block.aside]] += max(0, len(block.text) - 2 * block.linked)
    chosen = {0} if running[0] or not running else {0, max(running, key=lambda k: (running[k], -k))}
    return [b for b in blocks if outermost[b.aside] in chosen]


def best_container(page: _Page) -> str | None:
    """Path of the container that holds most running text close below it; links count against a container."""
    if not page.blocks:
        return None
    scores = [0.0] * len(page.containers)
    seen = [False] * len(page.containers)
    for block in page.blocks:
        own = max(0, len(block.text) - 2 * block.linked) * (0.5 if block.heading else 1.0)
        # A paragraph speaks for what holds it, and less for each container further out.
        holder = page.containers[block.container][0] or block.container
        scores[holder] += own
        seen[holder] = True
    for k in range(len(scores) - 1, 0, -1):
        if seen[k] and (outer := page.containers[k][0]):
            scores[outer] += 0.7 * scores[k]
            seen[outer] = True
    bonus = [1.5 if re.match("article|main", name) else 1.0 for _, name in page.containers]
    return page.path(max((k for k in range(len(scores)) if seen[k]), key=lambda k: (scores[k] * bonus[k], k)))


def text_below(page: _Page, path: str | None, own: str | None) -> str:
    """Text of all containers with the path, or with the page's own best path if it has no such container."""
    for chosen in (path, own):
        if chosen is not None:
            inside = page.below(chosen)
            texts = [b.text for b in page.blocks if inside[b.container]]
            if any(texts):
                return "\n".join(filter(None, texts))
    return "\n".join(filter(None, (b.text for b in page.blocks)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page.

    ``pages`` has page_id, url and html. Returns page_id, url and text: the blocks of the article joined by line feeds, with
    white space inside a block as one space and character references decoded. A null or empty page has an empty text. Pages
    without a readable url share one vote.
    """

    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(lambda h: best_container(read_page(h)) if isinstance(h, str) else None).astype(object)

    @F.pandas_udf("string")
    def text(html: pd.Series, path: pd.Series) -> pd.Series:
        def read(h: str | None, p: str | None) -> str:
            page = read_page(h if isinstance(h, str) else "")
            return text_below(page, p if isinstance(p, str) else None, best_container(page))

        return pd.Series([read(h, p) for h, p in zip(html, path, strict=True)], dtype=object)

    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")).alias("host")
    votes = pages.select(host, vote("html").alias("path")).where("path is not null").groupBy("host", "path").count()
    winners = materialize(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")))
    if winners.count() <= DEFAULT_BROADCAST_ROWS:
        winners = F.broadcast(winners)  # so that the pages stay where they are; with more hosts they are joined by shuffle
    return pages.select("page_id", "url", "html", host).join(winners, "host", "left").select("page_id", "url", text("html", "path").alias("text"))
