"""Main text of web pages, without what a site repeats on its pages.

A site's frame (menus, notices, footers) is the same element subtree on page after
page.  The subtrees of every page are hashed and counted per host; those on many
pages of their host go, together with elements whose kind or class says that they
hold no main text.  Where a page marks its article, only the article is text, and a
subtree inside it must repeat on more pages to go: sites publish the same passage more
than once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shared import map_batches, type_of, written

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
"""A tag as browsers read it: quotes matter only after an equals sign.  It never tries a character twice."""
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "object", "canvas"}
"""Elements whose content is no text of the page; up to their end tag nothing is markup."""
RAW_END = {name: re.compile(rf"</{name}(?![^\s/>])", re.I) for name in RAW}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FRAME = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "label"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | FRAME - {"button", "select", "label"}
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
"""Open elements that a start tag closes; none closes more than its own list or table."""
_ASIDE = r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|share|social|sidebar|side-?bar|menu|navbar|nav|navigation|breadcrumbs?|footer|comments?|disqus|replies|reply|related|recommended|widget|pagination|pager|toolbar|skip-link)"
"""Words in a class, id or role that mark adverts, notices, menus, comments and the like."""
_HOLDER = r"(?:list|box|block|wrap|wrapper|container|section|area|bar|buttons?|links?|items?|posts?|articles|stories|slot|unit|form|thread|count|title|top|bottom|left|right)"
ASIDE = re.compile(rf"(?:^|[\s_-]){_ASIDE}(?:$|[\s_-])", re.I)
ASIDE_WORD = re.compile(_ASIDE, re.I)
ASIDE_NAME = re.compile(rf"(?:{_HOLDER}[_-])*+{_ASIDE}(?:[_-](?:{_ASIDE}|{_HOLDER}))*", re.I)
"""A whole class name that says nothing else, such as related-posts, unlike related-work."""
DEPTH = 512
"""Open elements at most; as in browsers, those that would lie deeper stand side by side."""
MAIN = {"article", "main"}
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    name: str
    aside: bool = False
    main: bool = False
    worded: bool = False
    """Whether it is aside by its class, id or role alone."""
    parts: list = field(default_factory=list)
    mark: int = 0
    """Hash of the subtree, once it is closed."""
    inside: bool = False
    """Whether it is or lies in a marked article."""


def tokens(html: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Begin, end and tag of each piece of markup; comments and the like have no tag.

    Where no tag ends any more, the rest is text.  Takes time in proportion to the page, however broken.
    A caller may send the place to go on from.
    """
    at, whole = 0, True
    while (begin := html.find("<", at)) >= 0:
        found, at = None, begin + 1
        if html.startswith("<!--", begin):
            end = html.find("-->", begin + 2)
            at = end + 3 if end >= 0 else len(html)
        elif html.startswith(("<!", "<?"), begin):
            if (end := html.find(">", begin)) < 0:
                return
            at = end + 1
        elif html[begin + 1 : begin + 2].isalpha() or html.startswith("</", begin) and html[begin + 2 : begin + 3].isalpha():
            found = TAG.match(html, begin) if whole else None
            if not found:  # a quote has no end, now or in any later tag, so quotes no longer count
                whole = False
                if (end := html.find(">", begin)) < 0:
                    return
                found = TAG.match(html[begin : end + 1].replace('"', " ").replace("'", " "))
            if not found:
                continue
            at = begin + len(found[0])
        else:
            continue
        at = (yield begin, at, found) or at




def parse(html: str, hashed: bool = True) -> Element:
    """The element tree of a page, with or without hashes; forgives missing and stray end tags.  Texts are leaves."""
    root = Element("html")
    path, at = [root], 0

    def text(end: int) -> None:
        if end > at:
            path[-1].parts.append(html[at:end])

    def close(depth: int) -> None:
        while len(path) > depth:
            done = path.pop()
            if hashed:
                done.mark = xxhash.xxh64_intdigest(done.name + "".join(f"<{p.mark:x}>" if isinstance(p, Element) else SPACE.sub(" ", p) for p in done.parts))

    scan, jump = tokens(html), None
    while True:
        try:
            begin, end, found = scan.send(jump)
        except StopIteration:
            break
        text(begin)
        at, jump = end, None
        if not found:
            continue
        name = found[2].lower()
        if found[1]:
            open_ = [e.name for e in path]
            if name in open_[1:]:
                depth = len(open_) - 1 - open_[::-1].index(name)
                # An inline end tag never closes the block that it stands in.
                if name in BLOCKS or not any(n in BLOCKS for n in open_[depth + 1 :]):
                    close(depth)
            continue
        if name in ENDS_PARAGRAPH:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].name == "p":
                    close(depth)
                    break
                if path[depth].name in BLOCKS:
                    break
        if name in SIBLINGS:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].name in SIBLINGS[name]:
                    close(depth)
                    if name != "tr":
                        break
                elif path[depth].name in ("ul", "ol", "dl", "table", "select"):
                    break
        if name == "body" and any(e.name == "head" for e in path):
            close(next(i for i, e in enumerate(path) if e.name == "head"))
        says = " ".join(m[2].strip("\"'") for m in ATTRIBUTE.finditer(found[3])) if "=" in found[3] else ""
        kind = name in FRAME or name in RAW
        close(min(len(path), DEPTH - 1))
        inside = path[-1].inside
        worded = bool(says) and not kind and name not in ("html", "body") and _says_aside(name, says, inside)
        main = name in MAIN or says == "main"
        new = Element(name, aside=kind or worded, main=main, worded=worded, inside=inside or main)
        path[-1].parts.append(new)
        if name in RAW:
            last = RAW_END[name].search(html, at)
            new.parts.append(html[at : last.start() if last else len(html)])
            jump = html.find(">", last.end()) + 1 if last else 0
            at = jump = jump or len(html)
            path.append(new)
            close(len(path) - 1)
        elif name not in EMPTY and not found[3].endswith("/") or name in BLOCKS and name != "hr":
            path.append(new)
    text(len(html))
    close(0)
    _keep_article(root)
    return root


def _says_aside(name: str, says: str, inside: bool) -> bool:
    """Whether class words mark an aside.  On an article only single words do, as comments-open is a state of
    it, and inside one only names that say nothing else, as related-work may be its very subject."""
    if name == "article":
        return any(ASIDE_WORD.fullmatch(w) for w in says.split())
    return any(ASIDE_NAME.fullmatch(w) for w in says.split()) if inside else bool(ASIDE.search(says))


def _marked(top: Element) -> list[tuple[Element, list[Element]]]:
    """The outermost marked elements below ``top``, each with the elements down to it that are aside by their words."""
    rest, found = [(top, [])], []
    while rest:
        now, words = rest.pop()
        if now.worded and now is not top:
            words = [*words, now]
        if now.main and now is not top:
            found.append((now, words))
        elif now is top or not now.aside or now.worded or now.name == "form":
            rest.extend((p, words) for p in reversed(now.parts) if isinstance(p, Element))
    return found


def _size(top: Element) -> int:
    """Characters of text in an element, without what is aside in it."""
    rest, size = [top], 0
    while rest:
        for part in rest.pop().parts:
            if isinstance(part, str):
                size += len(part.strip())
            elif not part.aside:
                rest.append(part)
    return size


def _keep_article(root: Element) -> None:
    """Void the words of elements that are or hold the page's own article, such as has-sidebar.

    That is a main element, or else the longest article.  An article shorter than the
    text left without it is a comment or a teaser, and the words on it hold.
    """
    rest = [root]
    while rest:
        top = rest.pop()
        found = _marked(top)
        if any(words for _, words in found):
            own, words = max(found, key=lambda f: (f[0].name != "article", _size(f[0])))
            if own.name != "article" or _size(own) >= _size(top):
                for element in words:
                    element.aside = element.worded = False
        rest.extend(element for element, _ in found if element.name != "article")


def elements(top: Element) -> Iterator[Element]:
    rest = [top]
    while rest:
        yield (now := rest.pop())
        rest.extend(p for p in reversed(now.parts) if isinstance(p, Element))


def _articles(root: Element) -> list[Element]:
    """The outermost elements that a page marks as its main text, outside adverts, menus and comments."""
    rest, found = [root], []
    while rest:
        now = rest.pop()
        if now.main and not now.aside:
            found.append(now)
        elif not now.aside or now.name == "form":
            rest.extend(p for p in reversed(now.parts) if isinstance(p, Element))
    return found


def _skipped(element: Element, tops: list[Element]) -> bool:
    """Whether an element's kind or class says that it holds no main text; an article's own header does."""
    return element.aside and not (element.name == "header" and tops)


def repeatable(root: Element) -> set[int]:
    """Hashes of the subtrees that may be part of a site's frame: blocks with text inside the article, or the page if none is marked."""
    tops = _articles(root)
    rest = [p for top in tops or [root] for p in top.parts]
    marks = set()
    while rest:
        now = rest.pop()
        if isinstance(now, str) or _skipped(now, tops):
            continue
        if now.name in BLOCKS and now.name not in ("html", "body") and any(not isinstance(p, str) or p.strip() for p in now.parts):
            marks.add(now.mark)
        rest.extend(now.parts)
    return marks


def main_text(root: Element, frame: set[int]) -> str:
    """The text blocks of the article, or of the whole page where none is marked, less what the site repeats."""
    tops = _articles(root)
    blocks: list[str] = []
    line: list[str] = []

    def end() -> None:
        if words := " ".join(unescape("".join(line)).split()):
            blocks.append(words)
        line.clear()

    for top in tops or [root]:
        rest: list[Element | str | None] = [top]
        while rest:
            now = rest.pop()
            if now is None:
                end()
            elif isinstance(now, str):
                line.append(now)
            elif _skipped(now, tops) or now.mark in frame:
                if now.name in BLOCKS:
                    end()
            elif now.name == "br":
                line.append(" ")
            elif now.name in BLOCKS:
                end()
                rest += [None, *reversed(now.parts)]
            else:
                rest.extend(reversed(now.parts))
        end()
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", share: float = 0.2, article_share: float = 0.5, least_pages: int = 5, sent_marks: int = 2_000_000) -> DataFrame:
    """The main text of every page: the id, the url and ``text``, blocks parted by an empty line.

    A subtree counts as frame if it stands on ``least_pages`` different pages of its host and on
    the part ``share`` of them, so a host has few; inside a marked article it must stand
    on the part ``article_share``.  Up to ``sent_marks`` of them go to
    all executors; beyond it pages are shuffled to the frames of their host.  Null and empty pages give an empty text.  Pages
    without a url form one host; pages with the same text are copies and count as one.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_col), F.col(url_col), F.xxhash64(host).alias("__host"), F.col(html_col).cast("string").alias("__html"))

    def marks(batch: pa.RecordBatch) -> dict:
        """The repeatable subtrees of every page with a hash of its text, and a null for the page itself."""
        roots = [parse(html or "") for html in batch["__html"].to_pylist()]
        found = [[None, *(m - 2**64 if m >> 63 else m for m in repeatable(root))] for root in roots]
        size = [len(f) for f in found]
        texts = np.array([xxhash.xxh64_intdigest(main_text(root, set())) for root in roots], np.uint64).view(np.int64)
        return {"host": np.repeat(batch["__host"].to_numpy(), size), "mark": pa.array([m for f in found for m in f], pa.int64()), "page": np.repeat(texts, size)}

    seen = map_batches(rows.select("__host", "__html"), marks, "host bigint, mark bigint, page bigint").distinct()
    often = written(seen.groupBy("host", "mark").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages), "site-frames")
    sizes = often.where("mark is null").select("host", F.col("n").alias("pages"))
    on = lambda part: F.collect_list(F.when(F.col("n") >= part * F.col("pages"), F.col("mark")))
    found = often.where("mark is not null").join(sizes, "host").where(F.col("n") >= min(share, article_share) * F.col("pages"))
    frames = found.groupBy(F.col("host").alias("__host")).agg(on(share).alias("__frame"), on(article_share).alias("__article_frame"))
    if (frames.agg(F.sum(F.size("__frame") + F.size("__article_frame"))).first()[0] or 0) <= sent_marks:
        frames = F.broadcast(frames)

    def extract(batch: pa.RecordBatch) -> dict:
        texts = []
        for html, page_frame, article_frame in zip(batch["__html"].to_pylist(), batch["__frame"].to_pylist(), batch["__article_frame"].to_pylist()):
            root = parse(html or "", hashed=False)
            if frame := article_frame if _articles(root) else page_frame:
                root = parse(html or "")
            texts.append(main_text(root, {m % 2**64 for m in frame or ()}))
        return {id_col: batch[id_col], url_col: batch[url_col], "text": pa.array(texts, pa.string())}

    return map_batches(rows.join(frames, "__host", "left"), extract, f"`{id_col}` {type_of(pages, id_col)}, `{url_col}` {type_of(pages, url_col)}, text string")
