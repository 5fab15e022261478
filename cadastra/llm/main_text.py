"""The main text of web pages, by composite text density.

A page is read into a tree.  Parts that never belong to an article (menus,
adverts, notices, forms, reader comments ...) are known by their element,
role or class names and left out.  For every other node, the composite text
density compares its characters with its tags and, as links mark menus and
lists, weighs down characters in links.  The article lies in the node whose
children have the greatest sum of densities.  The least density on the way
from there to the body is the threshold that neighbouring parts must reach
to belong to the article, too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load
from cadastra.llm.words import blocks

# Comments, then tags, then other declarations; an unclosed one runs to the end.
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s\"'>]++)))?")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title noscript iframe xmp".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: A new element of the first kind ends open ones of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Implied ends don't reach beyond these.
SCOPES = set("table ul ol dl article section body html div td th".split())

DROPPED = set(
    "head script style title noscript template iframe object svg canvas nav footer aside form button select textarea input label dialog menu".split()
)
DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
DROPPED_NAMES = set(
    "ad ads advert advertisement adverts advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "popup modal overlay newsletter subscribe subscription paywall sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs toc "
    "masthead header footer copyright share sharing social related recommended pagination pager comment comments disqus respond replies".split()
)
#: Words that stand beside those in the names of such parts, as in
#: "share-buttons" or "site-footer".  A name with any other word, such as
#: "related-work", says what a text is about.
COMPANIONS = set(
    "site page main top bottom left right upper lower global primary secondary inner outer post posts article articles entry story user reader "
    "area bar block box button buttons container content group icons inline item items link links list panel section slot sticky top unit view wrap wrapper".split()
)
#: These make a header that of the article, which holds its title.
OF_ARTICLE = set("post article entry story content".split())
#: Only these are judged by their names; headings and paragraphs often have
#: names made from their own words.
CONTAINERS = set("div section ul ol dl table center details fieldset figure".split())
#: Readers' remarks can be longer than the article.
REMARKS = set("comment comments disqus respond replies".split())
ARTICLE = {"article", "main"}


class Page:
    """A page's tree: nodes in page order, each after its parent."""

    def __init__(self, source: str):
        self.parent, self.tag, self.dropped = [-1], ["html"], [False]
        self.in_article = [False]
        self.open: Counter[str] = Counter()  # elements on the stack
        self.wrappers: set[int] = set()  # dropped nodes that may yet hold the article
        self.pieces: list[tuple[int, str]] = []  # (node, text) in page order
        stack, at = [0], 0
        while m := MARKUP.search(source, at):
            if m.start() > at:
                self.pieces.append((stack[-1], source[at : m.start()]))
            at = max(m.end(), m.start() + 1)
            if not m[2]:
                continue
            tag = m[2].lower()
            if m[1]:
                self._close(stack, tag)
                continue
            if tag in ENDS:
                self._imply(stack, ENDS[tag])
            elif tag == "br":
                self.pieces.append((stack[-1], "\n"))
            elif tag not in INLINE and tag not in RAW:
                self._imply(stack, {"p"} | (HEADINGS if tag in HEADINGS or tag == "p" else set()))
            self.parent.append(stack[-1])
            self.tag.append(tag)
            self.in_article.append(self.in_article[stack[-1]] or self.tag[stack[-1]] in ARTICLE)
            self.dropped.append(self._is_dropped(tag, m[3]))
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag not in VOID and not m[3].endswith("/") or tag in ("p", "div", "span", "a"):
                stack.append(len(self.tag) - 1)
                self.open[tag] += 1
        if at < len(source):
            self.pieces.append((stack[-1], source[at:]))
        self._settle()

    def _end(self, stack: list[int], i: int) -> None:
        self.open.subtract(self.tag[k] for k in stack[i:])
        del stack[i:]

    def _close(self, stack: list[int], tag: str) -> None:
        for i in range(len(stack) - 1, 0, -1) if self.open[tag] else ():
            if self.tag[stack[i]] == tag:
                self._end(stack, i)
                return
            if tag in INLINE and self.tag[stack[i]] not in INLINE:
                return

    def _imply(self, stack: list[int], ended: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1) if any(self.open[t] for t in ended) else ():
            if self.tag[stack[i]] in ended:
                self._end(stack, i)
                return
            if self.tag[stack[i]] in SCOPES:
                return

    def _is_dropped(self, tag: str, attributes: str) -> bool:
        if tag in DROPPED:
            return True
        inside = self.in_article[-1]
        if tag == "header":  # one in an article holds its title
            return not inside
        if not attributes or tag in ARTICLE or tag in ("html", "body"):
            return False
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        if "hidden" in values or values.get("role", "").lower() in DROPPED_ROLES:
            return True
        if tag not in CONTAINERS:
            return False
        names = [{x.lower() for x in NAME_PART.findall(name) if not x.isdigit()} for name in f"{values.get('class', '')} {values.get('id', '')}".split()]
        telling = [name for name in names if self._tells(name, inside)]
        # "comments" names a part, however long.
        if telling and not any(name & REMARKS for name in telling):
            self.wrappers.add(len(self.tag) - 1)
        return bool(telling)

    @staticmethod
    def _tells(name: set[str], inside: bool) -> bool:
        """Does a class or id, in words, name a part that is no article?"""
        known = name & DROPPED_NAMES
        if known == {"header"} and (inside or name & OF_ARTICLE):
            return False
        return bool(known) and name <= DROPPED_NAMES | COMPANIONS

    def _settle(self) -> None:
        """What holds the article, or most of the text, stays, whatever its
        name; what lies in a dropped node goes with it."""
        self.wrappers |= {i for i, tag in enumerate(self.tag) if tag == "form"}
        for i in range(len(self.tag) - 1, 0, -1):
            if self.tag[i] in ARTICLE:
                p = self.parent[i]
                while p > 0 and self.dropped[p] and self.tag[p] not in DROPPED:
                    self.dropped[p] = False
                    p = self.parent[p]
        self._keep_wrapper()
        for i in range(1, len(self.tag)):
            self.dropped[i] |= self.dropped[self.parent[i]]
        self.pieces = [(i, html.unescape(t)) for i, t in self.pieces if not self.dropped[i]]

    def _keep_wrapper(self) -> None:
        """Keep the dropped node with the most text outside links, and what it
        lies in, if all that isn't dropped has less."""
        n = len(self.tag)
        size, linked, shut = [0] * n, [False] * n, [False] * n
        for i in range(1, n):
            linked[i] = self.tag[i] == "a" or linked[self.parent[i]]
            shut[i] = shut[self.parent[i]] or self.dropped[i] and i not in self.wrappers
        for i, t in self.pieces:
            size[i] += 0 if linked[i] else len(" ".join(t.split()))
        for i in range(n - 1, 0, -1):
            if not self.dropped[i]:
                size[self.parent[i]] += size[i]
        most = max((i for i in self.wrappers if self.dropped[i] and not shut[i]), key=lambda i: (size[i], -i), default=0)
        if size[most] > size[0]:
            while most > 0:
                self.dropped[most] = False
                most = self.parent[most]

    def densities(self) -> tuple[list[float], list[int]]:
        """The composite text density and the characters of every node."""
        n = len(self.tag)
        chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        in_link = [False] * n
        for i in range(1, n):
            in_link[i] = self.tag[i] == "a" or in_link[self.parent[i]]
        for i, t in self.pieces:
            size = len(" ".join(t.split()))
            chars[i] += size
            link_chars[i] += size * in_link[i]
        for i in range(n - 1, 0, -1):
            if not self.dropped[i]:
                p = self.parent[i]
                chars[p] += chars[i]
                tags[p] += tags[i] + 1
                link_chars[p] += link_chars[i]
                link_tags[p] += link_tags[i] + (self.tag[i] == "a")
        body_links = link_chars[0] / max(chars[0], 1)

        def density(i: int) -> float:
            c, t, lc, lt = chars[i], max(tags[i], 1), link_chars[i], max(link_tags[i], 1)
            if not c:
                return 0.0
            base = math.log(c / max(c - lc, 1) * lc + body_links * c + math.e)
            return c / t * max(math.log(max(c / max(lc, 1) * t / lt, 1)) / max(math.log(base), 1.0), 0.0)

        return [0.0 if self.dropped[i] else density(i) for i in range(n)], chars

    def article(self) -> set[int]:
        """The topmost nodes of the article."""
        density, chars = self.densities()
        total = [0.0] * len(self.tag)
        for i in range(len(self.tag) - 1, 0, -1):
            total[self.parent[i]] += density[i] if self.tag[i] not in INLINE else 0.0
        # A node with text of its own and no inner blocks is its own sum.
        best = max(range(len(self.tag)), key=lambda i: (total[i], density[i], -i))
        path = [best]
        while path[-1] > 0:
            path.append(self.parent[path[-1]])
        threshold = min((density[i] for i in path if chars[i]), default=0.0)
        articles = [k for k, i in enumerate(path) if self.tag[i] in ARTICLE]
        chosen = {path[articles[-1]] if articles else best}
        if not articles:
            above = set(path[1:])
            chosen |= {
                i for i in range(1, len(self.tag))
                if self.parent[i] in above and i not in path and not self.dropped[i]
                and (self.tag[i] in HEADINGS or chars[i] and self.tag[i] not in INLINE and density[i] >= threshold)
            }
        return chosen

    def text(self) -> str:
        """The article's blocks, one to a line."""
        if not self.pieces:
            return ""
        chosen = self.article()
        inside, block = [False] * len(self.tag), [0] * len(self.tag)
        for i in range(len(self.tag)):
            inside[i] = i in chosen or i > 0 and inside[self.parent[i]]
            block[i] = block[self.parent[i]] if self.tag[i] in INLINE and i else i
        lines, last = [], None
        for i, t in self.pieces:
            if inside[i]:
                if block[i] != last:
                    lines.append([])
                lines[-1].append(t)
                last = block[i]
        return "\n".join(line for parts in lines if (line := " ".join("".join(parts).split())))


def main_text(source: str | None) -> str:
    """The article on a page; empty for NULL or a page without text."""
    return Page(source).text() if source else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article found in ``html``, in its place.

    One row for each input row.  NULL and empty pages have an empty text.
    An existing column ``text`` is replaced; all others are kept.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sources in blocks(batches, "html"):
            texts = pa.array(map(main_text, sources), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, "text"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*kept).schema)
    return pages.select(*kept, "html").mapInArrow(run, f"{schema}text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each web page say, without its menus, adverts and footers?"""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
