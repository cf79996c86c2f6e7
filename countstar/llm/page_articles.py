"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template. Every page votes for the container that holds most of its
running text, named by a path of tags and classes without numbers. Spark counts the votes, and
each page is read again with its host's winning path; a page without text in such a container
uses its own best one. The container only locates the article: headlines, leads and paragraphs
that stand beside it in the same article belong to the text. Menus, headers, footers, sidebars,
notices, adverts and comments are left out by tag and by class name wherever they stand, and so
are form controls and small forms; a form around the article is a container like others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countstar.session import materialize

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: A value after an equals sign. Quotes count only where it begins, as in HTML.
_VALUE = r"=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>][^\s>]*+))"
_REST = re.compile(rf"(?:[^=>]++|{_VALUE}|=)*+>")
_ATTRIBUTE = re.compile(rf"([^\s=/>]++)\s*+{_VALUE}")
_NUMBERS = re.compile(r"[0-9]+")
_NAME_PARTS = re.compile(r"[^a-z]+")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
LEFT_OUT = frozenset("head nav header footer aside button select dialog menu svg template object canvas video audio map".split()) | RAW
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | LEFT_OUT
CONTAINERS = frozenset("article body center div main section table td".split())
#: Words that end a class or id name of page furniture, as in "site-footer".
FURNITURE = frozenset("ad ads advert adverts advertisement advertisements adverting banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login masthead menu menubar modal nav navbar navigation newsletter notice notices pager pagination popup promo promos promotion related recommendations recommended reply replies respond search share sharing sidebar signup skip social sponsor sponsored sponsors subscribe subscription toolbar widget widgets".split())
#: Those that also tell at the start, as in "share-buttons".
LEADING = frozenset("ad ads advert breadcrumb comment comments cookie nav newsletter promo related share sharing sidebar social sponsored".split())
_ABSENT = frozenset("with has no without".split())
#: Words that begin the name of an article's own header, as in "post-header".
_ARTICLES = frozenset("article content entry post story".split())


@dataclass
class Element:
    """An open element: its tag, whether it is left out, and the innermost container and form around its text."""

    tag: str
    furniture: bool
    holder: int
    form: int


class Nest:
    """Things that stand in each other, as links to the one around; -1 is none. Outer ones come first."""

    def __init__(self):
        self.around: list[int] = []

    def add(self, around: int) -> int:
        self.around.append(around)
        return len(self.around) - 1

    def totals(self, weights: list[tuple[int, float]]) -> list[float]:
        """The weight in each, given as (innermost, weight)."""
        held = [0.0] * (len(self.around) + 1)
        for k, weight in weights:
            held[k] += weight
        for k in range(len(self.around) - 1, -1, -1):
            held[self.around[k]] += held[k]
        return held[:-1]

    def within(self, chosen: set[int]) -> list[bool]:
        """Whether each is or stands in a chosen one; the last entry is for none."""
        inside = [False] * (len(self.around) + 1)
        for k, around in enumerate(self.around):
            inside[k] = k in chosen or inside[around]
        return inside

    def outermost(self, marked: list[bool]) -> list[int]:
        """The outermost marked one that each is or stands in, or -1."""
        found = [-1] * (len(self.around) + 1)
        for k, around in enumerate(self.around):
            found[k] = found[around] if found[around] >= 0 else k if marked[k] else -1
        return found


class Page:
    """Blocks of text in page order as (text, weight, innermost container), and the containers.

    Containers with the same names on the way to them share a path, kept as a number.
    """

    def __init__(self):
        self.blocks: list[tuple[str, float, int]] = []
        self.holders = Nest()
        self.tags: list[str] = []
        self.paths: list[int] = []
        self.steps: dict[tuple[int, str], int] = {}

    def add_container(self, around: int, tag: str, classes: list[str]) -> int:
        step = (self.paths[around] if around >= 0 else -1, ".".join([tag, *classes]).replace(">", ""))
        self.paths.append(self.steps.setdefault(step, len(self.steps)))
        self.tags.append(tag)
        return self.holders.add(around)

    def _best(self) -> int:
        """The deepest path with most of the running text, or -1; text in links counts little."""
        total = sum(weight for _, weight, _ in self.blocks)
        by_path = [0.0] * len(self.steps)
        for path, weight in zip(self.paths, self.holders.totals([(h, weight) for _, weight, h in self.blocks])):
            by_path[path] += weight
        best, depths = -1, [0] * (len(self.steps) + 1)
        for (outer, _), path in self.steps.items():
            depths[path] = depths[outer] + 1
            if by_path[path] > 0 and by_path[path] >= 0.75 * total - 1e-6 and (best < 0 or depths[path] > depths[best]):
                best = path
        return best

    def best_path(self) -> str | None:
        """The page's vote: the names on the way to the container with most of its running text."""
        path, names, steps = self._best(), [], list(self.steps)
        while path >= 0:
            path, name = steps[path]
            names.append(name)
        return "".join(f">{name}" for name in reversed(names)) or None

    def text(self, path: str | None) -> str:
        """The article around the containers of ``path``, or of the page's own best path.

        Containers without text don't count. Text that no container holds most of is returned whole.
        """
        filled = self.holders.totals([(h, 1.0) for _, _, h in self.blocks])
        number = -1
        for name in (path or "").split(">")[1:]:
            number = self.steps.get((number, name), -2)
        for wanted in (number, self._best()):
            chosen = {h for h, held in enumerate(filled) if held and self.paths[h] == wanted}
            if chosen:
                return "\n\n".join(self.around(chosen))
        return "\n\n".join(text for text, _, _ in self.blocks)

    def around(self, chosen: set[int]) -> list[str]:
        """All blocks of the article that the ``chosen`` containers stand in.

        That is the enclosing article element, or main if there is none or several. Without
        either it is the outermost container below the body, with text directly in the body.
        """
        outer = {tag: self.holders.outermost([t == tag for t in self.tags]) for tag in ("article", "main")}
        articles, mains = ({outer[tag][h] for h in chosen} for tag in ("article", "main"))
        if -1 in articles or len(articles) > 1 and -1 not in mains:
            articles = mains
        if -1 not in articles:
            inside = self.holders.within(articles)
            return [text for text, _, h in self.blocks if inside[h]]
        below = self.holders.outermost([t != "body" for t in self.tags])
        inside = self.holders.within({below[h] if below[h] >= 0 else h for h in chosen})
        return [text for text, _, h in self.blocks if inside[h] or below[h] < 0]


def is_furniture(tag: str, attributes: dict[str, str], in_article: bool = False) -> bool:
    """Whether an element is page furniture by its tag, role, class or id.

    A header is not if it stands in an article or is named after one: it has the headline.
    """
    if tag in LEFT_OUT and not (tag == "header" and in_article):
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    if attributes.get("role", "").lower() in ("navigation", "banner", "contentinfo", "search", "complementary", "dialog", "alert"):
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split():
        parts = [p for p in _NAME_PARTS.split(name) if p]
        if parts and parts[-1] == "header" and (in_article or parts[0] in _ARTICLES):
            continue
        if parts and parts[0] not in _ABSENT and (parts[-1] in FURNITURE or parts[0] in LEADING):
            return True
    return False


def without_small_forms(page: Page, forms: Nest, own: list[int], articles: list[int]) -> None:
    """Leave out forms with less than half of the running text, but none around an article.

    ``own`` has the innermost form of each block, ``articles`` those of article elements. Forms
    that hold half of the text between them stay.
    """
    weights = [weight for _, weight, _ in page.blocks]
    half = sum(weights) / 2
    held, stays = forms.totals(list(zip(own, weights))), forms.totals([(f, 1.0) for f in articles])
    small = forms.within({f for f, weight in enumerate(held) if weight < half and not stays[f]})
    if sum(weight for f, weight in zip(own, weights) if small[f]) < half:
        page.blocks = [b for f, b in zip(own, page.blocks) if not small[f]]


class Stack:
    """Open elements, with the places of each tag, so that closing one never searches them all."""

    def __init__(self):
        self.elements = [Element("", False, -1, -1)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.links = 0

    def _kinds(self, tag: str) -> list[str]:
        return [tag, *["#block"] * (tag in BLOCKS), *["#container"] * (tag in CONTAINERS)]

    def last(self, kind: str) -> int:
        """The place of the innermost open element of a tag or kind; 0 is none."""
        return self.places[kind][-1] if self.places[kind] else 0

    def open(self, element: Element) -> None:
        for kind in self._kinds(element.tag):
            self.places[kind].append(len(self.elements))
        self.elements.append(element)
        self.links += element.tag == "a"

    def close(self, place: int) -> None:
        """Close the element at a place and all within it."""
        while len(self.elements) > place:
            tag = self.elements.pop().tag
            for kind in self._kinds(tag):
                self.places[kind].pop()
            self.links -= tag == "a"

    def end(self, tag: str) -> None:
        """An end tag: it closes nothing beyond a block, or for a paragraph beyond a container."""
        place = self.last(tag)
        beyond = self.last("#container") if tag == "p" else 0 if tag in BLOCKS else self.last("#block")
        if place > beyond:
            self.close(place)


def read_page(html: str) -> Page:
    """Cut a page into blocks of text with their containers; broken markup is closed as browsers do.

    Time and memory are linear in the page's length. A last tag that never ends is text.
    """
    page, stack, forms = Page(), Stack(), Nest()
    text: list[str] = []
    own: list[int] = []
    articles: list[int] = []
    at = linked = 0

    def add_text(piece: str) -> None:
        nonlocal linked
        if not stack.elements[-1].furniture:
            text.append(piece)
            linked += len(piece) * (stack.links > 0)

    def end_block() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            weight = max(len(words) - linked, 0) + 0.1 * min(linked, len(words))
            page.blocks.append((words, weight, stack.elements[-1].holder))
            own.append(stack.elements[-1].form)
        text.clear()
        linked = 0

    while m := _MARKUP.search(html, at):
        tag = (m[3] or "").lower()
        if not tag:
            add_text(html[at : m.start()])
            end = html.find("-->" if m[1] else ">", m.start() + 2)
            at = end + (3 if m[1] else 1) if end >= 0 else len(html)
            continue
        rest = _REST.match(html, m.end())
        if not rest:
            break
        add_text(html[at : m.start()])
        at = rest.end()
        if m[2]:
            if tag in BLOCKS:
                end_block()
            stack.end(tag)
            continue
        if tag in BLOCKS:
            end_block()
            block = stack.last("#block")
            if block and stack.elements[block].tag in (("p", tag) if tag in ("li", "dt", "dd", "td", "th", "tr") else ("p",)):
                stack.close(block)
        elif tag == "br":
            text.append(" ")
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in EMPTY or rest[0].endswith("/>") and tag not in BLOCKS:
            continue
        top = stack.elements[-1]
        attributes = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(rest[0])} if len(rest[0]) > 1 else {}
        furniture = top.furniture or is_furniture(tag, attributes, bool(stack.places["article"]))
        holder = top.holder
        if tag in CONTAINERS and not furniture:
            holder = page.add_container(holder, tag, sorted(set(_NUMBERS.sub("", attributes.get("class", "").lower()).split())))
            if tag in ("article", "main"):
                articles.append(top.form)
        stack.open(Element(tag, furniture, holder, forms.add(top.form) if tag == "form" else top.form))
    add_text(html[at:])
    end_block()
    if forms.around:
        without_small_forms(page, forms, own, articles)
    return page


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of every host, one vote per page."""
    def run(batches):
        for batch in batches:
            paths = [read_page(h.as_py() or "").best_path() for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select(host_of("url").alias("host"), "html").mapInArrow(run, "host string, path string").where("path is not null")
    return votes.groupBy("host", "path").count().groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def host_of(url: str) -> Column:
    """The host in a URL, lower-cased; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, its blocks joined by blank lines.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null, empty or
    text-free page gives an empty text. Pages without a host vote together. Repeated rows stay.
    """
    def run(batches):
        for batch in batches:
            texts = [read_page(h.as_py() or "").text(p.as_py()) for h, p in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    winners = materialize(host_paths(pages), "host-paths").withColumnRenamed("host", "site")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html").join(winners, host_of("url") == F.col("site"), "left")
    return rows.select("page_id", "url", "html", "path").mapInArrow(run, "page_id long, url string, text string")
