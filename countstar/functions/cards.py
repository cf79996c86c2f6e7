"""Single listings on a captured results page.

A results page shows each home as a card: an ``li`` of class ``card`` with a ``data-id``, whose
first ``span`` of class ``price`` holds the asking rent and whose first ``span`` of class
``beds`` the number of bedrooms. Cards inside comments and scripts are none. What the texts mean is
decided in column expressions.

Well-formed pages are cut into tags and text by one pattern; any other page is read by the standard
library's tolerant parser, which gives the same cards many times slower. Pages go to Python in the
small row batches of a plain UDF, so a worker never holds more than about a hundred of them.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countstar.functions.text import trim_white_space

CARDS = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("listing_id", "place", "price", "beds")]))

_ATTRIBUTES = r"""(?:[ \t\r\n]++[a-zA-Z][a-zA-Z0-9_:.-]*+(?:="[^"]*+"|='[^']*+')?+)*+"""
#: Elements whose content is no markup.
_OPAQUE = "script|style|title|textarea|iframe|noembed|noframes|noscript|xmp|plaintext"
#: The parts of a page that every parser reads alike: text, tags that can't matter to cards, ``li`` and
#: ``span`` tags, and comments, document types, scripts and other opaque elements.
_PARTS = re.compile(
    rf"""(?P<text>[^<]++)
    |<(?P<start>li|span)(?P<attributes>{_ATTRIBUTES})[ \t\r\n]*+>
    |</(?P<end>li|span)>
    |(?P<other></?+(?!(?:li|span|{_OPAQUE})[^a-z0-9])[a-z][a-z0-9]*+(?:(?<=[a-z0-9]){_ATTRIBUTES})[ \t\r\n]*+/?+>)
    |(?P<opaque><!--(?![->])(?:[^-]|-(?!-))*+-->|<!doctype[ ]html>
        |<title>[^<]*+</title>|<(?P<name>script|style){_ATTRIBUTES}>(?:[^<]++|<(?!/?+(?:script|style)|!--))*+</(?P=name)>)""",
    re.VERBOSE | re.IGNORECASE | re.ASCII)
_ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9_:.-]*+)(?:="([^"]*+)"|='([^']*+)')?+""")


class _Cards(HTMLParser):
    """Collects the cards of a page as [data-id, data-geo, price text, beds text].

    A card ends at its end tag, at the next card or at the end of the page. A span that the end
    of the page cuts short counts as missing, since half a price is a wrong one.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self.lists = 0  # li elements open within the card, itself included
        self.part = 0  # index of the text being read
        self.spans = 0
        self.text: list[str] = []

    def read_well_formed(self, html: str) -> bool:
        """Read the whole page by pattern; False if some of it needs the tolerant parser."""
        at = 0
        for part in _PARTS.finditer(html):
            if part.start() != at:
                return False
            at = part.end()
            kind = part.lastgroup
            if kind == "text":
                if self.part:
                    self.handle_data(unescape(part[0]))
            elif kind == "attributes":
                if "&" in part[3]:
                    return False
                self.handle_starttag(part[2].lower(), [(m[1].lower(), m[2] if m[3] is None else m[3]) for m in _ATTRIBUTE.finditer(part[3])])
            elif kind == "end":
                self.handle_endtag(part[4].lower())
            elif kind != "other" and self.part:
                return False
        return at == len(html)

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            named = dict(reversed(attrs))  # the first of equal attributes counts
            if "data-id" in named and "card" in (named.get("class") or "").split():
                self.found.append([named["data-id"], named.get("data-geo"), None, None])
                self.lists = 1
                self.part = 0
            elif self.lists:
                self.lists += 1
        elif tag == "span" and self.lists:
            if self.part:
                self.spans += 1
                return
            classes = (dict(reversed(attrs)).get("class") or "").split()
            part = 2 if "price" in classes else 3 if "beds" in classes else 0
            if part and self.found[-1][part] is None:
                self.part, self.spans, self.text = part, 1, []

    def handle_endtag(self, tag):
        if tag == "li" and self.lists:
            self.lists -= 1
            self.part = self.part if self.lists else 0
        elif tag == "span" and self.part:
            self.spans -= 1
            if not self.spans:
                self.found[-1][self.part] = "".join(self.text)
                self.part = 0

    def handle_data(self, data):
        if self.part and self.cdata_elem not in ("script", "style"):
            self.text.append(data)


def page_cards(html: str | None) -> list[tuple] | None:
    """The cards of a page in page order: (data-id, data-geo, price text, beds text)."""
    if html is None:
        return None
    parser = _Cards()
    if not parser.read_well_formed(html):
        parser = _Cards()
        parser.feed(html)
        parser.close()
    return [tuple(card) for card in parser.found if card[0]]


_cards = F.udf(page_cards, CARDS, useArrow=False)


def _whole(text: Column) -> Column:
    """A whole number without a sign, or null."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))


def rent(price: str) -> Column:
    """Price text to dollars: without dollar sign, commas and outer white space a whole number."""
    return _whole(trim_white_space(F.regexp_replace(price, "[$,]", "")))


def bedrooms(beds: str) -> Column:
    """``Studio`` is 0 and ``2 bd`` is 2; anything else is null."""
    text = trim_white_space(beds)
    return F.when(text == "Studio", F.lit(0)).otherwise(_whole(F.regexp_extract(text, r"^([0-9]+)\s+bd$", 1)).try_cast("int"))


def with_cards(captures: DataFrame, html: str = "html") -> DataFrame:
    """One row per card of each captured page in place of its text.

    Adds ``listing_id``, ``place`` (latitude, comma, longitude as written), ``rent``,
    ``bedrooms`` and ``card``, the card's position on the page. Pages without cards give no row.
    Pages are parsed where they were read, so only these short columns are ever shuffled.
    """
    others = [c for c in captures.columns if c != html]
    cards = captures.select(*others, F.posexplode(_cards(F.col(html))).alias("card", "_found"))
    return cards.select(*others, "card", "_found.listing_id", "_found.place", rent("_found.price").alias("rent"),
                        bedrooms("_found.beds").alias("bedrooms"))
