"""Text of the results-count element of a captured page.

A results page shows its listing total in the first ``div`` whose ``data-testid`` attribute
is ``total-results``. Pages are real-world HTML: upper-case tags, unclosed elements, pages cut
short, decoy elements inside comments and scripts. Regular expressions cannot follow nested
``div`` elements, and XPath needs well-formed XML, so the extraction runs the standard
library's tolerant ``html.parser``. Parsing stops as soon as the element closes, so most of each
page is never scanned. Pages are large and the text taken from them is short, so they go to Python
in the small row batches of a plain UDF: a worker never holds more than about a hundred pages.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The element that holds the count: tag, attribute and exact attribute value.
RESULTS_TAG = "div"
RESULTS_ATTR = "data-testid"
RESULTS_VALUE = "total-results"


class _Found(Exception):
    """Raised to stop parsing once the element has closed."""


class _ElementText(HTMLParser):
    """Collects the text of the first matching element, descendants included.

    Tag and attribute names are matched without regard to case (the parser lowers them); the
    attribute value must match exactly. Comments are skipped and script and style bodies are
    opaque to the parser, so markup inside them never matches, and their content is no text of
    the element. The element ends at its matching end tag, counting nested elements of the same
    tag, or at the end of the page.
    """

    def __init__(self, tag: str, attr: str, value: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.attr, self.value = tag, attr.lower(), value
        self.depth = 0
        self.parts: list[str] | None = None

    def _matches(self, tag, attrs) -> bool:
        return tag == self.tag and any(k == self.attr and v == self.value for k, v in attrs)

    def handle_starttag(self, tag, attrs):
        if self.parts is None:
            if self._matches(tag, attrs):
                self.parts, self.depth = [], 1
        elif tag == self.tag:
            self.depth += 1

    def handle_startendtag(self, tag, attrs):
        if self.parts is None and self._matches(tag, attrs):
            self.parts = []
            raise _Found

    def handle_endtag(self, tag):
        if self.parts is not None and tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                raise _Found

    def handle_data(self, data):
        if self.parts is not None and self.cdata_elem not in ("script", "style"):
            self.parts.append(data)


def element_text(html: str | None, tag: str = RESULTS_TAG, attr: str = RESULTS_ATTR,
                 value: str = RESULTS_VALUE) -> str | None:
    """Text of the first ``<tag attr="value">`` element of a page, or None when there is none."""
    if html is None:
        return None
    parser = _ElementText(tag, attr, value)
    try:
        parser.feed(html)
        parser.close()
    except _Found:
        pass
    return None if parser.parts is None else "".join(parser.parts)


_results_text_udf = F.udf(element_text, T.StringType(), useArrow=False)


def results_text(html) -> Column:
    """Column: text of the results-count element, null when the page has none or is null."""
    return _results_text_udf(F.col(html) if isinstance(html, str) else html)
