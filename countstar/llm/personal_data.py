"""Personal data in text, plain or disguised, with exact places in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their patterns.
Disguised ones are found by rewriting the text with small transducers (look-alike letters and
digits, spelled digits, "at" and "dot") that remember for each written character which source
characters it came from. The same patterns then run over the rewritten text, and what they find
is mapped back. Plain findings always stay; disguised ones are added unless a plain one covers
them, so an address of which only a part is plain is also reported whole.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_NOT_ASCII = re.compile(r"[^\x00-\x7f]")

#: Spelled digits.
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁɡһԛԝвкмнтАВЕКМНОРСТХУІЈЅαοερτυνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdghqwbkmhtABEKMHOPCTXYIJSaoeptuvikABEZHIKMNOPTYX"))
_UNSEEN = "­​‌‍⁠﻿"
_NUMBER_WORD = "(?:" + "|".join(DIGITS) + ")"
_SPELLED = re.compile(rf"(?<![a-z])(?:plus[\s-]+)?{_NUMBER_WORD}(?:[\s,.-]{{1,3}}(?:{_NUMBER_WORD}|[0-9]))+(?![a-z])")
_SPELLED_PART = re.compile(rf"{_NUMBER_WORD}|plus|[0-9]")
_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+|\s+@\s+|\s*[-_]at[-_]\s*|@)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+|\s*[-_]dot[-_]\s*|\.)"
_NAME = r"[a-z0-9_%+-]{1,64}"
#: What ends here isn't the name before a clear "at", as "john (dot) smith" is in "look at john (dot) smith@example.com".
_NO_NAME = r"(?![a-z0-9._%+-]*+(?:@|\s*[\[({<]\s*(?:at|@)\s*[\])}>]))"
_ADDRESS = re.compile(rf"(?<![a-z0-9._%+-]){_NAME}(?:{_DOT}{_NAME}){{0,4}}?{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{1,63}}){{1,5}}{_NO_NAME}")
_DOTTED_NUMBER = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])")
_JOINT = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})")
#: Endings that make "name at host dot com" an address when no brackets mark the signs: those of countries and common others.
ENDINGS = frozenset("""
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm
    cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu
    gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma
    mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps
    pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw
    tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
    com org net edu gov mil int info biz name pro aero asia cat coop jobs mobi museum post tel travel app dev xyz online site website web
    store shop tech blog cloud email club live life world today news media agency digital studio design art group team work company
    solutions services systems network software top vip space host press wiki link global zone page berlin london paris nyc wien swiss
""".split())
#: Endings that are also words, which need a host that isn't one of these: "me at the dot at one" has no address.
_WORD_ENDINGS = frozenset("am as at by do is my so to name post travel site store shop live life world today news art group team work company top space host press link zone page".split())
_POINTERS = frozenset("a an another any each every her his its my one our some that the their these this your".split())
_BARE_ENDING = re.compile(r"([a-z0-9-]+)\s+dot\s+([a-z0-9-]+)\Z")
_BRACKETED_SIGN = re.compile(r"[\[({<]\s*(?:at|dot|[@.])\s*[\])}>]")
#: "night-at-home.html" is a file, not an address.
_FILE = re.compile(r"[^@]*[_-]at[_-][^@]*\.(?:html?|xhtml|php|aspx?|jspx?|css|js|json|xml|txt|pdf|docx?|jpe?g|png|gif|webp|svg|mp[34])")
_DISGUISED_SIGN = re.compile(r"dot[\s\])}>_-]|[\[({<]\s*[.@]\s*[\])}>]|[\[({<]\s*at\s*[\])}>]|[_-]at[_-]|\s@\s")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The check digit test of card numbers."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data as (start, end, kind), ordered by start and kind."""
    found: list[Span] = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text) if text.count(".") > 2 else ():
        if all(int(part[-4:]) <= 255 and (len(part) < 4 or not part[:-3].strip("0")) for part in m.groups()):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


class Rewritten:
    """A text under rewriting, with the edits of each step to find the source of what it says."""

    def __init__(self, text: str):
        self.text = text
        self.steps: list[tuple[array, array, array, array]] = []

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace the ranges of ``edits`` (in order, apart); new text stands for its whole range."""
        text, at, size = [], 0, 0
        step = tuple(array("q") for _ in range(4))
        for a, b, new in edits:
            text += [self.text[at:a], new]
            size += a - at + len(new)
            for places, place in zip(step, (size - len(new), size, a, b)):
                places.append(place)
            at = b
        self.text = "".join([*text, self.text[at:]])
        self.steps.append(step)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The range of the source that a range of the text stands for."""
        last = end - 1
        for begins, ends, sources, source_ends in reversed(self.steps):
            # the last edit that begins at or before each character, past those that wrote nothing
            k, j = bisect_right(begins, start) - 1, bisect_right(begins, last) - 1
            if k >= 0:
                start = sources[k] if start < ends[k] else start - ends[k] + source_ends[k]
            if j >= 0:
                last = source_ends[j] - 1 if last < ends[j] else last - ends[j] + source_ends[j]
        return start, last + 1


@lru_cache(maxsize=1 << 16)
def _same_letter(c: str) -> str | None:
    """The plain characters that one outside ASCII looks like, none if it is unseen, or None."""
    new = "" if c in _UNSEEN else LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", c)
    if not new or c.isdigit() and not new.isascii():
        new = new and str(unicodedata.digit(c, c))
    return new if new != c and new.isascii() else None


def _same_letters(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn look-alike characters into plain ones and drop unseen ones."""
    if text.isascii() or all(c < "\x80" or _same_letter(c) is None for c in set(text)):
        return []
    return [(m.start(), m.end(), new) for m in _NOT_ASCII.finditer(text) if (new := _same_letter(m[0])) is not None]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Edits that write runs of four or more spelled digits as digits."""
    edits = []
    for m in _SPELLED.finditer(text):
        parts = [p[0] for p in _SPELLED_PART.finditer(m[0])]
        if len(parts) >= 4:
            edits.append((*m.span(), "".join("+" if p == "plus" else DIGITS.get(p, p) for p in parts)))
    return edits


def _joined(text: str, pattern: re.Pattern) -> list[tuple[int, int, str]]:
    """Edits that write disguised "at" and "dot" as signs inside what ``pattern`` finds."""
    edits = []
    for m in pattern.finditer(text) if _DISGUISED_SIGN.search(text) else ():
        if _DISGUISED_SIGN.search(m[0]):
            edits += [(*j.span(), "@" if j["at"] else ".") for j in _JOINT.finditer(text, *m.span())]
    return edits


def _lowered(text: str) -> str:
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _is_address(source: str) -> bool:
    """Whether what reads as an address after rewriting is one, not a file name or running words."""
    bare = _BARE_ENDING.search(source)
    if bare and not _BRACKETED_SIGN.search(source):
        return bare[2] in ENDINGS and not (bare[2] in _WORD_ENDINGS and bare[1] in _POINTERS)
    return not _FILE.fullmatch(source)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that only shows after rewriting, as source spans that no plain one covers."""
    work, lower = None, ""
    for step in (_same_letters, _spelled_digits, lambda t: _joined(t, _ADDRESS), lambda t: _joined(t, _DOTTED_NUMBER)):
        if edits := step(lower or text):
            work = work or Rewritten(text)
            work.rewrite(edits)
            lower = ""
        lower = lower or _lowered(work.text if work else text)
    if not work:
        return []
    found = []
    for a, b, kind in plain_spans(work.text):
        start, end = work.source(a, b)
        if end - start == b - a and text[start:end] == work.text[a:b]:
            continue
        if kind == "email" and not _is_address(text[start:end].lower()):
            continue
        if not any(s <= start and end <= e for s, e, _ in plain):
            found.append((start, end, kind))
    return found


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with the disguised ones, both in order."""
    plain = plain_spans(text)
    return plain, sorted(plain + disguised_spans(text, plain), key=_order)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row's whole text.

    Returns ``doc_id``, ``plain`` and ``spans``: arrays of (start, end, kind), in code points, end
    exclusive, for undisguised findings and for all. A null or empty text has none. Other
    columns are ignored; repeated rows are searched alike.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches):
        for batch in batches:
            both = [find_spans(t.as_py() or "") for t in batch.column(1)]
            named = [pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in pair[n]] for pair in both], kind) for n in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *named], ["doc_id", "plain", "spans"])

    span = "array<struct<start: long, end: long, kind: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, plain {span}, spans {span}")


def plain_count(kind: str) -> Column:
    """How many undisguised findings are of a kind."""
    return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def joined_spans(column: str) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
