"""Personal data, licence notices and page text on made-up cases."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import pytest

from countstar.llm import license_scan, page_articles, personal_data

from .conftest import tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fine:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_plain_findings_equal_their_patterns(documents):
    draw = random.Random(2)
    texts = [r[0] for r in documents.select("text").collect()]
    texts += ["".join(draw.choices("ab1234567890..@@++ -() %", k=draw.randint(0, 80))) for _ in range(20000)]
    for text in texts:
        assert personal_data.plain_spans(text) == by_pattern(text)


# made-up addresses and numbers
@pytest.mark.parametrize("text,hidden,kind", [
    ("write to john (at) example (dot) com now", "john (at) example (dot) com", "email"),
    ("ask jane.doe [at] mail [dot] example [dot] org", "jane.doe [at] mail [dot] example [dot] org", "email"),
    ("mail jоhn@exаmple.com", "jоhn@exаmple.com", "email"),
    ("ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ", "ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email"),
    ("call plus four four two zero seven nine four six zero nine five eight ok", "plus four four two zero seven nine four six zero nine five eight", "phone"),
    ("host 10 dot 0 dot 0 dot 1 is up", "10 dot 0 dot 0 dot 1", "ip"),
    ("ask jane at firma dot cz now", "jane at firma dot cz", "email"),
    ("ask jane at firma dot co dot nz now", "jane at firma dot co dot nz", "email"),
    ("ask jane at firma dot at now", "jane at firma dot at", "email"),
    ("ask jane [at] firma dot photography now", "jane [at] firma dot photography", "email"),
])
def test_disguised_data_is_mapped_to_the_source(text, hidden, kind):
    plain, spans = personal_data.find_spans(text)
    assert plain == [] or plain[0] not in [s for s in spans if text[s[0] : s[1]] == hidden]
    assert (text.index(hidden), text.index(hidden) + len(hidden), kind) in spans


# made-up addresses, each with the part that is plain
@pytest.mark.parametrize("text,whole,part", [
    ("mail jоhn@example.com now", "jоhn@example.com", "hn@example.com"),
    ("look at john (dot) smith@example.com now", "john (dot) smith@example.com", "smith@example.com"),
    ("mail john@mail.example (dot) com now", "john@mail.example (dot) com", "john@mail.example"),
])
def test_partly_plain_data_is_reported_whole(text, whole, part):
    plain, spans = personal_data.find_spans(text)
    assert [text[a:b] for a, b, _ in plain] == [part]
    assert sorted(text[a:b] for a, b, _ in spans) == sorted([whole, part])


def test_rewritten_ranges_lead_back_to_the_source():
    """Against a list with the source range of every character."""
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices("abcdef", k=30))
        work, ranges = personal_data.Rewritten(text), [(k, k + 1) for k in range(len(text))]
        for _ in range(3):
            cuts = sorted(draw.sample(range(len(ranges) + 1), 2 * min(4, len(ranges) // 2)))
            edits = [(a, b, draw.choice(["", "x", "xyz"])) for a, b in zip(cuts[::2], cuts[1::2])]
            work.rewrite(edits)
            for a, b, new in reversed(edits):
                ranges[a:b] = [(ranges[a][0], ranges[b - 1][1])] * len(new)
        assert len(work.text) == len(ranges)
        for k in range(len(ranges)):
            assert work.source(k, k + 1) == ranges[k]


def test_memory_follows_the_edits_of_a_long_text():
    text = "some words " * 900_000 + "a\u00a0b"
    tracemalloc.start()
    personal_data.find_spans(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


# made-up addresses and numbers
@pytest.mark.parametrize("hidden", [
    "john_at_example.com", "john-at-example.com", "john@example․com", "john\u00a0at\u00a0example\u00a0dot\u00a0com",
    "plus four 4 two 0 seven 9 four 6 zero 9 five 8", "10 dot 0.0 dot 1",
])
def test_letters_elsewhere_do_not_change_what_is_found(hidden):
    text = f"ask {hidden} now"
    found = personal_data.find_spans(text)[1]
    assert (4, 4 + len(hidden)) in [s[:2] for s in found]
    assert personal_data.find_spans(text + " λ")[1] == found


@pytest.mark.parametrize("text", ["meet me at the dot at one two three", "He looked at it. Dot by dot.", "see /a-night-at-home.html", "Über Straße, été à Çà", ""])
def test_clean_text_has_no_findings(text):
    assert personal_data.find_spans(text) == ([], [])


def test_personal_data_of_odd_rows(odd_docs, no_docs):
    found = personal_data.find_personal_data(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.where("size(spans) > 0").count() == 0
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_notices_are_found_changed_and_in_place(spark, odd_docs):
    apache, mit = license_scan.TEXTS["Apache-2.0"][0], "Released under the MIT License."
    changed = apache.replace("obtain a copy", "get one copy").replace("express or implied", "implied")
    texts = [f"Été. {mit} More text follows here.", f"intro words\n{changed}\nand code", "The MIT license talk is not a notice", apache[:200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert {k: r["license"] for k, r in found.items()} == {0: "MIT", 1: "Apache-2.0", 3: "Apache-2.0"}
    assert texts[0][found[0]["start"] : found[0]["end"]] == mit and found[0]["coverage"] == 1.0
    assert texts[1][found[1]["start"] : found[1]["end"]] == changed and 0.9 < found[1]["coverage"] < 1
    assert license_scan.scan_licenses(odd_docs).count() == 0
    assert license_scan.scan_licenses(docs, notices={}).count() == 0


def test_repeated_notices_are_all_found(spark):
    # made-up texts: copies right after each other, and one of another version
    one, two = "Licensed under CC BY-NC 4.0.", "All rights reserved."
    texts = [f"{one} {one} {one}", f"{two} {two} and {two}", f"{one.replace('4.0', '3.0')} {one}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs).collect()
    cut = [texts[r["doc_id"]][r["start"] : r["end"]] for r in found]
    assert cut == [one] * 3 + [two] * 3 + [one.replace("4.0", "3.0"), one]
    assert [r["license"] for r in found[-2:]] == ["CC-BY-NC-3.0", "CC-BY-NC-4.0"]


def test_every_notice_names_its_own_licence(spark):
    rows = [(name, f"some intro {text} and more") for name, texts in license_scan.NOTICES.items() for text in texts]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert tuples(license_scan.scan_licenses(docs), "doc_id", "license", "coverage") == sorted(((k, name, 1.0) for k, (name, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("text", ["Licensed under the Apache License, Version 3.0.", "Licensed under new terms of the house.", "Released under the new law of 2.0 licences"])
def test_licences_without_a_template_are_not_taken_for_siblings(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert license_scan.scan_licenses(docs).count() == 0


def longest_in_order(a, b):
    """Words of ``a`` found in ``b`` in order, at most."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
        row = new
    return row[-1]


def test_coverage_equals_brute_force_alignment(spark):
    """One template with words changed, dropped and added at random."""
    draw = random.Random(3)
    template = [f"t{k}w" for k in range(40)]
    texts = []
    for _ in range(200):
        words = [w for w in template if draw.random() > 0.06]
        for _ in range(draw.randint(0, 4)):
            words.insert(draw.randrange(len(words)), "other")
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["coverage"] for r in license_scan.scan_licenses(docs, {"made": [" ".join(template)]}).collect()}
    want = {k: longest_in_order(template, t.split()) / 40 for k, t in enumerate(texts)}
    assert found == {k: c for k, c in want.items() if c >= 0.8}


def test_short_notices_are_found_among_any_words(spark):
    # made-up texts: many neighbours, so that some hash lower than the notice
    texts = [f"w{n} x{n} All rights reserved. y{n} z{n}" for n in range(50)] + ["All rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs).collect()
    assert [texts[r["doc_id"]][r["start"] : r["end"]] for r in found] == ["All rights reserved."] * len(texts)
    own = license_scan.scan_licenses(docs, notices={"one": ["Reserved"], "two": ["all rights"]})
    assert own.groupBy("license").count().orderBy("license").collect() == [("one", 51), ("two", 51)]
    own = license_scan.scan_licenses(docs, notices={"two": ["all rights"], "four": ["all rights reserved y7"]})
    assert own.groupBy("license").count().orderBy("license").collect() == [("four", 1), ("two", 50)]


# made-up pages
PAGE = """<html><head><title>Site</title></head><body><div class="top-menu"><a href="/">Home</a></div>
<div class="story n{n}"><h2>News &amp; views {n}</h2><p>First   paragraph<br>of the page<p>Second <b>one</b> &eacute;
<div class="share-buttons">Share this</div><ul><li>point<li>other</ul><div id="comments"><p>{long}</p></div></div>
<div class="cookie-notice">We use cookies</div><script>var a = "<p>no</p>";</script><footer>Imprint</footer>{tail}</body></html>"""


def test_articles_by_consensus(spark):
    pages = [(n, f"https://news.example/{n}", PAGE.format(n=n, long="a reader's comment " * 20, tail=""), "x") for n in range(5)]
    # this page's longest text stands outside the container that the host's pages agree on
    pages.append((5, "https://NEWS.example/5", PAGE.format(n=5, long="", tail=f"<div class='extra'><p>{'unrelated words ' * 30}</p></div>"), "x"))
    pages += [(6, None, None, "x"), (7, "no url", "", "x"), (8, "https://b.example", "plain <text", "x"), (8, "https://b.example", "plain <text", "x")]
    found = page_articles.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string, path string"))
    text = {r["page_id"]: r["text"] for r in found.collect()}
    for n in range(6):
        assert text[n] == f"News & views {n}\n\nFirst paragraph of the page\n\nSecond one é\n\npoint\n\nother"
    assert text[6] == text[7] == "" and found.count() == 10
    assert page_articles.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert tuples(found.where("page_id = 8"), "text")[0][0] in ("plain <text", "")


# made-up pages
@pytest.mark.parametrize("html", [
    "<body><p>Elsewhere</p><article><h1>Headline</h1><p>Lead</p><div class='body'><p>{long}</p></div></article></body>",
    "<body><div>Elsewhere</div><main><h1>Headline</h1><p>Lead</p><div class='body'><p>{long}</p></div></main></body>",
    "<body><div class='story'><h1>Headline</h1><p>Lead</p><div class='body'><p>{long}</p></div></div><div>Elsewhere</div></body>",
    "<body><h1>Headline</h1><p>Lead</p><div class='body'><p>{long}</p></div><div>Elsewhere</div></body>",
    "<body><article><section><h1>Headline</h1></section><p>Lead</p><section><p>{long}</p></section></article></body>",
])
def test_text_beside_the_largest_container_belongs_to_the_article(html):
    long = " ".join(["running text"] * 40)
    page = page_articles.read_page(html.format(long=long))
    assert page.text(page.best_path()) == f"Headline\n\nLead\n\n{long}"


def test_an_empty_container_does_not_hide_the_article():
    # made-up pages
    page = page_articles.read_page("<body><div class='story'> </div><div class='post'><p>The article</p></div></body>")
    assert page.text(">body>div.story") == "The article"
    page = page_articles.read_page("<div class='story'></div><div class='a'>First half</div><div class='b'>Other half</div>")
    assert page.text(">div.story") == "First half\n\nOther half"


# made-up pages
@pytest.mark.parametrize("html", [
    "<body><form id='aspnetForm'><form action='/find'>Find pages <input></form><div><h1>Headline</h1><p>{long}</p></div><select><option>One</select></form></body>",
    "<body><form><article><h1>Headline</h1><p>{long}</p></article></form><form>Get our letters <button>Yes</button></form></body>",
    "<body><div><h1>Headline</h1><p>{long}</p><form>Your name <input></form></div></body>",
])
def test_only_small_forms_are_left_out(html):
    long = " ".join(["running text"] * 40)
    page = page_articles.read_page(html.format(long=long))
    assert page.text(page.best_path()) == f"Headline\n\n{long}"


def test_forms_that_hold_the_text_between_them_stay():
    page = page_articles.read_page("<body><form>First part</form><form>Other part</form><form>Third part</form></body>")
    assert page.text(page.best_path()) == "First part\n\nOther part\n\nThird part"


# made-up pages
@pytest.mark.parametrize("html,text", [
    ("<article><p data-x=it's>First paragraph</p><p>It's second</p><p>Third</p></article>", "First paragraph\n\nIt's second\n\nThird"),
    ("<article><p title='a > b' data-y = \"c's > d\">First</p><p class=>Second</p><p x=\">Third</p></article>", "First\n\nSecond\n\nThird"),
    ("<header><h1>Site</h1></header><article><header><h1>Headline</h1></header><p>Text</p><footer>Tags</footer></article>", "Headline\n\nText"),
    ("<div class='site-header'>Site</div><div class='story'><div class='article-header'>Headline</div><p>Text</p></div>", "Headline\n\nText"),
    ("<p>One<!-- > no --><!doctype x>two</p><!-- open > no", "Onetwo"),
])
def test_markup_is_read_as_browsers_do(html, text):
    page = page_articles.read_page(html)
    assert page.text(page.best_path()) == text


@pytest.mark.parametrize("piece", ["<a ", "<a b='", "<a b=\">\" ", "<div>", "<form>", "<b><hr>", "<p><b></i>", "<div></section>", "<!-- ", "</div>", "<script>", "<div class='x'><p>word"])
def test_time_for_broken_pages_is_linear(piece):
    # made-up pages of a megabyte
    began = time.process_time()
    page = page_articles.read_page(piece * (1_000_000 // len(piece)))
    page.text(page.best_path())
    assert time.process_time() - began < 20
