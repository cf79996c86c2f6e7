"""Reading captured pages: cards by pattern and by the tolerant parser, and how pages reach Python."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest

from countstar import jobs
from countstar.functions import cards

CARD = '<li class="card" data-id="7" data-geo="1,2"><img src="a?b&c" alt=""><span class="price">$1,200</span><span class="beds">2 bd</span></li>'
READ = ("7", "1,2", "$1,200", "2 bd")


def test_page_counts_sends_pages_in_small_batches(spark, small, capsys):
    jobs.page_counts(spark, small).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_archive_rebuild_sends_pages_in_small_batches(spark, small, capsys):
    jobs.archive_rebuild(spark, small).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_well_formed_pages_need_no_tolerant_parser(monkeypatch):
    page = f"<!DOCTYPE html><head><script>a = '<b>' + 1;</script></head><!-- {CARD} --><ul>{CARD}</ul>"
    monkeypatch.setattr(HTMLParser, "feed", lambda *_: pytest.fail("read by the tolerant parser"))
    assert cards.page_cards(page) == [READ]


@pytest.mark.parametrize("page", [
    CARD, CARD.upper().replace("CARD", "card"), CARD.replace('"', "'"), CARD.replace('"7"', "7"), CARD.replace('"7"', '"&#55;"'),
    CARD.replace("$", "&#36;"), CARD[:-20], CARD[:95], CARD.replace("$", "<b>$</b>"), CARD.replace("$", "<script>9</script>"),
    CARD.replace("$", "< $"), f"<title>{CARD}</title>", f"<script>{CARD}</script>{CARD}", f"<!-->{CARD}-->", f"<li/>{CARD}</li>",
])
def test_both_ways_of_reading_cards_agree(page, monkeypatch):
    got = cards.page_cards(page)
    monkeypatch.setattr(cards._Cards, "read_well_formed", lambda *_: False)
    assert got == cards.page_cards(page)
