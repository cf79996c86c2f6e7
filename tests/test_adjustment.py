"""Adjusted averages, policy effects, level shifts and single listings: hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from countstar.functions.page_text import element_text
from countstar.operators import landing, listings

STAR = "count_id long, date_id long, obs_date date, region_id long, region string, price_range_id long, band string, rental_count long"


def month(k):
    """The first day of the k-th month from January 2023 on."""
    return dt.date(2023 + k // 12, k % 12 + 1, 1)


def star(spark, rows):
    """Star rows from (date, region_id, price_range_id, count)."""
    return spark.createDataFrame([(n, n, day, a, f"area {a}", b, f"band {b}", c) for n, (day, a, b, c) in enumerate(rows)], STAR)


# -- single listings: made-up pages ----------------------------------------------------------------------

def card(listing, price, beds, extra=""):
    return f'<li class="wide card" data-id="{listing}">{extra}<span class="price"> {price} </span><span class="beds">{beds}</span></li>'


CAPTURE = "capture_id long, run_date string, region string, band string, status_code int, html string, fetched_at timestamp, received_at timestamp"


def captures(spark, rows):
    noon = dt.datetime(2026, 1, 5, 12)
    return spark.createDataFrame([(n, day, area, band, status, html, noon + dt.timedelta(hours=hour), noon) for n, day, area, band, status, html, hour in rows], CAPTURE)


PAGES = [
    (1, "2026-01-05", "North", "Max 1500", 200, card("a", "$1,000", "Studio") + card("b", "$1,600", "2 bd") + card("c", "$900", "2 bd") + card("d", "call", "2 bd"), 1),
    (2, "2026-01-20", "North", "Any", 400, card("b", "$1,800", "2 bd") + "<!--" + card("x", "$1", "2 bd") + "-->" + card("e", "$2,000", "2 bd"), 5),
    (3, "2026-01-21", "North", "Max 1500", 200, card("e", "$5", "2 bd") + card("e", "$1,500", "2 bd", "<ul><li>new</li></ul>"), 2),  # fetched before page 2
    (4, "2026-02-01", "North", "Any", 200, card("b", "$1,700", "2 bd") + card("f", "$10", "two"), 9),
    (5, "2026-01-05", "north", "Any", 200, card("z", "$1", "1 bd"), 1),  # no stored area
    (6, "2026-01-05", "North", "Max 1500", 404, card("z", "$9,000", "1 bd"), 1),
    (7, "2026-01-05", "North", "Any", None, None, 1),
]


def test_asking_rents_count_each_listing_once_a_month(spark):
    areas = spark.createDataFrame([(1, "North"), (2, "North")], "region_id long, region string")
    landed = captures(spark, [*PAGES, PAGES[0]])  # one delivery is repeated
    got = sorted(tuple(r) for r in listings.asking_rents(landed, areas).collect())
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    # two bedrooms in January: b at 1,800, c at 900, e at 2,000
    assert got == [(january, "North", 0, 1, 1000, 1000.0), (january, "North", 2, 3, 1800, pytest.approx(4700 / 3)), (february, "North", 2, 1, 1700, 1700.0)]


def test_lower_median_of_an_even_number(spark):
    rows = spark.createDataFrame([("a", v) for v in (4, 1, 3, 2, 2, 9)], "k string, v long")
    assert tuple(listings.lower_median(rows, ["k"], "v").first()) == ("a", 6, 2, 3.5)


def test_pages_that_ignored_the_price_filter(spark):
    bands = spark.createDataFrame([(1, "Max 1500"), (2, "Any"), (3, "Max 1500")], "price_range_id long, upper_limit string")
    got = [tuple(r) for r in listings.price_filter_check(captures(spark, PAGES), bands).collect()]
    assert got == [(1, dt.date(2026, 1, 5), "North", "Max 1500", 1500, 3, 1, 1600)]  # page 3 ends at the ceiling


# -- landing and page text --------------------------------------------------------------------------------

def test_a_delay_of_a_day_and_half_a_second_is_late(spark):
    at = dt.datetime(2026, 1, 1)
    delays = [dt.timedelta(days=1, milliseconds=500), dt.timedelta(days=1), dt.timedelta(seconds=-1, milliseconds=-500), dt.timedelta(0)]
    rows = spark.createDataFrame([(k, "2026-01-01", at, at + d) for k, d in enumerate(delays)], "capture_id long, run_date string, fetched_at timestamp, received_at timestamp")
    got = landing.landing_delay(rows).first()
    assert (got.captures, got.median_delay_s, got.p95_delay_s, got.max_delay_s, got.late_share) == (4, 0, 86_400, 86_400, 0.25)


def test_scripts_and_styles_are_no_text():
    page = '<div data-testid="total-results">1,2<style>b{}</style><!-- 9 --><b>34</b><script>var a = "</div>";</script></div>'
    assert element_text(page) == "1,234"
