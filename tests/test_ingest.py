"""Ingest: extraction and parsing edge cases, classification against a brute-force version,
idempotence and restart."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from conftest import rows_of

from countstar import jobs, schemas
from countstar.functions.page_text import element_text
from countstar.functions.text import parse_count
from countstar.operators import ingest
from countstar.plans import pipelines
from countstar.session import new_run_dir
from countstar.sources.store import Store, StoreMissingError

M = 'data-testid="total-results"'

HTML_CASES = [
    (f"<div {M}>1,234</div>", "1,234"),
    (f'<div class="x" {M}><b>1</b>,234</div>', "1,234"),
    (f"<div {M}><div>1</div>2</div>", "12"),
    (f"<div {M}>1</div><div {M}>2</div>", "1"),
    (f"<!-- <div {M}>9</div> --><div {M}>3</div>", "3"),
    (f"<script>'<div {M}>9</div>'</script><div {M}>4</div>", "4"),
    (f"<DIV {M}>1&#44;000</DIV>", "1,000"),
    (f"<div {M}>5", "5"),
    (f"<span {M}>6</span>", None),
    (f'<div DATA-TESTID="total-results">7</div>', "7"),
    (f'<div data-testid="Total-Results">8</div>', None),
    (f"<div {M}>\n  42 \n</div>", "\n  42 \n"),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("html,expected", HTML_CASES)
def test_element_text(html, expected):
    assert element_text(html) == expected


COUNT_CASES = [
    ("1,234", 1234), ("1,2,3", 123), ("+5", 5), ("-3", -3), ("0", 0),
    ("  56  ", 56), ("\n56\n", 56), (" 56 ", 56), (" 56", 56),
    ("", None), ("12.5", None), ("1e3", None), ("1,234 results", None), ("n/a", None),
    ("1_000", None), ("١٢", None), ("9" * 20, None), ("9223372036854775807", 9223372036854775807),
]


def test_parse_count_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNT_CASES], "t string")
    got = [r[0] for r in df.select(parse_count("t")).collect()]
    assert got == [want for _, want in COUNT_CASES]


def test_status_gate_threshold(spark):
    caps = spark.createDataFrame(
        [(i, s) for i, s in enumerate([200, 399, 400, 401, 404, 500, None])], "capture_id long, status_code int")
    got = dict((r[0], r[2]) for r in ingest.status_gate(caps).collect())
    assert [got[i] for i in range(7)] == [True, True, True, False, False, False, False]


# -- brute force ------------------------------------------------------------------------------------

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _plain_count(text):
    if text is None:
        return None
    t = text.replace(",", "").strip(_WS)
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


def brute_force_outcomes(tables_dir: str) -> dict:
    read = lambda n: pd.read_parquet(f"{tables_dir}/{n}.parquet")
    caps = read("page_captures").drop_duplicates("capture_id")
    areas = read("areas").groupby("region").region_id.min().to_dict()
    bands = read("price_bands").groupby("upper_limit").price_range_id.min().to_dict()
    days = read("obs_dates").groupby("obs_date").date_id.min().to_dict()
    stored = set(map(tuple, read("listing_counts")[["date_id", "region_id", "price_range_id"]].values.tolist()))
    out, candidates = {}, []
    for c in caps.itertuples():
        rid, bid, did = areas.get(c.region), bands.get(c.band), days.get(c.run_date)
        if rid is None or bid is None:
            out[c.capture_id] = ("unknown_key", None, None, None)
            continue
        if did is not None and (did, rid, bid) in stored:
            out[c.capture_id] = ("stored", rid, bid, None)
            continue
        if pd.isna(c.status_code) or c.status_code > 400:
            out[c.capture_id] = ("bad_status", rid, bid, None)
            continue
        text = element_text(c.html)
        if text is None:
            out[c.capture_id] = ("no_element", rid, bid, None)
            continue
        n = _plain_count(text)
        if n is None:
            out[c.capture_id] = ("bad_count", rid, bid, None)
            continue
        candidates.append((c.run_date, rid, bid, c.fetched_at, c.capture_id, n))
    best = {}
    for day, rid, bid, fetched, cid, n in sorted(candidates, key=lambda x: (x[3], x[4])):
        best.setdefault((day, rid, bid), cid)
    for day, rid, bid, fetched, cid, n in candidates:
        out[cid] = ("loaded" if best[(day, rid, bid)] == cid else "superseded", rid, bid, n)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classification_matches_brute_force(spark, data_root, folder):
    tables = str(data_root / folder)
    got = {r["capture_id"]: (r["outcome"], r["region_id"], r["price_range_id"], r["rental_count"])
           for r in jobs.batch_validate(spark, tables).collect()}
    want = brute_force_outcomes(tables)
    assert got == want
    assert {o for o, *_ in want.values()} >= {"unknown_key", "stored", "bad_status", "loaded", "superseded"}


def test_ingest_is_idempotent_and_restart_adds_same_keys(spark, medium):
    run_dir = new_run_dir(spark, "test-ingest")
    store = Store.from_tables_dir(spark, medium).copy_to(f"{run_dir}/store")
    caps = jobs.read_input(spark, medium, "page_captures")
    before = store.counts.count()
    first = pipelines.ingest_batch(store, caps, run_dir, snapshot_day="2026-11-01", step="one")
    after_first = store.counts.count()
    assert after_first - before == first.loaded > 0
    second = pipelines.ingest_batch(store, caps, run_dir, snapshot_day="2026-11-01", step="two")
    assert second.loaded == 0 and store.counts.count() == after_first
    assert second.outcomes.where("outcome = 'loaded'").count() == 0
    # days are registered once
    dates = store.dates
    assert dates.count() == dates.select("obs_date").distinct().count()
    # restart with a cutoff before every landing loads exactly the keys of a single run
    restarted = jobs.ingest_restart(spark, medium, cutoff="2000-01-01T00:00:00Z")
    added = jobs.fact_append(spark, medium)
    assert rows_of(restarted) == rows_of(added)
    keys = restarted.select("obs_date", "region_id", "price_range_id")
    assert keys.count() == keys.distinct().count()


def test_store_scan_requires_all_tables(spark, tmp_path):
    store = Store.at(spark, str(tmp_path / "nothing"))
    with pytest.raises(StoreMissingError):
        store.require()
    with pytest.raises(StoreMissingError):
        store.counts.count()


def test_snapshot_restore_round_trip(spark, medium):
    restored = jobs.store_restore(spark, medium)
    original = spark.read.schema(schemas.LISTING_COUNTS).parquet(f"{medium}/listing_counts.parquet")
    assert rows_of(restored) == rows_of(original)
