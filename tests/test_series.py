"""Analytics, quality and landing jobs against their reference SQL or exact versions."""

from __future__ import annotations

import math

import pytest
from conftest import assert_matches_sql, duckdb_rows
from pyspark.sql import functions as F

from countstar import jobs, schemas
from countstar.operators import ingest, landing, quality, series

CASES = [
    ("day_change", jobs.day_change, series.DAY_CHANGE_SQL),
    ("rolling_mean", jobs.rolling_mean, series.ROLLING_MEAN_SQL),
    ("count_spikes", jobs.count_spikes, series.COUNT_SPIKES_SQL),
    ("daily_fill", jobs.daily_fill, series.DAILY_FILL_SQL),
    ("price_intervals", jobs.price_intervals, series.PRICE_INTERVALS_SQL),
    ("county_share", jobs.county_share, series.COUNTY_SHARE_SQL),
    ("daily_wide_export", jobs.daily_wide_export, series.DAILY_WIDE_EXPORT_SQL),
    ("area_series_export", jobs.area_series_export, series.AREA_SERIES_EXPORT_SQL),
    ("year_change", jobs.year_change, series.YEAR_CHANGE_SQL),
    ("weekday_profile", jobs.weekday_profile, series.WEEKDAY_PROFILE_SQL),
    ("affordability_share", jobs.affordability_share, series.AFFORDABILITY_SHARE_SQL),
    ("band_mix_shift", jobs.band_mix_shift, series.BAND_MIX_SHIFT_SQL),
    ("area_rank_change", jobs.area_rank_change, series.AREA_RANK_CHANGE_SQL),
    ("top_areas", jobs.top_areas, series.TOP_AREAS_SQL),
    ("month_completeness", jobs.month_completeness, series.MONTH_COMPLETENESS_SQL),
    ("trend_slope", jobs.trend_slope, series.TREND_SLOPE_SQL),
    ("orphan_counts", jobs.orphan_counts, quality.ORPHAN_COUNTS_SQL),
    ("duplicate_keys", jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    ("fact_dedup", jobs.fact_dedup, quality.FACT_DEDUP_SQL),
    ("coverage_gaps", jobs.coverage_gaps, quality.COVERAGE_GAPS_SQL),
    ("backfilled_dates", jobs.backfilled_dates, quality.BACKFILLED_DATES_SQL),
    ("band_order_check", jobs.band_order_check, quality.BAND_ORDER_CHECK_SQL),
    ("missing_bands", jobs.missing_bands, quality.MISSING_BANDS_SQL),
    ("catalog_check", jobs.catalog_check, quality.CATALOG_CHECK_SQL),
    ("page_archive", jobs.page_archive, ingest.PAGE_ARCHIVE_SQL),
    ("late_arrivals", jobs.late_arrivals, landing.LATE_ARRIVALS_SQL),
    ("landing_delay", jobs.landing_delay, landing.LANDING_DELAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, medium, name, job, sql):
    assert_matches_sql(job(spark, medium), medium, sql)


ODD_CASES = CASES[:6] + [
    c for c in CASES if c[0] in ("area_series_export", "band_mix_shift", "area_rank_change", "weekday_profile")
]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = str(data_root / "odd")
    assert_matches_sql(job(spark, odd), odd, sql)


def test_quantiles_within_rank_bound(spark, medium):
    _, exact = duckdb_rows(medium, series.STAR_ROWS_BY_MONTH_BAND_SQL)
    values = {}
    for month, band, v in exact:
        values.setdefault((month, band), []).append(v)
    for r in jobs.count_quantiles_approx(spark, medium).collect():
        vs = sorted(values[(r["month"], r["band"])])
        n = len(vs)
        assert r["n_rows"] == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
        assert r["p10"] <= r["p50"] <= r["p90"]


def test_tracked_targets_within_five_percent(spark, medium):
    _, exact = duckdb_rows(medium, series.TRACKED_TARGETS_EXACT_SQL)
    want = {m: (rows, a, t) for m, rows, a, t in exact}
    got = jobs.tracked_targets_approx(spark, medium).collect()
    assert len(got) == len(want)
    for r in got:
        rows, a, t = want[r["month"]]
        assert r["rows"] == rows
        assert abs(r["areas"] - a) <= 0.05 * a and r["areas"] <= rows
        assert abs(r["targets"] - t) <= 0.05 * t and r["targets"] <= rows


def test_forecast_has_three_months_per_series(spark, medium):
    fc = jobs.count_forecast(spark, medium)
    per = {(r["region"], r["band"]): r["n"] for r in fc.groupBy("region", "band").count().withColumnRenamed("count", "n").collect()}
    assert per and set(per.values()) == {3}
    last = jobs.distinct_periods(spark, medium).agg(F.max("month")).first()[0]
    assert fc.where(F.col("month") != F.add_months(F.lit(last), F.col("step"))).count() == 0
    assert fc.where("forecast IS NULL").count() == 0


def test_clusters_cover_every_area_once(spark, medium):
    clusters = jobs.area_clusters(spark, medium).collect()
    regions = [r["region"] for r in clusters]
    stored = {r["region"] for r in jobs.read_input(spark, medium, "areas").collect()}
    assert len(regions) == len(set(regions)) and set(regions) == stored
    assert all(0 <= r["cluster"] < 4 if r["n_months"] >= 2 else r["cluster"] is None for r in clusters)


def test_imputation_fills_missing_bands(spark, medium):
    imputed = jobs.band_imputation(spark, medium)
    missing = jobs.missing_bands(spark, medium)
    keys = ["date_id", "region_id", "price_range_id"]
    assert imputed.select(*keys).exceptAll(missing.select(*keys)).count() == 0
    assert missing.select(*keys).exceptAll(imputed.select(*keys)).count() == 0
    est = imputed.where("estimated_count IS NOT NULL")
    assert est.count() > 0 and est.where("estimated_count < 0").count() == 0


@pytest.fixture(scope="module")
def odd_store(spark):
    """Made-up tables: a day and a key stored twice, null counts, missed days, ids that match nothing."""
    dates = [(1, "2026-01-01"), (2, "2026-01-02"), (6, "2026-01-02"), (3, "2026-01-04"), (4, "2026-01-05"), (5, "2026-01-09"), (7, "2026-01-12")]
    keys = [(1, 1, 1, 10), (2, 1, 1, 12), (2, 1, 1, 99), (4, 1, 1, None), (5, 1, 1, 9), (3, 1, 2, None), (5, 1, 2, 4), (5, 2, 1, 7), (9, 1, 1, 5), (7, 8, 1, 5), (7, 1, None, 5)]
    return [
        spark.createDataFrame([(n, *key) for n, key in enumerate(keys)], schemas.LISTING_COUNTS),
        spark.createDataFrame(dates, schemas.OBS_DATES),
        spark.createDataFrame([(1, "North"), (2, "South"), (3, None)], schemas.AREAS),
        spark.createDataFrame([(1, "Any"), (2, "Max 1500"), (3, "Max 1500")], schemas.PRICE_BANDS),
    ]


def test_filled_series_with_odd_rows(odd_store):
    filled = series.daily_fill(series.first_star_rows(*odd_store), odd_store[1])
    got = sorted((r[0], r[1], str(r[2])[5:], *r[3:]) for r in filled.collect())
    assert got == [
        (1, 1, "01-01", True, 10, 0), (1, 1, "01-02", True, 12, 0), (1, 1, "01-02", True, 12, 0), (1, 1, "01-04", False, 12, 2),
        (1, 1, "01-05", True, 12, 0), (1, 1, "01-09", True, 9, 0),
        (1, 2, "01-04", True, None, 0), (1, 2, "01-05", False, None, 1), (1, 2, "01-09", True, 4, 0),
        (2, 1, "01-09", True, 7, 0),
    ]


def test_filling_brings_the_counts_together_by_series_once(spark, small, capsys):
    jobs.daily_fill(spark, small).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "SortMergeJoin" not in plan


def test_missing_bands_with_odd_rows(spark, odd_store):
    """Two bands share a label, and one has no id, so it is never stored."""
    counts, dates, areas, bands = odd_store
    links = [("Any", "u"), ("Any", "v"), ("Max 1500", "w"), ("Max 3000", None), ("Max 9", "x")]
    catalog = spark.createDataFrame([("North", links), ("North", links[:1]), (None, links)], schemas.TARGET_CATALOG)
    bands = bands.union(spark.createDataFrame([(None, "Any")], schemas.PRICE_BANDS))
    areas = areas.union(areas)
    missing = quality.missing_bands(counts, dates, areas, bands, catalog)
    got = sorted(((r[0], r[1], str(r[2])[5:], r[3] or 0, r[4]) for r in missing.collect()))
    assert got == [
        (1, 1, "01-01", 0, "Any"), (1, 1, "01-01", 2, "Max 1500"), (1, 1, "01-01", 3, "Max 1500"),
        (2, 1, "01-02", 0, "Any"), (2, 1, "01-02", 2, "Max 1500"), (2, 1, "01-02", 3, "Max 1500"),
        (3, 1, "01-04", 0, "Any"), (3, 1, "01-04", 1, "Any"), (3, 1, "01-04", 3, "Max 1500"),
        (4, 1, "01-05", 0, "Any"), (4, 1, "01-05", 2, "Max 1500"), (4, 1, "01-05", 3, "Max 1500"),
        (5, 1, "01-09", 0, "Any"), (5, 1, "01-09", 3, "Max 1500"),
    ]


def test_missing_bands_joins_no_stored_keys_with_themselves(spark, small, capsys):
    jobs.missing_bands(spark, small).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "LeftAnti" not in plan
