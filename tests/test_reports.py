"""Monthly reports against their reference SQL, and a hand-worked case."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_matches_sql, duckdb_rows, rows_of

from countstar import jobs, schemas
from countstar.operators import reports
from countstar.operators.star import star_rows

CASES = [
    ("monthly_average", jobs.monthly_average, reports.MONTHLY_AVERAGE_SQL),
    ("monthly_latest", jobs.monthly_latest, reports.MONTHLY_LATEST_SQL),
    ("band_pivot", jobs.band_pivot, reports.BAND_PIVOT_SQL),
    ("distinct_periods", jobs.distinct_periods, reports.DISTINCT_PERIODS_SQL),
    ("region_series", jobs.region_series, reports.REGION_SERIES_SQL),
    ("chart_matrix", jobs.chart_matrix, reports.CHART_MATRIX_SQL),
    ("trend_order", jobs.trend_order, reports.TREND_ORDER_SQL),
    ("export_order", jobs.export_order, reports.EXPORT_ORDER_SQL),
    ("tsv_line", jobs.tsv_line, reports.TSV_LINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, medium, name, job, sql):
    assert_matches_sql(job(spark, medium), medium, sql)


def test_nested_counts_match_latest(spark, medium):
    nested = {r["month"]: r["counts"] for r in jobs.nested_counts(spark, medium).collect()}
    _, latest = duckdb_rows(medium, reports.MONTHLY_LATEST_SQL)
    assert sum(len(bands) for m in nested.values() for bands in m.values()) == len(latest)
    for month, _period, region, band, _last_date, last_count in latest:
        assert nested[month][region][band] == last_count


# Golden case: two areas, three bands, a year boundary, a missing band and a missing month.
GOLDEN = [
    ("2023-10-18", "North", 1200, 600, 90),
    ("2023-10-18", "South", 200, 100, 10),
    ("2023-10-25", "North", 1301, 650, 80),
    ("2023-10-25", "South", 220, None, None),
    ("2023-12-06", "North", 1100, 500, 70),
    ("2024-01-03", "North", 1000, 450, 0),
    ("2024-01-03", "South", 180, 90, None),
]


@pytest.fixture()
def golden_star(spark):
    days = sorted({d for d, *_ in GOLDEN})
    dates = spark.createDataFrame([(i + 1, d) for i, d in enumerate(days)], schemas.OBS_DATES)
    areas = spark.createDataFrame([(1, "North"), (2, "South")], schemas.AREAS)
    bands = spark.createDataFrame([(1, "Any"), (2, "Max 2200"), (3, "Max 1500")], schemas.PRICE_BANDS)
    facts, cid = [], 0
    for day, area, *counts in GOLDEN:
        for band_id, n in enumerate(counts, start=1):
            if n is not None:
                cid += 1
                facts.append((cid, days.index(day) + 1, 1 if area == "North" else 2, band_id, n))
    counts = spark.createDataFrame(facts, schemas.LISTING_COUNTS)
    return star_rows(counts, dates, areas, bands), areas, bands


def test_golden_export(golden_star):
    star, areas, _ = golden_star
    got = [tuple(r) for r in reports.export_order(star, areas).orderBy("position").collect()]
    assert got == [
        (0, "10/23", "North", 1301, 650, 80),
        (1, "10/23", "South", 220, 100, 10),
        (2, "12/23", "North", 1100, 500, 70),
        (3, "01/24", "North", 1000, 450, 0),
        (4, "01/24", "South", 180, 90, None),
    ]


def test_golden_trend(golden_star):
    got = [tuple(r) for r in reports.trend_rows(golden_star[0]).collect()]
    d = dt.date
    assert got == [
        (d(2023, 10, 1), "10/23", "North", 1250.5, 625.0, 85.0, None),
        (d(2023, 10, 1), "10/23", "South", 210.0, 100.0, 10.0, None),
        (d(2023, 12, 1), "12/23", "North", 1100.0, 500.0, 70.0, None),
        (d(2023, 12, 1), "12/23", "South", None, None, None, None),
        (d(2024, 1, 1), "01/24", "North", 1000.0, 450.0, 0.0, None),
        (d(2024, 1, 1), "01/24", "South", 180.0, 90.0, None, None),
    ]


def test_golden_series_and_label_order(golden_star):
    star, _, bands = golden_star
    series = {(r["region"], r["band"]): r["series"] for r in reports.region_series(star).collect()}
    assert series[("South", "Any")] == [210.0, None, 180.0]
    assert all(len(s) == 3 for s in series.values())
    order = reports.trend_order(star, bands).orderBy("position").collect()
    assert len(order) == 14
    assert [r["period"] for r in order][:3] == ["01/24", "01/24", "01/24"]
    assert [r["position"] for r in order] == list(range(14))


def test_repeated_labels_keep_their_place_in_every_month(spark):
    dates = spark.createDataFrame([(1, "2024-01-03"), (2, "2024-02-07")], schemas.OBS_DATES)
    areas = spark.createDataFrame([(1, "Twin"), (2, "Single"), (3, "Twin")], schemas.AREAS)
    bands = spark.createDataFrame([(1, "Max 1500"), (2, "Any"), (3, "Max 1500")], schemas.PRICE_BANDS)
    # in February only the later id of each repeated label has rows
    facts = [(1, 1, 1, 1, 5), (2, 1, 2, 2, 6), (3, 2, 3, 3, 7), (4, 2, 2, 2, 8), (5, 2, 3, 2, 9)]
    star = star_rows(spark.createDataFrame(facts, schemas.LISTING_COUNTS), dates, areas, bands)
    lines = reports.export_order(star, areas).orderBy("position").collect()
    assert [(r["Date"], r["Region"]) for r in lines] == [("01/24", "Twin"), ("01/24", "Single"), ("02/24", "Twin"), ("02/24", "Single")]
    means = reports.trend_order(star, bands).orderBy("position").collect()
    assert [(r["region"], r["band"]) for r in means if r["period"] == "02/24"] == [("Single", "Any"), ("Twin", "Max 1500"), ("Twin", "Any")]


def test_positions_do_not_depend_on_partitioning(spark, medium):
    a = rows_of(jobs.export_order(spark, medium))
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        b = rows_of(jobs.export_order(spark, medium))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_month_labels_validate_or_cut(spark):
    from countstar.functions.dates import month_label_of_text, month_label_slice

    days = spark.createDataFrame([("2023-10-18",), ("2024-01-03",)], "d string")
    assert [r[0] for r in days.select(month_label_of_text("d")).collect()] == ["10/23", "01/24"]
    bad = spark.createDataFrame([("2023-02-30",)], "d string")
    assert bad.select(month_label_slice("d")).first()[0] == "02/23"
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="YYYY-MM-DD"):
                bad.select(month_label_of_text("d")).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
