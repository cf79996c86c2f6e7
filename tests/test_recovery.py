"""Merging stores, rebuilding one from its report, and loading loose page files: hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of

from countstar.plans import backup, pipelines
from countstar.session import new_run_dir
from countstar.sources.store import Store, StoreExistsError, seed_store

AREA, BAND, DAY = "region_id long, region string", "price_range_id long, upper_limit string", "date_id long, obs_date string"
COUNT = "count_id long, date_id long, region_id long, price_range_id long, rental_count long"


def made_store(spark, name, areas, bands, days=(), counts=()):
    """A store of made-up rows in a fresh folder."""
    store = seed_store(spark, f"{new_run_dir(spark, name)}/store", spark.createDataFrame(areas, AREA), spark.createDataFrame(bands, BAND))
    if days:
        store.append("obs_dates", spark.createDataFrame(list(days), DAY))
    if counts:
        store.append("listing_counts", spark.createDataFrame(list(counts), COUNT))
    return store


# -- merging -----------------------------------------------------------------------------------------


# -- backup ------------------------------------------------------------------------------------------

LINES = [
    "Date\tRegion\tAny\tMax 2200\tMax 1500",
    "01/26\t Côte  North \t40\t\t7",
    "01/26\tSouth\t0\t-3\t",
    "13/26\tSouth\t1\t1\t1",  # no such month
    "02/26\tSouth\t1\t1",  # a field short
    "02/26\tSouth\t1,000\t1\t1",  # no integer
    "02/26\tSouth\t99999999999999999999\t1\t1",  # beyond 64 bits
    "01/26\tSouth\t5\t6\t8",  # repeats a month and area: only the band without a count is taken
    "12/99\tsouth\t\t\t",
]


def test_import_rebuilds_the_store_and_sets_bad_lines_aside(spark, tmp_path):
    (tmp_path / "report.txt").write_text("\n".join(LINES) + "\n", encoding="utf-8", newline="")
    root = f"{new_run_dir(spark, 'backup')}/store"
    rows = backup.import_backup(spark, str(tmp_path / "report.txt"), root)
    day = dt.date(2026, 1, 1)
    assert sorted(tuple(r) for r in rows.collect()) == [
        (day, " Côte  North ", "Any", 40), (day, " Côte  North ", "Max 1500", 7),
        (day, "South", "Any", 0), (day, "South", "Max 1500", 8), (day, "South", "Max 2200", -3)]
    store = Store.at(spark, root)
    assert [r.line for r in spark.read.parquet(f"{root}/_quarantine").orderBy("position").collect()] == LINES[3:7]
    assert store.counts.select("count_id").distinct().count() == 5 and store.dates.count() == 1

    export = pipelines.export_columns(pipelines.write_export(store, str(tmp_path / "again")))
    assert sorted(tuple(r) for r in export.collect()) == [("01/26", " Côte  North ", 40, None, 7), ("01/26", "South", 0, -3, 8)]
    with pytest.raises(StoreExistsError):
        backup.import_backup(spark, str(tmp_path / "report.txt"), root)
    (tmp_path / "other.txt").write_text("no report\n")
    with pytest.raises(ValueError):
        backup.read_backup(spark, str(tmp_path / "other.txt"))


def test_export_import_export_gives_the_same_lines(spark, medium, tmp_path):
    first = pipelines.export_columns(pipelines.write_export(Store.from_tables_dir(spark, medium), str(tmp_path / "one")))
    root = f"{new_run_dir(spark, 'backup')}/store"
    backup.import_backup(spark, str(tmp_path / "one"), root)
    again = pipelines.export_columns(pipelines.write_export(Store.at(spark, root), str(tmp_path / "two")))
    assert rows_of(again) == rows_of(first)


# -- loose page files ----------------------------------------------------------------------------------

def page(text):
    return f'<html><div data-testid="total-results">{text}</div></html>'
