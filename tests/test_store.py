"""Store jobs: seeding, maintenance reruns, report files, snapshot diffs and loose page files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import assert_matches_sql, rows_of
from pyspark.sql import functions as F

from countstar import jobs, schemas
from countstar.operators import quality, reports
from countstar.plans import pipelines
from countstar.session import new_run_dir
from countstar.sources import changes
from countstar.sources.captures import read_loose_pages
from countstar.sources.store import Store, StoreExistsError, seed_store


def test_seed_refuses_existing_store(spark, medium):
    source = Store.from_tables_dir(spark, medium)
    root = f"{new_run_dir(spark, 'test-seed')}/store"
    seeded = seed_store(spark, root, source.areas, source.bands)
    assert seeded.counts.count() == 0 and seeded.dates.count() == 0
    assert rows_of(seeded.areas) == rows_of(source.areas)
    with pytest.raises(StoreExistsError):
        seed_store(spark, root, source.areas, source.bands)


def test_dedup_and_register_are_idempotent(spark, medium):
    counts = Store.from_tables_dir(spark, medium).counts
    once = quality.fact_dedup(counts)
    assert rows_of(quality.fact_dedup(once)) == rows_of(once)

    catalog = jobs.read_input(spark, medium, "target_catalog")
    bands = Store.from_tables_dir(spark, medium).bands
    areas = Store.from_tables_dir(spark, medium).areas
    # a catalog with a new band and a new area, made up for the test
    extra = spark.createDataFrame(
        [("Newfield Heights", [("Max 4000", "https://example.invalid/a"), ("any", None)])],
        "region string, links array<struct<band:string,url:string>>")
    wider = catalog.unionByName(extra)
    merged_bands = quality.band_register(bands, wider)
    new = merged_bands.where("is_new").collect()
    assert sorted(r["upper_limit"] for r in new) == ["Max 4000", "any"]
    assert min(r["price_range_id"] for r in new) > bands.agg(F.max("price_range_id")).first()[0]
    again = quality.band_register(merged_bands.drop("is_new"), wider)
    assert again.where("is_new").count() == 0

    merged_areas = quality.area_register(areas, wider, counts)
    added = merged_areas.where("is_new").collect()
    assert [r["region"] for r in added] == ["Newfield Heights"]
    top = max(areas.agg(F.max("region_id")).first()[0], counts.agg(F.max("region_id")).first()[0])
    assert added[0]["region_id"] > top
    assert quality.area_register(merged_areas.drop("is_new"), wider, counts).where("is_new").count() == 0


def test_refresh_equals_rebuild_and_diff_equals_append(spark, medium):
    refreshed = jobs.report_refresh(spark, medium)
    rebuilt = jobs.daily_run(spark, medium)
    assert rows_of(refreshed) == rows_of(rebuilt)
    diff = jobs.snapshot_diff(spark, medium)
    assert diff.where("change <> 'added'").count() == 0
    assert rows_of(diff.drop("change")) == rows_of(jobs.fact_append(spark, medium))


def test_tsv_export_file(spark, medium):
    lines = jobs.tsv_export(spark, medium).orderBy("position").collect()
    assert lines[0]["line"] == "Date\tRegion\tAny\tMax 2200\tMax 1500"
    assert [r["position"] for r in lines] == list(range(len(lines)))
    expected = [r["line"] for r in reports.tsv_lines(jobs._star(spark, medium)).collect()]
    assert sorted(r["line"] for r in lines[1:]) == sorted(expected)
    assert all(r["line"].count("\t") == 4 for r in lines)


def test_export_report_matches_sql(spark, medium):
    assert_matches_sql(jobs.export_report(spark, medium), medium, reports.EXPORT_REPORT_SQL)


def test_loose_page_files(spark, tmp_path):
    # two invented result pages in the collector's folder layout
    day = tmp_path / "2026-09-01"
    day.mkdir()
    (day / "North_Side_Max_2200.html").write_text('<div data-testid="total-results">1,204</div>')
    (day / "Unknown_Any.html").write_text("<p>no count</p>")
    areas = spark.createDataFrame([(1, "North Side"), (2, "North")], "region_id long, region string")
    bands = spark.createDataFrame([(2, "Max 2200"), (1, "Any")], "price_range_id long, upper_limit string")
    pages = {r["region"]: r for r in read_loose_pages(spark, str(tmp_path), areas, bands).collect()}
    assert pages["North Side"]["band"] == "Max 2200"
    assert str(pages["North Side"]["obs_date"]) == "2026-09-01" and pages["North Side"]["status_code"] == 200
    assert None in pages


def test_archive_audit_lists_only_disagreeing_pages(spark):
    # small store and archive made up for the test
    dates = spark.createDataFrame([(100, "2026-01-01"), (101, "2026-01-02")], "date_id long, obs_date string")
    areas = spark.createDataFrame(
        [(1, "North Hill"), (2, "South"), (6, "East"), (7, "East")], "region_id long, region string")
    bands = spark.createDataFrame([(10, "Max 1500"), (11, "Any")], "price_range_id long, upper_limit string")
    counts = spark.createDataFrame(
        [(1, 100, 1, 10, 50), (2, 100, 1, 11, 70), (3, 100, 1, 11, 75), (4, 101, 1, 10, 60)],
        "count_id long, date_id long, region_id long, price_range_id long, rental_count long")

    def page(n):
        return f'<div data-testid="total-results">{n}</div>'

    archived = spark.createDataFrame([
        ("2026-01-01", "North_Hill_Max_1500.html", page(50)),
        ("2026-01-01", "North_Hill_Any.html", page(70)),
        ("2026-01-02", "North_Hill_Max_1500.html", page(61)),
        ("2026-01-02", "North_Hill_Any.html", page(80)),
        ("2026-01-03", "North_Hill_Any.html", page(5)),
        ("2026-01-02", "Nowhere_Any.html", page(5)),
        ("2026-01-02", "East_Any.html", page(5)),
        ("2026-01-01", "South_Any.html", page("n/a")),
        ("2026-01-01", "South_Max_1500.html", None),
    ], "obs_date string, file_name string, html string").withColumn("obs_date", F.to_date("obs_date"))

    got = {(str(r["obs_date"]), r["file_name"]): (r["issue"], r["page_count"], r["stored_rows"])
           for r in quality.archive_audit(archived, dates, areas, bands, counts).collect()}
    assert got == {
        ("2026-01-01", "North_Hill_Any.html"): ("differs", 70, 2),
        ("2026-01-02", "North_Hill_Max_1500.html"): ("differs", 61, 1),
        ("2026-01-02", "North_Hill_Any.html"): ("not_stored", 80, 0),
        ("2026-01-03", "North_Hill_Any.html"): ("unknown_day", 5, 0),
        ("2026-01-02", "Nowhere_Any.html"): ("unmatched_name", 5, 0),
        ("2026-01-02", "East_Any.html"): ("unmatched_name", 5, 0),
        ("2026-01-01", "South_Any.html"): ("unparsed", None, 0),
        ("2026-01-01", "South_Max_1500.html"): ("unparsed", None, 0),
    }


def test_per_area_files_one_per_area_with_labels_intact(spark, tmp_path):
    from countstar.sources import report_files

    # wide rows made up for the test; one label has a comma and surrounding spaces
    wide = spark.createDataFrame([
        (1, " Hill, North ", dt.date(2026, 1, 2), 5, None),
        (1, " Hill, North ", dt.date(2026, 1, 1), 4, 7),
        (2, "South", dt.date(2026, 1, 1), None, 3),
        (3, "East", dt.date(2026, 1, 1), 0, 0),
    ], "region_id long, Region string, obs_date date, Any long, Max_1500 long")
    path = str(tmp_path / "areas")
    report_files.write_per_area(wide.repartition(3), path)
    for area in (1, 2, 3):
        files = [f for f in os.listdir(f"{path}/region_id={area}") if f.endswith(".csv")]
        assert len(files) == 1
    back = report_files.read_per_area(spark, path, wide.schema)
    assert sorted(back.collect()) == sorted(wide.collect())
    lines = open(f"{path}/region_id=1/" + [f for f in os.listdir(f"{path}/region_id=1")
                                           if f.endswith(".csv")][0]).read().splitlines()
    assert lines == ["Region,obs_date,Any,Max_1500", '" Hill, North ",2026-01-01,4,7', '" Hill, North ",2026-01-02,5,']


def test_band_ceiling_repair_interpolates_from_days_in_order(spark):
    # small store made up for the test
    dates = spark.createDataFrame(
        [(10, "2026-01-01"), (11, "2026-01-03"), (12, "2026-01-04"), (13, "2026-01-07"), (14, "2026-01-08")],
        "date_id long, obs_date string")
    areas = spark.createDataFrame([(1, "A"), (2, "B")], "region_id long, region string")
    bands = spark.createDataFrame([(1, "Any"), (2, "Max 2200"), (3, "Max 1500"), (4, "Max 3000")],
                                  "price_range_id long, upper_limit string")
    one, two, any_ = 3, 2, 1
    rows = [
        (10, 1, one, 10), (10, 1, two, 20), (10, 1, any_, 40),
        (11, 1, one, 12), (11, 1, two, 8), (11, 1, any_, 44),
        (12, 1, one, 30), (12, 1, two, 25), (12, 1, any_, 50),
        (13, 1, one, 16), (13, 1, two, 26), (13, 1, any_, 52),
        (14, 1, one, 30), (14, 1, any_, 20),
        (10, 2, one, 5), (10, 2, any_, 3), (10, 2, any_, 99),
    ]
    counts = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                   "count_id long, date_id long, region_id long, price_range_id long, rental_count long")
    got = {(r["date_id"], r["region_id"], r["band"]): (r["stored_count"], r["proposed_count"], r["in_order"])
           for r in quality.band_ceiling_repair(counts, dates, areas, bands).collect()}
    assert got == {
        (11, 1, "Max 1500"): (12, 12, True), (11, 1, "Max 2200"): (8, 22, True), (11, 1, "Any"): (44, 44, True),
        (12, 1, "Max 1500"): (30, 13, True), (12, 1, "Max 2200"): (25, 23, True), (12, 1, "Any"): (50, 46, True),
        (14, 1, "Max 1500"): (30, 16, True), (14, 1, "Any"): (20, 52, True),
        (10, 2, "Max 1500"): (5, None, False), (10, 2, "Any"): (3, None, False),
    }


def test_ordered_lines_parts_concatenate_in_order(spark, tmp_path):
    from countstar.sources import report_files

    rows = spark.range(0, 500).select(
        (F.col("id") % 37).alias("k1"), (F.col("id") * 7 % 11).alias("k2"),
        F.concat_ws("\t", F.col("id").cast("string"), F.lit("x")).alias("line"),
    ).repartition(7)
    path = str(tmp_path / "lines")
    report_files.write_ordered_lines(rows, ("id", "tag"), ("k1", "k2", "line"), path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = "".join(open(os.path.join(path, f)).read() for f in parts).splitlines()
    expected = sorted(((r["k1"], r["k2"], r["line"]) for r in rows.collect()))
    assert text == ["id\ttag", *[e[2] for e in expected]]


def test_first_ingest_into_an_empty_store(spark, small, tmp_path):
    """A seeded store without days or counts can be snapshotted, filled and restored empty."""
    source = Store.from_tables_dir(spark, small)
    store = Store.at(spark, str(tmp_path / "store"))
    for name in store.paths:
        rows = source.read(name)
        (rows if name in ("areas", "price_bands") else rows.where("false")).write.parquet(store.paths[name])
    captures = jobs.read_input(spark, small, "page_captures")
    result = pipelines.ingest_batch(store, captures, str(tmp_path / "run"), snapshot_day="2026-11-01")
    assert result.loaded > 0 and store.counts.count() == result.loaded
    restored = changes.restore_snapshot(store, "2026-11-01", str(tmp_path / "restored"))
    assert restored.counts.count() == 0 and restored.areas.count() == source.areas.count()


def test_catalog_check_takes_any_number_of_bands(spark):
    """More than ten thousand made-up band labels, of which the catalog has two."""
    bands = spark.range(12_000).selectExpr("id as price_range_id", "concat('Max ', id) as upper_limit")
    areas = spark.createDataFrame([(1, "North")], "region_id long, region string")
    catalog = spark.createDataFrame([("North", [("Max 1", "u"), ("Max 2", "u")])], "region string, links array<struct<band: string, url: string>>")
    found = quality.catalog_check(catalog, areas, bands)
    assert found.where("problem = 'missing_band'").count() == 11_998 and found.count() == 11_998


def test_refresh_computes_only_months_with_new_rows(spark, medium):
    run_dir = new_run_dir(spark, "test-refresh")
    store = Store.from_tables_dir(spark, medium).copy_to(f"{run_dir}/store")
    whole = rows_of(pipelines.refreshed_export(store))
    top = store.counts.agg(F.max("count_id")).first()[0]
    # mark the kept rows, so that carried ones can be told from computed ones
    kept = f"{store.root}/_reports/export/covers={top}"
    marked = spark.read.parquet(kept).withColumn("Any", F.lit(-1).cast("long")).collect()
    spark.createDataFrame(marked, spark.read.parquet(kept).schema).write.mode("overwrite").parquet(kept)
    last = store.counts.orderBy(F.desc("date_id"), "count_id").join(store.dates, "date_id").join(store.areas, "region_id").first()
    added = spark.createDataFrame([(top + 1, last["date_id"], last["region_id"], 1, 77)], schemas.LISTING_COUNTS)
    store.append("listing_counts", added)
    after = pipelines.refreshed_export(store)
    month = last["obs_date"][:7]
    assert after.count() >= len(whole)
    assert after.where((F.date_format("month", "yyyy-MM") != month) & (~F.col("Any").eqNullSafe(-1))).count() == 0
    assert after.where((F.date_format("month", "yyyy-MM") == month) & F.col("Any").eqNullSafe(-1)).count() == 0


def test_snapshots_and_branches_list_files_instead_of_copying(spark, medium):
    source = Store.from_tables_dir(spark, medium)
    run_dir = new_run_dir(spark, "test-branch")
    store = source.branch(f"{run_dir}/store")
    assert all(rows_of(store.read(name)) == rows_of(source.read(name)) for name in schemas.STORE_TABLES)
    assert not os.path.exists(store.paths["listing_counts"])

    days = store.dates.orderBy("obs_date").collect()
    top = store.counts.agg(F.max("count_id")).first()[0]
    first, last = ([(top + k, day["date_id"], 1, 1, k)] for k, day in ((1, days[0]), (2, days[-1])))
    changes.take_snapshot(store, "2026-11-01")
    store.append("listing_counts", spark.createDataFrame(first, schemas.LISTING_COUNTS))
    kept = {r.table_name: r.row_count for r in changes.take_snapshot(store, "2026-11-02").collect()}
    assert kept["listing_counts"] == source.counts.count() + 1 and kept["areas"] == source.areas.count()
    store.append("listing_counts", spark.createDataFrame(last, schemas.LISTING_COUNTS))

    before, after = (changes.restore_snapshot(store, day, f"{run_dir}/{day}") for day in ("2026-11-01", "2026-11-02"))
    assert rows_of(before.counts) == rows_of(source.counts)
    assert rows_of(after.counts.subtract(before.counts)) == first
    again = after.branch(f"{run_dir}/again")  # a list of lists
    again.append("listing_counts", spark.createDataFrame(last, schemas.LISTING_COUNTS))
    assert rows_of(again.counts) == rows_of(store.counts)
    assert after.counts.count() == source.counts.count() + 1


def test_key_checks_read_only_the_months_asked_for(spark, medium, capsys):
    source = Store.from_tables_dir(spark, medium)
    store = source.copy_to(f"{new_run_dir(spark, 'test-months')}/store")
    assert rows_of(store.counts) == rows_of(source.counts)
    asked = spark.createDataFrame([("2026-09-03",), ("2026-09-17",), ("2026-10-01",)], "run_date string")
    near = store.counts_near(asked)
    near.explain("formatted")
    assert "PartitionFilters: [(month" in capsys.readouterr().out
    days = store.dates.select("date_id", F.substring("obs_date", 1, 7).alias("m"))
    months = {r.m for r in near.join(days, "date_id").select("m").distinct().collect()}
    assert months == {"2026-09", "2026-10"}
    known = near.join(days, "date_id").count()
    assert known == source.counts.join(days.where("m in ('2026-09', '2026-10')"), "date_id").count()
