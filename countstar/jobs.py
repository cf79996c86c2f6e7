"""Named jobs: each takes ``(spark, tables_dir)`` and returns the job's result as a DataFrame.

``tables_dir`` holds the store and batch as exported Parquet files
(``listing_counts.parquet``, ``obs_dates.parquet``, ``areas.parquet``, ``price_bands.parquet``,
``target_catalog.parquet``, ``page_captures.parquet``). Jobs that write (ingest, snapshots,
report files, stream checkpoints) work on a branch of the store in a fresh run folder under
``spark.checkpoint.dir`` and never write into ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countstar import schemas
from countstar.functions.dates import month_label_of_text
from countstar.functions.dates import month_label_slice as month_label_slice_of
from countstar.functions.text import tsv_line as render_line
from countstar.operators import adjustment, ingest, landing, listings, quality, reports, series
from countstar.operators.star import STAR_SQL, star_rows
from countstar.plans import pipelines
from countstar.session import materialize, new_run_dir
from countstar.sources import archive as archive_io
from countstar.sources import captures as captures_io
from countstar.sources import changes, report_files
from countstar.sources import store as store_io
from countstar.sources.store import Store, read_table
from countstar.streaming.captures import CaptureStream, run_stream


def _store(spark: SparkSession, tables_dir: str) -> Store:
    return Store.from_tables_dir(spark, tables_dir)


def _star(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _store(spark, tables_dir)
    return star_rows(s.counts, s.dates, s.areas, s.bands)


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One exported table with its declared schema."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schemas.ALL_TABLES[name], name)


# -- monthly reports --------------------------------------------------------------------------------

def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count joined to its day, area and band; dangling ids drop out."""
    return _star(spark, tables_dir).select(
        "count_id", "obs_date", "region_id", "region", "price_range_id", "band", "rental_count"
    )


def monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean count per month, area and band."""
    return reports.monthly_average(_star(spark, tables_dir)).select(
        "month", "period", "region", "band", "avg_count"
    )


def monthly_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last count of each month per area and band."""
    return reports.monthly_latest(_star(spark, tables_dir))


def band_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-of-month counts with one column per export band."""
    return reports.band_pivot(_star(spark, tables_dir))


def distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart month axis."""
    return reports.distinct_periods(_star(spark, tables_dir))


def region_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means per area and band as lists aligned to the month axis."""
    return reports.region_series(_star(spark, tables_dir))


def chart_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by band matrix of means per area."""
    return reports.chart_matrix(_star(spark, tables_dir))


def trend_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means in the source report's text order, with positions."""
    return reports.trend_order(_star(spark, tables_dir), _store(spark, tables_dir).bands)


def export_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows in file order, with positions."""
    return reports.export_order(_star(spark, tables_dir), _store(spark, tables_dir).areas)


def nested_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, area -> band -> last count maps."""
    return reports.nested_counts(_star(spark, tables_dir))


def tsv_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row as its tab-joined line."""
    return reports.tsv_lines(_star(spark, tables_dir))


# -- ingest steps ---------------------------------------------------------------------------------------

def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "page_captures")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "target_catalog")


def target_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target catalog flattened to one row per area, band and URL."""
    return ingest.target_grid(_catalog(spark, tables_dir))


def key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area id of each area label the captures name."""
    return ingest.key_lookup(_captures(spark, tables_dir), _store(spark, tables_dir).areas)


def status_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each capture by HTTP status."""
    return ingest.status_gate(_captures(spark, tables_dir))


def resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ids of each capture's run day, area and band."""
    s = _store(spark, tables_dir)
    return ingest.resolve_keys(_captures(spark, tables_dir), s.dates, s.areas, s.bands)


#: Run day used by the pending-targets job: the last day the store covers.
PENDING_RUN_DAY = "2026-10-31"


def pending_targets(spark: SparkSession, tables_dir: str, run_day: str = PENDING_RUN_DAY) -> DataFrame:
    """Catalog targets still needing a page on ``run_day``."""
    s = _store(spark, tables_dir)
    return ingest.pending_targets(_catalog(spark, tables_dir), s.areas, s.bands, s.dates, s.counts, run_day)


def run_date_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each capture stamped with its run day."""
    return ingest.run_date_stamp(_captures(spark, tables_dir))


def html_element_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each page's results-count element."""
    return ingest.element_texts(_captures(spark, tables_dir))


def parse_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing count parsed from each page's results text."""
    return ingest.parsed_counts(_captures(spark, tables_dir))


def archive_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive file name of each captured (area, band)."""
    return ingest.archive_names(_captures(spark, tables_dir))


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every accepted page, with its target."""
    return ingest.page_counts(_captures(spark, tables_dir))


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed captures as the ingest reads them."""
    return captures_io.page_scan(_captures(spark, tables_dir))


def star_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored count table, read with its schema after checking all four tables exist."""
    s = _store(spark, tables_dir)
    s.require()
    return s.counts


def batch_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome each capture would get, changing nothing."""
    run_dir = new_run_dir(spark, "batch_validate")
    outcomes = pipelines.validate_batch(_store(spark, tables_dir), _captures(spark, tables_dir), run_dir)
    return ingest.outcome_rows(outcomes)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day and outcome: captures and targets."""
    s = _store(spark, tables_dir)
    classified = ingest.classify(_captures(spark, tables_dir), s.dates, s.areas, s.bands, s.counts)
    return ingest.reject_summary(classified)


# -- store-changing runs (on a branch of the tables, in a fresh run folder) ----------------------------------

def _working_store(spark: SparkSession, tables_dir: str, job: str) -> tuple[Store, str]:
    run_dir = new_run_dir(spark, job)
    return _store(spark, tables_dir).branch(f"{run_dir}/store"), run_dir


def ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the capture batch into a copy of the store; one outcome per capture."""
    store, run_dir = _working_store(spark, tables_dir, "ingest_run")
    result = pipelines.ingest_batch(store, _captures(spark, tables_dir), run_dir)
    return ingest.outcome_rows(result.outcomes)


#: Landing cutoff of the restart job: the first run sees pages landed before it.
RESTART_CUTOFF = "2026-10-15T00:00:00Z"


def ingest_restart(spark: SparkSession, tables_dir: str, cutoff: str = RESTART_CUTOFF) -> DataFrame:
    """Ingest pages landed before ``cutoff``, stop, rerun over all; the count rows added."""
    store, run_dir = _working_store(spark, tables_dir, "ingest_restart")
    return pipelines.ingest_with_restart(store, _captures(spark, tables_dir), cutoff, run_dir)


def fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows appended by an ingest of the batch."""
    store, run_dir = _working_store(spark, tables_dir, "fact_append")
    top = store.counts.agg(F.max("count_id")).first()[0] or 0
    pipelines.ingest_batch(store, _captures(spark, tables_dir), run_dir)
    added = store.counts.where(F.col("count_id") > F.lit(top))
    days = store.dates.select("date_id", F.to_date("obs_date").alias("obs_date"))
    return added.join(days, "date_id").select("obs_date", "region_id", "price_range_id", "rental_count")


def date_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day table after registering the batch's run days."""
    store, _ = _working_store(spark, tables_dir, "date_register")
    changes.register_days(store, _captures(spark, tables_dir).select("run_date"))
    return store.dates.select("obs_date", "date_id")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page archive written for the batch, one page per run day and file name."""
    s = _store(spark, tables_dir)
    run_dir = new_run_dir(spark, "page_archive")
    pages = ingest.archive_candidates(_captures(spark, tables_dir), s.dates, s.areas, s.bands, s.counts)
    archive_io.write_archive(pages, f"{run_dir}/archive")
    return archive_io.read_archive(spark, f"{run_dir}/archive")


def archive_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts rebuilt from the archived pages alone, matched back to their targets by file name."""
    page_archive_df = page_archive(spark, tables_dir)
    s = _store(spark, tables_dir)
    return ingest.rebuild_from_archive(page_archive_df, s.areas, s.bands)


def archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the batch into a copy of the store, then list archived pages that disagree with it."""
    store, run_dir = _working_store(spark, tables_dir, "archive_audit")
    result = pipelines.ingest_batch(store, _captures(spark, tables_dir), run_dir)
    archived = archive_io.read_archive(spark, result.archive_path)
    return quality.archive_audit(archived, store.dates, store.areas, store.bands, store.counts)


def store_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed an empty store from the area and band lists; rows and repeated labels per table."""
    s = _store(spark, tables_dir)
    run_dir = new_run_dir(spark, "store_seed")
    seeded = store_io.seed_store(spark, f"{run_dir}/store", s.areas, s.bands)
    return store_io.seed_summary(seeded)


#: Snapshot day used by the snapshot jobs.
SNAPSHOT_DAY = "2026-11-01"


def store_snapshot(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Keep the state of every store table under ``day``; rows kept per table."""
    store, _ = _working_store(spark, tables_dir, "store_snapshot")
    return changes.take_snapshot(store, day)


def store_restore(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Snapshot, ingest the batch, restore the snapshot: the restored count table."""
    store, run_dir = _working_store(spark, tables_dir, "store_restore")
    pipelines.ingest_batch(store, _captures(spark, tables_dir), run_dir, snapshot_day=day)
    restored = changes.restore_snapshot(store, day, f"{run_dir}/restored")
    return restored.counts


def snapshot_diff(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Count rows added or removed by an ingest, against the snapshot taken before it."""
    store, run_dir = _working_store(spark, tables_dir, "snapshot_diff")
    pipelines.ingest_batch(store, _captures(spark, tables_dir), run_dir, snapshot_day=day)
    before = changes.read_snapshot_table(spark, changes.snapshot_root(store), "listing_counts", day)
    return quality.count_diff(before, store.counts, store.dates)


# -- reports as written files ----------------------------------------------------------------------------

def export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the last-of-month export report; its rows."""
    run_dir = new_run_dir(spark, "export_report")
    return pipelines.export_columns(pipelines.write_export(_store(spark, tables_dir), f"{run_dir}/export"))


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trend chart table for all areas; its rows."""
    run_dir = new_run_dir(spark, "trend_report")
    return pipelines.write_trend(_store(spark, tables_dir), f"{run_dir}/trend")


def tsv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export report as one tab-separated file; its lines with positions."""
    run_dir = new_run_dir(spark, "tsv_export")
    path = f"{run_dir}/export"
    pipelines.write_export(_store(spark, tables_dir), path, single_file=True)
    return report_files.read_lines(spark, path)


def report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both reports from a copy of the store; the export rows."""
    store, run_dir = _working_store(spark, tables_dir, "report_run")
    return pipelines.report_run(store, run_dir)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the batch, then rebuild both reports; the export rows."""
    store, run_dir = _working_store(spark, tables_dir, "daily_run")
    return pipelines.daily_run(store, _captures(spark, tables_dir), run_dir)


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the batch, then refresh the export months that gained rows; the export rows."""
    store, run_dir = _working_store(spark, tables_dir, "report_refresh")
    return pipelines.report_refresh(store, _captures(spark, tables_dir), run_dir)


# -- data quality and maintenance -------------------------------------------------------------------------

def orphan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows whose day, area or band id dangles."""
    s = _store(spark, tables_dir)
    return quality.orphan_counts(s.counts, s.dates, s.areas, s.bands)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once and whether their counts agree."""
    return quality.duplicate_keys(_store(spark, tables_dir).counts)


def fact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the count table deduplicated as a new store version; its rows."""
    source = _store(spark, tables_dir)
    run_dir = new_run_dir(spark, "fact_dedup")
    tables = {name: source.read(name) for name in ("obs_dates", "areas", "price_bands")}
    target = store_io.create_store(spark, f"{run_dir}/store", tables | {"listing_counts": quality.fact_dedup(source.counts)})
    return target.counts


def band_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page days where a wider price ceiling shows fewer listings than a narrower one."""
    s = _store(spark, tables_dir)
    return quality.band_order_check(s.counts, s.dates, s.areas, s.bands)


def band_ceiling_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed counts, from neighbouring days, for page days whose bands are out of ceiling order."""
    s = _store(spark, tables_dir)
    return quality.band_ceiling_repair(s.counts, s.dates, s.areas, s.bands)


def missing_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog bands missing from days an area was collected."""
    s = _store(spark, tables_dir)
    return quality.missing_bands(s.counts, s.dates, s.areas, s.bands, _catalog(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of collection days an area was not collected."""
    s = _store(spark, tables_dir)
    return quality.coverage_gaps(s.counts, s.dates, s.areas)


def backfilled_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days registered after later days."""
    return quality.backfilled_dates(_store(spark, tables_dir).dates)


def label_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector area labels matched to stored areas, exactly and folded."""
    return quality.label_repair(_captures(spark, tables_dir), _store(spark, tables_dir).areas)


def catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the target catalog against the area and band lists."""
    s = _store(spark, tables_dir)
    return quality.catalog_check(_catalog(spark, tables_dir), s.areas, s.bands)


def band_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the band table with new catalog bands added; its rows."""
    s = _store(spark, tables_dir)
    run_dir = new_run_dir(spark, "band_register")
    merged = quality.band_register(s.bands, _catalog(spark, tables_dir))
    merged.write.mode("errorifexists").parquet(f"{run_dir}/price_bands")
    return spark.read.parquet(f"{run_dir}/price_bands")


def area_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the area table with new catalog areas added; its rows."""
    s = _store(spark, tables_dir)
    run_dir = new_run_dir(spark, "area_register")
    merged = quality.area_register(s.areas, _catalog(spark, tables_dir), s.counts)
    merged.write.mode("errorifexists").parquet(f"{run_dir}/areas")
    return spark.read.parquet(f"{run_dir}/areas")


# -- time-series analytics ------------------------------------------------------------------------------

def _first_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _store(spark, tables_dir)
    return series.first_star_rows(s.counts, s.dates, s.areas, s.bands)


def day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change per area and band."""
    return series.day_change(_first_star(spark, tables_dir))


def rolling_mean(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Trailing calendar-window mean per area and band."""
    return series.rolling_mean(_first_star(spark, tables_dir), days)


def count_spikes(spark: SparkSession, tables_dir: str, days: int = 28, ratio: float = 0.5) -> DataFrame:
    """Daily counts far from their recent median."""
    return series.count_spikes(_first_star(spark, tables_dir), days, ratio)


def daily_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete daily series per area and band, carrying the last count across missed days."""
    return series.daily_fill(_first_star(spark, tables_dir), _store(spark, tables_dir).dates)


def price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per price interval of each page day."""
    return series.price_intervals(_first_star(spark, tables_dir))


def county_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's count as a share of the county's."""
    return series.county_share(_first_star(spark, tables_dir))


def daily_wide_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every collection day as one line per area with four band columns; its rows."""
    wide = materialize(series.daily_wide(_star(spark, tables_dir)), "daily-wide")
    run_dir = new_run_dir(spark, "daily_wide_export")
    cols = ["Region", *[reports.band_column(b) for b in reports.CHART_BANDS]]
    lines = wide.select("obs_date", "Region", render_line(F.date_format("obs_date", "yyyy-MM-dd"), *cols).alias("line"))
    header = ("Date", "Region", *reports.CHART_BANDS)
    report_files.write_ordered_lines(lines, header, ["obs_date", "Region"], f"{run_dir}/daily_export")
    return wide


def area_series_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the filled daily series of every area as one wide file per area; the rows written."""
    s = _store(spark, tables_dir)
    wide = series.area_series_wide(series.daily_fill(_first_star(spark, tables_dir), s.dates), s.areas, s.bands)
    path = f"{new_run_dir(spark, 'area_series_export')}/areas"
    report_files.write_per_area(wide, path)
    return report_files.read_per_area(spark, path, wide.schema)


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and band, the mean count on each weekday against the overall mean."""
    return series.weekday_profile(_first_star(spark, tables_dir))


def weekday_adjusted_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean counts with every weekday weighted equally."""
    return adjustment.weekday_adjusted_average(_star(spark, tables_dir))


def seasonal_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean counts without their usual yearly pattern."""
    return adjustment.seasonal_adjustment(_star(spark, tables_dir))


def level_break(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month in which each area and band's level shifted most."""
    return adjustment.level_break(_star(spark, tables_dir))


#: The rent rule that the policy report looks at: its first month and the areas it covers.
POLICY_START = dt.date(2024, 7, 1)
POLICY_AREAS = (2, 3, 4)
#: The whole county, which overlaps every other area.
COUNTY_ID = 1


def policy_effect(spark: SparkSession, tables_dir: str, start: dt.date = POLICY_START,
                  covered: Sequence[int] = POLICY_AREAS) -> DataFrame:
    """How a rule from ``start`` on changed the counts of the covered areas against the others."""
    return adjustment.policy_effect(_star(spark, tables_dir), _store(spark, tables_dir).bands, start, covered, [COUNTY_ID])


def year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means against the same month a year earlier."""
    return series.year_change(_star(spark, tables_dir))


def affordability_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings under each ceiling from last-of-month values."""
    return series.affordability_share(_star(spark, tables_dir))


def band_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's split of listings across price intervals per month, and its monthly shift."""
    return series.band_mix_shift(_star(spark, tables_dir))


def top_areas(spark: SparkSession, tables_dir: str, band: str = "Any", k: int = 10) -> DataFrame:
    """Per month, the k areas with the most listings of a band."""
    return series.top_areas(_star(spark, tables_dir), band, k)


def area_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's monthly rank per band by last-of-month count, and the places it moved."""
    return series.area_rank_change(_star(spark, tables_dir))


def month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against collection days per area and month."""
    s = _store(spark, tables_dir)
    return series.month_completeness(s.counts, s.dates, s.areas)


def trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each area and band's monthly means."""
    return series.trend_slope(_star(spark, tables_dir))


def count_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count percentiles across areas per month and band."""
    return series.count_quantiles(_star(spark, tables_dir))


def tracked_targets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct areas and targets collected per month."""
    s = _store(spark, tables_dir)
    return series.tracked_targets(s.counts, s.dates)


def count_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Next monthly means per area and band from trend and season."""
    return series.count_forecast(_star(spark, tables_dir), horizon)


def area_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Areas grouped by the shape of their monthly trend."""
    return series.area_clusters(_star(spark, tables_dir), _store(spark, tables_dir).areas, k)


def band_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated counts for bands missing from stopped runs."""
    s = _store(spark, tables_dir)
    return series.band_imputation(s.counts, s.dates, s.areas, s.bands, _catalog(spark, tables_dir))


# -- single listings ---------------------------------------------------------------------------------------

def asking_rents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical asking rents per month, area and number of bedrooms."""
    return listings.asking_rents(_captures(spark, tables_dir), _store(spark, tables_dir).areas)


def price_filter_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that list homes above their band's price ceiling."""
    return listings.price_filter_check(_captures(spark, tables_dir), _store(spark, tables_dir).bands)


# -- landing ----------------------------------------------------------------------------------------------

def retry_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts per run day and target, and whether retries disagreed."""
    return landing.retry_resolution(_captures(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures that landed behind pages of a later run day."""
    return landing.late_arrivals(_captures(spark, tables_dir))


def landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch-to-landing delay per run day."""
    return landing.landing_delay(_captures(spark, tables_dir))


# -- landing stream ---------------------------------------------------------------------------------------

def _run_capture_stream(spark: SparkSession, tables_dir: str, job: str, **modes) -> CaptureStream:
    if modes.get("ingest"):
        store, run_dir = _working_store(spark, tables_dir, job)
    else:
        store, run_dir = None, new_run_dir(spark, job)
    processor = CaptureStream(spark, f"{run_dir}/state", store, **modes)
    # as a pattern, the path may name one file or a folder of part files
    run_stream(spark, processor, f"{tables_dir.rstrip('/')}/page_captures.parque[t]", f"{run_dir}/checkpoint")
    return processor


def capture_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed captures, passing each capture on once; the deduplicated table."""
    return _run_capture_stream(spark, tables_dir, "capture_dedup_stream").capture_table()


def run_health_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running health tally per run day over the landing stream."""
    return _run_capture_stream(spark, tables_dir, "run_health_stream", health=True).health_table()


def capture_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing stream continuously into a copy of the store; one outcome per capture."""
    return _run_capture_stream(spark, tables_dir, "capture_stream_ingest", ingest=True).outcome_table()


def trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means kept current while the landing stream is ingested."""
    return _run_capture_stream(spark, tables_dir, "trend_stream", ingest=True, trend=True).trend_table()


# -- labels, scans and their reference SQL ------------------------------------------------------------------

def month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored day with its MM/YY month label, validating the day text."""
    return _store(spark, tables_dir).dates.select("date_id", "obs_date", month_label_of_text("obs_date").alias("period"))


def month_label_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored day with its MM/YY label cut from the text, unvalidated."""
    return _store(spark, tables_dir).dates.select("date_id", "obs_date", month_label_slice_of("obs_date").alias("period"))


STAR_SCAN_SQL = "SELECT count_id, date_id, region_id, price_range_id, rental_count FROM listing_counts"

STAR_JOIN_SQL = STAR_SQL + "SELECT count_id, obs_date, region_id, region, price_range_id, band, rental_count FROM star"

MONTH_LABEL_SQL = "SELECT date_id, obs_date, strftime(CAST(obs_date AS DATE), '%m/%y') AS period FROM obs_dates"

MONTH_LABEL_SLICE_SQL = (
    "SELECT date_id, obs_date, substring(obs_date, 6, 2) || '/' || substring(obs_date, 3, 2) AS period FROM obs_dates"
)

TARGET_GRID_SQL = """
SELECT region, l.band AS band, l.url AS url FROM (SELECT region, unnest(links) AS l FROM target_catalog)
"""

KEY_LOOKUP_SQL = """
SELECT c.region, (SELECT min(a.region_id) FROM areas a WHERE a.region = c.region) AS region_id
FROM (SELECT DISTINCT region FROM page_captures) c
"""

STATUS_GATE_SQL = """
SELECT DISTINCT capture_id, status_code, coalesce(status_code <= 400, false) AS accepted FROM page_captures
"""

RESOLVE_KEYS_SQL = """
WITH c AS (SELECT DISTINCT capture_id, run_date, region, band FROM page_captures), r AS (
  SELECT capture_id,
         (SELECT min(date_id) FROM obs_dates d WHERE d.obs_date = c.run_date) AS date_id,
         (SELECT min(region_id) FROM areas a WHERE a.region = c.region) AS region_id,
         (SELECT min(price_range_id) FROM price_bands b WHERE b.upper_limit = c.band) AS price_range_id
  FROM c
)
SELECT *, region_id IS NOT NULL AND price_range_id IS NOT NULL AS resolved FROM r
"""

PENDING_TARGETS_SQL = """
WITH grid AS (SELECT region, l.band AS band, l.url AS url FROM (SELECT region, unnest(links) AS l FROM target_catalog)),
a AS (SELECT region, min(region_id) AS region_id FROM areas GROUP BY region),
b AS (SELECT upper_limit AS band, min(price_range_id) AS price_range_id FROM price_bands GROUP BY upper_limit),
have AS (
  SELECT DISTINCT c.region_id, c.price_range_id FROM listing_counts c
  WHERE c.date_id = (SELECT min(date_id) FROM obs_dates WHERE obs_date = '2026-10-31')
)
SELECT g.region, g.band, g.url FROM grid g JOIN a USING (region) JOIN b USING (band)
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.region_id = a.region_id AND h.price_range_id = b.price_range_id)
"""

RUN_DATE_STAMP_SQL = """
SELECT DISTINCT capture_id, CAST(run_date AS DATE) AS obs_date, strftime(CAST(run_date AS DATE), '%Y-%m-%d') AS obs_text
FROM page_captures
"""

ARCHIVE_NAME_SQL = """
SELECT DISTINCT region, band, replace(region || '_' || band || '.html', ' ', '_') AS file_name FROM page_captures
"""

DATE_REGISTER_SQL = """
SELECT obs_date, date_id FROM obs_dates
UNION ALL
SELECT obs_date, (SELECT max(date_id) FROM obs_dates) + row_number() OVER (ORDER BY obs_date) AS date_id
FROM (SELECT DISTINCT run_date AS obs_date FROM page_captures WHERE run_date NOT IN (SELECT obs_date FROM obs_dates))
"""

STORE_SEED_SQL = """
SELECT 'obs_dates' AS table_name, CAST(0 AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS label_repeats
UNION ALL SELECT 'areas', (SELECT count(*) FROM areas),
  (SELECT count(*) FROM (SELECT region FROM areas GROUP BY region HAVING count(*) > 1))
UNION ALL SELECT 'price_bands', (SELECT count(*) FROM price_bands),
  (SELECT count(*) FROM (SELECT upper_limit FROM price_bands GROUP BY upper_limit HAVING count(*) > 1))
UNION ALL SELECT 'listing_counts', 0, 0
"""

STORE_SNAPSHOT_SQL = """
SELECT 'obs_dates' AS table_name, DATE '2026-11-01' AS snapshot_date, count(*) AS row_count FROM obs_dates
UNION ALL SELECT 'areas', DATE '2026-11-01', count(*) FROM areas
UNION ALL SELECT 'price_bands', DATE '2026-11-01', count(*) FROM price_bands
UNION ALL SELECT 'listing_counts', DATE '2026-11-01', count(*) FROM listing_counts
"""
