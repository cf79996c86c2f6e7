"""End-to-end runs over a store: ingest a batch, write the export report and the trend chart.

Ingest order matters for safety, not just speed:

1. keep the state of every store table under the run day, before anything changes;
2. register the batch's new run days (ids never change once given);
3. read the pages still to load in one pass: the results text of each, and the page itself
   for the capture to archive per run day and file name (one written table);
4. archive each accepted page of a target not yet stored, before any count is appended;
5. classify every capture and write the outcomes to the run folder. This materialised table
   is what later steps read, so appending counts cannot change the classification
   (re-evaluating "already stored?" after the append would find every key stored);
6. append one count row per loaded capture, in one write;
7. write the rejected captures with their reason.

A second run over the same batch classifies every previously loaded key as ``stored`` and
appends nothing. A run that stops part way leaves only whole appended files, and the rerun
picks up exactly the keys still missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countstar.functions.text import tsv_line
from countstar.operators import ingest, reports
from countstar.operators.star import star_rows, with_month
from countstar.session import materialize
from countstar.sources import archive as archive_io
from countstar.sources import changes, report_files
from countstar.sources.store import Store, StoreMissingError, path_exists

#: Header of the export report file.
EXPORT_HEADER = ("Date", "Region", *reports.EXPORT_BANDS)


@dataclass
class IngestResult:
    """Where one ingest run left its outputs."""

    outcomes: DataFrame  # capture_id, outcome, region_id, price_range_id, rental_count (+ context)
    loaded: int
    outcomes_path: str
    rejects_path: str
    archive_path: str


def today() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def ingest_batch(store: Store, captures: DataFrame, run_dir: str, snapshot_day: str | None = None,
                 archive_root: str | None = None, step: str = "ingest") -> IngestResult:
    """Load a batch of landed captures into ``store`` idempotently (see the module docstring)."""
    spark = store.spark
    store.require()
    changes.take_snapshot(store, snapshot_day or today())
    changes.register_days(store, captures.select("run_date"))

    archive_root = archive_root or f"{store.root}/_archive"
    dates, areas, bands, counts = store.dates, store.areas, store.bands, store.counts_near(captures)
    screened = ingest.screen(captures, dates, areas, bands, counts)
    pages = ingest.read_pages(captures, screened)
    archive_io.write_archive(
        ingest.archive_candidates(captures, dates, areas, bands, counts, screened, pages=pages), archive_root)

    classified = ingest.classify(captures, dates, areas, bands, counts, screened=screened, pages=pages)
    outcomes_path = f"{run_dir}/{step}/outcomes"
    classified.write.mode("errorifexists").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)

    loaded = changes.append_counts(
        store, outcomes.where(F.col("outcome") == "loaded").select(
            "capture_id", "obs_date", "region_id", "price_range_id", "rental_count")
    )
    rejects_path = f"{run_dir}/{step}/rejects"
    ingest.reject_rows(outcomes).write.mode("errorifexists").parquet(rejects_path)
    return IngestResult(outcomes, loaded, outcomes_path, rejects_path, archive_root)


def validate_batch(store: Store, captures: DataFrame, run_dir: str) -> DataFrame:
    """Outcomes a batch would get, without changing the store or the archive.

    The rejects are written to the run folder as a separate output; nothing else is written.
    """
    classified = ingest.classify(captures, store.dates, store.areas, store.bands, store.counts_near(captures))
    path = f"{run_dir}/validate/outcomes"
    classified.write.mode("errorifexists").parquet(path)
    outcomes = store.spark.read.parquet(path)
    ingest.reject_rows(outcomes).write.mode("errorifexists").parquet(f"{run_dir}/validate/rejects")
    return outcomes


def ingest_with_restart(store: Store, captures: DataFrame, cutoff: str, run_dir: str,
                        snapshot_day: str | None = None) -> DataFrame:
    """Ingest the captures landed before ``cutoff``, stop, then rerun over the whole batch.

    Returns the count rows the two runs added (obs_date, region_id, price_range_id,
    rental_count). A key loaded by the first run keeps its count in the second, even if an
    earlier-fetched page for it lands after the cutoff.
    """
    before = store.counts.agg(F.coalesce(F.max("count_id"), F.lit(0)).alias("top")).first()["top"]
    early = captures.where(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    ingest_batch(store, early, run_dir, snapshot_day, step="first")
    ingest_batch(store, captures, run_dir, snapshot_day, step="second")
    added = store.counts.where(F.col("count_id") > F.lit(before))
    return added.join(store.dates.select("date_id", F.to_date("obs_date").alias("obs_date")), "date_id").select(
        "obs_date", "region_id", "price_range_id", "rental_count"
    )


# -- reports -------------------------------------------------------------------------------------

def store_star(store: Store) -> DataFrame:
    return star_rows(store.counts, store.dates, store.areas, store.bands)


EXPORT_ORDER = ("month", "first_region_id")


def export_body(export: DataFrame) -> DataFrame:
    """The export rows as tab-joined lines, with their sort keys (month, first area id)."""
    cells = ["Date", "Region", *[reports.band_column(b) for b in reports.EXPORT_BANDS]]
    return export.select(*EXPORT_ORDER, tsv_line(*cells).alias("line"))


def write_export(store: Store, path: str, single_file: bool = False) -> DataFrame:
    """Replace the export report at ``path``; returns the export rows (with sort keys).

    The rows are computed once, and both the text and the returned rows are read from them.
    """
    export = materialize(reports.export_rows(store_star(store), store.areas), "export")
    report_files.write_ordered_lines(export_body(export), EXPORT_HEADER, EXPORT_ORDER, path, single_file)
    return export


def write_trend(store: Store, path: str) -> DataFrame:
    """Replace the trend chart table at ``path``; returns it as written, by month then area."""
    chart = reports.trend_rows(store_star(store))
    report_files.write_chart_table(chart, path)
    return store.spark.read.parquet(path).orderBy("month", "region")


def export_columns(export: DataFrame) -> DataFrame:
    return export.select("Date", "Region", *[reports.band_column(b) for b in reports.EXPORT_BANDS])


def report_run(store: Store, run_dir: str, snapshot_day: str | None = None) -> DataFrame:
    """Rebuild both reports from the stored history; the store gains no rows."""
    store.require()
    changes.take_snapshot(store, snapshot_day or today())
    export = write_export(store, f"{run_dir}/report/export")
    write_trend(store, f"{run_dir}/report/trend")
    return export_columns(export)


def daily_run(store: Store, captures: DataFrame, run_dir: str, snapshot_day: str | None = None) -> DataFrame:
    """The scheduled run: ingest the landed pages, then rebuild both reports from the store.

    Reports are rebuilt even when no page loads.
    """
    ingest_batch(store, captures, run_dir, snapshot_day)
    export = write_export(store, f"{run_dir}/report/export")
    write_trend(store, f"{run_dir}/report/trend")
    return export_columns(export)


def refreshed_export(store: Store) -> DataFrame:
    """The export rows of the whole store, starting from those kept by the last refresh."""
    spark, kept_at = store.spark, f"{store.root}/_reports/export"
    star = store_star(store)
    top = store.counts.agg(F.coalesce(F.max("count_id"), F.lit(0))).first()[0]
    covered = None
    if path_exists(spark, kept_at):
        covered = spark.read.parquet(kept_at).agg(F.max("covers")).first()[0]
    if covered is None:
        report = reports.export_rows(star, store.areas)
    elif covered < top:
        touched = with_month(star.where(F.col("count_id") > covered)).select("month").distinct()
        fresh = reports.export_rows(with_month(star).join(touched, "month", "left_semi"), store.areas)
        kept = spark.read.parquet(f"{kept_at}/covers={covered}")
        report = kept.join(touched, "month", "left_anti").unionByName(fresh)
    if covered is None or covered < top:
        report.write.mode("overwrite").parquet(f"{kept_at}/covers={top}")
    return spark.read.parquet(f"{kept_at}/covers={top}")


def report_refresh(store: Store, captures: DataFrame, run_dir: str, snapshot_day: str | None = None) -> DataFrame:
    """Ingest, then refresh only the export months that gained rows since the last refresh.

    The report is kept beside the store, under the largest count id that it covers. Months with
    later count rows are computed from the star rows of those months alone, whichever run added
    them; the rows of every other month are carried over. The first refresh computes all months.
    """
    ingest_batch(store, captures, run_dir, snapshot_day)
    refreshed = refreshed_export(store)
    report_files.write_ordered_lines(export_body(refreshed), EXPORT_HEADER, EXPORT_ORDER, f"{run_dir}/refresh/export")
    return export_columns(refreshed)


__all__ = [
    "IngestResult", "ingest_batch", "validate_batch", "ingest_with_restart", "write_export", "write_trend",
    "report_run", "daily_run", "report_refresh", "StoreMissingError",
]
