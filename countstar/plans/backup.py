"""Rebuilding a count store from its export report.

The report is the backup that outlives a lost store: a tab-separated file with a header, one
line per month and area and one field per band. It keeps a single count per month, so a rebuilt
store holds that month's count on the month's first day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countstar.functions.dates import day_text
from countstar.functions.text import PLAIN_INTEGER
from countstar.operators.ordering import with_position
from countstar.session import materialize
from countstar.sources import changes
from countstar.sources.report_files import read_lines
from countstar.sources.store import Store, StoreExistsError, seed_store


@dataclass
class Backup:
    """A report read back: its bands in column order, its counts and its unreadable lines."""

    bands: list[str]
    lines: DataFrame  # position, month, region, counts (one text per band)
    quarantined: DataFrame  # position, line


def read_backup(spark: SparkSession, path: str) -> Backup:
    """Parse an export report, setting unreadable lines aside whole.

    A line is readable when it has a field for the month (``MM/YY``, years 2000 to 2099), one for
    the area and one for each band in the header, and every count is empty or an integer that
    fits 64 bits. Labels are taken as they stand. A file without a header of at least three
    fields is no report and raises ValueError.
    """
    lines = materialize(read_lines(spark, path, separator="\n"), "backup")
    first = lines.where("position = 0").first()
    bands = first["line"].split("\t")[2:] if first else []
    if not bands:
        raise ValueError(f"{path} is not an export report: it has no header with bands")
    fields = F.split("line", "\t", -1)
    counts = F.slice(fields, 3, len(bands))
    readable = (F.size(fields) == len(bands) + 2) & fields[0].rlike("^(0[1-9]|1[0-2])/[0-9][0-9]$") & F.forall(
        counts, lambda c: (c == "") | (c.rlike(PLAIN_INTEGER) & c.try_cast("long").isNotNull()))
    body = lines.where("position > 0").withColumn("readable", readable)
    month = F.make_date(F.lit(2000) + F.substring(fields[0], 4, 2).try_cast("int"), F.substring(fields[0], 1, 2).try_cast("int"), F.lit(1))
    return Backup(
        bands,
        body.where("readable").select("position", month.alias("month"), fields[1].alias("region"), counts.alias("counts")),
        body.where("NOT readable").select("position", "line"),
    )


def import_backup(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Build a new store at ``root`` from the export report at ``path`` alone.

    All ids are new: bands in header order, areas in the order in which the report first names
    them, days by date. An empty field gives no count, never 0. When lines repeat a month and
    area, the first count of each band stays. Unreadable lines are kept beside the store in
    ``_quarantine``. An existing store is never touched: the import raises StoreExistsError.
    Exporting the new store gives back every readable line that has a count, though areas may
    stand in another order within a month. Returns the stored counts with date and labels.
    """
    if Store.at(spark, root).exists():
        raise StoreExistsError(f"a store already exists at {root}")
    backup = read_backup(spark, path)
    named = backup.lines.groupBy("region").agg(F.min("position").alias("first"))
    areas = with_position(named, ["first"], "region_id").select((F.col("region_id") + 1).alias("region_id"), "region")
    bands = spark.createDataFrame(list(enumerate(backup.bands, start=1)), "price_range_id long, upper_limit string")
    store = seed_store(spark, root, areas, bands)
    backup.quarantined.write.parquet(f"{store.root}/_quarantine")

    cells = backup.lines.select("position", "month", "region", F.posexplode("counts").alias("band", "count")).where("count <> ''")
    counts = cells.groupBy("month", "region", (F.col("band") + 1).cast("long").alias("price_range_id")).agg(
        F.min("position").alias("position"), F.min_by(F.col("count").cast("long"), "position").alias("rental_count"))
    counts = materialize(counts.join(store.areas, "region").select(
        F.col("month").alias("obs_date"), "region_id", "region", "price_range_id", "rental_count",
        (F.col("position") * len(backup.bands) + F.col("price_range_id")).alias("capture_id")), "backup-counts")
    changes.register_days(store, counts.select(day_text("obs_date").alias("run_date")))
    changes.append_counts(store, counts)
    return counts.join(store.bands, "price_range_id").select("obs_date", "region", F.col("upper_limit").alias("band"), "rental_count")
