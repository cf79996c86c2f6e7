"""Captured result pages: the ingest input.

Pages land as rows of a Parquet table (one row per fetch, repeated deliveries repeat the row)
or, as the collector's archive keeps them, as loose ``<region>_<band>.html`` files in one
folder per run day. Both read into the same ``captures`` shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countstar import schemas
from countstar.functions.dates import parse_day
from countstar.operators.names import match_file_names
from countstar.sources.store import read_table

CAPTURE_COLUMNS = ["capture_id", "obs_date", "region", "band", "url", "status_code", "html"]


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Landed captures with their declared schema, all columns as landed."""
    return read_table(spark, path, schemas.PAGE_CAPTURES, "page_captures")


def page_scan(captures: DataFrame) -> DataFrame:
    """Captures as the ingest reads them: run day as a DATE, every landed row kept."""
    return captures.select(
        "capture_id", parse_day("run_date").alias("obs_date"), "region", "band", "url", "status_code", "html"
    )


def read_loose_pages(spark: SparkSession, root: str, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Loose page files ``<root>/<YYYY-MM-DD>/<region>_<band>.html`` as captures.

    File names lose information (spaces and the separator both become ``_``), so a name is
    matched against the names of every (area, band) pair rather than split; a name that fits
    no single pair keeps null labels. Status and URL are not saved with a file: status is
    taken as 200 and the URL is null. The capture id is a hash of the file path.
    """
    files = (
        spark.read.option("wholetext", "true").option("recursiveFileLookup", "false")
        .text(f"{root.rstrip('/')}/*/*.html")
        .select(F.col("value").alias("html"), F.col("_metadata.file_path").alias("path"))
    )
    files = files.select(
        "html", "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.to_date(F.element_at(F.split("path", "/"), -2), "yyyy-MM-dd").alias("obs_date"),
    )
    names = match_file_names(files, areas, bands).select("file_name", "region", "band")
    return files.join(names, "file_name", "left").select(
        F.xxhash64("path").alias("capture_id"), "obs_date", "region", "band",
        F.lit(None).cast("string").alias("url"), F.lit(200).alias("status_code"), "html",
    )
