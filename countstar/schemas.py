"""Declared schemas of the store tables and of captured pages.

Tables are always read with these schemas, never inferred, so a schema drift in a file fails
loudly instead of changing a report silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

OBS_DATES = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("obs_date", T.StringType()),
])

AREAS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region", T.StringType()),
])

PRICE_BANDS = T.StructType([
    T.StructField("price_range_id", T.LongType()),
    T.StructField("upper_limit", T.StringType()),
])

LISTING_COUNTS = T.StructType([
    T.StructField("count_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("price_range_id", T.LongType()),
    T.StructField("rental_count", T.LongType()),
])

LINK = T.StructType([
    T.StructField("band", T.StringType()),
    T.StructField("url", T.StringType()),
])

TARGET_CATALOG = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("links", T.ArrayType(LINK)),
])

PAGE_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("band", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

#: The four tables that make up a count store, with their schemas.
STORE_TABLES = {
    "obs_dates": OBS_DATES,
    "areas": AREAS,
    "price_bands": PRICE_BANDS,
    "listing_counts": LISTING_COUNTS,
}

#: Every table a job may read from a tables folder.
ALL_TABLES = dict(STORE_TABLES, target_catalog=TARGET_CATALOG, page_captures=PAGE_CAPTURES)
