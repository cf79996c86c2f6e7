"""Star join of the count table to its three dimensions.

Dimension tables are small next to the counts, so Spark's planner broadcasts them from its size
estimate (``spark.sql.autoBroadcastJoinThreshold``) and adaptive execution re-checks the real
size at run time; an area list that outgrows the threshold falls back to a shuffle join on its
own. No broadcast is forced here, because area lists grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countstar.functions.dates import month_label, month_start, parse_day

KEY = ["date_id", "region_id", "price_range_id"]

#: DuckDB form of the star rows, shared by the reference SQL of the report jobs.
STAR_SQL = """
WITH star AS (
  SELECT c.count_id, c.date_id, CAST(d.obs_date AS DATE) AS obs_date, c.region_id, a.region,
         c.price_range_id, b.upper_limit AS band, c.rental_count
  FROM listing_counts c
  JOIN obs_dates d ON c.date_id = d.date_id
  JOIN areas a ON c.region_id = a.region_id
  JOIN price_bands b ON c.price_range_id = b.price_range_id
)
"""

#: DuckDB form of the star rows with one row per key, the one with the smallest count_id.
FIRST_STAR_SQL = """
WITH first AS (
  SELECT date_id, region_id, price_range_id, min(count_id) AS count_id,
         arg_min(rental_count, count_id) AS rental_count
  FROM listing_counts GROUP BY date_id, region_id, price_range_id
), star AS (
  SELECT f.count_id, f.date_id, CAST(d.obs_date AS DATE) AS obs_date, f.region_id, a.region,
         f.price_range_id, b.upper_limit AS band, f.rental_count
  FROM first f
  JOIN obs_dates d ON f.date_id = d.date_id
  JOIN areas a ON f.region_id = a.region_id
  JOIN price_bands b ON f.price_range_id = b.price_range_id
)
"""


def days(dates: DataFrame) -> DataFrame:
    """The day dimension with its text day parsed to a DATE."""
    return dates.select("date_id", parse_day("obs_date").alias("obs_date"))


def star_rows(counts: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Every count row whose three ids match a dimension row, with day, area and band labels.

    Rows with a dangling id drop out (inner joins); a key stored twice stays as two rows.
    """
    return (
        counts.join(days(dates), "date_id")
        .join(areas.select("region_id", "region"), "region_id")
        .join(bands.select("price_range_id", F.col("upper_limit").alias("band")), "price_range_id")
        .select("count_id", "date_id", "obs_date", "region_id", "region", "price_range_id", "band",
                "rental_count")
    )


def first_counts(counts: DataFrame) -> DataFrame:
    """One count row per (date_id, region_id, price_range_id): the first stored, smallest count_id.

    A hash aggregate with a map-side partial, so a key repeated many times is combined before
    the shuffle.
    """
    return counts.groupBy(*KEY).agg(
        F.min("count_id").alias("count_id"),
        F.min_by("rental_count", "count_id").alias("rental_count"),
    )


def first_star_rows(counts: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Star rows with one row per key (the smallest count_id), for per-day series work.

    Deduplicating on the three ids before the dimension joins keeps the shuffle narrow.
    """
    return star_rows(first_counts(counts), dates, areas, bands)


def with_month(star: DataFrame) -> DataFrame:
    """Add the calendar month (first day) and its MM/YY label."""
    return star.withColumn("month", month_start("obs_date")).withColumn("period", month_label("month"))
