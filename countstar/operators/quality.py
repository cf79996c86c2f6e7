"""Data-quality checks and maintenance of the store.

Checks read the store as it is and report problems without changing it: dangling ids,
repeated keys, bands out of order, stopped runs, gaps in collection, days registered late,
collector labels that do not match, and catalog problems. Maintenance jobs (deduplication,
band and area registration) write new rows or a new table version and never renumber or
delete what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countstar.functions.dates import parse_day
from countstar.functions.text import folded_label
from countstar.operators.ingest import area_ids, band_ids, rebuild_from_archive, target_grid
from countstar.operators.ordering import with_position
from countstar.operators.star import KEY, first_counts, first_star_rows

#: Price ceilings from narrowest to widest; a wider ceiling should never show fewer listings.
CEILING_ORDER = ("Max 1500", "Max 2200", "Max 3000", "Any")


# -- archive -----------------------------------------------------------------------------------------------

def archive_audit(archived: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame,
                  counts: DataFrame) -> DataFrame:
    """Archived pages that do not agree with the store, one row per page with its ``issue``.

    Every archived page (obs_date, file_name, html) is matched back to its target by file
    name and its count parsed as at ingest, then compared with the stored rows of the same
    day and target. Issues, in order of precedence:

    * ``unmatched_name``: the file name fits no single (area, band) pair;
    * ``unparsed``: the page text holds no plain integer count;
    * ``unknown_day``: the run day is not in the day table;
    * ``not_stored``: no count row exists for that day and target;
    * ``differs``: a stored row for that day and target holds another count.

    The stored side is reduced to one row per key (rows, smallest and largest count) before
    the join, so repeated keys never multiply pages and the shuffle carries one row per key.
    """
    pages = rebuild_from_archive(archived, areas, bands)
    days = dates.groupBy("obs_date").agg(F.min("date_id").alias("date_id"))
    stored = counts.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.min("rental_count").alias("stored_min"),
        F.max("rental_count").alias("stored_max"),
    )
    joined = (
        pages.withColumn("day_text", F.date_format("obs_date", "yyyy-MM-dd"))
        .join(days.withColumnRenamed("obs_date", "day_text"), "day_text", "left")
        .join(stored, list(KEY), "left")
    )
    page_count = F.col("rental_count")
    issue = (
        F.when(F.col("region_id").isNull() | F.col("price_range_id").isNull(), F.lit("unmatched_name"))
        .when(page_count.isNull(), F.lit("unparsed"))
        .when(F.col("date_id").isNull(), F.lit("unknown_day"))
        .when(F.col("stored_rows").isNull(), F.lit("not_stored"))
        .when((F.col("stored_min") != page_count) | (F.col("stored_max") != page_count), F.lit("differs"))
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "obs_date", "file_name", "date_id", "region_id", "price_range_id",
        page_count.alias("page_count"), "stored_min", "stored_max",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "issue",
    )


# -- counts ------------------------------------------------------------------------------------------

def orphan_counts(counts: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Count rows with a day, area or band id missing from its dimension, and which is missing."""
    have_date = dates.select("date_id").distinct().withColumn("_d", F.lit(True))
    have_area = areas.select("region_id").distinct().withColumn("_a", F.lit(True))
    have_band = bands.select("price_range_id").distinct().withColumn("_b", F.lit(True))
    flagged = (
        counts.join(have_date, "date_id", "left")
        .join(have_area, "region_id", "left")
        .join(have_band, "price_range_id", "left")
        .select(
            "count_id", "date_id", "region_id", "price_range_id",
            F.col("_d").isNull().alias("missing_date"),
            F.col("_a").isNull().alias("missing_area"),
            F.col("_b").isNull().alias("missing_band"),
        )
    )
    return flagged.where(F.col("missing_date") | F.col("missing_area") | F.col("missing_band"))


ORPHAN_COUNTS_SQL = """
SELECT c.count_id, c.date_id, c.region_id, c.price_range_id,
       c.date_id NOT IN (SELECT date_id FROM obs_dates) AS missing_date,
       c.region_id NOT IN (SELECT region_id FROM areas) AS missing_area,
       c.price_range_id NOT IN (SELECT price_range_id FROM price_bands) AS missing_band
FROM listing_counts c
WHERE c.date_id NOT IN (SELECT date_id FROM obs_dates)
   OR c.region_id NOT IN (SELECT region_id FROM areas)
   OR c.price_range_id NOT IN (SELECT price_range_id FROM price_bands)
"""


def duplicate_keys(counts: DataFrame) -> DataFrame:
    """Keys stored more than once, whether their counts agree, and the first stored count."""
    groups = counts.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rental_count").alias("n_counts"),
        F.min("count_id").alias("first_count_id"),
        F.min_by("rental_count", "count_id").alias("kept_count"),
    )
    return groups.where(F.col("n_rows") > 1).select(
        *KEY, "n_rows", "n_counts", (F.col("n_counts") > 1).alias("conflict"), "first_count_id", "kept_count"
    )


DUPLICATE_KEYS_SQL = """
SELECT date_id, region_id, price_range_id, count(*) AS n_rows, count(DISTINCT rental_count) AS n_counts,
       count(DISTINCT rental_count) > 1 AS conflict, min(count_id) AS first_count_id,
       arg_min(rental_count, count_id) AS kept_count
FROM listing_counts GROUP BY date_id, region_id, price_range_id HAVING count(*) > 1
"""


def fact_dedup(counts: DataFrame) -> DataFrame:
    """The count table with one row per key, the first stored (smallest count_id), unchanged."""
    return first_counts(counts).select("count_id", *KEY, "rental_count")


FACT_DEDUP_SQL = """
SELECT min(count_id) AS count_id, date_id, region_id, price_range_id,
       arg_min(rental_count, count_id) AS rental_count
FROM listing_counts GROUP BY date_id, region_id, price_range_id
"""


def count_diff(before: DataFrame, after: DataFrame, dates: DataFrame) -> DataFrame:
    """(day, area, band, count) combinations whose number of rows differs between two tables."""
    combo = ["date_id", "region_id", "price_range_id", "rental_count"]
    signed = before.select(*combo, F.lit(-1).alias("n")).unionByName(after.select(*combo, F.lit(1).alias("n")))
    delta = signed.groupBy(*combo).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    days = dates.select("date_id", parse_day("obs_date").alias("obs_date"))
    return delta.join(days, "date_id", "left").select(
        "obs_date", "region_id", "price_range_id", "rental_count",
        F.when(F.col("n") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


# -- pages and runs -------------------------------------------------------------------------------------

def band_order_check(counts: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Page days where a wider ceiling shows fewer listings than a narrower one.

    Each (day, area) holds at most one row per band, so the self-join pairs a bounded handful
    of rows per key, and only pairs ordered narrow -> wide are formed.
    """
    rank = F.array_position(F.array(*[F.lit(b) for b in CEILING_ORDER]), F.col("band"))
    star = first_star_rows(counts, dates, areas, bands).withColumn("rank", rank).where(F.col("rank") > 0)
    narrow = star.select("date_id", "region_id", "obs_date", F.col("band").alias("narrow_band"),
                         F.col("rank").alias("n_rank"), F.col("rental_count").alias("narrow_count"))
    wide = star.select("date_id", "region_id", F.col("band").alias("wide_band"),
                       F.col("rank").alias("w_rank"), F.col("rental_count").alias("wide_count"))
    pairs = narrow.join(wide, ["date_id", "region_id"]).where(
        (F.col("w_rank") > F.col("n_rank")) & (F.col("wide_count") < F.col("narrow_count"))
    )
    return pairs.select("date_id", "region_id", "obs_date", "narrow_band", "wide_band", "narrow_count", "wide_count")


def band_ceiling_repair(counts: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Proposed counts for every ceiling band of each page day flagged by :func:`band_order_check`.

    A band's proposal is interpolated, by day distance, between its nearest earlier and later
    counts on page days of the same area that are in order; with one neighbour only, that
    neighbour's count is proposed; with none, the proposal is null. ``in_order`` tells whether
    the page day's counts would be in ceiling order with the proposals taken (a band without a
    proposal keeps its stored count).

    Neighbours come from one window per (area, band) series ordered by day, whose size is set
    by the calendar; the order check per page day is over its handful of bands.
    """
    rank = F.array_position(F.array(*[F.lit(b) for b in CEILING_ORDER]), F.col("band"))
    star = first_star_rows(counts, dates, areas, bands).withColumn("rank", rank).where(F.col("rank") > 0)
    flagged = (band_order_check(counts, dates, areas, bands).select("date_id", "region_id").distinct()
               .withColumn("flagged", F.lit(True)))
    marked = star.join(flagged, ["date_id", "region_id"], "left").withColumn(
        "flagged", F.coalesce("flagged", F.lit(False)))

    series_w = Window.partitionBy("region_id", "price_range_id").orderBy("obs_date", "date_id")
    before = series_w.rowsBetween(Window.unboundedPreceding, -1)
    after = series_w.rowsBetween(1, Window.unboundedFollowing)
    clean_count = F.when(~F.col("flagged"), F.col("rental_count"))
    clean_day = F.when(~F.col("flagged"), F.col("obs_date"))
    near = marked.select(
        "*",
        F.last(clean_count, ignorenulls=True).over(before).alias("prev_count"),
        F.last(clean_day, ignorenulls=True).over(before).alias("prev_day"),
        F.first(clean_count, ignorenulls=True).over(after).alias("next_count"),
        F.first(clean_day, ignorenulls=True).over(after).alias("next_day"),
    ).where(F.col("flagged"))

    span = F.datediff("next_day", "prev_day")
    step = F.datediff("obs_date", "prev_day")
    interpolated = F.when(span > 0, F.round(
        F.col("prev_count") + (F.col("next_count") - F.col("prev_count")) * step / span
    ).cast("long")).otherwise(F.col("prev_count"))
    proposed = (
        F.when(F.col("prev_count").isNotNull() & F.col("next_count").isNotNull(), interpolated)
        .otherwise(F.coalesce("prev_count", "next_count"))
    )
    near = near.withColumn("proposed_count", proposed)

    page_w = Window.partitionBy("date_id", "region_id")
    ranked = F.array_sort(F.collect_list(
        F.struct(F.col("rank"), F.coalesce("proposed_count", "rental_count").alias("v"))).over(page_w))
    in_order = F.when(F.size("ranked") < 2, F.lit(True)).otherwise(
        F.expr("forall(sequence(1, size(ranked) - 1), i -> ranked[i].v >= ranked[i - 1].v)"))
    return near.withColumn("ranked", ranked).select(
        "date_id", "region_id", "obs_date", "region", "price_range_id", "band",
        F.col("rental_count").alias("stored_count"), "proposed_count", "prev_day", "next_day",
        in_order.alias("in_order"),
    )


def missing_bands(counts: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame,
                  catalog: DataFrame) -> DataFrame:
    """Catalog bands with no stored count on a day the area was collected (stopped runs).

    The stored bands of a run (a day and area) are gathered in one row, and the expected bands are
    checked against it, so stored keys are not joined with themselves. Only ids are shuffled; they
    are gathered after the shuffle, as partial lists would take more room in it.
    """
    run = ["date_id", "region_id"]
    stored = first_star_rows(counts, dates, areas, bands).select(*KEY).repartition(*run)
    runs = stored.groupBy(*run).agg(F.collect_set("price_range_id").alias("stored"))
    expected = (
        target_grid(catalog).where(F.col("url").isNotNull()).select("region", "band").distinct()
        .join(bands.select("price_range_id", F.col("upper_limit").alias("band")), "band")
        .join(areas.select("region_id", "region").distinct(), "region")
    )
    is_stored = F.coalesce(F.array_contains("stored", F.col("price_range_id")), F.lit(False))
    return (
        runs.join(expected, "region_id").where(~is_stored)
        .join(dates.select("date_id", parse_day("obs_date").alias("obs_date")).distinct(), "date_id")
        .select("date_id", "region_id", "obs_date", "price_range_id", "band")
    )


def day_numbers(dates: DataFrame) -> DataFrame:
    """Collection days numbered 1.. in date order (not id order).

    The day table holds one row per calendar day collected, a size set by the calendar, so
    the numbering window runs over a few thousand rows at most.
    """
    days = dates.select("date_id", parse_day("obs_date").alias("obs_date"))
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("obs_date", "date_id")))


def coverage_gaps(counts: DataFrame, dates: DataFrame, areas: DataFrame) -> DataFrame:
    """Runs of collection days on which an area, tracked before and after, was not collected.

    Each area's observed days are numbered in date order; a jump of more than one between
    consecutive observed days is a gap. The per-area series holds at most one row per
    collection day, so the window per area is bounded by the calendar.
    """
    numbered = day_numbers(dates)
    observed = (
        counts.select("date_id", "region_id").distinct()
        .join(areas.select("region_id").distinct(), "region_id", "left_semi")
        .join(numbered.select("date_id", "day_no"), "date_id")
        .select("region_id", "day_no").distinct()
    )
    series = Window.partitionBy("region_id").orderBy("day_no")
    jumps = observed.withColumn("prev_no", F.lag("day_no").over(series)).where(
        F.col("day_no") - F.col("prev_no") > 1
    )
    by_no = numbered.select("day_no", "obs_date")
    return (
        jumps.join(by_no.withColumnRenamed("day_no", "start_no").withColumnRenamed("obs_date", "gap_start"),
                   F.col("start_no") == F.col("prev_no") + 1)
        .join(by_no.withColumnRenamed("day_no", "end_no").withColumnRenamed("obs_date", "gap_end"),
              F.col("end_no") == F.col("day_no") - 1)
        .select("region_id", "gap_start", "gap_end",
                (F.col("day_no") - F.col("prev_no") - 1).cast("long").alias("missed_days"))
    )


COVERAGE_GAPS_SQL = """
WITH days AS (
  SELECT date_id, CAST(obs_date AS DATE) AS obs_date, row_number() OVER (ORDER BY CAST(obs_date AS DATE), date_id) AS day_no
  FROM obs_dates
), obs AS (
  SELECT DISTINCT c.region_id, d.day_no FROM listing_counts c JOIN days d USING (date_id)
  WHERE c.region_id IN (SELECT region_id FROM areas)
), jumps AS (
  SELECT region_id, day_no, lag(day_no) OVER (PARTITION BY region_id ORDER BY day_no) AS prev_no FROM obs
)
SELECT j.region_id, s.obs_date AS gap_start, e.obs_date AS gap_end, CAST(j.day_no - j.prev_no - 1 AS BIGINT) AS missed_days
FROM jumps j JOIN days s ON s.day_no = j.prev_no + 1 JOIN days e ON e.day_no = j.day_no - 1
WHERE j.day_no - j.prev_no > 1
"""


def backfilled_dates(dates: DataFrame) -> DataFrame:
    """Days whose id is larger than that of some later day, with how many later days that is.

    A day is backfilled when its id exceeds the smallest id of all later days (a suffix
    minimum over the date-ordered day table, which the calendar bounds). Only those few days
    are then compared with the later days to count them.
    """
    days = dates.select("date_id", parse_day("obs_date").alias("obs_date"))
    after = Window.orderBy("obs_date", "date_id").rowsBetween(1, Window.unboundedFollowing)
    flagged = days.withColumn("later_min", F.min("date_id").over(after)).where(
        F.col("date_id") > F.col("later_min")
    ).select("date_id", "obs_date")
    later = days.select(F.col("date_id").alias("j_id"), F.col("obs_date").alias("j_date"))
    pairs = later.join(F.broadcast(flagged), (F.col("j_date") > F.col("obs_date")) & (F.col("j_id") < F.col("date_id")))
    return pairs.groupBy("date_id", "obs_date").agg(F.count(F.lit(1)).alias("later_days"))


BACKFILLED_DATES_SQL = """
WITH d AS (SELECT date_id, CAST(obs_date AS DATE) AS obs_date FROM obs_dates)
SELECT a.date_id, a.obs_date, count(*) AS later_days
FROM d a JOIN d b ON b.obs_date > a.obs_date AND b.date_id < a.date_id
GROUP BY a.date_id, a.obs_date
"""


# -- labels and catalog -------------------------------------------------------------------------------------

def label_repair(captures: DataFrame, areas: DataFrame) -> DataFrame:
    """Each collector area label with the stored area it names, exactly and after folding.

    Folding (NFC, case folding, trimmed and collapsed white space) runs in a pandas UDF on the
    distinct labels only, never per capture.
    """
    labels = captures.groupBy("region").agg(F.count_distinct("capture_id").alias("n_captures"))
    labels = labels.withColumn("folded", folded_label("region"))
    stored = areas.select("region_id", "region").withColumn("folded", folded_label("region"))
    by_fold = stored.groupBy("folded").agg(
        F.min("region_id").alias("folded_id"), F.count_distinct("region_id").alias("n_candidates")
    )
    return (
        labels.join(area_ids(areas).withColumnRenamed("region_id", "exact_id"), "region", "left")
        .join(by_fold, "folded", "left")
        .select("region", "n_captures", "exact_id", "folded_id",
                F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"))
    )


def catalog_check(catalog: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Every problem target of the catalog: unknown area or band, null URL, repeated or
    missing band; and stored areas without a catalog row."""
    links = target_grid(catalog)
    known_areas = areas.select("region").distinct()
    known_bands = bands.select(F.col("upper_limit").alias("band")).distinct()

    unknown_area = catalog.select("region").join(known_areas, "region", "left_anti").select(
        "region", F.lit("unknown_area").alias("problem"), F.lit(None).cast("string").alias("detail"))
    unknown_band = links.where(F.col("band").isNotNull()).join(known_bands, "band", "left_anti").select(
        "region", F.lit("unknown_band").alias("problem"), F.col("band").alias("detail"))
    null_url = links.where(F.col("url").isNull()).select(
        "region", F.lit("null_url").alias("problem"), F.col("band").alias("detail"))
    duplicate = links.groupBy("region", "band").count().where(F.col("count") > 1).select(
        "region", F.lit("duplicate_band").alias("problem"), F.col("band").alias("detail"))

    # pairing every catalog area with every band gives the existing links and the missing ones
    # that are asked for, so it grows with the input and the answer
    pairs = catalog.select("region").distinct().join(known_bands.where("band is not null"), how="cross")
    missing = pairs.join(links.select("region", "band").distinct(), ["region", "band"], "left_anti").select(
        "region", F.lit("missing_band").alias("problem"), F.col("band").alias("detail"))
    not_in_catalog = known_areas.join(catalog.select("region"), "region", "left_anti").select(
        "region", F.lit("not_in_catalog").alias("problem"), F.lit(None).cast("string").alias("detail"))
    out = unknown_area
    for part in (unknown_band, null_url, duplicate, missing, not_in_catalog):
        out = out.unionByName(part)
    return out.distinct()


def band_register(bands: DataFrame, catalog: DataFrame) -> DataFrame:
    """The band table with each new catalog band label added under a fresh id.

    Stored rows keep their ids (``is_new`` false); each distinct non-null catalog band that
    equals no stored label gets an id above every stored id. New labels are few, so they are
    numbered in one small window.
    """
    new = (
        target_grid(catalog).where(F.col("band").isNotNull()).select(F.col("band").alias("upper_limit")).distinct()
        .join(bands.select("upper_limit"), "upper_limit", "left_anti")
    )
    top = bands.agg(F.coalesce(F.max("price_range_id"), F.lit(0))).first()[0]
    numbered = new.withColumn("n", F.row_number().over(Window.orderBy("upper_limit")))
    added = numbered.select(
        (F.lit(top) + F.col("n")).cast("long").alias("price_range_id"), "upper_limit", F.lit(True).alias("is_new"))
    return bands.select("price_range_id", "upper_limit", F.lit(False).alias("is_new")).unionByName(added)


def area_register(areas: DataFrame, catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """The area table with each new catalog area label added under a fresh id.

    New ids start above every stored area id and every area id a count row refers to, so a
    dangling reference can never be captured by a new area. Numbering is distributed, since
    a first registration may bring a whole catalog of areas.
    """
    new = catalog.select("region").distinct().join(areas.select("region"), "region", "left_anti")
    ids = areas.select("region_id").unionByName(counts.select("region_id"))
    top = ids.agg(F.coalesce(F.max("region_id"), F.lit(0))).first()[0]
    numbered = with_position(new, ["region"])
    added = numbered.select(
        (F.lit(top) + 1 + F.col("position")).cast("long").alias("region_id"), "region", F.lit(True).alias("is_new"))
    return areas.select("region_id", "region", F.lit(False).alias("is_new")).unionByName(added)


BAND_ORDER_CHECK_SQL = """
WITH first AS (
  SELECT date_id, region_id, price_range_id, arg_min(rental_count, count_id) AS rental_count
  FROM listing_counts GROUP BY ALL
), star AS (
  SELECT f.date_id, f.region_id, CAST(d.obs_date AS DATE) AS obs_date, b.upper_limit AS band, f.rental_count,
         list_position(['Max 1500', 'Max 2200', 'Max 3000', 'Any'], b.upper_limit) AS rank
  FROM first f JOIN obs_dates d USING (date_id) JOIN areas a USING (region_id) JOIN price_bands b USING (price_range_id)
)
SELECT n.date_id, n.region_id, n.obs_date, n.band AS narrow_band, w.band AS wide_band,
       n.rental_count AS narrow_count, w.rental_count AS wide_count
FROM star n JOIN star w ON n.date_id = w.date_id AND n.region_id = w.region_id
WHERE n.rank > 0 AND w.rank > n.rank AND w.rental_count < n.rental_count
"""

MISSING_BANDS_SQL = """
WITH star AS (
  SELECT DISTINCT c.date_id, c.region_id, c.price_range_id, CAST(d.obs_date AS DATE) AS obs_date, a.region
  FROM listing_counts c JOIN obs_dates d USING (date_id) JOIN areas a USING (region_id)
  JOIN price_bands b USING (price_range_id)
), runs AS (SELECT DISTINCT date_id, region_id, obs_date, region FROM star),
expected AS (
  SELECT DISTINCT t.region, b.price_range_id, b.upper_limit AS band
  FROM (SELECT region, unnest(links) AS l FROM target_catalog) t JOIN price_bands b ON b.upper_limit = t.l.band
  WHERE t.l.url IS NOT NULL
)
SELECT r.date_id, r.region_id, r.obs_date, e.price_range_id, e.band
FROM runs r JOIN expected e USING (region)
WHERE NOT EXISTS (SELECT 1 FROM star s WHERE s.date_id = r.date_id AND s.region_id = r.region_id
                  AND s.price_range_id = e.price_range_id)
"""

CATALOG_CHECK_SQL = """
WITH links AS (SELECT region, l.band AS band, l.url AS url FROM (SELECT region, unnest(links) AS l FROM target_catalog)),
problems AS (
  SELECT region, 'unknown_area' AS problem, CAST(NULL AS VARCHAR) AS detail FROM target_catalog
  WHERE region NOT IN (SELECT region FROM areas)
  UNION ALL SELECT region, 'unknown_band', band FROM links
  WHERE band IS NOT NULL AND band NOT IN (SELECT upper_limit FROM price_bands)
  UNION ALL SELECT region, 'null_url', band FROM links WHERE url IS NULL
  UNION ALL SELECT region, 'duplicate_band', band FROM links GROUP BY region, band HAVING count(*) > 1
  UNION ALL SELECT c.region, 'missing_band', b.upper_limit FROM target_catalog c CROSS JOIN price_bands b
  WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.region = c.region AND l.band = b.upper_limit)
  UNION ALL SELECT DISTINCT region, 'not_in_catalog', NULL FROM areas WHERE region NOT IN (SELECT region FROM target_catalog)
)
SELECT DISTINCT region, problem, detail FROM problems
"""
