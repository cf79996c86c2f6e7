"""Ingest steps: targets, key resolution, status gate, page counts and capture outcomes.

A batch of captures is classified in one plan. Every distinct capture gets the first outcome
that holds, in this order:

``unknown_key``  its area or band label matches no stored label exactly;
``stored``       the store already holds a count for that day, area and band;
``bad_status``   no response, or an HTTP status above 400 (400 itself passes);
``no_element``   the page has no results element;
``bad_count``    the element's text is not a plain integer;
``loaded``       the earliest fetch of its (day, area, band) among the rest; or
``superseded``   a later fetch of a target that another capture loads.

Scale notes. Captures are deduplicated on their small columns, with the page text dropped,
so ``html`` is never shuffled for classification. Only captures that survive the key, store
and status checks have their pages parsed: their ids are semi-joined back to the landed
rows, which adaptive execution broadcasts when the id set is small. The store check looks
up only the batch's own keys, so the count table is scanned but not shuffled when the batch
is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countstar.functions.dates import day_text, parse_day
from countstar.functions.page_text import results_text
from countstar.functions.text import archive_name, parse_count
from countstar.operators.star import KEY
from countstar.session import materialize

#: Outcomes that reject a capture, in the order they are tested.
REJECT_REASONS = ("unknown_key", "bad_status", "no_element", "bad_count")
#: Every outcome a capture can get.
OUTCOMES = ("unknown_key", "stored", "bad_status", "no_element", "bad_count", "loaded", "superseded")
#: Largest HTTP status that still counts as a delivered page.
MAX_OK_STATUS = 400


def status_ok(status) -> "F.Column":
    """True when a fetch returned a page: status present and at most 400."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (s <= F.lit(MAX_OK_STATUS))


def pair_key(a, b) -> "F.Column":
    """One sortable number for a pair of longs (a first, then b), for hash-aggregate min_by/max_by."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.cast("decimal(38,0)") * F.lit(str(10**20)).cast("decimal(38,0)") + (
        b.cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")
    )


# -- catalog and labels ----------------------------------------------------------------------------

def target_grid(catalog: DataFrame) -> DataFrame:
    """One row per catalog link: region, band and url (null urls kept; empty lists give no row)."""
    return catalog.select("region", F.explode("links").alias("link")).select(
        "region", F.col("link.band").alias("band"), F.col("link.url").alias("url")
    )


def area_ids(areas: DataFrame) -> DataFrame:
    """Exact area label -> smallest region_id carrying it."""
    return areas.groupBy("region").agg(F.min("region_id").alias("region_id"))


def band_ids(bands: DataFrame) -> DataFrame:
    """Exact band label -> smallest price_range_id carrying it."""
    return bands.groupBy(F.col("upper_limit").alias("band")).agg(F.min("price_range_id").alias("price_range_id"))


def day_ids(dates: DataFrame) -> DataFrame:
    """Stored day text -> its date_id (smallest, should a day repeat)."""
    return dates.groupBy(F.col("obs_date").alias("run_date")).agg(F.min("date_id").alias("date_id"))


def key_lookup(captures: DataFrame, areas: DataFrame) -> DataFrame:
    """Each distinct capture area label with the id of the stored area it names, or null."""
    return captures.select("region").distinct().join(area_ids(areas), "region", "left")


# -- per-capture columns ---------------------------------------------------------------------------

def distinct_captures(captures: DataFrame, with_html: bool = False) -> DataFrame:
    """One row per capture_id. Repeated deliveries are identical, so any copy will do.

    Without ``with_html`` the page text is dropped first, so deduplication never shuffles it.
    """
    cols = [c for c in captures.columns if with_html or c != "html"]
    return captures.select(*cols).dropDuplicates(["capture_id"])


def status_gate(captures: DataFrame) -> DataFrame:
    """Accept or reject each distinct capture by its HTTP status (400 passes, 401 does not)."""
    return distinct_captures(captures).select(
        "capture_id", "status_code", F.coalesce(status_ok("status_code"), F.lit(False)).alias("accepted")
    )


def run_date_stamp(captures: DataFrame) -> DataFrame:
    """Each distinct capture stamped with its run day, as a DATE and as text; no clock is read."""
    return distinct_captures(captures).select(
        "capture_id", parse_day("run_date").alias("obs_date"), day_text(parse_day("run_date")).alias("obs_text")
    )


def archive_names(captures: DataFrame) -> DataFrame:
    """Each distinct (region, band) of the captures with its archive file name."""
    return captures.select("region", "band").distinct().withColumn("file_name", archive_name("region", "band"))


def element_texts(captures: DataFrame) -> DataFrame:
    """Results-element text per distinct capture_id (null when missing or html is null).

    Pages are parsed where they were read, before deduplication, so only the short text
    crosses the shuffle; repeated deliveries (a small share) are parsed more than once.
    """
    texts = captures.select("capture_id", results_text("html").alias("results_text"))
    return texts.dropDuplicates(["capture_id"])


def parsed_counts(captures: DataFrame) -> DataFrame:
    """Listing count per distinct capture that has a results element (null if not an integer)."""
    return (
        element_texts(captures).where(F.col("results_text").isNotNull())
        .select("capture_id", parse_count("results_text").alias("listing_count"))
    )


def page_counts(captures: DataFrame) -> DataFrame:
    """Count of every distinct accepted capture, with its target and whether the element exists."""
    accepted = captures.where(status_ok("status_code"))
    texts = accepted.select(
        "capture_id", parse_day("run_date").alias("obs_date"), "region", "band",
        results_text("html").alias("results_text"),
    ).dropDuplicates(["capture_id"])
    return texts.select(
        "capture_id", "obs_date", "region", "band",
        F.col("results_text").isNotNull().alias("has_element"),
        parse_count("results_text").alias("listing_count"),
    )


# -- resolution --------------------------------------------------------------------------------------

def resolve(captures: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Distinct captures (page text dropped) with date_id, region_id and price_range_id.

    date_id is null for a run day not yet registered; region_id and price_range_id are null
    for labels that match no stored label exactly.
    """
    meta = distinct_captures(captures)
    return (
        meta.join(day_ids(dates), "run_date", "left")
        .join(area_ids(areas), "region", "left")
        .join(band_ids(bands), "band", "left")
        .withColumn("obs_date", parse_day("run_date"))
    )


def resolve_keys(captures: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Store ids of each distinct capture; resolved when both area and band are found."""
    r = resolve(captures, dates, areas, bands)
    return r.select(
        "capture_id", "date_id", "region_id", "price_range_id",
        (F.col("region_id").isNotNull() & F.col("price_range_id").isNotNull()).alias("resolved"),
    )


def stored_keys(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """The distinct keys among ``keys`` that the count table already holds."""
    wanted = keys.select(*KEY).where(F.col("date_id").isNotNull()).distinct()
    return counts.select(*KEY).join(wanted, KEY, "left_semi").distinct().withColumn("stored", F.lit(True))


def pending_targets(catalog: DataFrame, areas: DataFrame, bands: DataFrame, dates: DataFrame,
                    counts: DataFrame, run_day: str) -> DataFrame:
    """Catalog targets that still need a page for ``run_day`` (YYYY-MM-DD).

    Entries whose labels do not resolve are left out; for a day not yet registered nothing is
    stored, so every resolvable entry is pending.
    """
    grid = target_grid(catalog).join(area_ids(areas), "region").join(band_ids(bands), "band")
    day = day_ids(dates).where(F.col("run_date") == F.lit(run_day)).select("date_id")
    have = counts.join(day, "date_id", "left_semi").select("region_id", "price_range_id").distinct()
    return grid.join(have, ["region_id", "price_range_id"], "left_anti").select("region", "band", "url")


# -- classification ------------------------------------------------------------------------------------

def screen(captures: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame,
           counts: DataFrame) -> DataFrame:
    """Distinct captures with their ids, whether the key is stored, and the early outcome
    (unknown_key, stored or bad_status; null when the page still has to be read).

    The result is one small row per capture and feeds both the archive and the
    classification, so it is written once as a table under ``spark.checkpoint.dir`` instead
    of being recomputed by every consumer.
    """
    r = resolve(captures, dates, areas, bands)
    r = r.join(stored_keys(r, counts), KEY, "left")
    unresolved = F.col("region_id").isNull() | F.col("price_range_id").isNull()
    early = (
        F.when(unresolved, F.lit("unknown_key"))
        .when(F.col("stored"), F.lit("stored"))
        .when(~F.coalesce(status_ok("status_code"), F.lit(False)), F.lit("bad_status"))
    )
    return materialize(r.withColumn("early", early), "screen")


def classify(captures: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame,
             counts: DataFrame, order: str = "fetched", screened: DataFrame | None = None,
             pages: DataFrame | None = None) -> DataFrame:
    """Outcome of every distinct capture of a batch (see the module docstring).

    ``order`` picks the winner among competing pages of one target: ``"fetched"`` loads the
    earliest fetch (batch ingest), ``"landed"`` the first to land (stream ingest). Ties go to
    the smallest capture_id. Returns capture_id, obs_date, region, band, date_id, region_id,
    price_range_id, outcome, rental_count, plus fetched_at and received_at. ``screened`` is the
    output of :func:`screen` and ``pages`` that of :func:`read_pages` when the caller already
    has them.
    """
    r = screened if screened is not None else screen(captures, dates, areas, bands, counts)
    if pages is not None:
        texts = pages.select("capture_id", "results_text")
    else:
        to_parse = r.where(F.col("early").isNull()).select("capture_id")
        texts = materialize(element_texts(captures.join(to_parse, "capture_id", "left_semi")), "texts")
    r = r.join(texts, "capture_id", "left").withColumn("parsed", parse_count("results_text"))

    gated = r.withColumn(
        "gate",
        F.when(F.col("early").isNotNull(), F.col("early"))
        .when(F.col("results_text").isNull(), F.lit("no_element"))
        .when(F.col("parsed").isNull(), F.lit("bad_count")),
    )
    rank_time = F.unix_micros("fetched_at" if order == "fetched" else "received_at")
    target = ["obs_date", "region_id", "price_range_id"]
    winners = (
        gated.where(F.col("gate").isNull())
        .groupBy(*target)
        .agg(F.min_by("capture_id", pair_key(rank_time, F.col("capture_id"))).alias("winner"))
    )
    out = gated.join(winners, target, "left").withColumn(
        "outcome",
        F.when(F.col("gate").isNotNull(), F.col("gate"))
        .when(F.col("capture_id") == F.col("winner"), F.lit("loaded"))
        .otherwise(F.lit("superseded")),
    )
    resolved = F.col("region_id").isNotNull() & F.col("price_range_id").isNotNull()
    return out.select(
        "capture_id", "obs_date", "region", "band", "date_id",
        F.when(resolved, F.col("region_id")).alias("region_id"),
        F.when(resolved, F.col("price_range_id")).alias("price_range_id"),
        "outcome",
        F.when(F.col("outcome").isin("loaded", "superseded"), F.col("parsed")).alias("rental_count"),
        "fetched_at", "received_at",
    )


def outcome_rows(classified: DataFrame) -> DataFrame:
    """The per-capture outcome report: capture_id, outcome, region_id, price_range_id, rental_count."""
    return classified.select("capture_id", "outcome", "region_id", "price_range_id", "rental_count")


def reject_rows(classified: DataFrame) -> DataFrame:
    """Rejected captures with their reason, for the rejects table."""
    return classified.where(F.col("outcome").isin(*REJECT_REASONS)).select(
        "capture_id", "obs_date", "region", "band", F.col("outcome").alias("reason")
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Per run day and outcome: captures and distinct (region, band) targets among them."""
    return classified.groupBy(F.col("obs_date").alias("run_date"), "outcome").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("region", "band").alias("targets"),
    )


# -- page archive candidates -------------------------------------------------------------------------------

def archive_winners(screened: DataFrame) -> DataFrame:
    """Per (run day, file name), the capture to archive: the latest fetch among resolved,
    not-yet-stored, accepted captures (ties: largest capture_id). Small columns only."""
    ok = screened.where(F.col("early").isNull()).withColumn("file_name", archive_name("region", "band"))
    return ok.groupBy("obs_date", "file_name").agg(
        F.max_by("capture_id", pair_key(F.unix_micros("fetched_at"), F.col("capture_id"))).alias("capture_id")
    )


def archive_candidates(captures: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame,
                       counts: DataFrame, screened: DataFrame | None = None,
                       pages: DataFrame | None = None) -> DataFrame:
    """Pages to archive: one per (run day, file name), see :func:`archive_winners`, with its
    page text.

    The winner is chosen on small columns; only winning ids are joined back to fetch ``html``.
    With ``pages`` (from :func:`read_pages`) the winners' text is taken from there instead.
    """
    cols = ["obs_date", "file_name", "capture_id", "html", "fetched_at"]
    if pages is not None:
        return pages.where(F.col("file_name").isNotNull()).select(*cols)
    r = screened if screened is not None else screen(captures, dates, areas, bands, counts)
    winners = archive_winners(r)
    found = captures.select("capture_id", "html", "fetched_at").join(winners, "capture_id")
    return found.dropDuplicates(["capture_id"]).select(*cols)


def read_pages(captures: DataFrame, screened: DataFrame) -> DataFrame:
    """One pass over the page text of every capture still to be read (early outcome null):
    its results-element text, and for the archive winner of its (run day, file name) the
    page itself with the day and file name (null for the other captures).

    Archiving and parsing read the same pages, so one join brings the text across once and
    both take their part from the written result. The small screening table is broadcast when
    the planner finds it under the broadcast threshold; otherwise both sides shuffle on
    capture_id. Repeated deliveries are collapsed after parsing, so only one copy is kept.
    """
    to_read = screened.where(F.col("early").isNull()).select("capture_id").join(
        archive_winners(screened), "capture_id", "left")
    found = captures.select("capture_id", "html", "fetched_at").join(to_read, "capture_id")
    winner = F.col("file_name").isNotNull()
    parsed = found.select(
        "capture_id", results_text("html").alias("results_text"),
        F.when(winner, F.col("html")).alias("html"), "fetched_at", "obs_date", "file_name",
    )
    return materialize(parsed.dropDuplicates(["capture_id"]), "pages")


def rebuild_from_archive(archived: DataFrame, areas: DataFrame, bands: DataFrame) -> DataFrame:
    """Counts recovered from archived pages alone (obs_date, file_name, html).

    Each file name is matched back to the single (area, band) pair whose archive name it is;
    names that fit none or several pairs keep null ids so they can be reported. The count is
    parsed from the page as at ingest. Status and URL are not archived, so every archived
    page counts as accepted.
    """
    from countstar.operators.names import match_file_names

    ids = match_file_names(archived, areas, bands).select("file_name", "region_id", "price_range_id")
    return archived.join(ids, "file_name", "left").select(
        "obs_date", "file_name", "region_id", "price_range_id",
        parse_count(results_text("html")).alias("rental_count"),
    )


PAGE_ARCHIVE_SQL = """
WITH c AS (SELECT DISTINCT * FROM page_captures), r AS (
  SELECT c.*, CAST(c.run_date AS DATE) AS obs_date,
         (SELECT min(date_id) FROM obs_dates d WHERE d.obs_date = c.run_date) AS date_id,
         (SELECT min(region_id) FROM areas a WHERE a.region = c.region) AS region_id,
         (SELECT min(price_range_id) FROM price_bands b WHERE b.upper_limit = c.band) AS price_range_id
  FROM c
), ok AS (
  SELECT *, replace(region || '_' || band || '.html', ' ', '_') AS file_name FROM r
  WHERE region_id IS NOT NULL AND price_range_id IS NOT NULL AND status_code IS NOT NULL AND status_code <= 400
    AND NOT EXISTS (SELECT 1 FROM listing_counts s WHERE s.date_id = r.date_id AND s.region_id = r.region_id
                    AND s.price_range_id = r.price_range_id)
)
SELECT obs_date, file_name, arg_max(capture_id, (fetched_at, capture_id)) AS capture_id,
       arg_max(html, (fetched_at, capture_id)) AS html
FROM ok GROUP BY obs_date, file_name
"""
