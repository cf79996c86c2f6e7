"""Reports over the single listings that captured result pages show.

Cards repeat: a home stays listed for weeks, stands on the pages of several price bands, and
pages are fetched again. Each report says which sighting of a listing counts, and picks it with
one aggregation whose map-side partial combines repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countstar.functions.cards import with_cards
from countstar.functions.dates import month_start, parse_day
from countstar.operators.ingest import status_ok


def seen_listings(captures: DataFrame) -> DataFrame:
    """Every card on an accepted page, with its capture. Repeated deliveries stay repeated."""
    return with_cards(captures.where(status_ok("status_code")))


def latest_sighting(cards: DataFrame, keys: list[str], *values: str) -> DataFrame:
    """One row per ``keys`` with the values of the latest fetched card.

    Ties go to the larger capture id, then to the card further down the page.
    """
    newest = F.max(F.struct("fetched_at", "capture_id", "card", *values))
    return cards.groupBy(*keys).agg(newest.alias("_last")).select(*keys, *[f"_last.{v}" for v in values])


def lower_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count, exact lower median and mean of ``value`` per group, as ``n``, ``median``, ``mean``.

    Equal values are counted first, so a group costs its distinct values and not its rows, and
    no group is ever collected. The lower median is the value at position ceil(n / 2).
    """
    tally = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = tally.withColumn("_upto", F.sum("_n").over(group.orderBy(value))).withColumn("_all", F.sum("_n").over(group))
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col(value))).alias("median"),
        (F.sum(F.col(value) * F.col("_n").cast("decimal(20,0)")).cast("double") / F.sum("_n")).alias("mean"),
    )


def asking_rents(captures: DataFrame, areas: DataFrame) -> DataFrame:
    """Typical asking rents per month of the run day, area label and number of bedrooms.

    Reads the cards of accepted pages of stored areas. A listing without a valid rent and number
    of bedrooms is left out; the others count once per month and area, with their latest values.
    """
    known = captures.join(areas.select("region").distinct(), "region", "left_semi")
    cards = seen_listings(known).where("rent IS NOT NULL AND bedrooms IS NOT NULL")
    cards = cards.withColumn("month", month_start(parse_day("run_date")))
    once = latest_sighting(cards, ["month", "region", "listing_id"], "rent", "bedrooms")
    found = lower_median(once, ["month", "region", "bedrooms"], "rent")
    return found.select("month", "region", "bedrooms", F.col("n").alias("listings"), F.col("median").alias("median_rent"),
                        F.col("mean").alias("mean_rent"))


#: Cards by pattern, which holds for pages that write them in one fixed form.
CARDS_SQL = r"""
WITH pages AS (
  SELECT DISTINCT capture_id, run_date, region, band, fetched_at,
         regexp_replace(html, '<!--.*?-->|<script.*?</script>', '', 'gis') AS html
  FROM page_captures WHERE status_code <= 400
), found AS (
  SELECT * EXCLUDE html, unnest(regexp_extract_all(html, '<li class="card" data-id=.*?</li>', 0, 's')) AS li,
         generate_subscripts(regexp_extract_all(html, '<li class="card" data-id=.*?</li>', 0, 's'), 1) AS card
  FROM pages
), cards AS (
  SELECT * EXCLUDE li, regexp_extract(li, 'data-id="([^"]*)"', 1) AS listing_id,
         regexp_extract(li, 'data-geo="([^"]*)"', 1) AS place,
         TRY_CAST(replace(replace(regexp_extract(li, '<span class="price">([^<]*)</span>', 1), '$', ''), ',', '') AS BIGINT) AS rent,
         CASE WHEN li LIKE '%<span class="beds">Studio</span>%' THEN 0
              ELSE TRY_CAST(regexp_extract(li, '<span class="beds">([0-9]+) bd</span>', 1) AS INTEGER) END AS bedrooms
  FROM found
)
"""

ASKING_RENTS_SQL = CARDS_SQL + """, k AS (
  SELECT CAST(date_trunc('month', CAST(run_date AS DATE)) AS DATE) AS month, region, listing_id,
         arg_max({'rent': rent, 'bedrooms': bedrooms}, (fetched_at, capture_id, card)) AS v
  FROM cards WHERE rent IS NOT NULL AND bedrooms IS NOT NULL AND region IN (SELECT region FROM areas) GROUP BY ALL
)
SELECT month, region, v.bedrooms AS bedrooms, count(*) AS listings,
       CAST(quantile_disc(v.rent, 0.5) AS BIGINT) AS median_rent, avg(v.rent) AS mean_rent
FROM k GROUP BY ALL
"""


def price_filter_check(captures: DataFrame, bands: DataFrame) -> DataFrame:
    """Accepted pages that list homes above the ceiling their band's label names.

    Such a page ignored the price filter, so its count is that of another band. Only bands
    labelled ``Max`` and a whole number have a ceiling. A listing counts once a page, with its
    last card that has a rent.
    """
    ceiling = F.regexp_extract("upper_limit", "^Max ([0-9]+)$", 1).try_cast("long")
    limits = bands.select(F.col("upper_limit").alias("band"), ceiling.alias("ceiling")).where("ceiling IS NOT NULL").distinct()
    cards = seen_listings(captures.join(limits, "band")).where("rent IS NOT NULL")
    page = ["capture_id", "run_date", "region", "band", "ceiling"]
    once = cards.groupBy(*page, "listing_id").agg(F.max_by("rent", "card").alias("rent"))
    return once.groupBy(*page).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("rent") > F.col("ceiling")).alias("over_ceiling"),
        F.max("rent").alias("highest_rent"),
    ).where("over_ceiling > 0").withColumn("run_date", parse_day("run_date"))


PRICE_FILTER_CHECK_SQL = CARDS_SQL + r""", k AS (
  SELECT capture_id, CAST(run_date AS DATE) AS run_date, region, band, CAST(regexp_extract(band, '^Max ([0-9]+)$', 1) AS BIGINT) AS ceiling,
         arg_max(rent, card) AS rent
  FROM cards WHERE rent IS NOT NULL AND regexp_matches(band, '^Max [0-9]+$') AND band IN (SELECT upper_limit FROM price_bands)
  GROUP BY capture_id, run_date, region, band, listing_id
)
SELECT capture_id, run_date, region, band, ceiling, count(*) AS listings, count(*) FILTER (rent > ceiling) AS over_ceiling,
       max(rent) AS highest_rent
FROM k GROUP BY ALL HAVING over_ceiling > 0
"""
