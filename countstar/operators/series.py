"""Time-series analytics over the counts: changes, smoothing, spikes, fills, trends, forecasts.

Day-level series work on the first stored row of each key (one row per day, area and band),
so a series holds at most one row per collection day: every per-series window is bounded by
the calendar, however large the store grows. Month-level work starts from the monthly means
or last values of ``reports``. Groupings that grow with the number of areas (top areas per
month) are split into salted sub-groups first and merged after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countstar.functions.dates import month_label, months_since
from countstar.operators import reports
from countstar.operators.ordering import with_position
from countstar.operators.quality import CEILING_ORDER, day_numbers, missing_bands
from countstar.operators.star import FIRST_STAR_SQL, STAR_SQL, first_star_rows, star_rows, with_month

SERIES = ["region_id", "price_range_id"]


def _days(c="obs_date"):
    return F.unix_date(F.col(c))


# -- day-level series ----------------------------------------------------------------------------------

def day_change(first_star: DataFrame) -> DataFrame:
    """Change of each count against the previous observed day of its (area, band) series."""
    w = Window.partitionBy(*SERIES).orderBy("obs_date")
    prev_date = F.lag("obs_date").over(w)
    prev_count = F.lag("rental_count").over(w)
    return first_star.select(
        *SERIES, "obs_date", "rental_count",
        prev_date.alias("prev_date"), prev_count.alias("prev_count"),
    ).select(
        *SERIES, "obs_date", "rental_count", "prev_date", "prev_count",
        (F.col("rental_count") - F.col("prev_count")).alias("change"),
        F.datediff("obs_date", "prev_date").alias("gap_days"),
    )


DAY_CHANGE_SQL = FIRST_STAR_SQL + """, s AS (
  SELECT region_id, price_range_id, obs_date, rental_count,
         lag(obs_date) OVER w AS prev_date, lag(rental_count) OVER w AS prev_count
  FROM star WINDOW w AS (PARTITION BY region_id, price_range_id ORDER BY obs_date)
)
SELECT region_id, price_range_id, obs_date, rental_count, prev_date, prev_count,
       rental_count - prev_count AS change, CAST(obs_date - prev_date AS INTEGER) AS gap_days
FROM s
"""


def rolling_mean(first_star: DataFrame, days: int = 28) -> DataFrame:
    """Trailing mean over the ``days`` calendar days ending on each day (missed days shrink it)."""
    w = Window.partitionBy(*SERIES).orderBy(_days()).rangeBetween(-(days - 1), 0)
    return first_star.select(
        *SERIES, "obs_date", "rental_count",
        F.count("rental_count").over(w).alias("window_rows"),
        F.avg("rental_count").over(w).alias("window_mean"),
    )


ROLLING_MEAN_SQL = FIRST_STAR_SQL + """
SELECT a.region_id, a.price_range_id, a.obs_date, a.rental_count,
       count(*) AS window_rows, avg(b.rental_count) AS window_mean
FROM star a JOIN star b ON a.region_id = b.region_id AND a.price_range_id = b.price_range_id
 AND b.obs_date > a.obs_date - INTERVAL 28 DAY AND b.obs_date <= a.obs_date
GROUP BY a.region_id, a.price_range_id, a.obs_date, a.rental_count
"""


def count_spikes(first_star: DataFrame, days: int = 28, ratio: float = 0.5, min_rows: int = 5) -> DataFrame:
    """Counts far from the lower median of the previous ``days`` calendar days.

    The window holds at most one row per day, so collecting and sorting its values is bounded
    by ``days``.
    """
    w = Window.partitionBy(*SERIES).orderBy(_days()).rangeBetween(-days, -1)
    recent = F.array_sort(F.collect_list("rental_count").over(w))
    with_base = first_star.select(*SERIES, "obs_date", "rental_count", recent.alias("recent")).select(
        *SERIES, "obs_date", "rental_count",
        F.size("recent").cast("long").alias("base_rows"),
        F.when(F.size("recent") > 0,
               F.element_at("recent", F.ceil(F.size("recent") / F.lit(2)).cast("int"))).alias("base"),
    )
    spiking = with_base.where(
        (F.col("base_rows") >= min_rows)
        & (F.abs(F.col("rental_count") - F.col("base")) > F.lit(ratio) * F.col("base"))
    )
    return spiking.select(
        *SERIES, "obs_date", "rental_count", "base", "base_rows",
        F.when(F.col("base") != 0, (F.col("rental_count") - F.col("base")) / F.col("base")).alias("deviation"),
    )


def daily_fill(first_star: DataFrame, dates: DataFrame) -> DataFrame:
    """Every collection day from a series' first to last observed day, carrying the last count.

    Each observed day also yields the missed days up to the next one: ``sequence`` gives their
    collection-day numbers, which are joined to the (calendar-sized) day table. So the counts are
    brought together by series once, and a missed day is made where its count already is.
    """
    numbered = day_numbers(dates).select("day_no", "obs_date")
    observed = first_star.join(numbered, "obs_date")
    w = Window.partitionBy(*SERIES).orderBy("day_no")
    until = F.greatest("day_no", F.lead("day_no").over(w) - 1)
    last_count = F.last("rental_count", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    filled = observed.select(
        *SERIES, "day_no", F.col("obs_date").alias("seen"), last_count.alias("rental_count"), until.alias("until"),
    ).withColumn("fill_no", F.explode(F.sequence("day_no", "until")))
    return filled.join(numbered.withColumnRenamed("day_no", "fill_no"), "fill_no").select(
        *SERIES, "obs_date", (F.col("fill_no") == F.col("day_no")).alias("observed"),
        "rental_count", F.datediff("obs_date", "seen").alias("age_days"),
    )


DAILY_FILL_SQL = FIRST_STAR_SQL + """, days AS (
  SELECT CAST(obs_date AS DATE) AS day FROM obs_dates
), bounds AS (
  SELECT region_id, price_range_id, min(obs_date) AS lo, max(obs_date) AS hi FROM star GROUP BY ALL
), grid AS (
  SELECT b.region_id, b.price_range_id, d.day FROM bounds b JOIN days d ON d.day BETWEEN b.lo AND b.hi
), filled AS (
  SELECT g.region_id, g.price_range_id, g.day, s.rental_count, s.obs_date AS seen
  FROM grid g LEFT JOIN star s ON s.region_id = g.region_id AND s.price_range_id = g.price_range_id AND s.obs_date = g.day
)
SELECT region_id, price_range_id, day AS obs_date, seen IS NOT NULL AS observed,
       last_value(rental_count IGNORE NULLS) OVER w AS rental_count,
       CAST(day - last_value(seen IGNORE NULLS) OVER w AS INTEGER) AS age_days
FROM filled WINDOW w AS (PARTITION BY region_id, price_range_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def price_intervals(first_star: DataFrame) -> DataFrame:
    """Listings per price interval of a page day, from the cumulative ceilings."""
    def band(label):
        return F.max(F.when(F.col("band") == label, F.col("rental_count")))

    wide = first_star.groupBy("date_id", "region_id", "obs_date").agg(
        band("Any").alias("a"), band("Max 3000").alias("c3"), band("Max 2200").alias("c2"), band("Max 1500").alias("c1"),
    )
    return wide.select(
        "date_id", "region_id", "obs_date",
        F.col("c1").alias("upto_1500"),
        (F.col("c2") - F.col("c1")).alias("from_1500_to_2200"),
        (F.col("c3") - F.col("c2")).alias("from_2200_to_3000"),
        (F.col("a") - F.col("c3")).alias("above_3000"),
        (F.col("a") - F.col("c2")).alias("above_2200"),
    )


PRICE_INTERVALS_SQL = FIRST_STAR_SQL + """, w AS (
  SELECT date_id, region_id, obs_date,
         max(rental_count) FILTER (WHERE band = 'Any') AS a, max(rental_count) FILTER (WHERE band = 'Max 3000') AS c3,
         max(rental_count) FILTER (WHERE band = 'Max 2200') AS c2, max(rental_count) FILTER (WHERE band = 'Max 1500') AS c1
  FROM star GROUP BY date_id, region_id, obs_date
)
SELECT date_id, region_id, obs_date, c1 AS upto_1500, c2 - c1 AS from_1500_to_2200, c3 - c2 AS from_2200_to_3000,
       a - c3 AS above_3000, a - c2 AS above_2200
FROM w
"""


def county_share(first_star: DataFrame, county_id: int = 1) -> DataFrame:
    """Each area's count as a share of the county's count for the same day and band.

    The county side holds one row per (day, band), a calendar-sized table, so the join never
    multiplies rows.
    """
    county = first_star.where(F.col("region_id") == county_id).select(
        "date_id", "price_range_id", F.col("rental_count").alias("county_count"))
    others = first_star.where(F.col("region_id") != county_id)
    return others.join(county, ["date_id", "price_range_id"]).select(
        "date_id", "obs_date", "region_id", "price_range_id", "rental_count", "county_count",
        F.when(F.col("county_count") != 0, F.col("rental_count") / F.col("county_count")).alias("share"),
    )


COUNTY_SHARE_SQL = FIRST_STAR_SQL + """
SELECT s.date_id, s.obs_date, s.region_id, s.price_range_id, s.rental_count, c.rental_count AS county_count,
       CASE WHEN c.rental_count <> 0 THEN s.rental_count / c.rental_count END AS share
FROM star s JOIN star c ON c.region_id = 1 AND c.date_id = s.date_id AND c.price_range_id = s.price_range_id
WHERE s.region_id <> 1
"""


def daily_wide(star: DataFrame, bands=reports.CHART_BANDS) -> DataFrame:
    """One row per (day, area label) with each named band's count; largest count_id wins."""
    aggs = [
        F.max_by(F.when(F.col("band") == b, F.col("rental_count")), F.when(F.col("band") == b, F.col("count_id")))
        .alias(reports.band_column(b))
        for b in bands
    ]
    return star.groupBy("obs_date", F.col("region").alias("Region")).agg(*aggs)


def area_series_wide(filled: DataFrame, areas: DataFrame, bands: DataFrame,
                     labels=reports.CHART_BANDS) -> DataFrame:
    """The filled daily series (see :func:`daily_fill`) as one row per area and day, with the
    carried count of each named band as a column (null before a band's first observed day).

    One aggregation with a conditional ``max`` per band; should two band ids share a label,
    the larger count shows. Rows per area are bounded by the calendar, not by the data volume.
    """
    named = filled.join(bands.select("price_range_id", F.col("upper_limit").alias("band")), "price_range_id")
    aggs = [F.max(F.when(F.col("band") == F.lit(b), F.col("rental_count"))).alias(reports.band_column(b))
            for b in labels]
    wide = named.groupBy("region_id", "obs_date").agg(*aggs)
    return wide.join(areas.select("region_id", F.col("region").alias("Region")), "region_id").select(
        "region_id", "Region", "obs_date", *[reports.band_column(b) for b in labels]
    )


AREA_SERIES_EXPORT_SQL = "WITH fill AS (\n" + DAILY_FILL_SQL + """)
SELECT f.region_id, a.region AS Region, f.obs_date,
       max(f.rental_count) FILTER (WHERE b.upper_limit = 'Any') AS "Any",
       max(f.rental_count) FILTER (WHERE b.upper_limit = 'Max 2200') AS Max_2200,
       max(f.rental_count) FILTER (WHERE b.upper_limit = 'Max 1500') AS Max_1500,
       max(f.rental_count) FILTER (WHERE b.upper_limit = 'Max 3000') AS Max_3000
FROM fill f JOIN price_bands b USING (price_range_id) JOIN areas a USING (region_id)
GROUP BY f.region_id, a.region, f.obs_date
"""


DAILY_WIDE_EXPORT_SQL = STAR_SQL + """
SELECT obs_date, region AS Region,
       arg_max(rental_count, count_id) FILTER (WHERE band = 'Any') AS "Any",
       arg_max(rental_count, count_id) FILTER (WHERE band = 'Max 2200') AS Max_2200,
       arg_max(rental_count, count_id) FILTER (WHERE band = 'Max 1500') AS Max_1500,
       arg_max(rental_count, count_id) FILTER (WHERE band = 'Max 3000') AS Max_3000
FROM star GROUP BY obs_date, region
"""


# -- month-level -----------------------------------------------------------------------------------------

def year_change(star: DataFrame) -> DataFrame:
    """Each monthly mean against the same area and band twelve months earlier."""
    m = reports.monthly_average(star).select("month", "region", "band", "avg_count")
    prior = m.select(F.add_months("month", 12).alias("month"), "region", "band", F.col("avg_count").alias("prior_avg"))
    return m.join(prior, ["month", "region", "band"], "left").select(
        "month", "region", "band", "avg_count", "prior_avg",
        F.when(F.col("prior_avg") != 0, F.col("avg_count") / F.col("prior_avg") - 1).alias("change_ratio"),
    )


YEAR_CHANGE_SQL = STAR_SQL + """, m AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region, band, avg(rental_count) AS avg_count
  FROM star GROUP BY ALL
)
SELECT a.month, a.region, a.band, a.avg_count, p.avg_count AS prior_avg,
       CASE WHEN p.avg_count <> 0 THEN a.avg_count / p.avg_count - 1 END AS change_ratio
FROM m a LEFT JOIN m p ON p.region = a.region AND p.band = a.band AND p.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""


def weekday_profile(first_star: DataFrame) -> DataFrame:
    """Mean count of each area and band per weekday (1 = Monday), against its overall mean.

    A collection that runs on some weekdays more than others can bias monthly figures when
    listings follow a weekly cycle; a ratio far from 1 shows it. Counts are summed per weekday
    with map-side partial aggregation, so a heavily collected area costs no more than others,
    and the overall mean is taken over those at most seven rows per series.
    """
    keys = ["region_id", "region", "price_range_id", "band"]
    per_day = first_star.groupBy(*keys, (F.weekday("obs_date") + 1).alias("weekday")).agg(
        F.count("rental_count").alias("days"), F.sum("rental_count").alias("total")
    )
    series = Window.partitionBy(*keys)
    series_avg = F.try_divide(F.sum("total").over(series), F.sum("days").over(series))
    avg_count = F.try_divide(F.col("total"), F.col("days"))
    return per_day.select(
        *keys, "weekday", "days", avg_count.alias("avg_count"), series_avg.alias("series_avg"),
    ).withColumn(
        "ratio", F.when(F.col("series_avg") != 0, F.col("avg_count") / F.col("series_avg"))
    )


WEEKDAY_PROFILE_SQL = FIRST_STAR_SQL + """, w AS (
  SELECT region_id, region, price_range_id, band, CAST(isodow(obs_date) AS INTEGER) AS weekday,
         count(rental_count) AS days, avg(rental_count) AS avg_count
  FROM star GROUP BY ALL
), s AS (
  SELECT region_id, region, price_range_id, band, avg(rental_count) AS series_avg
  FROM star GROUP BY ALL
)
SELECT w.region_id, w.region, w.price_range_id, w.band, w.weekday, w.days, w.avg_count, s.series_avg,
       CASE WHEN s.series_avg <> 0 THEN w.avg_count / s.series_avg END AS ratio
FROM w JOIN s USING (region_id, region, price_range_id, band)
"""


def affordability_share(star: DataFrame) -> DataFrame:
    """Share of an area's listings under each ceiling, from the last-of-month values."""
    wide = reports.last_of_month_wide(star)
    any_ok = F.col("Any").isNotNull() & (F.col("Any") != 0)
    return wide.select(
        "month", "region", F.col("Any").alias("any_count"),
        F.when(any_ok, F.col("Max_2200") / F.col("Any")).alias("share_2200"),
        F.when(any_ok, F.col("Max_1500") / F.col("Any")).alias("share_1500"),
    )


AFFORDABILITY_SHARE_SQL = STAR_SQL + """, latest AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region, band,
         arg_max(rental_count, (obs_date, count_id)) AS v
  FROM star GROUP BY ALL
), w AS (
  SELECT month, region, max(v) FILTER (WHERE band = 'Any') AS a, max(v) FILTER (WHERE band = 'Max 2200') AS b,
         max(v) FILTER (WHERE band = 'Max 1500') AS c
  FROM latest GROUP BY month, region
)
SELECT month, region, a AS any_count, CASE WHEN a <> 0 THEN b / a END AS share_2200,
       CASE WHEN a <> 0 THEN c / a END AS share_1500
FROM w
"""


#: Price intervals of the band mix: output name, upper ceiling, lower ceiling (None: open end).
MIX_INTERVALS = (
    ("share_to_1500", "Max 1500", None),
    ("share_1500_2200", "Max 2200", "Max 1500"),
    ("share_2200_3000", "Max 3000", "Max 2200"),
    ("share_above_3000", "Any", "Max 3000"),
)


def band_mix_shift(star: DataFrame) -> DataFrame:
    """Per area and month, the share of its listings in each price interval (from the
    last-of-month values of the cumulative ceilings), and how each share moved since the
    area's previous month with data (``prev_month``; months without data are skipped).

    Shares are null when the area's ``Any`` count is missing or 0, or a ceiling of the interval
    is missing. The month-over-month step is a window per area whose size is the number of
    months, so it is bounded by the calendar.
    """
    wide = reports.last_of_month_wide(star, bands=reports.CHART_BANDS)
    total = F.col(reports.band_column("Any"))
    ok = total.isNotNull() & (total != 0)

    def interval(upper, lower):
        hi = F.col(reports.band_column(upper))
        return hi if lower is None else hi - F.col(reports.band_column(lower))

    names = [name for name, _, _ in MIX_INTERVALS]
    base = wide.select(
        "month", "region", total.alias("any_count"),
        *[F.when(ok, interval(upper, lower) / total).alias(name) for name, upper, lower in MIX_INTERVALS],
    )
    by_month = Window.partitionBy("region").orderBy("month")
    return base.select(
        "month", "region", "any_count", *names,
        F.lag("month").over(by_month).alias("prev_month"),
        *[(F.col(n) - F.lag(n).over(by_month)).alias(f"{n}_change") for n in names],
    )


BAND_MIX_SHIFT_SQL = STAR_SQL + """, latest AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region, band,
         arg_max(rental_count, (obs_date, count_id)) AS v
  FROM star GROUP BY ALL
), w AS (
  SELECT month, region, max(v) FILTER (WHERE band = 'Any') AS a, max(v) FILTER (WHERE band = 'Max 1500') AS b15,
         max(v) FILTER (WHERE band = 'Max 2200') AS b22, max(v) FILTER (WHERE band = 'Max 3000') AS b30
  FROM latest GROUP BY month, region
), s AS (
  SELECT month, region, a AS any_count,
         CASE WHEN a <> 0 THEN b15 / a END AS share_to_1500,
         CASE WHEN a <> 0 THEN (b22 - b15) / a END AS share_1500_2200,
         CASE WHEN a <> 0 THEN (b30 - b22) / a END AS share_2200_3000,
         CASE WHEN a <> 0 THEN (a - b30) / a END AS share_above_3000
  FROM w
)
SELECT month, region, any_count, share_to_1500, share_1500_2200, share_2200_3000, share_above_3000,
       lag(month) OVER m AS prev_month,
       share_to_1500 - lag(share_to_1500) OVER m AS share_to_1500_change,
       share_1500_2200 - lag(share_1500_2200) OVER m AS share_1500_2200_change,
       share_2200_3000 - lag(share_2200_3000) OVER m AS share_2200_3000_change,
       share_above_3000 - lag(share_above_3000) OVER m AS share_above_3000_change
FROM s WINDOW m AS (PARTITION BY region ORDER BY month)
"""


def top_areas(star: DataFrame, band: str = "Any", k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Per month, the ``k`` areas with the most listings of ``band`` in the last-of-month values.

    Ranking is done in two steps so no task holds a whole month of areas: the top ``k`` of
    each salted sub-group first, then the top ``k`` among those few candidates.
    """
    latest = reports.monthly_latest(star).where(F.col("band") == band).select("month", "region", "last_count")
    order = [F.col("last_count").desc(), F.col("region").asc()]
    salted = latest.withColumn("salt", F.pmod(F.xxhash64("region"), F.lit(salt_buckets)))
    first = salted.withColumn("r", F.row_number().over(Window.partitionBy("month", "salt").orderBy(*order))).where(
        F.col("r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)).cast("int"))
    return final.where(F.col("rank") <= k).select("month", "rank", "region", "last_count")


TOP_AREAS_SQL = STAR_SQL + """, latest AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region,
         arg_max(rental_count, (obs_date, count_id)) AS last_count
  FROM star WHERE band = 'Any' GROUP BY ALL
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY last_count DESC, region COLLATE "binary") AS INTEGER) AS rank,
         region, last_count FROM latest
)
SELECT * FROM r WHERE rank <= 10
"""


def area_rank_change(star: DataFrame) -> DataFrame:
    """Per month and band, each area's rank by last-of-month count (1 = most listings, ties by
    area label), with its rank in the area's previous month with data and the places gained.

    No task holds a whole month of areas: every row gets its global position in (month, band,
    count descending, area) order from range partitioning, and a rank is that position minus
    the first position of its (month, band), a small aggregate. The month-over-month step is a
    window per (area, band) whose size is the number of months.
    """
    latest = reports.monthly_latest(star).select("month", "region", "band", "last_count")
    placed = with_position(latest, ["month", "band", F.col("last_count").desc(), "region"])
    starts = placed.groupBy("month", "band").agg(F.min("position").alias("start"))
    ranked = placed.join(starts, ["month", "band"]).withColumn(
        "rank", (F.col("position") - F.col("start") + 1).cast("int"))
    by_month = Window.partitionBy("region", "band").orderBy("month")
    prev_rank = F.lag("rank").over(by_month)
    return ranked.select(
        "month", "region", "band", "last_count", "rank",
        F.lag("month").over(by_month).alias("prev_month"), prev_rank.alias("prev_rank"),
        (prev_rank - F.col("rank")).alias("rank_gain"),
    )


AREA_RANK_CHANGE_SQL = STAR_SQL + """, latest AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region, band,
         arg_max(rental_count, (obs_date, count_id)) AS last_count
  FROM star GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, band ORDER BY last_count DESC, region COLLATE "binary")
                 AS INTEGER) AS rank
  FROM latest
)
SELECT month, region, band, last_count, rank, lag(month) OVER m AS prev_month, lag(rank) OVER m AS prev_rank,
       lag(rank) OVER m - rank AS rank_gain
FROM r WINDOW m AS (PARTITION BY region, band ORDER BY month)
"""


def month_completeness(counts: DataFrame, dates: DataFrame, areas: DataFrame) -> DataFrame:
    """Observed days against collection days per area and month, and days with bands 1-3."""
    days = dates.select("date_id", F.trunc(F.to_date("obs_date", "yyyy-MM-dd"), "month").alias("month"))
    per_month = days.groupBy("month").agg(F.count(F.lit(1)).alias("collection_days"))
    runs = (
        counts.join(areas.select("region_id").distinct(), "region_id", "left_semi")
        .groupBy("date_id", "region_id")
        .agg(*[F.max(F.when(F.col("price_range_id") == i, 1)).alias(f"b{i}") for i in (1, 2, 3)])
        .join(days, "date_id")
    )
    full = F.col("b1").isNotNull() & F.col("b2").isNotNull() & F.col("b3").isNotNull()
    observed = runs.groupBy("month", "region_id").agg(
        F.count(F.lit(1)).alias("observed_days"), F.count_if(full).alias("full_days"))
    return observed.join(per_month, "month").select(
        "month", "region_id", "collection_days", "observed_days", "full_days",
        (F.col("observed_days") / F.col("collection_days")).alias("completeness"),
    )


MONTH_COMPLETENESS_SQL = """
WITH days AS (
  SELECT date_id, CAST(date_trunc('month', CAST(obs_date AS DATE)) AS DATE) AS month FROM obs_dates
), per_month AS (SELECT month, count(*) AS collection_days FROM days GROUP BY month),
runs AS (
  SELECT c.date_id, c.region_id, bool_or(price_range_id = 1) AND bool_or(price_range_id = 2) AND bool_or(price_range_id = 3) AS full
  FROM listing_counts c WHERE c.region_id IN (SELECT region_id FROM areas) GROUP BY c.date_id, c.region_id
)
SELECT d.month, r.region_id, p.collection_days, count(*) AS observed_days, count(*) FILTER (WHERE r.full) AS full_days,
       count(*) / p.collection_days AS completeness
FROM runs r JOIN days d USING (date_id) JOIN per_month p USING (month)
GROUP BY d.month, r.region_id, p.collection_days
"""


def trend_slope(star: DataFrame, origin: str = "2020-01-01") -> DataFrame:
    """Ordinary least-squares line through each (area, band)'s monthly means over time.

    x is months since ``origin``; the fit needs only five sums per series, all computed in one
    partial aggregation.
    """
    m = reports.monthly_average(star).select("region", "band", "month", F.col("avg_count").alias("y"))
    m = m.withColumn("x", months_since("month", origin).cast("double"))
    s = m.groupBy("region", "band").agg(
        F.count(F.lit(1)).alias("n_months"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    n = F.col("n_months")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    fitted = s.withColumn("slope", F.when(n >= 2, slope))
    return fitted.select(
        "region", "band", "n_months", "first_month", "last_month", "slope",
        F.when(n >= 2, (F.col("sy") - F.col("slope") * F.col("sx")) / n).alias("intercept"),
    )


TREND_SLOPE_SQL = STAR_SQL + """, m AS (
  SELECT region, band, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(rental_count) AS y
  FROM star GROUP BY ALL
), xy AS (
  SELECT region, band, month, y, CAST((year(month) - 2020) * 12 + month(month) - 1 AS DOUBLE) AS x FROM m
)
SELECT region, band, count(*) AS n_months, min(month) AS first_month, max(month) AS last_month,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM xy GROUP BY region, band
"""


def count_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile counts across areas per month and band.

    ``percentile_approx`` keeps a mergeable sketch per partial aggregate; with ``accuracy``
    10000 the rank error is at most 0.01% of the group.
    """
    m = with_month(star)
    q = F.percentile_approx("rental_count", [0.1, 0.5, 0.9], accuracy)
    out = m.groupBy("month", "band").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return out.select("month", "band", "n_rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def tracked_targets(counts: DataFrame, dates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct areas and (area, band) targets collected per month (HyperLogLog++)."""
    days = dates.select("date_id", F.trunc(F.to_date("obs_date", "yyyy-MM-dd"), "month").alias("month"))
    rows = counts.join(days, "date_id")
    out = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("region_id", rsd).alias("areas"),
        F.approx_count_distinct(F.struct("region_id", "price_range_id"), rsd).alias("targets"),
    )
    return out.select("month", "rows", F.least("areas", "rows").alias("areas"), F.least("targets", "rows").alias("targets"))


# -- models ----------------------------------------------------------------------------------------------------

def count_forecast(star: DataFrame, horizon: int = 3, origin: str = "2020-01-01") -> DataFrame:
    """Monthly means per (area, band) for the ``horizon`` months after the last day in ``star``:
    a linear trend plus a month-of-year effect.

    The trend is the least-squares line of ``trend_slope``; the seasonal effect of a calendar
    month is the mean residual of that month over the series' history (0 when the month was
    never seen). Everything is sums per series, so the fit is one aggregation per stage. A series
    that ended earlier is carried forward to the same months as all others.
    """
    last_day = star.agg(F.max("obs_date")).first()[0]
    m = reports.monthly_average(star).select("region", "band", "month", F.col("avg_count").alias("y"))
    m = m.withColumn("x", months_since("month", origin).cast("double"))
    line = trend_slope(star, origin).select("region", "band", "n_months", "slope", "intercept")
    line = line.withColumn("slope", F.coalesce("slope", F.lit(0.0)))
    line = line.withColumn("intercept", F.coalesce("intercept", F.lit(None).cast("double")))
    resid = m.join(line, ["region", "band"]).withColumn(
        "r", F.col("y") - (F.coalesce("intercept", F.col("y")) + F.col("slope") * F.col("x")))
    season = resid.groupBy("region", "band", F.month("month").alias("moy")).agg(F.avg("r").alias("seasonal"))
    level = m.groupBy("region", "band").agg(F.avg("y").alias("mean_y"))
    future = line.select(
        "region", "band", "n_months", "slope", "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("month", F.add_months(F.trunc(F.lit(last_day), "month"), F.col("step")))
    future = future.withColumn("x", months_since("month", origin).cast("double")).withColumn("moy", F.month("month"))
    out = future.join(season, ["region", "band", "moy"], "left").join(level, ["region", "band"])
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.col("mean_y"))
    return out.select(
        "region", "band", "month", month_label("month").alias("period"), F.col("step").cast("int").alias("step"),
        trend.alias("trend"), F.coalesce("seasonal", F.lit(0.0)).alias("seasonal"),
        (trend + F.coalesce("seasonal", F.lit(0.0))).alias("forecast"), "n_months",
    )


def area_clusters(star: DataFrame, areas: DataFrame, k: int = 4, band: str = "Any", seed: int = 7) -> DataFrame:
    """Group areas whose monthly trends have a similar shape (k-means on normalised series).

    Each area's monthly means of ``band`` are aligned to the shared month axis, scaled to zero
    mean and unit spread (so shape, not size, decides), gaps set to 0, and clustered with
    Spark ML's distributed k-means. Returns region, cluster, the months used and the area's
    distance to its cluster centre for every label in ``areas``; one with fewer than two months
    has no shape, so its cluster and distance are null.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    series = reports.region_series(star).where(F.col("band") == band)
    stats = F.aggregate(
        "series", F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("q"), F.lit(0).alias("n")),
        lambda acc, v: F.when(v.isNull(), acc).otherwise(
            F.struct((acc["s"] + v).alias("s"), (acc["q"] + v * v).alias("q"), (acc["n"] + 1).alias("n"))),
    )
    s = series.withColumn("st", stats).withColumn("mu", F.col("st.s") / F.col("st.n")).withColumn(
        "sd", F.sqrt(F.greatest(F.col("st.q") / F.col("st.n") - F.col("mu") * F.col("mu"), F.lit(0.0))))
    shaped = s.where(F.col("st.n") >= 2).withColumn(
        "shape", F.transform("series", lambda v: F.when(v.isNull() | (F.col("sd") == 0), F.lit(0.0))
                             .otherwise((v - F.col("mu")) / F.col("sd"))))
    features = shaped.select("region", F.col("st.n").cast("long").alias("n_months"),
                             array_to_vector("shape").alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    assigned = model.transform(features)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(vector_to_array("features").alias("f"), F.element_at(centre_col, F.col("cluster") + 1).alias("c")),
        F.lit(0.0), lambda acc, p: acc + (p["f"] - p["c"]) * (p["f"] - p["c"])))
    placed = assigned.select("region", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
    months = s.select("region", F.col("st.n").cast("long").alias("n_months"))
    return (
        areas.select("region").distinct().join(months, "region", "left").join(placed, "region", "left")
        .select("region", "cluster", F.coalesce("n_months", F.lit(0)).alias("n_months"), "distance")
    )


def band_imputation(counts: DataFrame, dates: DataFrame, areas: DataFrame, bands: DataFrame,
                    catalog: DataFrame) -> DataFrame:
    """Estimated counts for bands missing from stopped runs.

    For each missing (day, area, band), the widest band collected that day is the reference;
    the estimate is its count times the area's historical mean ratio of the missing band to
    that reference, over days where both were collected with a nonzero reference. Pairs are
    formed only within one (day, area), which holds at most one row per band. Every missing band
    is returned; without a reference or a shared history its estimate is null.
    """
    first = first_star_rows(counts, dates, areas, bands)
    rank = F.array_position(F.array(*[F.lit(b) for b in CEILING_ORDER]), F.col("band"))
    present = first.withColumn("rank", rank).where(F.col("rank") > 0)
    ref_pick = present.groupBy("date_id", "region_id").agg(
        F.max_by(F.struct("band", "rental_count"), "rank").alias("ref"))
    missing = missing_bands(counts, dates, areas, bands, catalog)
    todo = missing.join(ref_pick, ["date_id", "region_id"], "left").select(
        "date_id", "region_id", "obs_date", "price_range_id", "band",
        F.col("ref.band").alias("reference_band"), F.col("ref.rental_count").alias("reference_count"))
    a = present.select("date_id", "region_id", F.col("band").alias("band"), F.col("rental_count").alias("n"))
    b = present.select("date_id", "region_id", F.col("band").alias("reference_band"), F.col("rental_count").alias("r"))
    ratios = (
        a.join(b, ["date_id", "region_id"]).where((F.col("r") > 0) & (F.col("band") != F.col("reference_band")))
        .groupBy("region_id", "band", "reference_band")
        .agg(F.avg(F.col("n") / F.col("r")).alias("ratio"), F.count(F.lit(1)).alias("history_days"))
    )
    out = todo.join(ratios, ["region_id", "band", "reference_band"], "left")
    return out.select(
        "date_id", "region_id", "obs_date", "price_range_id", "band", "reference_band", "reference_count",
        "ratio", F.coalesce("history_days", F.lit(0)).alias("history_days"),
        F.round(F.col("reference_count") * F.col("ratio")).cast("long").alias("estimated_count"),
    )


__all__ = [
    "day_change", "rolling_mean", "count_spikes", "daily_fill", "price_intervals", "county_share", "daily_wide",
    "year_change", "affordability_share", "top_areas", "month_completeness", "trend_slope", "count_quantiles",
    "tracked_targets", "count_forecast", "area_clusters", "band_imputation", "star_rows",
]


COUNT_SPIKES_SQL = FIRST_STAR_SQL + """, w AS (
  SELECT a.region_id, a.price_range_id, a.obs_date, a.rental_count,
         list_sort(list(b.rental_count) FILTER (WHERE b.rental_count IS NOT NULL)) AS recent
  FROM star a LEFT JOIN star b ON a.region_id = b.region_id AND a.price_range_id = b.price_range_id
   AND b.obs_date >= a.obs_date - INTERVAL 28 DAY AND b.obs_date < a.obs_date
  GROUP BY a.region_id, a.price_range_id, a.obs_date, a.rental_count
), b AS (
  SELECT *, len(recent) AS base_rows, recent[CAST(ceil(len(recent) / 2) AS BIGINT)] AS base FROM w
)
SELECT region_id, price_range_id, obs_date, rental_count, base, base_rows,
       CASE WHEN base <> 0 THEN (rental_count - base) / base END AS deviation
FROM b WHERE base_rows >= 5 AND abs(rental_count - base) > 0.5 * base
"""

#: Exact star rows per (month, band), for checking the approximate percentiles.
STAR_ROWS_BY_MONTH_BAND_SQL = STAR_SQL + """
SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, band, rental_count FROM star
"""

#: Exact distinct counts per month, for checking the approximate ones.
TRACKED_TARGETS_EXACT_SQL = """
SELECT CAST(date_trunc('month', CAST(d.obs_date AS DATE)) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT c.region_id) AS areas, count(DISTINCT (c.region_id, c.price_range_id)) AS targets
FROM listing_counts c JOIN obs_dates d ON c.date_id = d.date_id GROUP BY ALL
"""
