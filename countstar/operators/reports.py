"""Monthly reports over the star rows.

Two views of a month feed every report: the **mean** count (the trend chart) and the **last**
count (the export file). Groups are keyed by area and band *labels*, so two area ids that
share a label form one group. Each report is one hash aggregation with a map-side partial,
so a hot area or band is combined before the shuffle; wide tables are built in that same
aggregation with conditional aggregates instead of a second pivot pass.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored tables and serves
as the reference the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countstar.functions.dates import latest_key, month_label
from countstar.functions.text import tsv_line
from countstar.operators.ordering import with_position
from countstar.operators.star import STAR_SQL, with_month

#: Band labels of the export report, in column order (the report file's header names them).
EXPORT_BANDS = ("Any", "Max 2200", "Max 1500")
#: Band labels of the trend chart, in column order.
CHART_BANDS = ("Any", "Max 2200", "Max 1500", "Max 3000")


def band_column(label: str) -> str:
    """Column name of a band label in wide tables: spaces become underscores."""
    return label.replace(" ", "_")


def with_first_id(rows: DataFrame, label: str, dimension: DataFrame, id_column: str, label_column: str, name: str) -> DataFrame:
    """Add ``name``: the smallest id that carries the row's label in its dimension table.

    Reports are ordered by it. It comes from the dimension and not from the rows present, so a
    label on several ids keeps its place in every month.
    """
    first = dimension.groupBy(F.col(label_column).alias("_label")).agg(F.min(id_column).alias(name))
    return rows.join(first, F.col(label).eqNullSafe(F.col("_label")), "left").drop("_label")


# -- means ------------------------------------------------------------------------------------

def monthly_average(star: DataFrame) -> DataFrame:
    """Mean count per (month, area label, band label), over the rows present.

    Days without a row are not zeros; a key stored twice counts twice.
    """
    return (
        with_month(star)
        .groupBy("month", "period", "region", "band")
        .agg(F.avg("rental_count").alias("avg_count"))
    )


MONTHLY_AVERAGE_SQL = STAR_SQL + """
SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month,
       strftime(date_trunc('month', obs_date), '%m/%y') AS period,
       region, band, avg(rental_count) AS avg_count
FROM star GROUP BY ALL
"""


def monthly_latest(star: DataFrame) -> DataFrame:
    """Last count per (month, area label, band label): the latest day, ties to larger count_id."""
    return (
        with_month(star)
        .groupBy("month", "period", "region", "band")
        .agg(
            F.max("obs_date").alias("last_date"),
            F.max_by("rental_count", latest_key("obs_date", "count_id")).alias("last_count"),
        )
    )


MONTHLY_LATEST_SQL = STAR_SQL + """
SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month,
       strftime(date_trunc('month', obs_date), '%m/%y') AS period,
       region, band, max(obs_date) AS last_date,
       arg_max(rental_count, (obs_date, count_id)) AS last_count
FROM star GROUP BY ALL
"""


# -- wide last-of-month rows --------------------------------------------------------------------

def last_of_month_wide(star: DataFrame, bands=EXPORT_BANDS) -> DataFrame:
    """One row per (month, area label) with the last count of each named band as a column.

    Each band picks its own latest day, so a row can mix days; a band without a row is null,
    never 0. Other bands add no column but still make their (month, area) appear.
    """
    aggs = []
    key = latest_key("obs_date", "count_id")
    for label in bands:
        hit = F.col("band") == F.lit(label)
        aggs.append(F.max_by(F.when(hit, F.col("rental_count")), F.when(hit, key)).alias(band_column(label)))
    return with_month(star).groupBy("month", "period", "region").agg(*aggs)


def band_pivot(star: DataFrame) -> DataFrame:
    """Last-of-month counts, one row per (month, area label), a column per export band."""
    return last_of_month_wide(star).select("month", "region", *[band_column(b) for b in EXPORT_BANDS])


_LATEST_CTE = """, latest AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region, band,
         arg_max(rental_count, (obs_date, count_id)) AS last_count
  FROM star GROUP BY ALL
)
"""

BAND_PIVOT_SQL = STAR_SQL + _LATEST_CTE + """
SELECT month, region,
       max(last_count) FILTER (WHERE band = 'Any') AS "Any",
       max(last_count) FILTER (WHERE band = 'Max 2200') AS Max_2200,
       max(last_count) FILTER (WHERE band = 'Max 1500') AS Max_1500
FROM latest GROUP BY month, region
"""


def export_cells(star: DataFrame) -> DataFrame:
    """The export report's month, Date (MM/YY), Region and three band columns."""
    return last_of_month_wide(star).select(
        "month", F.col("period").alias("Date"), F.col("region").alias("Region"),
        *[band_column(b) for b in EXPORT_BANDS],
    )


def export_rows(star: DataFrame, areas: DataFrame) -> DataFrame:
    """The export report with its sort keys: the month and the first id of the area label."""
    return with_first_id(export_cells(star), "Region", areas, "region_id", "region", "first_region_id")


EXPORT_REPORT_SQL = STAR_SQL + _LATEST_CTE + """
SELECT strftime(month, '%m/%y') AS "Date", region AS Region,
       max(last_count) FILTER (WHERE band = 'Any') AS "Any",
       max(last_count) FILTER (WHERE band = 'Max 2200') AS Max_2200,
       max(last_count) FILTER (WHERE band = 'Max 1500') AS Max_1500
FROM latest GROUP BY month, region
"""


def export_order(star: DataFrame, areas: DataFrame) -> DataFrame:
    """Export rows with their 0-based line position: by month, then smallest area id."""
    rows = with_position(export_rows(star, areas), ["month", "first_region_id"])
    return rows.select(F.col("position").cast("int"), "Date", "Region", *[band_column(b) for b in EXPORT_BANDS])


EXPORT_ORDER_SQL = STAR_SQL + _LATEST_CTE + """, firsts AS (
  SELECT region, min(region_id) AS first_id FROM areas GROUP BY region
), wide AS (
  SELECT month, region,
         max(last_count) FILTER (WHERE band = 'Any') AS "Any",
         max(last_count) FILTER (WHERE band = 'Max 2200') AS Max_2200,
         max(last_count) FILTER (WHERE band = 'Max 1500') AS Max_1500
  FROM latest GROUP BY month, region
)
SELECT CAST(row_number() OVER (ORDER BY w.month, f.first_id) - 1 AS INTEGER) AS position,
       strftime(w.month, '%m/%y') AS "Date", w.region AS Region, "Any", Max_2200, Max_1500
FROM wide w JOIN firsts f USING (region)
"""


def tsv_lines(star: DataFrame) -> DataFrame:
    """Each export row rendered as the tab-joined line written to the report file."""
    rows = export_cells(star)
    cells = ["Date", "Region", *[band_column(b) for b in EXPORT_BANDS]]
    return rows.select("Date", "Region", tsv_line(*cells).alias("line"))


TSV_LINE_SQL = STAR_SQL + _LATEST_CTE + """, wide AS (
  SELECT strftime(month, '%m/%y') AS "Date", region AS Region,
         max(last_count) FILTER (WHERE band = 'Any') AS a,
         max(last_count) FILTER (WHERE band = 'Max 2200') AS b,
         max(last_count) FILTER (WHERE band = 'Max 1500') AS c
  FROM latest GROUP BY month, region
)
SELECT "Date", Region,
       "Date" || chr(9) || Region || chr(9) || coalesce(CAST(a AS VARCHAR), '') || chr(9)
       || coalesce(CAST(b AS VARCHAR), '') || chr(9) || coalesce(CAST(c AS VARCHAR), '') AS line
FROM wide
"""


def nested_counts(star: DataFrame) -> DataFrame:
    """Per month, a map area label -> (band label -> last count), for lookup by key.

    Built in two aggregation levels (area, then month) with entries sorted by key, so the
    maps are the same however rows are partitioned. A month's row holds every area, so it suits
    thousands of areas; for more, use the rows of :func:`monthly_latest`.
    """
    latest = monthly_latest(star)
    per_area = latest.groupBy("month", "period", "region").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("band", "last_count")))).alias("bands")
    )
    by_region = lambda a, b: F.when(a["region"] < b["region"], -1).when(a["region"] > b["region"], 1).otherwise(0)
    return per_area.groupBy("month", "period").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("region", "bands")), by_region)).alias("counts")
    )


# -- chart axis and matrices -----------------------------------------------------------------------

def month_axis(star: DataFrame) -> DataFrame:
    """The shared month axis: every month with any star row, with its 0-based position.

    The axis holds one row per calendar month in the data, a size set by the calendar span
    and not by the row count, so the position window runs on a handful of rows.
    """
    months = with_month(star).select("month").distinct()
    in_order = Window.orderBy("month")
    return months.select(
        "month",
        month_label("month").alias("period"),
        (F.row_number().over(in_order) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_months"),
    )


def distinct_periods(star: DataFrame) -> DataFrame:
    """Months with any joined count, in calendar order, with their MM/YY label and position."""
    return month_axis(star).select("month", "period", "position")


DISTINCT_PERIODS_SQL = STAR_SQL + """, months AS (
  SELECT DISTINCT CAST(date_trunc('month', obs_date) AS DATE) AS month FROM star
)
SELECT month, strftime(month, '%m/%y') AS period,
       CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS position
FROM months
"""


def region_series(star: DataFrame) -> DataFrame:
    """Per (area label, band label), its monthly means as a list aligned to the month axis.

    Every list is as long as the axis; a month without a mean holds null. Means are keyed by
    axis position, so alignment is a map lookup rather than a cross join with the axis.
    """
    axis = month_axis(star)
    means = monthly_average(star).join(axis.select("month", "position", "n_months"), "month")
    per_pair = means.groupBy("region", "band").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "avg_count"))).alias("by_pos"),
        F.max("n_months").alias("n"),
    )
    series = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.try_element_at("by_pos", i))
    return per_pair.select("region", "band", series.alias("series"))


REGION_SERIES_SQL = STAR_SQL + """, avg_rows AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region, band, avg(rental_count) AS a
  FROM star GROUP BY ALL
), axis AS (SELECT DISTINCT month FROM avg_rows), pairs AS (SELECT DISTINCT region, band FROM avg_rows)
SELECT p.region, p.band, list(r.a ORDER BY x.month) AS series
FROM pairs p CROSS JOIN axis x
LEFT JOIN avg_rows r ON r.region = p.region AND r.band = p.band AND r.month = x.month
GROUP BY p.region, p.band
"""


def monthly_means_wide(star: DataFrame, bands=CHART_BANDS) -> DataFrame:
    """Per (month, area label), the mean of each named band as a column, in one aggregation."""
    aggs = [
        F.avg(F.when(F.col("band") == F.lit(label), F.col("rental_count"))).alias(band_column(label))
        for label in bands
    ]
    return with_month(star).groupBy("month", "region").agg(*aggs)


def chart_matrix(star: DataFrame, bands=CHART_BANDS) -> DataFrame:
    """Per area label with any mean, one row per axis month with a mean column per band.

    Months where the area has no row are kept with null means, so every area's chart shares
    the axis. The grid is generated per area from the axis length (``sequence`` + ``explode``)
    and joined to the axis by position, which avoids a cross join of areas and months.
    """
    axis = month_axis(star)
    wide = monthly_means_wide(star, bands)
    areas = wide.join(axis.select("month", "n_months"), "month").groupBy("region").agg(
        F.max("n_months").alias("n")
    )
    grid = (
        areas.select("region", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("position"))
        .join(axis.select("position", "month", "period"), "position")
    )
    cols = [band_column(b) for b in bands]
    return grid.join(wide, ["region", "month"], "left").select("region", "month", "period", *cols)


CHART_MATRIX_SQL = STAR_SQL + """, axis AS (
  SELECT DISTINCT CAST(date_trunc('month', obs_date) AS DATE) AS month FROM star
), regions AS (SELECT DISTINCT region FROM star), wide AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, region,
         avg(rental_count) FILTER (WHERE band = 'Any') AS "Any",
         avg(rental_count) FILTER (WHERE band = 'Max 2200') AS Max_2200,
         avg(rental_count) FILTER (WHERE band = 'Max 1500') AS Max_1500,
         avg(rental_count) FILTER (WHERE band = 'Max 3000') AS Max_3000
  FROM star GROUP BY ALL
)
SELECT r.region, x.month, strftime(x.month, '%m/%y') AS period, "Any", Max_2200, Max_1500, Max_3000
FROM regions r CROSS JOIN axis x LEFT JOIN wide w ON w.region = r.region AND w.month = x.month
"""


def trend_rows(star: DataFrame) -> DataFrame:
    """The trend chart table for all areas, ordered by month then area label."""
    m = chart_matrix(star)
    return m.select("month", "period", "region", *[band_column(b) for b in CHART_BANDS]).orderBy("month", "region")


TREND_REPORT_SQL = """
SELECT month, period, region, "Any", Max_2200, Max_1500, Max_3000 FROM (
""" + CHART_MATRIX_SQL + """
)
"""


def trend_order(star: DataFrame, bands: DataFrame) -> DataFrame:
    """Monthly means with their 0-based position in the source report's order.

    That order sorts the MM/YY label as text (so 01/24 precedes 10/23), then the area label by
    code point, then the band's smallest id.
    """
    means = with_first_id(monthly_average(star), "band", bands, "price_range_id", "upper_limit", "band_id")
    rows = with_position(means, ["period", "region", "band_id"])
    return rows.select(F.col("position").cast("int"), "period", "region", "band", "avg_count")


TREND_ORDER_SQL = STAR_SQL + """, avg_rows AS (
  SELECT strftime(date_trunc('month', obs_date), '%m/%y') AS period, region, band,
         avg(rental_count) AS avg_count
  FROM star GROUP BY date_trunc('month', obs_date), region, band
), firsts AS (SELECT upper_limit AS band, min(price_range_id) AS band_id FROM price_bands GROUP BY upper_limit)
SELECT CAST(row_number() OVER (ORDER BY period, region COLLATE "binary", band_id) - 1 AS INTEGER) AS position,
       period, region, band, avg_count
FROM avg_rows JOIN firsts USING (band)
"""
