"""countstar: listing-inventory tracking on Spark.

A listings site reports how many rental listings it shows for each market area and price
band. A collector captures one results page per (area, band) per run day; countstar loads the
count in each page into a Parquet star schema (days, areas, bands, counts) and builds the
reports and checks a data team runs over that store:

* ``sources``    -- reading and writing the store, captured pages, the page archive, reports.
* ``functions``  -- column expressions (month labels, count parsing, file names, HTML text).
* ``operators``  -- DataFrame -> DataFrame building blocks (star join, monthly reports,
                    ingest classification, data-quality checks, time-series analytics).
* ``plans``      -- end-to-end batch runs: ingest, export report, trend report.
* ``streaming``  -- the same ingest and tallies over a landing stream of pages.
* ``jobs``       -- one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
