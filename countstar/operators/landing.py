"""How captures land: retries per target, late landings and fetch-to-landing delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countstar.functions.dates import parse_day, seconds_between, utc_date
from countstar.functions.page_text import results_text
from countstar.functions.text import parse_count
from countstar.operators.ingest import distinct_captures, pair_key, status_ok
from countstar.operators.ordering import with_position
from countstar.session import materialize

TARGET = ["run_date", "region", "band"]


def retry_resolution(captures: DataFrame) -> DataFrame:
    """Per run day and target as written: fetch attempts, first and last status, and whether
    retries disagreed on the count.

    Pages are parsed where they were read (only those with an accepted status), so the page
    text never crosses a shuffle; each target's tally is one partial aggregation.
    """
    parsed = captures.select(
        "capture_id", parse_day("run_date").alias("run_date"), "region", "band", "status_code", "fetched_at",
        F.when(status_ok("status_code"), parse_count(results_text("html"))).alias("n"),
    ).dropDuplicates(["capture_id"])
    first_key = pair_key(F.unix_micros("fetched_at"), F.col("capture_id"))
    last_key = first_key
    has_n = F.col("n").isNotNull()
    return parsed.groupBy(*TARGET).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("status_code", first_key).alias("first_status"),
        F.max_by("status_code", last_key).alias("last_status"),
        F.count_distinct("n").alias("counts_seen"),
        F.min_by(F.when(has_n, F.col("n")), F.when(has_n, first_key)).alias("first_count"),
    ).select(*TARGET, "attempts", "first_status", "last_status", "counts_seen",
             (F.col("counts_seen") > 1).alias("disagree"), "first_count")


def late_arrivals(captures: DataFrame) -> DataFrame:
    """Captures that landed after pages of a later run day had already landed.

    ``ahead_run_date`` is the largest run day among captures that landed strictly earlier: a
    running maximum in landing order. Captures are range partitioned on their landing time,
    so a burst of landings is spread over partitions like any other stretch of time and every
    landing instant stays within one partition. Each partition then takes its running maximum
    in a window, and the maximum of all earlier partitions (one row per partition, a table the
    partition count bounds) covers what landed before it.
    """
    spark = captures.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    caps = distinct_captures(captures).select(
        "capture_id", parse_day("run_date").alias("run_date"), "received_at",
        F.unix_micros("received_at").alias("t"),
    )
    ranged = caps.repartitionByRange(partitions, "t").sortWithinPartitions("t")
    tagged = materialize(ranged.withColumn("_part", F.spark_partition_id()), "landing")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prior = tagged.groupBy("_part").agg(F.max("run_date").alias("pmax")).select(
        "_part", F.max("pmax").over(before).alias("prior_max"))
    within = Window.partitionBy("_part").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    ahead = tagged.withColumn("in_max", F.max("run_date").over(within)).join(F.broadcast(prior), "_part")
    ahead = ahead.withColumn("ahead_run_date", F.greatest("prior_max", "in_max"))
    return ahead.where(F.col("ahead_run_date") > F.col("run_date")).select(
        "capture_id", "run_date", "received_at", "ahead_run_date",
        F.datediff("ahead_run_date", "run_date").alias("days_behind"),
        F.datediff(utc_date("received_at"), "run_date").alias("delay_days"),
    )


LATE_ARRIVALS_SQL = """
WITH c AS (SELECT DISTINCT capture_id, CAST(run_date AS DATE) AS run_date, received_at FROM page_captures),
a AS (
  SELECT x.capture_id, x.run_date, x.received_at, max(y.run_date) AS ahead_run_date
  FROM c x JOIN c y ON y.received_at < x.received_at GROUP BY ALL
)
SELECT capture_id, run_date, received_at, ahead_run_date,
       CAST(ahead_run_date - run_date AS INTEGER) AS days_behind,
       CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - run_date AS INTEGER) AS delay_days
FROM a WHERE ahead_run_date > run_date
"""


def landing_delay(captures: DataFrame) -> DataFrame:
    """Per run day: captures, lower-median, 95th-percentile and largest fetch-to-landing delay
    (whole seconds), and the share of captures landing more than a day after their fetch,
    fractions of a second included.

    The percentiles are exact order statistics (the values at ranks ceil(n/2) and
    ceil(0.95 n)). Delays get global positions in (run day, delay) order from the distributed
    ranking, so a run day with a huge number of captures is spread over many partitions; the
    per-day start positions form a table the calendar bounds.
    """
    caps = distinct_captures(captures).select(
        parse_day("run_date").alias("run_date"), seconds_between("fetched_at", "received_at").alias("delay"),
        (F.unix_micros("received_at") - F.unix_micros("fetched_at") > 86_400_000_000).alias("late"))
    ranked = with_position(caps, ["run_date", "delay"])
    days = ranked.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("captures"), F.min("position").alias("start"),
        F.max("delay").alias("max_delay_s"),
        F.avg(F.when(F.col("late"), 1.0).otherwise(0.0)).alias("late_share"),
    )
    rank = F.col("position") - F.col("start") + 1
    k50 = F.ceil(F.col("captures") * F.lit(0.5))
    k95 = F.ceil(F.col("captures") * F.lit(0.95))
    picks = ranked.join(F.broadcast(days.select("run_date", "captures", "start")), "run_date").where(
        (rank == k50) | (rank == k95))
    quantiles = picks.groupBy("run_date").agg(
        F.max(F.when(rank == k50, F.col("delay"))).alias("median_delay_s"),
        F.max(F.when(rank == k95, F.col("delay"))).alias("p95_delay_s"),
    )
    return days.join(quantiles, "run_date").select(
        "run_date", "captures", "median_delay_s", "p95_delay_s", "max_delay_s", "late_share")


LANDING_DELAY_SQL = """
WITH c AS (
  SELECT DISTINCT capture_id, CAST(run_date AS DATE) AS run_date,
         CAST(trunc((epoch_us(received_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay,
         epoch_us(received_at) - epoch_us(fetched_at) > 86400000000 AS late
  FROM page_captures
), r AS (
  SELECT run_date, delay, late, row_number() OVER (PARTITION BY run_date ORDER BY delay) AS k,
         count(*) OVER (PARTITION BY run_date) AS n FROM c
)
SELECT run_date, max(n) AS captures,
       max(delay) FILTER (WHERE k = CAST(ceil(n * 0.5) AS BIGINT)) AS median_delay_s,
       max(delay) FILTER (WHERE k = CAST(ceil(n * 0.95) AS BIGINT)) AS p95_delay_s,
       max(delay) AS max_delay_s, avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share
FROM r GROUP BY run_date
"""
