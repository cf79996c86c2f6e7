"""Changing the store: register run days, append counts, snapshot and restore.

Every change is an append of new part files, done once per batch. New ids are derived from
the largest stored id plus an offset, so they never collide with stored rows and a rerun of
the same batch (which finds its keys already stored) adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countstar import schemas
from countstar.functions.dates import day_text
from countstar.sources.store import FILE_LIST, Store, StoreMissingError, borrowing_store, path_exists, read_files


def new_days(dates: DataFrame, run_days: DataFrame) -> DataFrame:
    """Day rows to add for the distinct ``run_date`` texts not yet in ``dates``.

    New ids follow the largest stored id in day order. The set of new days spans the batch's
    calendar, a handful of rows, so numbering them in one window is cheap.
    """
    fresh = (
        run_days.select(F.col("run_date").alias("obs_date")).distinct()
        .join(dates.select("obs_date"), "obs_date", "left_anti")
    )
    top = dates.agg(F.coalesce(F.max("date_id"), F.lit(0))).first()[0]
    numbered = fresh.withColumn("n", F.row_number().over(Window.orderBy("obs_date")))
    return numbered.select((F.lit(top) + F.col("n")).cast("long").alias("date_id"), "obs_date")


def register_days(store: Store, run_days: DataFrame) -> None:
    """Append the batch's unregistered run days to the day table, in one write.

    Existing rows and ids never change; running it again adds nothing.
    """
    store.append("obs_dates", new_days(store.dates, run_days))


def append_counts(store: Store, loaded: DataFrame) -> int:
    """Append one count row per loaded capture; returns how many rows were added.

    ``loaded`` carries capture_id, obs_date, region_id, price_range_id and rental_count. Day
    ids come from the day table (run days are registered first). New count ids are the
    largest stored id plus the capture's offset from the batch's smallest capture id, so
    they are unique, larger than every stored id and ordered like the captures.
    """
    spark = store.spark
    bounds = loaded.agg(F.min("capture_id").alias("lo"), F.count(F.lit(1)).alias("n")).first()
    if not bounds["n"]:
        return 0
    top = store.counts.agg(F.coalesce(F.max("count_id"), F.lit(0)).alias("top")).first()["top"]
    days = store.dates.select("date_id", F.col("obs_date").alias("day"))
    rows = (
        loaded.withColumn("day", day_text("obs_date"))
        .join(days, "day")
        .select(
            (F.lit(top) + 1 + F.col("capture_id") - F.lit(bounds["lo"])).alias("count_id"),
            "date_id", "region_id", "price_range_id", "rental_count",
        )
    )
    store.append("listing_counts", rows)
    return int(bounds["n"])


# -- snapshots ---------------------------------------------------------------------------------

def snapshot_root(store: Store) -> str:
    if store.root is None:
        raise PermissionError("snapshots are kept beside a writable store")
    return f"{store.root}/_snapshots"


def take_snapshot(store: Store, day: str) -> DataFrame:
    """Keep the state of every store table under ``snapshot_date=day``; a same-day repeat replaces it.

    Files of a store never change, so a snapshot is the list of the files that hold the table's rows
    at that moment, and costs as much for a large store as its file list does. Snapshots of other
    days are left as they are. Returns one row per table with the number of rows kept.
    """
    path = f"{snapshot_root(store)}/snapshot_date={day}"
    store.files().coalesce(1).write.mode("overwrite").parquet(path)
    kept = store.spark.read.schema(FILE_LIST).parquet(path).groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
    tables = store.spark.createDataFrame([(name,) for name in schemas.STORE_TABLES], "table_name string")
    return tables.join(kept, "table_name", "left").select(
        "table_name", F.to_date(F.lit(day)).alias("snapshot_date"), F.coalesce("row_count", F.lit(0)).alias("row_count"))


def snapshot_files(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The file list that the snapshot of ``day`` kept."""
    path = f"{root}/snapshot_date={day}"
    if not path_exists(spark, path):
        raise StoreMissingError(f"no snapshot on {day}")
    return spark.read.schema(FILE_LIST).parquet(path)


def read_snapshot_table(spark: SparkSession, root: str, name: str, day: str) -> DataFrame:
    """One table as it was on snapshot ``day``."""
    return read_files(spark, snapshot_files(spark, root, day).where(F.col("table_name") == name).collect(), schemas.STORE_TABLES[name])


def restore_snapshot(store: Store, day: str, target_root: str) -> Store:
    """The store as it was on snapshot ``day``, as a new store at ``target_root``.

    All four tables are restored together. No rows are copied: the new store borrows the files.
    """
    return borrowing_store(target_root, snapshot_files(store.spark, snapshot_root(store), day))
