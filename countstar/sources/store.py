"""The count store: four Parquet tables (days, areas, bands, counts).

A store is a mapping from table name to a Parquet path. ``Store.at(root)`` lays the tables out
as ``<root>/<table>`` folders, the layout countstar writes; ``Store.from_tables_dir(folder)``
reads an exported store laid out as ``<folder>/<table>.parquet`` files. Every read uses the
declared schema, and a missing table is an error rather than an empty result.

The store is append-only. Writes add new part files and never rewrite existing ones, so a
reader that started before a write keeps a consistent view, and a failed write leaves the
earlier rows intact. Jobs that must rewrite (deduplication) write a new store.

Because files never change, a list of them is as good as a copy. A store can borrow the files of
another: ``<root>/_borrowed`` lists them, and only what is appended lies in the table folders.
Snapshots, restores and working stores are such lists, so their cost is that of the file list
and not of the rows. Files must stay as long as a list names them.

Counts are kept in one folder a month, so a job that asks about a few days reads only their months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countstar import schemas
from countstar.functions.dates import month_start, parse_day

#: The folder of a month's counts.
MONTH = T.StructField("month", T.DateType())


class StoreMissingError(FileNotFoundError):
    """A store table that a job needs does not exist."""


class StoreExistsError(FileExistsError):
    """A job refused to overwrite an existing store."""


def read_table(spark: SparkSession, path: str, schema, name: str | None = None) -> DataFrame:
    """Read one Parquet table with a declared schema; a missing path raises StoreMissingError."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise StoreMissingError(f"store table {name or path!r} is missing at {path}") from exc
        raise


def path_exists(spark: SparkSession, path: str, schema=None) -> bool:
    """True when a Parquet table can be opened at ``path``; with a ``schema``, also one without files."""
    try:
        (spark.read.schema(schema) if schema else spark.read).parquet(path).schema
        return True
    except AnalysisException:
        return False


#: A list of files that make up the tables; ``month`` is null for files that hold any month.
FILE_LIST = "table_name string, path string, month date, row_count long"


@dataclass
class Store:
    """Paths of the four store tables; see the module docstring for the layouts."""

    spark: SparkSession
    paths: dict[str, str]
    root: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Store":
        root = root.rstrip("/")
        return cls(spark, {name: f"{root}/{name}" for name in schemas.STORE_TABLES}, root)

    @classmethod
    def from_tables_dir(cls, spark: SparkSession, folder: str) -> "Store":
        folder = folder.rstrip("/")
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in schemas.STORE_TABLES}, None)

    # -- reading -----------------------------------------------------------------------------
    def _own(self, name: str) -> DataFrame:
        """The rows in the table's own folder, with the month that counts are kept under."""
        schema = schemas.STORE_TABLES[name]
        return read_table(self.spark, self.paths[name], schema if name != "listing_counts" else T.StructType([*schema, MONTH]), name)

    def _has_own(self, name: str) -> bool:
        return path_exists(self.spark, self.paths[name], schemas.STORE_TABLES[name])

    @cached_property
    def borrowed(self) -> list[Row] | None:
        """The files taken from other stores, which are fixed when a store is made, or None.

        Their names come to the driver, as the file names of every table do that Spark reads.
        """
        path = f"{self.root}/_borrowed"
        return self.spark.read.schema(FILE_LIST).parquet(path).collect() if self.root and path_exists(self.spark, path) else None

    def read(self, name: str, months: Sequence[dt.date] | None = None) -> DataFrame:
        """A table's rows. With ``months``, files of other months are not read."""
        schema = schemas.STORE_TABLES[name]
        parts = []
        if self.borrowed is None or self._has_own(name):
            rows = self._own(name)
            parts.append((rows if months is None else rows.where(F.col("month").isin(list(months)) | F.col("month").isNull())).select(schema.names))
        files = [f for f in self.borrowed or [] if f.table_name == name and (months is None or f.month is None or f.month in months)]
        if files or not parts:
            parts.append(read_files(self.spark, files, schema))
        return parts[0] if len(parts) == 1 else parts[0].union(parts[1])

    def files(self) -> DataFrame:
        """The list of all files that hold the store's rows now."""
        lists = []
        for name in schemas.STORE_TABLES:
            if self.borrowed is None or self._has_own(name):
                month = F.col("month") if name == "listing_counts" else F.lit(None).cast("date")
                lists.append(self._own(name).select(F.lit(name).alias("table_name"), F.col("_metadata.file_path").alias("path"), month.alias("month")))
        found = [reduce(DataFrame.union, lists).groupBy("table_name", "path", "month").agg(F.count(F.lit(1)).alias("row_count"))] if lists else []
        if self.borrowed is not None:
            found.append(self.spark.read.schema(FILE_LIST).parquet(f"{self.root}/_borrowed"))
        return reduce(DataFrame.union, found)

    def exists(self) -> bool:
        """True when any of the four tables is present."""
        return self.borrowed is not None or any(map(self._has_own, schemas.STORE_TABLES))

    def require(self) -> None:
        """Fail with a clear error unless all four tables are present."""
        missing = [] if self.borrowed is not None else [name for name in schemas.STORE_TABLES if not self._has_own(name)]
        if missing:
            raise StoreMissingError(f"store tables missing: {', '.join(missing)}")

    @property
    def counts(self) -> DataFrame:
        return self.read("listing_counts")

    def counts_near(self, days: DataFrame) -> DataFrame:
        """The counts of the months in which the days (``run_date`` texts) lie, and maybe others."""
        months = days.select(month_start(parse_day("run_date")).alias("month")).distinct()  # the calendar bounds them
        return self.read("listing_counts", [row.month for row in months.collect()])

    @property
    def dates(self) -> DataFrame:
        return self.read("obs_dates")

    @property
    def areas(self) -> DataFrame:
        return self.read("areas")

    @property
    def bands(self) -> DataFrame:
        return self.read("price_bands")

    # -- writing -----------------------------------------------------------------------------
    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to one table, in the table's column order and types; counts under their month."""
        if self.root is None:
            raise PermissionError("this store is an export folder; make a store of its own with branch() first")
        rows = rows.select([F.col(f.name).cast(f.dataType) for f in schemas.STORE_TABLES[name]])
        if name != "listing_counts":
            rows.write.mode("append").parquet(self.paths[name])
            return
        months = self.dates.groupBy("date_id").agg(F.min(month_start(parse_day("obs_date"))).alias("month"))
        placed = rows.join(months, "date_id", "left").select(*rows.columns, "month")
        placed.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(self.paths[name])

    def copy_to(self, root: str) -> "Store":
        """Write a copy of all four tables, which needs none of this store's files, at ``root``."""
        return create_store(self.spark, root, {name: self.read(name) for name in schemas.STORE_TABLES})

    def branch(self, root: str) -> "Store":
        """A new store at ``root`` that begins with this one's rows, without copying them."""
        return borrowing_store(root, self.files())


def read_files(spark: SparkSession, files: Sequence[Row], schema: T.StructType) -> DataFrame:
    """The rows of the listed files."""
    return spark.read.schema(schema).parquet(*(f.path for f in files)) if files else spark.createDataFrame([], schema)


def create_store(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> Store:
    """Write the tables as a new store, the missing ones empty; an existing store is never touched."""
    store = Store.at(spark, root)
    if store.exists():
        raise StoreExistsError(f"a store already exists at {root}")
    for name in ("obs_dates", "areas", "price_bands", "listing_counts"):  # days first, as counts look up their months
        store.append(name, tables[name] if name in tables else spark.createDataFrame([], schemas.STORE_TABLES[name]))
    return store


def borrowing_store(root: str, files: DataFrame) -> Store:
    """A new store at ``root`` whose rows lie in the listed files of others."""
    store = Store.at(files.sparkSession, root)
    if store.exists():
        raise StoreExistsError(f"a store already exists at {root}")
    files.coalesce(1).write.parquet(f"{store.root}/_borrowed")
    return Store.at(files.sparkSession, root)


def seed_store(spark: SparkSession, root: str, areas: DataFrame, bands: DataFrame) -> Store:
    """Create an empty store from area and band lists, refusing to overwrite one.

    Areas and bands are written unchanged; the day and count tables start empty.
    """
    return create_store(spark, root, {"areas": areas, "price_bands": bands})


def seed_summary(store: Store) -> DataFrame:
    """Rows held and repeated labels per store table, as a check after seeding."""
    parts = []
    for name, label in (("obs_dates", "obs_date"), ("areas", "region"), ("price_bands", "upper_limit"),
                        ("listing_counts", None)):
        table = store.read(name)
        if label is None:
            summary = table.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("long").alias("label_repeats"))
        else:
            summary = table.groupBy(label).count().agg(
                F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("row_count"),
                F.count_if(F.col("count") > 1).cast("long").alias("label_repeats"),
            )
        parts.append(summary.select(F.lit(name).alias("table_name"), "row_count", "label_repeats"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
