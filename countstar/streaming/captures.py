"""Captures as a landing stream: deduplication, continuous ingest, health tally, live trend.

Landed pages are read with Structured Streaming's file source (``readStream.parquet``) and
processed per micro-batch in ``foreachBatch``. State lives in Parquet tables under the run's
state folder, on the shared storage the cluster names in ``spark.checkpoint.dir``, not in
executor memory:

* ``captures/``  every distinct capture once, one partition per batch;
* ``outcomes/``  the outcome of every capture, one partition per batch;
* ``health/``    the running tally, one partition per run day;
* ``trend/``     monthly sums and row counts, one partition per month.

Which captures have passed is kept by id in Spark's state store, so recognising a repeated
delivery costs a lookup for each landed row, however many batches came before. The store's counts
are read for the batch's months only. Each batch replaces its own ``batch_id`` folder, also when it
is empty, so a batch replayed after a failure rewrites exactly what it wrote before. Together with
the stream checkpoint, which records the files consumed and the state's versions, a stop and restart
neither loses nor repeats a capture.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countstar import schemas
from countstar.functions.dates import parse_day
from countstar.functions.page_text import results_text
from countstar.functions.text import parse_count
from countstar.operators import ingest, reports
from countstar.operators.star import star_rows, with_month
from countstar.sources import changes
from countstar.sources.store import Store, path_exists


def landing_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Captures landing in ``folder`` as a stream, with the declared capture schema."""
    reader = spark.readStream.schema(schemas.PAGE_CAPTURES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _write_partition(rows: DataFrame, path: str, column: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


@dataclass
class CaptureStream:
    """Per-batch processing of a capture landing stream.

    ``store`` is needed for ingest and trend; deduplication and the health tally need only
    the state folder.
    """

    spark: SparkSession
    state: str
    store: Store | None = None
    ingest: bool = False
    health: bool = False
    trend: bool = False

    # -- state tables ------------------------------------------------------------------------------
    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.state}/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _earlier(self, name: str, batch_id: int) -> DataFrame | None:
        table = self._read(name)
        return None if table is None else table.where(F.col("batch_id") < batch_id)

    def _write_batch(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Replace one batch's folder of a state table and read it back; an empty one keeps its columns."""
        path = f"{self.state}/{name}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def start(self) -> None:
        """Record where the store stood when the stream began (kept across restarts)."""
        if self.store is None or path_exists(self.spark, f"{self.state}/start"):
            return
        top = self.store.counts.agg(F.coalesce(F.max("count_id"), F.lit(0))).first()[0]
        if self.trend:
            self._rebuild_trend(None)
        # written last: a start that stopped before this line is done again in full
        self.spark.createDataFrame([(int(top),)], "start_count_id long").write.mode("overwrite").parquet(
            f"{self.state}/start")

    def _start_count_id(self) -> int:
        return self.spark.read.parquet(f"{self.state}/start").first()[0]

    # -- the batch function ---------------------------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self._write_batch(batch, "captures", batch_id)
        if self.health:
            self._update_health(fresh, batch_id)
        if self.ingest:
            loaded_months = self._ingest(fresh, batch_id)
            if self.trend:
                self._rebuild_trend(loaded_months)

    def _update_health(self, fresh: DataFrame, batch_id: int) -> None:
        events = fresh.select(
            parse_day("run_date").alias("run_date"), "capture_id", "region", "band", "status_code", "received_at",
            F.coalesce(ingest.status_ok("status_code") & parse_count(results_text("html")).isNotNull(),
                       F.lit(False)).alias("with_count"),
        )
        events = self._write_batch(events, "health_events", batch_id)
        all_events = self._read("health_events").where(F.col("batch_id") <= batch_id)
        touched = events.select("run_date").distinct()
        tally = health_tally(all_events.join(touched, "run_date", "left_semi"))
        _write_partition(tally, f"{self.state}/health", "run_date")

    def _ingest(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        store = self.store
        changes.register_days(store, fresh.select("run_date"))
        counts = store.counts_near(fresh)
        before = counts.where(F.col("count_id") <= F.lit(self._start_count_id()))
        classified = ingest.classify(fresh, store.dates, store.areas, store.bands, before, order="landed")
        earlier = self._earlier("outcomes", batch_id)
        if earlier is not None:
            taken = earlier.where(F.col("outcome") == "loaded").select(
                "obs_date", "region_id", "price_range_id").withColumn("taken", F.lit(True))
            classified = classified.join(taken, ["obs_date", "region_id", "price_range_id"], "left").withColumn(
                "outcome", F.when((F.col("outcome") == "loaded") & F.col("taken"), F.lit("superseded"))
                .otherwise(F.col("outcome"))).drop("taken")
        outcomes = self._write_batch(classified, "outcomes", batch_id)
        loaded = outcomes.where(F.col("outcome") == "loaded")
        days = store.dates.select("date_id", F.col("obs_date").alias("day"))
        keyed = loaded.withColumn("day", F.date_format("obs_date", "yyyy-MM-dd")).drop("date_id").join(days, "day")
        appended = counts.where(F.col("count_id") > F.lit(self._start_count_id()))
        pending = keyed.join(appended.select("date_id", "region_id", "price_range_id"),
                             ["date_id", "region_id", "price_range_id"], "left_anti")
        changes.append_counts(store, pending.select("capture_id", "obs_date", "region_id", "price_range_id",
                                                    "rental_count"))
        ingest.reject_rows(outcomes).write.mode("overwrite").parquet(f"{self.state}/rejects/batch_id={batch_id}")
        return loaded.select(F.trunc("obs_date", "month").alias("month")).distinct()

    def _rebuild_trend(self, months: DataFrame | None) -> None:
        store = self.store
        touched = None if months is None else [row.month for row in months.collect()]
        star = with_month(star_rows(store.read("listing_counts", touched), store.dates, store.areas, store.bands))
        if touched is not None:
            star = star.where(F.col("month").isin(touched))
        sums = star.groupBy("month", "period", "region", "band").agg(
            F.sum("rental_count").alias("total"), F.count(F.lit(1)).alias("n_rows"))
        _write_partition(sums, f"{self.state}/trend", "month")

    # -- results -------------------------------------------------------------------------------------
    def capture_table(self) -> DataFrame:
        cols = [f.name for f in schemas.PAGE_CAPTURES.fields]
        return self._read("captures").select(*cols)

    def outcome_table(self) -> DataFrame:
        return self._read("outcomes").select("capture_id", "outcome", "region_id", "price_range_id", "rental_count")

    def health_table(self) -> DataFrame:
        table = self._read("health")
        if table is None:  # no capture has landed yet
            table = health_tally(self._read("health_events"))
        return table.select(*HEALTH_COLUMNS)

    def trend_table(self) -> DataFrame:
        t = self._read("trend")
        return t.select("month", "period", "region", "band", (F.col("total") / F.col("n_rows")).alias("mean_count"),
                        "n_rows")


HEALTH_COLUMNS = ["run_date", "captures", "ok_pages", "client_errors", "server_errors", "no_response",
                  "with_count", "targets", "last_received"]


def health_tally(events: DataFrame) -> DataFrame:
    """Per run day: captures, status classes, pages with a readable count, targets, last landing."""
    s = F.col("status_code")
    return events.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(s == 200).alias("ok_pages"),
        F.count_if(s.between(400, 499)).alias("client_errors"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(s.isNull()).alias("no_response"),
        F.count_if("with_count").alias("with_count"),
        F.count_distinct("region", "band").alias("targets"),
        F.max("received_at").alias("last_received"),
    ).select(*HEALTH_COLUMNS)


def run_stream(spark: SparkSession, processor: CaptureStream, folder: str, checkpoint: str,
               file_glob: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True):
    """Run the landing stream through ``processor`` until all landed files are consumed.

    Only the first delivery of each capture reaches the processor.
    """
    processor.start()
    stream = landing_stream(spark, folder, file_glob, files_per_batch).dropDuplicates(["capture_id"])
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


__all__ = ["CaptureStream", "landing_stream", "run_stream", "health_tally", "reports"]
