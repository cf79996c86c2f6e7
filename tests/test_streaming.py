"""Landing stream: results do not depend on batching, and a stop and restart loses or repeats
nothing."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from countstar import jobs
from countstar.functions.dates import parse_day
from countstar.functions.page_text import results_text
from countstar.functions.text import parse_count
from countstar.operators import ingest
from countstar.session import new_run_dir
from countstar.sources.store import Store
from countstar.streaming.captures import CaptureStream, health_tally, run_stream


def land_in_files(tables_dir: str, folder: str, n_files: int) -> list[str]:
    """Split the landed captures into files in landing order (received_at, capture_id)."""
    caps = pq.read_table(f"{tables_dir}/page_captures.parquet").sort_by(
        [("received_at", "ascending"), ("capture_id", "ascending")])
    os.makedirs(folder, exist_ok=True)
    paths = []
    step = -(-caps.num_rows // n_files)
    for i in range(n_files):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(caps.slice(i * step, step), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landed(spark, medium, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    staging = str(tmp_path_factory.mktemp("staging"))
    paths = land_in_files(medium, staging, 6)
    return folder, paths


def _move_in(paths, folder):
    for p in paths:
        os.replace(p, f"{folder}/{os.path.basename(p)}")


def test_stream_ingest_survives_restart_and_matches_one_batch(spark, medium, landed):
    folder, paths = landed
    run_dir = new_run_dir(spark, "test-stream")
    store = Store.from_tables_dir(spark, medium).copy_to(f"{run_dir}/store")
    base = Store.from_tables_dir(spark, medium)
    processor = CaptureStream(spark, f"{run_dir}/state", store, ingest=True, health=True, trend=True)

    _move_in(paths[:3], folder)
    run_stream(spark, processor, folder, f"{run_dir}/checkpoint", files_per_batch=1)
    first = processor.outcome_table().count()
    assert 0 < first
    _move_in(paths[3:], folder)
    restarted = CaptureStream(spark, f"{run_dir}/state", store, ingest=True, health=True, trend=True)
    run_stream(spark, restarted, folder, f"{run_dir}/checkpoint", files_per_batch=2)

    got = rows_of(restarted.outcome_table())
    caps = jobs.read_input(spark, medium, "page_captures")
    once = ingest.classify(caps, base.dates, base.areas, base.bands, base.counts, order="landed")
    assert got == rows_of(ingest.outcome_rows(once))

    # every loaded capture was appended once, and nothing else
    added = store.counts.count() - base.counts.count()
    assert added == once.where("outcome = 'loaded'").count()

    # the running health tally equals a tally over all distinct captures
    distinct = caps.dropDuplicates(["capture_id"]).select(
        parse_day("run_date").alias("run_date"), "capture_id", "region", "band", "status_code", "received_at",
        F.coalesce(ingest.status_ok("status_code") & parse_count(results_text("html")).isNotNull(),
                   F.lit(False)).alias("with_count"))
    assert rows_of(restarted.health_table()) == rows_of(health_tally(distinct))

    # the live trend equals monthly means over the store as the stream left it
    from countstar.operators import reports
    from countstar.operators.star import star_rows

    means = reports.monthly_average(star_rows(store.counts, store.dates, store.areas, store.bands))
    assert rows_of(restarted.trend_table().select("month", "region", "band", "mean_count")) == rows_of(
        means.select("month", "region", "band", "avg_count"))


def test_stream_starts_with_an_empty_file(spark, medium, tmp_path):
    caps = pq.read_table(f"{medium}/page_captures.parquet").slice(0, 200)
    landing, state = tmp_path / "landing", f"{new_run_dir(spark, 'test-empty')}"
    landing.mkdir()
    pq.write_table(caps.slice(0, 0), landing / "a.parquet")
    store = Store.from_tables_dir(spark, medium).copy_to(f"{state}/store")
    processor = CaptureStream(spark, f"{state}/state", store, ingest=True, health=True, trend=True)
    run_stream(spark, processor, str(landing), f"{state}/checkpoint", files_per_batch=1)
    for table in (processor.capture_table(), processor.outcome_table(), processor.health_table()):
        assert table.count() == 0
    pq.write_table(caps, landing / "b.parquet")
    run_stream(spark, processor, str(landing), f"{state}/checkpoint", files_per_batch=1)
    distinct = len(set(caps["capture_id"].to_pylist()))
    assert processor.capture_table().count() == processor.outcome_table().count() == distinct
    assert processor.health_table().agg(F.sum("captures")).first()[0] == distinct


def test_start_interrupted_before_its_marker_is_done_again(spark, medium):
    run_dir = new_run_dir(spark, "test-start")
    store = Store.from_tables_dir(spark, medium).copy_to(f"{run_dir}/store")

    class Stopped(CaptureStream):
        def _rebuild_trend(self, months):
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        Stopped(spark, f"{run_dir}/state", store, trend=True).start()
    again = CaptureStream(spark, f"{run_dir}/state", store, trend=True)
    again.start()
    assert again.trend_table().count() == jobs.monthly_average(spark, medium).count()


def test_dedup_stream_passes_each_capture_once(spark, medium):
    out = jobs.capture_dedup_stream(spark, medium)
    caps = jobs.read_input(spark, medium, "page_captures")
    assert out.count() == caps.select("capture_id").distinct().count()
    assert rows_of(out.drop("html")) == rows_of(caps.dropDuplicates(["capture_id"]).drop("html"))


@pytest.fixture(scope="module")
def in_parts(small, tmp_path_factory) -> str:
    """The small tables with the captures as a folder of part files, as Spark writes a table."""
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(small):
        if name != "page_captures.parquet":
            os.symlink(f"{small}/{name}", folder / name)
    land_in_files(small, str(folder / "page_captures.parquet"), 3)
    return str(folder)


def test_dedup_stream_reads_a_table_of_part_files(spark, small, in_parts):
    want = rows_of(jobs.read_input(spark, small, "page_captures").dropDuplicates(["capture_id"]))
    assert want and rows_of(jobs.capture_dedup_stream(spark, in_parts)) == want


def test_stream_ingest_reads_a_table_of_part_files(spark, small, in_parts):
    want = rows_of(jobs.capture_stream_ingest(spark, small))
    assert want and rows_of(jobs.capture_stream_ingest(spark, in_parts)) == want


def test_health_stream_reads_a_table_of_part_files(spark, small, in_parts):
    want = rows_of(jobs.run_health_stream(spark, small))
    assert want and rows_of(jobs.run_health_stream(spark, in_parts)) == want
