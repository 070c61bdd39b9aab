"""Streaming jobs: results equal their batch definitions, and a restart neither loses nor repeats rows."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F
from reelhouse.operators.history import latest_film_records
from reelhouse.operators.refine import processed_rows
from reelhouse.streaming import jobs
from reelhouse.streaming.changelog import Changelog
from reelhouse.streaming.sources import table_stream


def split_landing(spark, src_dir, name, dst, parts):
    """Copy a landed table into ``parts`` files under ``dst`` by landing order, as arriving files would."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    order = next(c for c in ("landed_at", "rated_at", "requested_at") if c in table.column_names)
    table = table.sort_by(order)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_records_to_processed_with_restart(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, small_dir, "movie_records", landing, 4)
    staged = os.path.join(scratch, "later")
    os.makedirs(staged)
    landing_files = os.path.join(landing, "movie_records.parquet")
    for part in ("part-002.parquet", "part-003.parquet"):
        shutil.move(os.path.join(landing_files, part), os.path.join(staged, part))
    out, quarantine, ckpt = (os.path.join(scratch, x) for x in ("out", "quarantine", "ckpt"))
    jobs.run_records_to_processed(table_stream(spark, landing, "movie_records"), out, quarantine, ckpt)
    landing_files = os.path.join(landing, "movie_records.parquet")
    for part in ("part-002.parquet", "part-003.parquet"):
        shutil.move(os.path.join(staged, part), os.path.join(landing_files, part))
    jobs.run_records_to_processed(table_stream(spark, landing, "movie_records"), out, quarantine, ckpt)
    got = jobs.read_stream_table(spark, out)
    lines = spark.read.parquet(f"{small_dir}/movie_records.parquet")
    expect = processed_rows(lines.select("line"))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    kept, dropped = got.count(), spark.read.parquet(quarantine).count()
    scanned = lines.where(F.trim(F.col("line"), F.lit(" \t\n\r\f\u000b\u00a0")) != "").count()
    assert kept + dropped == scanned


def test_latest_film_state_matches_batch(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, small_dir, "movie_records", landing, 3)
    table = os.path.join(scratch, "films")
    jobs.run_latest_film_state(table_stream(spark, landing, "movie_records"), table, os.path.join(scratch, "ckpt"))
    got = jobs.read_film_table(spark, table)
    lines = spark.read.parquet(f"{small_dir}/movie_records.parquet").select("record_id", "landed_at", "line")
    expect = latest_film_records(processed_rows(lines, carry=("record_id", "landed_at"))).select(*got.columns)
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_ingest_responses_once_per_delivery(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, small_dir, "api_responses", landing, 3)
    table, raw, ckpt = (os.path.join(scratch, x) for x in ("found", "raw", "ckpt"))
    jobs.run_ingest_responses(table_stream(spark, landing, "api_responses"), table, raw, ckpt)
    jobs.run_ingest_responses(table_stream(spark, landing, "api_responses"), table, raw, ckpt)
    got = spark.read.schema(jobs.FOUND_SCHEMA).parquet(table)
    assert got.count() == got.select("response_id").distinct().count()
    from reelhouse.functions.responses import is_found

    expect = spark.read.parquet(f"{small_dir}/api_responses.parquet").where(is_found(F.col("body")))
    assert got.count() == expect.select("response_id").distinct().count()
    assert spark.read.text(raw).count() == got.count()


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_outcome_windows_count_every_delivery(spark, small_dir, scratch, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        check_outcome_windows(spark, small_dir, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_trending_counts_do_not_depend_on_arrival_order(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, small_dir, "viewer_ratings", landing, 3)
    folder = os.path.join(landing, "viewer_ratings.parquet")
    for age, part in enumerate(sorted(os.listdir(folder))):
        os.utime(os.path.join(folder, part), (1_700_000_000 - age * 1000,) * 2)
    log = os.path.join(scratch, "log")
    jobs.run_trending_counts(table_stream(spark, landing, "viewer_ratings", files_per_batch=1), log, os.path.join(scratch, "ckpt"))
    got = Changelog(log).total(spark, ["window_start", "imdb_id"], "ratings")
    ratings = spark.read.parquet(f"{small_dir}/viewer_ratings.parquet")
    assert got.agg(F.sum("ratings")).first()[0] == 4 * ratings.count()


def check_outcome_windows(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, small_dir, "api_responses", landing, 2)
    root = os.path.join(scratch, "w")
    jobs.run_outcome_windows(table_stream(spark, landing, "api_responses"), f"{root}/d", f"{root}/log", f"{root}/ckpt",
                             closed_path=f"{root}/closed")
    got = {(r["window_start"], r["class"]): r["deliveries"] for r in Changelog(f"{root}/log").current(spark, ["window_start", "class"]).collect()}
    from reelhouse.functions.responses import classify

    status, _ = classify(F.col("body"), F.col("transport_error"))
    allrows = spark.read.parquet(f"{small_dir}/api_responses.parquet").dropDuplicates(["response_id"]).select(
        F.window("fetched_at", "1 hour").start.alias("w"), status.alias("c"))
    upper = {(r["w"], r["c"]): r["count"] for r in allrows.groupBy("w", "c").count().collect()}
    assert got == upper
    closed = {(r["window_start"], r["class"]): r["deliveries"] for r in spark.read.parquet(f"{root}/closed").collect()}
    assert all(closed[k] == got[k] for k in closed)


def _run_in_two_parts(landing, scratch, run):
    """Run a stream over the first half of the landed files, then again after the rest land."""
    staged = os.path.join(scratch, "later")
    os.makedirs(staged, exist_ok=True)
    (table,) = os.listdir(landing)
    landing = os.path.join(landing, table)
    parts = sorted(os.listdir(landing))
    later = parts[len(parts) // 2:]
    for part in later:
        shutil.move(os.path.join(landing, part), os.path.join(staged, part))
    run()
    for part in later:
        shutil.move(os.path.join(staged, part), os.path.join(landing, part))
    run()


def test_film_state_resumes_after_stop(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    split_landing(spark, small_dir, "movie_records", landing, 4)
    table, ckpt = os.path.join(scratch, "films"), os.path.join(scratch, "ckpt")
    _run_in_two_parts(landing, scratch, lambda: jobs.run_latest_film_state(
        table_stream(spark, landing, "movie_records"), table, ckpt))
    got = jobs.read_film_table(spark, table)
    lines = spark.read.parquet(f"{small_dir}/movie_records.parquet").select("record_id", "landed_at", "line")
    expect = latest_film_records(processed_rows(lines, carry=("record_id", "landed_at"))).select(*got.columns)
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
