"""What jobs publish beside their results, failed registrations, and streams that go on where they stopped."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import audience_jobs, ingest_jobs, publish, quality_jobs, refresh
from reelhouse.sources import catalog
from reelhouse.sources.raw_zone import scan_json_lines
from reelhouse.streaming import jobs


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_publishes_table_and_counts(spark, small_dir):
    table = refresh.raw_to_processed(spark, small_dir)
    counts = spark.table("movies_db.refresh_counts").first()
    assert tuple(counts) == tuple(quality_jobs.row_counts(spark, small_dir).first())[:2]
    assert spark.table("movies_db.processed_movies").count() == table.count() == counts["rows_kept"]
    quality_jobs.infer_schema(spark, small_dir)
    assert spark.table("movies_db.processed_columns").count() == 27


def test_quarantine_lies_beside_its_table(spark, small_dir):
    dropped = quality_jobs.quarantine_records(spark, small_dir)
    folder = os.path.dirname(os.path.dirname(dropped.inputFiles()[0].removeprefix("file://")))
    assert {"processed", "quarantine"} <= set(os.listdir(folder))
    assert spark.table("movies_db.quarantined_lines").count() == dropped.count()


def test_ingest_publishes_rejects_counts_and_lines(spark, small_dir):
    outcomes = ingest_jobs.ingest_titles(spark, small_dir)
    counts = spark.table("movies_db.ingest_counts").first()
    assert counts["requested"] == outcomes.count()
    assert spark.table("movies_db.ingest_rejects").count() == counts["failed"]
    assert spark.table("movies_db.ingested_lines").count() == counts["succeeded"]


def test_recommendations_publish_their_error(spark, small_dir):
    audience_jobs.recommend_films(spark, small_dir)
    error = spark.table("movies_db.recommendation_error").first()
    assert error["holdout_ratings"] > 0 and error["model_rmse"] > 0


def test_reports_are_published_by_name(spark, small_dir):
    for r in publish.run_reports(spark, small_dir).collect():
        assert spark.table(f"movies_db.report_{r['report']}").count() == r["result_rows"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_full_refresh_reads_no_table_again_to_register_it(spark, data_dir, folder, monkeypatch):
    register = catalog.register_tables

    def fail_if_read(*args):
        return register(*args).select(F.raise_error(F.lit("counted again")))

    monkeypatch.setattr(publish, "register_tables", fail_if_read)
    counts = publish.refresh_all(spark, f"{data_dir}/{folder}").first()
    assert spark.table("movies_db.movies").count() == counts["rows_read"] > 0
    assert spark.table("movies_db.processed_movies").count() == counts["rows_kept"] > 0


def test_failed_registration_keeps_the_earlier_table(spark, small_dir, monkeypatch):
    publish.refresh_all(spark, small_dir)
    before = rows_of(spark.table("movies_db.processed_movies").select("imdb_id", "title"))

    def fail(*args):
        raise RuntimeError("no catalog")

    monkeypatch.setattr(catalog, "create_processed_version", fail)
    with pytest.raises(publish.StageFailed, match="registration"):
        publish.refresh_all(spark, small_dir)
    assert rows_of(spark.table("movies_db.processed_movies").select("imdb_id", "title")) == before
    assert spark.table("movies_db.movies").count() > 0


def test_numbers_stay_as_written(spark):
    # Made-up lines: bare numbers, one of them also in a nested object, and text that looks like a member.
    lines = ['{"Title": "a", "imdbRating": 7.30, "Year": 1e3}', '{"Error": {"Year": 1}, "Year": 2.0}', '{"Title": "\\"Year\\": 5", "Year": "6"}']
    got = scan_json_lines(spark.createDataFrame([(x,) for x in lines], "line string"), keep=()).collect()
    assert [(r["imdbRating"], r["Year"]) for r in got[::2]] == [("7.30", "1e3"), (None, "6")]
    assert float(got[1]["Year"]) == 2


@pytest.mark.parametrize("job, table, order", [
    (jobs.stream_ingest_responses, "api_responses", "landed_at"),
    (jobs.stream_outcome_windows, "api_responses", "fetched_at"),
    (jobs.stream_records_to_processed, "movie_records", "landed_at"),
    (jobs.stream_latest_film_state, "movie_records", "landed_at"),
    (jobs.stream_rating_counts, "viewer_ratings", "rated_at"),
    (jobs.stream_trending_films, "viewer_ratings", "rated_at"),
])
def test_stream_jobs_go_on_where_they_stopped(spark, small_dir, scratch, job, table, order):
    rows = pq.read_table(f"{small_dir}/{table}.parquet").sort_by(order)
    landing = f"{scratch}/landing/{table}.parquet"
    os.makedirs(landing)
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), f"{landing}/part-0.parquet")
    first = job(spark, f"{scratch}/landing").count()
    pq.write_table(rows.slice(half), f"{scratch}/part-1.parquet")
    shutil.move(f"{scratch}/part-1.parquet", f"{landing}/part-1.parquet")
    resumed = rows_of(job(spark, f"{scratch}/landing"))
    assert first <= len(resumed)
    assert resumed == rows_of(job(spark, small_dir, work_dir=f"{scratch}/whole"))
