"""Reports kept by the stream equal those computed from all lines at once, however the lines arrive."""

import json
import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_streaming import split_landing

from reelhouse.functions.numeric import rounded_mean
from reelhouse.operators.history import latest_film_records
from reelhouse.operators.refine import processed_rows
from reelhouse.streaming import live_reports


def batch_reports(spark, folder):
    lines = spark.read.parquet(f"{folder}/movie_records.parquet").select("record_id", "landed_at", "line")
    films = latest_film_records(processed_rows(lines, carry=("record_id", "landed_at")), (*live_reports.REPORTS, "imdb_rating", "runtime_minutes")).persist()
    for report in live_reports.REPORTS:
        grouped = films.where(F.col(report).isNotNull()).groupBy(F.col(report).cast("string").alias("value")).agg(
            F.count("*"), rounded_mean(F.col("imdb_rating"), 2), F.max("imdb_rating"), rounded_mean(F.col("runtime_minutes"), 0))
        yield from ((report, *row) for row in grouped.collect())
    films.unpersist()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reports_match_all_lines_after_a_restart(spark, data_dir, scratch, name):
    source, landing = os.path.join(data_dir, name), f"{scratch}/landing"
    split_landing(spark, source, "movie_records", landing, 3)
    last = f"{landing}/movie_records.parquet/part-002.parquet"
    shutil.move(last, f"{scratch}/last.parquet")
    live_reports.stream_live_reports(spark, landing, f"{scratch}/work")
    shutil.move(f"{scratch}/last.parquet", last)
    found = live_reports.stream_live_reports(spark, landing, f"{scratch}/work").collect()
    assert sorted(map(tuple, found)) == sorted(batch_reports(spark, source))


def test_changed_films_leave_their_old_groups(spark, scratch):
    """Made-up films: one changes its year and director, one loses the best rating, and an old line comes late."""
    def land(part, *films):
        rows = [(i, at, json.dumps({"Title": "A", "Year": year, "imdbRating": rating, "imdbID": film, "Director": who, "Runtime": "90 min"}))
                for i, at, film, year, rating, who in films]
        frame = spark.createDataFrame(rows, "record_id long, at long, line string")
        frame = frame.select("record_id", F.timestamp_seconds("at").alias("landed_at"), "line")
        pq.write_table(frame.toArrow(), f"{scratch}/in/movie_records.parquet/{part}.parquet")

    def stored():
        rows = live_reports.stream_live_reports(spark, f"{scratch}/in", f"{scratch}/work").collect()
        return {(r.report, r.group_value): tuple(r)[2:] for r in rows if r.report in ("decade", "director")}

    os.makedirs(f"{scratch}/in/movie_records.parquet")
    land("part-0", (1, 100, "t1", "1991", "9.0", "Ash"), (2, 100, "t2", "1992", "5.0", "Bo"))
    assert stored()["decade", "1990"] == (2, 7.0, 9.0, 90.0)
    land("part-1", (3, 200, "t1", "2001", "4.0", "Cy"), (4, 50, "t2", "1950", "9.9", "Old"))
    assert stored() == {("decade", "1990"): (1, 5.0, 5.0, 90.0), ("decade", "2000"): (1, 4.0, 4.0, 90.0),
                        ("director", "Bo"): (1, 5.0, 5.0, 90.0), ("director", "Cy"): (1, 4.0, 4.0, 90.0)}


def test_versions_change_only_with_newer_values_and_survive_a_replay(spark, scratch):
    """Made-up films: a batch that runs again finds the values from before it, and an older line changes nothing."""
    def batch(*rows):
        lines = [(film, (datetime(2024, 1, day), day, "1990", "old", "Drama", who, 5.0, None)) for film, day, who in rows]
        return spark.createDataFrame(lines, f"imdb_id string, version struct<{live_reports.VERSION}>")

    def changed(rows, batch_id):
        return {(r.imdb_id, r.version.director, r.replaced and r.replaced.director) for r in versions.add(rows, batch_id).collect()}

    versions = live_reports.Versions(spark, f"{scratch}/films")
    versions.start()
    assert changed(batch(("t1", 2, "Ash"), ("t1", 3, "Bo"), ("t2", 2, "Cy")), 0) == {("t1", "Bo", None), ("t2", "Cy", None)}
    for _ in range(2):
        assert changed(batch(("t1", 4, "Di"), ("t2", 1, "Old")), 1) == {("t1", "Di", "Bo")}
