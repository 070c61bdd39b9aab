"""Film periods, catalogue values at rating time, unpacked ratings, refresh history and the dashboard cube."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from reelhouse.operators.history import PERIOD_VALUES
from reelhouse.operators.scores import unpack_ratings
from reelhouse.plans import audience_jobs, catalog_reports, ingest_jobs, quality_jobs
from reelhouse.plans.catalog_reports import processed


def landed(spark, folder):
    """Per film its landings in order; of lines that landed together the one with the highest key."""
    films = defaultdict(dict)
    rows = processed(spark, folder, carry=("record_id", "landed_at")).where("imdb_id IS NOT NULL")
    for r in sorted(rows.collect(), key=lambda r: (r["landed_at"], r["record_id"])):
        films[r["imdb_id"]][r["landed_at"]] = r
    return films


def test_film_history(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        expect = {}
        for film, rows in landed(spark, folder).items():
            periods = []
            for at, r in rows.items():
                values = tuple(r[c] for c in PERIOD_VALUES)
                if not periods or periods[-1][0] != values:
                    periods.append((values, at))
            for i, (values, at) in enumerate(periods):
                expect[film, i + 1] = (*values, at, periods[i + 1][1] if i + 1 < len(periods) else None)
        got = catalog_reports.film_history(spark, folder).collect()
        assert len(got) == len(expect)
        assert {(r["imdb_id"], r["version"]): tuple(r)[2:] for r in got} == expect
        assert spark.table("movies_db.film_history").count() == len(expect)


def test_catalog_at_rating(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        films = landed(spark, folder)
        ratings = spark.read.parquet(f"{folder}/viewer_ratings.parquet").collect()
        expect = []
        for r in ratings:
            known = [x for at, x in films.get(r["imdb_id"], {}).items() if at <= r["rated_at"]]
            last = (known[-1]["imdb_rating"], known[-1]["imdb_votes"], known[-1]["landed_at"]) if known else (None, None, None)
            expect.append((r["rating_id"], r["viewer_id"], r["imdb_id"], r["stars"], r["rated_at"], *last))
        got = [tuple(r) for r in audience_jobs.catalog_at_rating(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(expect, key=repr)


def test_unpack_ratings(spark):
    # Made-up records: entries of other kinds, a number as value, no list, and a cut-off line.
    entries = [{"Source": "Jury", "Value": "7.4/10"}, "text", {"Source": "Meter", "Value": 5}, {"Value": "N/A/10"}]
    lines = [json.dumps({"imdbID": "tt1", "Ratings": entries}), '{"imdbID": "tt2", "Ratings": "none"}', '{"Ratings": [{"Source"']
    got = unpack_ratings(spark.createDataFrame(list(enumerate(lines)), "record_id long, line string")).collect()
    assert sorted(tuple(r) for r in got) == [
        (0, 1, "tt1", "Jury", "7.4/10", 74.0), (0, 3, "tt1", "Meter", None, None), (0, 4, "tt1", None, "N/A/10", None)]


def test_refresh_history_keeps_one_row_per_day(spark, small_dir):
    first = {r["refresh_date"]: tuple(r)[1:] for r in quality_jobs.refresh_history(spark, small_dir).collect()}
    again = quality_jobs.refresh_history(spark, small_dir).collect()
    assert {r["refresh_date"]: tuple(r)[1:] for r in again} == first and len(again) == len(first)
    assert first[max(first)] == tuple(quality_jobs.row_counts(spark, small_dir).first())
    counts = [first[d] for d in sorted(first)]
    assert all(a[i] <= b[i] for a, b in zip(counts, counts[1:]) for i in range(3))


def test_dashboard_cube(spark, small_dir):
    cube = catalog_reports.dashboard_cube(spark, small_dir).collect()
    rows = processed(spark, small_dir).collect()
    names = [c for c in ("decade", "primary_genre", "rating_category", "popularity_tier")]
    expect = defaultdict(lambda: [0, set()])
    for r in rows:
        for k in range(16):
            used = [n for i, n in enumerate(names) if k >> i & 1]
            cell = expect[(",".join(used), *(r[n] if n in used else None for n in names))]
            cell[0] += 1
            cell[1] |= {r["imdb_id"]} - {None}
    assert {tuple(r)[:5]: tuple(r)[5:7] for r in cube} == {k: (n, len(ids)) for k, (n, ids) in expect.items()}
    total = next(r for r in cube if r["grouped_by"] == "")
    assert abs(total["avg_rating"] - sum(r["imdb_rating"] for r in rows) / len(rows)) <= 0.0051


def test_title_match_rate(spark, small_dir):
    got = ingest_jobs.title_match_rate_by_run(spark, small_dir).collect()
    found = {r["run_id"]: r["found"] for r in ingest_jobs.run_summary(spark, small_dir).collect()}
    assert {r["run_id"]: r["found"] for r in got} == found
    kinds = ingest_jobs.title_mismatches(spark, small_dir).where("match_kind = 'different'").count()
    assert sum(r["different"] for r in got) == kinds


def test_fetch_plan_fills_days_in_order(spark, small_dir):
    plan = ingest_jobs.plan_daily_fetches(spark, small_dir, quota=7).orderBy("position").collect()
    titles = ingest_jobs.new_titles_to_fetch(spark, small_dir).orderBy(F.desc("requests"), "title_key").collect()
    assert [(r["title_key"], r["requests"], r["request_title"]) for r in plan] == [tuple(r) for r in titles]
    assert [r["fetch_day"] for r in plan] == [i // 7 + 1 for i in range(len(plan))]
