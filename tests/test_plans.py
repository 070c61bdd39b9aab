"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from reelhouse.operators import history, reports
from reelhouse.operators.refine import processed_rows
from reelhouse.plans import ingest_jobs
from reelhouse.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def processed(spark, small_dir):
    return processed_rows(read_table(spark, small_dir, "movie_records").select("line"))


def test_top_k_is_take_ordered(processed):
    plan = plan_of(reports.top_rated(processed))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan


def test_per_group_top_k_limits_before_shuffle(processed):
    plan = plan_of(reports.top_rated_per_decade(processed))
    assert plan.count("WindowGroupLimit") >= 2


def test_json_parsed_once_per_line(processed):
    plan = plan_of(reports.by_decade(processed))
    assert len(re.findall(r"parseJson", plan)) == 1


def test_reports_stay_in_the_jvm(processed):
    for report in (reports.by_decade, reports.popular_genres, reports.best_directors, reports.genre_breakdown):
        plan = plan_of(report(processed))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = reports.by_decade(processed_rows(spark.read.parquet(f"{small_dir}/movie_records.parquet").select("line")))
    assert re.search(r"FileScan parquet \[line#\d+\]", plan_of(df))
    assert "ReadSchema: struct<line:string>" in plan_of(df)


def test_latest_record_aggregates_partially(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/movie_records.parquet").select("record_id", "landed_at", "line")
    plan = plan_of(history.latest_film_records(processed_rows(lines, carry=("record_id", "landed_at"))))
    assert "Window" not in plan
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_titles_normalised_once_per_task(spark, small_dir):
    plan = plan_of(ingest_jobs.new_titles_to_fetch(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 2  # requested titles and catalogue titles
