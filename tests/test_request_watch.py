"""Watches over requests and retries, cut into batches with restarts, against a plain reading of the tables."""

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from test_streaming import split_landing

from reelhouse.sources.tables import read_table
from reelhouse.streaming import requests as watch
from reelhouse.streaming.sources import table_stream

HOUR = dt.timedelta(hours=1)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def landing(request, data_dir, scratch):
    """Both tables in four files each, the last two of them not there yet."""
    source, folder, later = os.path.join(data_dir, request.param), f"{scratch}/landing", f"{scratch}/later"
    for name in ("title_requests", "api_responses"):
        split_landing(None, source, name, folder, 4)
        os.makedirs(f"{later}/{name}.parquet")
    move(folder, later, ("title_requests", "api_responses"))
    return source, folder, later


def move(source, target, names, parts=("part-002.parquet", "part-003.parquet")):
    for name in names:
        for part in parts:
            shutil.move(f"{source}/{name}.parquet/{part}", f"{target}/{name}.parquet/{part}")


def plain_answers(folder):
    answers = {}
    for r in table(folder, "api_responses"):
        if r["body"] is not None:
            answers.setdefault(r["request_id"], []).append((r["landed_at"], r["response_id"]))
    for q in table(folder, "title_requests"):
        in_time = [a for a in answers.get(q["request_id"], []) if q["requested_at"] <= a[0] <= q["requested_at"] + HOUR]
        at, response = min(in_time, default=(None, None))
        yield q["request_id"], response is not None, response, at and at.replace(tzinfo=None)


@pytest.mark.parametrize("ahead", ["title_requests", "api_responses"])
def test_answers_do_not_depend_on_batches(spark, landing, scratch, ahead):
    source, folder, later = landing
    answers, spark_tz = f"{scratch}/answers", spark.conf.get("spark.sql.session.timeZone")
    behind = ({"title_requests", "api_responses"} - {ahead}).pop()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        for names, part in (((), 2), ((ahead,), 2), ((behind,), 2), ((ahead, behind), 3)):
            move(later, folder, names, [f"part-{part:03d}.parquet"])
            streams = [table_stream(spark, folder, name, files_per_batch=1) for name in ("title_requests", "api_responses")]
            watch.run_unanswered_requests(*streams, answers, f"{scratch}/ckpt")
        reported = spark.read.parquet(answers)
        found = watch.request_answers(spark.read.parquet(f"{folder}/title_requests.parquet"), reported)
        rows = {(r.request_id, r.answered, r.response_id, r.answered_at) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", spark_tz)
    expected = set(plain_answers(source))
    assert rows == expected
    unanswered = [r.request_id for r in reported.where("response_id IS NULL").collect()]
    assert len(unanswered) == len(set(unanswered)) and set(unanswered) <= {r[0] for r in expected if not r[1]}
    clock = min(max(r["requested_at"] for r in table(source, "title_requests")), max(r["landed_at"] for r in table(source, "api_responses")))
    over = {q["request_id"] for q in table(source, "title_requests") if q["requested_at"] + HOUR < clock - dt.timedelta(minutes=1)}
    assert {r[0] for r in expected if not r[1]} & over <= set(unanswered)


def fails(row):
    try:
        body = json.loads((row["body"] or "").strip(" \t\n\r\f\v "))
    except ValueError:
        body = None
    return not isinstance(body, dict) or row["http_status"] == 401


def plain_schedule(folder):
    titles = {q["request_id"]: " ".join((q["request_title"] or "").lower().split()) for q in table(folder, "title_requests")}
    seen = {}
    for r in table(folder, "api_responses"):
        if titles.get(r["request_id"]):
            seen.setdefault(titles[r["request_id"]], set()).add((r["fetched_at"], r["response_id"], fails(r)))
    for title, responses in seen.items():
        count = 0
        for at, _, failed in sorted(responses):
            count = count + 1 if failed else 0
        if count:
            yield title, count, at.replace(tzinfo=None), (at + min(dt.timedelta(minutes=10) * 2 ** (count - 1), dt.timedelta(days=1))).replace(tzinfo=None)


def test_schedule_does_not_depend_on_batches(spark, landing, scratch):
    source, folder, later = landing
    spark_tz = spark.conf.get("spark.sql.session.timeZone")
    move(later, folder, ("title_requests",))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        for arrived in ((), ("api_responses",)):
            move(later, folder, arrived)
            found = [tuple(r) for r in watch.stream_retry_schedule(spark, folder, work_dir=f"{scratch}/work").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", spark_tz)
    assert sorted(found) == sorted(plain_schedule(source))
    changes = spark.read.parquet(f"{scratch}/work/retries")
    assert changes.where("due").count() > 0 and changes.where("due AND failures = 0").count() == 0


def test_titles_are_followed_row_by_row(spark, small_dir):
    changes = watch.retry_changes(table_stream(spark, small_dir, "api_responses"), read_table(spark, small_dir, "title_requests"))
    plan = changes._jdf.queryExecution().analyzed().toString()
    assert "TransformWithState" in plan and "InPandas" not in plan


def test_retries_are_published_once_due_and_withdrawn(spark, scratch):
    """Made-up responses, one file per run: repeated ones, one that lands late, and some without a title or a request."""
    start, store = dt.datetime(2024, 5, 1, tzinfo=dt.UTC), spark.conf.get(watch.STATE_STORE)
    requests = [(1, "r", "Lost  Film", start), (2, "r", "lost film", start), (3, "r", "Found", start), (4, "r", None, start), (5, "r", " ", start)]
    spark.createDataFrame(requests, "request_id long, run_id string, request_title string, requested_at timestamp").write.parquet(f"{scratch}/title_requests.parquet")

    def land(*rows):
        """Rows of response, request, minute of fetching, minute of landing and body; returns what the run published."""
        at = [(i, q, start + dt.timedelta(minutes=f), start + dt.timedelta(minutes=n), 200, body, None) for i, q, f, n, body in rows]
        columns = "response_id long, request_id long, fetched_at timestamp, landed_at timestamp, http_status int, body string, transport_error string"
        spark.createDataFrame(at, columns).coalesce(1).write.mode("append").parquet(f"{scratch}/api_responses.parquet")
        current = watch.stream_retry_schedule(spark, scratch, work_dir=f"{scratch}/work").collect()
        published = [tuple(r) for r in spark.table("movies_db.title_retries").orderBy("batch").select("title_key", "failures", "due").collect()]
        new = published[len(seen):]
        seen.extend(new)
        return new, [(r.title_key, r.failures) for r in current]

    seen, answer = [], '{"Response": "True"}'
    assert land((1, 1, 0, 1, None), (1, 1, 0, 1, None), (2, 4, 0, 1, None), (3, 5, 0, 1, None), (4, 99, 0, 1, None)) == (
        [("lost film", 1, False)], [("lost film", 1)])
    assert land((5, 2, 2, 3, "cut off {")) == ([("lost film", 2, False)], [("lost film", 2)])
    assert land((6, 3, 59, 60, answer)) == ([("lost film", 2, True)], [("lost film", 2)])
    assert land((7, 1, 1, 61, answer)) == ([("lost film", 1, True)], [("lost film", 1)])
    assert land((8, 2, 61, 62, answer)) == ([("lost film", 0, False)], [])
    assert land((9, 1, 3, 63, None)) == ([], [])
    assert spark.conf.get(watch.STATE_STORE) == store


def test_waits_grow_up_to_a_day():
    assert [watch.retry_time(n, 0) // watch.SECOND for n in (1, 2, 3, 8, 9, 500)] == [600, 1200, 2400, 76_800, 86_400, 86_400]
