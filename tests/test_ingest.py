"""Lookup outcomes and ingest reports against a plain-Python reading of the same rows."""

import json
import os

import pandas as pd
import pytest

from reelhouse.operators import ingest


def brute_outcome(resp):
    """Status and reason of one chosen response row (None when no row), by direct JSON decoding."""
    if resp is None:
        return "error", "no response"
    body, terr = resp["body"], resp["transport_error"]
    if body is None:
        return "error", terr if terr is not None else "no response"
    text = body.strip(" \t\n\r\f\v\u00a0")
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "error", terr if terr is not None else "invalid JSON"
    if obj.get("Response") == "True":
        return "found", None
    err = obj.get("Error")
    return "not_found", err if isinstance(err, str) else "Unknown error"


def brute_outcomes(requests: pd.DataFrame, responses: pd.DataFrame):
    responses = responses.sort_values(["fetched_at", "response_id"])
    chosen = responses.groupby("request_id").tail(1).set_index("request_id")
    out = {}
    for r in requests.itertuples():
        resp = chosen.loc[r.request_id] if r.request_id in chosen.index else None
        status, reason = brute_outcome(resp)
        out[r.request_id] = (None if resp is None else int(resp["response_id"]), status, reason)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookup_outcomes_match_direct_decoding(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    req = spark.read.parquet(f"{d}/title_requests.parquet")
    resp = spark.read.parquet(f"{d}/api_responses.parquet")
    got = {r["request_id"]: (r["response_id"], r["status"], r["reason"]) for r in ingest.lookup_outcomes(req, resp).collect()}
    assert got == brute_outcomes(req.toPandas(), resp.toPandas())


def test_made_up_bodies(spark):
    # Made-up service answers covering every outcome kind.
    requests = spark.createDataFrame(
        [(i, 0, f"T{i}") for i in range(1, 10)], "request_id long, run_id long, request_title string"
    ).selectExpr("*", "timestamp'2024-01-01 00:00:00' as requested_at")
    rows = [
        (1, 1, '{"Response":"True","Title":"T1"}', None),
        (2, 2, None, "timeout"),
        (3, 3, "<html>502</html>", None),
        (4, 4, '{"Response":"False","Error":"No match"}', None),
        (5, 5, '{"Response":"False"}', None),
        (6, 6, '{"Response":true}', None),
        (7, 7, '  {"Response":"True",\n "Title":"T7"}  ', None),
        (8, 8, '{"Response":"False","Error":{"code":1}}', None),
    ]
    responses = spark.createDataFrame(rows, "response_id long, request_id long, body string, transport_error string")
    responses = responses.selectExpr("*", "timestamp'2024-01-01 00:00:01' as fetched_at")
    got = {r["request_id"]: (r["status"], r["reason"]) for r in ingest.lookup_outcomes(requests, responses).collect()}
    assert got == {
        1: ("found", None), 2: ("error", "timeout"), 3: ("error", "invalid JSON"),
        4: ("not_found", "No match"), 5: ("not_found", "Unknown error"), 6: ("not_found", "Unknown error"),
        7: ("found", None), 8: ("not_found", "Unknown error"), 9: ("error", "no response"),
    }
    tally = ingest.ingest_tally(ingest.lookup_outcomes(requests, responses)).first()
    assert (tally["requested"], tally["succeeded"], tally["failed"]) == (9, 2, 7)


def test_latest_response_wins_and_copies_collapse(spark):
    requests = spark.createDataFrame([(1, 0, "A")], "request_id long, run_id long, request_title string")
    rows = [
        (10, 1, "2024-01-01 00:00:00", None, "timeout"),
        (11, 1, "2024-01-01 00:05:00", '{"Response":"True"}', None),
        (11, 1, "2024-01-01 00:05:00", '{"Response":"True"}', None),
    ]
    responses = spark.createDataFrame(rows, "response_id long, request_id long, fetched_at string, body string, transport_error string")
    responses = responses.selectExpr("response_id", "request_id", "cast(fetched_at as timestamp) fetched_at", "body", "transport_error")
    (row,) = ingest.lookup_outcomes(requests, responses).collect()
    assert (row["response_id"], row["status"]) == (11, "found")
    (dup,) = ingest.duplicate_deliveries(responses).collect()
    assert (dup["rows"], dup["deliveries"], dup["exact_copies"]) == (3, 2, 1)


def test_title_key_normalisation(spark):
    from pyspark.sql import functions as F

    from reelhouse.functions.text import title_key

    titles = ["  The  Café ", "the café", "THE\tCAFÉ", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(title_key(F.col("t"))).collect()]
    assert got == ["the café", "the café", "the café", None]


def test_two_objects_are_not_one(spark):
    from reelhouse.sources.raw_zone import scan_json_lines

    lines = ['{"Title":"a"}', '{"Title":"a"}{"Title":"b"}', '{"Title":"a"},{"Title":"b"}', '{"Title":"a"} {}', '["Title"]', '{"Title":']
    got = scan_json_lines(spark.createDataFrame(list(enumerate(lines)), "record_id long, line string")).orderBy("record_id").collect()
    assert [r.parse_ok for r in got] == [True, False, False, False, False, False]
    assert got[0].Title == "a"
