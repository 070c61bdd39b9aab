"""Title-key queries and schema inference against plain Python over the landed rows."""

import json
import os
import unicodedata

import pyarrow.parquet as pq

from reelhouse.plans import ingest_jobs, quality_jobs


def key(t):
    return None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split())


def test_new_titles_to_fetch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    catalogue = set()
    for line in pq.read_table(f"{folder}/movie_records.parquet", columns=["line"]).column(0).to_pylist():
        text = line.strip(" \t\n\r\f\v\u00a0").removeprefix("\ufeff").strip(" \t\n\r\f\v\u00a0")
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("Title"), str):
            catalogue.add(key(obj["Title"]))
    expect = {}
    for t in pq.read_table(f"{folder}/title_requests.parquet", columns=["request_title"]).column(0).to_pylist():
        k = key(t)
        if not k or k in catalogue:
            continue
        n, sample = expect.get(k, (0, t))
        expect[k] = (n + 1, min(sample, t))
    got = {r["title_key"]: (r["requests"], r["sample_title"]) for r in ingest_jobs.new_titles_to_fetch(spark, folder).collect()}
    assert got == expect


def test_title_mismatch_kinds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for r in ingest_jobs.title_mismatches(spark, folder).collect():
        req, ret = r["request_title"], r["returned_title"]
        expect = "exact" if req == ret else "case_or_space" if ret is not None and key(req) == key(ret) else "different"
        assert r["match_kind"] == expect


def test_infer_schema(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    present, kinds = {}, {}

    def kind(v):
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "bigint"
        if isinstance(v, float):
            return "double"
        if isinstance(v, str):
            return "string"
        if isinstance(v, list) and v and all(isinstance(e, dict) and all(isinstance(x, str) for x in e.values()) for e in v):
            names = sorted({n for e in v for n in e})
            return "array<struct<" + ",".join(f"{n}:string" for n in names) + ">>"
        return "other"

    for line in pq.read_table(f"{folder}/movie_records.parquet", columns=["line"]).column(0).to_pylist():
        text = line.strip(" \t\n\r\f\v\u00a0").removeprefix("\ufeff").strip(" \t\n\r\f\v\u00a0")
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for name, value in obj.items():
            present[name] = present.get(name, 0) + 1
            if value is not None:
                kinds.setdefault(name, set()).add(kind(value))
    expect = {}
    for name, n in present.items():
        ks = kinds.get(name, set())
        expect[name] = (next(iter(ks)) if len(ks) == 1 and "other" not in ks else "string", n)
    got = {r["field"]: (r["data_type"], r["lines_present"]) for r in quality_jobs.infer_schema(spark, folder).collect()}
    assert got == expect


def test_processed_schema_report(spark, small_dir):
    rows = quality_jobs.processed_schema(spark, small_dir).collect()
    assert len(rows) == 27
    assert (rows[0]["column_name"], rows[0]["data_type"]) == ("title", "string")
    assert ("genres", "array<string>") in [(r[0], r[1]) for r in rows]
