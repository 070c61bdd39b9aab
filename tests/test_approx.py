"""Approximate and sampled results stay within their stated error bounds of the exact values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import ingest
from reelhouse.plans import catalog_reports, quality_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def within_rank(values, q, picked, n):
    """True when ``picked`` sits at a 1-based rank within 0.01*n of ceil(q*n) in ``values``."""
    target = math.ceil(q * n)
    s = sorted(values)
    lo = s.index(picked) + 1
    hi = len(s) - s[::-1].index(picked)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_films(spark, folder):
    got = {r["decade"]: (r["rows"], r["approx_films"]) for r in quality_jobs.approx_distinct_films_by_decade(spark, folder).collect()}
    exact = catalog_reports.processed(spark, folder).groupBy("decade").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("imdb_id").alias("films")).collect()
    for r in exact:
        rows, approx = got[r["decade"]]
        assert rows == r["rows"] and abs(approx - r["films"]) <= 0.05 * r["films"]


def test_approx_runtime_quantiles(spark, folder):
    p = catalog_reports.processed(spark, folder).where(F.col("runtime_minutes").isNotNull())
    values = {}
    for r in p.select("decade", "runtime_minutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in quality_jobs.approx_runtime_quantiles(spark, folder).collect():
        v = values[r["decade"]]
        assert r["n"] == len(v) and r["p25"] <= r["p50"] <= r["p75"]
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert within_rank(v, q, r[col], len(v))


def test_landing_delay_quantiles(spark, folder):
    resp = spark.read.parquet(f"{folder}/api_responses.parquet")
    rows = resp.select("response_id", "fetched_at", "landed_at").distinct().collect()
    by_day = {}
    for r in rows:
        day = r["fetched_at"].date() if r["fetched_at"].tzinfo is None else r["fetched_at"].astimezone().date()
        by_day.setdefault(day, []).append((r["landed_at"] - r["fetched_at"]).total_seconds())
    for r in ingest.landing_delay_quantiles(resp).collect():
        v = by_day[r["day"]]
        assert r["n"] == len(v) and r["max_delay_s"] == pytest.approx(max(v))
        assert within_rank([round(x, 6) for x in v], 0.5, round(r["p50"], 6), len(v))
        assert within_rank([round(x, 6) for x in v], 0.99, round(r["p99"], 6), len(v))


def test_sample_by_decade_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    whole = catalog_reports.processed(spark, folder)
    sample = quality_jobs.sample_by_decade(spark, folder)
    assert sample.exceptAll(whole).count() == 0
    counts = {r[0]: r[1] for r in whole.groupBy("decade").count().collect()}
    picked = {r[0]: r[1] for r in sample.groupBy("decade").count().collect()}
    for decade, n in counts.items():
        k = picked.get(decade, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
