"""Viewer statistics, similarity, recommendations and co-star components against brute force."""

import collections

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import recommend
from reelhouse.operators.graph import costar_components
from reelhouse.sources.staging import Staging


@pytest.fixture(scope="module")
def ratings(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/viewer_ratings.parquet").cache()


def current_pandas(ratings):
    pdf = ratings.toPandas().sort_values(["rated_at", "rating_id"])
    last = pdf.groupby(["viewer_id", "imdb_id"]).tail(1)
    return last[last["stars"].notna()]


def test_costar_components_union_find(spark):
    # Made-up casts: a chain a-b, b-c, c-d joins into one component; e stays alone.
    films = spark.createDataFrame(
        [("a, b",), ("b, c",), ("c, d",), ("e",), ("N/A",), ("f, g, f",), (None,)], "actors string"
    )
    got = {r["person"]: (r["component"], r["component_size"]) for r in costar_components(films).collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
        "e": ("e", 1), "f": ("f", 2), "g": ("f", 2),
    }


def test_costar_components_real_casts(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/movie_records.parquet").select("record_id", "landed_at", "line")
    from reelhouse.operators.history import latest_film_records
    from reelhouse.operators.refine import processed_rows

    latest = latest_film_records(processed_rows(lines, carry=("record_id", "landed_at")))
    got = {r["person"]: (r["component"], r["component_size"]) for r in costar_components(latest).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (cast,) in latest.select("actors").collect():
        if cast is None:
            continue
        names = sorted({n.strip() for n in cast.split(", ")} - {"", "N/A"})
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    expect = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == expect


def test_global_rank_positions_are_exact(spark):
    from reelhouse.operators.recommend import global_rank

    # Made-up scores with ties, spread over many partitions.
    rows = [(f"f{i:04d}", float((i * 37) % 101)) for i in range(1000)]
    df = spark.createDataFrame(rows, "imdb_id string, film_offset double").repartition(13)
    ranked = global_rank(df, (F.col("film_offset").desc(), F.col("imdb_id").asc()), Staging(spark, "test-rank"), "sorted")
    got = [r["imdb_id"] for r in ranked.orderBy("position").collect()]
    assert got == [f for f, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert sorted(r["position"] for r in ranked.select("position").collect()) == list(range(1, 1001))
