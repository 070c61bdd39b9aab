"""Per-film history operators against pandas over the processed rows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import history
from reelhouse.operators.refine import processed_rows


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/movie_records.parquet").select("record_id", "landed_at", "line")
    return processed_rows(lines, carry=("record_id", "landed_at")).cache()


def test_latest_film_records(rows):
    got = history.latest_film_records(rows).toPandas().set_index("imdb_id")
    pdf = rows.select("imdb_id", "record_id", "landed_at").toPandas().dropna(subset=["imdb_id"])
    pdf = pdf.sort_values(["landed_at", "record_id"])
    expect = pdf.groupby("imdb_id").agg(record_id=("record_id", "last"), versions=("record_id", "size"))
    assert got["record_id"].sort_index().tolist() == expect["record_id"].sort_index().tolist()
    assert got["versions"].sort_index().tolist() == expect["versions"].sort_index().tolist()


def test_vote_growth(rows):
    got = history.vote_growth(rows).toPandas().set_index("imdb_id").sort_index()
    pdf = rows.where(F.col("imdb_votes").isNotNull()).select(
        "imdb_id", "record_id", "landed_at", "imdb_votes").toPandas().dropna(subset=["imdb_id"])
    pdf = pdf.sort_values(["landed_at", "record_id"])
    g = pdf.groupby("imdb_id")
    expect = pd.DataFrame({"n": g.size(), "first": g["imdb_votes"].first(), "last": g["imdb_votes"].last(),
                           "t0": g["landed_at"].first(), "t1": g["landed_at"].last()})
    expect = expect[expect["n"] >= 2].sort_index()
    assert got.index.tolist() == expect.index.tolist()
    assert (got["vote_change"] == expect["last"] - expect["first"]).all()
    assert (got["days_between"] == (expect["t1"] - expect["t0"]).dt.days).all()


def test_snapshot_diff_matches_two_snapshots(rows):
    t1, t2 = pd.Timestamp("2025-01-01", tz="UTC"), pd.Timestamp("2025-07-01", tz="UTC")
    got = history.snapshot_diff(rows, F.to_timestamp(F.lit("2025-01-01 00:00:00+00:00")),
                                F.to_timestamp(F.lit("2025-07-01 00:00:00+00:00"))).toPandas().set_index("imdb_id")

    def snap(t):
        before = rows.where(F.col("landed_at") < F.lit(t.to_pydatetime()))
        return history.latest_film_records(before).toPandas().set_index("imdb_id")

    old, new = snap(t1), snap(t2)
    added = set(new.index) - set(old.index)
    both = new.index.intersection(old.index)
    changed = {i for i in both if not (
        (old.at[i, "imdb_rating"] == new.at[i, "imdb_rating"] or (pd.isna(old.at[i, "imdb_rating"]) and pd.isna(new.at[i, "imdb_rating"])))
        and (old.at[i, "imdb_votes"] == new.at[i, "imdb_votes"] or (pd.isna(old.at[i, "imdb_votes"]) and pd.isna(new.at[i, "imdb_votes"]))))}
    assert set(got.index[got["change"] == "added"]) == added
    assert set(got.index[got["change"] == "changed"]) == changed
