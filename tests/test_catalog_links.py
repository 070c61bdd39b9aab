"""Linked tables, matching of another catalogue, and vote forecasts."""

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import forecast, linkage
from reelhouse.operators.history import latest_film_records
from reelhouse.plans import catalog_reports
from reelhouse.sources import star_store
from reelhouse.sources.staging import Staging

ROLES = star_store.ROLES
WS = " \t\n\r\f\v "


def plain_links(film):
    for role, column in ROLES.items():
        parts = film[column] or [] if role == "genre" else (film[column] or "").split(", ")
        for place, part in enumerate(parts, 1):
            part = part.strip(WS)
            part = re.sub(r"\([^()]*\)$", "", part).strip(WS) if role == "writer" else part
            if part not in ("", "N/A"):
                yield film["imdb_id"], role, place, part


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_links_match_plain_splitting(spark, data_dir, scratch, name):
    folder = os.path.join(data_dir, name)
    films = latest_film_records(catalog_reports.processed(spark, folder, carry=("record_id", "landed_at")), tuple(ROLES.values())).collect()
    rows = catalog_reports.star_schema(spark, folder, f"{scratch}/star").collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(link for film in films for link in plain_links(film))
    kinds = {(("person" if r.role in star_store.PEOPLE else r.role), r.value, r.value_id) for r in rows}
    assert len(kinds) == len({k[:2] for k in kinds}) == len({k[2] for k in kinds}) == spark.table("movies_db.star_values").count()


def star_films(spark, rows):
    columns = {"genres": "array<string>"} | {c: "string" for c in ("director", "writer", "actors", "country", "language")}
    extra = [F.lit(None).cast("string").alias(c) for c in star_store.FILM_COLUMNS]
    return spark.createDataFrame(rows, "imdb_id string, " + ", ".join(f"{c} {t}" for c, t in columns.items())).select("*", *extra)


def test_later_runs_keep_value_ids(spark, scratch, monkeypatch):
    store = star_store.StarStore(spark, f"{scratch}/star")
    store.update(star_films(spark, [("t1", ["Drama"], "Mo", "Zed (book) (play)", None, "Peru", "N/A")]))
    first = {r.value: r.value_id for r in store.named_links(store.runs()[-1]).collect()}
    assert set(first) == {"Drama", "Mo", "Zed (book)", "Peru"}
    more = star_films(spark, [("t1", ["Action", "Drama"], "Mo", None, "Abe, , Mo", "Peru", "Drama")])
    with monkeypatch.context() as patch:
        patch.setattr(star_store, "check_links", lambda *tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.update(more)
    assert len(store.runs()) == 1
    rows = store.named_links(store.update(more)).collect()
    assert all(first.get(r.value, r.value_id) == r.value_id for r in rows if r.role != "language")
    assert len({r.value_id for r in rows}) == 6 and [r.position for r in rows if r.role == "actor" and r.value == "Mo"] == [3]
    with pytest.raises(star_store.BrokenLinks):
        folder = store.runs()[-1]
        star_store.check_links(store.read("films", folder).limit(0), store.read("values", folder), store.read("links", folder))


def test_catalogs_without_common_ids_are_matched(spark):
    """Made-up films; the other catalogue lacks some, has others of its own, and misspells the rest."""
    pick = random.Random(8)
    names = ["".join(pick.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(80)]
    films = [(f"t{i}", f"{pick.choice(names)} {pick.choice(names)}", 1950 + pick.randrange(70), pick.choice([*names[:60], None, "N/A"]), pick.randrange(60, 200)) for i in range(600)]
    entries = []
    for i, (film, title, year, director, runtime) in enumerate(films[:500]):
        entries.append((f"x{film}", title[:-1] if i % 4 == 0 else title, year + (i % 4 == 1), None if i % 4 == 2 else director, runtime - 3 * (i % 4 == 3)))
    entries += [(f"own{i}", f"{pick.choice(names)} {pick.choice(names)}", 1950 + pick.randrange(70), pick.choice(names), 100) for i in range(200)]
    fields = "title string, year int, director string, runtime_minutes int"
    frames = spark.createDataFrame(entries, f"second_id string, {fields}"), spark.createDataFrame(films, f"imdb_id string, {fields}")
    rows = linkage.match_catalogs(*frames, Staging(spark, "match")).collect()
    assert len({r.second_id for r in rows}) == len({r.imdb_id for r in rows}) == len(rows)
    assert sum(r.second_id == f"x{r.imdb_id}" for r in rows) >= max(0.98 * len(rows), 475)
    assert all(0.5 < r.probability <= 1 for r in rows)
    assert linkage.match_catalogs(frames[0].limit(0), frames[1], Staging(spark, "match")).count() == 0


def test_forecasts_use_early_landings_only(spark, small_dir):
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"t{i}", 100 * (i + 1) + (i + 1) * d // 10, day + dt.timedelta(days=d), d) for i in range(40) for d in (0, 100, 300, 500)]
    rows += [("new", 50, day + dt.timedelta(days=500), 1), ("once", 1000, day, 1), ("none", None, day, 1), (None, 5, day, 1)]
    frame = spark.createDataFrame(rows, "imdb_id string, imdb_votes int, landed_at timestamp, record_id long")
    found = {r.imdb_id: r for r in forecast.forecast_votes(frame).collect()}
    assert len(found) == 41 and found["once"].actual_votes is None and found["once"].forecast_votes > 1000
    assert all(abs(r.forecast_votes / r.actual_votes - 1) < 0.03 for r in found.values() if r.actual_votes)
    without = forecast.forecast_votes(frame.where("record_id < 400")).collect()
    assert {r.imdb_id: r.known_votes for r in without} == {i: r.known_votes for i, r in found.items()}
    catalog_reports.forecast_votes(spark, small_dir)
    error = spark.table("movies_db.forecast_error").first()
    assert error.forecast_votes_error <= error.known_votes_error / 2
