"""Plot search, coordinated raters and next films against plain Python over the landed and made-up rows."""

import datetime as dt
import math
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reelhouse.operators import coordination, search, sittings
from reelhouse.operators.history import latest_film_records
from reelhouse.plans import audience_jobs, catalog_reports
from reelhouse.sources.staging import Staging

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def words(text):
    marked = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in unicodedata.normalize("NFC", text).lower())
    return marked.split()


def plain_search(plots, searches):
    texts = {film: words(plot) for film, plot in plots.items() if plot not in (None, "N/A")}
    n, mean = Counter(w for text in texts.values() for w in set(text)), sum(map(len, texts.values())) / len(texts)
    for asked in searches:
        scores = {}
        for film, text in texts.items():
            found = [(text.count(w), n[w]) for w in set(words(asked)) if w in text]
            if found:
                scores[film] = sum(math.log(1 + (len(texts) - k + 0.5) / (k + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(text) / mean)) for f, k in found)
        ranked = sorted(scores.items(), key=lambda s: -s[1])
        yield asked, scores, [s for _, s in ranked[:10]]


def check_search(rows, plots, searches):
    for asked, scores, best in plain_search(plots, searches):
        found = sorted((r for r in rows if r.search == asked), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, len(best) + 1))
        assert [r.score for r in found] == pytest.approx(best) == [scores[r.imdb_id] for r in found]


def test_search_matches_plain_ranking(spark, folder):
    films = latest_film_records(catalog_reports.processed(spark, folder, carry=("record_id", "landed_at")), ("title", "plot")).collect()
    plots = {r.imdb_id: r.plot for r in films}
    common = [w for w, _ in Counter(words(" ".join(p or "" for p in plots.values()))).most_common(3)]
    searches = (*catalog_reports.SEARCHES, " ".join(common), "nosuchword", f"{common[0].upper()}! {common[0]}")
    rows = catalog_reports.search_plots(spark, folder, searches).collect()
    check_search(rows, plots, searches)
    assert all(r.title == next(f.title for f in films if f.imdb_id == r.imdb_id) for r in rows)


def test_a_stored_index_answers_new_searches(spark, scratch):
    plots = {"a": "Café, café!", "b": "café 12½ été", "c": "N/A", "d": None, "e": "", "f": "12 monkeys"}
    frame = spark.createDataFrame([(k, f"Title {k}", v) for k, v in plots.items()], "imdb_id string, title string, plot string")
    search.PlotIndex(spark, scratch + "/index").build(frame)
    searches = ("CAFÉ", "12", "½", "monkeys café")
    check_search(catalog_reports.search_plots(spark, "", searches, scratch + "/index").collect(), plots, searches)


def plain_core(ratings, min_acts, min_viewers):
    pairs = {(v, (film, stars, at.astimezone(UTC).date())) for v, film, stars, at in ratings if stars is not None}
    while True:
        viewers, acts = Counter(v for v, _ in pairs), Counter(a for _, a in pairs)
        left = {(v, a) for v, a in pairs if viewers[v] >= min_acts and acts[a] >= min_viewers}
        if left == pairs:
            break
        pairs = left
    group = {v: v for v, _ in pairs}
    for _ in group:
        for act in {a for _, a in pairs}:
            members = [v for v, a in pairs if a == act]
            low = min(group[v] for v in members)
            group |= dict.fromkeys(members, low)
    sizes = Counter(group.values())
    return {(v, n, group[v], sizes[group[v]]) for v, n in Counter(v for v, _ in pairs).items()}


def test_core_matches_plain_peeling(spark):
    """Made-up ratings: random ones, two arranged groups, and a chain that falls apart viewer by viewer."""
    pick, start = random.Random(2), dt.datetime(2025, 1, 1, 22, tzinfo=UTC)
    rows = [(pick.randrange(60), f"t{pick.randrange(12)}", pick.choice([1, 5, 5, None]), start + dt.timedelta(hours=pick.randrange(40))) for _ in range(700)]
    rows += [(v, f"x{v // 10}{k}", 10, start + dt.timedelta(minutes=v)) for v in (100, 101, 102, 110, 111) for k in range(4)]
    rows += [(200 + v, f"c{v + k}", 9, start) for v in range(8) for k in range(3)]
    frame = spark.createDataFrame(rows, "viewer_id long, imdb_id string, stars int, rated_at timestamp")
    for least in ((3, 2), (5, 3), (99, 2)):
        found = coordination.coordinated_raters(frame, Staging(spark, "core"), *least).collect()
        assert {tuple(r) for r in found} == plain_core(rows, *least)
        assert least == (99, 2) or len(found) > 5


def test_landed_ratings_have_the_same_core(spark, folder):
    ratings = pq.read_table(f"{folder}/viewer_ratings.parquet").to_pylist()
    expected = plain_core([(r["viewer_id"], r["imdb_id"], r["stars"], r["rated_at"].replace(tzinfo=UTC)) for r in ratings], 3, 2)
    assert {tuple(r) for r in audience_jobs.coordinated_raters(spark, folder).collect()} == expected


def plain_steps(ratings, pause):
    seen, made = defaultdict(list), defaultdict(list)
    for viewer, at, rating, film in ratings:
        seen[viewer].append((at, rating, film))
    for viewer, rows in seen.items():
        rows.sort()
        for (at, _, film), (then, _, following) in zip(rows, rows[1:]):
            if then - at <= pause and film != following:
                made[film, following].append(viewer)
    left = Counter()
    for (film, _), viewers in made.items():
        left[film] += len(viewers)
    return {(*pair, len(viewers), len(set(viewers)), len(viewers) / left[pair[0]]) for pair, viewers in made.items()}


def test_next_films_match_plain_reading(spark, folder):
    pick, start = random.Random(6), dt.datetime(2025, 3, 1, tzinfo=UTC)
    made_up = [(pick.randrange(5), start + dt.timedelta(minutes=15 * pick.randrange(2000)), i, f"t{pick.randrange(6)}") for i in range(900)]
    frame = spark.createDataFrame(made_up, "viewer_id long, rated_at timestamp, rating_id long, imdb_id string")
    for hours in (0, 3, 24):
        assert {tuple(r) for r in sittings.next_films(frame, hours).collect()} == plain_steps(made_up, dt.timedelta(hours=hours))
    landed = [(r["viewer_id"], r["rated_at"], r["rating_id"], r["imdb_id"]) for r in pq.read_table(f"{folder}/viewer_ratings.parquet").to_pylist()]
    assert {tuple(r) for r in audience_jobs.next_films(spark, folder).collect()} == plain_steps(landed, dt.timedelta(hours=3))
