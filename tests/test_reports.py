"""Reports over the golden rows, and the exact rounding they rely on."""

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.numeric import rounded_mean
from reelhouse.operators import reports
from reelhouse.operators.refine import processed_rows

from golden import golden_lines


@pytest.fixture(scope="module")
def golden(spark):
    return processed_rows(golden_lines(spark)).cache()


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_rated(golden):
    got = rows(reports.top_rated(golden), "title")
    assert [t for (t,) in got] == ["Alpha", "Bravo", "Grove", "Cedar", "Delta", "Ember", "Fjord"]


def test_by_decade(golden):
    got = rows(reports.by_decade(golden), "decade", "movie_count", "avg_rating", "avg_runtime_min")
    assert got == [
        (1960, 1, 8.5, 90.0), (1970, 2, 8.35, 138.0), (1980, 1, 6.5, None),
        (1990, 1, 5.0, 121.0), (2000, 1, 4.9, None), (2010, 1, 8.4, 60.0),
    ]


def test_best_directors_counts_na_and_whole_credit(golden):
    got = rows(reports.best_directors(golden), "director", "movies_in_dataset", "avg_rating", "best_rating")
    assert got == [("Ash", 2, 8.85, 9.2), ("N/A", 2, 5.75, 6.5)]


def test_popular_genres(golden):
    got = rows(reports.popular_genres(golden), "primary_genre", "movies", "avg_rating", "avg_runtime")
    assert got == [("Crime", 2, 8.35, 138.0), ("Drama", 2, 6.75, 106.0), ("Action,Comedy", 1, 8.4, 60.0), ("N/A", 1, 6.5, None)]


def test_era_comparison(golden):
    got = sorted(rows(reports.era_comparison(golden), "era", "movies", "avg_rating", "avg_runtime"))
    assert got == [("Classic", 1, 8.5, 90.0), ("Contemporary", 1, 8.4, 60.0), ("Modern", 2, 4.95, 121.0), ("Vintage", 3, 7.73, 138.0)]


def test_box_office_hits_rounds_half_up(golden):
    got = rows(reports.box_office_hits(golden), "title", "box_office_millions_usd")
    assert got == [("Ember", 2500.0), ("Alpha", 136.38), ("Cedar", 1.01), ("Grove", 0.0)]


def test_popularity_score(golden):
    got = rows(reports.popularity_score(golden), "title", "popularity_score")
    assert got == [("Alpha", 18.36), ("Bravo", 8.5), ("Grove", 8.4), ("Cedar", 3.75), ("Delta", 0.65), ("Ember", 0.5)]


def test_rounded_mean_is_exact_at_ties(spark):
    from decimal import ROUND_HALF_UP, Decimal

    values = [1.005, 2.675, 0.125, 7.3, 8.35]
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "g int, x double")
    got = dict(rows(df.groupBy("g").agg(rounded_mean(F.col("x"), 2).alias("m")), "g", "m"))
    for g in (0, 1):
        xs = [Decimal(str(v)) for i, v in enumerate(values) if i % 2 == g]
        expect = float((sum(xs) / len(xs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[g] == expect


def test_list_breakdowns(golden):
    genres = dict((g, n) for g, n in rows(reports.genre_breakdown(golden), "genre", "films"))
    assert genres == {"Crime": 2, "Drama": 4, "War": 1, "N/A": 1, "Action,Comedy": 1}
    pairs = rows(reports.genre_pairs(golden), "genre_a", "genre_b", "films")
    assert sorted(pairs) == [("Crime", "Drama", 2), ("Crime", "War", 1), ("Drama", "War", 1)]
    careers = {d: (n, f, lo, hi) for d, n, f, lo, hi in rows(
        reports.director_careers(golden), "director", "rows", "distinct_films", "first_year", "last_year")}
    assert careers == {"Ash": (3, 3, 1969, 1972), "Bo": (2, 2, 1970, 2010)}


def test_top_rated_per_decade_ranks(golden):
    got = rows(reports.top_rated_per_decade(golden, k=1), "decade", "rank", "title")
    assert got == sorted(got) and len(got) == 6 and all(r == 1 for _, r, _ in got)


def test_box_office_vs_rating_has_overall_row(golden):
    got = {d: (n, p) for d, n, p in rows(reports.box_office_vs_rating(golden), "decade", "n", "pearson")}
    assert got[None][0] == 4 and got[1970] == (2, pytest.approx(1.0))
    assert got[2010] == (1, None)


def test_extreme_values_stay_in_the_mean(spark):
    from reelhouse.functions.numeric import rounded_mean

    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(rounded_mean(F.col("v"), 2)).first()[0]

    assert mean(1e20, 0.0) == 5e19
    assert mean(1e30, 0.0, None) == 5e29
    assert mean(1.0, 1.01) == 1.01
    assert mean(None) is None
