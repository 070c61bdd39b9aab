"""Ranking and summary reports over processed film rows.

Each report takes the processed rows (the published table or an in-memory
refresh) and returns a small result.  Means are rounded half up on the exact
decimal mean; ties in top-k reports are broken by title, year and film id so a
rerun returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numeric import pearson, rounded_mean
from reelhouse.functions.text import name_list
from reelhouse.operators.topk import asc_last, desc_last, top_k, top_k_per_group



def row_ties(*more: str):
    """Tie-breakers for row rankings: title, year, film id, then ``more``, ascending, NULLs last.

    Listing every output column makes the rows returned at a tied cut a fixed
    choice, even among re-landed copies of one film.
    """
    return tuple(asc_last(c) for c in ("title", "year", "imdb_id", *more))

# English month abbreviations, January first, as release dates write them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_RELEASE_TEXT = r"^[0-9]{2} (" + "|".join(MONTHS) + r") [0-9]{4}$"


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


# --- the seven shipped reports ------------------------------------------------

def top_rated(p: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-rated rows."""
    ties = row_ties("primary_genre", "director", "rating_category")
    return top_k(p, (desc_last("imdb_rating"), *ties), k).select(
        "title", "year", "primary_genre", "director", "imdb_rating", "rating_category"
    )


def by_decade(p: DataFrame) -> DataFrame:
    """Rows, mean rating and mean runtime per decade, oldest first."""
    return (
        p.groupBy("decade")
        .agg(
            _count("movie_count"),
            rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
            rounded_mean(F.col("runtime_minutes"), 0).alias("avg_runtime_min"),
        )
        .orderBy("decade")
    )


def best_directors(p: DataFrame, k: int = 10, min_rows: int = 2) -> DataFrame:
    """Directors (whole credit text) with at least ``min_rows`` rows, by rounded mean rating."""
    grouped = (
        p.where(F.col("director").isNotNull())
        .groupBy("director")
        .agg(
            _count("movies_in_dataset"),
            rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
            F.max("imdb_rating").alias("best_rating"),
        )
        .where(F.col("movies_in_dataset") >= min_rows)
    )
    return top_k(grouped, (desc_last("avg_rating"), asc_last("director")), k)


def popular_genres(p: DataFrame) -> DataFrame:
    """Rows, mean rating and mean runtime per first genre, largest count first."""
    return (
        p.where(F.col("primary_genre").isNotNull())
        .groupBy("primary_genre")
        .agg(
            _count("movies"),
            rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
            rounded_mean(F.col("runtime_minutes"), 0).alias("avg_runtime"),
        )
        .orderBy(F.desc("movies"), asc_last("primary_genre"))
    )


def era_comparison(p: DataFrame) -> DataFrame:
    """Rows, mean rating and mean runtime per era."""
    return p.groupBy("era").agg(
        _count("movies"),
        rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        rounded_mean(F.col("runtime_minutes"), 0).alias("avg_runtime"),
    )


def box_office_hits(p: DataFrame, k: int = 15) -> DataFrame:
    """The k rows with the largest known box office, shown in millions of dollars."""
    known = p.where(F.col("box_office_usd").isNotNull())
    millions = F.round(F.col("box_office_usd").try_cast("decimal(30,4)") / F.lit(1_000_000), 2).cast("double")
    return top_k(known, (desc_last("box_office_usd"), *row_ties("director", "imdb_rating")), k).select(
        "title", "year", "director", millions.alias("box_office_millions_usd"), "imdb_rating"
    )


def popularity_score(p: DataFrame, k: int = 15) -> DataFrame:
    """The k rows with the highest rating x votes / 1,000,000 score, rounded half up to 2 places."""
    exact = (
        F.col("imdb_rating").try_cast("decimal(20,6)")
        * F.col("imdb_votes").cast("decimal(12,0)")
        / F.lit(1_000_000)
    )
    scored = p.where(F.col("imdb_votes").isNotNull()).withColumn(
        "popularity_score", F.round(exact, 2).cast("double")
    )
    ties = row_ties("director", "imdb_rating", "imdb_votes")
    return top_k(scored, (desc_last("popularity_score"), *ties), k).select(
        "title", "year", "director", "imdb_rating", "imdb_votes", "popularity_score"
    )


SHIPPED_REPORTS = {
    "top_rated": top_rated,
    "by_decade": by_decade,
    "best_directors": best_directors,
    "popular_genres": popular_genres,
    "era_comparison": era_comparison,
    "box_office_hits": box_office_hits,
    "popularity_score": popularity_score,
}

TOP_RATED_BRIEF_SQL = """
SELECT title, year, director, imdb_rating
FROM {table}
ORDER BY imdb_rating DESC NULLS LAST, title ASC NULLS LAST, year ASC NULLS LAST, imdb_id ASC NULLS LAST,
  director ASC NULLS LAST
LIMIT 10
"""


# --- further rankings ---------------------------------------------------------

def hidden_gems(p: DataFrame, k: int = 20) -> DataFrame:
    """Highest-rated rows among little-known ('Niche', votes known) titles."""
    niche = p.where((F.col("popularity_tier") == "Niche") & F.col("imdb_votes").isNotNull())
    return top_k(niche, (desc_last("imdb_rating"), *row_ties("imdb_votes")), k).select(
        "title", "year", "imdb_id", "imdb_rating", "imdb_votes"
    )


def top_rated_per_decade(p: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-rated rows of every decade, ranked 1..k."""
    ranked = top_k_per_group(p, ["decade"], (desc_last("imdb_rating"), *row_ties()), k)
    return ranked.select("decade", F.col("rank").cast("int"), "title", "year", "imdb_id", "imdb_rating")


# --- breakdowns -------------------------------------------------------------

def _rating_stats(*extra):
    return (
        _count("films"),
        rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        *extra,
    )


def genre_breakdown(p: DataFrame) -> DataFrame:
    """Every genre a row lists, not only the first: rows, mean rating, mean runtime."""
    listed = p.select(
        F.explode(F.array_distinct("genres")).alias("genre"), "imdb_rating", "runtime_minutes"
    )
    return listed.groupBy("genre").agg(
        *_rating_stats(rounded_mean(F.col("runtime_minutes"), 0).alias("avg_runtime"))
    )


def genre_pairs(p: DataFrame) -> DataFrame:
    """How many rows list each unordered pair of distinct genres (code-point order within a pair)."""
    g = F.array_sort(F.array_distinct("genres"))
    pairs = F.flatten(
        F.transform(g, lambda a: F.transform(F.filter(g, lambda b: b > a), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))
    )
    return (
        p.where(F.col("genres").isNotNull())
        .select(F.explode(pairs).alias("pair"))
        .groupBy("pair.genre_a", "pair.genre_b")
        .agg(_count("films"))
    )


def decade_genre_matrix(p: DataFrame) -> DataFrame:
    """Rows per (decade, first genre) and each genre's share of its decade."""
    counts = (
        p.where(F.col("primary_genre").isNotNull())
        .groupBy("decade", "primary_genre")
        .agg(_count("films"))
    )
    decade_total = F.sum("films").over(Window.partitionBy("decade"))
    return counts.withColumn("share_of_decade", F.col("films") / decade_total)


def _credited(p: DataFrame, column: str, alias: str, *cols: str) -> DataFrame:
    return p.select(F.explode(name_list(F.col(column))).alias(alias), *cols)


def director_careers(p: DataFrame) -> DataFrame:
    """Each credited director (co-directors separately): rows, films, career span, ratings."""
    credits = _credited(p, "director", "director", "imdb_id", "year", "imdb_rating")
    return credits.groupBy("director").agg(
        _count("rows"),
        F.count_distinct("imdb_id").alias("distinct_films"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        F.max("imdb_rating").alias("best_rating"),
    )


def acclaimed_countries(p: DataFrame) -> DataFrame:
    """Rows, mean rating and masterpieces per production country (co-productions count for each)."""
    credits = _credited(p, "country", "country", "imdb_rating", "rating_category")
    return credits.groupBy("country").agg(
        *_rating_stats(F.count_if(F.col("rating_category") == "Masterpiece").alias("masterpieces"))
    )


def language_breakdown(p: DataFrame) -> DataFrame:
    """Rows and mean rating per spoken language."""
    credits = _credited(p, "language", "language", "imdb_rating")
    return credits.groupBy("language").agg(*_rating_stats())


def certification_breakdown(p: DataFrame) -> DataFrame:
    """Rows and mean rating per age certification ('N/A' and NULL are groups of their own)."""
    return p.groupBy("rating_certification").agg(*_rating_stats())


def tier_mix_by_decade(p: DataFrame) -> DataFrame:
    """Rows per (decade, popularity tier)."""
    return p.groupBy("decade", "popularity_tier").agg(_count("films"))


def rating_category_counts(p: DataFrame) -> DataFrame:
    """Rows and rating range per rating category."""
    return p.groupBy("rating_category").agg(
        _count("films"), F.min("imdb_rating").alias("min_rating"), F.max("imdb_rating").alias("max_rating")
    )


def release_month(released: str = "released_date"):
    """Month 1..12 of a 'DD Mon YYYY' release date that is a real date; NULL otherwise."""
    c = F.col(released)
    parsed = F.try_to_date(c, "dd MMM yyyy")
    return F.when(c.rlike(_RELEASE_TEXT), F.month(parsed))


def releases_by_month(p: DataFrame) -> DataFrame:
    """Rows and mean rating per release month, plus one NULL row for unparsed dates."""
    return p.withColumn("month", release_month()).groupBy("month").agg(*_rating_stats())


def rating_histogram(p: DataFrame) -> DataFrame:
    """Rows per rating rounded half up to one decimal, with each bucket's share."""
    bucket = F.round(F.col("imdb_rating").try_cast("decimal(30,15)"), 1).cast("double")
    counts = p.groupBy(bucket.alias("bucket")).agg(_count("films"))
    return counts.withColumn("share", F.col("films") / F.sum("films").over(Window.partitionBy()))


def metascore_vs_rating(p: DataFrame) -> DataFrame:
    """Per rating category: metascore coverage, mean metascore and its correlation with rating."""
    return p.groupBy("rating_category").agg(
        _count("films"),
        F.count("metascore").alias("with_metascore"),
        rounded_mean(F.col("metascore"), 2).alias("avg_metascore"),
        pearson(F.col("metascore"), F.col("imdb_rating")).alias("pearson"),
    )


def box_office_vs_rating(p: DataFrame) -> DataFrame:
    """Correlation of box office and rating per decade, plus an overall row with decade NULL."""
    known = p.where(F.col("box_office_usd").isNotNull())
    return known.rollup("decade").agg(
        _count("n"), pearson(F.col("box_office_usd"), F.col("imdb_rating")).alias("pearson")
    )


# --- over the current record of each film -----------------------------------

def actor_appearances(latest: DataFrame) -> DataFrame:
    """Films, mean rating and active years of every credited actor."""
    credits = _credited(latest, "actors", "actor", "imdb_rating", "year")
    return credits.groupBy("actor").agg(
        _count("films"),
        rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def box_office_by_decade(latest: DataFrame) -> DataFrame:
    """Total, mean and largest known box office per decade, each film counted once."""
    known = latest.where(F.col("box_office_usd").isNotNull())
    return (
        known.groupBy("decade")
        .agg(_count("films"), F.sum("box_office_usd").alias("total_usd"), F.max("box_office_usd").alias("max_usd"))
        .select("decade", "films", "total_usd", (F.col("total_usd") / F.col("films")).alias("avg_usd"), "max_usd")
    )


def top_grossing_directors(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k director credits whose films took the most known box office."""
    known = latest.where(
        F.col("box_office_usd").isNotNull() & F.col("director").isNotNull() & (F.col("director") != "N/A")
    )
    totals = known.groupBy("director").agg(_count("films"), F.sum("box_office_usd").alias("total_usd"))
    return top_k(totals, (desc_last("total_usd"), asc_last("director")), k)


CUBE_FILTERS = ("decade", "primary_genre", "rating_category", "popularity_tier")


def dashboard_cube(p: DataFrame) -> DataFrame:
    """Rows, films and means for every subset of the filters; ``grouped_by`` names the subset."""
    rolled_up = F.grouping_id()
    bits = [1 << (len(CUBE_FILTERS) - 1 - i) for i in range(len(CUBE_FILTERS))]
    cube = p.cube(*CUBE_FILTERS).agg(
        rolled_up.alias("rolled_up"), F.count(F.lit(1)).alias("row_count"), F.count_distinct("imdb_id").alias("films"),
        rounded_mean(F.col("imdb_rating"), 2).alias("avg_rating"), rounded_mean(F.col("runtime_minutes"), 0).alias("avg_runtime"),
    )
    used = [F.when(F.col("rolled_up").bitwiseAND(F.lit(bit)) == 0, F.lit(name)) for name, bit in zip(CUBE_FILTERS, bits, strict=True)]
    return cube.select(F.concat_ws(",", *used).alias("grouped_by"), *CUBE_FILTERS, "row_count", "films", "avg_rating", "avg_runtime")
