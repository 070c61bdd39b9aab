"""Catalogue reports as jobs over the landed raw lines.

Each job refreshes the processed rows from ``movie_records`` in memory (the
same plan the published refresh writes) and runs one report over them.  In
production the reports run over the published, decade-partitioned table
instead; see ``reelhouse.plans.publish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import forecast, history, reports, search
from reelhouse.operators.refine import processed_rows
from reelhouse.session import job_dir, run_dir
from reelhouse.sources.catalog import publish_folder, save_published
from reelhouse.sources.staging import Staging
from reelhouse.sources.star_store import FILM_COLUMNS, ROLES, StarStore
from reelhouse.sources.tables import read_table


def processed(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Processed film rows of every ``movie_records`` line, with ``carry`` line columns first."""
    lines = read_table(spark, tables_dir, "movie_records").select(*carry, "line")
    return processed_rows(lines, carry=carry)


def latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current processed record of each film."""
    return history.latest_film_records(processed(spark, tables_dir, carry=("record_id", "landed_at")))


def top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-rated processed rows (a film re-landed several times may appear more than once)."""
    return reports.top_rated(processed(spark, tables_dir))


def by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean rating and mean runtime per decade, oldest decade first."""
    return reports.by_decade(processed(spark, tables_dir))


def best_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten director credits with at least two rows, by mean rating rounded to two places."""
    return reports.best_directors(processed(spark, tables_dir))


def popular_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean rating and mean runtime per first genre, largest count first."""
    return reports.popular_genres(processed(spark, tables_dir))


def era_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean rating and mean runtime per era."""
    return reports.era_comparison(processed(spark, tables_dir))


def box_office_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen rows with the largest known box office, in millions of dollars."""
    return reports.box_office_hits(processed(spark, tables_dir))


def popularity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen rows with the highest rating x votes / 1,000,000 score."""
    return reports.popularity_score(processed(spark, tables_dir))


def hidden_gems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest-rated rows among little-known ('Niche') titles with known votes."""
    return reports.hidden_gems(processed(spark, tables_dir))


def top_rated_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-rated rows of every decade, ranked."""
    return reports.top_rated_per_decade(processed(spark, tables_dir))


def genre_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean rating and mean runtime for every genre a row lists."""
    return reports.genre_breakdown(processed(spark, tables_dir))


def genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows list each unordered pair of different genres."""
    return reports.genre_pairs(processed(spark, tables_dir))


def decade_genre_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per decade and first genre, with each genre's share of its decade."""
    return reports.decade_genre_matrix(processed(spark, tables_dir))


def director_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career span, output and ratings of every credited director, co-directors separately."""
    return reports.director_careers(processed(spark, tables_dir))


def acclaimed_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean rating and masterpieces per production country."""
    return reports.acclaimed_countries(processed(spark, tables_dir))


def language_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating per spoken language."""
    return reports.language_breakdown(processed(spark, tables_dir))


def certification_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating per age certification."""
    return reports.certification_breakdown(processed(spark, tables_dir))


def tier_mix_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per decade and popularity tier."""
    return reports.tier_mix_by_decade(processed(spark, tables_dir))


def rating_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rating range per rating category."""
    return reports.rating_category_counts(processed(spark, tables_dir))


def releases_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean rating per release month, plus one row for unparsed dates."""
    return reports.releases_by_month(processed(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per rating rounded to one decimal."""
    return reports.rating_histogram(processed(spark, tables_dir))


def metascore_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metascore coverage, mean and correlation with rating per rating category."""
    return reports.metascore_vs_rating(processed(spark, tables_dir))


def box_office_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of box office and rating per decade and overall."""
    return reports.box_office_vs_rating(processed(spark, tables_dir))


def latest_film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current (most recently landed) processed record of each film."""
    return latest_records(spark, tables_dir)


def actor_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, mean rating and active years of every credited actor, over current records."""
    return reports.actor_appearances(latest_records(spark, tables_dir))


def box_office_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean and largest known box office per decade, each film counted once."""
    return reports.box_office_by_decade(latest_records(spark, tables_dir))


def top_grossing_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten director credits whose films took the most known box office."""
    return reports.top_grossing_directors(latest_records(spark, tables_dir))


def vote_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and rating of each re-landed film at its first and last landing."""
    return history.vote_growth(processed(spark, tables_dir, carry=("record_id", "landed_at")))


SNAPSHOT_T1 = "2025-01-01 00:00:00+00:00"
SNAPSHOT_T2 = "2025-07-01 00:00:00+00:00"


def snapshot_diff(spark: SparkSession, tables_dir: str, t1: str = SNAPSHOT_T1, t2: str = SNAPSHOT_T2) -> DataFrame:
    """Films added, or whose rating or votes changed, between two points in time."""
    from pyspark.sql import functions as F

    p = processed(spark, tables_dir, carry=("record_id", "landed_at"))
    return history.snapshot_diff(p, F.to_timestamp(F.lit(t1)), F.to_timestamp(F.lit(t2)))


def film_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film's periods of unchanged catalogue values, stored and published as ``film_history``."""
    staging = Staging(spark, "film_history")
    periods = history.film_history(processed(spark, tables_dir, carry=("record_id", "landed_at")), staging)
    return save_published(periods, f"{staging.root}/history", "film_history")


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and means for every combination of decade, genre, rating category and popularity tier, with subtotals."""
    return reports.dashboard_cube(processed(spark, tables_dir))


SEARCHES = ("winter harbor", "lighthouse storm", "The copper mirror")


def search_plots(spark: SparkSession, tables_dir: str, searches: tuple[str, ...] = SEARCHES, index_dir: str | None = None) -> DataFrame:
    """The ten films whose plots fit each search best.

    With `index_dir` the index that an earlier run stored there answers, and no plot is read.
    """
    index = search.PlotIndex(spark, index_dir or f"{run_dir(spark, 'search_plots')}/index")
    if index_dir is None:
        films = processed(spark, tables_dir, carry=("record_id", "landed_at"))
        index.build(history.latest_film_records(films, ("title", "plot")))
    return index.search(searches)


def star_schema(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Everyone and everything that each film's current record names, with numbers that later runs keep.

    The linked tables are published as `star_films`, `star_values` and `star_links`.
    """
    store = StarStore(spark, store_dir or job_dir(spark, "star_schema", tables_dir))
    films = processed(spark, tables_dir, carry=("record_id", "landed_at"))
    folder = store.update(history.latest_film_records(films, (*FILM_COLUMNS, *ROLES.values())))
    for table in ("films", "values", "links"):
        publish_folder(spark, f"{folder}/{table}", f"star_{table}")
    return store.named_links(folder)


def forecast_votes(spark: SparkSession, tables_dir: str, cutoff: str = forecast.CUTOFF, target: str = forecast.TARGET) -> DataFrame:
    """Votes expected of every film after the cutoff; the forecast's error is published as `forecast_error`."""
    root = run_dir(spark, "forecast_votes")
    votes = processed(spark, tables_dir, carry=("record_id", "landed_at")).select("imdb_id", "imdb_votes", "landed_at", "record_id")
    forecasts = Staging(spark, "forecast_votes").write(forecast.forecast_votes(votes, cutoff, target), "forecasts")
    save_published(forecast.forecast_error(forecasts), f"{root}/error", "forecast_error")
    return forecasts
