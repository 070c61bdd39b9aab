"""Jobs over viewer ratings and second-source scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import audience, coordination, history, scores, sittings
from reelhouse.plans.catalog_reports import latest_records, processed
from reelhouse.session import run_dir
from reelhouse.sources.catalog import save_published
from reelhouse.sources.raw_zone import scan_json_lines
from reelhouse.sources.tables import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "viewer_ratings")


def film_viewer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers and their mean, lowest and highest current stars per film."""
    return audience.film_viewer_stats(_ratings(spark, tables_dir))


def viewer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating events, films rated, mean stars and activity range per viewer."""
    return audience.viewer_profiles(_ratings(spark, tables_dir))


def approx_viewers_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and an estimate of distinct viewers per film."""
    return audience.approx_viewers_per_film(_ratings(spark, tables_dir))


def viewer_vs_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers' mean stars next to the catalogue rating, per film."""
    stats = audience.film_viewer_stats(_ratings(spark, tables_dir))
    return audience.viewer_vs_catalog(stats, latest_records(spark, tables_dir))


def unknown_film_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose film id matches no film in the raw catalogue."""
    lines = read_table(spark, tables_dir, "movie_records").select("line")
    ids = scan_json_lines(lines, keep=(), fields=("imdbID",)).selectExpr("imdbID AS imdb_id")
    return audience.unknown_film_ratings(_ratings(spark, tables_dir), ids)


def normalize_external_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-source scores parsed onto one 0-100 scale."""
    return scores.normalize_external_scores(read_table(spark, tables_dir, "external_scores"))


def enrich_external_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current catalogue record with its latest second-source scores and their mean."""
    return scores.enrich_external_scores(latest_records(spark, tables_dir), normalize_external_scores(spark, tables_dir))


def critic_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty films whose catalogue score and second-source mean differ the most."""
    return scores.critic_gap(enrich_external_scores(spark, tables_dir))


def costar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actors grouped into connected casts through chains of shared films."""
    from reelhouse.operators.graph import costar_components as components

    return components(latest_records(spark, tables_dir))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most similar films per film; current ratings are staged once since sizing and the product both read them."""
    from reelhouse.operators.similarity import similar_films as neighbours
    from reelhouse.sources.staging import Staging

    current = Staging(spark, "similar_films").write(
        audience.current_ratings(_ratings(spark, tables_dir)).select("viewer_id", "imdb_id", "stars"), "current"
    )
    return neighbours(current)


@dataclass
class Recommendations:
    recommendations: DataFrame
    holdout_error: DataFrame


def recommend_with_report(spark: SparkSession, tables_dir: str, k: int = 10) -> Recommendations:
    """Fit on the training ratings, report holdout RMSE of model and baseline, and recommend."""
    from reelhouse.operators import recommend
    from reelhouse.sources.staging import Staging

    staging = Staging(spark, "recommend_films")
    current = staging.write(audience.current_ratings(_ratings(spark, tables_dir)), "current")
    train, holdout = recommend.split_holdout(current)
    model = recommend.fit_biases(train, staging, stage_input=False)
    return Recommendations(
        recommend.recommend(model, train, current, staging, k),
        recommend.holdout_rmse(model, train, holdout),
    )


def recommend_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated films per active viewer from the bias model fitted on training ratings.

    The model's error on held-out ratings, and that of the films' means, is published
    as ``recommendation_error``.
    """
    result = recommend_with_report(spark, tables_dir)
    save_published(result.holdout_error, f"{run_dir(spark, 'recommend_films')}/error", "recommendation_error")
    return result.recommendations


def catalog_at_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewer rating with the film's catalogue values known when it was given."""
    from reelhouse.sources.staging import Staging

    films = processed(spark, tables_dir, carry=("record_id", "landed_at"))
    return history.catalog_at_rating(_ratings(spark, tables_dir), films, Staging(spark, "catalog_at_rating"))


def unpack_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of the raw film records' nested rating lists, on one 0-100 scale."""
    return scores.unpack_ratings(read_table(spark, tables_dir, "movie_records").select("record_id", "line"))


def coordinated_raters(spark: SparkSession, tables_dir: str, min_acts: int = 3, min_viewers: int = 2) -> DataFrame:
    """Viewers who keep giving the same films the same stars on the same day as others, in linked groups."""
    from reelhouse.sources.staging import Staging

    return coordination.coordinated_raters(_ratings(spark, tables_dir), Staging(spark, "coordinated_raters"), min_acts, min_viewers)


def next_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which film viewers rate after which within one sitting, and how often."""
    return sittings.next_films(_ratings(spark, tables_dir))
