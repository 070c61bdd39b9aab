"""Each query with reference SQL returns exactly what DuckDB computes from the same tables."""

import math
import os

import duckdb
import pytest

from reelhouse.operators import reference_sql as R
from reelhouse.plans import audience_jobs, catalog_reports, incremental, ingest_jobs, publish, quality_jobs, refresh
from reelhouse.streaming import jobs as streams

CASES = {
    "top_rated": (catalog_reports.top_rated, R.TOP_RATED),
    "top_rated_brief": (publish.top_rated_brief, R.TOP_RATED_BRIEF),
    "by_decade": (catalog_reports.by_decade, R.BY_DECADE),
    "best_directors": (catalog_reports.best_directors, R.BEST_DIRECTORS),
    "popular_genres": (catalog_reports.popular_genres, R.POPULAR_GENRES),
    "era_comparison": (catalog_reports.era_comparison, R.ERA_COMPARISON),
    "box_office_hits": (catalog_reports.box_office_hits, R.BOX_OFFICE_HITS),
    "popularity_score": (catalog_reports.popularity_score, R.POPULARITY_SCORE),
    "hidden_gems": (catalog_reports.hidden_gems, R.HIDDEN_GEMS),
    "genre_breakdown": (catalog_reports.genre_breakdown, R.GENRE_BREAKDOWN),
    "certification_breakdown": (catalog_reports.certification_breakdown, R.CERTIFICATION_BREAKDOWN),
    "tier_mix_by_decade": (catalog_reports.tier_mix_by_decade, R.TIER_MIX_BY_DECADE),
    "rating_category_counts": (catalog_reports.rating_category_counts, R.RATING_CATEGORY_COUNTS),
    "decade_genre_matrix": (catalog_reports.decade_genre_matrix, R.DECADE_GENRE_MATRIX),
    "language_breakdown": (catalog_reports.language_breakdown, R.LANGUAGE_BREAKDOWN),
    "acclaimed_countries": (catalog_reports.acclaimed_countries, R.ACCLAIMED_COUNTRIES),
    "rating_histogram": (catalog_reports.rating_histogram, R.RATING_HISTOGRAM),
    "row_counts": (quality_jobs.row_counts, R.ROW_COUNTS),
    "type_breakdown": (quality_jobs.type_breakdown, R.TYPE_BREAKDOWN),
    "lookup_outcomes": (ingest_jobs.lookup_outcomes, R.LOOKUP_OUTCOMES),
    "reject_report": (ingest_jobs.reject_report, R.REJECT_REPORT),
    "ingest_tally": (ingest_jobs.ingest_tally, R.INGEST_TALLY),
    "run_summary": (ingest_jobs.run_summary, R.RUN_SUMMARY),
    "duplicate_deliveries": (ingest_jobs.duplicate_deliveries, R.DUPLICATE_DELIVERIES),
    "film_viewer_stats": (audience_jobs.film_viewer_stats, R.FILM_VIEWER_STATS),
    "viewer_profiles": (audience_jobs.viewer_profiles, R.VIEWER_PROFILES),
    "unknown_film_ratings": (audience_jobs.unknown_film_ratings, R.UNKNOWN_FILM_RATINGS),
    "normalize_external_scores": (audience_jobs.normalize_external_scores, R.NORMALIZE_EXTERNAL_SCORES),
    "scan_json_lines": (quality_jobs.scan_lines, R.SCAN_JSON_LINES),
    "clean_fields": (quality_jobs.clean, R.CLEAN_FIELDS),
    "derive_dimensions": (quality_jobs.dimensions, R.DERIVE_DIMENSIONS),
    "quality_rules": (quality_jobs.quality_rules, R.QUALITY_RULES),
    "quarantine_records": (quality_jobs.quarantine_records, R.QUARANTINE_RECORDS),
    "series_year_ranges": (quality_jobs.series_year_ranges, R.SERIES_YEAR_RANGES),
    "late_files": (quality_jobs.late_files, R.LATE_FILES),
    "duplicate_landings": (quality_jobs.duplicate_landings, R.DUPLICATE_LANDINGS),
    "column_profile": (quality_jobs.column_profile, R.COLUMN_PROFILE),
    "director_careers": (catalog_reports.director_careers, R.DIRECTOR_CAREERS),
    "genre_pairs": (catalog_reports.genre_pairs, R.GENRE_PAIRS),
    "releases_by_month": (catalog_reports.releases_by_month, R.RELEASES_BY_MONTH),
    "metascore_vs_rating": (catalog_reports.metascore_vs_rating, R.METASCORE_VS_RATING),
    "box_office_vs_rating": (catalog_reports.box_office_vs_rating, R.BOX_OFFICE_VS_RATING),
    "top_rated_per_decade": (catalog_reports.top_rated_per_decade, R.TOP_RATED_PER_DECADE),
    "latest_film_records": (catalog_reports.latest_film_records, R.LATEST_FILM_RECORDS),
    "actor_appearances": (catalog_reports.actor_appearances, R.ACTOR_APPEARANCES),
    "box_office_by_decade": (catalog_reports.box_office_by_decade, R.BOX_OFFICE_BY_DECADE),
    "top_grossing_directors": (catalog_reports.top_grossing_directors, R.TOP_GROSSING_DIRECTORS),
    "vote_growth": (catalog_reports.vote_growth, R.VOTE_GROWTH),
    "snapshot_diff": (catalog_reports.snapshot_diff, R.SNAPSHOT_DIFF),
    "enrich_external_scores": (audience_jobs.enrich_external_scores, R.ENRICH_EXTERNAL_SCORES),
    "critic_gap": (audience_jobs.critic_gap, R.CRITIC_GAP),
    "viewer_vs_catalog": (audience_jobs.viewer_vs_catalog, R.VIEWER_VS_CATALOG),
    "latest_outcome_per_title": (ingest_jobs.latest_outcome_per_title, R.LATEST_OUTCOME_PER_TITLE),
    "resume_ingest": (ingest_jobs.resume_ingest, R.RESUME_INGEST),
    "error_reasons_by_day": (ingest_jobs.error_reasons_by_day, R.ERROR_REASONS_BY_DAY),
    "raw_to_processed": (refresh.raw_to_processed, R.RAW_TO_PROCESSED),
    "stream_records_to_processed": (streams.stream_records_to_processed, R.STREAM_RECORDS_TO_PROCESSED),
    "decade_slice": (publish.decade_slice, R.DECADE_SLICE),
    "incremental_load": (incremental.incremental_load, R.INCREMENTAL_LOAD),
    "upsert_latest": (incremental.upsert_latest, R.UPSERT_LATEST),
    "stream_latest_film_state": (streams.stream_latest_film_state, R.STREAM_LATEST_FILM_STATE),
    "stream_rating_counts": (streams.stream_rating_counts, R.STREAM_RATING_COUNTS),
    "register_tables": (publish.register_catalog, R.REGISTER_TABLES),
    "run_reports": (publish.run_reports, R.RUN_REPORTS),
    "ingest_titles": (ingest_jobs.ingest_titles, R.INGEST_TITLES),
    "stream_ingest_responses": (streams.stream_ingest_responses, R.STREAM_INGEST_RESPONSES),
    "stream_trending_films": (streams.stream_trending_films, R.STREAM_TRENDING_FILMS),
    "refresh_all": (publish.refresh_all, R.REFRESH_ALL),
}

TABLES = ("movie_records", "title_requests", "api_responses", "viewer_ratings", "external_scores")


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    assert _rows(job(spark, folder).collect()) == _rows(con.execute(sql).fetchall())
