"""Ingest jobs over ``title_requests`` and landed ``api_responses``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.responses import FOUND
from reelhouse.operators import ingest, suggestions
from reelhouse.session import run_dir
from reelhouse.sources.catalog import publish_folder, save_published
from reelhouse.sources.raw_zone import scan_json_lines
from reelhouse.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "title_requests"), read_table(spark, tables_dir, "api_responses")


def details(spark: SparkSession, tables_dir: str, with_body: bool = False) -> DataFrame:
    """Every request with its chosen response's classification (bodies included when asked)."""
    requests, responses = _inputs(spark, tables_dir)
    return ingest.outcome_details(requests, responses, with_body)


@dataclass
class IngestResult:
    outcomes: DataFrame
    raw_path: str
    rejects: DataFrame
    tally: DataFrame


def ingest_to_raw(requests: DataFrame, responses: DataFrame, raw_path: str) -> IngestResult:
    """Classify every request, write found bodies to ``raw_path`` as JSON Lines, and report.

    The outcomes (bodies included) are checkpointed once, so the written lines,
    the returned outcomes, the rejects and the tally all come from one
    evaluation and agree with each other.  ``raw_path`` must be a new folder;
    the run's lines replace earlier ones by being published in their place.
    """
    full = ingest.outcome_details(requests, responses, with_body=True).checkpoint()
    full.where(F.col("status") == FOUND).select(F.col("raw_line").alias("value")).write.mode("errorifexists").text(raw_path)
    outcomes = full.select(*ingest.OUTCOME_COLUMNS)
    return IngestResult(outcomes, raw_path, ingest.reject_report(outcomes), ingest.ingest_tally(outcomes))


def lookup_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per requested title: found, not_found or error, with the reason."""
    return ingest.lookup_outcomes(*_inputs(spark, tables_dir))


def ingest_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every request, write found bodies to the raw zone as JSON Lines, return the outcomes.

    Published beside them: the lines as ``ingested_lines``, the failures as
    ``ingest_rejects`` and the counts as ``ingest_counts``.
    """
    from reelhouse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    requests, responses = _inputs(spark, tables_dir)
    root = run_dir(spark, "ingest_titles")
    result = ingest_to_raw(requests, responses, f"{root}/raw")
    save_published(result.rejects, f"{root}/rejects", "ingest_rejects")
    save_published(result.tally, f"{root}/counts", "ingest_counts")
    publish_folder(spark, result.raw_path, "ingested_lines", file_format="text")
    return result.outcomes


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that yielded no film, with kind of failure and reason."""
    return ingest.reject_report(lookup_outcomes(spark, tables_dir))


def ingest_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, successes and failures of the ingest."""
    return ingest.ingest_tally(lookup_outcomes(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes, timing and success rate per ingest run."""
    return ingest.run_summary(details(spark, tables_dir))


def resume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles the service never answered, to request again after a stopped run."""
    return ingest.resume_ingest(details(spark, tables_dir))


def latest_outcome_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lookup state of every requested title across runs."""
    return ingest.latest_outcome_per_title(details(spark, tables_dir))


def title_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each found response is the film asked for: exact, case/space or different."""
    return ingest.title_mismatches(details(spark, tables_dir))


def title_match_rate_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest run, the share of found films whose title is not the one requested."""
    return ingest.title_match_rate_by_run(details(spark, tables_dir))


def error_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed lookups per UTC day, kind and reason."""
    return ingest.error_reasons_by_day(details(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests answered more than once: retries versus identical repeated deliveries."""
    return ingest.duplicate_deliveries(read_table(spark, tables_dir, "api_responses"))


def landing_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile fetch-to-landing delay per fetch day."""
    return ingest.landing_delay_quantiles(read_table(spark, tables_dir, "api_responses"))


def _catalogue_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "movie_records").select("line")
    return scan_json_lines(lines, keep=(), fields=("Title",)).where("parse_ok").select("Title")


def new_titles_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested titles (normalised) not yet in the raw catalogue."""
    return ingest.new_titles_to_fetch(read_table(spark, tables_dir, "title_requests"), _catalogue_titles(spark, tables_dir))


def suggest_titles(spark: SparkSession, tables_dir: str, max_distance: int = suggestions.MAX_DISTANCE) -> DataFrame:
    """The closest catalogue titles for every requested title that the service never found."""
    missed = ingest.missed_titles(lookup_outcomes(spark, tables_dir))
    return suggestions.closest_titles(missed, ingest.title_keys(_catalogue_titles(spark, tables_dir), "Title"), max_distance)


def plan_daily_fetches(spark: SparkSession, tables_dir: str, quota: int = 1000) -> DataFrame:
    """A day for every title still to fetch, most requested first and at most ``quota`` titles a day."""
    from reelhouse.sources.staging import Staging

    return ingest.plan_daily_fetches(new_titles_to_fetch(spark, tables_dir), quota, Staging(spark, "plan_daily_fetches"))
