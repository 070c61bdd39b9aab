"""Ingest bookkeeping over requested titles and landed responses.

Every request gets exactly one outcome.  Its response is the landed row with
the latest fetch time, ties to the highest response id; identical repeated
deliveries collapse into one.  Responses are classified where they land (no
shuffle), and only the small classification travels to the per-request choice,
so large bodies are moved only when the caller asks for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.responses import ERROR, FOUND, NOT_FOUND, classify, json_line, with_parsed_body
from reelhouse.functions.text import title_key
from reelhouse.operators.recommend import global_rank
from reelhouse.sources.raw_zone import member_text
from reelhouse.sources.staging import Staging

OUTCOME_COLUMNS = ("request_id", "run_id", "request_title", "response_id", "status", "reason")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def classified_responses(responses: DataFrame, with_body: bool = False) -> DataFrame:
    parsed = with_parsed_body(responses)
    text, v = F.col("_body_text"), F.col("_body")
    status, reason = classify(F.col("body"), F.col("transport_error"), text=text, v=v)
    cols = [
        "request_id", "response_id", "fetched_at",
        status.alias("status"), reason.alias("reason"),
        F.when(status == FOUND, member_text(v, "Title")).alias("returned_title"),
        F.when(status == FOUND, member_text(v, "imdbID")).alias("returned_imdb_id"),
    ]
    if with_body:
        cols.append(F.when(status == FOUND, json_line(F.col("body"), text=text, v=v)).alias("raw_line"))
    return parsed.select(*cols)


def chosen_responses(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """One response per request: latest fetched_at, ties to the highest response_id."""
    c = classified_responses(responses, with_body)
    payload = [x for x in c.columns if x not in ("request_id", "fetched_at", "response_id")]
    pick = F.max(F.struct("fetched_at", "response_id", *payload)).alias("r")
    return c.groupBy("request_id").agg(pick).select("request_id", "r.*")


def outcome_details(requests: DataFrame, responses: DataFrame, with_body: bool = False) -> DataFrame:
    """Every request with its chosen response's classification (and body when asked)."""
    chosen = chosen_responses(responses, with_body)
    joined = requests.join(chosen, "request_id", "left")
    no_row = F.col("response_id").isNull()
    return joined.withColumns({
        "status": F.when(no_row, F.lit(ERROR)).otherwise(F.col("status")),
        "reason": F.when(no_row, F.lit("no response")).otherwise(F.col("reason")),
    })


def lookup_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per request: found, not_found or error, with the reason of a failure."""
    return outcome_details(requests, responses).select(*OUTCOME_COLUMNS)


def reject_report(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") != FOUND).select("request_id", "request_title", "status", "reason")


def ingest_tally(outcomes: DataFrame) -> DataFrame:
    ok = F.col("status") == FOUND
    return outcomes.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(~ok).alias("failed"),
    )


def run_summary(details: DataFrame) -> DataFrame:
    """Per ingest run: outcomes by status, when the run ran, and its success rate."""
    s = F.col("status")
    return details.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == FOUND).alias("found"),
        F.count_if(s == NOT_FOUND).alias("not_found"),
        F.count_if(s == ERROR).alias("error"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    ).withColumn("success_rate", F.col("found") / F.col("requests"))


def _latest_request(*cols: str) -> Column:
    return F.max(F.struct("requested_at", "request_id", *cols))


def resume_ingest(details: DataFrame) -> DataFrame:
    """Titles the service never answered (no found or not_found outcome), to request again."""
    answered = F.col("status").isin(FOUND, NOT_FOUND)
    grouped = details.groupBy("request_title").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(answered).alias("answered"),
        _latest_request("reason").alias("last"),
    )
    return grouped.where(~F.col("answered")).select(
        "request_title", "attempts",
        F.col("last.request_id").alias("last_request_id"),
        F.col("last.reason").alias("last_reason"),
    )


def latest_outcome_per_title(details: DataFrame) -> DataFrame:
    grouped = details.groupBy("request_title").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == FOUND).alias("found"),
        _latest_request("status", "reason").alias("last"),
    )
    return grouped.select(
        "request_title", "requests", "found",
        F.col("last.status").alias("last_status"),
        F.col("last.reason").alias("last_reason"),
        F.col("last.requested_at").alias("last_requested_at"),
    )


def match_kind() -> Column:
    """How the returned title compares with the requested one."""
    req, ret = F.col("request_title"), F.col("returned_title")
    kind = (
        F.when(req == ret, F.lit("exact"))
        .when(title_key(req) == title_key(ret), F.lit("case_or_space"))
        .otherwise(F.lit("different"))
    )
    return F.coalesce(kind, F.lit("different"))


def title_mismatches(details: DataFrame) -> DataFrame:
    """Found responses whose returned title is not the one requested, by kind of difference."""
    return details.where(F.col("status") == FOUND).select(
        "request_id", "request_title", "returned_title",
        F.col("returned_imdb_id").alias("imdb_id"),
        match_kind().alias("match_kind"),
    )


def title_match_rate_by_run(details: DataFrame) -> DataFrame:
    """Found films per run and how many of them have another title than the one requested."""
    kinds = details.select("run_id", (F.col("status") == FOUND).alias("found"), match_kind().alias("kind"))
    counts = kinds.groupBy("run_id").agg(
        F.count_if("found").alias("found"), F.count_if(F.col("found") & (F.col("kind") == "different")).alias("different")
    )
    return counts.withColumn("mismatch_share", F.when(F.col("found") > 0, F.col("different") / F.col("found")))


def plan_daily_fetches(titles: DataFrame, quota: int, staging: Staging) -> DataFrame:
    """``titles`` (title_key, requests, sample_title) with their place in line and the day to fetch them."""
    ranked = global_rank(titles, (F.col("requests").desc(), F.col("title_key").asc()), staging, "titles")
    return ranked.select(
        "title_key", F.col("sample_title").alias("request_title"), "requests", "position",
        F.ceil(F.col("position") / quota).alias("fetch_day"),
    )


def error_reasons_by_day(details: DataFrame) -> DataFrame:
    failed = details.where(F.col("status") != FOUND)
    day = utc_date(F.coalesce(F.col("fetched_at"), F.col("requested_at")))
    return failed.groupBy(day.alias("day"), "status", "reason").agg(F.count(F.lit(1)).alias("requests"))


def duplicate_deliveries(responses: DataFrame) -> DataFrame:
    """Requests answered more than once: retries (distinct deliveries) versus exact copies."""
    grouped = responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("response_id").alias("deliveries"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "request_id", "rows", "deliveries",
        (F.col("rows") - F.col("deliveries")).alias("exact_copies"),
        "first_fetched_at", "last_fetched_at",
    )


def title_keys(titles: DataFrame, column: str) -> DataFrame:
    """The distinct normalised titles of a column, without empty ones; each distinct text is normalised once."""
    texts = titles.select(column).where(F.col(column).isNotNull()).distinct()
    return texts.select(title_key(F.col(column)).alias("title_key")).where(F.col("title_key") != "").distinct()


def missed_titles(outcomes: DataFrame) -> DataFrame:
    """Normalised requested titles that the service answered, but never with a film."""
    s = F.col("status")
    answered = [F.max(s == NOT_FOUND).alias("missed"), F.max(s == FOUND).alias("found")]
    per_title = outcomes.where(F.col("request_title").isNotNull()).groupBy("request_title").agg(*answered)
    keyed = per_title.select(title_key(F.col("request_title")).alias("title_key"), "missed", "found").where(F.col("title_key") != "")
    return keyed.groupBy("title_key").agg(F.max("missed").alias("missed"), F.max("found").alias("found")).where("missed AND NOT found").select("title_key")


def new_titles_to_fetch(requests: DataFrame, catalogue_titles: DataFrame) -> DataFrame:
    """Requested titles (normalised) that match no catalogue title, so only new films are fetched.

    ``catalogue_titles`` has one column ``Title``.  Titles are de-duplicated
    before normalisation, so the Python normaliser runs once per distinct
    title rather than once per landed line or request.
    """
    known = title_keys(catalogue_titles, "Title")
    per_title = requests.groupBy("request_title").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_title.select(title_key(F.col("request_title")).alias("title_key"), "request_title", "n").where(
        F.col("title_key") != ""
    )
    return (
        keyed.join(known, "title_key", "left_anti")
        .groupBy("title_key")
        .agg(F.sum("n").alias("requests"), F.min("request_title").alias("sample_title"))
    )


def landing_delay_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC fetch day: deliveries, approximate median and 99th percentile delay, and the worst delay."""
    deliveries = responses.select("response_id", "fetched_at", "landed_at").distinct()
    delay = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (
        deliveries.groupBy(utc_date(F.col("fetched_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(delay).alias("max_delay_s"))
        .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "max_delay_s")
    )
