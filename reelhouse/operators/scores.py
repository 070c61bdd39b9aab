"""Second-source film scores on one 0-100 scale, and how they compare with the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.topk import asc_last, desc_last, top_k
from reelhouse.sources.raw_zone import is_json_object, member_text, parsed_lines

# The second sources and the output column each one fills.
SOURCES = (
    ("Festival Jury", "festival_jury"),
    ("Audience Meter", "audience_meter"),
    ("Critic Consensus", "critic_consensus"),
)

_NUMBER = r"([0-9]+(?:\.[0-9]+)?|\.[0-9]+)"


def score_100(value: Column) -> Column:
    """'x/10' -> 10x, 'x/100' -> x, 'x%' -> x (white space ignored); NULL otherwise or outside 0..100."""
    s = F.regexp_replace(value, r"\s", "")

    def num(pattern: str) -> Column:
        return F.regexp_extract(s, pattern, 1).try_cast("decimal(24,6)")

    scaled = (
        F.when(s.rlike(f"^{_NUMBER}/10$"), num(f"^{_NUMBER}/10$") * F.lit(10))
        .when(s.rlike(f"^{_NUMBER}/100$"), num(f"^{_NUMBER}/100$"))
        .when(s.rlike(f"^{_NUMBER}%$"), num(f"^{_NUMBER}%$"))
    ).cast("double")
    return F.when((scaled >= 0) & (scaled <= 100), scaled)


def normalize_external_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumn("score_100", score_100(F.col("score_value")))


def unpack_ratings(lines: DataFrame) -> DataFrame:
    """One row per object in the ``Ratings`` list of each raw film record (``record_id``, ``line``).

    ``position`` counts from 1 over the whole list, entries that are no objects included.
    """
    def text(name: str) -> Column:
        member = F.try_variant_get("entry", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get("entry", f"$.{name}", "string"))

    records = parsed_lines(lines).where(is_json_object(F.col("_text"), F.col("_v")))
    entries = records.select(
        "record_id", member_text(F.col("_v"), "imdbID").alias("imdb_id"),
        F.posexplode(F.try_variant_get("_v", "$.Ratings", "array<variant>")).alias("place", "entry"),
    ).where(F.schema_of_variant("entry").startswith("OBJECT"))
    unpacked = entries.select(
        "record_id", (F.col("place") + 1).alias("position"), "imdb_id", text("Source").alias("source"), text("Value").alias("value")
    )
    return unpacked.withColumn("score_100", score_100(F.col("value")))


def latest_scores_by_film(normalized: DataFrame) -> DataFrame:
    """One row per film with the latest usable score of each source as its own column."""
    latest = (
        normalized.where(F.col("score_100").isNotNull())
        .groupBy("imdb_id", "source")
        .agg(F.max(F.struct("fetched_at", "score_id", "score_100")).alias("s"))
    )
    return latest.groupBy("imdb_id").agg(
        *[F.max(F.when(F.col("source") == src, F.col("s.score_100"))).alias(name) for src, name in SOURCES]
    )


def enrich_external_scores(latest: DataFrame, normalized: DataFrame) -> DataFrame:
    """Each current catalogue record with its latest second-source scores and their mean."""
    scores = latest_scores_by_film(normalized)
    cols = [F.col(name) for _, name in SOURCES]
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    catalog = (F.col("imdb_rating").try_cast("decimal(20,6)") * F.lit(10)).cast("double")
    return latest.select("imdb_id", "title", "imdb_rating").join(scores, "imdb_id", "left").select(
        "imdb_id", "title", "imdb_rating", catalog.alias("catalog_score"),
        *[name for _, name in SOURCES],
        F.when(present > 0, total / present).alias("external_mean"),
    )


def critic_gap(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k films whose catalogue score and second-source mean differ the most."""
    both = enriched.where(F.col("external_mean").isNotNull() & F.col("imdb_rating").isNotNull()).withColumn(
        "gap", F.col("catalog_score") - F.col("external_mean")
    )
    ranked = top_k(both.withColumn("_abs", F.abs("gap")), (desc_last("_abs"), asc_last("imdb_id")), k)
    return ranked.select("imdb_id", "title", "catalog_score", "external_mean", "gap")
