"""Forecasting a film's votes from how votes have grown so far.

A film goes on growing at its own pace as far as that is known; a short history leans on
the pace of all films. Only the first and last landing of each film are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUTOFF, TARGET = "2026-01-01 00:00:00+00:00", "2026-07-01 00:00:00+00:00"
#: Days of history that weigh as much as what is known of all films.
COMMON_DAYS = 180


def _days(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400e6)


def forecast_votes(films: DataFrame, cutoff: str = CUTOFF, target: str = TARGET) -> DataFrame:
    """(imdb_id, known_votes, forecast_at, forecast_votes, actual_votes) of every film landed before the cutoff.

    `films` holds imdb_id, imdb_votes, landed_at and record_id. What landed later gives
    only the actual votes and the time to forecast for, else the target time.
    """
    early = F.col("landed_at") < F.to_timestamp(F.lit(cutoff))
    row = F.struct("landed_at", "record_id", F.col("imdb_votes").alias("votes"))
    ends = films.where("imdb_id IS NOT NULL AND imdb_votes IS NOT NULL").groupBy("imdb_id").agg(
        F.min(F.when(early, row)).alias("first"), F.max(F.when(early, row)).alias("last"), F.max(F.when(~early, row)).alias("actual"),
    ).where("last IS NOT NULL")
    known, grown = F.col("last.votes").cast("double"), F.col("last.votes").cast("double") - F.col("first.votes")
    history = _days(F.col("first.landed_at"), F.col("last.landed_at"))
    pace = ends.agg(F.sum(grown) / F.nullif(F.sum(known * history), F.lit(0.0))).first()[0] or 0.0
    at = F.coalesce("actual.landed_at", F.to_timestamp(F.lit(target)))
    daily = (grown + COMMON_DAYS * pace * known) / (history + COMMON_DAYS)
    return ends.select(
        "imdb_id", F.col("last.votes").alias("known_votes"), at.alias("forecast_at"),
        F.greatest(known + daily * _days(F.col("last.landed_at"), at), F.lit(0.0)).alias("forecast_votes"), F.col("actual.votes").alias("actual_votes"))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Median relative error of the forecast and of simply keeping the known votes."""
    known = forecasts.where("actual_votes > 0")
    return known.agg(F.count("*").alias("films"), *(
        F.percentile_approx(F.abs(F.col(c) - F.col("actual_votes")) / F.col("actual_votes"), 0.5).alias(f"{c}_error") for c in ("forecast_votes", "known_votes")))
