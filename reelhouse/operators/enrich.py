"""Derived film dimensions: decade, runtime hours, genres, labels and era.

Labels are first-match threshold folds, so each threshold list reads in the
same order the labels are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cached import per_context

# Rating categories: lowest rating of each label, tested from the top; the rest is 'Below Average'.
RATING_CATEGORIES = ((8.5, "Masterpiece"), (7.5, "Great"), (6.5, "Good"), (5.0, "Average"))
RATING_FALLBACK = "Below Average"
# Popularity tiers: fewest votes of each tier, tested from the top; the rest is 'Niche'.
POPULARITY_TIERS = ((1_000_000, "Very Popular"), (500_000, "Popular"), (100_000, "Known"))
POPULARITY_FALLBACK = "Niche"
# Eras: first year past each era, tested from the oldest; the rest is 'Contemporary'.
ERAS = ((1970, "Classic"), (1990, "Vintage"), (2010, "Modern"))
ERA_FALLBACK = "Contemporary"

DERIVED_COLUMNS = (
    "decade", "runtime_hours", "genre_count", "primary_genre",
    "rating_category", "popularity_tier", "era",
)


def at_least_fold(c: Column, thresholds, fallback: str) -> Column:
    out = F
    for bound, label in thresholds:
        out = out.when(c >= bound, F.lit(label))
    return out.otherwise(F.lit(fallback))


def below_fold(c: Column, thresholds, fallback: str) -> Column:
    out = F
    for bound, label in thresholds:
        out = out.when(c < bound, F.lit(label))
    return out.otherwise(F.lit(fallback))


@per_context
def derived_columns() -> dict[str, Column]:
    year = F.col("year")
    minutes = F.col("runtime_minutes")
    genres = F.col("genres")
    return {
        "decade": F.try_subtract(year, F.pmod(year, F.lit(10))),
        "runtime_hours": F.round(minutes.cast("decimal(12,0)") / F.lit(60), 2).cast("double"),
        "genre_count": F.array_size(genres),
        "primary_genre": F.get(genres, 0),
        "rating_category": at_least_fold(F.col("imdb_rating"), RATING_CATEGORIES, RATING_FALLBACK),
        "popularity_tier": at_least_fold(F.col("imdb_votes"), POPULARITY_TIERS, POPULARITY_FALLBACK),
        "era": below_fold(year, ERAS, ERA_FALLBACK),
    }


def derive_dimensions(cleaned: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Only the derived dimensions of each cleaned row, after the ``keep`` columns."""
    return cleaned.select(*keep, *[c.alias(n) for n, c in derived_columns().items()])


def with_dimensions(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with the seven derived dimensions appended."""
    return cleaned.withColumns(derived_columns())
