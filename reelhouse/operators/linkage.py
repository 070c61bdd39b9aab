"""Finding the films of another catalogue in ours when the two share no ids.

Pairs that agree in three of the four fields, or in all but part of the title, are
compared field by field. How much an agreement says follows from how often it happens
by chance, measured on random pairs, and among true matches, learned by expectation
maximisation without any known match. A pair is taken only if it is likelier than all
other films for the entry, and all other entries for the film, together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.staging import Staging

FIELDS = ("title", "year", "director", "runtime_minutes")
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
LEVELS = ("title_level", "year_level", "director_level", "runtime_level")
TITLE_PART = 4
LIKELY = 0.5


def _level(a: Column, b: Column, close: Column | None = None) -> Column:
    level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    return (level if close is None else level.when(close, CLOSE)).otherwise(DIFFERENT)


def compared(pairs: DataFrame) -> DataFrame:
    """The pairs' ids and how well each field agrees; `a` and `b` hold the two sides."""
    def side(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    title, year, runtime = side("title"), side("year"), side("runtime_minutes")
    levels = (
        _level(*title, F.levenshtein(*title, 2) >= 0), _level(*year, F.abs(year[0] - year[1]) <= 1),
        _level(*side("director")), _level(*runtime, F.abs(runtime[0] - runtime[1]) <= 5),
    )
    return pairs.select("a.second_id", "b.imdb_id", *(level.alias(name) for level, name in zip(levels, LEVELS, strict=True)))


def _keys() -> Column:
    """Hashes of every choice of three fields; instead of the whole title its beginning and its end also do."""
    title, year, director, runtime = (F.col(c) for c in FIELDS)
    choices = [(title, year, director), (title, year, runtime), (title, director, runtime),
               (F.left(title, F.lit(TITLE_PART)), year, director, runtime), (F.right(title, F.lit(TITLE_PART)), year, director, runtime)]
    return F.explode(F.array(*(F.xxhash64(F.lit(i), *(F.coalesce(c.cast("string"), F.lit("")) for c in choice)) for i, choice in enumerate(choices))))


def _joined(entries: DataFrame, films: DataFrame, entry_key: Column, film_key: Column) -> DataFrame:
    """Pairs of an entry `a` and a film `b` with the same key."""
    a = entries.select(F.struct("second_id", *FIELDS).alias("a"), entry_key.alias("key"))
    return a.join(films.select(F.struct("imdb_id", *FIELDS).alias("b"), film_key.alias("key")), "key")


def _shares(patterns: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For every field, the share of each level among the pairs in which neither side is missing."""
    out = np.ones((len(LEVELS), 4))
    for field in range(len(LEVELS)):
        counts = np.bincount(patterns[:, field], weights=weight, minlength=4)[DIFFERENT:] + 0.5
        out[field, DIFFERENT:] = counts / counts.sum()
    return out


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The combinations of levels that occur, 256 at most, and how many pairs have each."""
    counts = pairs.groupBy(*LEVELS).agg(F.count("*").alias("n")).toPandas().astype("int64")
    return counts[list(LEVELS)].to_numpy(), counts["n"].to_numpy(np.float64)


def learned_odds(candidates: DataFrame, random_pairs: DataFrame, films: int, rounds: int = 50) -> list[tuple]:
    """(levels of the four fields, odds that such a pair is a match) for every combination among the candidates."""
    chance = _shares(*_patterns(random_pairs))
    patterns, n = _patterns(candidates)
    matched = np.tile([1.0, 0.05, 0.1, 0.85], (len(LEVELS), 1))
    for _ in range(rounds):
        odds = (matched / chance)[np.arange(len(LEVELS)), patterns].prod(axis=1) / max(films, 1)
        matched = _shares(patterns, n * odds / (1 + odds))
    return [(*map(int, pattern), float(o)) for pattern, o in zip(patterns, odds, strict=True)]


def match_catalogs(entries: DataFrame, films: DataFrame, staging: Staging) -> DataFrame:
    """(second_id, imdb_id, probability) of every entry with a likely film; no id of either side occurs twice.

    Both frames hold FIELDS and their unique id, `second_id` or `imdb_id`. 'N/A' counts as missing.
    """
    known = {c: F.nullif(F.col(c), F.lit("N/A")) for c in ("title", "director")}
    entries, films = (staging.write(frame.select(name, *FIELDS).withColumns(known), name) for frame, name in ((entries, "second_id"), (films, "imdb_id")))
    size = films.count()
    candidates = staging.write(compared(_joined(entries, films, _keys(), _keys())).distinct(), "candidates")
    # With as many buckets as films, every entry meets about one film, whichever it is.
    drawn = (F.pmod(F.xxhash64(name), F.lit(max(size, 1))) for name in ("second_id", "imdb_id"))
    learned = learned_odds(candidates, compared(_joined(entries, films, *drawn)), size)
    odds = entries.sparkSession.createDataFrame(learned, ", ".join(f"{c} int" for c in LEVELS) + ", odds double")
    rated = candidates.join(F.broadcast(odds), list(LEVELS)).select("second_id", "imdb_id", "odds")
    by_entry, by_film = (rated.groupBy(name).agg(F.sum("odds").alias(f"of_{name}")) for name in ("second_id", "imdb_id"))
    rivals = F.col("of_second_id") + F.col("of_imdb_id") - F.col("odds")
    likely = rated.join(by_entry, "second_id").join(by_film, "imdb_id").withColumn("probability", F.col("odds") / (1 + rivals))
    return likely.where(F.col("probability") > LIKELY).select("second_id", "imdb_id", "probability")
