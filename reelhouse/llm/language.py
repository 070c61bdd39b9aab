"""Language identification by words first, then ever shorter character n-grams.

A known word scores its log frequency in each language. An unseen word is read as
character n-grams: at each position the longest known n-gram is scored, and the word
counts for less the shorter they are. Frequencies come from Spark aggregations over a
bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_results

#: A word: a letter, and the letters and combining marks that follow it.
LETTERS = r"\p{L}[\p{L}\p{M}]*"
WORD = regex.compile(LETTERS)
LONGEST = 5
STEP_DOWN = 0.4
MEAN_WORD = 6
UNKNOWN = "und"
MEMO = 100_000


class Scores:
    """The rows of a model's table by word and by n-gram, with the n-grams of unseen words remembered."""

    def __init__(self, model: LanguageModel):
        self.words = {word: i for i, word in enumerate(model.words)}
        self.grams = {gram: i + len(model.words) for i, gram in enumerate(model.grams)}
        self.table = model.table
        self.unseen = lru_cache(maxsize=MEMO)(self.longest_grams)

    def longest_grams(self, word: str) -> tuple[int, ...]:
        """The rows of the longest known n-gram that ends at each position of a word."""
        padded, found = f"^{word}$", []
        for end in range(2, len(padded) + 1):
            for start in range(max(end - LONGEST, 0), end):
                gram = self.grams.get(padded[start:end])
                if gram is not None:
                    found.append(gram)
                    break
        return tuple(found)

    def total(self, words: list[str]) -> np.ndarray:
        rows = list(map(self.words.get, words))
        if None in rows:
            unseen = chain.from_iterable(self.unseen(word) for word, row in zip(words, rows, strict=True) if row is None)
            rows = [*(row for row in rows if row is not None), *unseen]
        return self.table[rows].sum(axis=0) if rows else np.zeros(self.table.shape[1])


@dataclass
class LanguageModel:
    """Languages, known words and n-grams, and one table with a row for each of these and a column per language.

    A word's row holds its log frequency in each language; an n-gram's counts for part
    of a word, shorter ones for less.
    """

    languages: list[str]
    words: list[str]
    grams: list[str]
    table: np.ndarray

    def predict(self, text: str | None, scores: Scores) -> tuple[str, float]:
        """The likeliest language and its posterior probability; `und` and 0 for a text without letters."""
        words = WORD.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = scores.total(words)
        odds = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(odds.max() / odds.sum())


def log_frequencies(counts: DataFrame, key: str, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """All keys found more than twice, and their smoothed log frequency in each language, less its mean over languages."""
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    in_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    wide = counts.groupBy(key).agg(F.sum("n").alias("total"), *in_language).where("total > 2").drop("total").toPandas().sort_values(key)
    scores = np.log((wide.drop(columns=key).to_numpy(np.float64) + 0.1) / (np.array([totals[lang] for lang in languages]) + 1))
    return wide[key].tolist(), scores - scores.mean(axis=1, keepdims=True) if languages else scores


def sampled(texts: DataFrame, per_language: int) -> DataFrame:
    """(lang, text) of the `per_language` rows of each language with the smallest hashed ids.

    Counts tell how small a hash has to be, so few more rows than these are ranked.
    """
    place = F.xxhash64("doc_id")
    known = texts.where(F.col("lang").isNotNull()).select("doc_id", "lang", place.alias("place"), ((place.cast("double") / 2.0**64) + 0.5).alias("share"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"))
    low = known.join(F.broadcast(sizes), "lang").where(F.col("share") * F.col("rows") <= 2 * per_language + 100)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    picked = low.withColumn("rank", rank).where(F.col("rank") <= per_language).select("doc_id", "lang")
    return texts.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "text")


def fit_language(texts: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Fit on (doc_id, text, lang); rows without a language are left out.

    Of each language the `per_language` rows with the smallest hashed ids are used,
    which also bounds the model's table.
    """
    words = (
        sampled(texts, per_language).select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
        .groupBy("word", "lang").agg(F.count("*").alias("n")).persist()
    )
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    padded = F.concat(F.lit("^"), "word", F.lit("$"))
    places = F.sequence(F.lit(1), F.length("word") + 2)
    grams = F.flatten(F.transform(places, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST), i)), lambda size: F.substring(padded, i - size + 1, size))))
    gram_counts = words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    known_words, of_words = log_frequencies(words, "word", languages)
    known_grams, of_grams = log_frequencies(gram_counts, "gram", languages)
    words.unpersist()
    share = STEP_DOWN ** (LONGEST - np.array([len(gram) for gram in known_grams], dtype=np.float64)) / MEAN_WORD
    return LanguageModel(languages, known_words, known_grams, np.concatenate([of_words, of_grams * share[:, None]]))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text."""

    prepared: list[Scores] = []

    def compute(texts: pa.Array):
        if not prepared:
            prepared.append(Scores(model))
        found = [model.predict(t, prepared[0]) for t in texts.to_pylist()]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return with_results(documents, ["doc_id"], "lang_pred string, score double", compute)
