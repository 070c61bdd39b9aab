"""Toxicity by weak supervision.

Many weak voters look at each text: lexicons (known insults, and words mined from
labelled rows, dealt into many small lists), patterns of abusive speech, and the
annotator, whose label is one more fallible vote. A generative label model with a hidden toxic/clean class estimates by expectation
maximisation how often each voter fires in either class, and how strongly voters
fire together within a class; correlated voters share their weight. Its posterior
labels, not the given ones, train a linear classifier over word indicators, which
then scores every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import training
from reelhouse.llm.batches import keep_rows, with_results
from reelhouse.llm.words import ALPHANUMERIC, hash_of, words_of

#: Common insults, one list per kind.
LEXICONS = {
    "intellect": "idiot idiots moron morons stupid dumb imbecile cretin dummkopf trottel imbécile crétin estúpido tonto",
    "worth": "worthless loser losers pathetic useless versager wertlos minable raté inútil fracasado",
    "filth": "scum trash garbage vermin disgusting filth abschaum ordure déchet escoria basura asqueroso",
    "mockery": "clown clowns freak fool fools jerk witzfigur bouffon payaso",
}
#: Ways in which abuse is addressed to someone.
PATTERNS = {
    "command": r"\b(?:shut up|get lost|go to hell|drop dead|kill yourself)\b",
    "address": r"\byou (?:are|were) (?:such )?an? \w+|\byou \w+ (?:idiot|moron|loser|clown)",
    "hate": r"\bi (?:hate|despise) you\b|\beveryone hates\b",
}
MINED_LISTS = 12
STEMS = (4, 5, 6)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, fingerprint) of all words and of their first bytes, which inflected forms share."""
    found = words_of(texts, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(texts)), found.counts())
    stems = [found.stems(length) for length in STEMS]
    return np.concatenate([rows, *(rows[longer] for longer, _ in stems)]), np.concatenate([found.hashes, *(s for _, s in stems)])


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return training.distinct_pairs(*words(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """Word fingerprints in ascending order, their weights and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, at = training.lookup(self.vocabulary, *words(texts))
        rows, at = training.distinct_pairs(rows, at)
        margin = self.intercept + training.sums_by_row(rows, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def mined_lists(vocabulary: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> list[np.ndarray]:
    """Words over ten times as frequent in toxic texts, dealt by fingerprint into small lexicons."""
    rate = (counts + 0.5) / (totals + 1)
    telling = vocabulary[(rate[:, 1] > 10 * rate[:, 0]) & (counts[:, 1] >= 3)]
    return [telling[telling % np.uint64(MINED_LISTS) == k] for k in range(MINED_LISTS)]


def cast_votes(texts: pa.Array, lexicons: list[np.ndarray]) -> np.ndarray:
    """One row per text, one column per voter: whether it fires."""
    out = np.zeros((len(texts), len(lexicons) + len(PATTERNS)), dtype=np.int8)
    rows, hashes = words(texts)
    for k, lexicon in enumerate(lexicons):
        out[training.lookup(np.sort(lexicon), rows, hashes)[0], k] = 1
    for k, pattern in enumerate(PATTERNS.values(), len(lexicons)):
        found = re.compile(pattern, re.IGNORECASE)
        out[:, k] = [bool(t and found.search(t)) for t in texts.to_pylist()]
    return out


def label_model(votes: np.ndarray, annotator: np.ndarray, trust: float = 0.995, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of votes.

    The annotator is right with probability `trust`, which ties the hidden class to
    toxicity. It starts at the annotator's labels and is re-estimated with each
    voter's firing rate in both classes. A voter that fires together with others
    within a class counts for one over one plus the sum of those correlations.
    """
    if not len(votes):
        return np.zeros(0)
    votes = votes.astype(np.float64)
    given = np.where(annotator > 0, 1, -1) * np.log(trust / (1 - trust))
    posterior = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        mass = np.stack([1 - posterior, posterior])
        total = mass.sum(axis=1, keepdims=True)
        rate = (mass @ votes + 0.1) / (total + 1)
        shared = np.zeros((votes.shape[1],) * 2)
        for k in (0, 1):
            rest = votes - rate[k]
            cross = (rest * mass[k][:, None]).T @ rest
            spread = np.sqrt(np.maximum(np.diag(cross), 1e-9))
            shared += np.clip(cross / np.outer(spread, spread), 0, 1) * total[k] / len(votes)
        weight = 1 / np.maximum(shared.sum(axis=1), 1)
        fires, silent = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        updated = 1 / (1 + np.exp(-np.clip(given + (votes * fires + (1 - votes) * silent) @ weight, -50, 50)))
        if np.abs(updated - posterior).max() < 1e-6:
            return updated
        posterior = updated
    return posterior


def fit_logistic(texts: list[np.ndarray], target: np.ndarray, size: int, penalty: float = 0.3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic regression on soft labels, by accelerated gradient steps.

    The rarer class counts for more, by the root of how much rarer it is.
    """
    if not texts:
        return np.zeros(size), -5.0
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    at = np.concatenate(texts)
    held = np.bincount(at, minlength=size)
    rarer = np.sqrt((len(target) - target.sum() + 1) / (target.sum() + 1))
    importance = 1 + (rarer - 1) * target
    step = 4 / (max(1.0, rarer) * np.maximum(held, 1) ** 0.5 * max(1.0, np.median([len(t) for t in texts]) ** 0.5) + penalty)
    weights, momentum, intercept, pull = np.zeros(size), np.zeros(size), 0.0, 0.0
    for i in range(rounds):
        ahead, base = weights + momentum * i / (i + 3), intercept + pull * i / (i + 3)
        margin = base + training.sums_by_row(rows, ahead[at], len(texts))
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target
        error *= importance
        slope = np.bincount(at, weights=error[rows], minlength=size) + penalty * ahead
        momentum = ahead - step * slope / np.maximum(held, 1) ** 0.5 - weights
        pull = base - error.mean() - intercept
        weights, intercept = weights + momentum, intercept + pull
    return weights, intercept


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 6000) -> ToxicityModel:
    """Fit on at most `per_label` rows of each label.

    Without labelled rows every document scores near 0.
    """
    sample = training.labelled_sample(documents, labels, "toxic", per_label)
    totals = np.array([sample.where(F.col("label") == k).count() for k in (0, 1)])
    vocabulary, counts = training.class_counts(sample, distinct_words, 3)
    lexicons = [np.unique(hash_of(t, ALPHANUMERIC)) for t in LEXICONS.values()] + mined_lists(vocabulary, counts, totals)
    rate = (counts + 0.5) / (totals + 1)
    uneven = np.abs(np.log(rate[:, 1] / rate[:, 0])) * np.sqrt(counts.sum(axis=1)) > 4
    vocabulary = vocabulary[uneven]

    def observe(texts: pa.Array):
        rows, at = training.lookup(vocabulary, *distinct_words(texts))
        ends = np.searchsorted(rows, np.arange(len(texts) + 1))
        votes = cast_votes(texts, lexicons)
        return [pa.array(list(votes), pa.list_(pa.int8())), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at, pa.int32()))]

    seen = with_results(sample, ["label"], "votes array<tinyint>, words array<int>", observe).orderBy("label", "words", "votes").toPandas()
    if seen.empty:
        return ToxicityModel(vocabulary[:0], np.zeros(0), -5.0)
    label = seen["label"].to_numpy(np.float64)
    posterior = label_model(np.array(seen["votes"].tolist()), label)
    weights, intercept = fit_logistic([np.asarray(w, dtype=np.int64) for w in seen["words"]], posterior, len(vocabulary))
    return ToxicityModel(vocabulary, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): the probability that each whole text is toxic; null and empty texts score the base rate."""
    return with_results(documents, ["doc_id"], "score double", lambda texts: [model.scores(texts)])


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, all columns kept, that score under the threshold."""
    return keep_rows(documents, lambda texts: model.scores(texts) < threshold)
