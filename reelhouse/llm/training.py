"""Labelled samples and sparse indicator features for the text classifiers.

A classifier is fitted on a bounded sample of labelled rows: of each label value
the `per_label` rows whose hashed ids are smallest, so reruns pick the same rows.
Features are 64-bit fingerprints; a feature function maps texts to the distinct
(text index, fingerprint) pairs they hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_results
from reelhouse.llm.words import slices
from reelhouse.sources.staging import Staging

Featurise = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's text modulo `divisor`: the split between training and held-out rows."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(text, label) of up to `per_label` documents for each label value 0 and 1.

    A document labelled twice takes its larger label; null labels are left out.
    The ids that are broadcast number at most 2 * per_label.
    """
    rated = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [rated.where(F.col("label") == value).orderBy(*order).limit(per_label) for value in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    return Staging(documents.sparkSession, "sample").write(sample.select("text", "label"), label)


def distinct_pairs(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def class_counts(sample: DataFrame, featurise: Featurise, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints in at least `least` sampled texts, and how many texts of label 0 and 1 hold each.

    The sample's size bounds their number.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                rows, features = featurise(part.column("text"))
                labels = part.column("label").to_numpy()[rows]
                yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(labels)], ["feature", "label"])

    counts = (
        sample.mapInArrow(run, "feature long, label int")
        .groupBy("feature")
        .agg(F.count("*").alias("n"), F.sum("label").alias("positive"))
        .where(F.col("n") >= least)
        .toPandas()
        .sort_values("feature", key=lambda c: c.to_numpy().view(np.uint64))
    )
    positive = counts["positive"].to_numpy(np.float64)
    return counts["feature"].to_numpy().view(np.uint64), np.stack([counts["n"].to_numpy() - positive, positive], axis=1)


def lookup(vocabulary: np.ndarray, rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose feature is in the sorted vocabulary, as (text index, position in the vocabulary)."""
    if not len(vocabulary):
        return rows[:0], np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
    known = vocabulary[at] == features
    return rows[known], at[known]


def sample_matrix(sample: DataFrame, featurise: Featurise, vocabulary: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each sampled text the positions of its features in the vocabulary, and all labels."""

    def positions(texts: pa.Array):
        rows, at = lookup(vocabulary, *featurise(texts))
        ends = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at, pa.int32()))]

    found = with_results(sample, ["label"], "at array<int>", positions).toPandas()
    order = sorted(range(len(found)), key=lambda i: (len(found["at"][i]), tuple(found["at"][i]), found["label"][i]))
    return [np.asarray(found["at"][i], dtype=np.int64) for i in order], found["label"].to_numpy(np.float64)[order]


def sums_by_row(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=size)
