"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Every permutation of the shingle fingerprints gives two signature entries, the
smallest and the largest value, so half the hash evaluations fill a signature.
Entries are cut into bands; documents that share a band meet in a bucket. Exact
copies are folded into one member first. Each bucket's members are compared with two
of them, which connects most groups at about one comparison per member. Buckets that
still hold unconnected members are compared in full, in blocks of bounded size, so no
link between different texts is missed and no pair that isn't one is written.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_results
from reelhouse.llm.words import SPACED, mixed, shingles_of, words_of
from reelhouse.operators.graph import connected_components
from reelhouse.sources.staging import Staging

BAND_ROWS = 5
BANDS = 18
#: What a block of a bucket holds, on average at most.
BLOCK_MEMBERS = 500
BLOCK_SHINGLES = 2_000_000
#: Odd factors and offsets of the permutations, one per row of half the bands.
FACTORS = mixed(np.arange(1, BAND_ROWS * BANDS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
OFFSETS = mixed(FACTORS)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all texts and where each text's begin."""
    shingles, first = shingles_of(words_of(texts, SPACED))
    sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else shingles, ends


def signatures(texts: pa.Array) -> list[pa.Array]:
    """Set size, a 128-bit digest of the set in two halves, and the band keys; a text without words has no bands."""
    sets, first = shingle_sets(texts)
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    digests = np.zeros((2, len(sizes)), dtype=np.uint64)
    keys = np.zeros((len(full), BANDS), dtype=np.uint64)
    if len(full):
        starts = first[:-1][full]
        digests[0, full] = np.add.reduceat(sets, starts)
        digests[1, full] = np.add.reduceat(mixed(sets ^ OFFSETS[0]), starts)
        for k, (factor, offset) in enumerate(zip(FACTORS, OFFSETS, strict=True)):
            values = (sets ^ offset) * factor
            band = k // BAND_ROWS
            for pick, half in ((np.minimum, 0), (np.maximum, BANDS // 2)):
                at = band + half
                keys[:, at] = mixed(keys[:, at] + pick.reduceat(values, starts) + np.uint64(at + 1))
    ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
    return [
        pa.array(sizes.astype(np.int64)), pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
    ]


def set_lists(texts: pa.Array) -> list[pa.Array]:
    sets, first = shingle_sets(texts)
    return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))]


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by at least `percent` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    smaller, larger = F.least(F.size("left"), F.size("right")), F.greatest(F.size("left"), F.size("right"))
    both = pairs.join(left, "a").join(right, "b").where(100 * smaller >= percent * larger)
    shared = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"), (smaller + larger).alias("total"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """`labels` (doc_id, component) after joining the components that `links` (a, b) connect."""
    ends = links.join(labels.toDF("a", "src"), "a").join(labels.toDF("b", "dst"), "b").select("src", "dst").distinct()
    edges = ends.union(ends.select("dst", "src"))
    merged = connected_components(edges.select(F.col("src").alias("v")).distinct(), edges)
    return labels.join(merged.toDF("component", "merged"), "component", "left").select(
        "doc_id", F.coalesce("merged", "component").alias("component")
    )


def unconnected(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, doc_id, component) of the buckets whose members are not all in one component."""
    placed = entries.join(labels, "doc_id")
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return placed.join(apart, "key", "left_semi").select("key", "doc_id", "n_shingles", "component")


def overlaps(owner: np.ndarray, shingles: np.ndarray, members: int) -> np.ndarray:
    """How many shingles every two members share."""
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((members, members), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((members, 4096), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    return shared


def compare_blocks(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all members of each bucket that are linked at all.

    A large bucket is dealt into blocks of about BLOCK_MEMBERS, fewer if their texts are
    long; every two blocks meet in a task of their own. Buckets with the same members are
    compared once.
    """
    sizes = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id") % (1 << 40)).alias("members"), F.sum("n_shingles").alias("shingles")
    )
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_MEMBERS), F.least("n", F.ceil(F.col("shingles") / BLOCK_SHINGLES)))
    once = sizes.groupBy("n", "members").agg(F.min_by(F.struct("key", blocks.alias("blocks")), "key").alias("one")).select("one.*")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    met = entries.join(once, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = met.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "component").join(sets, "doc_id")

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        size = group["shingles"].str.len().to_numpy()
        shared = overlaps(np.repeat(np.arange(len(group)), size), np.concatenate(group["shingles"].to_numpy()), len(group))
        near = np.triu(100 * shared >= percent * (size[:, None] + size - shared), 1)
        component, ids, found = group["component"].to_numpy().copy(), group["doc_id"].to_numpy(), []
        for a, b in np.argwhere(near):
            if component[a] != component[b]:
                found.append((ids[a], ids[b]))
                component[component == component[b]] = component[a]
        return pd.DataFrame(found, columns=["a", "b"])

    key = entries.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("key", "i", "j").applyInPandas(linked, f"a {key}, b {key}")


def link_members(entries: DataFrame, sets: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """(doc_id, component) of all members of the buckets `entries` (key, doc_id, n_shingles)."""
    labels = entries.select("doc_id").distinct().withColumn("component", F.col("doc_id"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    pivots = entries.groupBy("key", half.alias("half")).agg(F.min("doc_id").alias("pivot"))
    pairs = entries.join(pivots, "key").where(F.col("doc_id") != F.col("pivot")).select(
        F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")
    )
    labels = staging.write(merge(labels, staging.write(confirmed(pairs.distinct(), sets, percent), "first links")), "labels")
    left = staging.write(unconnected(entries, labels), "unconnected")
    return merge(labels, staging.write(compare_blocks(left, sets, percent), "further links"))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked when their sets of five-word shingles overlap by `percent`
    of their union; `component_id` is the smallest id reachable over links. A text
    of fewer words is one shingle; null and empty texts, and null ids, stay alone.
    Rows that repeat an id belong to the same component.
    """
    staging = Staging(documents.sparkSession, "near-duplicates")
    fields = "n_shingles long, digest long, digest2 long, bands array<long>"
    signed = staging.write(with_results(documents, ["doc_id"], fields, signatures), "signatures")
    same = ["n_shingles", "digest", "digest2"]
    classes = staging.write(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")), "classes"
    )
    banded = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("bands").alias("key"))
    met = banded.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    entries = staging.write(banded.join(met, "key", "left_semi"), "entries")
    members = entries.select("doc_id").distinct()
    sets = documents.select("doc_id", "text").join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = staging.write(with_results(sets, ["doc_id"], "shingles array<long>", set_lists), "sets")
    linked = link_members(entries, sets, percent, staging).toDF("first_id", "component")
    folded = classes.drop("bands").join(linked, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    return signed.join(folded, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, without those linked to one with a smaller id.

    Texts whose sets of shingles overlap by `percent` of their union are linked.
    """
    found = near_duplicates(documents.select("doc_id", "text"), percent)
    dropped = found.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
