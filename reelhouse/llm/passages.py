"""Passages that repeat across documents, found through compact windows.

A text is a sequence of five-word shingles. Under one hash function the position of
the smallest value splits it in two, each half splits again, and so on: a Cartesian
tree, whose nodes are the largest windows that share one minimum. Only windows as
long as a passage are kept, a few per hundred words. Two documents with a common
passage have windows around it with equal minima under every hash function, so
stretches where enough hash functions agree with another document are candidates.
Their shingles are then compared one by one. An edited passage keeps a minimum as often
as it keeps a shingle, so with 0.8 of them left, two of the six functions agree in 99.8 %
of cases, and in nearly all with fewer edits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import packed, unpacked
from reelhouse.llm.words import SHINGLE_WORDS, SPACED, mixed, shingles_of, slices, words_of
from reelhouse.sources.staging import Staging

HASHES = 6
ENOUGH = 2
FACTORS = mixed(np.arange(101, 101 + HASHES, dtype=np.uint64)) | np.uint64(1)
PASSAGE_WORDS = 50
WORD = r"[^ \t\n\x0B\f\r]+"
SIMILARITY = 0.8


def compact_windows(values: np.ndarray, least: int, begin: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """(first, smallest, end) of every window of at least `least` values that no larger one with the same minimum contains.

    `begin` tells where each of several texts begins, and where the last ends; no window
    reaches over two. The minima of all stretches of `least` values come from a few array
    passes; where they change, windows open and close.
    """
    begin = np.array([0, len(values)]) if begin is None else begin
    at, width = np.arange(len(values)), 1
    while width < least:
        step = min(width, least - width)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        width += step
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    start = np.flatnonzero(text[: len(at)] == text[least - 1 :])
    at, text = at[start], text[start]
    smallest = values[at]
    changed = np.ones(len(start), dtype=bool)
    changed[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
    out, open_, end, current = [], [], 0, -1
    for first, place, value, own in zip(*(x[changed].tolist() for x in (start, at, smallest, text)), strict=True):
        if own != current:
            out += [(a, b, end) for a, b, _ in open_]
            open_, end, current = [], int(begin[own + 1]), own
        closed = first + least - 1
        while open_ and open_[-1][2] > value:
            first, before, _ = open_.pop()
            out.append((first, before, closed))
        if not open_ or open_[-1][2] < value:
            open_.append((first, place, value))
    return out + [(a, b, end) for a, b, _ in open_]


def window_rows(documents: DataFrame, least: int) -> DataFrame:
    """(key, doc_id, hash, first, end) of all compact windows; equal keys have equal minima under the same hash function."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                shingles, begin = shingles_of(words_of(part.column("text"), SPACED))
                for k, factor in enumerate(FACTORS):
                    values = shingles * factor
                    found = compact_windows(values, least, begin)
                    if found:
                        first, at, end = np.array(found, dtype=np.int64).T
                        rows = np.searchsorted(begin, first, side="right") - 1
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(mixed(values[at]).view(np.int64)), part.column("doc_id").take(pa.array(rows)),
                             pa.array(np.full(len(rows), k), pa.int8()), pa.array(first - begin[rows], pa.int32()), pa.array(end - begin[rows], pa.int32())],
                            ["key", "doc_id", "hash", "first", "end"],
                        )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"key long, doc_id {key}, hash tinyint, first int, end int")


def stretches_of(marked: np.ndarray) -> list[tuple[int, int]]:
    """The [first, end) of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def candidate_shingles(documents: DataFrame, windows: DataFrame, least: int) -> DataFrame:
    """(doc_id, shingle, at) of all shingles in stretches where windows of enough hash functions overlap."""

    def run(batches):
        for batch in batches:
            for part in unpacked(batch):
                shingles, begin = shingles_of(words_of(part.column("text"), SPACED))
                rows, places = [], []
                for i, found in enumerate(part.column("windows")):
                    size = int(begin[i + 1] - begin[i])
                    covered = np.zeros((HASHES, size + 1), dtype=np.int32)
                    hashes, first, end = (found.values.field(k).to_numpy() for k in range(3))
                    np.add.at(covered, (hashes, np.minimum(first, size)), 1)
                    np.add.at(covered, (hashes, np.minimum(end, size)), -1)
                    agreed = (covered.cumsum(axis=1)[:, :-1] > 0).sum(axis=0) >= ENOUGH
                    for a, b in stretches_of(agreed):
                        if b - a >= least:
                            rows.append(np.full(b - a, i))
                            places.append(np.arange(a, b))
                if rows:
                    row, at = np.concatenate(rows), np.concatenate(places)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(row)), pa.array(shingles[begin[row] + at].view(np.int64)), pa.array(at, pa.int32())],
                        ["doc_id", "shingle", "at"],
                    )

    key = documents.schema["doc_id"].dataType.simpleString()
    grouped = windows.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "first", "end")).alias("windows"))
    return documents.select("doc_id", packed()).join(grouped, "doc_id").mapInArrow(run, f"doc_id {key}, shingle long, at int")


def repeated_stretches(at: np.ndarray, least: int) -> list[tuple[int, int]]:
    """[first, end) of stretches of at least `least` shingles of which SIMILARITY are at the given repeated places."""
    at = np.unique(at)
    if len(at) < SIMILARITY * least:
        return []
    size = int(at[-1] - at[0]) + 1
    marked = np.zeros(max(size, least) + 1, dtype=np.int64)
    marked[at - at[0] + 1] = 1
    total = marked.cumsum()
    dense = np.flatnonzero(total[least:] - total[:-least] >= SIMILARITY * least)
    inside = np.zeros(len(marked), dtype=np.int64)
    np.add.at(inside, dense, 1)
    np.add.at(inside, dense + least, -1)
    out = []
    for a, b in stretches_of(inside.cumsum()[:-1] > 0):
        held = at[(at >= a + at[0]) & (at < b + at[0])]
        out.append((int(held[0]), int(held[-1]) + 1))
    return out


def repeated_passages(documents: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, first_word, end_word, earlier_id) of every passage that a document with a smaller id has too.

    A passage has about `words` words or more, and at least 0.8 of its shingles occur
    in earlier documents; `earlier_id` is the one that holds most of them. An exact
    copy of an earlier text is one passage. Texts that are null, empty or shorter have
    no passages, nor have rows without an id.
    """
    staging = Staging(documents.sparkSession, "passages", free_disk=True)
    least = words - SHINGLE_WORDS + 1
    known = documents.where("doc_id IS NOT NULL")
    texts = known.select("doc_id", F.md5("text").alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words")).where(F.col("words") >= words)
    originals = texts.groupBy("digest").agg(F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last_id")).where("earlier_id < last_id")
    copies = staging.write(
        texts.join(originals, "digest").where("earlier_id < doc_id")
        .select("doc_id", F.lit(0).alias("first_word"), F.col("words").alias("end_word"), "earlier_id"), "copies"
    )
    windows = window_rows(known, least).withColumn("sharing", F.count("*").over(Window.partitionBy("key")))
    met = windows.where("sharing > 1").drop("key", "sharing").join(copies, "doc_id", "left_anti")
    shingles = candidate_shingles(known, staging.write(met, "windows"), least)
    placed = shingles.withColumn("earlier_id", F.min("doc_id").over(Window.partitionBy("shingle")))
    repeats = placed.where("earlier_id < doc_id").groupBy("doc_id").agg(
        F.collect_list("at").alias("at"), F.collect_list("earlier_id").alias("earlier")
    )
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows, spans, sources = [], [], []
            for i, (places, earlier) in enumerate(zip(batch.column("at"), batch.column("earlier"), strict=True)):
                at, source = places.values.to_numpy(), earlier.values.to_numpy()
                for first, end in repeated_stretches(at, least):
                    ids, counts = np.unique(source[(at >= first) & (at < end)], return_counts=True)
                    rows.append(i)
                    spans.append((first, end + SHINGLE_WORDS - 1))
                    sources.append(ids[counts.argmax()])
            if rows:
                first, end = np.array(spans).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(first, pa.int32()), pa.array(end, pa.int32()), pa.array(sources, batch.column("doc_id").type)],
                    ["doc_id", "first_word", "end_word", "earlier_id"],
                )

    return repeats.mapInArrow(run, f"doc_id {key}, first_word int, end_word int, earlier_id {key}").unionByName(copies)


def cut_passages(documents: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents, all columns kept, without the passages that an earlier document has.

    A document of which nothing is left goes; one without repeated passages stays as it is.
    """
    spans = Staging(documents.sparkSession, "passages", free_disk=True).write(repeated_passages(documents, words), "spans")
    grouped = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("cuts"))
    schema = documents.schema
    text = schema.names.index("text")

    def remaining(value: str, cuts, start: np.ndarray, end: np.ndarray) -> str:
        raw, kept, at = value.encode(), [], 0
        for cut in sorted((c["first_word"], c["end_word"]) for c in cuts):
            if cut[0] < len(start):
                kept.append(raw[at : start[cut[0]]])
                at = end[min(cut[1], len(end)) - 1]
        return b"".join([*kept, raw[at:]]).decode()

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found, cuts = words_of(part.column("text"), SPACED), part.column(len(schema)).to_pylist()
                texts = part.column("text").to_pylist()
                for i, c in enumerate(cuts):
                    if c:
                        a, b = found.first[i], found.first[i + 1]
                        texts[i] = remaining(texts[i], c, found.start[a:b], found.end[a:b]) if b > a else texts[i]
                columns = [*part.columns[: len(schema)]]
                columns[text] = pa.array(texts, columns[text].type)
                left = [not c or bool(t and t.strip()) for c, t in zip(cuts, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema.names).filter(pa.array(left, pa.bool_()))

    joined = documents.alias("d").join(grouped.alias("g"), F.col("d.doc_id") == F.col("g.doc_id"), "left")
    return joined.select("d.*", F.col("g.cuts").alias("passage cuts")).mapInArrow(run, schema)
