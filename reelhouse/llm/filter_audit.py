"""How a set of filters interacts: what each removes in every order in which they could be applied.

A document fails some of five filters, one bit each. Every such mask stands for one
very large integer with a 64-bit field for each of the 600 steps (120 orders of five
filters), holding 1 where that step removes the document. Sums of these integers count
removals in all steps of all orders at once; a field only overflows beyond 2**64 documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_results
from reelhouse.sources.staging import Staging

#: short, repetitive, shouting, symbols, copy
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
CAPITALS = bytes(range(0x41, 0x5B))
SYMBOLS = b"#$%&*|"
COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COLUMNS)


def failed_checks(texts: pa.Array) -> list[int]:
    """The mask of the four filters that look at a text alone, which are the lowest bits; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    masks = []
    for text, chars in zip(texts.cast(pa.large_binary()).to_pylist(), pc.utf8_length(texts).to_pylist(), strict=True):
        words = text.split()
        checks = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * chars,
            len(text.translate(None, SYMBOLS)) < len(text),
        )
        masks.append(sum(failed << bit for bit, failed in enumerate(checks)))
    return masks


def packed(mask: int) -> int:
    """The integer of a mask: in every order the first filter that fails removes the document."""
    fails = {name for bit, name in enumerate(FILTERS) if mask >> bit & 1}
    steps = (len(FILTERS) * i + next(k for k, name in enumerate(order) if name in fails) for i, order in enumerate(ORDERS) if fails)
    return sum(1 << 64 * step for step in steps)


def unpacked(total: int) -> np.ndarray:
    """One row per order and one column per step."""
    return np.frombuffer(total.to_bytes(8 * STEPS, "little"), dtype="<u8").astype(np.int64).reshape(len(ORDERS), len(FILTERS))


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its documents per (mask, good, toxic)."""
    fields = {mask: packed(mask) for mask in set(counts["mask"])}
    rows = [(int(r.n), int(r.mask), r.good, r.toxic) for r in counts.itertuples()]
    removed, good, toxic = (
        unpacked(sum(n * fields[mask] for n, mask, *labels in rows if wanted is None or labels[wanted])) for wanted in (None, 0, 1))
    at = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    failing = np.array([sum(n for n, mask, *_ in rows if mask >> bit & 1) for bit in range(len(FILTERS))])
    alone = np.array([sum(n for n, mask, *_ in rows if mask == 1 << bit) for bit in range(len(FILTERS))])
    shares = np.array([removed[at == bit].sum() for bit in range(len(FILTERS))])
    kept = sum(n for n, *_ in rows) - removed.cumsum(axis=1)
    values = (kept, removed, failing[at] - removed, alone[at], good, toxic, shares[at])
    return pd.DataFrame({
        "part": counts["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        **{name: value.ravel() for name, value in zip(COLUMNS, values, strict=True)},
    })


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    A part is a source; documents without one form the part "". A document is a copy if
    a smaller id has its text, so of rows that repeat the smallest id none is; one
    without an id is never a copy. A document labelled twice counts as good or toxic if
    either label says so. Texts stay where they are: only digests, ids and masks are shuffled.
    """
    described = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "text")
    checked = with_results(described, ["doc_id", "part", "digest"], "mask int", lambda texts: [pa.array(failed_checks(texts), pa.int32())])
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    rows = Staging(documents.sparkSession, "filter_audit").write(
        checked.join(marks, "doc_id", "left").select("doc_id", "part", "digest", "mask", *known), "checked")
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    masks = rows.join(first, ["digest", "doc_id"], "left").withColumn("mask", F.col("mask") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0))
    counts = masks.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    return counts.groupBy("part").applyInPandas(audit_part, RESULT)
