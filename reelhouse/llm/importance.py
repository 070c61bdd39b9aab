"""Drawing documents by how much their word runs look like those of a target collection.

Runs of one to three words are counted in buckets by their CRC-32. A text is scanned
once: its words, lower-cased and joined by single spaces, give one running CRC, kept
before and after every word. Checksums are linear over GF(2), so the CRC of a run is
the one after it less, shifted by the run's length, the one before it; no run is ever
put together or hashed by itself.

Buckets that are commoner in the target than in the documents gain, others lose. A
document's weight is the sum over its runs. With Gumbel noise added, the highest
scores are a sample without replacement in proportion to the documents' likelihood
ratios.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_results
from reelhouse.llm.words import slices
from reelhouse.operators.recommend import global_rank
from reelhouse.sources.staging import Staging

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
POLYNOMIAL = 0xEDB88320
#: Bytes of words become lower case, all others a space.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def _zero_byte() -> np.ndarray:
    """What each byte of a CRC becomes when one zero byte follows: a table per byte, to be combined by xor."""
    crc = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return crc


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC moved past as many zero bytes as its length says, by powers of two."""
    crc, table = crc.copy(), _zero_byte()
    for bit in range(int(length.max(initial=0)).bit_length()):
        rows = np.flatnonzero(length >> bit & 1)
        crc[rows] = _through(table, crc[rows])
        table = _through(table, table)
    return crc


def run_crcs(texts: pa.Array, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, text index, CRC-32) of all runs of one to `longest` words; a null text has none."""
    before, after, sizes, counts = [], [], [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words, crc = (text or b"").translate(WORD_BYTES).split(), 0
        for word in words:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
        sizes += map(len, words)
        counts.append(len(words))
    counts = np.array(counts, dtype=np.int64)
    before, after = np.array(before, dtype=np.uint32), np.array(after, dtype=np.uint32)
    ends = np.cumsum(np.array(sizes, dtype=np.int64) + 1)
    starts = np.concatenate([[0], ends])
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(text))
    rows, crcs = [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(left >= size)
        last = first + size - 1
        rows.append(text[first])
        crcs.append(after[last] ^ shifted(before[first], ends[last] - 1 - starts[first]))
    return counts, np.concatenate(rows), np.concatenate(crcs)


def bucket_counts(frame: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Every task sends its sums, one row per bucket at most."""

    def run(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(run_crcs(part.column("text"))[2] % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = frame.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, dtype=np.int64)
    total[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of log likelihood ratio per unit, rounded down, with one run added to every bucket."""
    sources, targets = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = [(t + 1) * sources / ((s + 1) * targets) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel_noise(key: Sequence[str], seed: int) -> Column:
    """Noise in the unit of the gains that depends on the seed and the row's key alone."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document; those drawn have a rank, from 1.

    `percent` of the documents with LEAST_WORDS words or more are drawn, rounded down;
    equal scores go by the smaller id. Null and empty texts have no runs and weight 0,
    and an empty target makes all texts lose alike. Texts are read twice and never shuffled.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))

    def compute(texts: pa.Array):
        words, rows, crcs = run_crcs(texts)
        weight = np.zeros(len(texts), dtype=np.int64)
        np.add.at(weight, rows, gains[crcs % len(gains)])
        return [words, np.bincount(rows, minlength=len(texts)), weight]

    staging = Staging(documents.sparkSession, "draw")
    weighed = with_results(documents, ["doc_id"], "n_words long, n_features long, weight long", compute)
    scored = staging.write(weighed.withColumn("score", F.col("weight") + gumbel_noise(["doc_id"], seed)), "scores")
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = percent * scored.where(long_enough).count() // 100
    placed = global_rank(scored, (long_enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id")), staging, "ranked")
    return placed.select(*scored.columns, F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))
