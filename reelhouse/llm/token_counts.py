"""Counting the tokens of every text without encoding every text.

For a tokenizer that drops white space, the pieces between white space are encoded
independently, so a text's tokens are the sum over its pieces. Two tables give a
piece's number of tokens: a small one with the pieces most frequent in a sample, sent
to all workers, and one that each worker fills as it meets other pieces and encodes
them. No piece is shuffled, and the tables decide the speed only, never the result.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.batches import with_results

SAMPLED_ROWS = 2000
FREQUENT = 20_000
#: Pieces that a worker remembers before it starts anew, and the longest of them.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class PieceCounts:
    """Numbers of tokens of pieces, from the frequent ones and then from what this worker has encoded before."""

    def __init__(self, tokenizer_json: str, frequent: dict[bytes, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = frequent
        self.met: dict[bytes, int] = {}

    def encoded(self, pieces: list[bytes]) -> dict[bytes, int]:
        found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        return dict(zip(pieces, map(len, found), strict=True))

    def total(self, text: bytes) -> int:
        pieces = text.split()
        counts = list(map(self.frequent.get, pieces))
        if None not in counts:
            return sum(counts)
        rest = [piece for piece, count in zip(pieces, counts, strict=True) if count is None]
        unmet = [piece for piece in dict.fromkeys(rest) if piece not in self.met]
        new = self.encoded(unmet) if unmet else {}
        total = sum(filter(None, counts)) + sum(new[p] if p in new else self.met[p] for p in rest)
        if len(self.met) + len(new) > REMEMBERED:
            self.met.clear()
        self.met.update((p, n) for p, n in new.items() if len(p) <= LONGEST_REMEMBERED)
        return total


def frequent_pieces(documents: DataFrame, rows: int = SAMPLED_ROWS, most: int = FREQUENT) -> list[bytes]:
    """The commonest pieces of the `rows` documents with the smallest hashed ids; each task sends its `most` commonest."""

    def run(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                found.update((text or b"").split())
        pieces, counts = zip(*found.most_common(most), strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), pa.array(counts, pa.int64())], ["piece", "n"])

    picked = documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi").select("text")
    total = Counter()
    for row in sample.mapInArrow(run, "piece binary, n long").toLocalIterator():
        total[bytes(row.piece)] += row.n
    return [piece for piece, _ in total.most_common(most)]


def count_tokens(documents: DataFrame, tokenizer: str | Path, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text; null and empty texts have none.

    `tokenizer` is the path of a JSON file of the tokenizers library, read on the
    driver. No special tokens are added, and nothing is cut or padded. A tokenizer
    that counts white space is refused, since its pieces would depend on each other.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    counts = PieceCounts(definition, {})
    alone, together, blank = (counts.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", "a \n a", " \n"))
    if blank or together != alone + alone:
        raise ValueError("this tokenizer gives white space tokens of its own")
    shared = documents.sparkSession.sparkContext.broadcast((definition, counts.encoded(frequent_pieces(documents))))
    prepared: list[PieceCounts] = []

    def compute(texts: pa.Array):
        if not prepared:
            prepared.append(PieceCounts(*shared.value))
        raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
        tokens = pa.array([prepared[0].total(text) for text in raw.to_pylist()], pa.int64())
        return [pc.binary_length(raw), tokens, pc.greater(tokens, limit)]

    return with_results(documents, ["doc_id"], "n_bytes long, n_tokens long, over_limit boolean", compute)
