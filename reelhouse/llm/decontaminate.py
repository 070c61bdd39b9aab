"""Benchmark decontamination by Wu-Manber search over words.

Every run of ten consecutive words of a benchmark text is a test string; a shorter
text is one test string. The search looks at the two-word block that ends the
current window: the shift table says how far the window can move because no test
string holds the block nearer to its end, blocks that end a test string select a
bucket, and the bucket's strings are compared with the document's words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import keep_rows, with_results
from reelhouse.llm.words import ALPHANUMERIC, words_of
from reelhouse.sources.staging import Staging

WINDOW = 10
RANGES = "array<struct<first:int,end:int>>"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def normal_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER))


def blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the blocks that end at each word; one-word test strings have one-word blocks."""
    if size == 1:
        return hashes
    out = hashes.copy()
    out[1:] += hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    return out


class Search:
    """Finds test strings of one length in sequences of words."""

    def __init__(self, length: int, strings: dict[tuple[str, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, dict[tuple[int, ...], list]] = defaultdict(lambda: defaultdict(list))
        for string, items in strings.items():
            hashes = words_of(pa.array([" ".join(string)]), ALPHANUMERIC).hashes
            ends = blocks(hashes, self.block).tolist()
            for i in range(self.block - 1, length):
                self.shift[ends[i]] = min(self.shift.get(ends[i], self.furthest), length - 1 - i)
            self.buckets[ends[-1]][tuple(hashes.tolist())].append((string, items))

    def occurrences(self, hashes: np.ndarray, ends: memoryview, words) -> Iterator[tuple[int, set[str]]]:
        """The first word and the items of every occurrence; `words` gives the words of a range to compare."""
        at, stop, shift, furthest = self.length - 1, len(ends), self.shift.get, self.furthest
        while at < stop:
            step = shift(ends[at], furthest)
            if step:
                at += step
                continue
            first = at - self.length + 1
            for string, items in self.buckets[ends[at]].get(tuple(hashes[first : at + 1].tolist()), ()):
                if words(first, at + 1) == string:
                    yield first, items
            at += 1


class Benchmark:
    """Test strings of a set of benchmark texts, ready to search."""

    def __init__(self, items: list[tuple[str, str | None]]):
        strings: dict[int, dict[tuple[str, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = normal_words(text)
            length = min(WINDOW, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                strings[length][tuple(words[i : i + length])].add(item)
        self.searches = [Search(length, found) for length, found in sorted(strings.items())]

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the merged word ranges that test strings cover, and their items."""
        words = words_of(texts, ALPHANUMERIC)
        ends = {size: memoryview(blocks(words.hashes, size)) for size in {s.block for s in self.searches}}
        for i in range(len(texts)):
            a, b = int(words.first[i]), int(words.first[i + 1])
            hashes, covered, items = words.hashes[a:b], [], set()

            raw: list[bytes] = []

            def compared(first: int, last: int, a=a, i=i, raw=raw) -> tuple[str, ...]:
                if not raw:
                    raw.append(texts[i].as_py().encode())
                return tuple(normal_words(raw[0][words.start[a + first] : words.end[a + last - 1]].decode()))

            for search in self.searches:
                for first, found in search.occurrences(hashes, ends[search.block][a:b], compared):
                    covered.append((first, first + search.length))
                    items |= found
            yield b - a, merged(covered), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


@dataclass(frozen=True)
class Benchmarks:
    """Benchmark texts (item, text) that are read and built into test strings one bounded block at a time."""

    items: DataFrame
    most_items: int

    def __iter__(self) -> Iterator[Benchmark]:
        rows = iter(self.items.toLocalIterator())
        yield Benchmark(list(islice(rows, self.most_items)))
        while block := list(islice(rows, self.most_items)):
            yield Benchmark(block)


def load_benchmarks(items: DataFrame, most_items: int = 20_000) -> Benchmarks:
    """The benchmark texts, searched for `most_items` at a time, so that no task holds more of them.

    Items without an id are named by the empty string; texts without words have no test strings.
    """
    return Benchmarks(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text"), most_items)


def spans(texts: Iterable[Iterable[tuple[int, int]]]) -> pa.Array:
    """The merged word ranges of every text."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"first": a, "end": b} for a, b in merged(ranges)] for ranges in texts], kind)


def search(documents: DataFrame, columns: list[str], benchmark: Benchmark) -> DataFrame:
    """`columns` of every document with n_words, hits and item_ids for one block of benchmark texts."""

    def compute(texts: pa.Array):
        found = list(benchmark.hits(texts))
        items = pa.array([sorted(x) for _, _, x in found], pa.list_(pa.string()))
        return [pa.array([n for n, _, _ in found], pa.int64()), spans(covered for _, covered, _ in found), items]

    return with_results(documents, columns, f"n_words long, hits {RANGES}, item_ids array<string>", compute)


def find_benchmarks(documents: DataFrame, benchmarks: Iterable[Benchmark]) -> DataFrame:
    """(doc_id, n_words, hits, item_ids) of every document: covered word ranges [first, end) and the items found.

    Every block of benchmark texts is searched for in a pass of its own. What it finds
    is kept once per text, and the passes' finds are joined to the documents.
    """
    blocks_ = iter(benchmarks)
    first, second = next(blocks_), next(blocks_, None)
    if second is None:
        return search(documents, ["doc_id"], first)
    staging = Staging(documents.sparkSession, "benchmark-search")
    keyed = documents.select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    counted = staging.write(search(keyed, ["doc_id", "digest"], first), "block-0")
    passes = [counted.drop("doc_id")]
    for i, block in enumerate(chain([second], blocks_), 1):
        passes.append(staging.write(search(keyed, ["digest"], block).where("size(hits) > 0"), f"block-{i}"))
    once = [found.where("size(hits) > 0").dropDuplicates(["digest"]) for found in passes]
    found = reduce(DataFrame.unionByName, once).groupBy("digest").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")
    )
    joined = F.arrow_udf(lambda hits: spans(((h["first"], h["end"]) for h in text) for text in hits.to_pylist()), RANGES)
    return counted.select("doc_id", "digest", "n_words").join(found.withColumn("hits", joined("hits")), "digest", "left").select(
        "doc_id", "n_words", F.coalesce("hits", F.array().cast(RANGES)).alias("hits"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def drop_contaminated(documents: DataFrame, benchmarks: Iterable[Benchmark]) -> DataFrame:
    """The documents, all columns kept, in which no test string occurs; what one block leaves is stored for the next."""
    staging = Staging(documents.sparkSession, "clean-documents")
    for i, benchmark in enumerate(benchmarks):
        left = staging.round(documents, i) if i else documents
        documents = keep_rows(left, lambda texts, block=benchmark: [not items for _, _, items in block.hits(texts)])
    return documents
