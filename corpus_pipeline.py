"""Document pipeline: from crawled documents to a training mix.

Run the stages in order with `run`, or one by one with a job of your own that writes
each stage's result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import decontaminate, mixing, near_duplicates, passages, toxicity
from reelhouse.llm.jobs import read
from reelhouse.sources.staging import Staging


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds toxic go."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near copies the document with the smallest id stays."""
    return near_duplicates.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that an earlier document has are cut out."""
    return passages.cut_passages(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a passage of a benchmark text go."""
    return decontaminate.drop_contaminated(docs, decontaminate.load_benchmarks(read(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents to train on, with the number of copies that brings each source to its share."""
    return mixing.take(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is kept in the shared folder."""
    staging = Staging(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = staging.write(stage(spark, docs, tables_dir), f"stage-{i + 1}")
    return docs
