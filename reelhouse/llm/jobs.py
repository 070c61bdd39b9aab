"""Jobs over a tables folder: each applies one operator to a whole table and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    decontaminate,
    filter_audit,
    importance,
    language,
    mixing,
    near_duplicates,
    passages,
    quality,
    rules,
    token_counts,
    toxicity,
    warc,
    wrappers,
)
from reelhouse.llm.training import id_remainder
from reelhouse.session import run_dir
from reelhouse.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    documents, held_out = read(spark, tables_dir, "documents"), id_remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, read(spark, tables_dir, "labels").where(~held_out))
    return _scored(toxicity.score_toxicity(documents, model), held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of the ids."""
    documents, held_out = read(spark, tables_dir, "documents"), id_remainder("doc_id", 3) == 1
    model = quality.fit_quality(documents, read(spark, tables_dir, "labels").where(~held_out))
    return _scored(quality.score_quality(documents, model), held_out)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, ratios and the rules' verdict for every document."""
    return rules.apply_rules(read(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark texts, and in how many texts."""
    benchmarks = decontaminate.load_benchmarks(read(spark, tables_dir, "benchmark"))
    found = decontaminate.find_benchmarks(read(spark, tables_dir, "documents"), benchmarks)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the ids."""
    documents, held_out = read(spark, tables_dir, "documents"), id_remainder("doc_id", 5) == 0
    model = language.fit_language(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the group's first."""
    found = near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return wrappers.extract_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages as WARC archives in the shared folder, read them back, and list the records."""
    pages = read(spark, tables_dir, "pages")
    folder = run_dir(spark, "archives")
    warc.write_archives(pages, folder, file_bytes=16 << 20, shard_bytes=32 << 20)
    key = pages.schema["page_id"].dataType
    found = warc.read_archives(spark, folder)
    return found.select(F.col("page_id").cast(key), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(key))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth part that is drawn by it."""
    drawn = importance.draw_like(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """How many bytes and tokens every document has, by default for the word tokenizer in the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer)


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from every source, step by step in each of their 120 orders."""
    return filter_audit.audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
