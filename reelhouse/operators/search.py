"""Full-text search over film plots: a stored index of words, ranked by BM25.

The index lists for every word the plots that hold it. It is stored in word order, so a
search reads only the parts of the files around its own words, and never a plot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import title_key
from reelhouse.operators.topk import top_k_per_group

#: How soon repeated words stop adding to a score, and how much long plots are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters, marks and digits of a text that is NFC-normalised and lower-cased."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


class PlotIndex:
    """An index in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def build(self, plots: DataFrame) -> None:
        """Index (imdb_id, title, plot); plots that are NULL or 'N/A' are left out.

        A word found in very many plots is dealt over several files by film.
        """
        known = plots.where("plot IS NOT NULL AND plot <> 'N/A'")
        split = known.select("imdb_id", "title", words_of(title_key(F.col("plot"))).alias("words"))
        split.select("imdb_id", "title", F.size("words").alias("length"), "words").write.parquet(f"{self.path}/films")
        films = self.spark.read.parquet(f"{self.path}/films")
        found = films.select("imdb_id", "length", F.explode("words").alias("word")).groupBy("word", "imdb_id", "length").agg(F.count("*").alias("times"))
        found.repartitionByRange("word", "imdb_id").sortWithinPartitions("word", "imdb_id").write.parquet(f"{self.path}/words")

    def search(self, searches: Sequence[str], k: int = 10) -> DataFrame:
        """(search, rank, imdb_id, title, score): the k plots that fit each search best; equal scores go by film id."""
        films = self.spark.read.parquet(f"{self.path}/films")
        size = films.agg(F.count("*").alias("plots"), F.avg("length").alias("mean")).first()
        asked = self.spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
        wanted = asked.select("search", F.explode(F.array_distinct(words_of(title_key(F.col("search"))))).alias("word"))
        words = [row.word for row in wanted.select("word").distinct().collect()]
        found = self.spark.read.parquet(f"{self.path}/words").where(F.col("word").isin(words))
        n, times = F.col("n"), F.col("times")
        rarity = F.log(1 + (size.plots - n + 0.5) / (n + 0.5))
        weight = (SATURATION + 1) * times / (times + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size["mean"])))
        rare = F.broadcast(wanted.join(found.groupBy("word").agg(F.count("*").alias("n")), "word"))
        scores = found.join(rare, "word").groupBy("search", "imdb_id").agg(F.sum(rarity * weight).alias("score"))
        best = top_k_per_group(scores, ["search"], (F.desc("score"), F.asc("imdb_id")), k)
        titles = films.select("imdb_id", "title")
        return titles.join(F.broadcast(best), "imdb_id").select("search", F.col("rank").cast("int").alias("rank"), "imdb_id", "title", "score")
