"""Grouped reports that follow the stream of raw lines.

Each film counts once, with its newest values. The stream stores those values per film;
when they change it takes the old ones out of the reports and puts the new ones in. A
report's stored totals are counts of films per rating, so a group's best rating is still
known after the film that held it has changed. Earlier lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.numeric import as_decimal
from reelhouse.operators.refine import processed_rows
from reelhouse.session import job_dir
from reelhouse.streaming.sources import run_to_end, table_stream

REPORTS = ("decade", "era", "primary_genre", "director")
VALUES = "decade string, era string, primary_genre string, director string, imdb_rating double, runtime_minutes double"
VERSION = f"landed_at timestamp, record_id long, {VALUES}"
CHANGES = f"imdb_id string, version struct<{VERSION}>, replaced struct<{VERSION}>"
TOTALS = "report string, group_value string, imdb_rating double, films long, runtimes long, minutes double"
GROUP = ["report", "group_value", "imdb_rating"]


def totals_of(changes: DataFrame) -> DataFrame:
    """What changed films add to every report's totals: their new values count 1, the replaced ones -1."""
    new, old = changes.select(F.lit(1).alias("films"), "version.*"), changes.where("replaced IS NOT NULL").select(F.lit(-1).alias("films"), "replaced.*")
    groups = F.explode(F.array(*(F.struct(F.lit(c).alias("report"), F.col(c).alias("group_value")) for c in REPORTS))).alias("g")
    minutes = F.col("runtime_minutes")
    known = new.unionByName(old).select(groups, "imdb_rating", "films", minutes).where("g.group_value IS NOT NULL")
    return known.select("g.*", "imdb_rating", "films", F.when(minutes.isNotNull(), F.col("films")).otherwise(0).alias("runtimes"),
                        (F.coalesce(minutes, F.lit(0.0)) * F.col("films")).alias("minutes"))


def summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ("films", "runtimes", "minutes"))).where("films > 0")


class Versions:
    """Every film's newest values: what each batch changed and replaced, in a folder named after the batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(self) -> None:
        self.spark.createDataFrame([], CHANGES).write.mode("ignore").parquet(f"{self.path}/batch=-1")

    def add(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Store the films that a batch's (imdb_id, version) rows change, and return them."""
        stored = self.spark.read.schema(f"{CHANGES}, batch long").parquet(self.path).where(F.col("batch") < batch_id)
        known = stored.groupBy("imdb_id").agg(F.max("version").alias("replaced"))
        newest = versions.groupBy("imdb_id").agg(F.max("version").alias("version"))
        changes = newest.join(known, "imdb_id", "left").where("replaced IS NULL OR version > replaced")
        path = f"{self.path}/batch={batch_id}"
        changes.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(CHANGES).parquet(path)


class Snapshots:
    """The reports' totals after every batch, each in a folder named after the batch; a batch that runs again replaces its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(self) -> None:
        self.spark.createDataFrame([], TOTALS).write.mode("ignore").parquet(f"{self.path}/batch=-1")

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The newest totals, or the newest from before a batch."""
        stored = self.spark.read.schema(f"{TOTALS}, batch long").parquet(self.path)
        if batch_id is not None:
            stored = stored.where(F.col("batch") < batch_id)
        newest = stored.agg(F.max("batch")).first()[0]
        return stored.where(F.col("batch") == (-1 if newest is None else newest)).drop("batch")

    def add(self, changes: DataFrame, batch_id: int) -> None:
        summed(self.before(batch_id).unionByName(totals_of(changes))).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def run_live_reports(records: DataFrame, films_path: str, totals_path: str, checkpoint: str) -> None:
    """Take in all new lines and correct the stored totals after every batch."""
    rows = processed_rows(records.select("record_id", "landed_at", "line"), carry=("record_id", "landed_at")).where("imdb_id IS NOT NULL")
    values = (F.col("decade").cast("string").alias("decade"), "era", "primary_genre", "director", "imdb_rating", F.col("runtime_minutes").cast("double").alias("runtime_minutes"))
    films, snapshots = Versions(records.sparkSession, films_path), Snapshots(records.sparkSession, totals_path)
    films.start()
    snapshots.start()

    def correct(batch: DataFrame, batch_id: int) -> None:
        snapshots.add(films.add(batch, batch_id), batch_id)

    versions = rows.select("imdb_id", F.struct("landed_at", "record_id", *values).alias("version"))
    run_to_end(versions.writeStream.foreachBatch(correct).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def reports(totals: DataFrame) -> DataFrame:
    """Films, mean and best rating and mean runtime per report and group; means are rounded half up on their exact values."""
    rating, films, n = as_decimal(F.col("imdb_rating")), F.sum("films"), F.sum("films").cast("decimal(12,0)")
    exact = F.when(F.count(rating) == F.count("*"), F.try_sum(rating * F.col("films")).try_cast("decimal(22,6)") / n)
    mean = F.coalesce(F.round(exact, 2).cast("double"), F.round(F.sum(F.col("imdb_rating") * F.col("films")) / films, 2))
    runtime = F.sum("minutes").cast("decimal(22,0)") / F.nullif(F.sum("runtimes"), F.lit(0)).cast("decimal(12,0)")
    return totals.groupBy("report", "group_value").agg(
        films.alias("films"), mean.alias("avg_rating"), F.max("imdb_rating").alias("best_rating"), F.round(runtime, 0).cast("double").alias("avg_runtime"))


def stream_live_reports(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream raw lines and return the reports by decade, era, first genre and director, every film counted once."""
    root = work_dir or job_dir(spark, "stream_live_reports", tables_dir)
    run_live_reports(table_stream(spark, tables_dir, "movie_records"), f"{root}/films", f"{root}/reports", f"{root}/progress")
    return reports(Snapshots(spark, f"{root}/reports").before())
