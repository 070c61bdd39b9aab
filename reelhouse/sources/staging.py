"""Materialising intermediate results in the shared folder.

Iterative jobs cut their lineage each round by writing the round's result as
Parquet under the shared folder and reading it back.  Unlike an RDD checkpoint
the result is an ordinary file relation, which joins with itself and survives
executor loss.  Rounds alternate between two folders so a round never
overwrites what it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import run_dir


FREE_DISK = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    """With `free_disk`, what Spark shuffled for a result leaves the local disks once the result is written."""

    def __init__(self, spark: SparkSession, job: str, free_disk: bool = False):
        self.spark = spark
        self.free_disk = free_disk
        self.root = run_dir(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(FREE_DISK)
        if self.free_disk:
            self.spark.conf.set(FREE_DISK, "true")
        try:
            df.write.mode("overwrite").parquet(path)
        finally:
            if self.free_disk:
                self.spark.conf.set(FREE_DISK, before)
        return self.spark.read.parquet(path)

    def round(self, df: DataFrame, i: int) -> DataFrame:
        return self.write(df, f"round-{i % 2}")
