"""An idempotent changelog sink for stateful streams in update mode.

Each micro-batch's updated rows are written to their own ``batch=<id>``
folder with overwrite, so replaying a batch after a failure rewrites the same
folder instead of adding rows.  The current table is the newest version of
each key across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Changelog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def current(self, spark: SparkSession, keys: Sequence[str], schema=None) -> DataFrame:
        """The newest row of every key (later batches win)."""
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in (*keys, "batch")]
        newest = log.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def total(self, spark: SparkSession, keys: Sequence[str], count: str) -> DataFrame:
        """The sum of ``count`` per key over all batches, for batches that each count only their own rows."""
        return spark.read.parquet(self.path).groupBy(*keys).agg(F.sum(count).alias(count))
