"""Landed tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "title_requests",
    "api_responses",
    "movie_records",
    "viewer_ratings",
    "external_scores",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: Session setting: into how many partitions to deal every scanned table. Unset, scans stay as Spark splits them.
SCAN_PARTITIONS = "spark.reelhouse.scanPartitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan.

    Tables stored as one row group are read by one task. A session over such tables
    can name a number of partitions in SCAN_PARTITIONS to parse them on all cores.
    """
    table = spark.read.parquet(table_path(tables_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table
