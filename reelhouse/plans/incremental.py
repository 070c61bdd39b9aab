"""Incremental maintenance of stored film tables.

``incremental_load`` appends the rows of films the processed table does not
hold yet, without rewriting any stored file.  ``upsert_latest`` merges newly
landed records into a one-row-per-film table by film id and rewrites only the
decade directories whose content changes (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.history import LATEST_COLUMNS, latest_film_records
from reelhouse.operators.refine import processed_rows
from reelhouse.session import ensure_checkpoint_dir, run_dir
from reelhouse.sources.processed_store import PARTITION_COLUMN, PROCESSED_SCHEMA, read_partitioned, write_partitioned
from reelhouse.sources.staging import Staging
from reelhouse.sources.tables import read_table

DEFAULT_CUTOFF = "2025-07-01 00:00:00+00:00"

LOADED_SCHEMA = T.StructType(PROCESSED_SCHEMA.fields + [T.StructField("batch", T.StringType())])


def _landed(spark: SparkSession, tables_dir: str, before: bool, cutoff: str) -> DataFrame:
    records = read_table(spark, tables_dir, "movie_records").select("record_id", "landed_at", "line")
    t = F.to_timestamp(F.lit(cutoff))
    return records.where(F.col("landed_at") < t if before else F.col("landed_at") >= t)


def append_new_films(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Append the batch rows whose film id the stored table lacks (NULL ids are always appended)."""
    stored_ids = read_partitioned(spark, table_path, LOADED_SCHEMA).select("imdb_id").where(
        F.col("imdb_id").isNotNull()
    ).distinct()
    new_rows = batch.join(stored_ids, "imdb_id", "left_anti").select(*PROCESSED_SCHEMA.fieldNames())
    write_partitioned(new_rows.withColumn("batch", F.lit("appended")), table_path, mode="append")


def incremental_load(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the rows landed before ``cutoff``, then append only new films landed from it on."""
    path = f"{run_dir(spark, 'incremental_load')}/processed"
    stored = processed_rows(_landed(spark, tables_dir, True, cutoff).select("line"))
    write_partitioned(stored.withColumn("batch", F.lit("stored")), path)
    batch = processed_rows(_landed(spark, tables_dir, False, cutoff).select("line"))
    append_new_films(spark, batch, path)
    return read_partitioned(spark, path, LOADED_SCHEMA)


def merge_latest(spark: SparkSession, updates: DataFrame, table_path: str, schema: T.StructType) -> None:
    """Upsert one-row-per-film ``updates`` into the decade-partitioned table at ``table_path``.

    The updates are written once, so their source is read once. Only decades holding a replaced row or an update are rewritten; their new
    content is staged with a checkpoint first, so the table is never read while
    it is being overwritten.  A decade left with no rows is emptied.
    """
    updates = Staging(spark, "merge").write(updates, "updates")
    target = read_partitioned(spark, table_path, schema)
    replaced = target.join(updates.select("imdb_id"), "imdb_id", "left_semi")
    touched = replaced.select(PARTITION_COLUMN).unionByName(updates.select(PARTITION_COLUMN)).distinct()
    kept = target.join(updates.select("imdb_id"), "imdb_id", "left_anti").join(touched, PARTITION_COLUMN, "left_semi")
    new_content = kept.select(*schema.fieldNames()).unionByName(updates.select(*schema.fieldNames())).checkpoint()
    touched_decades = {r[0] for r in touched.collect()}
    filled = {r[0] for r in new_content.select(PARTITION_COLUMN).distinct().collect()}
    (
        new_content.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_path)
    )
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != PARTITION_COLUMN]))
    for decade in sorted(touched_decades - filled):
        empty.write.mode("overwrite").parquet(f"{table_path}/{PARTITION_COLUMN}={decade}")


def upsert_latest(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Current film table as of ``cutoff``, then merged with the records landed from it on."""
    ensure_checkpoint_dir(spark)
    path = f"{run_dir(spark, 'upsert_latest')}/films"

    def latest(before: bool) -> DataFrame:
        rows = processed_rows(_landed(spark, tables_dir, before, cutoff), carry=("record_id", "landed_at"))
        return latest_film_records(rows).drop("versions")

    target = latest(True)
    write_partitioned(target, path)
    merge_latest(spark, latest(False), path, target.schema)
    return read_partitioned(spark, path, target.schema).select("imdb_id", "record_id", "landed_at", *LATEST_COLUMNS)
