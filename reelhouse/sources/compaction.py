"""Merging the small files that repeated loads leave in the processed table.

Crowded decades are written anew as a few large files in a folder of their own. The
new version of the table reads these and, for all other decades, the files that the old
one has. Readers move over when the published name is switched, in one step: a run that
stops earlier leaves the table as it was, and no file is ever deleted or half replaced.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import run_dir
from reelhouse.sources.catalog import CatalogNames, create_processed_version, processed_version, publish_version, share_decade
from reelhouse.sources.processed_store import PARTITION_COLUMN

TARGET_BYTES = 128 << 20


class TableChanged(RuntimeError):
    """Rows were loaded while files were merged; the published table still has them all, and the merge can run again."""


def decade_files(spark: SparkSession, version: str) -> dict[int | None, tuple[int, int, int]]:
    """Rows, data files and bytes of every decade; reads no column but the decade."""
    of_file = [F.count("*").alias("rows"), F.first("_metadata.file_size").alias("bytes")]
    files = spark.table(version).groupBy(PARTITION_COLUMN, F.col("_metadata.file_path").alias("file")).agg(*of_file)
    found = files.groupBy(PARTITION_COLUMN).agg(F.sum("rows"), F.count("*"), F.sum("bytes")).collect()
    return {decade: tuple(sizes) for decade, *sizes in found}


def write_merged(spark: SparkSession, version: str, parts: dict[int | None, int], folder: str) -> None:
    """Write the decades in `parts` into a new folder, each as so many files of about the same size.

    A row's file follows from its place in the old ones, so a task that runs again puts the same rows into it.
    """
    firsts = [sum(list(parts.values())[:i]) for i in range(len(parts))]
    layout = [(decade, first, n) for (decade, n), first in zip(parts.items(), firsts, strict=True)]
    plan = F.broadcast(spark.createDataFrame(layout, "merged int, first int, parts int"))
    decade = F.col(PARTITION_COLUMN)
    chosen = decade.isin([d for d in parts if d is not None]) | (decade.isNull() if None in parts else F.lit(False))
    placed = spark.table(version).select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")).where(chosen)
    file = (F.col("first") + F.pmod("_place", "parts")).cast("int")
    rows = placed.join(plan, decade.eqNullSafe(F.col("merged"))).repartitionById(sum(parts.values()), file)
    rows.drop("_place", "merged", "first", "parts").write.partitionBy(PARTITION_COLUMN).parquet(folder)


def merge_files(spark: SparkSession, names: CatalogNames = CatalogNames(), target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge each decade's files into as many as its bytes fill, and report files before and after.

    Decades that have no more files than that stay as they are.
    """
    old = processed_version(spark, names)
    before = decade_files(spark, old)
    parts = {decade: max(1, ceil(size / target_bytes)) for decade, (_, _, size) in before.items()}
    crowded = {decade: n for decade, n in parts.items() if n < before[decade][1]}
    after = before
    if crowded:
        folder = f"{run_dir(spark, 'merged_files')}/processed"
        write_merged(spark, old, crowded, folder)
        new = create_processed_version(spark, folder, names)
        for decade in before.keys() - crowded.keys():
            share_decade(spark, decade, old, new)
        after, now = decade_files(spark, new), decade_files(spark, old)
        if {d: sizes[0] for d, sizes in after.items()} != {d: sizes[0] for d, sizes in now.items()}:
            raise TableChanged(names.processed_table)
        publish_version(spark, new, names)
    report = [(decade, rows, files, after[decade][1]) for decade, (rows, files, _) in before.items()]
    return spark.createDataFrame(report, "decade int, row_count long, files_before long, files_after long")
