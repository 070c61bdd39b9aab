"""Landed tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.tables import table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``tables_dir``.

    The table may be one file or a folder of part files.  A micro-batch takes
    all new files unless ``files_per_batch`` bounds it.
    """
    # A file source wants a folder or a pattern; the last letter as a pattern matches both kinds of table.
    path = table_path(tables_dir, name)
    return _files(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema, files_per_batch)


def folder_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files written under ``path`` (for example by another stream's sink)."""
    return _files(spark, path, schema, files_per_batch)


def _files(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query to process everything, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
