"""The processed film table: 27 typed columns, Parquet, one directory per decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROCESSED_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rating_certification", T.StringType()),
    T.StructField("released_date", T.StringType()),
    T.StructField("runtime_minutes", T.IntegerType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("director", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("actors", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("awards", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("imdb_votes", T.IntegerType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("metascore", T.IntegerType()),
    T.StructField("box_office_usd", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("poster_url", T.StringType()),
    T.StructField("decade", T.IntegerType()),
    T.StructField("runtime_hours", T.DoubleType()),
    T.StructField("genre_count", T.IntegerType()),
    T.StructField("primary_genre", T.StringType()),
    T.StructField("rating_category", T.StringType()),
    T.StructField("popularity_tier", T.StringType()),
    T.StructField("era", T.StringType()),
])
PROCESSED_COLUMNS = tuple(f.name for f in PROCESSED_SCHEMA.fields)
PARTITION_COLUMN = "decade"


def _file_order(schema: T.StructType) -> T.StructType:
    """The schema as read back from a decade-partitioned folder (decade last)."""
    rest = [f for f in schema.fields if f.name != PARTITION_COLUMN]
    part = [f for f in schema.fields if f.name == PARTITION_COLUMN]
    return T.StructType(rest + part)


def write_partitioned(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet with one directory per decade.

    Rows are rebalanced on the decade first so each decade is written as a few
    well-sized files rather than one small file per task; adaptive execution
    splits a decade that holds a large share of the rows across several tasks.
    By default the folder must not exist yet, so existing data is never
    removed; a caller may pass ``append``, or ``overwrite`` (static partition
    overwrite) for a folder its own run wrote.
    """
    (
        df.hint("rebalance", PARTITION_COLUMN)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType = PROCESSED_SCHEMA) -> DataFrame:
    """Read a decade-partitioned table with a fixed schema, so an empty table keeps its columns."""
    return spark.read.schema(_file_order(schema)).parquet(path).select(*schema.fieldNames())
