"""Catalog registration: reach the raw lines and the processed table by name.

The raw folder is exposed as a JSON table with the all-text raw schema (blank
lines are skipped, malformed lines are rows with NULL fields), and the
processed folder as a Parquet table partitioned by decade.  Every version is a
table under a name of its own; the published name is a view, switched to the new
version in one step once that is complete.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import shared_dir
from reelhouse.sources.processed_store import PARTITION_COLUMN, PROCESSED_SCHEMA
from reelhouse.sources.raw_zone import RAW_FIELDS

DATABASE = "movies_db"
RAW_TABLE = "movies"
PROCESSED_TABLE = "processed_movies"


@dataclass(frozen=True)
class CatalogNames:
    database: str = DATABASE
    raw: str = RAW_TABLE
    processed: str = PROCESSED_TABLE

    @property
    def raw_table(self) -> str:
        return f"{self.database}.{self.raw}"

    @property
    def processed_table(self) -> str:
        return f"{self.database}.{self.processed}"


def _ddl(schema: T.StructType, skip: tuple[str, ...] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw_schema() -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])


def ensure_database(spark: SparkSession, names: CatalogNames = CatalogNames()) -> None:
    location = f"{shared_dir(spark)}/reelhouse/warehouse/{names.database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{names.database}` LOCATION {_quote(location)}")


def _version(table: str) -> str:
    return f"{table}_{uuid.uuid4().hex[:12]}"


def _switch(spark: SparkSession, name: str, source: str) -> None:
    """Make ``name`` read ``source`` from now on, in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {source}")


def publish_folder(spark: SparkSession, path: str, name: str, names: CatalogNames = CatalogNames(), file_format: str = "parquet") -> None:
    """Let ``name`` in the database read the files at ``path``, in place of an earlier run's."""
    ensure_database(spark, names)
    _switch(spark, f"{names.database}.{name}", f"{file_format}.`{path}`")


def save_published(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write ``df`` into the new folder ``path``, publish it as ``name`` and return what was stored."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    publish_folder(spark, path, name)
    return spark.read.parquet(path)


def create_raw_version(spark: SparkSession, raw_path: str, names: CatalogNames = CatalogNames()) -> str:
    """A table of its own over the raw lines at ``raw_path``; nothing published changes."""
    table = _version(names.raw_table)
    spark.sql(
        f"CREATE TABLE {table} ({_ddl(raw_schema())}) USING json "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote(raw_path)}"
    )
    return table


def create_processed_version(spark: SparkSession, processed_path: str, names: CatalogNames = CatalogNames()) -> str:
    """A table of its own over the processed rows at ``processed_path``; nothing published changes."""
    part = [f for f in PROCESSED_SCHEMA.fields if f.name == PARTITION_COLUMN][0]
    table = _version(names.processed_table)
    spark.sql(
        f"CREATE TABLE {table} ({_ddl(PROCESSED_SCHEMA, skip=(PARTITION_COLUMN,))}, "
        f"`{part.name}` {part.dataType.simpleString()}) USING parquet PARTITIONED BY ({part.name}) "
        f"LOCATION {_quote(processed_path)}"
    )
    spark.catalog.recoverPartitions(table)
    return table


def register_processed(spark: SparkSession, processed_path: str, names: CatalogNames = CatalogNames()) -> None:
    """Publish the processed rows at ``processed_path``; until that is complete readers see the earlier version."""
    ensure_database(spark, names)
    publish_version(spark, create_processed_version(spark, processed_path, names), names)


def publish_version(spark: SparkSession, version: str, names: CatalogNames = CatalogNames()) -> None:
    """Let the published processed table read ``version`` from now on, in one step."""
    _switch(spark, names.processed_table, version)


def processed_version(spark: SparkSession, names: CatalogNames = CatalogNames()) -> str:
    """The version that the published processed table reads now."""
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {names.processed_table}").where("col_name = 'View Text'").first()
    return text["data_type"].rpartition(" FROM ")[2]


def append_processed(spark: SparkSession, rows: DataFrame, names: CatalogNames = CatalogNames()) -> None:
    """Add processed rows to the published table, wherever the catalog keeps each decade's files."""
    version = processed_version(spark, names)
    rows.select(*spark.table(version).columns).hint("rebalance", PARTITION_COLUMN).write.insertInto(version)


def _decade_clause(decade: int | None) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {'NULL' if decade is None else decade})"


def share_decade(spark: SparkSession, decade: int | None, source: str, target: str) -> None:
    """Let ``target`` read a decade's files where ``source`` has them."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {source} {_decade_clause(decade)}")
    location = described.where("col_name = 'Location'").first()["data_type"]
    spark.sql(f"ALTER TABLE {target} ADD {_decade_clause(decade)} LOCATION {_quote(location)}")


def register_tables(
    spark: SparkSession, raw_path: str, processed_path: str, names: CatalogNames = CatalogNames()
) -> DataFrame:
    """Publish both tables and report each one's rows as read through the catalog.

    Both versions exist before either name is switched, so a failure leaves the
    earlier tables published.
    """
    ensure_database(spark, names)
    raw, processed = create_raw_version(spark, raw_path, names), create_processed_version(spark, processed_path, names)
    _switch(spark, names.raw_table, raw)
    _switch(spark, names.processed_table, processed)
    raw_count = spark.table(names.raw_table).agg(
        F.lit(names.raw).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.lit(None).cast("int").alias("partitions"),
    )
    processed_count = spark.table(names.processed_table).agg(
        F.lit(names.processed).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(PARTITION_COLUMN).cast("int").alias("partitions"),
    )
    return raw_count.unionByName(processed_count)
