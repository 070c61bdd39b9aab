"""What the raw lines hold: top-level members, their inferred types and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.processed_store import PARTITION_COLUMN, PROCESSED_SCHEMA
from reelhouse.sources.raw_zone import is_json_object, parsed_lines

_ARRAY_OF_STRING_OBJECTS = r"^ARRAY<OBJECT<([A-Za-z0-9_]+: STRING(, [A-Za-z0-9_]+: STRING)*)>>$"


def value_kind(variant_type: Column) -> Column:
    """Spark SQL type (lower-case DDL) of one member value from its variant type; NULL for JSON null."""
    t = variant_type
    fields = F.regexp_extract(t, _ARRAY_OF_STRING_OBJECTS, 1)
    struct_ddl = F.concat(
        F.lit("array<struct<"),
        F.array_join(F.transform(F.split(fields, ", "), lambda f: F.regexp_replace(f, ": STRING$", ":string")), ","),
        F.lit(">>"),
    )
    return (
        F.when(t == "VOID", F.lit(None).cast("string"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("bigint"))
        .when((t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL"), F.lit("double"))
        .when(fields != "", struct_ddl)
        .otherwise(F.lit("other"))
    )


def infer_raw_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per top-level member name: the type its non-null values imply and the lines carrying it."""
    objects = parsed_lines(lines, line_col, keep=(), as_text=False).where(is_json_object(F.col("_text"), F.col("_v")))
    members = objects.select(F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "value"))
    kinds = members.select("field", value_kind(F.schema_of_variant("value")).alias("kind"))
    grouped = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines_present"), F.collect_set("kind").alias("kinds")
    )
    single = F.when(F.size("kinds") == 1, F.col("kinds")[0])
    data_type = F.when(single.isNull() | (single == "other"), F.lit("string")).otherwise(single)
    return grouped.select("field", data_type.alias("data_type"), "lines_present")


def processed_schema_report(spark: SparkSession, schema=PROCESSED_SCHEMA) -> DataFrame:
    """Column names and types (lower-case DDL) of a processed table schema, and which column its folders are named by."""
    rows = [(f.name, f.dataType.simpleString(), f.name == PARTITION_COLUMN) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")
