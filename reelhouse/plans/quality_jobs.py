"""Quality, profile and audit jobs over the raw zone and the processed rows."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators import quality
from reelhouse.operators.clean import clean_fields
from reelhouse.operators.refine import is_complete
from reelhouse.operators.ingest import utc_date
from reelhouse.plans.catalog_reports import processed
from reelhouse.plans.refresh import raw_to_processed, refresh_processed
from reelhouse.session import job_dir, run_dir
from reelhouse.sources.catalog import CatalogNames, publish_folder, save_published
from reelhouse.sources.raw_zone import scan_json_lines
from reelhouse.sources.schema_report import infer_raw_schema, processed_schema_report
from reelhouse.sources.tables import read_table
from reelhouse.streaming.changelog import Changelog


def checked_lines(lines: DataFrame, carry: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Scanned raw rows with their cleaned columns, keeping the raw fields rules look at.

    The raw Year, Runtime and BoxOffice texts are kept as raw_year, raw_runtime
    and raw_box_office, since Spark resolves column names case-insensitively.
    """
    scanned = scan_json_lines(lines, keep=carry)
    raw = (
        F.col("parse_ok"),
        F.col("Year").alias("raw_year"),
        F.col("Runtime").alias("raw_runtime"),
        F.col("BoxOffice").alias("raw_box_office"),
    )
    return clean_fields(scanned, keep=(*carry, *raw))


def _records(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_records").select(*cols)


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw film fields of every non-blank landed line, as text, with parse_ok."""
    return scan_json_lines(_records(spark, tables_dir, "record_id", "line"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, renamed film columns of every scanned line."""
    return clean_fields(scan_lines(spark, tables_dir))


def dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived dimensions of every cleaned line."""
    from reelhouse.operators.enrich import derive_dimensions

    return derive_dimensions(clean(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines read, rows kept and rows dropped, in one pass."""
    checked = checked_lines(_records(spark, tables_dir, "record_id", "line"))
    return checked.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(is_complete()).alias("rows_kept")
    ).withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule, with their share of all scanned rows."""
    return quality.quality_rules(checked_lines(_records(spark, tables_dir, "record_id", "line")))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the processed table with the quarantine of the lines it drops beside it, and return the quarantine."""
    root = run_dir(spark, "raw_to_processed")
    lines = _records(spark, tables_dir, "record_id", "source_file", "line")
    refresh_processed(spark, lines, f"{root}/processed", quarantine_path=f"{root}/quarantine")
    publish_folder(spark, f"{root}/quarantine", "quarantined_lines")
    return spark.read.parquet(f"{root}/quarantine")


def refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and quarantined by a refresh at the end of each day on which lines landed.

    The counts are added to a stored history; of a day that was counted before, the newest row stays.
    """
    day = utc_date(F.col("landed_at")).alias("refresh_date")
    days = _records(spark, tables_dir, "landed_at").select(day).distinct()
    checked = checked_lines(_records(spark, tables_dir, "landed_at", "line"), carry=("landed_at",))
    landed = checked.groupBy(day).agg(F.count(F.lit(1)).alias("read"), F.count_if(is_complete()).alias("kept"))
    # One row per calendar day, so a single task can add them up.
    until = Window.orderBy("refresh_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    read, kept = (F.coalesce(F.sum(c).over(until), F.lit(0)) for c in ("read", "kept"))
    counts = days.join(landed, "refresh_date", "left").select(
        "refresh_date", read.alias("rows_read"), kept.alias("rows_kept"), (read - kept).alias("rows_quarantined")
    )
    log = Changelog(job_dir(spark, "refresh_history", tables_dir))
    log.write_batch(counts, time.time_ns() // 1000)
    return log.current(spark, ["refresh_date"])


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and literal 'N/A' counts of every processed column."""
    return quality.column_profile(processed(spark, tables_dir))


def type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records and kept rows per kind of title."""
    return quality.type_breakdown(checked_lines(_records(spark, tables_dir, "record_id", "line")).where("parse_ok"))


def series_year_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with year ranges, which the refresh drops, with start and end years."""
    return quality.series_year_ranges(checked_lines(_records(spark, tables_dir, "record_id", "line")))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files first landed more than a day after the date in their path."""
    return quality.late_files(_records(spark, tables_dir, "source_file", "landed_at"))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films landed more than once: lines, distinct line texts, landing range, files."""
    lines = _records(spark, tables_dir, "record_id", "source_file", "landed_at", "line")
    scanned = scan_json_lines(lines, keep=("source_file", "landed_at", "line"), fields=("imdbID",))
    return quality.duplicate_landings(scanned)


def infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level members of the raw objects with their inferred types and coverage.

    The processed table's columns and types are published beside them as ``processed_columns``.
    """
    save_published(processed_schema_report(spark).coalesce(1), f"{run_dir(spark, 'infer_schema')}/processed", "processed_columns")
    return infer_raw_schema(_records(spark, tables_dir, "line"))


def processed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the processed table as stored by a refresh of the landed lines."""
    raw_to_processed(spark, tables_dir)
    return processed_schema_report(spark, spark.table(CatalogNames().processed_table).schema)


def approx_distinct_films_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimate of distinct films per decade."""
    return processed(spark, tables_dir).groupBy("decade").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("imdb_id", 0.01).alias("approx_films")
    )


def approx_runtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate runtime quartiles per decade."""
    q = F.percentile_approx("runtime_minutes", [0.25, 0.5, 0.75], 10_000)
    return (
        processed(spark, tables_dir)
        .where(F.col("runtime_minutes").isNotNull())
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("decade", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
    )


def sample_by_decade(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each processed row kept independently with probability ``fraction`` (so within every decade)."""
    return processed(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
