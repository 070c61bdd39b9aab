"""Full refresh of the processed film table from the raw zone.

One pass over the raw lines: parse, type, derive, keep complete rows, and
write Parquet with one directory per decade.  Both counts (non-blank lines read,
rows kept) are observed during the write, so no extra pass over the data is
made to report them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.clean import clean_fields
from reelhouse.operators.quality import enforce_limits, quality_rules, quarantine_reason
from reelhouse.operators.refine import processed_rows
from reelhouse.session import run_dir
from reelhouse.sources.catalog import register_processed, save_published
from reelhouse.sources.processed_store import read_partitioned, write_partitioned
from reelhouse.sources.raw_zone import non_blank, scan_json_lines
from reelhouse.sources.tables import read_table


def observed_count(obs: Observation, counted: DataFrame) -> int:
    """The row count ``obs`` recorded during the write.

    When the optimizer folds an in-memory input into an empty relation the
    observed node never runs and records nothing; the count is then taken
    directly.
    """
    try:
        metrics = obs.get
    except Exception:
        metrics = {}
    if "n" in metrics:
        return int(metrics["n"])
    return counted.count()


@dataclass
class RefreshResult:
    table: DataFrame
    path: str
    rows_read: int
    rows_kept: int


def check_quality(lines: DataFrame, limits: dict[str, float], line_col: str = "line") -> DataFrame:
    """Rule violations of ``lines``; raises ``QualityGateError`` when a share exceeds its limit."""
    scanned = scan_json_lines(lines, line_col=line_col, keep=())
    raw = (
        F.col("parse_ok"),
        F.col("Year").alias("raw_year"),
        F.col("Runtime").alias("raw_runtime"),
        F.col("BoxOffice").alias("raw_box_office"),
    )
    report = quality_rules(clean_fields(scanned, keep=raw))
    enforce_limits(report.collect(), limits)
    return report


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write the lines the refresh drops, with the first reason that applies, as a table of their own."""
    cols = [c for c in ("record_id", "source_file") if c in lines.columns]
    scanned = scan_json_lines(lines, keep=(*cols, "line"))
    checked = clean_fields(scanned, keep=(*cols, "line", "parse_ok"))
    dropped = checked.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    out = dropped.select(
        *[F.col(c) if c in cols else F.lit(None).cast(t).alias(c) for c, t in (("record_id", "bigint"), ("source_file", "string"))],
        "line", "reason",
    )
    out.write.mode("errorifexists").parquet(path)


def refresh_processed(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    line_col: str = "line",
    quality_limits: dict[str, float] | None = None,
    quarantine_path: str | None = None,
) -> RefreshResult:
    """Write the processed rows of ``lines`` as a new table version at ``out_path``.

    ``out_path`` must be a new folder: a refresh replaces the previous table
    by being published in its place (see ``plans.publish``), so decades absent
    from this run keep no rows and a stopped run leaves the published table
    untouched.  A run that keeps nothing leaves an empty folder that still
    reads back with all 27 columns.  With ``quality_limits`` the data-quality rules
    are checked first and the refresh stops, writing nothing, when a rule's
    share of violations exceeds its limit.  With ``quarantine_path`` the
    dropped lines are written there with their reasons.
    """
    if quality_limits:
        check_quality(lines, quality_limits, line_col)
    if quarantine_path:
        write_quarantine(lines, quarantine_path)
    read_obs = Observation("rows_read")
    kept_obs = Observation("rows_kept")
    readable = non_blank(lines, line_col)
    counted = readable.observe(read_obs, F.count(F.lit(1)).alias("n"))
    kept = processed_rows(counted, line_col=line_col)
    write_partitioned(kept.observe(kept_obs, F.count(F.lit(1)).alias("n")), out_path)
    table = read_partitioned(spark, out_path)
    return RefreshResult(
        table=table,
        path=out_path,
        rows_read=observed_count(read_obs, readable),
        rows_kept=observed_count(kept_obs, table),
    )


def raw_to_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the processed table from every ``movie_records`` line, publish it and read it back.

    The rows read and kept are published as ``refresh_counts``. The quarantine of
    dropped lines is a job of its own, so this refresh parses each line once.
    """
    lines, root = read_table(spark, tables_dir, "movie_records").select("line"), run_dir(spark, "raw_to_processed")
    result = refresh_processed(spark, lines, f"{root}/processed")
    counts = spark.createDataFrame([(result.rows_read, result.rows_kept)], "rows_read long, rows_kept long")
    save_published(counts.coalesce(1), f"{root}/counts", "refresh_counts")
    register_processed(spark, result.path)
    return result.table
