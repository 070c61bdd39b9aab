"""Data-quality gates, column profiles, quarantine and raw-zone audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import strip_ws
from reelhouse.operators.ingest import utc_date


class QualityGateError(RuntimeError):
    """Raised when a rule's share of violations exceeds its allowed limit."""


def quality_rule_flags() -> dict[str, Column]:
    """Each rule as a predicate over a scanned-and-cleaned raw row (true = violation)."""
    ok = F.col("parse_ok")
    raw_runtime, raw_box = F.col("raw_runtime"), F.col("raw_box_office")
    return {
        "malformed_line": ~ok,
        "missing_title": ok & (F.col("title").isNull() | (strip_ws(F.col("title")) == "")),
        "unparsed_year": ok & F.col("year").isNull(),
        "unparsed_rating": ok & F.col("imdb_rating").isNull(),
        "rating_out_of_range": (F.col("imdb_rating") < 1) | (F.col("imdb_rating") > 10),
        "unparsed_runtime": raw_runtime.isNotNull() & (raw_runtime != "N/A") & F.col("runtime_minutes").isNull(),
        "unparsed_box_office": raw_box.isNotNull() & (raw_box != "N/A") & F.col("box_office_usd").isNull(),
        "not_a_movie": ok & (F.col("type").isNull() | (F.col("type") != "movie")),
    }


def quality_rules(checked: DataFrame) -> DataFrame:
    """Violations per rule over all scanned rows, as one aggregation pass (rules are columns, then unpivoted)."""
    flags = quality_rule_flags()
    counts = checked.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in flags.items()],
    )
    stacked = counts.unpivot("rows_checked", list(flags), "rule", "violations")
    return stacked.select(
        "rule", "violations", "rows_checked",
        F.when(F.col("rows_checked") > 0, F.col("violations") / F.col("rows_checked")).otherwise(F.lit(0.0)).alias("share"),
    )


def enforce_limits(report_rows, limits: dict[str, float]) -> None:
    """Fail when a rule's share exceeds the caller's limit for it."""
    broken = [
        f"{r['rule']}: {r['share']:.4f} > {limits[r['rule']]}"
        for r in report_rows
        if r["rule"] in limits and r["share"] > limits[r["rule"]]
    ]
    if broken:
        raise QualityGateError("quality gate failed: " + "; ".join(broken))


def quarantine_reason() -> Column:
    """Why the refresh drops a scanned row (first reason that applies); NULL if it is kept."""
    return (
        F.when(~F.col("parse_ok"), F.lit("malformed"))
        .when(F.col("title").isNull(), F.lit("no_title"))
        .when(F.col("year").isNull(), F.lit("no_year"))
        .when(F.col("imdb_rating").isNull(), F.lit("no_rating"))
    )


def quarantine_records(checked: DataFrame) -> DataFrame:
    """Scanned-and-cleaned rows (carrying record_id, source_file, line) the refresh drops, with a reason."""
    return checked.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull()).select(
        "record_id", "source_file", "line", "reason"
    )


def column_profile(p: DataFrame) -> DataFrame:
    """NULL count and literal 'N/A' count of every column, computed in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in p.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            na = F.count_if(c == "N/A")
        elif isinstance(f.dataType, T.ArrayType):
            na = F.count_if(F.array_contains(c, "N/A"))
        else:
            na = F.lit(0).cast("long")
        aggs.append(na.alias(f"{f.name}__na"))
    wide = p.agg(*aggs)
    per_column = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"{f.name}__nulls").alias("nulls"),
            F.col(f"{f.name}__na").alias("na_text"),
        )
        for f in p.schema.fields
    ])
    return wide.select(F.col("__rows").alias("rows"), F.inline(per_column)).select(
        "column_name", "rows", "nulls", "na_text"
    )


def type_breakdown(cleaned_ok: DataFrame) -> DataFrame:
    """Per title kind: raw records and how many the refresh keeps."""
    keep = F.col("title").isNotNull() & F.col("year").isNotNull() & F.col("imdb_rating").isNotNull()
    return cleaned_ok.groupBy("type").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(keep).alias("kept")
    ).withColumn("kept_share", F.col("kept") / F.col("records"))


_YEAR_RANGE = r"^([0-9]{4})–([0-9]{4})?$"


def series_year_ranges(checked: DataFrame) -> DataFrame:
    """Rows whose Year is a range (a series), with start and end years; open ranges are running."""
    y = strip_ws(F.col("raw_year"))
    rows = checked.where(F.col("parse_ok") & y.rlike(_YEAR_RANGE))
    end = F.regexp_extract(y, _YEAR_RANGE, 2)
    return rows.select(
        "record_id", "imdb_id", "title", "type",
        F.regexp_extract(y, _YEAR_RANGE, 1).cast("int").alias("start_year"),
        F.when(end != "", end.cast("int")).alias("end_year"),
        (end == "").alias("running"),
    )


def late_files(records: DataFrame, min_days_late: int = 2) -> DataFrame:
    """Raw files first landed more than a day after the date in their path."""
    file_date = F.try_to_date(F.regexp_extract(F.col("source_file"), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    files = records.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).alias("lines")
    ).withColumn("file_date", file_date)
    days = F.datediff(utc_date(F.col("first_landed")), F.col("file_date"))
    return files.where(days >= min_days_late).select(
        "source_file", "file_date", "first_landed", days.cast("int").alias("days_late"), "lines"
    )


def duplicate_landings(scanned: DataFrame) -> DataFrame:
    """Films landed more than once: lines, distinct line texts, landing range and files.

    Distinct line texts are counted on their SHA-256 digest, so multi-kilobyte
    lines are not shuffled to compare them.
    """
    rows = scanned.where(F.col("imdbID").isNotNull())
    text_hash = F.sha2(F.col("line"), 256)
    grouped = rows.groupBy(F.col("imdbID").alias("imdb_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(text_hash).alias("distinct_lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("source_file").alias("files"),
    )
    return grouped.where(F.col("lines") > 1)
