"""Streaming ingest, refresh, upsert and live counters.

Each ``run_*`` function takes a streaming DataFrame plus the folders it may
write (outputs and checkpoints), runs until the available input is processed,
and can be called again later to continue from its checkpoint.  The
``(spark, tables_dir)`` functions at the end stream a landed table through the
corresponding job and return the job's final table.  Their outputs and progress
lie in ``work_dir``, by default one folder per job and source, so a later call
takes in only what has landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.responses import classify, is_found, json_line, with_parsed_body
from reelhouse.operators import audience
from reelhouse.operators.quality import quarantine_reason
from reelhouse.operators.clean import clean_fields
from reelhouse.operators.enrich import with_dimensions
from reelhouse.operators.refine import processed_rows
from reelhouse.operators.topk import asc_last, top_k_per_group
from reelhouse.session import job_dir
from reelhouse.sources.processed_store import PARTITION_COLUMN, PROCESSED_COLUMNS, PROCESSED_SCHEMA
from reelhouse.sources.raw_zone import scan_json_lines
from reelhouse.streaming.changelog import Changelog
from reelhouse.streaming.sources import folder_stream, run_to_end, table_stream

FOUND_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


# --- ingest: found bodies to the raw zone -------------------------------------

def run_ingest_responses(responses: DataFrame, table_path: str, raw_path: str, checkpoint: str) -> None:
    """Append each found delivery once to a Parquet table and its body to the raw zone as JSON Lines.

    Identical repeated deliveries are dropped by their key, which is remembered
    without a time limit: files may arrive in any order, so no row is ever late.  Both outputs are written per micro-batch into a folder
    named after the batch, with overwrite, so a replayed batch replaces its own
    output.
    """
    parsed = with_parsed_body(responses)
    text, v = F.col("_body_text"), F.col("_body")
    found = (
        parsed.where(is_found(F.col("body"), text=text, v=v))
        .withColumn("_line", json_line(F.col("body"), text=text, v=v))
        .dropDuplicates(["response_id"])
        .select(*FOUND_SCHEMA.fieldNames(), "_line")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.drop("_line").write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        batch.select(F.col("_line").alias("value")).write.mode("overwrite").text(f"{raw_path}/batch={batch_id}")

    run_to_end(found.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# --- live outcome health ------------------------------------------------------

def run_outcome_windows(responses: DataFrame, deliveries_path: str, changelog_path: str, checkpoint_root: str,
                        allowed_lateness: str = "2 hours", closed_path: str | None = None) -> None:
    """Hourly counts of delivery classes by fetch time.

    Stage one drops identical repeated deliveries into a deliveries folder
    (exactly-once file sink); stage two streams that folder, drops rows later
    than the watermark on fetch time, and keeps per-window counts.  Closed
    windows are emitted once, when their end passes the watermark, to
    ``closed_path`` (append mode); every batch's updated windows, open ones
    included, go to a changelog whose newest row per window is the live count.
    """
    distinct = responses.dropDuplicates(["response_id"])
    parsed = with_parsed_body(distinct)
    status, _ = classify(F.col("body"), F.col("transport_error"), text=F.col("_body_text"), v=F.col("_body"))
    classes = parsed.select("response_id", "fetched_at", "landed_at", status.alias("class"))
    run_to_end(
        classes.writeStream.format("parquet").option("path", deliveries_path)
        .option("checkpointLocation", f"{checkpoint_root}/deliveries").trigger(availableNow=True).start()
    )
    spark = responses.sparkSession
    schema = T.StructType([
        T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()), T.StructField("class", T.StringType()),
    ])
    counts = (
        folder_stream(spark, deliveries_path, schema)
        .withWatermark("fetched_at", allowed_lateness)
        .groupBy(F.window("fetched_at", "1 hour"), "class")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "class", "deliveries")
    )
    log = Changelog(changelog_path)
    run_to_end(
        counts.writeStream.outputMode("update").foreachBatch(log.write_batch)
        .option("checkpointLocation", f"{checkpoint_root}/windows").trigger(availableNow=True).start()
    )
    if closed_path:
        run_to_end(
            counts.writeStream.outputMode("append").format("parquet").option("path", closed_path)
            .option("checkpointLocation", f"{checkpoint_root}/closed").trigger(availableNow=True).start()
        )


# --- refresh: raw lines to the processed table --------------------------------

STREAM_TABLE_SCHEMA = T.StructType(PROCESSED_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def run_records_to_processed(records: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str) -> None:
    """Turn each landed line into a processed row or a quarantine row, parsing it once.

    Each micro-batch is parsed once and cached while both outputs are written:
    processed rows into the decade-partitioned table (one ``batch=<id>`` folder
    inside each decade, replaced by dynamic partition overwrite) and dropped
    lines, with their reason, into the quarantine's ``batch=<id>`` folder.  A
    replayed batch rewrites exactly its own folders, so a restart neither
    loses nor repeats rows.
    """
    scanned = scan_json_lines(records, keep=("record_id", "source_file", "line"))
    checked = with_dimensions(clean_fields(scanned, keep=("record_id", "source_file", "line", "parse_ok")))
    staged = checked.withColumn("reason", quarantine_reason())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            kept = batch.where(F.col("reason").isNull()).select(*PROCESSED_COLUMNS).withColumn("batch", F.lit(batch_id))
            (
                kept.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION_COLUMN, "batch")
                .parquet(table_path)
            )
            dropped = batch.where(F.col("reason").isNotNull()).select("record_id", "source_file", "line", "reason")
            dropped.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    run_to_end(
        staged.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_root}/refresh").trigger(availableNow=True).start()
    )


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The processed rows the streaming refresh has written (its batch folders hidden)."""
    part = [f for f in STREAM_TABLE_SCHEMA.fields if f.name in (PARTITION_COLUMN, "batch")]
    rest = [f for f in STREAM_TABLE_SCHEMA.fields if f.name not in (PARTITION_COLUMN, "batch")]
    return spark.read.schema(T.StructType(rest + part)).parquet(table_path).select(*PROCESSED_COLUMNS)


# --- upsert: one current row per film ----------------------------------------

STATE_COLUMNS = ("title", "year", "imdb_rating", "imdb_votes", "decade")


FILM_STATE_SCHEMA = T.StructType([
    T.StructField("imdb_id", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("imdb_votes", T.IntegerType()),
    T.StructField("decade", T.IntegerType()),
    T.StructField("versions", T.LongType()),
])


def run_latest_film_state(records: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the newest processed row of each film as streaming state and upsert it into a film table.

    The state (one row per film, by landing time then line key, with its
    version count) is aggregated by Spark; each micro-batch's changed films
    are merged into the one-row-per-film table at ``table_path`` by film id,
    rewriting only the decade folders they touch.  Merging the same batch
    again gives the same table, so replays after a restart are harmless.
    """
    from reelhouse.plans.incremental import merge_latest
    from reelhouse.session import ensure_checkpoint_dir

    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    rows = processed_rows(records.select("record_id", "landed_at", "line"), carry=("record_id", "landed_at"))
    state = (
        rows.where(F.col("imdb_id").isNotNull())
        .groupBy("imdb_id")
        .agg(F.max(F.struct("landed_at", "record_id", *STATE_COLUMNS)).alias("s"), F.count(F.lit(1)).alias("versions"))
        .select("imdb_id", "s.record_id", "s.landed_at", *[f"s.{c}" for c in STATE_COLUMNS], "versions")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*FILM_STATE_SCHEMA.fieldNames())
        if _has_table(spark, table_path):
            merge_latest(spark, updates, table_path, FILM_STATE_SCHEMA)
        else:
            write_film_table(updates, table_path)

    run_to_end(
        state.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def _has_table(spark: SparkSession, path: str) -> bool:
    """Whether the film table folder exists (it may hold no rows yet)."""
    try:
        read_film_table(spark, path).limit(0).collect()
        return True
    except Exception:
        return False


def write_film_table(films: DataFrame, path: str) -> None:
    from reelhouse.sources.processed_store import write_partitioned

    write_partitioned(films.checkpoint(), path)


def read_film_table(spark: SparkSession, path: str) -> DataFrame:
    """The one-row-per-film table the streaming upsert maintains."""
    from reelhouse.sources.processed_store import read_partitioned

    return read_partitioned(spark, path, FILM_STATE_SCHEMA)


# --- ratings: current rating per viewer and film ------------------------------

def run_current_ratings(ratings: DataFrame, changelog_path: str, checkpoint: str) -> None:
    """Keep each viewer's latest rating of each film (NULL stars included, as a withdrawal)."""
    latest = ratings.groupBy("viewer_id", "imdb_id").agg(
        F.max(F.struct("rated_at", "rating_id", "stars")).alias("last")
    ).select("viewer_id", "imdb_id", "last.rated_at", "last.rating_id", "last.stars")
    log = Changelog(changelog_path)
    run_to_end(
        latest.writeStream.outputMode("update").foreachBatch(log.write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def run_trending_counts(ratings: DataFrame, changelog_path: str, checkpoint: str,
                        length: str = "24 hours", slide: str = "6 hours") -> None:
    """Ratings per film in sliding windows.

    Each micro-batch writes the counts of its own rows, and readers add the
    batches up.  Nothing is kept as state, so ratings count however late they are.
    """
    log = Changelog(changelog_path)

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("rated_at", length, slide), "imdb_id").agg(F.count(F.lit(1)).alias("ratings"))
        log.write_batch(counts.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "imdb_id", "ratings"), batch_id)

    run_to_end(
        ratings.writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# --- jobs over landed tables ---------------------------------------------------

def stream_ingest_responses(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream landed responses and return every found delivery once, as appended to the raw zone."""
    root = work_dir or job_dir(spark, "stream_ingest_responses", tables_dir)
    run_ingest_responses(table_stream(spark, tables_dir, "api_responses"), f"{root}/found", f"{root}/raw", f"{root}/checkpoint")
    return spark.read.schema(FOUND_SCHEMA).parquet(f"{root}/found").select(*FOUND_SCHEMA.fieldNames())


def stream_outcome_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream landed responses and return hourly delivery counts per class by fetch time."""
    root = work_dir or job_dir(spark, "stream_outcome_windows", tables_dir)
    run_outcome_windows(
        table_stream(spark, tables_dir, "api_responses"), f"{root}/deliveries", f"{root}/windows", f"{root}/checkpoint",
        closed_path=f"{root}/closed",
    )
    return Changelog(f"{root}/windows").current(spark, ["window_start", "class"]).select(
        "window_start", "window_end", "class", "deliveries"
    )


def stream_records_to_processed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream raw lines into the decade-partitioned processed table and return it."""
    root = work_dir or job_dir(spark, "stream_records_to_processed", tables_dir)
    run_records_to_processed(table_stream(spark, tables_dir, "movie_records"), f"{root}/processed", f"{root}/quarantine", f"{root}/checkpoint")
    return read_stream_table(spark, f"{root}/processed")


def stream_latest_film_state(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream raw lines, keep the newest processed row per film, and return the current table."""
    root = work_dir or job_dir(spark, "stream_latest_film_state", tables_dir)
    run_latest_film_state(table_stream(spark, tables_dir, "movie_records"), f"{root}/films", f"{root}/checkpoint")
    return read_film_table(spark, f"{root}/films")


def stream_rating_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ratings, keep each viewer's current rating per film, and return per-film statistics."""
    root = work_dir or job_dir(spark, "stream_rating_counts", tables_dir)
    run_current_ratings(table_stream(spark, tables_dir, "viewer_ratings"), f"{root}/ratings", f"{root}/checkpoint")
    current = Changelog(f"{root}/ratings").current(spark, ["viewer_id", "imdb_id"]).where(F.col("stars").isNotNull())
    return audience.film_stats(current)


def stream_trending_films(spark: SparkSession, tables_dir: str, k: int = 5, work_dir: str | None = None) -> DataFrame:
    """Stream ratings into sliding 24-hour windows and return the five most-rated films per window."""
    root = work_dir or job_dir(spark, "stream_trending_films", tables_dir)
    run_trending_counts(table_stream(spark, tables_dir, "viewer_ratings"), f"{root}/counts", f"{root}/checkpoint")
    counts = Changelog(f"{root}/counts").total(spark, ["window_start", "window_end", "imdb_id"], "ratings")
    ranked = top_k_per_group(counts, ["window_start"], (F.col("ratings").desc(), asc_last("imdb_id")), k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "imdb_id", "ratings")
