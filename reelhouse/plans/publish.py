"""Publishing the catalogue: the raw zone and processed table in the catalog, and jobs over them.

Each refresh writes the processed table into a new version folder and only
then points the catalog at it, so a failed run leaves the previously published
table in place and readers never see a half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import reports
from reelhouse.plans.ingest_jobs import ingest_to_raw
from reelhouse.plans.refresh import RefreshResult, refresh_processed
from reelhouse.session import ensure_checkpoint_dir, run_dir
from reelhouse.sources.catalog import CatalogNames, register_tables, save_published
from reelhouse.sources.processed_store import read_partitioned
from reelhouse.sources.raw_zone import land_lines, read_json_lines
from reelhouse.sources.tables import read_table

DEFAULT_DECADES = (1990, 2000)


@dataclass
class Published:
    raw_path: str
    processed_path: str
    refresh: RefreshResult
    registered: DataFrame


def new_version(root: str) -> str:
    """A fresh version folder for one refresh of the processed table."""
    return f"{root}/processed/version={uuid.uuid4().hex[:12]}"


def publish_raw_zone(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Land the ``movie_records`` lines as the JSON Lines raw zone under ``root``."""
    raw_path = f"{root}/raw/landed"
    land_lines(read_table(spark, tables_dir, "movie_records").select("line"), raw_path)
    return raw_path


def refresh_and_register(spark: SparkSession, raw_root: str, root: str, names: CatalogNames = CatalogNames(),
                         quality_limits: dict[str, float] | None = None, quarantine: bool = False) -> Published:
    """Refresh a new processed version from every raw line, then register both tables.

    With ``quarantine`` the dropped lines are also written beside the version
    (this reads and parses the raw lines a second time).
    """
    version = new_version(root)
    result = refresh_processed(
        spark, read_json_lines(spark, raw_root), version,
        quality_limits=quality_limits, quarantine_path=f"{version}-quarantine" if quarantine else None,
    )
    registered = register_tables(spark, raw_root, version, names)
    return Published(raw_root, version, result, registered)


def publish(spark: SparkSession, tables_dir: str, root: str | None = None,
            quality_limits: dict[str, float] | None = None, quarantine: bool = False) -> Published:
    """Land the raw zone, refresh a new processed version, and register both in the catalog."""
    root = root or run_dir(spark, "catalog")
    publish_raw_zone(spark, tables_dir, root)
    return refresh_and_register(spark, f"{root}/raw", root, quality_limits=quality_limits, quarantine=quarantine)


def register_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the raw zone and processed table and report both tables' rows through the catalog."""
    return publish(spark, tables_dir).registered


def top_rated_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-rated rows, answered by SQL text over the registered table."""
    publish(spark, tables_dir)
    return spark.sql(reports.TOP_RATED_BRIEF_SQL.format(table=CatalogNames().processed_table))


def read_decades(spark: SparkSession, processed_path: str, decades: Iterable[int]) -> DataFrame:
    """Processed rows of the chosen decades; only those decade directories are listed and read."""
    return read_partitioned(spark, processed_path).where(F.col("decade").isin(list(decades)))


def decade_slice(spark: SparkSession, tables_dir: str, decades: Iterable[int] = DEFAULT_DECADES) -> DataFrame:
    """Refresh the processed table, then read only the chosen decades' partitions."""
    lines = read_table(spark, tables_dir, "movie_records").select("line")
    out = f"{run_dir(spark, 'decade_slice')}/processed"
    refresh_processed(spark, lines, out)
    return read_decades(spark, out, decades)


def save_reports(spark: SparkSession, table: str, results_root: str) -> DataFrame:
    """Run the seven shipped reports over ``table``; each is saved under ``results_root`` and published as ``report_<name>``."""
    source = spark.table(table)
    counts = []
    for name, report in reports.SHIPPED_REPORTS.items():
        saved = save_published(report(source), f"{results_root}/{name}", f"report_{name}")
        counts.append((name, saved.count()))
    return spark.createDataFrame(counts, "report string, result_rows long")


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and register the tables, then run and save the seven shipped reports."""
    root = run_dir(spark, "catalog")
    publish(spark, tables_dir, root)
    return save_reports(spark, CatalogNames().processed_table, f"{root}/results")


class StageFailed(RuntimeError):
    """A refresh stage failed; later stages did not run and the published table is unchanged."""


def refresh_all(spark: SparkSession, tables_dir: str, root: str | None = None,
                quality_limits: dict[str, float] | None = None, quarantine: bool = False) -> DataFrame:
    """Ingest, then refresh the processed table from the whole raw zone, then register.

    Stages run in order and the first failure stops the run.  The catalog keeps
    pointing at the previous version until registration succeeds.  The refresh
    has counted both tables' rows by then, so they are not counted through the
    catalog again.
    """
    ensure_checkpoint_dir(spark)
    root = root or run_dir(spark, "refresh_all")
    try:
        requests = read_table(spark, tables_dir, "title_requests")
        responses = read_table(spark, tables_dir, "api_responses")
        ingest = ingest_to_raw(requests, responses, f"{root}/raw/ingested")
        tally = ingest.tally.first()
    except Exception as exc:
        raise StageFailed(f"ingest failed: {exc}") from exc
    try:
        publish_raw_zone(spark, tables_dir, root)
        version = new_version(root)
        refreshed = refresh_processed(
            spark, read_json_lines(spark, f"{root}/raw"), version,
            quality_limits=quality_limits, quarantine_path=f"{version}-quarantine" if quarantine else None,
        )
    except Exception as exc:
        raise StageFailed(f"refresh failed: {exc}") from exc
    try:
        register_tables(spark, f"{root}/raw", version)
    except Exception as exc:
        raise StageFailed(f"registration failed: {exc}") from exc
    row = (tally["requested"], tally["succeeded"], tally["failed"], refreshed.rows_read, refreshed.rows_kept)
    return spark.createDataFrame(
        [row], "requested long, succeeded long, failed long, rows_read long, rows_kept long"
    )
