"""Publishing: partitioned writes, reruns, empty runs, pruning, catalog registration, incremental loads."""

import json

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.history import latest_film_records
from reelhouse.operators.refine import processed_rows
from reelhouse.plans import incremental, publish
from reelhouse.plans.refresh import refresh_processed
from reelhouse.sources.catalog import CatalogNames, register_tables
from reelhouse.sources.processed_store import PROCESSED_COLUMNS, read_partitioned
from reelhouse.sources.raw_zone import land_lines


def lines_df(spark, objs, extra=()):
    rows = [(json.dumps(o),) for o in objs] + [(x,) for x in extra]
    return spark.createDataFrame(rows, "line string")


def film(i, year, rating="7.0"):
    return {"Title": f"F{i}", "Year": str(year), "imdbRating": rating, "imdbID": f"tt{i}", "Genre": "Drama"}


def test_refresh_counts_and_replaces_decades(spark, scratch):
    # Made-up raw lines: two films, a cut-off line and a blank line.
    first = refresh_processed(spark, lines_df(spark, [film(1, 1995), film(2, 2004)], ['{"Title": "cut', "   "]),
                              f"{scratch}/processed/version=1")
    assert (first.rows_read, first.rows_kept) == (3, 2)
    assert sorted(r["decade"] for r in first.table.collect()) == [1990, 2000]
    second = refresh_processed(spark, lines_df(spark, [film(3, 2011)]), f"{scratch}/processed/version=2")
    assert [r["decade"] for r in second.table.collect()] == [2010]
    assert tuple(second.table.columns) == PROCESSED_COLUMNS
    names = CatalogNames(database="reelhouse_versions_db")
    land_lines(lines_df(spark, [film(3, 2011)]), f"{scratch}/raw")
    register_tables(spark, f"{scratch}/raw", first.path, names).collect()
    register_tables(spark, f"{scratch}/raw", second.path, names).collect()
    assert [r[0] for r in spark.sql(f"SELECT decade FROM {names.processed_table}").collect()] == [2010]


def test_writers_never_replace_existing_folders(spark, scratch):
    import pyspark.errors

    path = f"{scratch}/taken"
    refresh_processed(spark, lines_df(spark, [film(1, 1995)]), path)
    with pytest.raises(pyspark.errors.AnalysisException):
        refresh_processed(spark, lines_df(spark, [film(2, 2004)]), path)
    assert [r["title"] for r in read_partitioned(spark, path).collect()] == ["F1"]


def test_empty_refresh_keeps_schema(spark, scratch):
    path = f"{scratch}/empty"
    result = refresh_processed(spark, lines_df(spark, [], ["<html>"]), path)
    assert (result.rows_read, result.rows_kept) == (1, 0)
    back = read_partitioned(spark, path)
    assert back.count() == 0 and tuple(back.columns) == PROCESSED_COLUMNS
    assert dict(back.dtypes)["decade"] == "int"


def test_decade_filter_prunes_partitions(spark, scratch):
    path = f"{scratch}/pruned"
    refresh_processed(spark, lines_df(spark, [film(1, 1995), film(2, 2004), film(3, 1971)]), path)
    df = publish.read_decades(spark, path, [1990])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(decade" in plan or "PartitionFilters: [decade" in plan
    assert [r["title"] for r in df.collect()] == ["F1"]


def test_register_tables_counts_through_catalog(spark, scratch):
    raw = f"{scratch}/raw"
    land_lines(lines_df(spark, [film(1, 1995), film(2, 2004)], ["", '{"Title": "cut']), raw)
    processed = f"{scratch}/processed-v1"
    refresh_processed(spark, spark.read.text(raw).withColumnRenamed("value", "line"), processed)
    names = CatalogNames(database="reelhouse_test_db")
    got = {r["table_name"]: (r["row_count"], r["partitions"]) for r in register_tables(spark, raw, processed, names).collect()}
    assert got == {"movies": (3, None), "processed_movies": (2, 2)}
    top = spark.sql(f"SELECT title FROM {names.processed_table} WHERE decade = 1990").collect()
    assert [r[0] for r in top] == ["F1"]


def test_incremental_load_appends_only_new_films(spark, scratch):
    path = f"{scratch}/inc"
    stored = processed_rows(lines_df(spark, [film(1, 1995), film(2, 2004)]))
    from reelhouse.sources.processed_store import write_partitioned

    write_partitioned(stored.withColumn("batch", F.lit("stored")), path)
    batch = processed_rows(lines_df(spark, [film(2, 2004, "9.0"), film(3, 2011), film(3, 2011, "8.0"),
                                            {"Title": "No id", "Year": "2001", "imdbRating": "5.0"}]))
    incremental.append_new_films(spark, batch, path)
    back = read_partitioned(spark, path, incremental.LOADED_SCHEMA).collect()
    got = sorted((r["imdb_id"] or "", r["batch"]) for r in back)
    assert got == [("", "appended"), ("tt1", "stored"), ("tt2", "stored"), ("tt3", "appended"), ("tt3", "appended")]


def test_merge_latest_rewrites_and_empties_decades(spark, scratch):
    path = f"{scratch}/films"

    def latest(objs, start):
        rows = [(start + i, f"2024-01-0{1 + i} 00:00:00", json.dumps(o)) for i, o in enumerate(objs)]
        df = spark.createDataFrame(rows, "record_id long, landed_at string, line string").withColumn(
            "landed_at", F.to_timestamp("landed_at"))
        return latest_film_records(processed_rows(df, carry=("record_id", "landed_at"))).drop("versions")

    target = latest([film(1, 1995), film(2, 2004)], 0)
    from reelhouse.sources.processed_store import write_partitioned

    write_partitioned(target, path)
    # Film 1 moves from the 1990s to the 2010s, leaving its old decade empty.
    updates = latest([film(1, 2012, "8.5")], 10)
    from reelhouse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    incremental.merge_latest(spark, updates, path, target.schema)
    back = {r["imdb_id"]: (r["decade"], r["imdb_rating"]) for r in read_partitioned(spark, path, target.schema).collect()}
    assert back == {"tt1": (2010, 8.5), "tt2": (2000, 7.0)}


def test_upsert_law_on_landed_data(spark, small_dir):
    merged = incremental.upsert_latest(spark, small_dir)
    lines = spark.read.parquet(f"{small_dir}/movie_records.parquet").select("record_id", "landed_at", "line")
    whole = latest_film_records(processed_rows(lines, carry=("record_id", "landed_at"))).select(*merged.columns)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


@pytest.mark.parametrize("decades", [[1990, 2000], [1970]])
def test_decade_slice_union_law(spark, small_dir, decades):
    part = publish.decade_slice(spark, small_dir, decades)
    whole = processed_rows(spark.read.parquet(f"{small_dir}/movie_records.parquet").select("line"))
    expect = whole.where(F.col("decade").isin(decades))
    assert part.exceptAll(expect).count() == 0 and expect.exceptAll(part).count() == 0


def test_quality_gate_stops_refresh(spark, scratch):
    from reelhouse.operators.quality import QualityGateError

    path = f"{scratch}/gated"
    # Made-up lines: one film and two malformed lines, so half the lines are malformed.
    lines = lines_df(spark, [film(1, 1995)], ["<html>", '{"Title": "cut'])
    with pytest.raises(QualityGateError):
        refresh_processed(spark, lines, path, quality_limits={"malformed_line": 0.5})
    ok = refresh_processed(spark, lines, path, quality_limits={"malformed_line": 0.7}, quarantine_path=f"{scratch}/q")
    assert ok.rows_kept == 1
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["malformed", "malformed"]


def test_release_months(spark):
    from reelhouse.operators.reports import release_month

    # Made-up release texts: valid, impossible date, lower-case month, one-digit day, N/A.
    texts = ["09 May 2023", "31 Feb 2020", "09 may 2023", "9 May 2023", "N/A", None, "29 Feb 2024"]
    df = spark.createDataFrame([(t,) for t in texts], "released_date string")
    got = [r[0] for r in df.select(release_month()).collect()]
    assert got == [5, None, None, None, None, None, 2]
