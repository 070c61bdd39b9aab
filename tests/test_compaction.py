"""Merging files keeps every row, and a stopped run leaves the table as it was."""

import json

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.refine import processed_rows
from reelhouse.sources import compaction
from reelhouse.sources.catalog import CatalogNames, append_processed, processed_version, register_processed
from reelhouse.sources.processed_store import write_partitioned

NAMES = CatalogNames(processed="merge_test")


def films(spark, years):
    lines = [(json.dumps({"Title": f"Film {i % 5}", "Year": str(y), "imdbRating": "7.1", "imdbID": f"t{i % 5}"}),) for i, y in enumerate(years)]
    return processed_rows(spark.createDataFrame(lines, "line string"))


def stored(spark):
    return sorted(map(repr, spark.table(NAMES.processed_table).collect()))


@pytest.fixture()
def loaded(spark, scratch):
    """Five loads of made-up films, with repeated rows, one year without a decade, and one decade in a single file."""
    write_partitioned(films(spark, [1950]), f"{scratch}/processed")
    register_processed(spark, f"{scratch}/processed", NAMES)
    for load in range(5):
        append_processed(spark, films(spark, [1991, 1992, 1991, 2004 + load, -(2**31)] * 20), NAMES)


def test_merged_files_hold_the_same_rows(spark, loaded):
    before = stored(spark)
    report = {r.decade: tuple(r)[1:] for r in compaction.merge_files(spark, NAMES).collect()}
    assert report == {1950: (1, 1, 1), 1990: (300, 5, 1), 2000: (100, 5, 1), None: (100, 5, 1)}
    assert stored(spark) == before
    assert {r[1:] for r in map(tuple, compaction.merge_files(spark, NAMES).collect())} == {(1, 1, 1), (300, 1, 1), (100, 1, 1)}
    append_processed(spark, films(spark, [1991, 2031]), NAMES)
    assert len(stored(spark)) == len(before) + 2


def test_large_decades_get_several_files(spark, loaded):
    before, sizes = stored(spark), compaction.decade_files(spark, processed_version(spark, NAMES))
    target = sizes[1990][2] // 3 + 1
    report = {r.decade: r.files_after for r in compaction.merge_files(spark, NAMES, target).collect()}
    assert report[1990] == 3 and stored(spark) == before


def test_stopped_or_overtaken_runs_change_nothing(spark, loaded, monkeypatch):
    before, version, write = stored(spark), processed_version(spark, NAMES), compaction.write_merged

    def stopped(*args):
        write(*args)
        raise KeyboardInterrupt

    def overtaken(*args):
        write(*args)
        append_processed(spark, films(spark, [1993]), NAMES)

    monkeypatch.setattr(compaction, "write_merged", stopped)
    with pytest.raises(KeyboardInterrupt):
        compaction.merge_files(spark, NAMES)
    assert stored(spark) == before and processed_version(spark, NAMES) == version
    monkeypatch.setattr(compaction, "write_merged", overtaken)
    with pytest.raises(compaction.TableChanged):
        compaction.merge_files(spark, NAMES)
    assert len(stored(spark)) == len(before) + 1
    monkeypatch.setattr(compaction, "write_merged", write)
    compaction.merge_files(spark, NAMES)
    assert spark.table(NAMES.processed_table).where(F.col("year") == 1993).count() == 1
