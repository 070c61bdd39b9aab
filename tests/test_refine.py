"""Golden rows for cleaning and derived dimensions, built as raw JSON lines."""

import pytest
from golden import EXPECTED, golden_lines

from reelhouse.operators.refine import processed_rows
from reelhouse.sources.raw_zone import scan_json_lines

COLS = ("year", "runtime_minutes", "imdb_rating", "imdb_votes", "metascore", "box_office_usd", "decade",
        "runtime_hours", "genre_count", "primary_genre", "rating_category", "popularity_tier", "era")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_rows(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = processed_rows(golden_lines(spark)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    got = {r["imdb_id"]: tuple(r[c] for c in COLS) for r in rows}
    assert got == EXPECTED


def test_scan_flags_lines_that_are_not_one_object(spark):
    # Made-up raw lines: padded, BOM-prefixed, cut off, HTML, an array, blank.
    lines = [
        (1, '  {"Title": "A", "Year": "2001"}\t'),
        (2, '\ufeff{"Title": "caf\\u00e9"}'),
        (3, '{"Title": "cut'),
        (4, "<html>502</html>"),
        (5, '[{"Title": "A"}]'),
        (6, "   "),
        (7, '{"Title": "B", "Response": true, "Year": 1999}'),
        (8, '{"title": "lower only"}'),
        (9, '{"Title": "A"}] {"b": 2}'),
        (10, '{"Title": "A"}, {"b": 2}'),
        (11, '{"Title": "A"}, 7'),
        (12, '{"Title": "A", "Title": "B"}'),
        (13, '{"Title": "C", "Year" : 7.30}'),
    ]
    df = spark.createDataFrame(lines, "record_id long, line string")
    got = {r["record_id"]: (r["Title"], r["Year"], r["Response"], r["parse_ok"]) for r in scan_json_lines(df).collect()}
    assert got == {
        1: ("A", "2001", None, True),
        2: ("café", None, None, True),
        3: (None, None, None, False),
        4: (None, None, None, False),
        5: (None, None, None, False),
        7: ("B", "1999", "true", True),
        8: (None, None, None, True),
        **{i: (None, None, None, False) for i in (9, 10, 11, 12)},
        13: ("C", "7.30", None, True),
    }


def test_years_at_the_limit_have_no_decade(spark):
    lines = [(f'{{"Title": "A", "Year": "{year}", "imdbRating": "7.0"}}',) for year in (-(2**31), -(2**31) + 8, 2**31 - 1)]
    rows = processed_rows(spark.createDataFrame(lines, "line string")).collect()
    assert [r["decade"] for r in rows] == [None, -(2**31) + 8, 2147483640]


def test_lenient_numbers(spark):
    from pyspark.sql import functions as F

    from reelhouse.functions.text import lenient_double, lenient_int

    vals = [" 42 ", "12.7", "-3.9", "+5", "1e3", "N/A", "", "3000000000", "2008–2013", None, "12.", "12.0"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    ints = [r[0] for r in df.select(lenient_int(F.col("s"))).collect()]
    assert ints == [42, 12, -3, 5, None, None, None, None, None, None, None, 12]
    dvals = ["7.3", " 1e3 ", "NaN", "Infinity", "0x1p3", "7.3d", ".5", "-2.", None]
    ddf = spark.createDataFrame([(v,) for v in dvals], "s string")
    doubles = [r[0] for r in ddf.select(lenient_double(F.col("s"))).collect()]
    assert doubles == [7.3, 1000.0, None, None, None, None, 0.5, -2.0, None]
