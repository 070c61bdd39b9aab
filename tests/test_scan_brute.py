"""Raw scan, cleaning and dimensions on the landed lines, against a plain-Python reading of each line."""

import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from reelhouse.operators.refine import processed_rows
from reelhouse.sources.raw_zone import RAW_FIELDS, scan_json_lines

WS = " \t\n\r\f\v\u00a0"
INT_RE = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t\n\x0b\f\r]*$")
DEC_RE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*$")


def scan_line(line):
    text = line.strip(WS)
    if not text:
        return None
    if text.startswith("\ufeff"):
        text = text[1:].strip(WS)
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in RAW_FIELDS} | {"parse_ok": False}
    out = {}
    for f in RAW_FIELDS:
        v = obj.get(f)
        out[f] = v if v is None or isinstance(v, str) else json.dumps(v)
    return out | {"parse_ok": True}


def lenient_int(t):
    if t is None:
        return None
    m = INT_RE.match(t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def lenient_double(t):
    if t is None or not DEC_RE.match(t):
        return None
    return float(t.strip(" \t\n\r\f\v"))


def processed(raw):
    title = raw["Title"]
    year = lenient_int(raw["Year"])
    rating = lenient_double(raw["imdbRating"])
    if title is None or year is None or rating is None:
        return None
    runtime = lenient_int(None if raw["Runtime"] is None else raw["Runtime"].replace(" min", ""))
    votes = lenient_int(None if raw["imdbVotes"] is None else raw["imdbVotes"].replace(",", ""))
    box = raw["BoxOffice"]
    box = None if box is None or box == "N/A" else lenient_double(box.replace("$", "").replace(",", ""))
    genres = None if raw["Genre"] is None else raw["Genre"].split(", ")
    hours = None
    if runtime is not None:
        hours = float((Decimal(runtime) / Decimal(60)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    category = next((lab for b, lab in ((8.5, "Masterpiece"), (7.5, "Great"), (6.5, "Good"), (5.0, "Average")) if rating >= b), "Below Average")
    tier = next((lab for b, lab in ((1_000_000, "Very Popular"), (500_000, "Popular"), (100_000, "Known")) if votes is not None and votes >= b), "Niche")
    era = next((lab for b, lab in ((1970, "Classic"), (1990, "Vintage"), (2010, "Modern")) if year < b), "Contemporary")
    return (
        title, year, raw["Rated"], raw["Released"], runtime, genres, raw["Director"], raw["Writer"], raw["Actors"],
        raw["Country"], raw["Language"], raw["Awards"], raw["Plot"], rating, votes, raw["imdbID"],
        None if raw["Metascore"] == "N/A" else lenient_int(raw["Metascore"]), box, raw["Type"], raw["Poster"],
        year - year % 10, hours, None if genres is None else len(genres), None if genres is None else genres[0],
        category, tier, era,
    )


def key(row):
    return tuple(repr(x) if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_and_refresh_match_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "movie_records.parquet")
    table = pq.read_table(path, columns=["record_id", "line"]).to_pylist()
    expect_scan = {}
    expect_rows = []
    for r in table:
        s = scan_line(r["line"])
        if s is None:
            continue
        expect_scan[r["record_id"]] = tuple(s[f] for f in (*RAW_FIELDS, "parse_ok"))
        p = processed(s) if s["parse_ok"] else None
        if p is not None:
            expect_rows.append(key(p))
    lines = spark.read.parquet(path).select("record_id", "line")
    got_scan = {r["record_id"]: tuple(r[f] for f in (*RAW_FIELDS, "parse_ok")) for r in scan_json_lines(lines).collect()}
    assert got_scan == expect_scan
    got_rows = [key(tuple(r)) for r in processed_rows(lines.select("line")).collect()]
    assert sorted(got_rows, key=repr) == sorted(expect_rows, key=repr)
