"""Title suggestions against the edit distance of all pairs."""

import random

from pyspark.sql import functions as F

from reelhouse.operators.ingest import missed_titles, title_keys
from reelhouse.operators.suggestions import closest_titles
from reelhouse.plans import ingest_jobs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(missed, catalogue, most):
    out = set()
    for title in missed:
        found = [(distance(title, other), other) for other in catalogue if abs(len(title) - len(other)) <= most]
        best = min(found, default=(most + 1, ""))[0]
        out |= {(title, other, d) for d, other in found if d == best <= most}
    return out


def edited(pick, title, edits):
    for _ in range(edits):
        at, letter = pick.randrange(len(title) + 1), pick.choice("aé漢 𝄞")
        title = pick.choice([title[:at] + letter + title[at:], title[:at] + title[at + 1 :], title[:at] + letter + title[at + 1 :]])
    return title or "a"


def test_closest_titles_match_all_pairs(spark):
    """Made-up titles of one to eighty characters, and copies of them with up to three edits."""
    pick = random.Random(4)
    catalogue = {"".join(pick.choice("abcdé漢 ") for _ in range(n)) for n in [*range(1, 12), *range(30, 82)] * 4}
    missed = {edited(pick, title, pick.randrange(4)) for title in sorted(catalogue)}
    frames = [spark.createDataFrame([(t,) for t in sorted(titles)], "title_key string") for titles in (missed, catalogue)]
    for most in (1, 2):
        assert {tuple(r) for r in closest_titles(*frames, most).collect()} == expected(missed, catalogue, most)


def test_title_keys_are_not_gathered_on_the_driver(spark, scratch):
    """A table of titles is small enough to broadcast, the keys of all their shortened forms are not."""
    for name, title in (("missed", "the lanterm"), ("catalogue", "the lantern")):
        spark.createDataFrame([(title,)], "title_key string").write.parquet(f"{scratch}/{name}")
    found = closest_titles(*(spark.read.parquet(f"{scratch}/{name}") for name in ("missed", "catalogue")))
    assert [tuple(r) for r in found.collect()] == [("the lanterm", "the lantern", 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_missed_titles_of_the_landed_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        outcomes = ingest_jobs.lookup_outcomes(spark, folder).select("request_title", "status").collect()
        keys = {status: {" ".join((r.request_title or "").lower().split()) for r in outcomes if r.status == status} for status in ("found", "not_found")}
        missed = keys["not_found"] - keys["found"] - {""}
        titles = [r.title_key for r in title_keys(ingest_jobs._catalogue_titles(spark, folder), "Title").collect()]
        assert {tuple(r) for r in ingest_jobs.suggest_titles(spark, folder).collect()} == expected(missed, titles, 2)


def test_found_titles_and_empty_ones_are_not_missed(spark):
    rows = [("The  Cat", "not_found"), ("the cat", "found"), ("Dog", "not_found"), (" dog ", "error"), ("", "not_found"), (None, "not_found"), ("ant", "error")]
    outcomes = spark.createDataFrame(rows, "request_title string, status string").withColumn("request_id", F.lit(1))
    assert [r.title_key for r in missed_titles(outcomes).collect()] == ["dog"]
