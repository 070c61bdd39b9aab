"""A film's landings over time: its current record, growth and changes.

A film is re-landed many times (one film can hold a tenth of all lines), so
every per-film choice here is an aggregation with map-side partial results
(``max`` of a struct ordered by landing time and line key), never a window
that would route all of a hot film's rows to one task.  Where rows must be
compared in order, windows run within one film and day, and a table with one row
per film and day links the days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.operators.ingest import utc_date
from reelhouse.sources.staging import Staging

LATEST_COLUMNS = (
    "title", "year", "director", "actors", "country", "primary_genre", "runtime_minutes",
    "imdb_rating", "imdb_votes", "box_office_usd", "decade", "rating_category", "popularity_tier",
)


def _newest(*cols: str) -> Column:
    """Aggregate: the row with the latest landed_at, ties to the highest record_id."""
    return F.max(F.struct("landed_at", "record_id", *cols))


def latest_film_records(p: DataFrame, columns=LATEST_COLUMNS) -> DataFrame:
    """One row per film id: its most recently landed processed row and how many rows it has.

    ``p`` holds processed rows carrying ``record_id`` and ``landed_at`` of their line.
    """
    return (
        p.where(F.col("imdb_id").isNotNull())
        .groupBy("imdb_id")
        .agg(_newest(*columns).alias("s"), F.count(F.lit(1)).alias("versions"))
        .select("imdb_id", "s.record_id", "s.landed_at", *[f"s.{c}" for c in columns], "versions")
    )


def vote_growth(p: DataFrame) -> DataFrame:
    """Votes and rating at a film's first and last landing, for films landed at least twice."""
    rows = p.where(F.col("imdb_id").isNotNull() & F.col("imdb_votes").isNotNull())
    first = F.min(F.struct("landed_at", "record_id", "imdb_votes", "imdb_rating"))
    last = F.max(F.struct("landed_at", "record_id", "imdb_votes", "imdb_rating"))
    agg = rows.groupBy("imdb_id").agg(first.alias("f"), last.alias("l"), F.count(F.lit(1)).alias("n"))
    seconds = F.unix_micros(F.col("l.landed_at")) - F.unix_micros(F.col("f.landed_at"))
    return agg.where(F.col("n") >= 2).select(
        "imdb_id",
        F.col("f.imdb_votes").alias("first_votes"),
        F.col("l.imdb_votes").alias("last_votes"),
        (F.col("l.imdb_votes").cast("long") - F.col("f.imdb_votes").cast("long")).alias("vote_change"),
        F.col("f.imdb_rating").alias("first_rating"),
        F.col("l.imdb_rating").alias("last_rating"),
        F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_between"),
    )


def snapshot_diff(p: DataFrame, t1, t2) -> DataFrame:
    """Films added, or whose rating or votes changed, between the catalogue as of t1 and as of t2.

    Both snapshots come out of one aggregation over the rows landed before t2,
    so the two points in time cost a single shuffle and no join.
    """
    rows = p.where(F.col("imdb_id").isNotNull() & (F.col("landed_at") < F.lit(t2)))
    before_t1 = F.col("landed_at") < F.lit(t1)
    state = F.struct("landed_at", "record_id", "imdb_rating", "imdb_votes")
    snap = rows.groupBy("imdb_id").agg(
        F.max(F.when(before_t1, state)).alias("old"), F.max(state).alias("new")
    )
    changed = ~F.col("old.imdb_rating").eqNullSafe(F.col("new.imdb_rating")) | ~F.col("old.imdb_votes").eqNullSafe(
        F.col("new.imdb_votes")
    )
    return snap.where(F.col("old").isNull() | changed).select(
        "imdb_id",
        F.when(F.col("old").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.col("old.imdb_rating").alias("old_rating"),
        F.col("new.imdb_rating").alias("new_rating"),
        F.col("old.imdb_votes").alias("old_votes"),
        F.col("new.imdb_votes").alias("new_votes"),
    )


PERIOD_VALUES = ("title", "year", "director", "imdb_rating", "box_office_usd")


def _in_day() -> WindowSpec:
    return Window.partitionBy("imdb_id", "day").orderBy("at")


def _days() -> WindowSpec:
    return Window.partitionBy("imdb_id").orderBy("day")


def _earlier_days() -> WindowSpec:
    return _days().rowsBetween(Window.unboundedPreceding, -1)


def landings(p: DataFrame, columns) -> DataFrame:
    """(imdb_id, day, at, state): what each film's catalogue values became at every landing time.

    Of lines that landed together the one with the highest record_id counts.
    """
    newest = F.max(F.struct("record_id", *columns)).alias("s")
    rows = p.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id", F.col("landed_at").alias("at")).agg(newest)
    return rows.select("imdb_id", utc_date(F.col("at")).alias("day"), "at", F.struct(*[f"s.{c}" for c in columns]).alias("state"))


def film_history(p: DataFrame, staging: Staging) -> DataFrame:
    """One row per period in which a film's PERIOD_VALUES stayed the same; the last one is open."""
    rows = staging.write(landings(p, PERIOD_VALUES), "landings")
    days = rows.groupBy("imdb_id", "day").agg(F.max_by("state", "at").alias("last"))
    before = days.select("imdb_id", "day", F.lag("last").over(_days()).alias("before"))
    compared = rows.withColumn("previous", F.lag("state").over(_in_day())).join(before, ["imdb_id", "day"])
    previous = F.coalesce("previous", "before")
    starts = staging.write(
        compared.where(previous.isNull() | ~F.col("state").eqNullSafe(previous)).select("imdb_id", "day", "at", "state"), "starts"
    )
    per_day = starts.groupBy("imdb_id", "day").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    linked = per_day.select(
        "imdb_id", "day", F.coalesce(F.sum("n").over(_earlier_days()), F.lit(0)).alias("earlier"), F.lead("first").over(_days()).alias("next")
    )
    numbered = starts.withColumns({"place": F.row_number().over(_in_day()), "until": F.lead("at").over(_in_day())})
    return numbered.join(linked, ["imdb_id", "day"]).select(
        "imdb_id", (F.col("earlier") + F.col("place")).cast("int").alias("version"), *[f"state.{c}" for c in PERIOD_VALUES],
        F.col("at").alias("valid_from"), F.coalesce("until", "next").alias("valid_to"),
    )


def catalog_at_rating(ratings: DataFrame, p: DataFrame, staging: Staging) -> DataFrame:
    """Every rating with the rating and votes of the film's last landing not after it; NULL before the first."""
    known = landings(p, ("imdb_rating", "imdb_votes")).withColumn("state", F.struct("state.*", F.col("at").alias("known_since")))
    asked = ratings.select(
        "imdb_id", utc_date(F.col("rated_at")).alias("day"), F.col("rated_at").alias("at"),
        F.struct("rating_id", "viewer_id", "stars").alias("rating"),
    )
    events = staging.write(known.unionByName(asked, allowMissingColumns=True), "events")
    days = events.groupBy("imdb_id", "day").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("at"))).alias("last"))
    before = days.select("imdb_id", "day", F.last("last", ignorenulls=True).over(_earlier_days()).alias("before"))
    # Rows of the same time count as one step, so a landing at the moment of a rating is known to it.
    so_far = _in_day().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("state").isNotNull(), F.struct("at", "state"))).over(so_far)["state"]
    found = events.withColumn("now", latest).where(F.col("rating").isNotNull()).join(before, ["imdb_id", "day"], "left")
    state = F.coalesce("now", "before")
    return found.select(
        "rating.rating_id", "rating.viewer_id", "imdb_id", "rating.stars", F.col("at").alias("rated_at"),
        state["imdb_rating"].alias("catalog_rating"), state["imdb_votes"].alias("catalog_votes"), state["known_since"].alias("known_since"),
    )
