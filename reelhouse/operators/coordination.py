"""Groups of viewers who keep giving the same films the same stars on the same day.

Viewers and their acts (film, stars, day) form a two-sided graph. Viewers with too few
acts and acts with too few viewers are peeled off in turn until none is left to remove;
what stays is the one largest set in which everybody has company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.operators.ingest import utc_date
from reelhouse.operators.skew import join_hot_key
from reelhouse.sources.staging import Staging


def acts_of(ratings: DataFrame) -> DataFrame:
    """(viewer_id, act) once each; ratings without stars are left out."""
    act = F.concat_ws(" ", utc_date(F.col("rated_at")), "stars", "imdb_id")
    return ratings.where("stars IS NOT NULL").select("viewer_id", act.alias("act")).distinct()


def _with_company(pairs: DataFrame, side: str, other: str, least: int) -> DataFrame:
    enough = pairs.groupBy(side).agg(F.count("*").alias("n")).where(F.col("n") >= least).select(side)
    return join_hot_key(pairs, enough, side, spread_by=other)


def dense_core(pairs: DataFrame, staging: Staging, min_acts: int, min_viewers: int) -> DataFrame:
    """The pairs left when every viewer has `min_acts` acts among them and every act `min_viewers` viewers."""
    left, before = staging.write(pairs, "acts"), -1
    i = 0
    while (now := left.count()) != before:
        before = now
        left = staging.round(_with_company(_with_company(left, "act", "viewer_id", min_viewers), "viewer_id", "act", min_acts), i)
        i += 1
    return left


def coordinated_raters(ratings: DataFrame, staging: Staging, min_acts: int = 3, min_viewers: int = 2) -> DataFrame:
    """(viewer_id, shared_acts, group_id, group_size) of every viewer in the dense core.

    A group holds the viewers linked by shared acts and is named by its smallest viewer.
    """
    core = dense_core(acts_of(ratings), staging, min_acts, min_viewers)
    firsts = core.groupBy("act").agg(F.min("viewer_id").alias("first"))
    links = join_hot_key(core, firsts, "act", spread_by="viewer_id").where("viewer_id <> first")
    edges = links.select(F.col("viewer_id").alias("src"), F.col("first").alias("dst")).unionByName(
        links.select(F.col("first").alias("src"), F.col("viewer_id").alias("dst"))).distinct()
    viewers = core.groupBy("viewer_id").agg(F.count("*").alias("shared_acts"))
    groups = connected_components(viewers.select(F.col("viewer_id").alias("v")), edges)
    sizes = groups.groupBy("c").agg(F.count("*").alias("group_size"))
    named = groups.join(sizes, "c").select(F.col("v").alias("viewer_id"), F.col("c").alias("group_id"), "group_size")
    return viewers.join(named, "viewer_id").select("viewer_id", "shared_acts", "group_id", "group_size")
