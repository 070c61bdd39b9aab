"""What viewers turn to next within one sitting.

A few viewers give most ratings, so rows are put in order within a viewer's day, and the
days are linked through their last rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ingest import utc_date

PAUSE_HOURS = 3


def steps(ratings: DataFrame, pause_hours: float = PAUSE_HOURS) -> DataFrame:
    """(viewer_id, imdb_id, next_id) for every change of film without a longer pause; pauses last a day at most."""
    if not 0 <= pause_hours <= 24:
        raise ValueError("a sitting's pause lasts 24 hours at most")
    row = F.struct(F.unix_micros("rated_at").alias("at"), "rating_id", "imdb_id")
    rows = ratings.select("viewer_id", utc_date(F.col("rated_at")).alias("day"), row.alias("row"))
    last = rows.groupBy("viewer_id", "day").agg(F.max("row").alias("evening")).withColumn("day", F.date_add("day", 1))
    ordered = rows.withColumn("before", F.lag("row").over(Window.partitionBy("viewer_id", "day").orderBy("row")))
    # Only a day's first row looks back to the day before.
    firsts = ordered.where("before IS NULL").drop("before").join(last, ["viewer_id", "day"]).withColumnRenamed("evening", "before")
    moves = ordered.where("before IS NOT NULL").unionByName(firsts)
    close = F.col("row.at") - F.col("before.at") <= int(pause_hours * 3600e6)
    return moves.where(close & (F.col("row.imdb_id") != F.col("before.imdb_id"))).select(
        "viewer_id", F.col("before.imdb_id").alias("imdb_id"), F.col("row.imdb_id").alias("next_id"))


def next_films(ratings: DataFrame, pause_hours: float = PAUSE_HOURS) -> DataFrame:
    """(imdb_id, next_id, steps, viewers, share) of every film and each one that viewers turned to after it."""
    per_viewer = steps(ratings, pause_hours).groupBy("imdb_id", "next_id", "viewer_id").agg(F.count("*").alias("steps"))
    pairs = per_viewer.groupBy("imdb_id", "next_id").agg(F.sum("steps").alias("steps"), F.count("*").alias("viewers"))
    left = pairs.groupBy("imdb_id").agg(F.sum("steps").alias("left"))
    return pairs.join(left, "imdb_id").select("imdb_id", "next_id", "steps", "viewers", (F.col("steps") / F.col("left")).alias("share"))
