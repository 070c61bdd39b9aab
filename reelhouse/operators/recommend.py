"""Film recommendations from viewers' star ratings.

The model is a regularised baseline predictor: a global mean plus a film offset
and a viewer offset, fitted by alternating least squares over grouped sums
(each round is two aggregations and two joins, all distributed).  Viewer
offsets capture how generously a viewer rates and film offsets how well a
film is liked, which is what separates it from predicting each film's mean.

Because a viewer's offset is the same for every film, a viewer's ten best
unrated films are the first ten films of one global ranking (by film offset)
that the viewer has not rated.  Those lie within the first 10 + d ranks, where
d is the number of ranked films the viewer has rated, so each viewer is
expanded to exactly that many candidate ranks: linear in the ratings, with no
viewer-by-film cross product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.skew import join_hot_key
from reelhouse.operators.topk import top_k_per_group
from reelhouse.sources.staging import Staging

MIN_TRAINING_RATINGS = 5


@dataclass
class BiasModel:
    mean: float
    film_offsets: DataFrame
    viewer_offsets: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (viewer_id, imdb_id, ...) with ``predicted_stars`` clipped to 1..10."""
        scored = pairs.join(self.film_offsets, "imdb_id", "left").join(self.viewer_offsets, "viewer_id", "left")
        raw = F.lit(self.mean) + F.coalesce(F.col("film_offset"), F.lit(0.0)) + F.coalesce(F.col("viewer_offset"), F.lit(0.0))
        return scored.withColumn("predicted_stars", F.least(F.greatest(raw, F.lit(1.0)), F.lit(10.0)))


def split_holdout(current: DataFrame, modulus: int = 10) -> tuple[DataFrame, DataFrame]:
    """(training, holdout): holdout ratings have rating_id divisible by ``modulus``."""
    held = F.pmod(F.col("rating_id"), F.lit(modulus)) == 0
    return current.where(~held), current.where(held)


def fit_biases(train: DataFrame, staging: Staging, film_reg: float = 5.0, viewer_reg: float = 5.0, rounds: int = 3,
               stage_input: bool = True) -> BiasModel:
    """Fit mean, film and viewer offsets; ``stage_input=False`` when ``train`` already reads staged files."""
    stars = F.col("stars").cast("double")
    mean = train.agg(F.avg(stars)).first()[0] or 0.0
    ratings = train.select("viewer_id", "imdb_id", stars.alias("stars"))
    if stage_input:
        ratings = staging.write(ratings, "training")
    viewer = None
    film = None
    for i in range(rounds):
        with_viewer = ratings if viewer is None else join_hot_key(ratings, viewer, "viewer_id", "imdb_id", "left")
        v_off = F.coalesce(F.col("viewer_offset"), F.lit(0.0)) if viewer is not None else F.lit(0.0)
        film = staging.write(
            with_viewer.groupBy("imdb_id").agg(
                (F.sum(F.col("stars") - F.lit(mean) - v_off) / (F.count(F.lit(1)) + F.lit(film_reg))).alias("film_offset")
            ),
            f"film-{i % 2}",
        )
        viewer = staging.write(
            join_hot_key(ratings, film, "imdb_id", "viewer_id").groupBy("viewer_id").agg(
                (F.sum(F.col("stars") - F.lit(mean) - F.col("film_offset")) / (F.count(F.lit(1)) + F.lit(viewer_reg))).alias(
                    "viewer_offset"
                )
            ),
            f"viewer-{i % 2}",
        )
    return BiasModel(mean, film, viewer)


def holdout_rmse(model: BiasModel, train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Root mean squared error on the holdout of the model and of the film-mean baseline."""
    film_means = train.groupBy("imdb_id").agg(F.avg(F.col("stars").cast("double")).alias("film_mean"))
    scored = model.predict(holdout).join(film_means, "imdb_id", "left")
    base = F.coalesce(F.col("film_mean"), F.lit(model.mean))
    err = F.col("predicted_stars") - F.col("stars")
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_ratings"),
        F.sqrt(F.avg(err * err)).alias("model_rmse"),
        F.sqrt(F.avg((base - F.col("stars")) * (base - F.col("stars")))).alias("baseline_rmse"),
    )


def global_rank(df: DataFrame, order, staging: Staging, name: str) -> DataFrame:
    """``df`` with a 1-based ``position`` in ``order``, computed without a single-partition window.

    The frame is range-sorted and materialised; each row's position is its
    partition's offset (from the per-partition counts, one row per partition)
    plus its index inside the partition.
    """
    spark = df.sparkSession
    sorted_rows = staging.write(
        df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()),
        name,
    )
    counts = sorted(
        (r["_pid"], r["n"], r["first"])
        for r in sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mono").alias("first")).collect()
    )
    offsets, running = [], 0
    for pid, n, first in counts:
        offsets.append((pid, running, first))
        running += n
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    return sorted_rows.join(F.broadcast(offset_df), "_pid").select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(1)).alias("position"),
    )


def rank_salts(k: int, salts: int) -> Column:
    """Over how many tasks to deal the viewers that need a rank.

    All viewers need the first k ranks; rank k + d is needed only by those who rated
    d films or more, whose number falls at least as fast as 1 / d.
    """
    return F.ceil(F.lit(salts) / F.greatest(F.col("position") - F.lit(k), F.lit(1))).cast("int")


def recommend(model: BiasModel, train: DataFrame, current: DataFrame, staging: Staging, k: int = 10, salts: int = 64) -> DataFrame:
    """Top k films per active viewer among training films the viewer has no current rating of."""
    films = model.film_offsets.select("imdb_id", "film_offset")
    ranked = global_rank(films, (F.col("film_offset").desc(), F.col("imdb_id").asc()), staging, "films-sorted")
    active = train.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_TRAINING_RATINGS)
    rated = current.select("viewer_id", "imdb_id").join(active.select("viewer_id"), "viewer_id", "left_semi")
    rated_ranked = rated.join(ranked.select("imdb_id"), "imdb_id", "left_semi")
    need = active.join(
        rated_ranked.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("d")), "viewer_id", "left"
    ).select("viewer_id", (F.lit(k) + F.coalesce(F.col("d"), F.lit(0))).alias("need"))
    positions = need.select("viewer_id", F.explode(F.sequence(F.lit(1), F.col("need").cast("long"))).alias("position"))
    dealt = positions.withColumn("salt", F.pmod(F.xxhash64("viewer_id"), rank_salts(k, salts)).cast("int"))
    repeated = ranked.withColumn("salt", F.explode(F.sequence(F.lit(0), rank_salts(k, salts) - 1)))
    candidates = dealt.join(repeated, ["position", "salt"]).drop("salt").join(rated, ["viewer_id", "imdb_id"], "left_anti")
    best = top_k_per_group(candidates, ["viewer_id"], (F.col("position").asc(),), k)
    scored = best.join(model.viewer_offsets, "viewer_id", "left")
    raw = F.lit(model.mean) + F.col("film_offset") + F.coalesce(F.col("viewer_offset"), F.lit(0.0))
    return scored.select(
        "viewer_id", F.col("rank").cast("int").alias("rank"), "imdb_id",
        F.least(F.greatest(raw, F.lit(1.0)), F.lit(10.0)).alias("predicted_stars"),
    )
