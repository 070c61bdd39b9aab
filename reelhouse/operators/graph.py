"""Connected components of the co-star graph.

Persons are linked when they appear in the same film.  Instead of emitting
every pair of a cast (quadratic in cast size), each film links its cast to the
cast's smallest name: a star with the same connectivity and one edge per
credit.  Components are then found by iterated minimum-label propagation with
pointer jumping (a label's own label is adopted each round), which needs about
log(diameter) rounds.  Each round is written to the shared folder to cut
lineage, and the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import name_list
from reelhouse.operators.skew import join_hot_key
from reelhouse.sources.staging import Staging


class NoConvergence(RuntimeError):
    pass


def cast_edges(films: DataFrame, column: str = "actors") -> tuple[DataFrame, DataFrame]:
    """(vertices, undirected star edges) of the co-star graph of ``films``."""
    casts = films.select(name_list(F.col(column)).alias("cast")).where(F.size("cast") > 0)
    credits = casts.select(F.explode("cast").alias("v"), F.array_min("cast").alias("hub"))
    vertices = credits.select("v").distinct()
    star = credits.where(F.col("v") != F.col("hub"))
    edges = star.select(F.col("v").alias("src"), F.col("hub").alias("dst")).unionByName(
        star.select(F.col("hub").alias("src"), F.col("v").alias("dst"))
    ).distinct()
    return vertices, edges


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(v, c): each vertex labelled with the smallest vertex of its component.

    Each round carries a vertex's previous label along, so the written round
    records whether the label changed and convergence is checked by scanning
    that flag instead of joining two rounds.
    """
    staging = Staging(vertices.sparkSession, "components")
    edges = staging.write(edges, "edges")
    labels = staging.round(
        vertices.select("v", F.col("v").alias("c"))
        .unionByName(edges.select(F.col("src").alias("v"), F.col("dst").alias("c")))
        .groupBy("v")
        .agg(F.min("c").alias("c")),
        1,
    )
    for i in range(max_rounds):
        current = labels.select("v", "c")
        via_edges = join_hot_key(edges, current.withColumnRenamed("v", "dst"), "dst", spread_by="src").select(
            F.col("src").alias("v"), "c", F.lit(None).cast(vertices.schema["v"].dataType).alias("old")
        )
        relaxed = (
            current.withColumn("old", F.col("c"))
            .unionByName(via_edges)
            .groupBy("v")
            .agg(F.min("c").alias("c"), F.max("old").alias("old"))
        )
        onward = relaxed.select(F.col("v").alias("c"), F.col("c").alias("next"))
        new_label = F.least(F.col("c"), F.coalesce(F.col("next"), F.col("c")))
        jumped = join_hot_key(relaxed, onward, "c", spread_by="v", how="left").select(
            "v", new_label.alias("c"), (new_label != F.col("old")).alias("changed")
        )
        labels = staging.round(jumped, i)
        if labels.where("changed").limit(1).count() == 0:
            return labels.select("v", "c")
    raise NoConvergence(f"labels still changing after {max_rounds} rounds")


def costar_components(films: DataFrame, column: str = "actors") -> DataFrame:
    """Every credited person with the smallest name reachable through shared films and the component size."""
    vertices, edges = cast_edges(films, column)
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("c").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "c").select(
        F.col("v").alias("person"), F.col("c").alias("component"), "component_size"
    )
