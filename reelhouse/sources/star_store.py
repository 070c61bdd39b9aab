"""The catalogue as linked tables: films, the people, genres, countries and languages they name, and the links.

Values keep their numbers: a later run adds new values behind the stored ones. Every run
writes its tables into folders of its own and then adds a marker, and only marked runs count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import strip_ws
from reelhouse.operators.recommend import global_rank
from reelhouse.operators.skew import join_hot_key
from reelhouse.sources.staging import Staging

ROLES = {"director": "director", "writer": "writer", "actor": "actors", "country": "country", "language": "language", "genre": "genres"}
PEOPLE = ("director", "writer", "actor")
FILM_COLUMNS = ("title", "year", "runtime_minutes", "imdb_rating", "imdb_votes", "metascore", "box_office_usd", "decade", "type")
MARKER = "run int, folder string"
VALUES = "kind string, value string, value_id long"
#: A writer's last remark, such as "(screenplay)".
REMARK = r"\([^()]*\)$"


class BrokenLinks(RuntimeError):
    """A link names a film or a value that its table does not have."""


def _elements(role: str) -> Column:
    parts = F.col(ROLES[role]) if role == "genre" else F.split(F.col(ROLES[role]), ", ")
    clean = (lambda x: strip_ws(F.regexp_replace(strip_ws(x), REMARK, ""))) if role == "writer" else strip_ws
    kind = "person" if role in PEOPLE else role
    return F.transform(F.coalesce(parts, F.array().cast("array<string>")), lambda x, i: F.struct(
        F.lit(role).alias("role"), F.lit(kind).alias("kind"), (i + 1).alias("position"), clean(x).alias("value")))


def named_values(films: DataFrame) -> DataFrame:
    """(imdb_id, role, kind, position, value) of everything that a film's lists name; blanks and 'N/A' keep their place but give no row."""
    named = films.select("imdb_id", F.explode(F.concat(*(_elements(role) for role in ROLES))).alias("e"))
    return named.select("imdb_id", "e.*").where("value <> '' AND value <> 'N/A'")


def numbered(found: DataFrame, stored: DataFrame, staging: Staging) -> DataFrame:
    """The stored values, and behind them those found for the first time."""
    new = found.select("kind", "value").distinct().join(stored, ["kind", "value"], "left_anti")
    last = stored.agg(F.coalesce(F.max("value_id"), F.lit(0))).first()[0]
    placed = global_rank(new, (F.asc("kind"), F.asc("value")), staging, "new-values")
    return stored.unionByName(placed.select("kind", "value", (F.col("position") + last).alias("value_id")))


def check_links(films: DataFrame, values: DataFrame, links: DataFrame) -> None:
    lost = links.join(films, "imdb_id", "left_anti").select("imdb_id").unionByName(links.join(values, "value_id", "left_anti").select("imdb_id"))
    if lost.limit(1).count():
        raise BrokenLinks(lost.first()["imdb_id"])


class StarStore:
    """All runs of one catalogue under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def runs(self) -> list[str]:
        """The folders of all finished runs, oldest first."""
        self.spark.createDataFrame([], MARKER).write.mode("ignore").parquet(f"{self.path}/finished")
        return [row.folder for row in sorted(self.spark.read.schema(MARKER).parquet(f"{self.path}/finished").collect())]

    def read(self, table: str, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{folder}/{table}")

    def update(self, films: DataFrame) -> str:
        """Store the catalogue's current films, one row per imdb_id, as a new run and return its folder."""
        runs, staging = self.runs(), Staging(self.spark, "star")
        stored = self.read("values", runs[-1]) if runs else self.spark.createDataFrame([], VALUES)
        folder = f"{self.path}/run-{uuid.uuid4().hex[:12]}"

        def write(frame: DataFrame, table: str) -> DataFrame:
            frame.write.parquet(f"{folder}/{table}")
            return self.read(table, folder)

        films = staging.write(films, "films")
        found = staging.write(named_values(films).withColumn("key", F.concat_ws(":", "kind", "value")), "named")
        values = write(numbered(found, stored, staging), "values")
        ids = values.select(F.concat_ws(":", "kind", "value").alias("key"), "value_id")
        links = write(join_hot_key(found, ids, "key", spread_by="imdb_id", how="left").select("imdb_id", "role", "position", "value_id"), "links")
        check_links(write(films.select("imdb_id", *FILM_COLUMNS), "films"), values, links)
        self.spark.createDataFrame([(len(runs) + 1, folder)], MARKER).coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
        return folder

    def named_links(self, folder: str) -> DataFrame:
        """(imdb_id, role, position, value, value_id) of all links."""
        values = self.read("values", folder).select("value_id", "value")
        return join_hot_key(self.read("links", folder), values, "value_id", spread_by="imdb_id").select("imdb_id", "role", "position", "value", "value_id")
