"""Joins on keys that a large share of the rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_key(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner", salts: int = 8) -> DataFrame:
    """`rows` joined with `lookup` on `key`, each key's rows dealt over `salts` tasks by `spread_by`.

    `lookup` has one short row per key; it is repeated once per salt.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    repeated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [key, "_salt"], how).drop("_salt")
