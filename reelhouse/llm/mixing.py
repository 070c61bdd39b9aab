"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix takes it, that strays as little as
possible (in relative entropy) from one while the tokens taken from each source
meet its target. Each source's tokens are balanced within bands of document length
that span a factor of two, so short and long documents keep their shares. The dual of this
problem is convex with one multiplier per band: rates are `exp(multiplier *
length)`, never above the cap. Spark sums tokens and slopes over all documents in
each Newton step; steps that leave the known bracket are halved. Rates are then
rounded to whole copies with the rounding error carried from longer documents to
shorter ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.staging import Staging

WORD = r"[^ \t\n\x0B\f\r]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 5000
CELL = ["source", "band"]


def source_targets(sizes: pd.DataFrame, weights=WEIGHTS) -> pd.Series:
    """Tokens to take from each source, for rows (source, tokens) in mixing order.

    Weights repeat along the rows and share out all tokens; a source gives at most
    MOST_COPIES times its tokens, and what lies above goes to the others by weight.
    """
    weight = np.resize(np.array(weights, dtype=np.float64), len(sizes))
    most = MOST_COPIES * sizes["tokens"].to_numpy(np.float64)
    target, free, left = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool), float(sizes["tokens"].sum())
    while free.any():
        share = left * weight / weight[free].sum()
        above = free & (share > most)
        if not above.any():
            target[free] = share[free]
            break
        target[above] = most[above]
        left -= most[above].sum()
        free &= ~above
    return pd.Series(target, index=sizes.index)


def in_cells(rows: DataFrame, cells: pd.DataFrame, columns: str) -> DataFrame:
    """`rows` with the given columns of their source's and length band's cell."""
    frame = cells.astype({"source": object}).rename(columns={"source": "cell_source", "band": "cell_band"})
    frame["cell_source"] = frame["cell_source"].where(frame["cell_source"].notna(), None)
    schema = f"cell_source string, cell_band int, {columns}"
    state = rows.sparkSession.createDataFrame(frame[[c.split()[0] for c in schema.split(", ")]], schema)
    return rows.join(state, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("band") == F.col("cell_band")))


def balance(lengths: DataFrame, cells: pd.DataFrame, tolerance: float = 1e-6, rounds: int = 60) -> pd.DataFrame:
    """`cells` (source, band, tokens, target) with the multiplier that makes each one's rates meet its target.

    `lengths` has the number of documents of every (source, band, size).
    """
    cells = cells.copy()
    ratio = np.maximum(cells["target"] / cells["tokens"], 1e-9)
    cells["multiplier"] = np.log(ratio) / np.where(ratio < MOST_COPIES, 1.4, 1.0)
    low, high = np.full(len(cells), -40.0), np.full(len(cells), np.log(MOST_COPIES))
    open_ = cells["target"].to_numpy() < MOST_COPIES * cells["tokens"].to_numpy()
    cells.loc[~open_, "multiplier"] = np.log(MOST_COPIES)
    for _ in range(rounds if open_.any() else 0):
        length = F.col("size") / F.pow(F.lit(2.0), "band")
        rate = F.exp(F.col("multiplier") * length)
        mass = F.col("documents") * F.col("size") * rate
        sums = in_cells(lengths, cells, "multiplier double").groupBy(*CELL).agg(
            F.sum(F.when(rate < MOST_COPIES, mass).otherwise(MOST_COPIES * F.col("documents") * F.col("size"))).alias("taken"),
            F.sum(F.when(rate < MOST_COPIES, mass * length).otherwise(0.0)).alias("slope"),
        ).toPandas()
        now = cells[CELL].merge(sums, on=CELL, how="left")
        excess = now["taken"].to_numpy() - cells["target"].to_numpy()
        at = cells["multiplier"].to_numpy()
        if (np.abs(excess[open_]) <= tolerance * cells["target"].to_numpy()[open_] + 1e-6).all():
            break
        high, low = np.where(excess > 0, at, high), np.where(excess <= 0, at, low)
        newton = at - excess / np.maximum(now["slope"].to_numpy(), 1e-9)
        inside = (newton > low) & (newton < high)
        cells["multiplier"] = np.where(open_, np.where(inside, newton, (low + high) / 2), at)
    return cells


def rounded(block: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one block of a source's documents; each rate is rounded down or up."""
    block = block.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], ignore_index=True)
    copies, carried = np.zeros(len(block), dtype=np.int64), 0.0
    for i, (size, rate) in enumerate(zip(block["size"], block["rate"], strict=True)):
        least = int(rate)
        if size:
            carried += (rate - least) * size
            copies[i] = least + (rate > least and carried > size / 2)
            carried -= (copies[i] - least) * size
    block["copies"] = copies
    return block.drop(columns=["rate", "order", "block"])


def mix(documents: DataFrame, weights=WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, copies) of every document; size is its number of words.

    Sources are ordered by code point with null last and take the weights in turn.
    A document is taken at most three times, one without words never. The driver
    holds a row per source and length band.
    """
    staging = Staging(documents.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    band = F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")
    sized = staging.write(documents.select("doc_id", "source", size.alias("size")).withColumn("band", band), "sizes")
    lengths = staging.write(sized.groupBy("source", "band", "size").agg(F.count("*").alias("documents")), "lengths")
    tokens = F.sum(F.col("size") * F.col("documents"))
    cells = lengths.groupBy(*CELL).agg(tokens.alias("tokens"), F.sum("documents").alias("documents")).orderBy(F.asc_nulls_last("source"), "band").toPandas()
    sources = cells.groupby("source", dropna=False, sort=False)[["tokens", "documents"]].sum().reset_index()
    sources["target"] = source_targets(sources, weights)
    cells = cells.merge(sources.rename(columns={"tokens": "source_size", "target": "source_target", "documents": "source_rows"}), on="source")
    cells["target"] = cells["source_target"] * cells["tokens"] / np.maximum(cells["source_size"], 1)
    full = cells["tokens"] > 0
    solved = pd.concat([balance(lengths.where("size > 0"), cells[full].reset_index(drop=True)), cells[~full].assign(multiplier=0.0)])
    solved["blocks"] = 1 + solved["source_rows"] // BLOCK_ROWS
    columns = "multiplier double, source_size long, source_target double, blocks long"
    rated = in_cells(sized, solved.astype({"source_size": "int64"}), columns)
    rate = F.exp(F.col("multiplier") * F.col("size") / F.pow(F.lit(2.0), "band"))
    order = F.xxhash64("doc_id")
    ready = rated.select(
        "doc_id", "source", "size", "source_size", F.col("source_target").alias("target"),
        F.when(rate > MOST_COPIES - 1e-9, F.lit(float(MOST_COPIES))).otherwise(rate).alias("rate"),
        order.alias("order"), F.pmod(order, F.col("blocks")).alias("block"),
    )
    key = documents.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {key}, source string, size long, source_size long, target double, copies long"
    return ready.groupBy("source", "block").applyInPandas(rounded, out).drop("source")


def take(documents: DataFrame, weights=WEIGHTS) -> DataFrame:
    """The documents that the mix takes, with all their columns and how many `copies` of each to train on.

    Rows that repeat an id get the most copies any of them earned.
    """
    chosen = mix(documents, weights).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    kept = [c for c in documents.columns if c != "copies"]
    joined = documents.select(*kept).alias("d").join(chosen.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    return joined.select("d.*", "m.copies")
