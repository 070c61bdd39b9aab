"""Closest titles by edit distance, without comparing every title with every other.

Two titles at most k edits apart become equal when up to k characters are deleted from
each, so both are filed under the hashes of all their shortened forms. That takes a
number of forms that grows with length to the power k; long titles are instead cut into
k + 1 pieces, one of which must have survived k edits unchanged, shifted by k places at
most. Pairs that meet under either kind of key are confirmed by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DISTANCE = 2
#: Titles of more characters are filed by pieces.
LONG_TITLE = 40


def shortened(title: Column, deletions: int) -> Column:
    """Hashes of a title and of all its forms with up to `deletions` characters removed."""

    def one_less(form: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms, last = F.array(title), F.array(title)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(last, one_less)))
        forms = F.array_union(forms, last)
    return F.transform(forms, lambda form: F.xxhash64(form))


def _pieces(length: Column, pieces: int) -> Iterator[tuple[int, Column, Column]]:
    """(number, first place, size) of the pieces that a title of this length is cut into."""
    for i in range(pieces):
        first = F.floor(length * i / pieces).cast("int")
        yield i, first, F.floor(length * (i + 1) / pieces).cast("int") - first


def own_pieces(title: Column, distance: int) -> Column:
    """A long title's pieces as hashes of its length, the piece's number and its text."""
    length = F.length(title)
    return F.array(*(F.xxhash64(length, F.lit(i), F.substring(title, first + 1, size)) for i, first, size in _pieces(length, distance + 1)))


def possible_pieces(title: Column, distance: int) -> Column:
    """The same hashes for all pieces that a title at most `distance` edits away could share with this one."""
    keys = [
        F.when(first + shift >= 0, F.xxhash64(F.length(title) + longer, F.lit(i), F.substring(title, first + shift + 1, size)))
        for longer in range(-distance, distance + 1)
        for i, first, size in _pieces(F.length(title) + longer, distance + 1)
        for shift in range(-distance, distance + 1)
    ]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def closest_titles(missed: DataFrame, catalogue: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(title_key, suggestion, distance): for each missed title all catalogue titles at its smallest distance.

    Both tables hold distinct normalised titles in `title_key`. A title that no other
    comes within `max_distance` of has no row. Few titles have hundreds of times as many
    keys, so the joins are sorted ones: a broadcast would gather all keys on the driver.
    """
    mine, theirs, n = F.col("title_key"), F.col("suggestion"), F.length("title_key")
    offered = catalogue.select(mine.alias("suggestion"))
    m = F.length("suggestion")
    by_form = missed.where(n <= LONG_TITLE + max_distance).select("title_key", F.explode(shortened(mine, max_distance)).alias("key")).join(
        offered.where(m <= LONG_TITLE).select("suggestion", F.explode(shortened(theirs, max_distance)).alias("key")).hint("merge"), "key")
    by_piece = missed.where(n > LONG_TITLE - max_distance).select("title_key", F.explode(possible_pieces(mine, max_distance)).alias("key")).join(
        offered.where(m > LONG_TITLE).select("suggestion", F.explode(own_pieces(theirs, max_distance)).alias("key")).hint("merge"), "key")
    distance = F.levenshtein("title_key", "suggestion", max_distance)
    # The distance is taken before repeated pairs are dropped, so only confirmed pairs are shuffled.
    near = by_form.unionByName(by_piece).select("title_key", "suggestion", distance.alias("distance")).where("distance >= 0").distinct()
    best = F.min("distance").over(Window.partitionBy("title_key"))
    return near.withColumn("best", best).where("distance = best").drop("best")
