"""Typed, renamed film columns from raw text fields.

Text that cannot be parsed becomes NULL; it never fails the job.  Text fields
are copied as they are, 'N/A' included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cached import per_context
from reelhouse.functions.text import lenient_double, lenient_int, split_list

# Raw text fields copied unchanged, as (processed name, raw JSON name).
TEXT_COLUMNS = (
    ("title", "Title"),
    ("rating_certification", "Rated"),
    ("released_date", "Released"),
    ("director", "Director"),
    ("writer", "Writer"),
    ("actors", "Actors"),
    ("country", "Country"),
    ("language", "Language"),
    ("awards", "Awards"),
    ("plot", "Plot"),
    ("imdb_id", "imdbID"),
    ("type", "Type"),
    ("poster_url", "Poster"),
)

# Column order of a cleaned film row.
CLEAN_COLUMNS = (
    "title", "year", "rating_certification", "released_date", "runtime_minutes",
    "genres", "director", "writer", "actors", "country", "language", "awards", "plot",
    "imdb_rating", "imdb_votes", "imdb_id", "metascore", "box_office_usd", "type",
    "poster_url",
)


def parse_box_office(c: Column) -> Column:
    """'$1,234' to 1234.0; NULL, 'N/A' and other currencies to NULL."""
    return F.when(c.isNotNull() & (c != "N/A"), lenient_double(F.translate(c, "$,", "")))


@per_context
def cleaned_columns() -> dict[str, Column]:
    typed = {
        "year": lenient_int(F.col("Year")),
        "runtime_minutes": lenient_int(F.replace(F.col("Runtime"), F.lit(" min"), F.lit(""))),
        "genres": split_list(F.col("Genre")),
        "imdb_rating": lenient_double(F.col("imdbRating")),
        "imdb_votes": lenient_int(F.translate(F.col("imdbVotes"), ",", "")),
        "metascore": F.when(F.col("Metascore") != "N/A", lenient_int(F.col("Metascore"))),
        "box_office_usd": parse_box_office(F.col("BoxOffice")),
    }
    typed.update({dst: F.col(src) for dst, src in TEXT_COLUMNS})
    return {name: typed[name] for name in CLEAN_COLUMNS}


def clean_fields(scanned: DataFrame, keep: tuple = ("record_id",)) -> DataFrame:
    """Typed film columns for each scanned raw line, carrying the ``keep`` columns first."""
    cols = cleaned_columns()
    return scanned.select(*keep, *[c.alias(n) for n, c in cols.items()])
