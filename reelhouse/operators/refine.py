"""Raw lines to processed film rows, without writing anything.

This is the refresh logic as a lazy plan: scan, clean, derive, keep complete
rows.  Jobs that need the processed rows of a raw selection (a snapshot, a
batch after a cutoff) reuse it instead of reading the published table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cached import per_context
from reelhouse.operators.clean import clean_fields
from reelhouse.operators.enrich import with_dimensions
from reelhouse.sources.processed_store import PROCESSED_COLUMNS
from reelhouse.sources.raw_zone import scan_json_lines

REQUIRED_FIELDS = ("title", "year", "imdb_rating")


@per_context
def is_complete() -> Column:
    """A cleaned row the refresh keeps: title, year and rating all parsed."""
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_fields(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(is_complete())


def processed_rows(lines: DataFrame, carry: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """The 27 processed columns for every kept line, after the ``carry`` columns of ``lines``."""
    scanned = scan_json_lines(lines, line_col=line_col, keep=tuple(carry))
    cleaned = clean_fields(scanned, keep=tuple(carry))
    return require_fields(with_dimensions(cleaned)).select(*carry, *PROCESSED_COLUMNS)
