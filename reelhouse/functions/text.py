"""Text parsing that turns unparsable input into NULL instead of failing.

Every function here maps Column -> Column with built-in expressions only, so it
stays inside whole-stage code generation and behaves the same with ANSI mode on
or off.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Characters treated as surrounding white space: ASCII space, tab, line feed,
# carriage return, form feed, vertical tab, and no-break space.
WHITE_SPACE = " \t\n\r\f\u000b\u00a0"
BYTE_ORDER_MARK = "\ufeff"

# An integer, optionally followed by a fractional part that is dropped.
_INT_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
# A plain decimal number with an optional exponent (no NaN, Infinity or hex).
_DECIMAL_TEXT = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.trim(c, F.lit(WHITE_SPACE))


def lenient_int(c: Column) -> Column:
    """Integer text to INT, truncating a fractional part; NULL when it is not one or overflows."""
    digits = F.regexp_extract(c, _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def lenient_double(c: Column) -> Column:
    """Decimal text (exponent allowed) to DOUBLE; NULL for anything else."""
    return F.when(c.rlike(_DECIMAL_TEXT), strip_ws(c).try_cast("double"))


def split_list(c: Column, sep: str = ", ") -> Column:
    """Split at each separator, keeping order and untrimmed elements."""
    return F.split(c, sep)


def name_list(c: Column) -> Column:
    """Split a ', '-joined credit list into distinct trimmed names, without blanks or 'N/A'."""
    parts = F.transform(F.split(c, ", "), lambda x: strip_ws(x))
    return F.array_distinct(F.filter(parts, lambda x: (x != "") & (x != "N/A")))


def _title_key(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@pandas_udf(T.StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """NFC-normalise, lower-case and collapse white space so typed titles compare equal."""
    return titles.map(_title_key)


# Filters and join conditions on a key would otherwise be pushed below it, each with a
# copy of the function, and every copy takes one more Python worker per task.
title_key = title_key.asNondeterministic()
