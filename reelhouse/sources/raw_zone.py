"""The raw zone: landed JSON Lines text, one film object per line.

Lines are parsed with Spark's strict JSON parser into a VARIANT once, and the
film fields are taken from it by name (case-sensitive).  A line counts as a
record only if, after trimming white space and one byte-order mark, it is
exactly one JSON object; anything else (cut-off text, HTML, arrays) is kept
with ``parse_ok = false`` so it can be counted and quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.cached import per_context
from reelhouse.functions.text import BYTE_ORDER_MARK, strip_ws

# The top-level members of a film object that the raw scan exposes, by their JSON names.
RAW_FIELDS = (
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer",
    "Actors", "Plot", "Language", "Country", "Awards", "Poster", "Metascore",
    "imdbRating", "imdbVotes", "imdbID", "Type", "BoxOffice", "Response", "Error",
)

#: A film field whose value is a JSON number; quotes within strings are escaped, so text never matches.
BARE_NUMBER = rf'("(?:{"|".join(RAW_FIELDS)})"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}])'
#: Any member whose value starts like a number. Most lines have none and are spared the rewrite.
SOME_NUMBER = r'"\s*:\s*-?[0-9]'
LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def json_text(line: Column) -> Column:
    """The text a line holds once surrounding white space and one leading BOM are removed."""
    t = strip_ws(line)
    t = F.when(t.startswith(BYTE_ORDER_MARK), t.substr(F.lit(2), F.length(t))).otherwise(t)
    return strip_ws(t)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one JSON object that ``parsed`` (its VARIANT) decoded."""
    return text.startswith("{") & text.endswith("}") & parsed.isNotNull()


def single_value(text: Column) -> Column:
    """The text as a VARIANT, NULL unless it is exactly one JSON value.

    The parser stops after the first value, so the text is parsed as the first
    element of a list whose second one is the text's own hash. A text that goes on
    after its value, be it with a closing bracket, leaves another element there or none.
    An object that repeats a member name is no value, as either one might be meant.
    """
    seal = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    only = F.transform(F.array(listed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == seal, F.try_variant_get(v, "$[0]", "variant")))
    return F.get(only, F.lit(0))


def parsed_once(text: Column) -> Column:
    """Generator column: the text parsed as a VARIANT (NULL if it is not one JSON value), one row per input row.

    Produced through a one-element ``explode`` so the parse is evaluated once:
    filters on fields read from the VARIANT stay above the generator instead
    of being pushed below it with the parse inlined into them.
    """
    return F.explode(F.array(single_value(text)))


def member_text(parsed: Column, name: str) -> Column:
    """A top-level member as text: strings decoded, numbers and booleans as text."""
    return F.try_variant_get(parsed, f"$.{name}", "string")


def non_blank(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.where(_non_blank(line_col))


@per_context
def _non_blank(line_col: str) -> Column:
    return strip_ws(F.col(line_col)) != ""


def scan_json_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("record_id",),
    fields: Sequence[str] = RAW_FIELDS,
) -> DataFrame:
    """Raw film fields of every non-blank line, all as text, plus ``parse_ok``.

    ``keep`` names columns of ``lines`` carried through unchanged (the line key,
    landing time, file).  Blank lines give no row; repeated lines give
    repeated rows.
    """
    return parsed_lines(lines, line_col, keep).select(*keep, *_field_columns(tuple(fields)))


def parsed_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("record_id",), as_text: bool = True) -> DataFrame:
    """Every non-blank line as `_text` and, parsed once, as the VARIANT `_v`.

    With ``as_text`` bare numbers of film fields become strings first, which keeps them as the line writes them (7.30).
    """
    text, parsed = _parse_columns(line_col, as_text)
    return non_blank(lines, line_col).select(*keep, text).select(*keep, "_text", parsed)


@per_context
def _parse_columns(line_col: str, as_text: bool):
    text = json_text(F.col(line_col))
    if as_text:
        text = F.when(text.rlike(SOME_NUMBER), F.regexp_replace(text, BARE_NUMBER, '$1"$2"')).otherwise(text)
    return text.alias("_text"), parsed_once(F.col("_text")).alias("_v")


@per_context
def _field_columns(fields: tuple[str, ...]):
    ok = is_json_object(F.col("_text"), F.col("_v"))
    return [*(F.when(ok, member_text(F.col("_v"), f)).alias(f) for f in fields), ok.alias("parse_ok")]


def land_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write the non-blank lines as JSON Lines text files under ``path`` (a new folder).

    Each line is written without its surrounding white space and byte-order
    mark, so a line never spills over two lines of the file.
    """
    non_blank(lines, line_col).select(json_text(F.col(line_col)).alias("value")).write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` with the file each came from.

    JSON Lines files are splittable, so large files are read in parallel.
    """
    return (
        spark.read.schema(LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("line"), F.col("_metadata.file_path").alias("source_file"))
    )
