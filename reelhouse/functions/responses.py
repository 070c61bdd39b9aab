"""Classifying a landed lookup-service response body.

A body is 'found' when, less surrounding white space, it is exactly one JSON
object whose member ``Response`` is the string 'True'; 'not_found' when it is
one JSON object otherwise; 'error' when there is no body or it is not one JSON
object.  HTTP status codes are not consulted: the service signals a miss in the
body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import strip_ws
from reelhouse.sources.raw_zone import is_json_object, member_text, parsed_once, single_value

FOUND, NOT_FOUND, ERROR = "found", "not_found", "error"
# Reasons given for failures, in the words the ingest reports use.
UNKNOWN_ERROR = "Unknown error"
NO_RESPONSE = "no response"
INVALID_JSON = "invalid JSON"


def body_text(body: Column) -> Column:
    return strip_ws(body)


def parsed_body(text: Column) -> Column:
    return single_value(text)


def member_is_string(parsed: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant")) == "STRING"


def with_parsed_body(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` with ``_body_text`` and its VARIANT ``_body``, parsed once per row."""
    staged = df.withColumn("_body_text", body_text(F.col(body)))
    return staged.select("*", parsed_once(F.col("_body_text")).alias("_body"))


def classify(body: Column, transport_error: Column, has_row: Column | None = None,
             text: Column | None = None, v: Column | None = None) -> tuple[Column, Column]:
    """(status, reason) of a response row; ``has_row`` is false when no response landed.

    ``text`` and ``v`` may pass the trimmed body and its parsed VARIANT when
    they are already columns (see ``with_parsed_body``).
    """
    if has_row is None:
        has_row = F.lit(True)
    text = body_text(body) if text is None else text
    v = parsed_body(text) if v is None else v
    obj = is_json_object(text, v)
    found = obj & member_is_string(v, "Response") & (member_text(v, "Response") == "True")
    status = (
        F.when(~has_row | body.isNull(), F.lit(ERROR))
        .when(found, F.lit(FOUND))
        .when(obj, F.lit(NOT_FOUND))
        .otherwise(F.lit(ERROR))
    )
    error_reason = F.coalesce(
        transport_error,
        F.when(~has_row | body.isNull(), F.lit(NO_RESPONSE)).otherwise(F.lit(INVALID_JSON)),
    )
    miss_reason = F.when(member_is_string(v, "Error"), member_text(v, "Error")).otherwise(F.lit(UNKNOWN_ERROR))
    reason = F.when(status == ERROR, error_reason).when(status == NOT_FOUND, miss_reason)
    return status, reason


def is_found(body: Column, text: Column | None = None, v: Column | None = None) -> Column:
    status, _ = classify(body, F.lit(None).cast("string"), text=text, v=v)
    return status == FOUND


def json_line(body: Column, text: Column | None = None, v: Column | None = None) -> Column:
    """The body as one JSON Lines line: a multi-line body is re-encoded compactly."""
    text = body_text(body) if text is None else text
    v = parsed_body(text) if v is None else v
    multiline = text.contains("\n") | text.contains("\r")
    return F.when(multiline, F.to_json(v)).otherwise(text)
