"""Lenient typing of loosely-typed JSON metadata fields.

Listing and lookup payloads carry flags as JSON booleans, numbers or many
spellings of text, and numbers as JSON numbers or text. Values are read twice:
as raw text through ``from_json`` with string fields (which keeps every digit
of large numbers) and as a variant, whose ``schema_of_variant`` tells a JSON
``true`` from the string ``"true"`` and a number from numeric text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as true for a flag, after trimming and lower-casing.
TRUE_WORDS = ("true", "1", "yes")

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def variant_kind(v: Column) -> Column:
    """JSON type of a variant value: 'missing' (SQL NULL), 'null', 'string',
    'boolean', 'number', 'array' or 'object'."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def field_kind(v: Column, field: str) -> Column:
    """JSON type of ``field`` of the object held in variant ``v``."""
    return variant_kind(F.try_variant_get(v, f"$.{field}", "variant"))


def flag_value(kind: Column, text: Column) -> Column:
    """Lenient boolean: JSON null or '' give NULL, booleans stay, numbers are
    true unless zero, other text is true only for 'true', '1' or 'yes'."""
    return (
        F.when(kind.isin("missing", "null"), F.lit(None).cast("boolean"))
        .when(kind == "boolean", text == "true")
        .when(kind == "number", text.try_cast("double") != 0)
        .when(kind == "string", F.when(text == "", F.lit(None).cast("boolean")).otherwise(F.lower(trim_ws(text)).isin(*TRUE_WORDS)))
        .otherwise(F.lit(None).cast("boolean"))
    )


def number_ok(kind: Column, text: Column) -> Column:
    """True when a numeric field is NULL, '', a JSON number or decimal text."""
    return (
        kind.isin("missing", "null", "number")
        | ((kind == "string") & ((text == "") | trim_ws(text).rlike(DECIMAL_TEXT)))
    )


def number_value(kind: Column, text: Column) -> Column:
    """Value of a numeric field as DOUBLE; NULL for NULL, '' or invalid text."""
    return (
        F.when(kind == "number", text.try_cast("double"))
        .when((kind == "string") & trim_ws(text).rlike(DECIMAL_TEXT), trim_ws(text).try_cast("double"))
    )


def is_text_kind(kind: Column) -> Column:
    """True when a text field holds text, NULL or nothing."""
    return kind.isin("missing", "null", "string")
