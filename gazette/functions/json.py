"""Strict JSON parsing and payload codecs on top of Spark's VARIANT type.

``try_parse_json`` alone accepts trailing text after the first value. A body is one
JSON value exactly when, besides parsing, ``[body]`` is an array of one element and
``[body,0]`` an array of two: any text after the first value either breaks the
wrapped array or closes it early, which changes one of the two counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_parts(text: Column) -> list[Column]:
    """The three ingredients of a strict parse, as columns ``__one``, ``__two``, ``__v0``.

    Keep them in their own projection so the text is parsed once; ``single_json``
    combines them in the next one.
    """
    return [
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).alias("__one"),
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).alias("__two"),
        F.try_parse_json(text).alias("__v0"),
    ]


def single_json(one: Column, two: Column, v0: Column) -> Column:
    """The parsed VARIANT when the text held exactly one JSON value, else SQL NULL."""
    return F.when((one == 1) & (two == 2) & v0.isNotNull(), v0)


def enclosed_parts(text: Column) -> list[Column]:
    """A strict parse in one pass, as columns ``__enclosed`` and ``__alone`` for ``enclosed_json``.

    The text is parsed as the first element of ``[text,null]``. Text after the first value could
    close that array early, but then the second element is a null of the text's own, so only text
    with a ``null`` in it needs its elements counted (``__alone``, NULL for all other text).
    """
    one, two = (F.json_array_length(F.concat(F.lit("["), text, F.lit(end))) for end in ("]", ",0]"))
    return [
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(",null]"))).alias("__enclosed"),
        F.when(text.contains("null"), F.coalesce((one == 1) & (two == 2), F.lit(False))).alias("__alone"),
    ]


def enclosed_json(enclosed: Column, alone: Column) -> Column:
    """A VARIANT array that starts with the text's value, if that was exactly one, else SQL NULL."""
    return F.when(F.coalesce(alone, F.is_variant_null(variant_path(enclosed, "$[1]"))), enclosed)


def variant_path(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path, SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def variant_type(v: Column) -> Column:
    """Type name of a VARIANT value, such as BIGINT, STRING, DECIMAL(3,1) or NULL."""
    return F.schema_of_variant(v)


def strict_int_of(kind: Column, v: Column, as_text: Column) -> Column:
    """A 32-bit integer from a JSON integer or from digit text, else NULL.

    ``kind`` is the value's variant type name and ``as_text`` its text, computed in an
    earlier projection. Text may carry surrounding white space and one leading + or -;
    anything else, such as '27.5', '', '1_0' or a Unicode minus, gives NULL, as do
    numbers with a fraction or exponent and values outside the 32-bit range.
    """
    digits = F.regexp_extract(as_text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return (
        F.when(kind == "BIGINT", F.try_variant_get(v, "$", "int"))
        .when((kind == "STRING") & (digits != ""), digits.try_cast("int"))
    )


def encode_object(fields: list[tuple[str, Column]]) -> Column:
    """JSON object text with every field present; NULL values are written as null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields]), {"ignoreNullFields": "false"})
