"""JSON expressions built on Spark's VARIANT type.

``try_parse_json`` gives the parsed value and ``schema_of_variant`` its JSON
type. The variant parser stores ``1.0`` as an integral decimal, so telling an
integer written as ``1`` from ``1.0`` or ``1e0`` needs the number's text:
``from_json`` with a STRING field keeps an integer token as plain digits and
writes any fraction or exponent token with a decimal point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """The JSON text as a VARIANT; null when the text is null or not valid JSON.

    Spark's parser stops after the first value. Text after it breaks either an
    object or an array built around the whole, so both must parse.
    """
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(element.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``, ``VOID``..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return json_type(v).startswith("ARRAY")


def is_string(v: Column) -> Column:
    return json_type(v) == "STRING"


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*_INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_integral(v: Column) -> Column:
    """True for a number kept as a 64-bit integer; it was written without fraction or exponent."""
    return json_type(v).isin(*_INTEGRAL_TYPES)


def is_integer_text(text: Column) -> Column:
    """Number text with no fraction and no exponent."""
    return text.rlike(r"^-?[0-9]+$")


def array_elements(v: Column) -> Column:
    """Elements of a JSON array as ARRAY<VARIANT>; null when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, name: str) -> Column:
    """Sub-value of an object: SQL null when the key is absent, a VARIANT null when it is JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def is_empty_or_false(v: Column) -> Column:
    """True for the JSON values that count as "no data": ``[] {} null "" 0 false``.

    An array with a first element is told by that alone: the type of a long array is
    gathered from all its elements.
    """
    t = json_type(v)
    numeric = t.isin(*_INTEGRAL_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.try_variant_get(v, "$[0]", "variant").isNull() & (
        (t == "VOID")
        | t.startswith("ARRAY")
        | (t == "OBJECT<>")
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (numeric & (F.try_variant_get(v, "$", "double") == 0))
        | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
    )


def int_in_range(v: Column) -> Column:
    """True when an integral JSON value fits a 32-bit INT."""
    value = F.try_variant_get(v, "$", "decimal(38,0)")
    return value.isNotNull() & value.between(INT_MIN, INT_MAX)
