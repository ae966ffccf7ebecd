"""Tolerant readers of free-text model replies, as Column expressions.

Model replies are expected to hold JSON, but arrive wrapped in code fences, with
prose around them, cut off, or with values of the wrong type. A reply is parsed
once into a VARIANT (``try_parse_json`` never raises) and typed fields are read from
it with explicit type tests, so no malformed reply can fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_span(reply: Column) -> Column:
    """The text from the first '{' to the last '}' ('' when there is none)."""
    return F.regexp_extract(reply, r"(?s)\{.*\}", 0)


def parse_object(reply: Column) -> Column:
    """VARIANT of the reply's JSON object span; NULL when absent or invalid."""
    span = json_span(reply)
    v = F.try_parse_json(F.when(span != "", span))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def value_as(v: Column, key: str, kind: str) -> Column:
    """The value under ``key`` as ``kind``; NULL when missing or of another kind. Keys
    may be whole sentences with quotes, so one that a path can't name is looked up in a map."""
    if key.replace("_", "").isalnum():
        return F.try_variant_get(v, f"$.{key}", kind)
    if "'" not in key:
        return F.try_variant_get(v, f"$['{key}']", kind)
    found = F.try_element_at(F.try_variant_get(v, "$", "map<string,variant>"), F.lit(key))
    return F.try_variant_get(found, "$", kind)


def field(v: Column, key: str) -> Column:
    """The VARIANT under ``key`` (NULL when missing)."""
    return value_as(v, key, "variant")


def field_type(v: Column, key: str) -> Column:
    """Type name of the value under ``key``: BIGINT, DECIMAL(..), DOUBLE, STRING,
    BOOLEAN, OBJECT<..>, ARRAY<..>, VOID for JSON null; NULL when missing."""
    return F.schema_of_variant(field(v, key))


def is_present(v: Column, key: str) -> Column:
    return field_type(v, key).isNotNull()


def int_value(v: Column, key: str, digit_strings: bool = False) -> Column:
    """INT when the value is a JSON integer (or, with ``digit_strings``, a string of
    digits with optional surrounding spaces); else NULL."""
    t = field_type(v, key)
    as_int = value_as(v, key, "int")
    cond = t.isin(*INTEGER_TYPES)
    if digit_strings:
        text = value_as(v, key, "string")
        cond = cond | ((t == "STRING") & text.rlike(r"^\s*[0-9]+\s*$"))
    return F.when(cond, as_int)


def number_value(v: Column, key: str) -> Column:
    """DOUBLE when the value is a JSON number; else NULL."""
    t = field_type(v, key)
    num = t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(num, value_as(v, key, "double"))


def bool_value(v: Column, key: str) -> Column:
    """BOOLEAN when the value is a JSON boolean; else NULL."""
    return F.when(field_type(v, key) == "BOOLEAN", value_as(v, key, "boolean"))


def string_value(v: Column, key: str) -> Column:
    """The value when it is a JSON string; else NULL."""
    return F.when(field_type(v, key) == "STRING", value_as(v, key, "string"))


def text_value(v: Column, key: str) -> Column:
    """Any non-null scalar value written as text; NULL for missing or JSON null."""
    t = field_type(v, key)
    return F.when(t.isNotNull() & (t != "VOID"), value_as(v, key, "string"))


def array_json(v: Column, key: str) -> Column:
    """The value as compact JSON text when it is a JSON array; else NULL."""
    return F.when(field_type(v, key).startswith("ARRAY"), F.to_json(field(v, key)))


def label_in(reply: Column, labels: list[str]) -> Column:
    """The canonical label when the trimmed reply equals one of ``labels`` ignoring
    case; else NULL."""
    t = F.lower(F.regexp_replace(reply, r"^\s+|\s+$", ""))
    expr = None
    for label in labels:
        test = t == F.lit(label.lower())
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr
