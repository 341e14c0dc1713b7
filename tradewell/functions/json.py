"""JSON payload helpers over Spark's Variant type.

A payload is parsed once with ``try_parse_json``.  Spark's parser rejects
duplicate keys and non-standard tokens such as ``NaN``, so such payloads count
as malformed.  Top-level keys are addressed with bracket paths so that any
key name works.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_LAST = "end-of-value"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Variant of the text, null when it is not exactly one valid JSON value (or has duplicate keys).

    Spark's parser stops after the first value.  The text is therefore parsed as the
    first of two elements of an array, which anything after the value would break.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_LAST}"]'))), "$", "array<variant>")
    whole = F.filter(F.array(pair), lambda p: (F.size(p) == 2) & (F.try_variant_get(p[1], "$", "string") == F.lit(_LAST)))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object; false for other values and null."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def object_or_null(v: Column) -> Column:
    """The variant when it is an object, else null."""
    return F.when(is_object(v), v)


def path_of(keys: list[str] | tuple[str, ...] | str) -> str:
    """JSON path addressing nested keys, e.g. ``$['a']['b']``."""
    if isinstance(keys, str):
        keys = [keys]
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def member(v: Column, keys: list[str] | tuple[str, ...] | str) -> Column:
    """The value under the key path as a variant; SQL null when a key is absent."""
    return F.try_variant_get(v, path_of(keys), "variant")


def keys_of(v: Column) -> Column:
    """Top-level keys of an object variant, null for other values."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def entries_of(v: Column) -> Column:
    """Top-level entries of an object variant as ``map<string, variant>``."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def kind(v: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean, null.

    SQL null (an absent key) gives null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The value when it is a JSON number, else null (booleans and strings excluded)."""
    return F.when(kind(v) == "number", F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def string_field(v: Column, key: str) -> Column:
    return as_string(member(v, key))


def number_field(v: Column, key: str) -> Column:
    return as_double(member(v, key))
