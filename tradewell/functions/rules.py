"""Turn a JSON Schema (the subset the event contracts use) into Spark columns.

``apply_schema`` adds one array column of violations, each a
``struct<path: string, message: string>`` sorted by path then message; the
path joins key names with `` -> `` and the root is the empty string.
Supported keywords: ``type``, ``required``, ``properties``,
``additionalProperties`` (``false`` only), ``pattern``, ``enum``, ``minimum``,
``minLength``, ``maxLength`` and ``format`` (checked only on request).
Annotations are ignored; any other keyword raises while the plan is built.

As in JSON Schema, a keyword applies only to values of its own JSON type: a
string quantity breaks ``type`` but not ``minimum``.  Patterns use search
semantics with ``$`` accepting one trailing line feed, as Python's ``re`` does.

Each schema node's value and JSON type are computed once, in staged
projections, and every rule reads those columns; the plan stays linear in the
size of the schema.  Violations are concatenated from conditional one-element
arrays and sorted with ``sort_array``, both of which Spark compiles to code,
instead of filtering and sorting with lambdas, which it would interpret.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewell.functions.json import path_of
from tradewell.functions.timestamps import ISO_8601_PATTERN

KEYWORDS = {
    "type",
    "required",
    "properties",
    "additionalProperties",
    "pattern",
    "enum",
    "minimum",
    "minLength",
    "maxLength",
    "format",
}
ANNOTATIONS = {"$schema", "$id", "$comment", "title", "description", "examples", "default"}

# Format checks, used only when formats are enforced.
FORMAT_PATTERNS = {
    "date-time": ISO_8601_PATTERN,
    "uuid": r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z",
}

PATH_SEPARATOR = " -> "
VIOLATION_TYPE = "array<struct<path:string,message:string>>"


def _violation(path: str, message: str) -> Column:
    return F.struct(F.lit(path).alias("path"), F.lit(message).alias("message"))


class _Types:
    """Predicates on the ``schema_of_variant`` text of a value."""

    def __init__(self, t: Column):
        self.t = t
        self.present = t.isNotNull()
        self.string = t == "STRING"
        self.number = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
        self.boolean = t == "BOOLEAN"
        self.null = t == "VOID"
        self.object = t.startswith("OBJECT")
        self.array = t.startswith("ARRAY")

    def of(self, name: str, v: Column) -> Column:
        if name == "integer":
            d = F.try_variant_get(v, "$", "double")
            return (self.t == "BIGINT") | self.t.rlike(r"^DECIMAL\([0-9]+,0\)$") | ((self.t == "DOUBLE") & (d == F.floor(d)))
        if name not in ("string", "number", "boolean", "null", "object", "array"):
            raise ValueError(f"unsupported type {name!r}")
        return getattr(self, name)


def _enum_ok(v: Column, ty: _Types, values: list) -> Column:
    out = F.lit(False)
    for val in values:
        if val is None:
            out = out | ty.null
        elif isinstance(val, bool):
            out = out | (ty.boolean & (F.try_variant_get(v, "$", "boolean") == F.lit(val)))
        elif isinstance(val, (int, float)):
            out = out | (ty.number & (F.try_variant_get(v, "$", "double") == F.lit(float(val))))
        elif isinstance(val, str):
            out = out | (ty.string & (F.try_variant_get(v, "$", "string") == F.lit(val)))
        else:
            raise ValueError(f"enum values of type {type(val).__name__} are not supported")
    return out


def apply_schema(df: DataFrame, payload: str, schema: dict, out: str, enforce_formats: bool = False) -> DataFrame:
    """``df`` plus column ``out``: the sorted violations of ``schema`` by the variant column ``payload``.

    A null payload has no violations.
    """
    ids = itertools.count()
    prefix = f"__{out}"
    levels: list[dict[str, Column]] = []
    singles: list[Column] = []
    multis: list[Column] = []

    def stage(level: int, name: str, col: Column) -> None:
        while len(levels) <= level:
            levels.append({})
        levels[level][name] = col

    def visit(node_name: str, sch: dict, parts: list[str], depth: int) -> None:
        unknown = set(sch) - KEYWORDS - ANNOTATIONS
        if unknown:
            raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
        type_name = f"{prefix}_t{next(ids)}"
        stage(2 * depth, type_name, F.schema_of_variant(F.col(node_name)))
        v = F.col(node_name)
        ty = _Types(F.col(type_name))
        path = PATH_SEPARATOR.join(parts)

        def add(cond: Column, message: str) -> None:
            singles.append(
                F.when(F.coalesce(cond, F.lit(False)), F.array(_violation(path, message))).otherwise(
                    F.array().cast(VIOLATION_TYPE)
                )
            )

        if "type" in sch:
            names = sch["type"] if isinstance(sch["type"], list) else [sch["type"]]
            ok = F.lit(False)
            for n in names:
                ok = ok | ty.of(n, v)
            add(ty.present & ~ok, "is not of type " + " or ".join(f"'{n}'" for n in names))
        text = F.try_variant_get(v, "$", "string")
        if "pattern" in sch:
            add(ty.string & ~text.rlike("(?d)" + sch["pattern"]), f"does not match '{sch['pattern']}'")
        if "minLength" in sch:
            add(ty.string & (F.length(text) < sch["minLength"]), f"is shorter than {sch['minLength']}")
        if "maxLength" in sch:
            add(ty.string & (F.length(text) > sch["maxLength"]), f"is longer than {sch['maxLength']}")
        if "format" in sch and enforce_formats:
            fmt = sch["format"]
            if fmt not in FORMAT_PATTERNS:
                raise ValueError(f"unsupported format: {fmt}")
            add(ty.string & ~text.rlike(FORMAT_PATTERNS[fmt]), f"is not a '{fmt}'")
        if "enum" in sch:
            add(ty.present & ~_enum_ok(v, ty, sch["enum"]), f"is not one of {sch['enum']}")
        if "minimum" in sch:
            num = F.try_variant_get(v, "$", "double")
            add(ty.number & (num < F.lit(float(sch["minimum"]))), f"is less than the minimum of {sch['minimum']}")

        props = sch.get("properties", {})
        child_names = {}
        for key in set(props) | set(sch.get("required", [])):
            child = f"{prefix}_n{next(ids)}"
            child_names[key] = child
            stage(2 * depth + 1, child, F.when(ty.object, F.try_variant_get(v, path_of(key), "variant")))
        for key in sch.get("required", []):
            add(ty.object & F.col(child_names[key]).isNull(), f"'{key}' is a required property")
        extra = sch.get("additionalProperties", True)
        if extra is False:
            keys = F.coalesce(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")), F.array().cast("array<string>"))
            allowed = F.array(*[F.lit(k) for k in props]).cast("array<string>")
            multis.append(
                F.transform(
                    F.array_except(keys, allowed),
                    lambda k: F.struct(
                        F.lit(path).alias("path"),
                        F.concat(F.lit("additional property '"), k, F.lit("' is not allowed")).alias("message"),
                    ),
                )
            )
        elif extra is not True:
            raise ValueError("additionalProperties must be true or false")
        for key, sub in props.items():
            visit(child_names[key], sub, parts + [key], depth + 1)

    visit(payload, schema, [], 0)
    for level in levels:
        df = df.withColumns(level)
    parts = singles + multis
    found = F.concat(*parts) if parts else F.array().cast(VIOLATION_TYPE)
    temp = [name for level in levels for name in level]
    return df.withColumn(out, F.sort_array(found)).drop(*temp)


def error_paths(found: Column) -> Column:
    return F.transform(found, lambda x: x["path"])


def error_message(found: Column) -> Column:
    """``'<path>: <message>'`` joined by ``'; '``; empty when nothing was found."""
    return F.array_join(F.transform(found, lambda x: F.concat(x["path"], F.lit(": "), x["message"])), "; ")
