"""Column expressions that validate variant values against the subset of JSON Schema used in tool definitions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.llm.canonical_json import canonical_json
from cohortloom.llm.texts import let

# Patterns that identify a value's type from the first character of its canonical JSON.
TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}
VALIDATION_KEYWORDS = {
    "additionalProperties",
    "enum",
    "items",
    "maxItems",
    "maxLength",
    "maximum",
    "minItems",
    "minLength",
    "minimum",
    "pattern",
    "properties",
    "required",
    "type",
}


def schema_violations(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """Return an array with a ``path: keyword`` string for each schema violation in a variant; empty for SQL null.

    Raises ``ValueError`` on unsupported schema keywords, so that no constraint is silently skipped.
    """
    if unsupported := schema.keys() - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    violations = let(
        F.to_json(value), lambda text: _collect_violations(value, text, schema, path)
    )
    return F.when(value.isNotNull(), violations).otherwise(_empty_violations())


def _collect_violations(
    value: Column, text: Column, schema: Mapping[str, Any], path: str
) -> Column:
    def as_type(json_type: str, spark_type: str) -> Column:
        return F.when(
            text.rlike(TYPE_PREFIX_PATTERNS[json_type]),
            F.try_variant_get(value, "$", spark_type),
        )

    number = as_type("number", "double")
    string = as_type("string", "string")
    elements = as_type("array", "array<variant>")
    members = as_type("object", "map<string, variant>")

    def has_type(type_names: str | list[str]) -> Column:
        type_names = [type_names] if isinstance(type_names, str) else type_names
        checks = (
            (
                (number % 1).eqNullSafe(0)
                if name == "integer"
                else text.rlike(TYPE_PREFIX_PATTERNS[name])
            )
            for name in type_names
        )
        return F.array_contains(F.array(*checks), True)

    def is_in_enum(options: list[Any]) -> Column:
        allowed = F.array(
            *(F.parse_json(F.lit(json.dumps(option))) for option in options)
        )
        return F.array_contains(
            F.transform(allowed.cast("array<variant>"), canonical_json),
            canonical_json(value),
        )

    validators = {
        "type": has_type,
        "enum": is_in_enum,
        "minimum": lambda minimum: number >= minimum,
        "maximum": lambda maximum: number <= maximum,
        "minLength": lambda min_length: F.length(string) >= min_length,
        "maxLength": lambda max_length: F.length(string) <= max_length,
        "pattern": string.rlike,
        "minItems": lambda min_items: F.array_size(elements) >= min_items,
        "maxItems": lambda max_items: F.array_size(elements) <= max_items,
    }
    violations = [
        F.array(F.when(~check(schema[keyword]), f"{path}: {keyword}"))
        for keyword, check in validators.items()
        if keyword in schema
    ]
    if "items" in schema:
        violations.append(
            F.flatten(
                F.transform(
                    elements,
                    lambda item: schema_violations(item, schema["items"], f"{path}[]"),
                )
            )
        )
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        violations.append(
            let(members, lambda obj: _property_violations(obj, schema, path))
        )
    return _merge_violations(violations)


def _property_violations(
    members: Column, schema: Mapping[str, Any], path: str
) -> Column:
    properties = schema.get("properties", {})
    extra_schema = schema.get("additionalProperties", True)
    violations = [
        schema_violations(members[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    for name in schema.get("required", ()):
        violations.append(
            F.array(
                F.when(~F.map_contains_key(members, name), f"{path}.{name}: required")
            )
        )
    extra_values = F.map_values(
        F.map_filter(members, lambda name, _: ~name.isin(*properties))
    )
    if extra_schema is False:
        violations.append(
            F.array(
                F.when(F.array_size(extra_values) > 0, f"{path}: additionalProperties")
            )
        )
    elif extra_schema is not True:
        violations.append(
            F.flatten(
                F.transform(
                    extra_values,
                    lambda member: schema_violations(member, extra_schema, f"{path}.*"),
                )
            )
        )
    return _merge_violations(violations)


def _merge_violations(arrays: list[Column]) -> Column:
    return F.array_distinct(
        F.array_compact(
            F.concat(
                _empty_violations(),
                *(F.coalesce(violations, _empty_violations()) for violations in arrays),
            )
        )
    )


def _empty_violations() -> Column:
    return F.array().cast("array<string>")
