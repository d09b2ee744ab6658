"""Validate tool call arguments against the tool's JSON Schema.

Supports the keywords used in tool definitions: types, enums, bounds, patterns, object properties,
array items, ``allOf``, ``anyOf``, ``oneOf``, ``not``, and local ``$ref``.
"""

import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from urllib.parse import unquote

from quayside.llm.json_values import canonical, is_reference, normalize_decimal

Schema = Mapping | bool

_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "number": Decimal,
    "integer": Decimal,
    "boolean": bool,
    "null": type(None),
}


def _has_type(value, wanted: str | list[str]) -> bool:
    if isinstance(wanted, list):
        return any(_has_type(value, type_name) for type_name in wanted)
    type_matches = type(value) is _TYPES.get(wanted)
    return type_matches and (wanted != "integer" or value == value.to_integral_value())


def _is_multiple(value: Decimal, step: Decimal) -> bool:
    """Return whether ``value`` is an exact multiple of ``step``. Stays fast even for 1e999999999."""
    value, step = (
        normalize_decimal(value).as_tuple(),
        normalize_decimal(step).as_tuple(),
    )
    dividend, divisor = (
        int(Decimal((0, number.digits, 0))) for number in (value, step)
    )
    shift = value.exponent - step.exponent
    return not dividend or (
        shift >= 0 and dividend * pow(10, shift, divisor) % divisor == 0
    )


# Maps each keyword that takes no subschema to the type it applies to and its predicate.
_KEYWORD_VALIDATORS = {
    "type": (object, _has_type),
    "enum": (
        object,
        lambda value, choices: canonical(value) in map(canonical, choices),
    ),
    "const": (object, lambda value, expected: canonical(value) == canonical(expected)),
    "pattern": (str, lambda value, pattern: re.search(pattern, value)),
    "minLength": (str, lambda value, bound: len(value) >= bound),
    "maxLength": (str, lambda value, bound: len(value) <= bound),
    "minimum": (Decimal, lambda value, bound: value >= bound),
    "maximum": (Decimal, lambda value, bound: value <= bound),
    "exclusiveMinimum": (Decimal, lambda value, bound: value > bound),
    "exclusiveMaximum": (Decimal, lambda value, bound: value < bound),
    "multipleOf": (Decimal, _is_multiple),
    "minItems": (list, lambda value, bound: len(value) >= bound),
    "maxItems": (list, lambda value, bound: len(value) <= bound),
    "uniqueItems": (
        list,
        lambda value, enabled: not enabled
        or len({*map(canonical, value)}) == len(value),
    ),
    "minProperties": (dict, lambda value, bound: len(value) >= bound),
    "maxProperties": (dict, lambda value, bound: len(value) <= bound),
}


def iter_violations(
    value, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield the path and keyword of each violation of ``schema``, a subschema of ``root``.

    A reference to another call's result is valid against any schema except ``False``.
    """
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or is_reference(value):
        return
    root = schema if root is None else root

    def count_matches(subschemas: list[Schema]) -> int:
        return sum(
            not any(iter_violations(value, subschema, path, root))
            for subschema in subschemas
        )

    for keyword, (value_type, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and isinstance(value, value_type)
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if "anyOf" in schema and not count_matches(schema["anyOf"]):
        yield f"{path} anyOf"
    if "oneOf" in schema and count_matches(schema["oneOf"]) != 1:
        yield f"{path} oneOf"
    if "not" in schema and count_matches([schema["not"]]):
        yield f"{path} not"
    if "$ref" in schema:
        yield from iter_violations(
            value, _resolve_reference(schema["$ref"], root), path, root
        )
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path, root)
    if isinstance(value, dict):
        missing = [name for name in schema.get("required", ()) if name not in value]
        yield from (f"{path}.{name} required" for name in missing)
    for segment, member, member_schema in _iter_members(value, schema):
        yield from iter_violations(member, member_schema, path + segment, root)


def _iter_members(value, schema: Mapping) -> Iterator[tuple[str, object, Schema]]:
    """Yield the path segment, value and subschema for each array item or object property."""
    if isinstance(value, list):
        prefix_schemas = schema.get("prefixItems", ())
        items_schema = schema.get("items", True)
        for idx, item in enumerate(value):
            yield f"[{idx}]", item, (
                prefix_schemas[idx] if idx < len(prefix_schemas) else items_schema
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        pattern_properties = schema.get("patternProperties", {})
        for name in sorted(value):
            subschemas = [properties[name]] if name in properties else []
            subschemas += [
                subschema
                for pattern, subschema in pattern_properties.items()
                if re.search(pattern, name)
            ]
            for subschema in subschemas or [schema.get("additionalProperties", True)]:
                yield f".{name}", value[name], subschema


def _resolve_reference(reference: str, root: Schema) -> Schema:
    document, *segments = unquote(reference).split("/")
    if document != "#":
        raise ValueError(f"{reference} points outside of the tool's schema")
    for segment in segments:
        name = segment.replace("~1", "/").replace("~0", "~")
        root = root[int(name) if isinstance(root, list) else name]
    return root
