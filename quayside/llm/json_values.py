"""JSON parsing and canonical serialization with exact decimal numbers."""

import json
from collections.abc import Iterator
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal
from json.encoder import encode_basestring

# An argument of the form {"$result": "<call id>"} references another call's result.
_REFERENCE_KEY = "$result"

_EXACT_DECIMAL_CONTEXT = Context(MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX)
_JSON_LITERALS = {None: "null", True: "true", False: "false"}


def parse(text: str):
    """Parse strict JSON, reading every number as a ``Decimal``."""
    return json.loads(
        text, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant
    )


def canonical(value) -> str:
    """Serialize to compact JSON with sorted keys, minimal escaping and normalized numbers."""
    return encodable(_serialize_value(value))


def encodable(text: str) -> str:
    """Escape surrogate code points in ``text``, which cannot be encoded as UTF-8."""
    return text if text.isascii() else text.encode(errors="backslashreplace").decode()


def normalize_decimal(number: Decimal) -> Decimal:
    """Strip trailing zeros and convert negative zero to zero."""
    return _EXACT_DECIMAL_CONTEXT.plus(number).normalize(_EXACT_DECIMAL_CONTEXT)


def is_reference(value) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(_REFERENCE_KEY), str)
    )


def iter_references(value, max_depth: int = 100) -> Iterator[str]:
    """Yield the call ids referenced in ``value``, raising if nesting exceeds ``max_depth``."""
    if is_reference(value):
        yield value[_REFERENCE_KEY]
    elif isinstance(value, (dict, list)):
        if not max_depth:
            raise ValueError("The value is nested too deeply")
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child, max_depth - 1)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _serialize_value(value) -> str:
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        members = [
            f"{encode_basestring(key)}:{_serialize_value(value[key])}"
            for key in sorted(value)
        ]
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_value, value)) + "]"
    if isinstance(value, Decimal):
        number = normalize_decimal(value)
        return format(number, "f" if -7 < number.adjusted() < 21 else "e")
    return _JSON_LITERALS[value]
