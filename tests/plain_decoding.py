"""Decoding one JSON document at a time in plain Python, to check the column expressions against."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.schemas import BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, Collection

BOOLEAN_STRINGS = dict.fromkeys("true yes on t y 1".split(), True) | dict.fromkeys(
    "false no off f n 0".split(), False
)
TYPE_NAMES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse(body: str | None) -> dict | None:
    """The body's object, with exact numbers."""

    def refuse(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=refuse
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def decode(body: str | None, collection: Collection) -> dict:
    """The collection's fields and ``decoded``."""
    sent = parse(body) or {}
    fields = convert(sent, collection.fields)
    expected = [
        name
        for name in fields
        if name not in collection.optional or sent.get(name) is not None
    ]
    return fields | {"decoded": all(_is_complete(fields[name]) for name in expected)}


def convert(value, target: DataType):
    """The value as the target type, or None."""
    if isinstance(target, ArrayType):
        return (
            [convert(element, target.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(target, StructType):
        return (
            {f.name: convert(value.get(f.name), f.dataType) for f in target}
            if isinstance(value, dict)
            else None
        )
    if isinstance(value, str):
        return _from_string(value, target)
    if isinstance(value, Decimal):
        return _from_number(value, target)
    return value if isinstance(value, bool) and target == BOOLEAN else None


def _from_string(text: str, target: DataType):
    if target == STRING:
        return text
    if target == BOOLEAN:
        return BOOLEAN_STRINGS.get(text.lower())
    if target != TIMESTAMP:
        return (
            _from_number(Decimal(text), target)
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
            else None
        )
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        time = datetime.fromisoformat(text)
    except ValueError:
        return None
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _from_number(number: Decimal, target: DataType):
    if target == DOUBLE:
        return float(number)
    if target == STRING or number != int(number):
        return None
    if target == BOOLEAN:
        return {0: False, 1: True}.get(int(number))
    if target == INT:
        return int(number) if -(2**31) <= number < 2**31 else None
    try:
        return datetime.fromtimestamp(0, UTC) + timedelta(seconds=int(number))
    except OverflowError:
        return None


def _is_complete(value) -> bool:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        all(map(_is_complete, value)) if isinstance(value, list) else value is not None
    )
