"""Lenient but type-aware parsing of JSON values.

Parsing schemaless documents directly into typed columns is both too lenient and too strict: it coerces the
number 12 to a string and rejects "30" as a number. These expressions parse a body into variants once,
inspect each value's JSON type and apply only lossless conversions. Anything else becomes null.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    left,
    lit,
    map_keys,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    timestamp_micros,
    timestamp_seconds,
    transform,
    try_element_at,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.schemas import BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP

# Strings accepted as booleans (case-insensitive).
TRUE_STRINGS = ("true", "yes", "on", "t", "y", "1")
FALSE_STRINGS = ("false", "no", "off", "f", "n", "0")

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    # Raise the parser limits so that a deeply nested or very long skipped field cannot fail the parse.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"
NONZERO_FRACTION_PATTERN = r"\.0*[1-9]\d*\z"
TIME_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"

STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'

# Maps a value's first character to its JSON type, after strings are prefixed with "s". All others are numbers.
JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

# The range of epoch seconds covering the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_object(body: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields as variants; return null unless ``body`` is exactly one complete JSON object.

    Other fields are syntax-checked and skipped, so their values cannot affect the requested fields.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    return _parse_strict(
        body, f"struct<{fields_ddl}, _seal: string>", lambda parsed: parsed
    )


def field_types(body: Column) -> Column:
    """Return each top-level ``field`` and ``json_type``, or null unless ``body`` is exactly one complete JSON object.

    The types are string, number, boolean, null, array and object. Values are read as text, so nested
    values are never materialized. Every string is first prefixed with "s" to distinguish "30" from 30.
    """
    type_map = create_map(
        *(lit(item) for pair in JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )

    def infer_types(fields: Column) -> Column:
        def describe_field(name: Column) -> Column:
            json_type = coalesce(
                try_element_at(type_map, left(fields[name], lit(1))), lit("number")
            )
            json_type = when(fields[name].isNull(), "null").otherwise(json_type)
            return struct(
                substr(name, lit(2)).alias("field"), json_type.alias("json_type")
            )

        return transform(array_distinct(map_keys(fields)), describe_field)

    return _parse_strict(
        regexp_replace(body, STRING_PATTERN, '"s$1'), "map<string,string>", infer_types
    )


def extract_variant(value: Column, target_type: DataType) -> Column:
    """Extract a variant into the shape of ``target_type``, with each scalar as a ``text`` and ``is_string`` struct.

    Missing values, JSON nulls and values that are not the expected array or object become null. Assign the
    result to its own column, because :func:`convert` references each value several times.
    """
    if isinstance(target_type, ArrayType):
        return transform(
            _try_variant_get(value, "array<variant>"),
            lambda element: extract_variant(element, target_type.elementType),
        )
    if isinstance(target_type, StructType):
        fields = [
            extract_variant(
                _try_variant_get(value, "variant", f"$['{f.name}']"), f.dataType
            ).alias(f.name)
            for f in target_type
        ]
        return when(
            _try_variant_get(value, "struct<any:variant>").isNotNull(), struct(*fields)
        )
    is_string = schema_of_variant(value) == "STRING"
    scalar = struct(
        _try_variant_get(value, "string").alias("text"), is_string.alias("is_string")
    )
    return when(value.isNotNull() & ~is_variant_null(value), scalar)


def convert(extracted: Column, target_type: DataType) -> Column:
    """Convert the result of :func:`extract_variant` to ``target_type``; unconvertible values become null."""
    if isinstance(target_type, ArrayType):
        return transform(
            extracted, lambda element: convert(element, target_type.elementType)
        )
    if isinstance(target_type, StructType):
        fields = [
            convert(extracted[field.name], field.dataType).alias(field.name)
            for field in target_type
        ]
        return when(extracted.isNotNull(), struct(*fields))
    from_string, from_non_string = _CONVERTERS[target_type]
    return when(extracted["is_string"], from_string(extracted["text"])).otherwise(
        from_non_string(extracted["text"])
    )


def _parse_strict(
    body: Column, data_type: str, transform_fn: Callable[[Column], Column]
) -> Column:
    """Parse ``body`` and apply ``transform_fn``; return null if the JSON is malformed or has trailing content.

    Spark's parser ignores anything after the first value. The body is therefore parsed as the first element
    of an array, followed by its hash as a sentinel, which only matches if the body has no trailing content.
    """
    sentinel = xxhash64(body).cast("string")
    text = concat(lit('{"objects":['), body, lit(',{"_seal":"'), sentinel, lit('"}]}'))
    wrapped = from_json(
        text, f"objects array<{data_type}>, corrupt string", STRICT_JSON_OPTIONS
    )

    def unwrap(parsed: Column) -> Column:
        fields = get(parsed["objects"], 0)
        trailer = get(parsed["objects"], 1)
        return when(
            parsed["corrupt"].isNull() & (trailer["_seal"] == sentinel),
            transform_fn(fields),
        )

    # Bind the parsed value to a lambda variable via a one-element array, so the JSON is parsed only once.
    return transform(array(wrapped), unwrap)[0]


def _try_variant_get(value: Column, data_type: str, path: str = "$") -> Column:
    return try_variant_get(value, path, data_type)


def _number(text: Column) -> Column:
    return text.try_cast("double")


def _parse_whole_number(text: Column) -> Column:
    # Check the text too, because casting to double loses a fractional part beyond its precision.
    number = _number(text)
    return when((number % 1 == 0) & ~text.rlike(NONZERO_FRACTION_PATTERN), number)


def _parse_integer(text: Column) -> Column:
    return _parse_whole_number(text).try_cast("int")


def _numeric_text_or_null(text: Column) -> Column:
    return when(text.rlike(NUMBER_PATTERN), text)


def _parse_boolean_string(text: Column) -> Column:
    is_true, is_false = (
        text.rlike(rf"(?i)\A({'|'.join(words)})\z")
        for words in (TRUE_STRINGS, FALSE_STRINGS)
    )
    return when(is_true, True).when(is_false, False)


def _parse_boolean(text: Column) -> Column:
    return when(text.isin("true", "false"), text == "true").when(
        _number(text).isin(0, 1), _number(text) == 1
    )


def _parse_iso_timestamp(text: Column) -> Column:
    local_time = concat(regexp_extract(text, TIME_PATTERN, 1), lit("Z")).try_cast(
        "timestamp"
    )
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return timestamp_micros(unix_micros(local_time) - offset_minutes * 60_000_000)


def _parse_epoch_timestamp(text: Column) -> Column:
    seconds = _parse_whole_number(text)
    return when(
        seconds.between(*EPOCH_SECONDS_RANGE),
        timestamp_seconds(seconds.try_cast("long")),
    )


# Maps each target type to (converter for JSON strings, converter for the text of other JSON values).
_CONVERTERS = {
    STRING: (lambda text: text, lambda _: lit(None)),
    DOUBLE: (lambda text: _number(_numeric_text_or_null(text)), _number),
    INT: (lambda text: _parse_integer(_numeric_text_or_null(text)), _parse_integer),
    BOOLEAN: (_parse_boolean_string, _parse_boolean),
    TIMESTAMP: (_parse_iso_timestamp, _parse_epoch_timestamp),
}
