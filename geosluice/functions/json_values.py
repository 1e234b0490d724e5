"""Strict parsing, typed access and canonical serialization for JSON values stored as variants."""

from __future__ import annotations

from geosluice.functions.sql import let

STRICT_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
JSON_NULL = "parse_json('null')"

_NON_CANONICAL_NUMBER_PATTERN = r"\.(?:\d++E|0\b)"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E-]*+|[^"\d-]++'
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_DIGITS_OF_SMALLEST_DOUBLE = 340


def parse_strict(text: str, data_type: str) -> str:
    """Parse text as ``data_type``, returning null unless it is exactly one JSON value of that type.

    ``from_json`` alone stops after the first value and returns partial results on error.
    Wrapping the text in an envelope detects both trailing content and partial results.
    """
    envelope = f"""'{{"items":[' || {text} || '],"closed":true}}'"""
    schema = f"items array<{data_type}>, closed boolean, errors string"
    options = f"map({STRICT_OPTIONS}, 'columnNameOfCorruptRecord', 'errors')"
    return let(
        "parsed",
        f"from_json({envelope}, '{schema}', {options})",
        "if(parsed.closed AND parsed.errors IS NULL AND size(parsed.items) = 1,"
        " get(parsed.items, 0), NULL)",
    )


def _format_plain_decimal(number: str) -> str:
    # Java 17 prints some large doubles with extra digits, e.g. 5e22 as 4.9999999999999996E22.
    rounded = f"format_string('%.14e', {number})"
    use_rounded = (
        f"abs({number}) BETWEEN 1e16 AND 1e37 AND double({rounded}) = {number}"
    )
    fallback = (
        f"format_number({number}, '0.' || repeat('#', {_DIGITS_OF_SMALLEST_DOUBLE}))"
    )
    return f"if({use_rounded}, string(cast({rounded} AS decimal(38, 0))), {fallback})"


def normalize_numbers(json: str) -> str:
    """Rewrite doubles in Spark-generated JSON without exponents or a trailing ``.0``."""
    plain_decimal = _format_plain_decimal("(double(token) + 0D)")
    rewritten = rf"""array_join(transform(regexp_extract_all(json, r'{_TOKEN_PATTERN}', 0),
        token -> if(token RLIKE r'\A-?\d+{_NON_CANONICAL_NUMBER_PATTERN}', {plain_decimal}, token)), '')"""
    return let(
        "json",
        json,
        f"if(json RLIKE r'{_NON_CANONICAL_NUMBER_PATTERN}', {rewritten}, json)",
    )


def _lowercase_escapes(json: str) -> str:
    return rf"""array_join(transform(regexp_extract_all({json}, r'\\u....|\\.|[^\\]+', 0),
        piece -> if(startswith(piece, r'\u'), lower(piece), piece)), '')"""


def _sort_keys_by_code_point(json: str) -> str:
    # Variants sort keys by UTF-16 code unit, which puts U+E000..U+FFFF after non-BMP characters.
    # Temporarily prefixing each character in that range with U+D7FF restores code point order.
    prefixed = (
        rf"regexp_replace({json}, r'[\x{{D7FF}}\x{{E000}}-\x{{FFFF}}]', '\uD7FF$0')"
    )
    return rf"regexp_replace(to_json(parse_json({prefixed})), r'\x{{D7FF}}(.)', '$1')"


def canonical_json(value: str) -> str:
    """Serialize to canonical JSON: compact, keys in code point order, plain decimal numbers.

    Equal values produce identical strings, so the result can be compared, hashed and grouped.
    ``value`` is a variant, or a map, struct or array whose own keys are already sorted.
    """
    sorted_json = f"if(json RLIKE r'{_NON_BMP_PATTERN}', {_sort_keys_by_code_point('json')}, json)"
    normalized = normalize_numbers(_lowercase_escapes(sorted_json))
    needs_normalization = rf"""json RLIKE r'{_NON_CANONICAL_NUMBER_PATTERN}' OR contains(json, r'\u00')
        OR length(json) < octet_length(json) AND json RLIKE r'{_NON_BMP_PATTERN}'"""
    serialized = f"to_json({value}, map('ignoreNullFields', 'false'))"
    return let("json", serialized, f"if({needs_normalization}, {normalized}, json)")


def json_kind(value: str) -> str:
    """Return ``array``, ``boolean``, ``null``, ``number``, ``object`` or ``string``; null if missing."""
    return f"""map('ST', 'string', 'BI', 'number', 'DE', 'number', 'DO', 'number', 'BO', 'boolean',
        'OB', 'object', 'AR', 'array', 'VO', 'null')[substr(schema_of_variant({value}), 1, 2)]"""


def has_value(value: str) -> str:
    """Check whether the value is neither SQL null nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def is_whole_number(value: str) -> str:
    """Check whether the value is a whole number, such as ``2`` or ``2.0``."""
    return f"""CASE schema_of_variant({value})
        WHEN 'BIGINT' THEN TRUE
        WHEN 'DOUBLE' THEN try_cast({value} AS double) % 1 = 0
        ELSE schema_of_variant({value}) LIKE 'DECIMAL(%,0)' END"""


def _cast_if_kind(value: str, kind: str, data_type: str) -> str:
    return f"if({json_kind(value)} = '{kind}', try_cast({value} AS {data_type}), NULL)"


def as_string(value: str) -> str:
    """Cast a JSON string to a SQL string; return null for any other value."""
    return _cast_if_kind(value, "string", "string")


def as_number(value: str) -> str:
    """Cast a JSON number to double; return null for any other value, including numeric strings."""
    return _cast_if_kind(value, "number", "double")


def as_integer(value: str) -> str:
    """Cast a whole JSON number to bigint; return null on overflow or for other values. Never rounds."""
    return f"if({is_whole_number(value)}, try_cast({value} AS bigint), NULL)"


def as_boolean(value: str) -> str:
    """Cast a JSON boolean to a SQL boolean; return null for any other value."""
    return _cast_if_kind(value, "boolean", "boolean")


def as_map(value: str) -> str:
    """Cast a JSON object to a map of variants; return null for any other value."""
    return f"try_cast({value} AS map<string, variant>)"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants; return null for any other value."""
    return f"try_cast({value} AS array<variant>)"


def as_text(value: str) -> str:
    """Return strings unchanged, missing or null values as null, and other values as canonical JSON."""
    return let(
        "subject",
        value,
        f"""CASE WHEN NOT {has_value("subject")} THEN NULL
            WHEN schema_of_variant(subject) IN ('STRING', 'BIGINT') THEN cast(subject AS string)
            ELSE {canonical_json("subject")} END""",
    )


_CONVERSIONS = {
    "string": as_text,
    "bigint": as_integer,
    "double": as_number,
    "boolean": as_boolean,
    "variant": str,
}


def as_type(value: str, data_type: str) -> str:
    """Cast a value to the declared column type, returning null on a type mismatch.

    Supported types are ``string``, ``bigint``, ``double``, ``boolean``, ``variant`` and arrays of
    these. A ``string`` column accepts any value as text, whereas an array requires every
    element to match the element type.
    """
    if data_type in _CONVERSIONS:
        return _CONVERSIONS[data_type](value)
    if not (data_type.startswith("array<") and data_type.endswith(">")):
        raise ValueError(f"unknown field type {data_type!r}")
    element_type = data_type.removeprefix("array<").removesuffix(">")
    element = (
        as_string("element")
        if element_type == "string"
        else as_type("element", element_type)
    )
    return let(
        "elements",
        f"transform({as_array(value)}, element -> {element})",
        "if(forall(elements, element -> element IS NOT NULL), elements, NULL)",
    )
