"""Column validation rules: required, length, value_list, type and range.

Unlike a relational database, Parquet does not enforce these constraints. They are implemented as
column expressions so that a whole table can be validated in a single projection.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    lower,
    try_element_at,
    when,
)

from tourledger.functions.parsing import YEAR, to_decimal
from tourledger.functions.payloads import id_list, parse_json_value
from tourledger.functions.text import is_full_match, sql_string
from tourledger.model.fields import (
    DECIMAL_TYPES,
    NUMERIC_TYPES,
    SQL_TYPES,
    Field,
    FieldType,
)

# Expected format of payload values, by field type.
PAYLOAD_PATTERNS = {
    FieldType.BIGINT: r"-?\d++",
    FieldType.INT: r"-?\d++",
    FieldType.MONEY: r"-?\d++(?:\.\d++)?",
    FieldType.PERCENT: r"-?\d++(?:\.\d++)?",
    FieldType.DATE: rf"{YEAR}-\d\d-\d\d",
    FieldType.TIME: r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    FieldType.BOOLEAN: r"true|false",
}


def get_enum_mapping(field: Field) -> dict[str, str]:
    """Return a field's canonical enum values, keyed by their lowercase form."""
    return {value.lower(): value for value in field.values}


def lookup_enum_value(text: Column, enum_map: Column) -> Column:
    """Look up the canonical enum value case-insensitively, returning null if none matches."""
    return try_element_at(enum_map, lower(text))


def _normalize_enum(text: Column, field: Field) -> Column:
    entries = ", ".join(
        sql_string(part) for pair in get_enum_mapping(field).items() for part in pair
    )
    return lookup_enum_value(text, expr(f"map({entries})"))


def _cast(value: Column, field_type: FieldType) -> Column:
    if field_type in DECIMAL_TYPES:
        return to_decimal(value, SQL_TYPES[field_type])
    return value.try_cast(SQL_TYPES[field_type])


def to_stored_value(value: Column, field: Field) -> Column:
    """Convert a value to the field's type or canonical enum value, returning null on failure."""
    return _normalize_enum(value, field) if field.values else _cast(value, field.kind)


def cast_payload(text: Column, field_type: FieldType) -> Column:
    """Cast a payload string to ``field_type``, returning null on a type or range violation."""
    if field_type is FieldType.TEXT:
        return text
    if field_type is FieldType.ID_LIST:
        return id_list(text)
    if field_type is FieldType.TEXT_LIST:
        return parse_json_value(text, SQL_TYPES[field_type])
    return when(
        is_full_match(text, PAYLOAD_PATTERNS[field_type]), _cast(text, field_type)
    )


def payload_type_violation(text: Column, field_type: FieldType) -> Column:
    """Return ``type`` or ``range`` if the text cannot be cast to ``field_type``, otherwise null."""
    rule = lit("type")
    if field_type in NUMERIC_TYPES:
        rule = when(
            is_full_match(text, PAYLOAD_PATTERNS[field_type]), "range"
        ).otherwise(rule)
    return when(text.isNotNull() & cast_payload(text, field_type).isNull(), rule)


def rule_violation(
    value: Column, field: Field, is_payload: bool = False
) -> Column | None:
    """Build an expression that yields the name of the violated rule, or null for a valid value.

    Returns ``None`` for an unconstrained field. A value violates at most one rule. It must already
    be typed, though numeric fields also accept numeric strings. With ``is_payload``, the value is
    a raw payload string and its format is validated too.
    """
    rules = []
    if field.required:
        rules.append(when(value.isNull(), "required"))
    if field.max_length:
        rules.append(when(length(value) > field.max_length, "length"))
    elif is_payload and field.kind is not FieldType.TEXT:
        rules.append(payload_type_violation(value, field.kind))
    elif field.values or field.kind in NUMERIC_TYPES:
        conversion_failed = value.isNotNull() & to_stored_value(value, field).isNull()
        rules.append(when(conversion_failed, "value_list" if field.values else "range"))
    return coalesce(*rules) if len(rules) > 1 else next(iter(rules), None)
