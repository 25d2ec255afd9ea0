"""Strict JSON parsing for write requests and audit entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_keys,
    md5,
    regexp_like,
    regexp_replace,
    size,
    transform,
    when,
)

from tourledger.functions.text import is_full_match

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPACE = r"[ \t\r\n]*+"
_ID = rf"{_SPACE}(?:null|-?(?:0|[1-9]\d*+)){_SPACE}"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER = (
    rf'\G((?:[^":]++|{_STRING}|:(?!{_SPACE}{_NUMBER}))*+:{_SPACE})({_NUMBER})'
)


def _parse_with_sentinel(text: Column | str, sql_type: str) -> Column:
    """Parse exactly one JSON value into a single-element array, or return an empty array.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is parsed
    as ``[text,sentinel]``. The sentinel is a hash of the input, so the input cannot spoof it.
    """
    digest = md5(text)
    opening, closing = (
        ('["', '"]') if sql_type.startswith("array") else ('{"end":"', '"}')
    )
    wrapped = concat(lit("["), text, lit(f",{opening}"), digest, lit(f"{closing}]"))

    def ends_with_sentinel(values: Column) -> Column:
        return (size(values) == 2) & get(values, 1).cast("string").contains(digest)

    parsed = array(from_json(wrapped, f"array<{sql_type}>", _STRICT_JSON_OPTIONS))
    return F.slice(flatten(F.filter(parsed, ends_with_sentinel)), 1, 1)


def parse_json_value(text: Column | str, sql_type: str) -> Column:
    """Parse one JSON value as a string, string map or string array, returning null on failure."""
    return get(_parse_with_sentinel(text, sql_type), 0)


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON value."""
    return size(_parse_with_sentinel(text, "string")) == 1


def payload_values(payload: Column | str) -> Column:
    """Parse a JSON object as ``map<string,string>``, returning null for a malformed payload."""
    # Quote numbers first, or they would be converted via double and lose their original format.
    quoted = regexp_replace(payload, _NEXT_NUMBER, '$1"$2"')
    may_have_number = regexp_like(payload, lit(rf'"{_SPACE}:{_SPACE}[-\d]'))
    wrapped = array(coalesce(when(may_have_number, quoted), payload))
    return transform(
        wrapped, lambda text: parse_json_value(text, "map<string,string>")
    )[0]


def names(payload_map: Column | str, key: Column | str) -> Column:
    """Check whether a payload contains the key, even with a null value. False if malformed."""
    return array_contains(map_keys(payload_map), key).eqNullSafe(True)


def is_id_list(text: Column) -> Column:
    """Check whether the text is a JSON array containing only integers and nulls."""
    return is_full_match(text, rf"{_SPACE}\[(?:{_ID}(?:,{_ID})*+|{_SPACE})\]{_SPACE}")


def id_list(text: Column) -> Column:
    """Parse a JSON array of IDs, returning null for other input or if an ID overflows bigint."""
    return when(is_id_list(text), from_json(text, "array<bigint>"))
