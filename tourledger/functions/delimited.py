"""Parse CSV records in a string column according to RFC 4180.

``from_csv`` requires one schema for all rows and silently repairs stray quotes. Export schemas
vary between files, and malformed records must be reported rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tourledger.functions.text import is_full_match

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",\r\n]*+)'
_FIELD_TEXT = rf',"?((?<="){QUOTED_TEXT}|[^,]*+)"?'


def csv_fields(line: Column) -> Column:
    """Parse a line into unquoted fields; return null unless it is exactly one valid record."""
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_TEXT), 1)
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    is_valid = is_full_match(line, f"{FIELD}(?:,{FIELD})*+")
    return when(is_plain, split(line, ",")).when(is_valid, unescaped)


def header_names(header_line: Column) -> Column:
    """Parse header names, stripping any byte-order mark; return null if the line is invalid."""
    return csv_fields(regexp_replace(header_line, f"^{BYTE_ORDER_MARK}+", ""))
