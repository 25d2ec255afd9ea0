"""String normalization and comparison helpers."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    translate,
    upper,
    when,
)

# Unicode White_Space characters: those matching str.isspace(), minus four control characters.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)

_ACCENT = "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"


def _build_unaccent_map() -> dict[str, str]:
    """Map accented uppercase Latin, Greek and Cyrillic letters to their base letters."""
    letters = filter(str.isupper, map(chr, range(0xC0, 0x2000)))
    unaccented = {
        letter: re.sub(_ACCENT, "", unicodedata.normalize("NFD", letter))
        for letter in letters
    }
    return {
        letter: base
        for letter, base in unaccented.items()
        if len(base) == 1 and base != letter
    }


_UNACCENT_MAP = _build_unaccent_map()


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_name(text: Column | str) -> Column:
    """Trim and uppercase a name."""
    return upper(strip(text))


def clean_email(text: Column | str) -> Column:
    """Trim and lowercase an email address without validating it."""
    return lower(strip(text))


def fold(text: Column | str) -> Column:
    """Build a case- and accent-insensitive comparison key.

    The key is a plain string, so joins and aggregations on it stay hash-based. A Unicode collation
    would also treat a space and a no-break space as equal, but whitespace must stay significant.
    """
    unaccented = translate(
        upper(text), "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values())
    )
    normalized = lower(regexp_replace(unaccented, _ACCENT, ""))
    return when(octet_length(text) == length(text), lower(text)).otherwise(normalized)


def tokenize_name(name: Column) -> Column:
    """Split a name into tokens on whitespace, commas and slashes."""
    return array_remove(split(name, f"[{WHITE_SPACE},/]+"), "")


def name_tokens(name: Column | str) -> Column:
    """Return a name's sorted uppercase tokens, so that ``Fam, Ana`` matches ``FAM/ANA``."""
    return sort_array(tokenize_name(upper(name)))


def mask_card_number(number: Column | str) -> Column:
    """Mask all but the last four digits, or every digit if there are four or fewer."""
    partially_masked = regexp_replace(number, r"\d(?=(?:\D*+\d){4})", "*")
    has_over_four_digits = regexp_count(number, lit(r"\d")) > 4
    return when(has_over_four_digits, partially_masked).otherwise(
        regexp_replace(number, r"\d", "*")
    )


def sql_string(value: str) -> str:
    """Escape and quote a Python string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal in one call to Spark; ``lit`` makes one call per value."""
    return expr(f"CAST(array({', '.join(map(sql_string, values))}) AS array<string>)")
