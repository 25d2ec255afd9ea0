"""Keyed surrogate generation that preserves an entity's kind, gender, script and format."""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from itertools import count

from tourledger.llm.entities import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    normalize_surname,
    iban_remainder,
    get_script,
)

# Syllables and suffixes used to generate surnames, keyed by script.
_SURNAME_PARTS = {
    "LATIN": (
        "al bar bel cal dor el fen gar hal kel lan mar nor ros sel tor ver wil".split(),
        "berg by den field ford ley man mont son ton well wood".split(),
    ),
    "CYRILLIC": (
        "бел бор вол гор дан кал лар мар мир ник рад сол тар фед".split(),
        "ов ин анов енков ихин ушкин".split(),
    ),
    "GREEK": (
        "βαρ γαλ δημ καλ λαμπ μαρ νικ παν σταυρ".split(),
        "άκης ίδης όπουλος άτος".split(),
    ),
}
# After this many consecutive collisions a format is considered exhausted, and a digit is added.
_ATTEMPTS_PER_FORMAT = 12

Pick = Callable[[Sequence], object]


def propose(key: bytes, attempt: int, kind: str, value: str) -> str:
    """Generate a surrogate for a normalized value. The result depends only on the arguments."""
    seed = hmac.digest(key, f"{attempt}:{kind}:{value}".encode(), "sha256")
    counter = count()

    def pick(options: Sequence):
        digest = hashlib.blake2b(
            next(counter).to_bytes(8), key=seed, digest_size=8
        ).digest()
        return options[int.from_bytes(digest) % len(options)]

    if kind == "surname":
        return _generate_surname(value, attempt, pick)
    if kind.endswith("_name"):
        return _generate_given_name(key, attempt, kind, value, pick)
    padding = "0" * (attempt // _ATTEMPTS_PER_FORMAT)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_scramble(padding + address, pick)}.{tld}"
    if kind == "ipv4":
        range_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        octet_ranges = (
            range_by_width[len(octet)] if attempt < 3 else range(256)
            for octet in value.split(".")
        )
        return ".".join(str(pick(options)) for options in octet_ranges) + _scramble(
            padding, pick
        )
    if kind == "ipv6":
        return re.sub("[^:]", lambda _: pick("0123456789abcdef"), value + padding)
    return _generate_number(kind, value, padding, pick)


def format_surrogate(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the original mention."""
    if kind in NUMBER_KINDS:
        chars = iter(surrogate)
        formatted = re.sub(
            r"[^\W_]", lambda match: _match_digit_script(match[0], next(chars)), mention
        )
        return formatted + "".join(chars)
    if kind == "surname" and normalize_surname(mention) != mention.lower():
        surrogate += "а"
    if mention.isupper():
        return surrogate.upper()
    if kind.endswith("name"):
        return surrogate.title()
    upper_indices = {i for i, char in enumerate(mention) if char.isupper()}
    return "".join(
        char.upper() if i in upper_indices else char for i, char in enumerate(surrogate)
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def _match_digit_script(old: str, new: str) -> str:
    return chr(ord(old) - int(old) + int(new)) if old.isdecimal() else new


def _alphabet(char: str) -> Sequence[str]:
    """Return a character's possible replacements: nearby characters of the same script and case."""
    for alphabet in (
        string.digits,
        "aeiou",
        "bcdfghjklmnpqrstvwxyz",
        string.ascii_uppercase,
    ):
        if char in alphabet:
            return alphabet
    if not char.isalnum():
        return char
    char_class = (unicodedata.category(char), get_script(char))
    nearby = map(chr, range(ord(char) & ~15, (ord(char) | 15) + 1))
    candidates = [
        other
        for other in nearby
        if (unicodedata.category(other), get_script(other)) == char_class
    ]
    return [
        other for other in candidates if other.upper().lower() == other
    ] or string.ascii_lowercase


def _scramble(text: str, pick: Pick) -> str:
    return "".join(pick(_alphabet(char)) for char in text)


def _generate_number(kind: str, value: str, padding: str, pick: Pick) -> str:
    """Generate a number, keeping a card's network digit and Luhn remainder or an IBAN's country."""
    scrambled = _scramble(value + padding, pick)
    if kind == "card":
        payload = value[0] + scrambled[1:-1]
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{scrambled[4:]}'):02}{scrambled[4:]}"
    return ("0" if value[0] == "0" else pick("2345678")) + scrambled[1:]


def _generate_surname(value: str, attempt: int, pick: Pick) -> str:
    syllables, suffixes = _SURNAME_PARTS.get(
        get_script(value[0]), _SURNAME_PARTS["LATIN"]
    )

    def generate_part() -> str:
        return "".join(pick(syllables) for _ in range(2 + attempt // 2)) + pick(
            suffixes
        )

    name = "-".join(generate_part() for _ in value.split("-"))
    is_feminine_greek = name.endswith("ς") and not value.endswith("ς")
    return re.sub("ος$", "ου", name).removesuffix("ς") if is_feminine_greek else name


def _generate_given_name(
    key: bytes, attempt: int, kind: str, value: str, pick: Pick
) -> str:
    """Map known names by keyed cyclic permutation, or draw from the larger compound-name space."""
    script = get_script(value[0]) if get_script(value[0]) in _SURNAME_PARTS else "LATIN"
    gender = pick(("female_name", "male_name")) if kind == "given_name" else kind
    names = GIVEN_NAMES[gender, script]
    if value in names and not attempt:
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        return shuffled[shuffled.index(value) - 1]
    return "-".join(pick(names) for _ in range(2 + attempt // 2))
