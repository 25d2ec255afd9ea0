"""PII detection in text: contact details, account numbers and person names."""

import ipaddress
import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# Common given names, by kind and script.
GIVEN_NAMES = {
    ("female_name", "LATIN"): (
        "alice anna barbara camille carmen claire elena elizabeth emily emma greta hannah helen "
        "ingrid isabel jane jennifer jessica julia karen laura linda lisa lucia margaret maria "
        "marie mary monika nicole olivia patricia sarah sofia sophie susan"
    ).split(),
    ("male_name", "LATIN"): (
        "andrew antonio bob carlos charles daniel david diego edward george hans henry jacques "
        "james javier john joseph juan klaus louis luis matthew michael miguel pablo paul peter "
        "pierre richard robert stefan steven thomas william wolfgang"
    ).split(),
    (
        "female_name",
        "CYRILLIC",
    ): "анна екатерина елена ирина мария наталья ольга светлана".split(),
    (
        "male_name",
        "CYRILLIC",
    ): "александр алексей андрей дмитрий иван михаил павел сергей".split(),
    ("female_name", "GREEK"): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    (
        "male_name",
        "GREEK",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος χρήστος".split(),
}
# Honorifics, keyed by the kind of given name that follows them.
_TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Mlle Señora Señorita Sra Госпожа Κυρία".split(),
    "male_name": "Mr Sir Herr Monsieur Señor Sr Господин Κύριος".split(),
    "given_name": "Dr Prof Mx".split(),
}
COMMON_NAMES = {
    name: kind for (kind, _), names in GIVEN_NAMES.items() for name in names
}
_KIND_BY_TITLE = {
    title.lower(): kind for kind, titles in _TITLES.items() for title in titles
}

_CAPITAL = "A-ZÀ-ÖØ-ÞĀ-ŽΆ-ΫЀ-Я"
_CAPITALIZED = re.compile(
    rf"[{_CAPITAL}](?<!\w.)[^\W\d_]*+(?:['’-][{_CAPITAL}][^\W\d_]++)*+(?!\w)"
)
_NAME_GAP = re.compile(
    rf" (?:[{_CAPITAL}]\. )*(?:(?:van|von|de|der|del|la|di) ){{0,2}}"
)
_TITLE_GAP = re.compile(rf"\.? (?:[{_CAPITAL}]\. )*")
_FEMININE_SURNAME = re.compile("(?<=ов|ев|ёв|ин)а$")

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL = re.compile(r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@[\w-]++(?:\.[\w-]++)+)")
# Listed in order of precedence. Each pattern's capture group is the span to replace.
_NUMBERS = (
    ("ipv4", rf"(?<!\w)(?<!\d\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)"),
    ("ipv6", r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ("card", r"(?<![\w+])(?<!\d\.)(\d{13,19})(?!\w)"),
    ("card", r"(?<![\w+-])(\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))(?!\w)"),
    ("national_id", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])"),
    (
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
    ),
    (
        "phone",
        r"(?<![\w+])\+(?:\d{1,3}[ .-]|[17]|\d\d)((?:[ .-]?\(?\d\)?){6,12}\d)(?!\w)",
    ),
)
_NUMBER_PATTERNS = [(kind, re.compile(pattern)) for kind, pattern in _NUMBERS]
_DIGIT_OR_AT = re.compile(r"[\d@]")
# Entity kinds whose separators are stripped during normalization.
NUMBER_KINDS = frozenset({"card", "iban", "national_id", "phone"})


class Mention(NamedTuple):
    """A text span with the kind and normalized value of the entity it refers to."""

    start: int
    end: int
    kind: str
    value: str


def build_name_kind_map(
    female: Iterable[str] = (), male: Iterable[str] = ()
) -> dict[str, str]:
    """Map built-in and custom given names to kinds. Custom names in both lists are ungendered."""
    female_names, male_names = (
        {name.lower() for name in names} for names in (female, male)
    )
    names_by_kind = (
        ("female_name", female_names),
        ("male_name", male_names),
        ("given_name", female_names & male_names),
    )
    return {
        name: kind for kind, names in names_by_kind for name in names
    } | COMMON_NAMES


def find_mentions(text: str, known: Mapping[str, str] = COMMON_NAMES) -> list[Mention]:
    """Return all mentions in order, without overlaps. ``known`` is from ``build_name_kind_map``."""
    mentions, offset, masked_lines = [], 0, []
    for line in text.split("\n"):
        if _DIGIT_OR_AT.search(line):
            for kind, pattern in [("email", _EMAIL)] * ("@" in line) + _NUMBER_PATTERNS:
                line = _extract_and_mask(line, offset, kind, pattern, mentions)
        masked_lines.append(line)
        offset += len(line) + 1
    return sorted([*mentions, *_find_name_mentions("\n".join(masked_lines), known)])


def get_script(char: str) -> str:
    """Return the Unicode script of a letter, such as ``LATIN`` or ``CYRILLIC``."""
    return unicodedata.name(char, "LATIN").split()[0]


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def normalize_surname(surname: str) -> str:
    """Lowercase a surname and strip any feminine suffix so that its gendered forms match."""
    return _FEMININE_SURNAME.sub("", surname.lower())


def _extract_and_mask(
    line: str, offset: int, kind: str, pattern: re.Pattern, mentions: list[Mention]
) -> str:
    """Append valid matches to ``mentions`` and mask them so later patterns cannot match them."""

    def record_and_mask(match: re.Match) -> str:
        if not (value := _normalize_entity(kind, match[1])):
            return match[0]
        mentions.append(
            Mention(offset + match.start(1), offset + match.end(1), kind, value)
        )
        return "\0" * len(match[0])

    return pattern.sub(record_and_mask, line)


def _normalize_entity(kind: str, raw_value: str) -> str | None:
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(raw_value)
        except ValueError:
            return None
    if kind not in NUMBER_KINDS:
        return raw_value.lower()
    value = "".join(
        str(unicodedata.digit(char, char)) for char in raw_value if char.isalnum()
    )
    return None if kind == "iban" and iban_remainder(value) != 1 else value


def _find_name_mentions(text: str, known: Mapping[str, str]) -> Iterator[Mention]:
    """Yield every occurrence of a known given name or a name inferred from context."""
    capitalized = set(map(str.lower, _CAPITALIZED.findall(text)))
    if not any(word in known or word in _KIND_BY_TITLE for word in capitalized):
        return
    words = [
        word
        for word in _CAPITALIZED.finditer(text)
        if word[0][0].isupper() and word[0][1:]
    ]
    inferred_kinds = _infer_names_from_context(text, words, known)
    for word in words:
        lowercased = word[0].lower()
        if inferred_kinds.get(surname := normalize_surname(lowercased)) == "surname":
            yield Mention(*word.span(), "surname", surname)
        elif kind := known.get(lowercased) or inferred_kinds.get(lowercased):
            yield Mention(*word.span(), kind, lowercased)


def _infer_names_from_context(
    text: str, words: list[re.Match], known: Mapping[str, str]
) -> dict[str, str]:
    """Classify the words that follow a title or known given name, taking the last as a surname."""
    kinds: dict[str, str] = {}
    for index, first_word in enumerate(words):
        title_kind = _KIND_BY_TITLE.get(first_word[0].lower())
        if not (kind := title_kind or known.get(first_word[0].lower())):
            continue
        name_parts = []
        end = first_word.end()
        separator = _TITLE_GAP if title_kind else _NAME_GAP
        for word in words[index + 1 : index + 3]:
            if word[0].lower() in _KIND_BY_TITLE or not separator.fullmatch(
                text, end, word.start()
            ):
                break
            name_parts.append(word[0].lower())
            end, separator = word.end(), _NAME_GAP
        if name_parts and name_parts[-1] not in known:
            kinds[normalize_surname(name_parts[-1])] = "surname"
        for part in name_parts[:-1]:
            kinds.setdefault(part, kind)
    return kinds
