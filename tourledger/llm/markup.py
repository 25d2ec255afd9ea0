"""Lenient HTML tokenizer that yields well-nested block tags and text, even for malformed pages."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# Tags grouped by how they are handled. All others are inline, and only their text is kept.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOUNDARY_TAGS = frozenset("body head hr html".split())
_RAW_TEXT_TAGS = frozenset("script style textarea".split())
_NON_PROSE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)
_INLINE_NOISE = frozenset(
    "ad ads adsbygoogle advert advertisement hidden sponsored".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead"),
}
# Elements nested deeper than this act only as text separators.
_MAX_DEPTH = 60


class StartTag(NamedTuple):
    """A block's start tag; ``names`` holds the words in its class, id and role attributes."""

    tag: str
    names: tuple[str, ...]


class Text(NamedTuple):
    """A block's decoded text and the number of its characters inside links."""

    text: str
    linked: int


# Sentinel token that closes the innermost open block.
END = None
Token = StartTag | Text | None


def tokens(page: str) -> Iterator[Token]:
    """Tokenize a page, inserting missing end tags and ignoring unmatched ones."""
    stack: list[str] = []
    for event in _scan_html(page):
        if isinstance(event, Text):
            yield event
            continue
        tag, names, is_end_tag = event
        depth = len(stack)
        if is_end_tag and tag in (innermost := stack[: -_MAX_DEPTH - 1 : -1]):
            depth -= innermost.index(tag) + 1
        while (
            not is_end_tag
            and depth
            and stack[depth - 1] in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            depth -= 1
        yield from [END] * (min(len(stack), _MAX_DEPTH) - depth)
        del stack[depth:]
        if not is_end_tag and tag in _BLOCK_TAGS:
            stack.append(tag)
            if len(stack) <= _MAX_DEPTH:
                yield StartTag(tag, names)
    yield from [END] * min(len(stack), _MAX_DEPTH)


def _scan_html(page: str) -> Iterator[Text | tuple[str, tuple[str, ...], bool]]:
    """Yield text tokens and a ``(tag, names, is_end_tag)`` tuple for each block or boundary tag."""
    parts = []
    link_chars = 0
    in_link = False
    position = 0
    unclosed_tags: set[str] = set()
    while True:
        match = _MARKUP.search(page, position)
        if part := page[position : match.start() if match else None]:
            parts.append(_decode_entities(part))
            link_chars += len(parts[-1]) if in_link else 0
        end_slash, tag, attributes = match.groups("") if match else ("/", "html", "")
        tag = tag.lower()
        position = match.end() if match else len(page)
        names = _extract_attribute_words(attributes) if attributes else ()
        if tag in _BLOCK_TAGS or tag in _BOUNDARY_TAGS:
            if text := " ".join("".join(parts).split()):
                yield Text(text, min(link_chars, len(text)))
            parts, link_chars = [], 0
            yield tag, names, bool(end_slash)
        elif tag == "br":
            parts.append(" ")
        elif (
            not end_slash
            and _is_skipped(tag, names, attributes)
            and tag not in unclosed_tags
        ):
            if end_match := re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(
                page, position
            ):
                position = end_match.start()
            elif tag in _RAW_TEXT_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
        elif tag == "a":
            in_link = not end_slash and "href" in attributes.lower()
        if not match:
            return


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text)) if "&" in text else text
    )


def _is_skipped(tag: str, names: tuple[str, ...], attributes: str) -> bool:
    if tag in _RAW_TEXT_TAGS:
        return True
    is_noise = tag in _NON_PROSE_TAGS or not _INLINE_NOISE.isdisjoint(names)
    return is_noise and not attributes.endswith("/")


def _extract_attribute_words(attributes: str) -> tuple[str, ...]:
    """Extract class, id and role words, dropping digits so ``post-17`` matches ``post-18``."""
    words = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words += re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", value)
        elif (
            name == "hidden"
            or name == "style"
            and _INVISIBLE_STYLE.search(value.lower())
        ):
            words.append("hidden")
    return tuple(sorted({word.lower() for word in words}))
