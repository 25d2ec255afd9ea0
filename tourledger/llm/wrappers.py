"""Wrapper induction: infer a site's template as a union-free regular expression over page tokens.

The initial wrapper matches only the first page. Each subsequent page is aligned with the current
wrapper, and each mismatch generalizes it (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001):

- a text mismatch becomes a data slot;
- a tag mismatch becomes a repeated group if the next terms repeat those just matched;
- otherwise the terms up to the next match become optional.

Each text value stays attached to the term that matched it, so a wrapper also holds the pages' data.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

from tourledger.llm.markup import END, StartTag, Token

TEXT = "#text"
GROUP = "#group"

# Alignment search limits. Beyond them, the wrapper is longer than necessary but still matches.
_MAX_GROUP_LENGTH = 4
_LOOKAHEAD = 12
# These tags are too generic to match by name alone, so their children must also be similar.
_PLAIN_CONTAINERS = frozenset("div section table tbody td tr".split())
# Runs of these tags are treated as lists even if every page has the same number of items.
_LIST_ITEMS = frozenset({"li", "p"})


class Value(NamedTuple):
    """A text value with its source page and token position."""

    page: int
    position: int
    text: str
    linked: int


@dataclass(eq=False)
class Term:
    """A node in a wrapper: an element, a text node or a group of terms."""

    tag: str
    names: tuple[str, ...] = ()
    children: list["Term"] = field(default_factory=list)
    values: list[Value] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        if self.tag == TEXT:
            texts = {value.text for value in self.values}
            body = "{text}" if len(texts) > 1 else repr(texts.pop())
        elif self.tag != GROUP:
            body = f"<{'.'.join([self.tag, *self.names])}>{body}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def infer_wrapper(pages: Iterable[Iterable[Token]]) -> Term:
    """Infer a wrapper that matches all the token streams. Pages are numbered from 0."""
    wrapper = Term(GROUP)
    for page_index, tokens in enumerate(pages):
        page_tree = _parse_tokens(tokens, page_index)
        wrapper = _merge_terms(wrapper, page_tree) if page_index else page_tree
    return wrapper


def _parse_tokens(tokens: Iterable[Token], page_index: int) -> Term:
    stack = [Term(GROUP)]
    for position, token in enumerate(tokens):
        if isinstance(token, StartTag):
            stack.append(Term(*token))
            continue
        term = (
            stack.pop()
            if token is END
            else Term(TEXT, values=[Value(page_index, position, *token)])
        )
        siblings = stack[-1].children
        if term.tag in _LIST_ITEMS and siblings and _is_similar(siblings[-1], term):
            _merge_terms(siblings[-1], term).repeated = True
        else:
            siblings.append(term)
    return stack[0]


def _same_label(first: Term, second: Term) -> bool:
    return first.tag == second.tag and first.names == second.names


def _is_similar(first: Term, second: Term) -> bool:
    if not _same_label(first, second):
        return False
    if first.tag == GROUP:
        return _is_similar(first.children[0], second.children[0])
    if first.names or first.tag not in _PLAIN_CONTAINERS:
        return True
    first_labels, second_labels = (
        {(child.tag, child.names) for child in t.children} for t in (first, second)
    )
    return first_labels == second_labels or 2 * len(first_labels & second_labels) > min(
        len(first_labels), len(second_labels)
    )


def _all_similar(first: Sequence[Term], second: Sequence[Term]) -> bool:
    return len(first) <= len(second) and all(map(_is_similar, first, second))


def _merge_terms(known: Term, incoming: Term) -> Term:
    """Generalize ``known`` in place so that it also matches everything ``incoming`` matches."""
    known.values += incoming.values
    known.optional |= incoming.optional
    known.repeated |= incoming.repeated
    if known.children or incoming.children:
        known.children = _align(deque(known.children), deque(incoming.children))
    return known


def _take(terms: deque[Term], count: int) -> list[Term]:
    return [terms.popleft() for _ in range(count)]


def _align(known: deque[Term], incoming: deque[Term]) -> list[Term]:
    aligned: list[Term] = []
    while known or incoming:
        if known and incoming:
            _wrap_matching_group(known, incoming[0])
            _wrap_matching_group(incoming, known[0])
        if known and incoming and _is_similar(known[0], incoming[0]):
            aligned.append(_merge_terms(known.popleft(), incoming.popleft()))
        elif _fold_repetition(aligned, incoming) or _fold_repetition(aligned, known):
            continue
        elif unmatched := _take_unmatched(known, incoming):
            for term in unmatched:
                term.optional = True
            aligned += unmatched
        else:
            aligned.append(_merge_terms(known.popleft(), incoming.popleft()))
    return aligned


def _wrap_matching_group(terms: deque[Term], other: Term) -> None:
    """Wrap the leading terms in a group if they match one occurrence of the group ``other``."""
    if other.tag == GROUP != terms[0].tag and _all_similar(other.children, terms):
        terms.appendleft(Term(GROUP, children=_take(terms, len(other.children))))


def _fold_repetition(aligned: list[Term], remaining: deque[Term]) -> bool:
    """Merge a suffix of ``aligned`` and a matching prefix of ``remaining`` into a repeated group.

    Return whether a repetition was found.
    """
    if not aligned or not remaining:
        return False
    _wrap_matching_group(remaining, aligned[-1])
    for size in range(1, min(_MAX_GROUP_LENGTH, len(aligned)) + 1):
        suffix = aligned[-size:]
        if size > 1 and any(term.tag == GROUP for term in suffix):
            break
        if _all_similar(suffix, remaining):
            previous, repetition = (
                terms[0] if size == 1 else Term(GROUP, children=terms)
                for terms in (suffix, _take(remaining, size))
            )
            repetition.optional, repetition.repeated = False, True
            aligned[-size:] = [_merge_terms(previous, repetition)]
            return True
    return False


def _take_unmatched(known: deque[Term], incoming: deque[Term]) -> list[Term]:
    """Pop one term from the side with extra terms, or none if the leading terms can be merged."""
    if not known or not incoming:
        return _take(known or incoming, 1)

    def find_match_offset(target: Term, terms: deque[Term]) -> int:
        lookahead = enumerate(islice(terms, _LOOKAHEAD))
        return next(
            (offset for offset, term in lookahead if _is_similar(target, term)),
            _LOOKAHEAD,
        )

    incoming_offset = find_match_offset(known[0], incoming)
    known_offset = find_match_offset(incoming[0], known)
    if incoming_offset == known_offset == _LOOKAHEAD and _same_label(
        known[0], incoming[0]
    ):
        return []
    return _take(incoming if incoming_offset < known_offset else known, 1)
