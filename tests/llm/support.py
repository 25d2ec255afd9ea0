"""Synthetic text and edge-case rows for testing the corpus operators."""

import random

from tourledger.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "match",
    "version",
    "key_doc_id",
    "place",
    "removed",
    "mix",
    "rate",
    "probe",
    "a.b",
)


def prose(
    seed,
    num_words,
    syllables=("ta", "ren", "mo", "is", "lu", "der", "ka", "ve", "on", "shi"),
):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from texts numbered from 0."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    return create_literal_df(spark, pairs, "doc_id bigint, text string")


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and very long text, and duplicate rows/ids."""
    rows = [
        (1, prose(1, 40), "aa", "web"),
        (1, prose(1, 40), "aa", "web"),
        (2, prose(2, 40), None, "web"),
        (2, prose(3, 40), "aa", None),
        (None, prose(4, 40), "aa", "books"),
        (5, None, "aa", "books"),
        (6, "", "aa", "web"),
        (7, " \n\t\n", None, None),
        (8, prose(5, 60_000), "aa", "books"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def make_edge_case_documents(spark, rows=None):
    """Create a documents DataFrame with extra columns chosen to trigger name collisions.

    ``rows`` defaults to ``make_edge_case_rows()``.
    """
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    data = [
        (*row, *CONFLICTING_COLUMNS)
        for row in (make_edge_case_rows() if rows is None else rows)
    ]
    return create_literal_df(spark, data, DOCUMENTS_SCHEMA + extra_schema)


def assert_extra_columns_unchanged(actual):
    """Assert that each row dict preserves the extra columns from ``make_edge_case_documents``."""
    assert actual and all(
        row[name] == name for row in actual for name in CONFLICTING_COLUMNS
    )
