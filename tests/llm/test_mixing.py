"""Test sampling rates and source mixing against hand-computed targets."""

from collections import Counter

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_unchanged,
    make_edge_case_documents,
)
from tests.support import records, rows
from tourledger.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    mix_sources,
    compute_sampling_rates,
)
from tourledger.llm.queries import SOURCE_WEIGHTS, source_mix
from tourledger.operators.frames import create_literal_df


def make_corpus(spark, doc_counts):
    """Create a corpus with the given number of two-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    data = [
        (doc_id, "a b\vc", None, source, 5) for doc_id, source in enumerate(sources)
    ]
    return create_literal_df(spark, data, DOCUMENTS_SCHEMA)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = make_corpus(spark, {"Z": 360, "a": 90, "é": 10, None: 140})
    rates = compute_sampling_rates(docs, cyclic_weights([1, 2, 3]), max_repeats=2.5)
    assert rows(rates, "source", "weight", "source_size", "target") == [
        (None, 1, 280, 350),
        ("Z", 1, 720, 350),
        ("a", 2, 180, 450),
        ("é", 3, 20, 50),
    ]


def test_budget_above_total_capacity_saturates_weighted_sources(spark):
    docs = make_corpus(spark, {"a": 5, None: 5, "unlisted": 5})
    rates = compute_sampling_rates(
        docs, fixed_weights({"a": 1.0, None: 9.0}), budget=10
    )
    assert rows(rates, "source", "rate") == [(None, 3), ("a", 3), ("unlisted", 0)]


def test_sampling_meets_targets_regardless_of_partitioning(spark):
    docs = make_corpus(spark, {"a": 6000, "b": 2000})
    rates = compute_sampling_rates(docs, fixed_weights({"a": 3, "b": 5}))
    mixed_rows = rows(mix_sources(docs, rates), "doc_id", "source")
    assert mixed_rows == rows(
        mix_sources(docs.repartition(5), rates), "doc_id", "source"
    )
    assert Counter(source for _, source in mixed_rows) == pytest.approx(
        {"a": 3000, "b": 5000}, rel=0.04
    )
    assert {(row[1], count) for row, count in Counter(mixed_rows).items()} == {
        ("a", 1),
        ("b", 2),
        ("b", 3),
    }


def test_report_matches_emitted_word_counts(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    word_counts = Counter()
    for doc_id, text in rows(
        mix_sources(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS)),
        "doc_id",
        "text",
    ):
        word_counts[doc_id] += len(text.encode().split())
    report = rows(source_mix(spark, sample), "doc_id", "taken")
    assert report == [
        (doc_id, word_counts[doc_id]) for (doc_id,) in rows(docs, "doc_id")
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    mixed_rows = records(
        mix_sources(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS))
    )
    copy_counts = Counter(
        row["doc_id"] for row in mixed_rows if row["source"] != "books"
    )
    assert copy_counts == {1: 6, 2: 6, 6: 3, 7: 3}
    assert_extra_columns_unchanged(mixed_rows)
    for rows_without_text in ([], [(1, None, None, "web", None)]):
        docs = make_edge_case_documents(spark, rows_without_text)
        assert not records(
            mix_sources(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS))
        )
