"""Test the pipeline on a synthetic corpus with one injected case per stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import records
from tourledger.llm.corpus import checkpoint
from tourledger.operators.frames import create_literal_df


def write_tables(spark, data_dir, documents, labels=(), items=()):
    make_edge_case_documents(spark, documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    for name, data, schema in [
        ("labels", labels, "doc_id bigint, quality int"),
        ("benchmark", items, "item_id bigint, text string"),
    ]:
        create_literal_df(spark, data, schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = prose(999, 30)
    clean = {n: f"{prose(n, 30 + 40 * n)}.\n{prose(100 + n, 30)}." for n in range(40)}
    low_quality = {
        n: prose(n, 40 * n - 1500).upper().replace(" ", "!! ") for n in range(40, 70)
    }
    injected = {
        70: clean[3],
        71: f"{prose(71, 80)}.\n{prose(104, 30)}!",
        72: clean[39].replace("\n", " "),
        73: f"{prose(73, 200)} {benchmark_text} {prose(74, 200)}.",
    }
    texts = clean | low_quality | injected
    documents = [(n, text, None, "ab"[n % 2], len(text)) for n, text in texts.items()]
    labels = [(n, int(n in clean)) for n in range(65)]
    data_dir = write_tables(spark, tmp_path, documents, labels, [(1, benchmark_text)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
        assert docs.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        results.append(records(docs))
    ids = [set(texts), *({row["doc_id"] for row in result} for result in results)]
    assert [ids[i] - ids[i + 1] for i in range(4)] == [
        set(low_quality),
        {70},
        {72},
        {73},
    ]
    assert {row["doc_id"]: row["text"] for row in results[3]} == clean | {
        71: f"{prose(71, 80)}."
    }
    assert all(row["n_chars"] == len(row["text"]) for row in results[3])
    copy_counts = Counter(row["doc_id"] for row in results[4])
    assert {(n % 2, copy_counts[n]) for n in ids[4]} == {(0, 0), (0, 1), (1, 1), (1, 2)}


def test_handles_edge_case_rows(spark, tmp_path):
    actual = records(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, make_edge_case_rows()))
    )
    assert Counter(row["doc_id"] for row in actual if row["source"] != "books") == {
        1: 3,
        2: 6,
    }
    assert_extra_columns_unchanged(actual)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not records(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])))
