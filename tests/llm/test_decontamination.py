"""Test containment search against a brute-force comparison of all item-document pairs."""

import random
import re
import sys

import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    prose,
    make_documents,
)
from tests.support import records, rows
from tourledger.llm.decontamination import (
    _tokenize,
    decontaminate,
    find_contamination,
    mark_contamination,
)


def make_benchmark_items(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def shingles(text, width):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_find_contamination_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    items = [
        prose(size, size) for size in (2, 4, 5, 6, 9, 14, 20, 21, 36, 37, 54, 130, 300)
    ]
    texts = []
    for seed in range(160):
        words = rng.choice(items).split()
        del words[len(words) - rng.randint(0, len(words) // 3) :]
        for _ in range(rng.randint(0, 2)):
            words.insert(rng.randrange(len(words)), prose(seed, rng.choice([1, 500])))
        texts.append(
            f"{prose(-seed, 300)}\n{', '.join(words).upper()}. {prose(seed, 50)}"
        )

    expected = []
    for doc_id, text in enumerate(texts):
        doc_shingles = {width: shingles(text, width) for width in (2, 4, 5)}
        for item_id, item in enumerate(items):
            item_shingles = shingles(item, width := min(5, len(item.split())))
            if (
                containment := len(item_shingles & doc_shingles[width])
                / len(item_shingles)
            ) >= threshold:
                expected.append((doc_id, item_id, containment))
    result_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark_items(spark, items),
        threshold=threshold,
    )
    assert rows(result_df, "doc_id", "item_id", "containment") == expected != []


def test_signature_probe_and_verification_udfs_each_run_once(spark, written_plans):
    mark_contamination(
        make_edge_case_documents(spark), make_benchmark_items(spark, [prose(1, 20)])
    )
    assert [plan.count("ArrowEvalPython") for plan in written_plans] == [1, 1, 1]


def test_handles_edge_case_documents_and_items(spark):
    tail_excerpt = " ".join(prose(5, 60_000).split()[-30:-10])
    edge_case_items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, prose(1, 20)),
        (4, prose(1, 20)),
    ]
    items = make_benchmark_items(
        spark,
        [*edge_case_items, (5, prose(1, 30)), (None, tail_excerpt), (7, prose(4, 9))],
    )
    marked_df = mark_contamination(make_edge_case_documents(spark), items)
    assert rows(
        marked_df.filter("contaminated"), "doc_id", "items_found", "item_id"
    ) == [
        (None, 1, 7),
        (1, 2, 4),
        (1, 2, 4),
        (8, 1, None),
    ]
    clean_rows = records(decontaminate(make_edge_case_documents(spark), items))
    assert sorted(row["doc_id"] for row in clean_rows) == [2, 2, 5, 6, 7]
    assert_extra_columns_unchanged(clean_rows)


@pytest.mark.parametrize("characters", [128, sys.maxunicode + 1])
def test_tokenizer_matches_regex_for_every_character(characters):
    text = "a".join(map(chr, range(characters)))
    assert _tokenize(text) == [
        word.encode() for word in re.findall(r"\w+", text.casefold())
    ]


def test_handles_non_latin_scripts_and_invalid_utf8(spark):
    # The last two texts are intentionally invalid UTF-8.
    texts = ["«GRÜSSE»—ИЗ\N{NO-BREAK SPACE}東京。", "grüße из 東京都"]
    texts = [
        *map(str.encode, texts),
        "grüße из 東京".encode().replace(b" ", b"\xff"),
        b"\xe6\x9d",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text binary")
    docs = docs.selectExpr("doc_id", "CAST(text AS string) AS text")
    result_df = find_contamination(docs, make_benchmark_items(spark, ["Grüße из 東京"]))
    assert rows(result_df, "doc_id", "containment") == [(0, 1.0), (2, 1.0)]


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            make_edge_case_documents(spark), make_benchmark_items(spark, [])
        ).count()
        == 9
    )
    assert not records(
        mark_contamination(
            make_edge_case_documents(spark, []), make_benchmark_items(spark, ["a b"])
        )
    )
