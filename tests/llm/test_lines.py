"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    make_documents,
)
from tests.support import edit_distance, get_physical_plan, records, rows
from tourledger.llm.lines import deduplicate_lines


def apply_random_edit(rng, line):
    pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
    return (
        line[:pos] + rng.choice(["", "a", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


def is_near_duplicate(first, second, max_edits):
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    while first and second and first[-1] == second[-1]:
        first, second = first[:-1], second[:-1]
    if max_edits < 2:
        return max(len(first), len(second)) <= max_edits
    return edit_distance(first, second) <= max_edits


def brute_force_deduplicate(texts, max_edits):
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        deduped_lines = []
        for line in text.split("\n"):
            if not line or not any(
                is_near_duplicate(line, seen_line, max_edits) for seen_line in seen
            ):
                deduped_lines.append(line)
            seen += [line] if line else []
        results.append((doc_id, "\n".join(deduped_lines)))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_deduplicate_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lengths = [
        *range(1, 18),
        *([*range(30, 42), 63, 64, 65, 255, 256, 300] * (max_edits < 2)),
    ]
    lines = []
    for length in lengths:
        variants = ["".join(rng.choices("abé", k=length))]
        for _ in range(11):
            variants.append(apply_random_edit(rng, rng.choice(variants)))
        lines += rng.sample(variants, 8)
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    assert rows(
        deduplicate_lines(make_documents(spark, texts), max_edits)
    ) == brute_force_deduplicate(texts, max_edits)


def test_keeps_false_positive_candidates_and_blank_lines(spark):
    docs = make_documents(spark, ["abcd\n\n \nabcd", "abdc\n\n \nabd", "abcde"])
    result_df = deduplicate_lines(docs, report="gone")
    assert rows(result_df) == [
        (0, "abcd\n\n ", [3]),
        (1, "abdc\n\n ", [3]),
        (2, "", [0]),
    ]
    assert "Python" not in get_physical_plan(result_df)


def test_detects_single_edit_duplicate_of_very_long_line(spark):
    line = prose(0, 50_000)
    texts = [line, f"{line[:200_001]}#{line[200_001:]}", f"#{line[1:-1]}#"]
    actual = rows(
        deduplicate_lines(make_documents(spark, texts), report="gone"), "doc_id", "gone"
    )
    assert actual == [(0, []), (1, [0]), (2, [])]


def test_edge_case_rows_are_returned_unchanged(spark):
    result_df = deduplicate_lines(make_edge_case_documents(spark))
    actual = records(result_df)
    assert_extra_columns_unchanged(actual)
    assert sorted(str(row["text"]) for row in actual) == sorted(
        str(row[1]) for row in make_edge_case_rows()
    )
    assert not records(deduplicate_lines(make_edge_case_documents(spark, [])))


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(spark):
    docs = make_documents(
        spark, [(1, "first\nsecond"), (1, "first\nsecond"), (None, "first!")]
    )
    assert rows(deduplicate_lines(docs)) == [
        (None, "first!"),
        (1, "second"),
        (1, "second"),
    ]
