"""Tests for SimHash grouping against reference implementations of fingerprints and edges."""

import random
import re

import pytest
import xxhash

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    prose,
    make_documents,
)
from tests.support import records, rows
from tourledger.llm.queries import near_duplicate_groups
from tourledger.llm.simhash import (
    choose_optimal_segments,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    assign_simhash_groups,
    split_into_segments,
)
from tourledger.operators.frames import create_literal_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \v",
        "One",
        "A b\tC",
        "É x y\x1cz w v",
        "a b c d e",
        "x " * 70_000 + "y",
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text and text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("segments", "distance", "cell_size"), [(2, 4, 512), (3, 4, 8), (4, 6, 20)]
)
def test_components_match_all_pairs_search_for_each_segment_layout(
    spark, segments, distance, cell_size
):
    rng = random.Random(segments)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for centre in [0, *(rng.getrandbits(64) for _ in range(5))]:
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 3))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_literal_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges_df = find_hamming_edges(
        fingerprints_df, split_into_segments(segments, distance), distance, cell_size
    )
    expected = find_near_duplicate_pairs({fp: fp for fp in fingerprints}, distance)
    assert reference_connected_components(
        fingerprints, rows(edges_df)
    ) == reference_connected_components(fingerprints, expected)


def test_larger_corpus_uses_longer_segments():
    assert [len(choose_optimal_segments(size, 4)) for size in (10**5, 10**10)] == [3, 2]


def test_sample_groups_match_brute_force(spark, sample):
    docs = rows(spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    ]
    assert rows(near_duplicate_groups(spark, sample)) == expected


def test_assigns_group_to_every_edge_case_row(spark):
    actual = rows(
        assign_simhash_groups(make_edge_case_documents(spark)), "doc_id", "component_id"
    )
    assert actual == [
        (None, None),
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (5, 5),
        (6, 5),
        (7, 5),
        (8, 8),
    ]
    assert not records(drop_near_duplicates(make_edge_case_documents(spark, [])))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    deduplicated = records(drop_near_duplicates(make_edge_case_documents(spark)))
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [0, 1, 2, 2, 5, 8]
    assert_extra_columns_unchanged(deduplicated)
    text = prose(7, 3000)
    duplicates_df = make_documents(
        spark, [(9, text), (4, f"{text} end"), (None, text.upper())]
    )
    assert rows(drop_near_duplicates(duplicates_df), "doc_id") == [(4,)]
