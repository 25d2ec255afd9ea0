"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lead, row_number, sha1

from tests.support import edit_distance, moment, get_physical_plan, rows, values
from tourledger.operators import fuzzy, graphs, sequences
from tourledger.operators.filters import filter_by
from tourledger.operators.frames import compute_once, create_literal_df
from tourledger.operators.fuzzy import find_fuzzy_matches
from tourledger.operators.intervals import merge_sessions
from tourledger.operators.lookups import lookup_join, build_name_index


def shortest_distances(origin, edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, depth = {}, {origin}, 0
    while frontier := {target for node in frontier for target in adjacency[node]} - set(
        distances
    ):
        depth += 1
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture
def passes(monkeypatch):
    """Return a list with one entry per ``graphs.materialize`` call, to count graph passes."""
    calls, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    return calls


@pytest.mark.parametrize(
    "operator", [sequences.over_groups, sequences.over_large_groups]
)
def test_sliced_windows_match_native_window_functions(spark, configure, operator):
    configure(
        {
            sequences.HOT_GROUP_ROWS_CONF: "10",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id % 200 END AS owner",
        "if(id % 11 = 0, NULL, pmod(hash(id), 5)) AS day",
        "id",
        "if(id % 701 = 1, id, NULL) AS rare",
    )
    actual_df = operator(
        df,
        ["owner"],
        ["day", "id"],
        place=sequences.long_row_number(),
        total=sequences.running_sum(col("id")),
        first=sequences.first_value(col("id")),
        before=sequences.previous_non_null(col("rare")),
        after=sequences.next_value(col("id")),
    )
    window = Window.partitionBy("owner").orderBy("day", "id")
    native_functions = [
        row_number(),
        F.sum("id"),
        first("id"),
        expr("lag(rare) IGNORE NULLS"),
        lead("id"),
    ]
    expected_df = df.select(
        "*", *(function.over(window) for function in native_functions)
    )
    assert rows(actual_df) == rows(expected_df)
    assert "_slice" in get_physical_plan(actual_df)


def test_small_groups_use_one_shuffle_and_no_join(spark):
    df = spark.range(100).selectExpr("id % 10 AS owner", "id")
    plan = get_physical_plan(
        sequences.over_groups(df, ["owner"], ["id"], place=sequences.long_row_number())
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(60_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS name", "hash(id) AS v"
    )
    index_df = build_name_index(
        spark.range(2000).selectExpr("string(id % 1000) AS name", "id"), ["name"], "id"
    )
    totals_df = (
        lookup_join(facts_df, index_df, ["name"])
        .groupBy("name")
        .agg(F.count("id"), F.max("v"))
    )
    assert sum(row[1] for row in totals_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_compute_once_prevents_inlining_expression_into_filters(spark):
    computed_df = compute_once(
        spark.range(3), {"digest": sha1(col("id").cast("string"))}
    )
    assert (
        get_physical_plan(computed_df.filter("digest > 'a' OR digest < '1'")).count(
            "sha1"
        )
        == 1
    )


def test_filter_by_ignores_case_and_accents_and_matches_non_strings_exactly(spark):
    people = [(1, "Ovándrek"), (2, "OVANDREK"), (3, "ovandrek "), (4, None)]
    df = create_literal_df(spark, people, "id int, name string")
    assert values(filter_by(df, name=["óvandrek", None]), "id") == [1, 2]
    assert values(filter_by(df, name="ovandrek", id=[2, 3]), "id") == [2]
    assert values(filter_by(df, name=[]), "id") == []


@pytest.mark.parametrize("crowd", [0, 3, 10_000], ids=["deletions", "mixed", "thirds"])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, crowd):
    rng = random.Random(crowd)

    def make_texts():
        words = ("".join(rng.choices("aé🎸", k=rng.randrange(10))) for _ in range(250))
        return sorted(
            {(rng.randrange(2), word + rng.choice(["", " TRIO"])) for word in words}
        )

    input_texts = make_texts()
    stored_texts = make_texts()
    expected = [
        (scope, a, b, distance)
        for (scope, a), (other_scope, b) in product(input_texts, stored_texts)
        if scope == other_scope and (distance := edit_distance(a, b)) <= 2
    ]
    dfs = (
        create_literal_df(spark, side, "scope int, text string")
        for side in (input_texts, stored_texts)
    )
    assert rows(find_fuzzy_matches(*dfs, crowd=crowd)) == expected


def test_names_with_common_word_match_without_deletion_variants(spark, monkeypatch):
    rng = random.Random(7)

    def make_names(count):
        words = (
            "".join(rng.choices("abcé", k=rng.randrange(5, 8))) for _ in range(count)
        )
        return sorted({(1, f"{word} TRIO") for word in words})

    input_names = make_names(40)
    stored_names = make_names(900)
    expected = [
        (1, a, b, distance)
        for (_, a), (_, b) in product(input_names, stored_names)
        if (distance := edit_distance(a, b)) <= 2
    ]
    monkeypatch.setattr(
        fuzzy, "_meet_by_deletion", lambda *_: pytest.fail("listed deletions")
    )
    dfs = (
        create_literal_df(spark, side, "scope int, text string")
        for side in (input_names, stored_names)
    )
    assert rows(find_fuzzy_matches(*dfs)) == expected


def test_connected_components_converge_quickly_on_chain_star_and_random_edges(
    spark, passes
):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1500, 1999)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)),
        (3000, 3000),
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {}
    for node in sorted({node for node, _ in undirected_edges}):
        if node not in expected:
            expected |= dict.fromkeys(shortest_distances(node, undirected_edges), node)
    components_df = graphs.connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert len(passes) < 15


def test_shortest_paths_handle_branches_shortcuts_and_cycles(spark):
    rng = random.Random(8)
    edges = {(node, node + 1) for node in range(60)} | {
        (60, 55),
        (100, 30),
        (200, 201),
        (201, 200),
    }
    edges |= {(rng.randrange(60), rng.randrange(1, 60)) for _ in range(6)}
    origins_df = create_literal_df(spark, [(0,), (100,)], "origin bigint")
    paths_df = graphs.shortest_paths(
        create_literal_df(spark, edges, "source bigint, target bigint"), origins_df
    )
    assert rows(paths_df) == sorted(
        (origin, *path)
        for origin in (0, 100)
        for path in shortest_distances(origin, edges).items()
    )


def test_shortest_paths_converge_quickly_on_long_chain(spark, passes):
    edges_df = spark.range(500).selectExpr("id AS source", "id + 1 AS target")
    paths_df = graphs.shortest_paths(edges_df, spark.range(1).toDF("origin"))
    assert rows(paths_df) == [(0, node, node) for node in range(1, 501)]
    assert len(passes) < 25


def test_merging_partial_sessions_matches_full_sessionization(spark):
    minutes = sorted(random.Random(2).choices(range(0, 4000, 5), k=150))
    expected = []
    for minute in minutes:
        if expected and moment(minute) - expected[-1][2] <= timedelta(minutes=30):
            expected[-1] = (1, expected[-1][1], moment(minute), expected[-1][3] + 1)
        else:
            expected.append((1, moment(minute), moment(minute), 1))

    def sessionize(intervals_df):
        return merge_sessions(intervals_df, "owner", timedelta(minutes=30), ["n"])

    def make_events(offsets):
        schema = "owner int, session_start timestamp, session_end timestamp, n bigint"
        return create_literal_df(
            spark, [(1, moment(m), moment(m), 1) for m in offsets], schema
        )

    assert rows(sessionize(make_events(minutes))) == expected
    assert (
        rows(
            sessionize(
                sessionize(make_events(minutes[::2])).union(
                    sessionize(make_events(minutes[1::2]))
                )
            )
        )
        == expected
    )
