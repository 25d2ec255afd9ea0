"""Test top-k search against brute-force pairwise scoring."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import records, rows
from tourledger.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tourledger.llm.search import BlockIndex, quantize, top_k
from tourledger.operators.frames import create_literal_df


def make_vectors(spark, pairs):
    df = create_literal_df(spark, pairs, "vec_id bigint, vector array<bigint>")
    return df.withColumns({name: lit("x") for name in ("shard", "batch", "score")})


def brute_force_top_k(vectors, k):
    results = []
    for query_id, query in sorted(vectors.items()):
        scores = {
            i: sum(a * b for a, b in zip(query, v, strict=False))
            for i, v in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_sample_results_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'"
        )
        expected = sorted(connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall())
    assert rows(nearest_embeddings(spark, sample)) == expected != []


@pytest.mark.parametrize("largest", [1, 5000, 2**30])
def test_handles_ties_negative_and_large_weights_in_small_shards(spark, largest):
    rng = random.Random(largest)
    vectors = {
        rng.randint(-(10**4), 10**4): [
            rng.randint(-largest, largest) for _ in range(dim)
        ]
        for dim in [4] * 200 + [0, 2, 6]
    }
    vectors_df = make_vectors(spark, list(vectors.items()))
    result_df = top_k(
        vectors_df, vectors_df, k=3, block_rows=4, shard_rows=50, batch_rows=70
    )
    assert rows(result_df) == brute_force_top_k(vectors, 3)


def test_prunes_blocks_with_low_upper_bound():
    vectors = np.repeat(np.eye(50), 16, axis=0) * np.arange(1, 801)[:, None]
    index = BlockIndex(vectors, block_rows=8)
    positions, _ = index.search(np.eye(50)[[7]], own=np.array([127]), k=3)
    assert positions.tolist() == [[126, 125, 124]]
    assert index.blocks_scored == 1


def test_excludes_vectors_with_null_or_non_finite_values(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [],
    ]
    embeddings_df = create_literal_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(col("embedding")))
    assert [vector for _, vector in rows(vectors_df, "vec_id", "vector")][:2] == [
        [128, -1],
        None,
    ]
    assert rows(top_k(vectors_df, vectors_df)) == [(0, 1, 5, 0), (5, 1, 0, 0)]


def test_handles_duplicate_and_null_ids_overflow_and_empty_tables(spark):
    vectors_df = make_vectors(
        spark, [(1, [2**62]), (1, [2**62]), (2, [9]), (2, [7]), (None, [1])]
    )
    assert rows(top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, 2**63 - 1),
        (2, 1, 1, 2**63 - 1),
    ]
    assert not records(top_k(vectors_df, make_vectors(spark, [])))
    assert not records(top_k(make_vectors(spark, []), vectors_df))
