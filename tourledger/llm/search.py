"""Exact top-k inner product search with block-max pruning.

Rows are grouped into blocks by id range. Each block stores the maximum and minimum weight of each
term, which give an upper bound on the score of its rows. A query visits blocks in descending order
of upper bound, scores each using its forward index, and stops once the bound falls below its k-th
score (Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024).

Neither side is broadcast. Blocks are hash-partitioned into shards and queries into batches. Each
task searches one shard for one batch, and the per-shard results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tourledger.llm.corpus import checkpoint

_QUERY_CHUNK_SIZE = 128
_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: float = 256.0) -> Column:
    """Scale and floor each component. Return null if any component is null or not finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 64,
    shard_rows: int = 32_768,
    batch_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and a ``vector`` of integer weights, one per term. Ties go to the
    smaller id, and self-matches are excluded. Rows with a null id, vector or weight are dropped,
    and duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded.
    Scores are exact, but clamped to the bigint range. The block, shard and batch sizes limit
    per-task memory and do not affect the result.
    """
    queries = checkpoint(_deduplicate_valid_vectors(queries))
    candidates = checkpoint(_deduplicate_valid_vectors(candidates))
    num_batches = max(math.ceil(queries.count() / batch_rows), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(candidates.count() / shard_rows), math.ceil(parallelism / num_batches)
    )

    def hash_bucket(value: Column, num_buckets: int) -> Column:
        return pmod(xxhash64(value), num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    block_id = expr(f"vec_id div {block_rows}")
    query_batches = queries.withColumn("batch", hash_bucket(col("vec_id"), num_batches))
    candidate_shards = candidates.withColumn("shard", hash_bucket(block_id, num_shards))
    query_batches = query_batches.withColumn(
        "shard", explode_buckets(num_shards)
    ).groupBy("shard", "batch")
    candidate_shards = candidate_shards.withColumn(
        "batch", explode_buckets(num_batches)
    ).groupBy("shard", "batch")
    shard_results = query_batches.cogroup(candidate_shards).applyInArrow(
        lambda batch, shard: _search_shard(batch, shard, k, block_rows), _RESULT_SCHEMA
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = shard_results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


class BlockIndex:
    """A shard's rows in id-ordered blocks, each with a forward index and per-term weight bounds."""

    def __init__(self, weights: np.ndarray, block_rows: int):
        self.rows = len(weights)
        num_blocks = math.ceil(self.rows / block_rows)
        # Pad the last block by repeating its last row, which leaves its bounds unchanged.
        self.positions = np.arange(num_blocks * block_rows).reshape(
            num_blocks, block_rows
        )
        self.forward = weights[np.minimum(self.positions, self.rows - 1)]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, own: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k positions and scores, excluding its position in ``own``.

        Unfilled result slots have the sentinel position ``self.rows``.
        """
        bounds = (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        bounds = _as_long(bounds)
        scores = np.full((len(queries), k), _LONG.min)
        positions = np.full((len(queries), k), self.rows)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(bounds, axis=1).T[::-1]:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[bounds[active, next_blocks[active]] >= scores[active, -1]]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            new_scores = _as_long(
                (self.forward[blocks] @ queries[active, :, None])[:, :, 0]
            )
            can_improve = new_scores.max(axis=1) >= scores[active, -1]
            to_update = active[can_improve]
            new_scores = new_scores[can_improve]
            new_positions = self.positions[blocks[can_improve]]
            is_excluded = (new_positions >= self.rows) | (
                new_positions == own[to_update, None]
            )
            new_scores[is_excluded], new_positions[is_excluded] = _LONG.min, self.rows
            new_scores = np.hstack([scores[to_update], new_scores])
            new_positions = np.hstack([positions[to_update], new_positions])
            top_indices = np.lexsort((new_positions, ~new_scores))[:, :k]
            scores[to_update] = np.take_along_axis(new_scores, top_indices, axis=1)
            positions[to_update] = np.take_along_axis(
                new_positions, top_indices, axis=1
            )
        return positions, scores


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _LONG.min, _LONG.max)
    return scores.astype(np.int64)


def _to_weight_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    weights = np.zeros((len(lengths), lengths.max()), np.int64)
    has_weight = np.arange(lengths.max()) < lengths[:, None]
    weights[has_weight] = pc.list_flatten(table["vector"]).to_numpy()
    return weights


def _select_exact_dtype(queries: np.ndarray, weights: np.ndarray) -> type:
    """Return the fastest dtype that computes every inner product without rounding."""
    max_magnitudes = [
        np.abs(matrix.astype(float)).max(initial=1) for matrix in (queries, weights)
    ]
    score_bound = math.prod(max_magnitudes) * queries.shape[1]
    return (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(batch) and len(shard):
        shard = shard.sort_by("vec_id")
        query_ids = batch["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        self_positions = np.where(
            np.isin(query_ids, vec_ids), np.searchsorted(vec_ids, query_ids), -1
        )
        queries = _to_weight_matrix(batch)
        weights = _to_weight_matrix(shard)
        num_terms = min(queries.shape[1], weights.shape[1])
        dtype = _select_exact_dtype(queries[:, :num_terms], weights[:, :num_terms])
        index = BlockIndex(weights[:, :num_terms].astype(dtype), block_rows)
        for start in range(0, len(queries), _QUERY_CHUNK_SIZE):
            chunk = slice(start, start + _QUERY_CHUNK_SIZE)
            positions, scores = index.search(
                queries[chunk, :num_terms].astype(dtype), self_positions[chunk], k
            )
            is_filled = positions < len(vec_ids)
            result_query_ids = np.repeat(query_ids[chunk], is_filled.sum(axis=1))
            results.append(
                np.stack(
                    [result_query_ids, vec_ids[positions[is_filled]], scores[is_filled]]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
