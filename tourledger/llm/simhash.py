"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance have a much smaller distance in at least one segment
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each
segment has a hash table. Every non-empty bucket probes the buckets in a small Hamming ball around
it, and candidate pairs are verified on the full fingerprint, so there are no false negatives.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, skewed
buckets are split into cells of bounded size, and each task emits only a spanning forest of the
edges it finds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tourledger.llm.corpus import (
    checkpoint,
    document_key,
    exclude_documents,
    alias_columns,
    keep_documents,
    rowwise_arrow_udf,
)
from tourledger.operators.graphs import connected_components
from tourledger.operators.lookups import lookup_join

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 14
_EDGE_BATCH_SIZE = 1 << 19
# Cell pairs with at most this many comparisons are prefiltered in SQL before being sent to Python.
_SMALL_PAIR_COUNT = 64
# Shuffling one probe costs about as much as comparing this many fingerprints.
_PROBE_COST = 20
_BUCKET_KEY = ["segment", "value"]


@dataclass(frozen=True)
class Segment:
    """A contiguous range of fingerprint bits and its Hamming search radius."""

    start: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip up to ``radius`` of the segment's bits."""
        return [
            sum(1 << bit for bit in bits)
            for num_flips in range(self.radius + 1)
            for bits in combinations(range(self.width), num_flips)
        ]


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split the bits so that any pair within ``max_distance`` is within some segment's radius."""
    num_segments = min(num_segments, max_distance + 1)
    offsets = [_BITS * i // num_segments for i in range(num_segments + 1)]
    return [
        Segment(
            offsets[i], offsets[i + 1] - offsets[i], (max_distance - i) // num_segments
        )
        for i in range(num_segments)
    ]


def choose_optimal_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Return the segment layout with the lowest estimated cost.

    Fewer segments require more probes, while more segments cause more collisions.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(segment.width, num_flips)
            * (_PROBE_COST + num_fingerprints / 2**segment.width)
            for segment in segments
            for num_flips in range(segment.radius + 1)
        )

    segment_counts = range(2, max(max_distance // 2 + 1, 2) + 1)
    return min(
        (split_into_segments(count, max_distance) for count in segment_counts),
        key=estimate_cost,
    )


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Compute a UTF-8 text's SimHash: the bitwise majority of its word shingles' XXH64 hashes."""
    words = (text or b"").lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def assign_simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, cell_size: int = 512
) -> DataFrame:
    """Return each row's ``document_key``, ``fingerprint`` and ``component_id``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a
    shingle forms a single shingle. Null or blank text has fingerprint 0 and is matched like any
    other. Duplicate rows are preserved. ``component_id`` is the smallest non-null id in the
    connected component, or null if all its ids are null; ``root`` always identifies the group.
    """
    fingerprint_udf = rowwise_arrow_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = checkpoint(
        docs.select(
            *alias_columns(document_key()),
            fingerprint_udf(col("text").cast("binary")).alias("fingerprint"),
        )
    )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    segments = choose_optimal_segments(distinct.count(), max_distance)
    roots = connected_components(
        find_hamming_edges(distinct, segments, max_distance, cell_size)
    )

    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(
        fingerprints,
        lookup_join(with_roots.drop("doc_id"), component_ids, ["root"]),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``assign_simhash_groups`` group, by lowest id with nulls last."""
    groups = checkpoint(assign_simhash_groups(docs, shingle_words, max_distance))
    sort_key = struct(isnull("doc_id").alias("unnumbered"), "doc_id", "version")
    ranked = lookup_join(
        groups, groups.groupBy("root").agg(F.min(sort_key).alias("best")), ["root"]
    )
    keep_flags = ranked.groupBy("doc_id", "version").agg(
        bool_or(sort_key == col("best")).alias("stays"), F.count("*").alias("repeats")
    )
    duplicate_keys = checkpoint(keep_flags.filter("NOT stays OR repeats > 1"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    exact_duplicate_keys = duplicate_keys.filter("stays")
    if exact_duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        keep_documents(docs, exact_duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def find_hamming_edges(
    fingerprints: DataFrame, segments: list[Segment], max_distance: int, cell_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that preserve the near-duplicate components."""
    entries = _build_segment_index(fingerprints, segments)
    part_counts = entries.groupBy(*_BUCKET_KEY).agg(
        ceil(F.count("*") / cell_size).alias("parts")
    )
    skewed_buckets = checkpoint(part_counts.filter("parts > 1"))
    num_parts = coalesce("parts", lit(1))
    cells = checkpoint(
        lookup_join(entries, skewed_buckets, _BUCKET_KEY)
        .groupBy(*_BUCKET_KEY, pmod(xxhash64("fingerprint"), num_parts).alias("part"))
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )

    flip_masks = array(
        *(lit(segment.ball()).cast("array<bigint>") for segment in segments)
    )
    probes = cells.withColumn("flips", explode(get(flip_masks, "segment")))
    # Only the higher cell of each pair probes the other, which halves the work.
    probes = probes.filter("(value ^ flips) <= value").selectExpr(
        "segment",
        "value ^ flips AS value",
        "if(flips = 0, part, NULL) AS own",
        "members AS probes",
    )
    target_part = explode(sequence(lit(0), coalesce("own", num_parts - 1)))
    replicated_probes = lookup_join(probes, skewed_buckets, _BUCKET_KEY).select(
        *_BUCKET_KEY, "probes", target_part.alias("part")
    )
    cell_pairs = replicated_probes.join(cells, [*_BUCKET_KEY, "part"]).select(
        "probes", "members"
    )

    within_distance = f"bit_count(probe ^ member) BETWEEN 1 AND {max_distance}"
    has_edge = f"exists(probes, probe -> exists(members, member -> {within_distance}))"
    candidates = cell_pairs.filter(
        f"size(probes) * size(members) > {_SMALL_PAIR_COUNT} OR {has_edge}"
    )
    # A retried task may emit a different spanning forest, so checkpoint before any shuffle.
    return checkpoint(
        candidates.mapInArrow(
            partial(_verify_candidates, max_distance), "node long, root long"
        )
    )


def _build_segment_index(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return one row per ``fingerprint`` and ``segment``, with the segment's bits as ``value``."""

    def extract_bits(segment: Segment) -> Column:
        left_aligned = shiftleft("fingerprint", _BITS - segment.start - segment.width)
        return shiftrightunsigned(left_aligned, _BITS - segment.width)

    return fingerprints.select(
        "fingerprint",
        posexplode(array(*map(extract_bits, segments))).alias(*_BUCKET_KEY),
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check full Hamming distances for each cell pair and yield spanning forests of the matches."""
    edges, buffer_size = [], 0
    for batch in batches:
        for cell_pair in zip(batch["probes"], batch["members"], strict=True):
            probes, members = (cell.values.to_numpy() for cell in cell_pair)
            distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
            rows, columns = np.nonzero(distances <= max_distance)
            edges.append(np.stack([probes[rows], members[columns]]))
            buffer_size += len(rows) + _SMALL_PAIR_COUNT
            if buffer_size >= _EDGE_BATCH_SIZE:
                yield _spanning_forest(np.hstack(edges))
                edges, buffer_size = [], 0
    if edges:
        yield _spanning_forest(np.hstack(edges))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
