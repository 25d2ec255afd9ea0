"""Detect benchmark contamination in documents using size-partitioned MinHash containment.

A document contains an item if it has a large enough fraction of the item's word shingles. Each of
the item's smallest shingle hashes appears in the document with probability equal to that fraction,
regardless of document length (Broder, "On the Resemblance and Containment of Documents", 1997).

Items are partitioned by shingle count, and each partition's signature length is tuned to its upper
bound, as in Zhu et al., "LSH Ensemble", 2016. Here the length exceeds the number of shingles that
may be missing for a contained item, so there are no false negatives. Candidates are then verified
against the exact shingles.

The corpus is scanned once and not shuffled: a fixed-size Bloom filter keeps only documents that
may contain a signature hash, and all joins run on that subset.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tourledger.llm.corpus import (
    with_lookup_columns,
    checkpoint,
    document_key,
    exclude_documents,
    alias_columns,
    rowwise_arrow_udf,
    sanitize_text,
)
from tourledger.operators.lookups import lookup_join

# Word separators. ASCII ones become spaces via a translation table, much faster than a regex.
_ASCII_SEPARATORS = re.sub(rb"\w", b"", bytes(range(128)))
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A candidate must match at least this many signature hashes, provided the item has that many.
_MIN_MATCHING_HASHES = 3
# The Bloom filter takes 16 MB: 2**21 64-bit words. Each hash sets three bits in a single word.
_FILTER_WORD_BITS = 21
_FILTER_SHIFTS = (20, 26, 32)


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each (``doc_id``, ``version``, ``item_id``) whose ``containment`` meets the threshold.

    ``items_df`` has ``item_id`` and ``text`` columns. Containment is the fraction of the item's
    distinct shingles that occur anywhere in the document. Words are runs of letters and digits;
    case and separators are ignored. An item shorter than one shingle matches if all its words occur
    consecutively. Null texts and texts without words never match, null ids are treated as ordinary
    ids, and duplicate rows count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items_df = checkpoint(_build_item_signatures(items_df, shingle_words, threshold))
    index_df = items_df.select(
        "item", "needed", "least_size", explode("signature").alias("hash")
    )
    widths = sorted(row.width for row in items_df.select("width").distinct().collect())
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index_df)
    )

    probe_udf = _nondeterministic_udf(
        partial(_probe_bloom_filter, bloom_filter, widths),
        "struct<size: bigint, hits: array<bigint>>",
    )
    probed_df = docs_df.select(
        *alias_columns(document_key()),
        "text",
        probe_udf(sanitize_text()).alias("probe"),
    )
    prefiltered_df = checkpoint(probed_df.filter(size("probe.hits") > 0).distinct())

    key_cols = list(document_key())
    hits_df = prefiltered_df.select(
        *key_cols, "probe.size", explode("probe.hits").alias("hash")
    )
    matched_df = hits_df.join(index_df, "hash").filter("size >= least_size")
    candidates_df = (
        matched_df.groupBy(*key_cols, "item", "needed")
        .count()
        .filter("count >= needed")
    )

    pairs_df = lookup_join(
        candidates_df, items_df.select("item", "item_text"), ["item"], "inner"
    )
    pairs_df = lookup_join(pairs_df, prefiltered_df.drop("probe"), key_cols, "inner")
    containment_udf = _nondeterministic_udf(
        partial(containment, shingle_words=shingle_words), "double"
    )
    scored_df = pairs_df.select(
        *key_cols,
        "item.item_id",
        containment_udf("item_text", sanitize_text()).alias("containment"),
    )
    return scored_df.filter(col("containment") >= threshold)


def mark_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Annotate every row with its ``find_contamination`` results.

    Adds a ``contaminated`` flag, an ``items_found`` count, and the ``item_id`` and ``containment``
    of the best match (ties go to the lowest id; null if there is no match).
    """
    matches_df = find_contamination(docs_df, items_df, shingle_words, threshold)
    best_match = F.min(
        struct((-col("containment")).alias("rank"), "item_id", "containment")
    )
    summary_df = matches_df.groupBy(*document_key()).agg(
        F.count("*").alias("items"), best_match.alias("best")
    )

    def build_contamination_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "items_found": coalesce(match["items"], lit(0)),
            "item_id": match["best"]["item_id"],
            "containment": match["best"]["containment"],
        }

    return with_lookup_columns(
        docs_df, checkpoint(summary_df), document_key(), build_contamination_columns
    )


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a benchmark item."""
    matches_df = find_contamination(docs_df, items_df, shingle_words, threshold)
    return exclude_documents(
        docs_df, checkpoint(matches_df.select(*document_key()).distinct())
    )


def containment(item: str, text: str, shingle_words: int) -> float:
    """Return the exact fraction of the item's distinct shingles that occur in ``text``.

    The item must contain at least one word.
    """
    item_words = _tokenize(item)
    width = min(shingle_words, len(item_words))
    item_shingles = set(_shingles(item_words, width))
    return len(item_shingles.intersection(_shingles(_tokenize(text), width))) / len(
        item_shingles
    )


def _tokenize(text: str) -> list[bytes]:
    """Split text into case-folded, UTF-8 encoded tokens of letters, digits and underscores."""
    normalized = text.casefold()
    if not normalized.isascii():
        normalized = _NON_ASCII_SEPARATOR.sub(" ", normalized)
    return normalized.encode().translate(_SEPARATORS_TO_SPACES).split()


def _shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(width)), strict=False)


def _shingle_hashes(words: list[bytes], widths: Sequence[int]) -> np.ndarray:
    """Hash every word shingle whose length is in ``widths``."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    rolling_hashes = word_hashes
    hash_arrays = [word_hashes[:0]]
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            hash_arrays.append(rolling_hashes)
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[width:]
    return np.concatenate(hash_arrays)


def _sorted_shingle_hashes(shingle_words: int, text: str) -> tuple[int, np.ndarray]:
    words = _tokenize(text)
    width = min(shingle_words, len(words))
    return width, np.unique(_shingle_hashes(words, [width]).view(np.int64))


def _nondeterministic_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Build a nondeterministic ``rowwise_arrow_udf`` so Spark won't re-evaluate it in filters."""
    return rowwise_arrow_udf(func, return_type).asNondeterministic()


def _build_item_signatures(
    items_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each item's MinHash ``signature`` and its candidate thresholds.

    A candidate document must match ``needed`` hashes and have at least ``least_size`` shingles.
    """
    sorted_hashes_udf = _nondeterministic_udf(
        partial(_sorted_shingle_hashes, shingle_words),
        "struct<width: int, hashes: array<bigint>>",
    )
    item_key = struct("item_id", xxhash64("text").alias("version"))
    distinct_df = items_df.select(
        item_key.alias("item"), sanitize_text().alias("item_text")
    ).distinct()
    hashed_df = distinct_df.withColumn(
        "shingles", sorted_hashes_udf("item_text")
    ).filter("shingles.width > 0")

    def get_max_missing(count: Column) -> Column:
        return floor(count * (1 - threshold) + 1e-6).cast("int")

    num_shingles = size("shingles.hashes")
    size_upper_bound = F.pow(2.0, ceil(log2(num_shingles)))
    signature = F.slice(
        "shingles.hashes", 1, get_max_missing(size_upper_bound) + _MIN_MATCHING_HASHES
    )
    return hashed_df.select(
        "item",
        "item_text",
        "shingles.width",
        signature.alias("signature"),
        (size(signature) - get_max_missing(num_shingles)).alias("needed"),
        (num_shingles - get_max_missing(num_shingles)).alias("least_size"),
    )


def _build_bloom_filter(index_df: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter over the signature hashes."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    word_index = shiftrightunsigned("hash", 64 - _FILTER_WORD_BITS).alias("word")
    word_masks = (
        index_df.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    bitset = np.zeros(1 << _FILTER_WORD_BITS, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitset.view(np.uint64)


def _probe_bloom_filter(
    sieve: Broadcast, widths: Sequence[int], text: str
) -> tuple[int, np.ndarray]:
    """Return the text's shingle count and its distinct hashes that pass the Bloom filter."""
    hashes = _shingle_hashes(_tokenize(text), widths)
    masks = np.zeros_like(hashes)
    for shift in _FILTER_SHIFTS:
        masks |= np.uint64(1) << (hashes >> shift & 63)
    hits = hashes[sieve.value[hashes >> 64 - _FILTER_WORD_BITS] & masks == masks]
    return len(hashes), np.unique(hits).view(np.int64)
