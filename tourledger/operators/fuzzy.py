"""An exact edit-distance join that avoids comparing all pairs.

Query strings (``typed``) and reference strings (``stored``) are bucketed so that any pair within
two edits shares a bucket, and are compared only within buckets. The initial buckets are keyed by
scope and stored string length. Oversized buckets are split by segment: two edits cannot affect all
three segments of a stored string, so one appears unchanged in the query string, shifted by at most
two positions (Li et al., "Pass-Join", 2011). Many names share a segment, such as ``MANAGEMENT``.
Removing it from both strings leaves remainders that are still within two edits, so such a bucket
is split again by the segments of the remainder.

Strings still in oversized buckets after several splits are joined on their deletion
neighbourhoods: two strings within two edits become equal after deleting at most two characters
from each. This generates hundreds of rows per string, but only near matches become candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from tourledger.operators.frames import hint_sort_merge_join, union_all
from tourledger.sources.files import materialize

MAX_EDITS = 2
_PARTS = MAX_EDITS + 1
_BUCKET_KEY = ["signature", "scope"]
# Each split can triple the rows per string; five can yield as many as a name has deletion variants.
_MAX_SPLITS = 5


def find_fuzzy_matches(
    typed: DataFrame, stored: DataFrame, crowd: int = 64
) -> DataFrame:
    """Find all pairs of strings in the same scope that are within two edits of each other.

    Each input contains distinct (scope, text) rows. The result has the scope column, ``typed``,
    ``stored`` and ``distance``. Buckets with more than ``crowd`` stored strings are split; this
    threshold affects performance, never the result.
    """
    entries = _bucket_by_length(typed, stored)
    candidates = []
    for _ in range(_MAX_SPLITS + 1):
        oversized = materialize(_find_oversized_buckets(entries, crowd))
        candidates.append(
            _join_within_buckets(entries.join(oversized, "signature", "left_anti"))
        )
        buckets_to_split = oversized.filter("is_searched")
        if buckets_to_split.isEmpty():
            break
        remaining = materialize(
            entries.join(buckets_to_split, "signature", "left_semi")
        )
        entries = _bucket_by_segments(remaining)
    else:
        texts = (
            side.select("scope", "text").distinct()
            for side in _split_join_sides(remaining)
        )
        candidates.append(_meet_by_deletion(*texts))
    distance = levenshtein("typed", "stored", MAX_EDITS).alias("distance")
    pairs = union_all(candidates).select("scope", "typed", "stored", distance)
    return (
        pairs.filter("distance >= 0")
        .distinct()
        .withColumnRenamed("scope", typed.columns[0])
    )


def _bucket_by_length(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Bucket stored strings by length, and query strings by every length within two edits.

    ``signature`` identifies the bucket, ``rest`` is the part of the string not yet used in the
    signature, and ``growth`` is the string's length minus that of the bucket's stored strings.
    """
    texts = union_all(
        side.toDF("scope", "text")
        .dropna()
        .withColumn("is_typed", lit(is_typed))
        .withColumn("growth", _explode_range(-max_length_diff, max_length_diff))
        for side, is_typed, max_length_diff in (
            (typed, True, MAX_EDITS),
            (stored, False, 0),
        )
    )
    signature = xxhash64("scope", F.length("text") - col("growth"))
    return texts.withColumns({"signature": signature, "rest": col("text")})


def _bucket_by_segments(entries: DataFrame) -> DataFrame:
    """Bucket stored remainders by segment, and query remainders by every candidate segment."""
    part = col("part")
    length = F.length("rest") - col("growth")
    start, end = (
        floor(length * index / _PARTS).cast("int") for index in (part, part + 1)
    )
    # At least one segment is unchanged, with at most ``part`` edits before it and the rest after.
    before, after = (
        when(col("is_typed"), n).otherwise(0) for n in (part, MAX_EDITS - part)
    )
    min_start = start + greatest(-before, col("growth") - after)
    max_start = start + least(before, col("growth") + after)
    return (
        entries.withColumn("part", _explode_range(0, _PARTS - 1))
        .withColumn("width", end - start)
        .withColumn("place", _explode_range(min_start + 1, max_start + 1))
        .filter("place >= 1 AND place + width - 1 <= length(rest)")
        .withColumn("third", substring("rest", col("place"), col("width")))
        .withColumn("signature", xxhash64("signature", "part", "third"))
        .withColumn("rest", overlay("rest", lit(""), "place", "width"))
        .select(*entries.columns)
    )


def _find_oversized_buckets(entries: DataFrame, crowd: int) -> DataFrame:
    """Find buckets with over ``crowd`` stored strings; ``is_searched`` flags those with a query."""
    sizes = entries.groupBy("signature").agg(
        count_if(~col("is_typed")).alias("stored"),
        F.max("is_typed").alias("is_searched"),
    )
    return sizes.filter(col("stored") > crowd).drop("stored")


def _split_join_sides(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return entries.filter("is_typed"), entries.filter("NOT is_typed")


def _join_within_buckets(entries: DataFrame) -> DataFrame:
    """Return candidate pairs of query and stored strings that share a bucket."""
    typed, stored = (
        side.select(*_BUCKET_KEY, col("text").alias(name))
        for side, name in zip(
            _split_join_sides(entries), ("typed", "stored"), strict=True
        )
    )
    return typed.join(hint_sort_merge_join(stored), _BUCKET_KEY).drop("signature")


def _meet_by_deletion(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair strings that share a deletion variant. Variants carry only a hash of the original."""
    matches = _deletion_neighbourhoods(typed, "typed").join(
        hint_sort_merge_join(_deletion_neighbourhoods(stored, "stored")), _BUCKET_KEY
    )
    pairs = matches.drop("signature").distinct()
    for name, texts in (("typed", typed), ("stored", stored)):
        hashed = hint_sort_merge_join(
            texts.select("scope", xxhash64("text").alias(name), "text")
        )
        pairs = (
            pairs.join(hashed, ["scope", name])
            .withColumn(name, col("text"))
            .drop("text")
        )
    return pairs


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _deletion_neighbourhoods(texts: DataFrame, name: str) -> DataFrame:
    """Generate a signature per variant with up to two deletions; position 0 means no deletion."""

    def delete_char(text_col: str, position_col: str) -> Column:
        shortened = overlay(text_col, lit(""), position_col, 1)
        return when(col(position_col) > 0, shortened).otherwise(col(text_col))

    # Repartition explicitly: AQE cannot anticipate the row explosion when it coalesces partitions.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.repartition(num_partitions, "text")
        .withColumn(name, xxhash64("text"))
        .withColumn("later", _explode_range(0, F.length("text")))
        .withColumn("shorter", delete_char("text", "later"))
        .withColumn("earlier", _explode_range(0, greatest(col("later") - 1, lit(0))))
        .select(
            "scope",
            name,
            xxhash64(delete_char("shorter", "earlier")).alias("signature"),
        )
    )
