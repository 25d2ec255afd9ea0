"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within k edits become equal once at most k characters are deleted from each (Mor and
Fraenkel, "A Hash Code Method for Detecting and Correcting Spelling Errors", 1982). Each distinct
line therefore emits its hashed deletion variants as join keys. Candidate pairs that share a variant
are verified by edit distance, and the earliest line is kept.

A line has one variant per character, and nearly all of them have no match. For a single edit, these
are pruned in bulk first: a deletion within a segment can only produce a match if another line has
the same text on both sides of that segment. This pruning has no false negatives.

Only built-in DataFrame operations are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    least,
    left,
    levenshtein,
    lit,
    log2,
    octet_length,
    overlay,
    pmod,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tourledger.llm.corpus import (
    with_lookup_columns,
    checkpoint,
    document_key,
    alias_columns,
)
from tourledger.operators.frames import compute_once, union_all
from tourledger.operators.lookups import lookup_join

# Segments are repeatedly split _NUM_SEGMENTS ways, down to _SHORT_SEGMENT_LENGTH characters or less.
_NUM_SEGMENTS = 8
_SHORT_SEGMENT_LENGTH = 32
# Maximum number of hash buckets broadcast to prefilter documents before a join.
_DOCUMENT_BUCKETS = 1 << 22


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, report: str | None = None
) -> DataFrame:
    """Remove every line that is within ``max_edits`` edits of an earlier line in the corpus.

    Lines are split on line feeds, and an edit inserts, deletes or replaces one character. Lines are
    ordered by ``doc_id`` (nulls first), then line number; an earlier line counts even if it is
    itself removed. Blank lines are always kept. ``report`` names an optional output column listing
    the zero-based numbers of the removed lines.

    Every row is returned. Null text stays null, and text that loses all its lines becomes empty.
    Rows with the same id and text are treated as one document and get the same result; other rows
    that share an id are ordered by a hash of their text. Cost is linear in line length for one edit
    and O(length ** max_edits) beyond that, so higher values are only practical for short lines.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        removed = match["line_numbers"]
        text = when(removed.isNull(), col("text")).otherwise(_remove_lines(removed))
        report_columns = (
            {report: coalesce(removed, array().cast("array<int>"))} if report else {}
        )
        return {"text": text, **report_columns}

    removals = checkpoint(
        _group_positions_by_document(find_duplicate_lines(docs, max_edits))
    )
    return with_lookup_columns(docs, removals, document_key(), build_output_columns)


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the position (``place``) of each line within ``max_edits`` edits of an earlier one."""
    half_hashes = transform(
        _split_segments(col("line"), lit(0), 2), lambda segment: segment["context"]
    )
    short_line = when(octet_length("line") <= _SHORT_SEGMENT_LENGTH, col("line")).alias(
        "line"
    )
    occurrences = _explode_lines(docs).select(
        "place", *_line_digest(), half_hashes.alias("halves"), short_line
    )
    occurrences = checkpoint(occurrences)
    digest_columns = ["digest_high", "digest_low"]
    first_occurrences = occurrences.groupBy(*digest_columns).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    flagged = lookup_join(
        occurrences, checkpoint(first_occurrences.filter("copies > 1")), digest_columns
    )
    flagged = checkpoint(
        flagged.selectExpr(
            "place", "halves", "line", "coalesce(place > first, false) AS is_copy"
        )
    )
    exact_duplicates = flagged.filter("is_copy").select("place")
    if not max_edits:
        return exact_duplicates

    distinct_lines = flagged.filter("NOT is_copy")
    candidates = (
        checkpoint(_filter_shared_halves(distinct_lines))
        if max_edits == 1
        else distinct_lines
    )
    short_lines = candidates.filter("line IS NOT NULL").select("place", "line")
    lines = checkpoint(
        _get_lines_at_positions(docs, candidates.filter("line IS NULL"))
        .union(short_lines)
        .distinct()
    )
    segments = lines.selectExpr("place", "0L AS context", "line AS stretch")
    if max_edits == 1:
        segments = _narrow_segments(segments)
    pairs = _candidate_pairs(_deletion_variants(segments, max_edits))
    return exact_duplicates.unionByName(_verify_pairs(pairs, lines, max_edits))


def _split_lines() -> Column:
    return split("text", "\n")


def _line_position() -> Column:
    """Return a line's position as a struct that sorts earlier lines first."""
    return struct("doc_id", "version", "line_number").alias("place")


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(*alias_columns(document_key()), "text")
    lines = keyed_docs.select(
        "doc_id", "version", posexplode(_split_lines()).alias("line_number", "line")
    )
    return lines.filter(btrim("line", lit(" \t\v\f\r")) != "").select(
        _line_position(), "line"
    )


def _line_digest() -> list[Column]:
    """Return a 128-bit line digest, used to find exact duplicates without shuffling the text."""
    return [
        xxhash64("line").alias("digest_high"),
        xxhash64(lit(1), "line").alias("digest_low"),
    ]


def _group_positions_by_document(positions: DataFrame) -> DataFrame:
    line_numbers = sort_array(collect_set("line_number")).alias("line_numbers")
    return positions.select("place.*").groupBy("doc_id", "version").agg(line_numbers)


def _get_lines_at_positions(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Fetch the lines at ``positions``, prefiltering documents by hash bucket before the join."""
    line_numbers = checkpoint(_group_positions_by_document(positions))
    bucket = pmod("version", lit(_DOCUMENT_BUCKETS))
    buckets = broadcast(line_numbers.select(bucket.alias("bucket")).distinct())
    keyed_docs = docs.select(*alias_columns(document_key()), "text")
    candidate_docs = keyed_docs.join(buckets, bucket == col("bucket"), "left_semi")
    matched_docs = lookup_join(
        candidate_docs, line_numbers, ["doc_id", "version"], "inner"
    )
    exploded = matched_docs.withColumn("lines", _split_lines()).withColumn(
        "line_number", explode("line_numbers")
    )
    return exploded.select(_line_position(), get("lines", "line_number").alias("line"))


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from the text. The outer ``transform`` ensures it is split once."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda index: get(lines, index)), "\n")

    return transform(array(_split_lines()), join_remaining_lines)[0]


def _split_segments(text: Column, context: Column, num_segments: int) -> Column:
    """Return each segment's ``start``, ``size`` and ``context`` (a hash of the surrounding text).

    Two texts one edit apart share the context of the segment containing the edit, provided both use
    the same segment width. The width is a step function of the length, so a text at a step boundary
    is also split using the width for a text one character shorter.
    """

    def build_segments(length: Column, width: Column) -> Column:
        def build_segment(index: int) -> Column:
            prefix_len = width * index
            suffix_len = width * (num_segments - 1 - index)
            return struct(
                xxhash64(
                    context, left(text, prefix_len), right(text, suffix_len)
                ).alias("context"),
                (prefix_len + 1).alias("start"),
                (length - prefix_len - suffix_len).alias("size"),
            )

        return array(*map(build_segment, range(num_segments)))

    def segments_for_length(length: Column) -> Column:
        steps = array(
            *((size / _NUM_SEGMENTS).cast("int") for size in (length, length - 1))
        )
        segments_by_step = transform(
            array_distinct(steps),
            lambda step: build_segments(length, step * (_NUM_SEGMENTS // num_segments)),
        )
        return flatten(segments_by_step)

    return transform(array(F.length(text)), segments_for_length)[0]


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    shared_contexts = df.groupBy("context").count().filter("count > 1").drop("count")
    return lookup_join(df, shared_contexts, ["context"], "left_semi")


def _filter_shared_halves(distinct_lines: DataFrame) -> DataFrame:
    """Keep lines that share a half with another line, so only their text needs to be fetched."""
    halves = distinct_lines.withColumn("context", explode(array_distinct("halves")))
    return _filter_shared_contexts(halves).select("place", "line")


def _narrow_segments(segments: DataFrame) -> DataFrame:
    """Narrow each line to the short segments where it may differ from another line by one edit."""
    length = F.length("stretch")
    short_segments = []
    while True:
        # A segment exactly at the limit takes both branches, as its match may be shorter or longer.
        short_segments.append(segments.filter(length <= _SHORT_SEGMENT_LENGTH))
        long_segments = segments.filter(length >= _SHORT_SEGMENT_LENGTH)
        if long_segments.isEmpty():
            return union_all(short_segments)
        subsegment = explode(
            _split_segments(col("stretch"), col("context"), _NUM_SEGMENTS)
        )
        subsegments = long_segments.withColumn("cut", subsegment).selectExpr(
            "place", "cut.context", "substring(stretch, cut.start, cut.size) AS stretch"
        )
        segments = checkpoint(_filter_shared_contexts(subsegments))


def _deletion_variants(segments: DataFrame, max_edits: int) -> DataFrame:
    """Hash each ``variant`` with up to ``max_edits`` deletions, and their positions as ``gaps``."""
    variants = segments.withColumns(
        {"gap": lit(1), "gaps": xxhash64(F.length("stretch"))}
    )
    for _ in range(max_edits):
        # Deleting at the position past the end is a no-op.
        variants = variants.withColumn(
            "gap", explode(sequence("gap", F.length("stretch") + 1))
        )
        variants = variants.withColumns(
            {
                "stretch": overlay("stretch", lit(""), "gap", 1),
                "gaps": xxhash64("gaps", "gap"),
            }
        )
    return variants.select(
        "place", xxhash64("context", "stretch").alias("variant"), "gaps"
    )


def _candidate_pairs(variants: DataFrame) -> DataFrame:
    """Pair each ``place`` with the ``earlier`` positions of its candidate near duplicates.

    The edit distance implied by a shared variant depends only on the deletion positions. The
    earliest line can therefore represent all lines with the same variant and gaps, which bounds the
    join fan-out per line regardless of how many lines share its variant.
    """
    representatives = (
        variants.groupBy("variant", "gaps")
        .agg(F.min("place").alias("earlier"))
        .drop("gaps")
    )
    pairs = variants.join(representatives, "variant").filter("earlier < place")
    return pairs.select("place", "earlier").distinct()


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    earlier_lines = lines.selectExpr("place AS earlier", "line AS earlier_line")
    line_pairs = pairs.join(lines, "place").join(earlier_lines, "earlier")
    # Spark's levenshtein is quadratic even with a threshold; trimming common affixes preserves it.
    for take_affix, take_rest in ((left, right), (right, left)):
        trimmed = {
            name: take_rest(name, F.length(name) - col("common"))
            for name in ("line", "earlier_line")
        }
        line_pairs = compute_once(
            line_pairs, {"common": _common_affix_length(take_affix)}
        ).select("place", *alias_columns(trimmed))
    return line_pairs.filter(
        levenshtein("line", "earlier_line", max_edits) >= 0
    ).select("place")


def _common_affix_length(take_affix: Callable[[str, Column], Column]) -> Column:
    """Find the length of a line pair's common prefix or suffix by binary search."""
    max_length = least(F.length("line"), F.length("earlier_line"))

    def extend_match(acc: Column, bit: Column) -> Column:
        length = acc + F.pow(2, bit).cast("int")
        is_match = (length <= max_length) & (
            take_affix("line", length) == take_affix("earlier_line", length)
        )
        return when(is_match, length).otherwise(acc)

    return aggregate(
        sequence(floor(log2(max_length + 1)), lit(0)), lit(0), extend_match
    )
