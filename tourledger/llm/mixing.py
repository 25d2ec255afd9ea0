"""Mix sources to target weights by upsampling and downsampling whole documents.

Word counts are aggregated per source to derive its target size and sampling rate. Each document is
emitted floor(rate) times, plus once more with probability equal to the fractional part. Sampling
uses a hash of the document id, so it is deterministic across reruns and task retries.

Sources stay in a DataFrame, as there may be millions. Only single-row aggregates are collected.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
)

from tourledger.llm.corpus import (
    with_lookup_columns,
    checkpoint,
    deterministic_uniform,
    unique_column_name,
)
from tourledger.operators.sequences import over_large_groups, long_row_number

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("bigint")


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Build a weighting from ``weights``, using ``default_weight`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(default_weight)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Build a round-robin weighting over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed_sources = sources.withColumns(
            {"list": lit(0), "unnamed": isnull("source")}
        )
        ranked = over_large_groups(
            keyed_sources, ["list"], ["unnamed", "source"], rank=long_row_number()
        )
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, get(lit(list(weights)), index).alias("weight")
        )

    return assign_weights


def compute_sampling_rates(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` size and sampling ``rate`` per ``source``.

    A total of ``budget`` times the corpus size is allocated by weight. Each target is capped at
    ``max_repeats`` times its source size; the excess is redistributed by weight, or left unused
    once all sources are capped. ``size`` measures a document and defaults to its word count. Null
    is treated as a regular source. Sources with no words or no positive weight get target and rate 0.
    """
    size = word_count() if size is None else size
    source_sizes = checkpoint(
        docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = checkpoint(weighting(source_sizes).withColumn("weight", weight))
    max_size = col("source_size") * float(max_repeats)
    allocation = col("weight") * _words_per_weight(sources, max_size, budget)
    rate = least(allocation / col("source_size"), lit(float(max_repeats)))
    return sources.withColumns(
        {
            "target": least(allocation, max_size),
            "rate": when(max_size > 0, rate).otherwise(0.0),
        }
    )


def _words_per_weight(sources: DataFrame, max_size: Column, budget: float) -> float:
    """Compute words per unit of weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = max_size <= col("weight") * level
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return level
        level = remaining_budget / uncapped_weight


def sample_copy_count(rate: Column, seed: int = 0) -> Column:
    """Sample a document's copy count. Rows with the same id, even null, share one random draw."""
    draw = deterministic_uniform(lit(seed), "doc_id")
    return (floor(rate) + (draw < rate - floor(rate)).cast("int")).cast("int")


def explode_copies(
    docs: DataFrame, rates: DataFrame, seed: int = 0, details_col: str = "mix"
) -> DataFrame:
    """Emit one row per sampled copy, or a single row with copy number 0 if none is sampled.

    ``details_col`` names a struct with the ``copy`` number, the row's total ``copies``, and its
    source's ``source_size`` and ``target``. Sources missing from ``rates`` are sampled at rate 0.
    """

    def build_copy_details(source: Column) -> dict[str, Column]:
        num_copies = sample_copy_count(coalesce(source["rate"], lit(0.0)), seed)
        fields = [
            num_copies.alias("copies"),
            *(source[n].alias(n) for n in ("source_size", "target")),
        ]
        copy_numbers = sequence(least(lit(1), num_copies), num_copies)
        return {
            details_col: transform(
                copy_numbers, lambda copy: struct(copy.alias("copy"), *fields)
            )
        }

    enriched_docs = with_lookup_columns(
        docs, rates, {"source": col("source")}, build_copy_details
    )
    return enriched_docs.withColumn(details_col, explode(details_col))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample the corpus at the rates from ``compute_sampling_rates``, leaving values unchanged.

    Empty and null texts are sampled like any other, and duplicate rows each count as a document.
    """
    details_col = unique_column_name(docs, "mix")
    return (
        explode_copies(docs, rates, seed, details_col)
        .filter(col(details_col)["copy"] > 0)
        .drop(details_col)
    )
