"""An interpretable, rule-based quality classifier over document-level text statistics.

The rules are learned from a bounded sample of labelled documents and compiled into a column
expression, so scoring a corpus takes a single scan with no shuffle.
"""

import unicodedata
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tourledger.llm.corpus import (
    bounded_sample,
    code_points,
    rowwise_arrow_udf,
    limit_by_hash,
    sanitize_text,
)
from tourledger.llm.rules import RuleEnsemble, fit_rule_ensemble

_SENTENCE_ENDS = tuple(".!?…。！？")
_PROSE_PUNCTUATION = frozenset(".,;:'\"()-–—…‘’“”«»。，、")


class TextStatistics(NamedTuple):
    """Input features for the rules. Shares are fractions of characters, letters, words or lines."""

    words: float
    mean_word_length: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_pair_share: float
    letter_share: float
    upper_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    words_per_line: float
    repeated_line_share: float
    unfinished_line_share: float


def text_statistics(text: str) -> TextStatistics:
    """Compute the statistics of a text. All values are 0 for an empty string."""
    counts = np.bincount(code_points(text))
    unique_points = np.flatnonzero(counts)
    class_counts: Counter[str] = Counter()
    for code_point, count in zip(
        unique_points.tolist(), counts[unique_points].tolist(), strict=True
    ):
        class_counts[_classify_character(chr(code_point))] += count
    num_letters = class_counts["upper"] + class_counts["letter"]

    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    frequencies = Counter(words)
    num_bigrams = max(len(words) - 1, 0)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    num_unfinished = sum(not line.endswith(_SENTENCE_ENDS) for line in lines)
    return TextStatistics(
        words=float(len(words)),
        mean_word_length=_safe_ratio(lengths.sum(), len(words)),
        short_word_share=_safe_ratio(
            np.count_nonzero((lengths == 2) | (lengths == 3)), len(words)
        ),
        distinct_word_share=_safe_ratio(len(frequencies), len(words)),
        top_word_share=_safe_ratio(
            max(frequencies.values(), default=1) - 1, len(words)
        ),
        repeated_pair_share=_safe_ratio(
            num_bigrams - len(set(pairwise(words))), num_bigrams
        ),
        letter_share=_safe_ratio(num_letters, len(text)),
        upper_share=_safe_ratio(class_counts["upper"], num_letters),
        digit_share=_safe_ratio(class_counts["digit"], len(text)),
        punctuation_share=_safe_ratio(class_counts["punctuation"], len(text)),
        symbol_share=_safe_ratio(class_counts["symbol"], len(text)),
        words_per_line=_safe_ratio(len(words), len(lines)),
        repeated_line_share=_safe_ratio(len(lines) - len(set(lines)), len(lines)),
        unfinished_line_share=_safe_ratio(num_unfinished, len(lines)),
    )


def _safe_ratio(numerator: int, denominator: int) -> float:
    return float(numerator / denominator) if denominator else 0.0


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if category == "Lu" else "letter"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    return "punctuation" if character in _PROSE_PUNCTUATION else "symbol"


def _statistics_column() -> Column:
    fields = ", ".join(f"{name}: double" for name in TextStatistics._fields)
    return rowwise_arrow_udf(text_statistics, f"struct<{fields}>")(sanitize_text())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a classifier for ``labels.quality`` (0 or 1) on at most ``max_examples`` documents.

    Labels that are null, have no id or match no document are ignored. A document with both labels
    yields one example per class. Only the sample's statistics are collected, never its text.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int"))
    valid_labels = valid_labels.filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    ).distinct()
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = labelled.select(
        "doc_id", "quality", _statistics_column().alias("statistics")
    ).distinct()
    sample = (
        limit_by_hash(examples, max_examples)
        .select("quality", "statistics.*")
        .collect()
    )
    training_data = np.array(sample, float).reshape(-1, len(TextStatistics._fields) + 1)
    return fit_rule_ensemble(
        training_data[:, 1:], training_data[:, 0], TextStatistics._fields
    )


def quality_score(model: RuleEnsemble) -> Column:
    """Return the probability that ``text`` is high quality. Null is scored as an empty string."""
    return model.probability(_statistics_column())


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if score >= threshold) to all rows, keeping duplicates."""
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, unchanged."""
    return docs.filter(quality_score(model) >= threshold)
