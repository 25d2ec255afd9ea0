"""Build a training corpus: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a session, the previous stage's output and the directory of auxiliary tables, and
returns documents with the same columns. Edge cases are handled as documented by each stage's
operator; empty input yields empty output, and extra columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tourledger.llm.corpus import checkpoint, read_table, unique_column_name
from tourledger.llm.decontamination import decontaminate
from tourledger.llm.lines import deduplicate_lines
from tourledger.llm.mixing import mix_sources, compute_sampling_rates
from tourledger.llm.quality import drop_low_quality
from tourledger.llm.queries import SOURCE_WEIGHTS, train_quality_model
from tourledger.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a rule model trained on ``labels``. Keep all if unlabeled."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and update ``n_chars``.

    Documents that become blank are dropped. Those that were already null or blank are kept.
    """
    removed_col = unique_column_name(docs, "removed")
    deduped_df = deduplicate_lines(docs, report=removed_col)
    is_changed = size(removed_col) > 0
    if "n_chars" in docs.columns:
        length = when(is_changed, F.length("text")).otherwise(col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", length)
    return deduped_df.filter(~is_changed | col("text").rlike(r"\S")).drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per SimHash cluster (4-word shingles, linked at Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of a ``benchmark`` item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights of 1, 2 and 3, emitting each document up to three times."""
    return mix_sources(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
