"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, size

from tourledger.llm.corpus import checkpoint, read_table
from tourledger.llm.decontamination import mark_contamination
from tourledger.llm.extraction import extract_main_text
from tourledger.llm.language import fit_language_model, identify_languages
from tourledger.llm.lines import deduplicate_lines
from tourledger.llm.mixing import (
    cyclic_weights,
    explode_copies,
    compute_sampling_rates,
    word_count,
)
from tourledger.llm.quality import fit_quality_model, score_quality
from tourledger.llm.rules import RuleEnsemble
from tourledger.llm.search import quantize, top_k
from tourledger.llm.simhash import assign_simhash_groups
from tourledger.llm.surrogates import replace_personal_data

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language with a model trained without the 25% ``held_out`` fold."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(4, 2).alias("held_out")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "rejected", "language"
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def documents_with_surrogates(
    spark: SparkSession, folder: str, key: bytes | None = None
) -> DataFrame:
    """Replace PII in each document with surrogates, and report the replacement count and spans."""
    pseudonymized = replace_personal_data(read_table(spark, folder, "documents"), key)
    return pseudonymized.select(
        "doc_id", "text", size("surrogates").alias("replaced"), "surrogates"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with match count and highest-containment item."""
    docs = read_table(spark, folder, "documents")
    flagged = mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return flagged.select(
        "doc_id", "contaminated", "items_found", "item_id", "containment"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within one edit of an earlier line, and report the removed line numbers."""
    deduplicated = deduplicate_lines(
        read_table(spark, folder, "documents"), report="removed_lines"
    )
    num_removed = size("removed_lines").alias("lines_removed")
    return deduplicated.select("doc_id", "text", num_removed, "removed_lines")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = assign_simhash_groups(read_table(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) under cyclic source weights 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    copies = explode_copies(
        doc_sizes, compute_sampling_rates(doc_sizes, SOURCE_WEIGHTS, size=col("size"))
    )
    last_copies = copies.select("doc_id", "source", "size", "mix.*").filter(
        "copy = copies"
    )
    return last_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copy AS taken",
        "source",
        "copies",
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> RuleEnsemble:
    """Train the quality model on the folder's labels, excluding the 20% held-out fold."""
    return fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~_in_fold(5, 0))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, folder))
    return scored.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for each id divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
