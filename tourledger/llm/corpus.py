"""What the corpus operators share: document identity, joins back to documents, and checkpoints.

A table of documents has ``doc_id`` and ``text``. Any other column passes through an operator
untouched, whatever its name, unless the operator returns a column of that name, which replaces it.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tourledger.sources.files import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table of that name in a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write a result to the shared folder, and let Spark release the shuffles that led to it."""
    settings = rows.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, before)


def document_key() -> dict[str, Column]:
    """What tells documents apart even if ids are null or repeated: id and a hash of the text."""
    return {"doc_id": col("doc_id"), "version": xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Columns under their names, for a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """The name, with underscores added until no column has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def _join_index(
    rows: DataFrame, index: DataFrame, key: Mapping[str, Column], how: str
) -> tuple[DataFrame, str]:
    # Keys are computed ahead of the join, so that a text is not shuffled for its hash alone.
    own = {name: unique_column_name(rows, f"key_{name}") for name in key}
    keyed = rows.withColumns({own[name]: value for name, value in key.items()})
    match = unique_column_name(rows, "match")
    same_key = [col(own[name]).eqNullSafe(col(match)[name]) for name in key]
    joined = keyed.join(index.select(struct("*").alias(match)), same_key, how)
    return joined.drop(*own.values()), match


def with_lookup_columns(
    rows: DataFrame,
    index: DataFrame,
    key: Mapping[str, Column],
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Set columns from each row's match in an index that has one row per key.

    ``key`` maps columns of the index to expressions over the rows; nulls match each other.
    ``columns`` is given the match as a struct, which is null where there is none. Spark broadcasts
    the index if it is small, and otherwise splits the partitions of hot keys.
    """
    joined, match = _join_index(rows, index, key, "left")
    return joined.withColumns(dict(columns(col(match)))).drop(match)


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose ``document_key`` is not among the unwanted ones."""
    key = document_key()
    return _join_index(docs, unwanted.select(*key), key, "left_anti")[0]


def keep_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents that ``except_documents`` leaves out."""
    key = document_key()
    return _join_index(docs, wanted.select(*key), key, "left_semi")[0]


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of their content and so the same on every run.

    The rows are thinned out first, or the task that picks would get ``limit`` from each partition.
    """
    share = 2 * limit / max(rows.count(), 1)
    return limit_by_hash(
        rows.where(deterministic_uniform(lit("sample"), *rows.columns) < share), limit
    )


def limit_by_hash(rows: DataFrame, limit: int) -> DataFrame:
    """Like ``bounded_sample``, for rows that are already known not to be many more."""
    return rows.orderBy(xxhash64(*rows.columns)).limit(limit)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the seeds alone."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def rowwise_arrow_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """A column function that streams Arrow batches, holding one row at a time as Python values."""
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [function(*(cell.as_py() for cell in row)) for row in rows], arrow_type
        )

    batch.__name__ = getattr(function, "func", function).__name__
    return arrow_udf(batch, data_type)


def sanitize_text(column: str = "text") -> Column:
    """A text column as Python can decode it: null is empty and broken bytes are replaced."""
    return make_valid_utf8(coalesce(column, lit("")))


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
