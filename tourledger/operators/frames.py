"""DataFrame helpers for building and tuning query plans."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind an optimization barrier, so each is evaluated once per row.

    After ``withColumns``, Spark inlines an expression into every filter that references its column,
    and fuses many long expressions into one Java method too large for the JIT compiler. It does
    neither across a generator over a higher-order function.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(F.filter(array(values), lambda _: lit(True))))


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the next join is broadcast.

    Spark estimates a side's size from its compressed files and the fraction of columns read, and
    ignores rows added by generators. Millions of keys or names can therefore be estimated at a few
    megabytes. A sort-merge join spills to disk instead of exhausting one process's memory, and its
    skewed partitions are still split.
    """
    return df.hint("merge")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows, embedded in the plan so they can be broadcast."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
