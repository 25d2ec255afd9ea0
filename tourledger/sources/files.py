"""Hadoop file system helpers and materialization of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Collection, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_scoped_temp_folders: ContextVar[list] = ContextVar("scratch_in_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session within one process may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_folder().name


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tourledger-", ignore_cleanup_errors=True)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tourledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to the shared folder and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The data goes to a new, uniquely named folder that is deleted when the enclosing
    ``scratch_scope`` exits or, outside a scope, when the application ends.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "scratch")
    rows.write.parquet(folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _scoped_temp_folders.get([]).append((file_system, path))
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_by(rows: DataFrame, column: str, values: Collection[str]) -> DataFrame:
    """Like ``materialize``, but partitioned by a low-cardinality column.

    Filters on the column benefit from partition pruning. Values not in ``values`` become null.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "scratch")
    normalized = rows.withColumn(column, when(col(column).isin(*values), col(column)))
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    # Tasks fall back to sorting unless they have one writer per value, one for null and one spare.
    spark.conf.set(_MAX_WRITERS_CONF, len(values) + 2)
    try:
        normalized.write.partitionBy(column).parquet(folder)
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_max_writers)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _scoped_temp_folders.get([]).append((file_system, path))
    return spark.read.schema(rows.schema).parquet(folder).select(rows.columns)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders ``materialize`` wrote in this scope so they do not accumulate."""
    temp_folders = []
    try:
        with _track_temp_folders(temp_folders):
            yield
    finally:
        _remove_temp_folders(temp_folders)


class MaterializedCache:
    """A DataFrame that is materialized once per input version and outlives any scratch scope."""

    def __init__(self, build: Callable[[], DataFrame]):
        self._build = build
        self._version = None
        self._rows = None
        self._made = []

    def at(self, version: Hashable) -> DataFrame:
        """Return the result for ``version``, evicting the previous version's result."""
        if self._rows is None or version != self._version:
            stale_folders, self._made = self._made, []
            with _track_temp_folders(self._made):
                self._version, self._rows = version, materialize(self._build())
            _remove_temp_folders(stale_folders)
        return self._rows


@contextmanager
def _track_temp_folders(made: list) -> Iterator[None]:
    token = _scoped_temp_folders.set(made)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)


def _remove_temp_folders(made: list) -> None:
    """Delete temporary folders created by ``materialize``."""
    for file_system, path in made:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
