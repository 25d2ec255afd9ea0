"""An append-only table store backed by Parquet folders.

Each table consists of an optional initial snapshot and the batches written since::

    invoices.parquet
    invoices/00000001.append.<label>.<attempt>/
    invoices/00000002.replace.<label>.<attempt>/

A batch is committed once Spark writes its ``_SUCCESS`` marker, so readers never see partial writes.
Each label is committed at most once per table, which makes job restarts idempotent. Nothing is
overwritten or deleted, so an old snapshot stays readable while the next one is written. Only one
application is expected to write to a table at a time.
"""

import math
import os
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    regexp_extract,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tourledger.model.fields import Table
from tourledger.model.tables import TABLES
from tourledger.operators.frames import create_literal_df
from tourledger.sources.files import exists, glob, new_temp_path

# Tombstone flag: upserting a row with this column set deletes its key from the table.
IS_REMOVED = "is_removed"
# Label prefix for compacted batches, followed by the number of the first batch they cover.
_MERGED_PREFIX = "merged-"
_MOST_OPEN_BATCHES = 8


class _Batch(NamedTuple):
    number: int
    mode: str
    label: str
    path: str
    folder: str

    @property
    def first(self) -> int:
        """The number of the earliest batch that this batch covers."""
        return (
            int(self.label.split("-")[1])
            if self.label.startswith(_MERGED_PREFIX)
            else self.number
        )


class Store:
    """A table store over one folder or several overlaid folders; writes go to the last one."""

    def __init__(
        self,
        spark: SparkSession,
        *folders: str | os.PathLike,
        hidden: Sequence[str] = (),
    ):
        self.spark = spark
        self.folders = tuple(
            dict.fromkeys(os.fspath(folder).rstrip("/") for folder in folders)
        )
        self._hidden = hidden

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: str) -> bool:
        return bool(self._current(name))

    @property
    def folder(self) -> str:
        """The destination folder for writes."""
        return self.folders[-1]

    def branch(self, folder: str | os.PathLike) -> "Store":
        """Return a shallow clone of this store that writes its changes to ``folder``.

        No data is copied, so the clone is valid only as long as this store is not written to.
        """
        return Store(self.spark, *self.folders, folder)

    def without(self, *labels: str) -> "Store":
        """Return a view of this store that excludes batches with the given labels.

        A restarted job uses this to avoid reading its own earlier writes as input.
        """
        return Store(self.spark, *self.folders, hidden=labels)

    def has_batch(self, name: str, label: str) -> bool:
        """Return whether the table has a committed batch with this label."""
        return self._labelled(name, label) is not None

    def last_label(self, name: str, prefix: str) -> str | None:
        """Return the latest committed batch label that starts with ``prefix``, if any."""
        batches = (
            batch
            for batch in reversed(self._listed(name))
            if batch.label.startswith(prefix)
        )
        return next(
            (batch.label for batch in batches if self._is_complete(batch)), None
        )

    def read(self, name: str, key: Sequence[str] = ()) -> DataFrame:
        """Read a table's current rows. ``key`` is required for undeclared tables with upserts."""
        batches = self._current(name)
        if not batches:
            raise FileNotFoundError(f"no table {name!r} in {' or '.join(self.folders)}")
        first_upsert = next(
            (i for i, batch in enumerate(batches) if batch.mode == "upsert"),
            len(batches),
        )
        base_batches = batches[:first_upsert]
        delta_batches = batches[first_upsert:]

        schema = TABLES[name].schema if name in TABLES else None
        if not delta_batches:
            return self._scan(base_batches, schema)
        key = list(key or TABLES[name].identity)
        latest = _get_latest_rows(
            self._scan(delta_batches, schema and f"{schema}, {IS_REMOVED} boolean"), key
        )
        upserted = latest.filter(~col(IS_REMOVED).eqNullSafe(True)).drop(IS_REMOVED)
        if not base_batches:
            return upserted
        unchanged = self._scan(base_batches, schema).join(latest, key, "left_anti")
        return upserted.unionByName(unchanged)

    def read_batch(self, name: str, label: str) -> DataFrame:
        """Read a single batch, including every column it was written with."""
        return self._scan([self._labelled(name, label)], None)

    def read_batches(self, name: str, label_prefix: str, schema: str) -> DataFrame:
        """Read all committed batches matching a label prefix, including superseded ones."""
        matching = (
            batch
            for batch in self._listed(name)
            if batch.label.startswith(label_prefix)
        )
        batches = list(filter(self._is_complete, matching))
        return (
            self._scan(batches, schema)
            if batches
            else create_literal_df(self.spark, [], schema)
        )

    def version(self, name: str) -> tuple[str, ...]:
        """Return a version token that changes on every committed write to the table."""
        return tuple(batch.path for batch in self._current(name))

    def snapshot_number(self, name: str) -> int:
        """Return the latest snapshot's batch number; 0 for the initial snapshot or no snapshot."""
        return next(
            (batch.number for batch in self._current(name) if batch.mode == "replace"),
            0,
        )

    def log_patterns(self, name: str, snapshot: int) -> list[str]:
        """Return one glob per folder matching the snapshot and all later committed appends."""
        since_snapshot = (
            batch for batch in self._listed(name) if batch.number >= snapshot
        )
        log_batches = (
            batch for batch in since_snapshot if batch.number in (snapshot, batch.first)
        )
        batches = list(filter(self._is_complete, log_batches))
        if any(batch.mode != "append" and batch.number > snapshot for batch in batches):
            raise ValueError(
                f"{name} was not only appended to; compact it and stream it anew"
            )
        patterns = []
        for folder in self.folders:
            folder_batches = (batch for batch in batches if batch.folder == folder)
            relative_paths = [
                "/".join(batch.path.split("/")[-2 if batch.number else -1 :])
                for batch in folder_batches
            ]
            patterns.append(
                f"{folder}/{{{','.join(relative_paths) or f'{name}.none'}}}"
            )
        return patterns

    def append(self, name: str, df: DataFrame, label: str) -> DataFrame:
        """Append rows, matching columns by name, and return them as written."""
        return self._write(name, df, "append", label)

    def upsert(self, name: str, df: DataFrame, label: str) -> DataFrame:
        """Upsert rows, replacing existing rows with the same key.

        Only these rows are written (merge-on-read). Call ``tidy`` to keep reads cheap.
        """
        if IS_REMOVED not in df.columns:
            df = df.withColumn(IS_REMOVED, lit(False))
        return self._write(name, df, "upsert", label)

    def replace(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a new snapshot that supersedes all earlier batches, and return it as written."""
        return self._write(name, df, "replace", label or uuid.uuid4().hex, partition_by)

    def compact(self, name: str, key: Sequence[str] = ()) -> None:
        """Rewrite a table as a single snapshot so readers do not have to merge its batches."""
        self.replace(
            name, self.read(name, key), f"{_MERGED_PREFIX}0-{uuid.uuid4().hex}"
        )

    def tidy(self, name: str, key: Sequence[str] = ()) -> None:
        """Compact a table's most recent batches if readers would have to open too many.

        The snapshot is not rewritten, and a compacted batch is compacted again only after as many
        new writes as it covers. Each row is therefore rewritten about log n times over n writes.
        """
        folder_batches = (
            batch for batch in self._current(name) if batch.folder == self.folder
        )
        batches = [batch for batch in folder_batches if batch.mode != "replace"]
        if len(batches) <= _MOST_OPEN_BATCHES:
            return
        last_number = batches[-1].number
        while (
            batches[2:]
            and batches[0].number - batches[0].first >= last_number - batches[0].number
        ):
            del batches[0]
        df = self.spark.read.parquet(
            *(batch.path for batch in batches), mergeSchema=True
        )
        label = f"{_MERGED_PREFIX}{batches[0].first}-{last_number}"
        if all(batch.mode == "append" for batch in batches):
            self.append(name, df.hint("rebalance"), label)
        else:
            self.upsert(name, _get_latest_rows(df, key or TABLES[name].identity), label)

    def _write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        label: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a batch label holds letters, digits, - and _ only, not {label!r}"
            )
        if name in TABLES:
            df = _cast_to_schema(df, TABLES[name])
        if committed_batch := self._labelled(name, label):
            path = committed_batch.path
        else:
            number = max((batch.number for batch in self._listed(name)), default=0) + 1
            path = f"{self.folder}/{name}/{number:08d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _listed(self, name: str) -> list[_Batch]:
        """List a table's batches in order, committed or not, using one listing per folder."""
        batches = []
        for folder in self.folders:
            for path in glob(self.spark, f"{folder}/{{{name}.parquet,{name}/*.*.*.*}}"):
                if path.endswith(f"/{name}.parquet"):
                    batches = [_Batch(0, "replace", "", path, folder)]
                else:
                    number, mode, label, _ = path.rpartition("/")[2].split(".")
                    batches.append(_Batch(int(number), mode, label, path, folder))
        visible = {
            batch.path: batch for batch in batches if batch.label not in self._hidden
        }
        return sorted(visible.values())

    def _is_complete(self, batch: _Batch) -> bool:
        return not batch.number or exists(self.spark, f"{batch.path}/_SUCCESS")

    def _labelled(self, name: str, label: str) -> _Batch | None:
        attempts = (batch for batch in self._listed(name) if batch.label == label)
        return next(filter(self._is_complete, attempts), None)

    def _current(self, name: str) -> list[_Batch]:
        """Return a table's active committed batches without accessing superseded ones."""
        active_batches, merged_from = [], math.inf
        for batch in reversed(self._listed(name)):
            if batch.number < merged_from and self._is_complete(batch):
                active_batches.insert(0, batch)
                if batch.mode == "replace":
                    break
                if batch.first < batch.number:
                    merged_from = batch.first
        return active_batches

    def _scan(self, batches: Sequence[_Batch], schema: str | None) -> DataFrame:
        if len(batches) > 1 and batches[0].mode == "replace":
            # A snapshot may be partitioned, and Spark cannot mix partition layouts in one scan.
            return self._scan(batches[1:], schema).unionByName(
                self._scan(batches[:1], schema)
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(batch.path for batch in batches))


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast to the declared types, since one mismatched batch would make the table unreadable."""
    declared_types = {field.name: field.sql_type for field in table.fields}
    mismatched_cols = [
        name for name, dtype in df.dtypes if declared_types.get(name, dtype) != dtype
    ]
    return df.withColumns(
        {name: col(name).cast(declared_types[name]) for name in mismatched_cols}
    )


def _get_latest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Keys are unique per batch, so window partitions are small."""
    batch_number = regexp_extract("_metadata.file_path", r"/(\d+)\.[^/]+/[^/]+$", 1)
    window = Window.partitionBy(*key).orderBy(desc("_batch"))
    return (
        df.withColumn("_batch", batch_number.cast("bigint"))
        .withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_batch", "_age")
    )


Tables = Store | Mapping[str, DataFrame]
Location = str | os.PathLike
StoreSource = Location | Store
Source = Location | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a read-only job's tables from a folder, a store or a mapping of names to DataFrames."""
    return Store(spark, source) if isinstance(source, Location) else source


def open_store(
    spark: SparkSession, source: StoreSource, output: Location | None
) -> Store:
    """Open a writable store on top of ``source`` that writes its changes to ``output``.

    Pass the source folder as ``output`` to update it in place. If ``output`` is not set, the job is
    a dry run that writes to a new folder under ``spark.checkpoint.dir``.
    """
    store = source if isinstance(source, Store) else Store(spark, source)
    return store.branch(output or new_temp_path(spark, "output"))


def read_table(tables: Tables, table: Table) -> DataFrame:
    """Read the rows matching a table definition, filling missing extra columns with nulls."""
    df = tables[table.name]
    if missing := [field for field in table.extras if field.name not in df.columns]:
        df = df.withColumns(
            {field.name: lit(None).cast(field.sql_type) for field in missing}
        )
    return (
        df.filter(col("booking_type") == table.booking_type)
        if table.booking_type
        else df
    )


def checksum(*columns: str) -> Column:
    """Return an additive, order-independent checksum aggregate over the given columns.

    Including it in a batch label makes rerunning a job on the same input a no-op.
    """
    return F.sum(shiftrightunsigned(xxhash64(*columns), 1).cast("decimal(28,0)"))
