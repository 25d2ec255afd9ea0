"""Tests for the Parquet store and the shared folder for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import isnull, lit, raise_error

from tests.support import rows, values, write_table
from tourledger import Store
from tourledger.model.tables import INVOICES
from tourledger.operators.frames import run_concurrently, create_literal_df
from tourledger.sources.files import (
    glob,
    materialize,
    materialize_by,
    scratch_scope,
    get_shared_folder,
)
from tourledger.sources.store import IS_REMOVED, checksum


@pytest.fixture
def store(spark, store_of, output):
    return Store(spark, store_of(invoices=[{"notes": "old"}, {"notes": "old"}])).branch(
        output
    )


@pytest.fixture
def notes(spark):
    return lambda *pairs: create_literal_df(
        spark, pairs, "invoice_id bigint, notes string"
    )


def test_append_matches_columns_by_name_without_modifying_source(spark, store, notes):
    store.append("invoices", notes((3, "new")).select("notes", "invoice_id"), "first")
    assert store["invoices"].columns == INVOICES.columns
    assert rows(store["invoices"], "invoice_id", "notes") == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
    ]
    assert Store(spark, store.folders[0])["invoices"].count() == 2


def test_append_casts_columns_to_schema_types(spark, store):
    store.append(
        "invoices", spark.sql("SELECT '3' AS invoice_id, 7 AS total_amount"), "loose"
    )
    assert rows(store["invoices"], "invoice_id", "total_amount") == [
        (1, 1),
        (2, 1),
        (3, 7),
    ]


def test_append_is_idempotent_per_label_and_empty_input_adds_no_rows(store, notes):
    store.append("invoices", notes((3, "new")), "same")
    assert rows(store.append("invoices", notes((4, "again")), "same")) == [(3, "new")]
    store.append("invoices", notes(), "empty")
    assert values(store["invoices"], "invoice_id") == [1, 2, 3]


def test_uncommitted_batch_is_ignored_and_can_be_retried(store, notes):
    write_table(
        f"{store.folder}/invoices/00000001.append.load.dead/part.parquet",
        "invoices",
        [{}],
    )
    with pytest.raises(SparkRuntimeException):
        failing_df = (
            notes((9, "x"))
            .repartition(1)
            .withColumn("notes", raise_error("lost").cast("string"))
        )
        store.append("invoices", failing_df, "load")
    assert not store.has_batch("invoices", "load")
    store.append("invoices", notes((3, "new")), "load")
    assert values(store["invoices"], "invoice_id") == [1, 2, 3]


def test_snapshot_supersedes_earlier_batches_but_keeps_them_readable(store, notes):
    store.append("invoices", notes((3, "new")), "first")
    previous_df = store["invoices"]
    store.replace("invoices", previous_df.filter("invoice_id > 1"), "snapshot")
    store.append("invoices", notes((4, "newer")), "second")
    assert values(store["invoices"], "invoice_id") == [2, 3, 4]
    assert values(previous_df, "invoice_id") == [1, 2, 3]
    assert values(store.without("snapshot")["invoices"], "invoice_id") == [1, 2, 3, 4]


def test_upsert_keeps_latest_row_per_key(store, notes):
    store.upsert("invoices", notes((1, "first"), (3, "first"), (4, "first")), "a")
    changes_df = notes((1, "second"), (4, None)).withColumn(IS_REMOVED, isnull("notes"))
    store.upsert("invoices", changes_df, "b")
    store.append("invoices", notes((5, "added")), "c")
    expected = [(1, "second"), (2, "old"), (3, "first"), (5, "added")]
    assert rows(store["invoices"], "invoice_id", "notes") == expected
    store.compact("invoices")
    assert rows(store["invoices"], "invoice_id", "notes") == expected
    assert all(".replace." in path for path in store["invoices"].inputFiles())


def test_incremental_compaction_limits_batches_read_and_preserves_rows(store, notes):
    expected, batch_counts = {1: "old", 2: "old"}, []
    for i in range(50):
        key, is_removed = (i % 7, i % 5 == 0) if i > 11 else (10 + i, False)
        write = store.upsert if i > 11 else store.append
        batch_df = notes((key, str(i))).withColumn(IS_REMOVED, lit(is_removed))
        write("invoices", batch_df, f"batch{i}")
        store.tidy("invoices")
        expected[key] = None if is_removed else str(i)
        batch_counts.append(
            len({Path(path).parent for path in store["invoices"].inputFiles()})
        )
    store.upsert("invoices", notes((1, "replayed")), "batch15")
    assert dict(rows(store["invoices"], "invoice_id", "notes")) == {
        key: text for key, text in expected.items() if text
    }
    assert max(batch_counts) == 9


def test_missing_table_and_invalid_label_raise_errors(store, notes):
    assert "ledger" not in store
    with pytest.raises(FileNotFoundError, match="ledger"):
        store["ledger"]
    with pytest.raises(ValueError, match="label"):
        store.append("invoices", notes(), "../elsewhere")


def test_checksum_depends_on_values_and_duplicates_but_not_row_order(notes):
    def compute_checksum(*pairs):
        return notes(*pairs).agg(checksum("invoice_id", "notes")).first()[0]

    a, b = (1, "a"), (2, "b")
    assert compute_checksum(a, b) == compute_checksum(b, a)
    assert (
        len(
            {
                compute_checksum(),
                compute_checksum(a, a),
                compute_checksum(b, b),
                compute_checksum(a, b),
                compute_checksum(a, b, b),
            }
        )
        == 5
    )


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(get_shared_folder(spark)).name in Path(path).parts


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    def write_scratch_file():
        return materialize(spark.range(3, numPartitions=1)).inputFiles()[0]

    unscoped_path = write_scratch_file()
    with scratch_scope():
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
    assert [bool(glob(spark, path)) for path in (unscoped_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"


def test_materialize_by_preserves_rows_and_nulls_unlisted_partition_values(spark):
    data = [("air", 1), ("air", 1), ("rail", None), ("AIR", 2), ("", 3), (None, 4)]
    df = spark.createDataFrame(data, "kind string, id bigint")
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    materialized_df = materialize_by(df, "kind", ["air", "rail"])
    assert rows(materialized_df) == [(None, 2), (None, 3), (None, 4), *data[:3]]
    assert not rows(materialize_by(df.limit(0), "kind", ["air"]))
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
