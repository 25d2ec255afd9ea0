"""Jobs that validate multiple export kinds against the current state of the store."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from tourledger.clock import NOW
from tourledger.model.exports import ExportLayout, get_layouts
from tourledger.operators.cells import BLANK, summarize_export_files, has_header
from tourledger.operators.frames import run_concurrently, union_all
from tourledger.operators.lookups import semi_join, lookup_join, anti_join
from tourledger.operators.staging import (
    LINEAGE_COLUMNS,
    REJECTED,
    ExportBatch,
    deliveries,
    batch_label_prefix,
    build_target_rows,
    get_rejected_records,
    stage_records,
)
from tourledger.plans.migration.loader import QUARANTINE, read_loaded_rows, prepare
from tourledger.sources.export_folder import export_records, write_export_folder
from tourledger.sources.files import materialize
from tourledger.sources.store import (
    Location,
    Source,
    StoreSource,
    open_store,
    open_tables,
)

log = logging.getLogger(__name__)

# The kinds that the legacy system exports regularly.
REGULAR_KINDS = (
    "travelers",
    "air",
    "hotel_transient",
    "hotel_group",
    "other",
    "credits",
)
RECORDS_TO_REPAIR = "records_to_repair"


def quarantine_export_records(
    spark: SparkSession,
    source: StoreSource,
    *,
    exports: Location | None = None,
    output: Location | None = None,
    kinds: Sequence[str] = REGULAR_KINDS,
) -> DataFrame:
    """Quarantine every record that would fail validation, so that staff can fix and resubmit it.

    The records are written unchanged to ``records_to_repair``, with their header and rejection
    reasons. Nothing is loaded, and each run overwrites that table. The result has one row per
    record, column and failed rule, and contains no cell values.
    """
    store = open_store(spark, source, output)
    batches = deliveries(
        export_records(spark, store, exports, kinds), get_layouts(kinds)
    )

    def materialize_rejected(batch: ExportBatch) -> DataFrame:
        return materialize(get_rejected_records(stage_records(batch, store)))

    rejected_dfs = run_concurrently(
        spark, [partial(materialize_rejected, batch) for batch in batches]
    )
    written = store.replace(RECORDS_TO_REPAIR, union_all(rejected_dfs))
    return written.select("source_id", "file_name", "export_kind", inline("reasons"))


def export_quarantine(
    spark: SparkSession,
    source: Source,
    folder: Location,
    *,
    table_name: str = QUARANTINE,
) -> DataFrame:
    """Write quarantined records as CSV files to a new folder and return record counts per file.

    ``table_name`` is ``quarantined_records`` or ``records_to_repair``. Once staff have fixed the
    files, the folder can be passed to any load as ``exports``.
    """
    records = open_tables(spark, source)[table_name].drop("reasons").distinct()
    write_export_folder(records, folder)
    return records.groupBy("export_kind", "file_name").agg(count("*").alias("records"))


def load_files_all_or_nothing(
    spark: SparkSession,
    source: StoreSource,
    *,
    exports: Location | None = None,
    output: Location | None = None,
    kinds: Sequence[str] = REGULAR_KINDS,
    now: datetime = NOW,
) -> DataFrame:
    """Load each file atomically: a single invalid record rejects the whole file.

    Every record is validated against its file's export kind, so each file has one target table.
    Its rows are committed in one batch after all files have been validated. If that write fails,
    the batch's files are rolled back and the other kinds continue. Previously loaded records are
    skipped, so the job can be rerun after an interruption, after fixes, or when new data arrives.
    The result has one row per file with its outcome (mislabelled, empty, rolled_back or committed)
    and the number of its rows found in the target tables.
    """
    store = open_store(spark, source, output)
    records = export_records(spark, store, exports, kinds)
    layouts = get_layouts(kinds)
    files = materialize(_classify_files(records, layouts))
    file_kinds = files.select("file_name", "export_kind")
    reclassified = lookup_join(
        records.drop("export_kind"), file_kinds, ["file_name"], "inner"
    )
    batches = deliveries(
        reclassified, [replace(layout, foreign_headers=()) for layout in layouts]
    )
    prepared = run_concurrently(
        spark, [partial(prepare, store, batch) for batch in batches]
    )
    files = materialize(
        _summarize_file_outcomes(files, [staged for staged, _ in prepared])
    )
    valid_files = files.filter("outcome = 'committed'").selectExpr(
        "file_name AS source_file"
    )

    def commit_batch(batch: ExportBatch, staged: DataFrame, max_key: int) -> DataFrame:
        """Write the batch's valid files and return the source file name of each stored row."""
        layout = batch.layout
        rows = build_target_rows(staged, batch, max_key, now).join(
            valid_files, "source_file"
        )
        try:
            new_rows = anti_join(rows, read_loaded_rows(store, layout), LINEAGE_COLUMNS)
            store.append(
                layout.table.name,
                new_rows,
                batch_label_prefix(layout) + uuid.uuid4().hex,
            )
        except Exception:
            log.exception("rolled back the %s files", layout.kind)
        return semi_join(rows, read_loaded_rows(store, layout), LINEAGE_COLUMNS).select(
            "source_file"
        )

    prepared_batches = zip(batches, prepared, strict=True)
    stored_dfs = run_concurrently(
        spark,
        [
            partial(commit_batch, batch, *staging_result)
            for batch, staging_result in prepared_batches
        ],
    )
    counts = (
        union_all(stored_dfs).groupBy(col("source_file").alias("file_name")).count()
    )
    has_count_mismatch = expr(
        "outcome = 'committed' AND NOT count <=> records_read - records_blank"
    )
    reconciled_columns = {
        "outcome": when(has_count_mismatch, "rolled_back").otherwise(col("outcome")),
        "rows_written": coalesce("count", lit(0)),
    }
    return (
        files.join(counts, "file_name", "left")
        .withColumns(reconciled_columns)
        .drop("count")
    )


def _classify_files(records: DataFrame, layouts: Sequence[ExportLayout]) -> DataFrame:
    """Return the files of the selected kinds, flagging those whose header indicates another kind."""
    kind = col("export_kind")
    header_checks = (
        when(kind == layout.kind, has_header(*layout.foreign_headers))
        for layout in layouts
    )
    files = summarize_export_files(records).withColumn(
        "is_mislabelled", coalesce(*header_checks)
    )
    return files.filter("is_mislabelled IS NOT NULL").drop("headers")


def _summarize_file_outcomes(
    files: DataFrame, staged_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return the outcome and record counts for each file."""
    outcomes = union_all(
        df.select("file_name", "source_id", "outcome") for df in staged_dfs
    )
    is_rejected = col("outcome") == REJECTED
    counts = outcomes.groupBy("file_name").agg(
        count_if(col("outcome") == BLANK).alias("blank"),
        count_if(is_rejected).alias("bad"),
        F.min(when(is_rejected, col("source_id"))).alias("first_bad"),
    )
    outcome = (
        when(col("is_mislabelled"), "mislabelled")
        .when(col("blank") == col("records"), "empty")
        .when(col("bad") > 0, "rolled_back")
        .otherwise("committed")
    )
    return (
        files.join(counts, "file_name")
        .withColumn("outcome", outcome)
        .selectExpr(
            "file_name",
            "export_kind",
            "outcome",
            "records AS records_read",
            "blank AS records_blank",
            "if(outcome = 'rolled_back', bad, 0) AS records_bad",
            "if(outcome = 'rolled_back', first_bad, NULL) AS first_bad_source_id",
        )
    )
