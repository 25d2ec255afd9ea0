"""Load a single export kind: validate the records, write the results and log the outcome.

Loads are idempotent. Every write has a batch label derived from the input content, so a rerun on
the same input only completes the missing writes. Every loaded row also carries lineage: the file
name and content of its source record. When files are added, appended to or corrected, only the
records that are not yet stored are loaded.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tourledger.errors import RejectedInput
from tourledger.model.exports import LAYOUTS, ExportLayout
from tourledger.model.tables import CLIENTS, TABLES, TRAVELERS
from tourledger.operators.cells import BLANK, has_header, with_parsed_cells
from tourledger.operators.conform import get_max_key
from tourledger.operators.frames import run_concurrently, create_literal_df
from tourledger.operators.lookups import anti_join
from tourledger.operators.staging import (
    LINEAGE_COLUMNS,
    REJECTED,
    SKIPPED,
    ExportBatch,
    batch_label_prefix,
    build_target_rows,
    get_rejected_records,
    stage_records,
    with_lineage,
)
from tourledger.sources.files import materialize, scratch_scope
from tourledger.sources.store import Store, Tables

log = logging.getLogger(__name__)

LOAD_LOG = "load_log"
QUARANTINE = "quarantined_records"
POSTPONED_FILES = "held_back_files"


@dataclass(frozen=True)
class LoadReport:
    """A load log entry. ``status`` is loaded, missing, failed or postponed.

    ``rows_loaded`` counts the records currently stored, whether by this run or an earlier one.
    """

    export_kind: str
    load_order: int
    status: str
    records_read: int = 0
    records_skipped: int = 0
    records_blank: int = 0
    records_rejected: int = 0
    rows_loaded: int = 0
    message: str | None = None


REPORT_SCHEMA = (
    "export_kind string, load_order int, status string, records_read bigint, "
    "records_skipped bigint, records_blank bigint, records_rejected bigint, rows_loaded bigint, "
    "message string"
)


def group_into_stages(batches: Sequence[ExportBatch]) -> list[list[ExportBatch]]:
    """Group export batches into stages of concurrent loads, ordered by lookup dependencies."""

    def get_dependency_depth(delivery: ExportBatch) -> int:
        dependencies = delivery.layout.looks_up
        return (
            2
            if TRAVELERS.name in dependencies
            else 1 if CLIENTS.name in dependencies else 0
        )

    return [
        list(stage)
        for _, stage in groupby(
            sorted(batches, key=get_dependency_depth), key=get_dependency_depth
        )
    ]


def prepare(
    tables: Tables,
    delivery: ExportBatch,
    indexes: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, int]:
    """Return the staged records, materialized for reuse, and the target table's maximum key."""
    staged, max_key = run_concurrently(
        delivery.records.sparkSession,
        [
            lambda: materialize(stage_records(delivery, tables, indexes)),
            lambda: get_max_key(tables, delivery.layout.table),
        ],
    )
    return staged, max_key


def read_loaded_rows(store: Store, layout: ExportLayout) -> DataFrame:
    """Read all rows of an export kind as loaded, with ``source_id`` and ``LINEAGE_COLUMNS``."""
    table_name = layout.table.name
    schema = f"{TABLES[table_name].schema}, source_id bigint, source_file string, source_content binary"
    return store.read_batches(table_name, batch_label_prefix(layout), schema)


def exclude_loaded_records(store: Store, delivery: ExportBatch) -> ExportBatch:
    """Return the export batch without the records that have already been loaded."""
    layout = delivery.layout
    if not store.last_label(layout.table.name, batch_label_prefix(layout)):
        return delivery
    new_records = anti_join(
        with_lineage(delivery.records), read_loaded_rows(store, layout), LINEAGE_COLUMNS
    )
    return replace(delivery, records=new_records.drop(*LINEAGE_COLUMNS))


def build_load_report(
    staged: DataFrame, delivery: ExportBatch, status: str = "loaded"
) -> LoadReport:
    """Report record counts by outcome. Records that were not staged count as previously loaded."""
    kind = delivery.layout.kind
    outcomes = (SKIPPED, BLANK, REJECTED)
    excluded_counts = staged.agg(
        *(count_if(col("outcome") == outcome) for outcome in outcomes)
    ).first()
    counts = (delivery.size, *excluded_counts, delivery.size - sum(excluded_counts))
    return LoadReport(
        kind,
        list(LAYOUTS).index(kind) + 1,
        status if delivery.size else "missing",
        *counts,
    )


def build_incomplete_load_report(
    store: Store, delivery: ExportBatch, status: str
) -> LoadReport:
    """Report on an incomplete load. Unloaded records count as rejected unless skipped or blank."""
    records = exclude_loaded_records(store, delivery).records
    is_foreign = has_header(*delivery.layout.foreign_headers)
    outcome = when(col("is_foreign"), SKIPPED).when(col("state") == BLANK, BLANK)
    parsed = with_parsed_cells(
        records, (), delivery.header_lines, is_foreign=is_foreign
    )
    return build_load_report(
        parsed.withColumn("outcome", outcome.otherwise(REJECTED)), delivery, status
    )


def quarantine_rejected_records(
    store: Store, staged: DataFrame, delivery: ExportBatch
) -> None:
    """Append rejected records to the quarantine table, skipping those already quarantined."""
    rejected = get_rejected_records(staged)
    if store.last_label(QUARANTINE, batch_label_prefix(delivery.layout)):
        quarantined = with_lineage(store[QUARANTINE])
        join_keys = [*LINEAGE_COLUMNS, "export_kind"]
        rejected = anti_join(with_lineage(rejected), quarantined, join_keys).drop(
            *LINEAGE_COLUMNS
        )
    store.append(QUARANTINE, rejected, delivery.label)


@scratch_scope()
def run_load(
    store: Store,
    delivery: ExportBatch,
    strict: bool,
    now: datetime,
    indexes: Mapping[str, DataFrame] | None = None,
) -> LoadReport:
    """Load an export batch into the store, unless already loaded, and return its load report."""
    layout, label = delivery.layout, delivery.label
    if store.has_batch(LOAD_LOG, label):
        return LoadReport(*store.read_batch(LOAD_LOG, label).drop("logged_at").first())

    pre_load_store = store.without(label)
    staged, max_key = prepare(
        pre_load_store, exclude_loaded_records(pre_load_store, delivery), indexes
    )
    if strict and (
        rejected_count := build_load_report(staged, delivery).records_rejected
    ):
        raise RejectedInput(
            f"{rejected_count} of {delivery.size} {layout.kind} records break a rule"
        )
    actions = [
        lambda: build_load_report(staged, delivery),
        lambda: build_target_rows(staged, delivery, max_key, now),
        lambda: quarantine_rejected_records(store, staged, delivery),
    ]
    if layout.foreign_headers:
        skipped_by_file = staged.filter(col("outcome") == SKIPPED).groupBy(
            "file_name", "export_kind"
        )
        actions.append(
            lambda: store.append(
                POSTPONED_FILES, skipped_by_file.agg(count("*").alias("records")), label
            )
        )
    report, rows, *_ = run_concurrently(store.spark, actions)
    # Commit the rows last, so they only become visible once all excluded records are accounted for.
    store.append(layout.table.name, rows, label)
    write_load_log(store, report, now, label)
    return report


def write_load_log(
    store: Store, report: LoadReport, now: datetime, label: str | None = None
) -> None:
    """Append a report to the load log. Passing the export batch's label marks its load complete."""
    log.info("%s", report)
    entry = create_literal_df(store.spark, [astuple(report)], REPORT_SCHEMA)
    store.append(
        LOAD_LOG, entry.withColumn("logged_at", lit(now)), label or uuid.uuid4().hex
    )
