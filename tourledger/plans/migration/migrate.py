"""Full migration: load every export kind into one store in dependency order."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tourledger.clock import NOW, TODAY
from tourledger.model.exports import get_layouts
from tourledger.model.tables import (
    AIR,
    CLIENTS,
    CHAUFFEUR_BOOKINGS,
    HOTEL_BOOKINGS,
    TRAVELERS,
)
from tourledger.operators.frames import run_concurrently, create_literal_df, union_all
from tourledger.operators.lookups import semi_join
from tourledger.operators.staging import (
    NAME_INDEXES,
    LINEAGE_COLUMNS,
    ExportBatch,
    deliveries,
    with_lineage,
)
from tourledger.plans.migration.loader import (
    LOAD_LOG,
    REPORT_SCHEMA,
    LoadReport,
    group_into_stages,
    read_loaded_rows,
    run_load,
    build_incomplete_load_report,
    write_load_log,
)
from tourledger.plans.reports.operations import get_upcoming_bookings
from tourledger.sources.export_folder import export_records
from tourledger.sources.files import materialize, scratch_scope
from tourledger.sources.store import (
    Location,
    Store,
    StoreSource,
    open_store,
    read_table,
)

log = logging.getLogger(__name__)


def migrate_all_exports(
    spark: SparkSession,
    source: StoreSource,
    *,
    exports: Location | None = None,
    output: Location | None = None,
    kinds: Sequence[str] | None = None,
    strict: bool = False,
    now: datetime = NOW,
) -> DataFrame:
    """Load the selected export kinds (all by default) and return one row of counts for each.

    Names also resolve to clients and travelers loaded earlier in the run. A missing export is
    skipped. If a load fails, the others continue unless they depend on its table for name lookups.
    An incomplete load counts the records it failed to store as rejected. Each load's status is
    recorded in ``load_log``. A rerun with the same ``output``, even after new files have arrived,
    loads only the missing records and reports the same counts as an uninterrupted run.
    """
    store = open_store(spark, source, output)
    layouts = get_layouts(kinds)
    records = export_records(spark, store, exports, [layout.kind for layout in layouts])
    reports = migrate(store, deliveries(records, layouts), strict, now)

    rows = union_all(
        read_table(store, layout.table).select(lit(layout.kind).alias("export_kind"))
        for layout in layouts
    )
    table_counts = rows.groupBy("export_kind").agg(count("*").alias("rows_after"))
    load_counts = create_literal_df(spark, map(astuple, reports), REPORT_SCHEMA).drop(
        "status", "message"
    )
    return (
        load_counts.join(table_counts, "export_kind", "left")
        .fillna({"rows_after": 0})
        .orderBy("load_order")
    )


def migrate_then_upcoming_bookings(
    spark: SparkSession,
    source: StoreSource,
    *,
    exports: Location | None = None,
    output: Location | None = None,
    today: date = TODAY,
    days: int = 30,
    now: datetime = NOW,
) -> DataFrame:
    """Migrate clients, travelers, flights, stays and rides, then return the new upcoming bookings.

    These are the migrated bookings that staff must handle first. The result is read back from the
    target tables, and each row has the ``source_id`` of its export record.
    """
    store = open_store(spark, source, output)
    kinds = ["clients", "travelers", "air", "hotel_transient", "chauffeur"]
    batches = deliveries(
        export_records(spark, store, exports, kinds), get_layouts(kinds)
    )
    migrate_or_raise(store, batches, now)

    tables = {table.name: store[table.name] for table in (CLIENTS, TRAVELERS)}
    for batch in batches:
        if (table := batch.layout.table) in (AIR, HOTEL_BOOKINGS, CHAUFFEUR_BOOKINGS):
            tables[table.name] = read_migrated_rows(store, batch)
    return get_upcoming_bookings(tables, today, days, "source_id")


def read_migrated_rows(store: Store, batch: ExportBatch) -> DataFrame:
    """Read the rows loaded from an export batch's records, regardless of which run loaded them."""
    return semi_join(
        read_loaded_rows(store, batch.layout),
        with_lineage(batch.records),
        LINEAGE_COLUMNS,
    )


def migrate_or_raise(
    store: Store, delivered: Sequence[ExportBatch], now: datetime
) -> None:
    """Load the export batches, raising the first failure."""
    _load_in_dependency_order(
        store,
        delivered,
        lambda batch, indexes: run_load(store, batch, False, now, indexes),
    )


def migrate(
    store: Store, delivered: Sequence[ExportBatch], strict: bool, now: datetime
) -> list[LoadReport]:
    """Load the export batches, continuing after failures, and return a report for each."""
    incomplete_tables = set()

    def try_load(batch: ExportBatch, indexes: Mapping[str, DataFrame]) -> LoadReport:
        layout = batch.layout
        status = "missing"
        message = None
        if batch.size and (blocking_tables := layout.looks_up & incomplete_tables):
            # Loading now would reject records just because the names they reference are not loaded yet.
            status = "postponed"
            message = f"waiting for {', '.join(sorted(blocking_tables))}"
        elif batch.size:
            try:
                return run_load(store, batch, strict, now, indexes)
            except Exception as error:
                log.exception("loading %s failed", layout.kind)
                status, message = "failed", str(error).partition("\n\tat ")[0]
        if batch.size:
            incomplete_tables.add(layout.table.name)
        report = replace(
            build_incomplete_load_report(store, batch, status), message=message
        )
        write_load_log(store, report, now)
        return report

    return _load_in_dependency_order(store, delivered, try_load)


@scratch_scope()
def _load_in_dependency_order(
    store: Store, delivered: Sequence[ExportBatch], load: Callable
) -> list[LoadReport]:
    """Run the loads stage by stage, building each shared name index only once.

    A table is loaded before the first stage that uses it for lookups, so its index stays valid.
    """
    reports, indexes = [], {}
    for stage in group_into_stages(delivered):
        pending_layouts = [
            batch.layout
            for batch in stage
            if batch.size and not store.has_batch(LOAD_LOG, batch.label)
        ]
        missing_indexes = [name for name in NAME_INDEXES if name not in indexes]
        shared_indexes = [
            name
            for name in missing_indexes
            if sum(name in layout.looks_up for layout in pending_layouts) > 1
        ]
        build_actions = [
            partial(materialize, NAME_INDEXES[name](store)) for name in shared_indexes
        ]
        indexes.update(
            zip(
                shared_indexes,
                run_concurrently(store.spark, build_actions),
                strict=True,
            )
        )
        reports += run_concurrently(
            store.spark, [partial(load, batch, indexes) for batch in stage]
        )
    return reports
