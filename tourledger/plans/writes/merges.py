"""Jobs that apply updates and deletes. Each writes a new full snapshot of its table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from tourledger.clock import NOW
from tourledger.model.tables import AUDIT_LOG, INVOICES, HOTEL_BOOKINGS, TABLES
from tourledger.operators.changes import (
    apply_changes,
    build_audit_entries,
    check_target_state,
    compute_net_changes,
    diff_snapshots,
    with_new_keys,
)
from tourledger.operators.conform import (
    apply_defaults,
    add_generated_column,
    get_max_key,
)
from tourledger.operators.constraints import add_reasons
from tourledger.operators.frames import run_concurrently
from tourledger.operators.requests import CHANGE_KINDS, UPDATE, get_valid_requests
from tourledger.operators.sequences import over_large_groups, long_row_number
from tourledger.plans.writes.batch import WriteBatch, apply_pending
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, StoreSource, open_store


def apply_updates(batch: WriteBatch, now: datetime) -> DataFrame:
    """Apply a batch of updates in request order and return the new snapshot."""
    key = batch.table.key
    validated_requests = batch.screen()
    valid_requests = get_valid_requests(validated_requests)
    unmatched_requests = valid_requests.join(
        batch.stored_rows().selectExpr(f"{key} AS record_id"), "record_id", "anti"
    )
    violations = unmatched_requests.selectExpr(
        "request_id", f"'{key}' AS column_name", "'no_such_row' AS rule"
    )
    checked_requests = add_reasons(validated_requests, violations, "request_id")
    return batch.commit(
        batch.store.replace,
        build_merged_rows(batch, valid_requests, now),
        checked_requests,
    )


def merge_requests(batch: WriteBatch, now: datetime) -> DataFrame:
    """Apply a batch of inserts, updates and deletes in request order; return the new snapshot.

    Intended for bookings and credits. Tables referenced by foreign keys, or with unique columns
    other than the primary key, cannot be validated per key; use ``apply_write_requests`` for those.
    """
    parent_tables = {
        field.parent for table in TABLES.values() for field in table.foreign_keys
    }
    if batch.table.unique_fields or batch.table.name in parent_tables:
        raise ValueError(f"merging into {batch.table.name} could break its constraints")
    validated_requests, max_key = run_concurrently(
        batch.store.spark, [batch.screen, batch.last_key]
    )
    checked_requests = with_target_state_reasons(batch, validated_requests)
    accepted_requests = with_new_keys(get_valid_requests(checked_requests), max_key)
    return batch.commit(
        batch.store.replace,
        build_merged_rows(batch, accepted_requests, now),
        checked_requests,
    )


def with_target_state_reasons(
    batch: WriteBatch, validated_requests: DataFrame
) -> DataFrame:
    """Add a rejection reason to each valid request that conflicts with its target row's state."""
    violations = check_target_state(
        get_valid_requests(validated_requests), batch.stored_rows(), batch.table
    )
    return add_reasons(validated_requests, materialize(violations), "request_id")


def build_merged_rows(
    batch: WriteBatch, accepted_requests: DataFrame, now: datetime
) -> DataFrame:
    """Return the table snapshot that results from applying the batch's accepted requests."""
    net_changes = materialize(compute_net_changes(accepted_requests, batch.table))
    return apply_changes(batch.stored_rows(), net_changes, batch.table, now)


def apply_invoice_updates(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Apply pending invoice updates and return every invoice with its new balance.

    Updates are last-write-wins per column. ``updated_at`` is refreshed only if a request changed
    a value. The old snapshot stays readable while the new one is written.
    """
    store = open_store(spark, source, output)
    updated_df = apply_pending(
        store, INVOICES, [UPDATE], partial(apply_updates, now=now)
    )
    return add_generated_column(updated_df, INVOICES).select(
        "invoice_id",
        "status",
        "due_date",
        "total_amount",
        "paid_amount",
        "balance_due",
        "requests_applied",
        "changed",
        "updated_at",
    )


def merge_hotel_requests(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Merge pending inserts, updates and deletes into hotel bookings and return the new snapshot.

    A deleted key may be reinserted. Inserts without a key are added last, with generated keys.
    Requests that violate a constraint or conflict with their target row's state are written to
    ``quarantined_requests``. Subsequent runs apply only new requests.
    """
    store = open_store(spark, source, output)
    merged_df = apply_pending(
        store, HOTEL_BOOKINGS, CHANGE_KINDS, partial(merge_requests, now=now)
    )
    origin = when(col("was_inserted"), "inserted").when(
        col("requests_applied") > 0, "updated"
    )
    return add_generated_column(merged_df, HOTEL_BOOKINGS).select(
        "hotel_id",
        origin.otherwise("stored").alias("origin"),
        "client_id",
        "traveler_id",
        "agent_id",
        "hotel_name",
        "check_in_date",
        "check_out_date",
        "number_of_nights",
        "room_type",
        "gross_total",
        "currency",
        "confirmation_number",
        "status",
        "cca_needed",
    )


def audit_snapshot_changes(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    user_id: int | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Merge pending hotel booking requests and record the net changes in the audit log.

    The before and after snapshots are diffed, so changes that cancel out are not logged. Each
    changed booking gets one entry in ``audit_log``; the result has one row per changed value.
    """
    store = open_store(spark, source, output)

    def merge_and_log(batch: WriteBatch) -> DataFrame:
        before_df = batch.stored_rows()
        after_df = merge_requests(batch, now)
        changes = materialize(diff_snapshots(before_df, after_df, HOTEL_BOOKINGS))
        entries = build_audit_entries(changes, HOTEL_BOOKINGS, user_id)
        numbered_entries = over_large_groups(
            entries, ["table_name"], ["record_id"], log_id=long_row_number()
        )
        keyed_entries = numbered_entries.withColumn(
            "log_id", col("log_id") + get_max_key(batch.before, AUDIT_LOG)
        )
        store.append(
            AUDIT_LOG.name, apply_defaults(keyed_entries, AUDIT_LOG, now), batch.label
        )
        return changes.select("record_id", "change_kind", inline("changes"))

    return apply_pending(
        store, HOTEL_BOOKINGS, CHANGE_KINDS, merge_and_log, [AUDIT_LOG.name]
    )
