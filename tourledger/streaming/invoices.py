"""Streaming invoice updates from write requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tourledger.clock import NOW
from tourledger.model.tables import INVOICES, WRITE_REQUESTS
from tourledger.operators.changes import (
    last_setting,
    build_update_columns,
    has_changed_values,
)
from tourledger.operators.conform import add_generated_column, refresh_updated_at
from tourledger.operators.frames import run_concurrently
from tourledger.operators.lookups import semi_join, filter_to_key_range
from tourledger.operators.requests import (
    UPDATE,
    get_rejected_requests,
    filter_requests,
    validate_table_requests,
    get_valid_requests,
)
from tourledger.plans.writes.batch import QUARANTINE
from tourledger.sources.files import materialize
from tourledger.sources.store import Store, StoreSource
from tourledger.streaming.runner import Feed

# State table holding the latest value per invoice and column, and the request that set it.
INVOICE_SETTINGS = "invoice_settings"
_KEY = [INVOICES.key]


def stream_invoice_updates(
    spark: SparkSession, source: StoreSource, *, now: datetime = NOW, **options
) -> DataFrame:
    """Upsert incoming updates into the invoices table and return the invoices that received any.

    Each column is resolved last-write-wins by request time. The merge is order-independent and
    idempotent, so late and retried requests need no special handling. Accepts ``Feed`` options.
    """
    feed = Feed(spark, source, WRITE_REQUESTS, **options)
    store = feed.store

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        pre_batch_store = store.without(batch_label)
        validated_df = materialize(
            validate_table_requests(batch_df, INVOICES, pre_batch_store)
        )
        settings_df = _merge_latest_settings(
            get_valid_requests(validated_df), pre_batch_store
        )
        written_df, _ = run_concurrently(
            spark,
            [
                lambda: store.upsert(INVOICE_SETTINGS, settings_df, batch_label),
                lambda: store.append(
                    QUARANTINE, get_rejected_requests(validated_df), batch_label
                ),
            ],
        )
        update_exprs = {
            **build_update_columns(INVOICES),
            **refresh_updated_at(INVOICES, has_changed_values(INVOICES), now),
        }
        existing_df = filter_to_key_range(
            pre_batch_store[INVOICES.name], written_df, INVOICES.key
        )
        updated_df = existing_df.join(written_df, _KEY).withColumns(update_exprs)
        store.upsert(
            INVOICES.name, updated_df.selectExpr(*INVOICES.columns), batch_label
        )

    output_tables = {INVOICE_SETTINGS: _KEY, INVOICES.name: _KEY}
    feed.run_into(
        lambda requests_df: filter_requests(requests_df, [INVOICES], UPDATE),
        write_batch,
        output_tables,
    )
    updated_invoices_df = store[INVOICES.name].join(
        store.read(INVOICE_SETTINGS, _KEY), _KEY
    )
    return add_generated_column(updated_invoices_df, INVOICES).select(
        *_KEY,
        "status",
        "due_date",
        "total_amount",
        "paid_amount",
        "balance_due",
        "last_requested_at",
    )


def _merge_latest_settings(valid_df: DataFrame, pre_batch_store: Store) -> DataFrame:
    """Merge the latest column values of the batch's invoices with state from earlier batches."""
    incoming_df = valid_df.groupBy(col("record_id").alias(INVOICES.key)).agg(
        F.max("requested_at").alias("last_requested_at"),
        *map(last_setting, INVOICES.writable),
    )
    if INVOICE_SETTINGS not in pre_batch_store:
        return incoming_df
    batch_keys_df = valid_df.selectExpr(f"record_id AS {INVOICES.key}")
    existing_df = semi_join(
        pre_batch_store.read(INVOICE_SETTINGS, _KEY), batch_keys_df, _KEY
    )
    latest_exprs = (
        F.max(name).alias(name) for name in incoming_df.columns if name not in _KEY
    )
    return incoming_df.unionByName(existing_df).groupBy(*_KEY).agg(*latest_exprs)
