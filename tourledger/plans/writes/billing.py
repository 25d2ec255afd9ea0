"""Automated invoicing of service fees."""

import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    length,
    lit,
    regexp_extract,
    unix_date,
    when,
)

from tourledger.clock import NOW, TODAY
from tourledger.functions.text import fold
from tourledger.model.fields import Table
from tourledger.model.tables import INVOICES
from tourledger.operators.bookings import BOOKING_KEY, TYPES_BY_TABLE, get_bookings
from tourledger.operators.conform import apply_defaults, get_max_key, refresh_updated_at
from tourledger.operators.frames import run_concurrently
from tourledger.operators.lookups import lookup_join
from tourledger.operators.sequences import over_large_groups, long_row_number
from tourledger.plans.reports.finance import get_unbilled_bookings
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, Store, StoreSource, open_store

# Write-ahead log of each billed booking's fee and invoice, saved before either table is modified.
BILLED_FEES = "billed_fees"
_LABEL_PREFIX = "fees-"
_DRAFT_INVOICE_COLUMNS = (
    "invoice_id",
    "client_id",
    "invoice_number",
    "invoice_date",
    "payment_terms",
    "total_amount",
)


def draft_fee_invoices(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    today: date = TODAY,
    now: datetime = NOW,
) -> DataFrame:
    """Draft one invoice per client for its unbilled service fees, and link the bookings to it.

    Fees match ``unbilled_service_fees``. A client is skipped if its total is not positive or
    overflows the invoice amount column. The fees to bill are logged first, then the bookings are
    linked, and the invoices are written last. An interrupted run is completed by the next one, so
    no booking is billed twice and no invoice is left without its bookings.
    """
    store = open_store(spark, source, output)
    label = store.last_label(BILLED_FEES, _LABEL_PREFIX)
    if not label or store.has_batch(INVOICES.name, label):
        label = _LABEL_PREFIX + uuid.uuid4().hex
        store.append(BILLED_FEES, _get_fees_to_bill(store, today), label)
    billed_fees = store.read_batch(BILLED_FEES, label)

    def link_bookings(table: Table) -> DataFrame:
        table_fees = billed_fees.filter(
            col("booking_type").isin(*TYPES_BY_TABLE[table])
        )
        invoice_links = table_fees.withColumnRenamed("booking_id", table.key).select(
            *table.identity, "invoice_id"
        )
        bookings = (
            store[table.name]
            .drop("invoice_id")
            .join(invoice_links, list(table.identity))
        )
        return store.upsert(
            table.name,
            bookings.withColumns(refresh_updated_at(table, lit(True), now)),
            label,
        )

    linked_dfs = run_concurrently(
        spark, [partial(link_bookings, table) for table in TYPES_BY_TABLE]
    )
    invoices = store.append(
        INVOICES.name, _build_draft_invoices(billed_fees, now), label
    )
    bookings_by_table = {
        table.name: df for table, df in zip(TYPES_BY_TABLE, linked_dfs, strict=True)
    }
    booking_counts = (
        get_bookings(bookings_by_table, "invoice_id")
        .groupBy("invoice_id")
        .agg(count("*").alias("bookings"))
    )
    return invoices.join(booking_counts, "invoice_id").select(
        "client_id",
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "due_date",
        "payment_terms",
        "status",
        "currency",
        "total_amount",
        "bookings",
    )


def _get_fees_to_bill(store: Store, today: date) -> DataFrame:
    priced_bookings = get_unbilled_bookings(store, today).filter("fee IS NOT NULL")
    fees, max_invoice_id = run_concurrently(
        store.spark,
        [
            lambda: materialize(
                priced_bookings.select(*BOOKING_KEY, "client_id", "fee")
            ),
            lambda: get_max_key(
                store, INVOICES, get_bookings(store, "invoice_id").select("invoice_id")
            ),
        ],
    )
    total_amount = (
        F.sum("fee").try_cast(INVOICES["total_amount"].sql_type).alias("total_amount")
    )
    clients = store["client_accounts"].selectExpr(
        "cid AS client_id",
        f"nvl(net_terms, {INVOICES['payment_terms'].default}) AS payment_terms",
    )
    client_totals = (
        fees.groupBy("client_id")
        .agg(total_amount)
        .filter("total_amount > 0")
        .join(clients, "client_id")
    )
    drafts = client_totals.withColumn("invoice_date", lit(today))
    numbered_drafts = over_large_groups(
        drafts, ["invoice_date"], ["client_id"], place=long_row_number()
    )
    invoices = _with_unique_invoice_numbers(
        numbered_drafts.withColumn("invoice_id", col("place") + max_invoice_id), store
    )
    return lookup_join(
        fees, invoices.select(*_DRAFT_INVOICE_COLUMNS), ["client_id"], "inner"
    )


def _with_unique_invoice_numbers(drafts: DataFrame, store: Store) -> DataFrame:
    """Number drafts ``FEE-<id>``, with ``R`` suffixes to avoid colliding with existing numbers."""
    pattern = r"\Afee-(\d+)(r*)\z"
    normalized_numbers = store[INVOICES.name].select(
        fold("invoice_number").alias("number")
    )
    suffix_lengths = (
        normalized_numbers.filter(col("number").rlike(pattern))
        .groupBy(
            regexp_extract("number", pattern, 1).try_cast("bigint").alias("invoice_id")
        )
        .agg((F.max(length(regexp_extract("number", pattern, 2))) + 1).alias("marks"))
    )
    invoice_number = expr("concat('FEE-', invoice_id, repeat('R', nvl(marks, 0)))")
    return drafts.join(suffix_lengths, "invoice_id", "left").withColumn(
        "invoice_number", invoice_number
    )


def _build_draft_invoices(billed_fees: DataFrame, now: datetime) -> DataFrame:
    due_epoch_day = unix_date("invoice_date").cast("bigint") + col("payment_terms")
    is_valid_date = due_epoch_day.between(
        *(unix_date(expr(f"DATE '{bound}'")) for bound in (date.min, date.max))
    )
    due_date = when(is_valid_date, date_from_unix_date(due_epoch_day.try_cast("int")))
    drafts = billed_fees.select(*_DRAFT_INVOICE_COLUMNS).distinct()
    return apply_defaults(
        drafts.withColumns({"due_date": due_date, "subtotal": col("total_amount")}),
        INVOICES,
        now,
    )
