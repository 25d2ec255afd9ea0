"""Process insert requests: cast values, assign keys and append with all constraints enforced."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    greatest,
    lit,
    size,
    when,
)

from tourledger.clock import NOW
from tourledger.errors import RejectedInput
from tourledger.model.fields import Table
from tourledger.model.tables import INVOICES, REQUEST_TABLES, CHAUFFEUR_BOOKINGS, TABLES
from tourledger.operators.changes import (
    build_insert_rows,
    with_key_offsets,
    with_new_keys,
)
from tourledger.operators.conform import add_generated_column
from tourledger.operators.constraints import add_reasons, check_unique
from tourledger.operators.frames import run_concurrently, union_all
from tourledger.operators.requests import (
    INSERT,
    REQUEST_ORDER,
    build_insert_requests,
    get_rejected_requests,
    filter_requests,
    get_valid_requests,
    with_text_columns,
    with_typed_columns,
)
from tourledger.plans.writes.batch import WriteBatch, apply_pending
from tourledger.sources.files import materialize
from tourledger.sources.store import (
    Location,
    Source,
    Store,
    StoreSource,
    checksum,
    open_store,
    open_tables,
)


def conform_inserts_with_defaults(
    spark: SparkSession,
    source: Source,
    *,
    table_name: str = CHAUFFEUR_BOOKINGS.name,
    now: datetime = NOW,
) -> DataFrame:
    """Conform a table's parseable insert requests to its schema.

    Omitted columns take their defaults, while explicit nulls are preserved. Values that are invalid
    for their column become null; no requests are rejected here.
    """
    table = TABLES[table_name]
    inserts = filter_requests(
        open_tables(spark, source)["write_requests"], [table], INSERT
    )
    typed_inserts = with_typed_columns(
        with_text_columns(inserts, table).filter("sent IS NOT NULL"), table
    )
    return build_insert_rows(typed_inserts, table, now).selectExpr(
        "request_id", *table.columns
    )


def assign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pending insert's key, generating missing keys per table in request order.

    Generated keys are consecutive and start above all existing and requested keys. They do not
    depend on input partitioning, and no single task has to number an entire table.
    """
    tables = open_tables(spark, source)
    requests = filter_requests(tables["write_requests"], REQUEST_TABLES, INSERT)
    inserts = requests.select("table_name", "record_id", *REQUEST_ORDER).distinct()
    existing_keys = (
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS record_id"
        )
        for table in REQUEST_TABLES
    )
    max_keys = (
        union_all([requests.select("table_name", "record_id"), *existing_keys])
        .groupBy("table_name")
        .agg(greatest(F.max("record_id"), lit(0)).alias("last_key"))
    )
    numbered_inserts = with_key_offsets(inserts.filter("record_id IS NULL"))
    # Safe to broadcast: there is at most one row per declared table.
    keyless_inserts = numbered_inserts.join(broadcast(max_keys), "table_name")
    return union_all(
        [keyless_inserts, inserts.filter("record_id IS NOT NULL")]
    ).selectExpr(
        "request_id",
        "table_name",
        "coalesce(record_id, last_key + key_offset) AS assigned_key",
        "record_id IS NULL AS is_new",
    )


def checked_append(batch: WriteBatch, strict: bool, now: datetime) -> DataFrame:
    """Append the inserts in a batch that satisfy all constraints, and quarantine the rest.

    Returns each ``request_id`` with its ``outcome`` (unsound, orphaned, duplicate or appended) and
    the row as written. With ``strict``, any invalid request raises ``RejectedInput`` and
    nothing is written.
    """
    table = batch.table
    validated_requests, max_key = run_concurrently(
        batch.store.spark, [batch.screen, batch.last_key]
    )
    valid_requests = get_valid_requests(validated_requests).withColumn(
        table.key, col("record_id")
    )
    unique_fields = [table[table.key], *table.unique_fields]
    duplicates = materialize(
        check_unique(valid_requests, unique_fields, REQUEST_ORDER, batch.stored_rows())
    )
    checked_requests = add_reasons(validated_requests, duplicates, "request_id")
    if strict and (rejected_count := get_rejected_requests(checked_requests).count()):
        raise RejectedInput(
            f"{rejected_count} inserts for {table.name} break a rule, so none was written"
        )

    insert_df = build_insert_rows(
        with_new_keys(get_valid_requests(checked_requests), max_key), table, now
    )
    written_df = batch.commit(batch.store.append, insert_df, checked_requests)
    outcome = (
        when(~col("is_sound"), "unsound")
        .when(array_contains("reasons.rule", "orphaned"), "orphaned")
        .when(size("reasons") > 0, "duplicate")
        .otherwise("appended")
    )
    return checked_requests.select("request_id", outcome.alias("outcome")).join(
        written_df, "request_id", "left"
    )


def insert_rows(
    store: Store,
    table: Table,
    df: DataFrame,
    *,
    strict: bool = True,
    now: datetime = NOW,
) -> DataFrame:
    """Insert a DataFrame into a table with SQL INSERT semantics.

    Columns are matched by name and may be typed or strings. Omitted columns take their defaults,
    missing keys are generated sequentially, and timestamps are set automatically. By default, one
    invalid row rejects the whole batch. Returns the result of ``checked_append``.
    """
    requests = materialize(build_insert_requests(df, table, now))
    content_hash = requests.agg(checksum("request_id", "record_id", "payload")).first()[
        0
    ]
    batch = WriteBatch(
        store, table, requests, f"rows-{table.name}-{content_hash}", is_pending=False
    )
    return checked_append(batch, strict, now)


def checked_append_invoices(
    spark: SparkSession,
    source: StoreSource,
    *,
    output: Location | None = None,
    strict: bool = False,
    now: datetime = NOW,
) -> DataFrame:
    """Append new invoices, enforcing all constraints, including unique keys and invoice numbers."""
    append_fn = partial(checked_append, strict=strict, now=now)
    outcomes = apply_pending(
        open_store(spark, source, output), INVOICES, [INSERT], append_fn
    )
    return add_generated_column(outcomes, INVOICES).select(
        "request_id",
        "outcome",
        "invoice_id",
        "client_id",
        "invoice_number",
        "invoice_date",
        "due_date",
        "status",
        "total_amount",
        "paid_amount",
        "balance_due",
        "currency",
        "payment_terms",
    )
