"""Upsert air exports by ticket number, so that later exports correct earlier ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from tourledger.clock import NOW
from tourledger.model.exports import LAYOUTS
from tourledger.model.tables import AIR
from tourledger.operators.conform import refresh_updated_at
from tourledger.operators.frames import run_concurrently, union_all
from tourledger.operators.lookups import semi_join, anti_join
from tourledger.operators.staging import (
    ACCEPTED,
    deliveries,
    get_loaded_fields,
    build_target_rows,
    get_rejected_records,
)
from tourledger.plans.migration.loader import QUARANTINE, prepare
from tourledger.sources.export_folder import export_records
from tourledger.sources.files import materialize
from tourledger.sources.store import Location, StoreSource, open_store

_TICKET_KEY = ["ticket_number"]
_LAYOUT = LAYOUTS["air"].requiring(*_TICKET_KEY)
_UPDATE_COLUMNS = [
    field.name for field in get_loaded_fields(_LAYOUT) if field.name not in _TICKET_KEY
]


def upsert_air_exports(
    spark: SparkSession,
    source: StoreSource,
    *,
    exports: Location | None = None,
    output: Location | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Upsert the air exports into the stored tickets and return the full updated table.

    Records are deduplicated to the latest per ticket number. Matching bookings are updated with the
    record's non-null values and keep all others, including prices and statuses; new ticket numbers
    are inserted. Rejected records and those without a ticket number are quarantined. The job is
    idempotent. ``outcome`` is inserted, updated, unchanged or untouched (no matching record).
    """
    store = open_store(spark, source, output)
    records = export_records(spark, store, exports, ["air"])
    (batch,) = deliveries(records, [_LAYOUT])
    staged, max_key = prepare(store, batch)
    latest_records = materialize(_get_latest_per_ticket(staged))

    stored = store[AIR.name]
    new_records = anti_join(
        latest_records, semi_join(stored, latest_records, _TICKET_KEY), _TICKET_KEY
    )
    inserted = build_target_rows(new_records, batch, max_key, now).withColumn(
        "outcome", lit("inserted")
    )
    merged = union_all([_apply_corrections(stored, latest_records, now), inserted])
    written, _ = run_concurrently(
        spark,
        [
            lambda: store.replace(AIR.name, merged),
            lambda: store.append(
                QUARANTINE, get_rejected_records(staged), f"upsert-{batch.label}"
            ),
        ],
    )
    return written.selectExpr(
        "if(outcome = 'inserted', NULL, air_id) AS stored_air_id",
        "source_id",
        "outcome",
        "ticket_number",
        *_UPDATE_COLUMNS,
        "ticket_status",
        "ticket_price",
    )


def _get_latest_per_ticket(staged: DataFrame) -> DataFrame:
    record = struct("source_id", "file_name", "content", "outcome", *_UPDATE_COLUMNS)
    latest = max_by(record, struct("exported_at", "source_id")).alias("latest")
    accepted = staged.filter(col("outcome") == ACCEPTED)
    return (
        accepted.groupBy("ticket_number")
        .agg(latest)
        .select("ticket_number", "latest.*")
    )


def _apply_corrections(
    stored: DataFrame, latest_records: DataFrame, now: datetime
) -> DataFrame:
    updates = latest_records.select(
        "ticket_number", "source_id", struct(*_UPDATE_COLUMNS).alias("offer")
    )
    new_values = {name: coalesce(f"offer.{name}", name) for name in _UPDATE_COLUMNS}
    is_unchanged = struct(
        *(value.alias(name) for name, value in new_values.items())
    ) == struct(*new_values)
    outcome = (
        when(isnull("source_id"), "untouched")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        stored.join(updates, "ticket_number", "left")
        .withColumn("outcome", outcome)
        .withColumns(
            {**new_values, **refresh_updated_at(AIR, col("outcome") == "updated", now)}
        )
        .drop("offer")
    )
