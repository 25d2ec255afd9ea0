"""Streaming jobs that maintain tables derived from the audit log. All accept ``Feed`` options."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    try_element_at,
    unix_micros,
    when,
    window,
)

from tourledger.model.tables import AIR, AUDIT_LOG, CHAUFFEUR_BOOKINGS, HOTEL_BOOKINGS
from tourledger.operators.bookings import (
    BOOKING_KEY,
    CANCELLED_STATUSES,
    CORE_BOOKING_TYPES,
    TYPES_BY_TABLE,
    get_bookings,
)
from tourledger.operators.frames import union_all
from tourledger.operators.intervals import merge_sessions
from tourledger.operators.lookups import semi_join, lookup_join
from tourledger.operators.requests import DELETE, UPDATE
from tourledger.plans.audit.activity import counts_by_kind
from tourledger.plans.audit.history import status_field, with_row_images
from tourledger.sources.files import materialize
from tourledger.sources.store import IS_REMOVED, StoreSource, Tables
from tourledger.streaming.runner import Feed

HOURLY_CHANGES = "hourly_changes"
USER_SESSIONS = "user_sessions"
NOTICE_OUTBOX = "notice_outbox"
_MICROSECOND = timedelta(microseconds=1)
_HOUR_KEY = ["hour_start", "table_name"]
_SESSION_KEY = ["user_id", "session_start"]
_SESSION_COUNT_COLUMNS = ["entries", "deletes"]


def stream_audit_hourly(
    spark: SparkSession, source: StoreSource, **options
) -> DataFrame:
    """Maintain and return ``hourly_changes``, the change counts per table and UTC hour.

    The streaming state is one row per hour and table, so it can be retained indefinitely and late
    entries always count toward their event-time hour. Each batch writes only the updated hours.
    """
    feed = Feed(spark, source, AUDIT_LOG, **options)

    def aggregate_hourly(entries: DataFrame) -> DataFrame:
        hour_start = window("changed_at", "1 hour")["start"].alias("hour_start")
        return entries.groupBy(hour_start, "table_name").agg(
            *counts_by_kind(), count_if(isnull("user_id")).alias("entries_without_user")
        )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if feed.store.has_batch(HOURLY_CHANGES, batch_label):
            # A replayed batch is not rewritten, but must be consumed for the state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            feed.store.upsert(
                HOURLY_CHANGES, batch_df.repartition("table_name"), batch_label
            )

    feed.run_into(aggregate_hourly, write_batch, {HOURLY_CHANGES: _HOUR_KEY}, "update")
    return feed.store.read(HOURLY_CHANGES, _HOUR_KEY)


def stream_user_sessions(
    spark: SparkSession, source: StoreSource, *, pause_minutes: int = 30, **options
) -> DataFrame:
    """Sessionize each user's audit entries into ``user_sessions`` and return the table.

    An inactivity gap longer than ``pause_minutes`` ends a session. A late entry can extend an
    existing session or merge two, so each batch is merged with the stored sessions within the gap
    of its time range. Only changed sessions are rewritten.
    """
    feed = Feed(spark, source, AUDIT_LOG, **options)
    store = feed.store
    max_gap = timedelta(minutes=pause_minutes)

    def to_single_event_sessions(entries: DataFrame) -> DataFrame:
        return entries.filter(
            "user_id IS NOT NULL AND changed_at IS NOT NULL"
        ).selectExpr(
            "user_id",
            "changed_at AS session_start",
            "changed_at AS session_end",
            "1L AS entries",
            f"bigint(change_kind = '{DELETE}') AS deletes",
        )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        changes_df = merge_sessions(
            batch_df, "user_id", max_gap, _SESSION_COUNT_COLUMNS
        )
        if USER_SESSIONS in store:
            existing_df = store.read(USER_SESSIONS, _SESSION_KEY)
            changes_df = _compute_session_changes(
                existing_df, materialize(changes_df), max_gap
            )
        store.upsert(USER_SESSIONS, changes_df, batch_label)

    feed.run_into(to_single_event_sessions, write_batch, {USER_SESSIONS: _SESSION_KEY})
    return store.read(USER_SESSIONS, _SESSION_KEY)


def stream_cancellation_notices(
    spark: SparkSession, source: StoreSource, **options
) -> DataFrame:
    """Queue a notice in ``notice_outbox`` for each booking cancellation and return the outbox.

    Each notice is addressed to the client and its lead agent, and is retained even if the booking
    or an email address is missing. This job does not send the notices.
    """
    feed = Feed(spark, source, AUDIT_LOG, **options)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        feed.store.append(
            NOTICE_OUTBOX,
            _with_recipients(materialize(batch_df), feed.store),
            batch_label,
        )

    feed.run_into(_filter_cancellations, write_batch, {NOTICE_OUTBOX: ()})
    return feed.store[NOTICE_OUTBOX]


def _compute_session_changes(
    existing_df: DataFrame, incoming_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the upserts and tombstones that merge incoming sessions into the existing ones."""
    bounds_df = incoming_df.groupBy("user_id").agg(
        (unix_micros(F.min("session_start")) - max_gap // _MICROSECOND).alias(
            "earliest"
        ),
        (unix_micros(F.max("session_end")) + max_gap // _MICROSECOND).alias("latest"),
    )
    in_range_df = lookup_join(existing_df, bounds_df, ["user_id"], "inner").filter(
        "unix_micros(session_end) >= earliest AND unix_micros(session_start) <= latest"
    )
    candidates_df = materialize(in_range_df.select(*incoming_df.columns))
    merged_df = materialize(
        merge_sessions(
            candidates_df.union(incoming_df), "user_id", max_gap, _SESSION_COUNT_COLUMNS
        )
    )
    tombstones_df = candidates_df.join(merged_df, _SESSION_KEY, "left_anti").withColumn(
        IS_REMOVED, lit(True)
    )
    return union_all(
        [merged_df.join(candidates_df, merged_df.columns, "left_anti"), tombstones_df]
    )


def _filter_cancellations(entries: DataFrame) -> DataFrame:
    """Return updates that cancel an air, hotel or chauffeur booking not already cancelled."""

    def get_status(row_image: str) -> Column:
        return try_element_at(row_image, status_field())

    table_name = col("table_name")
    booking_type = coalesce(
        *(
            when(table_name == t.name, TYPES_BY_TABLE[t][0])
            for t in (AIR, HOTEL_BOOKINGS, CHAUFFEUR_BOOKINGS)
        )
    )
    updates_df = entries.filter(
        (col("change_kind") == UPDATE) & booking_type.isNotNull()
    )
    return (
        with_row_images(updates_df, "old", "new")
        .filter(
            get_status("new").isin(*CANCELLED_STATUSES)
            & ~get_status("old").isin(*CANCELLED_STATUSES).eqNullSafe(True)
        )
        .select(
            "log_id",
            booking_type.alias("booking_type"),
            col("record_id").alias("booking_id"),
            get_status("new").alias("new_status"),
            "changed_at",
        )
    )


def _with_recipients(cancellations_df: DataFrame, tables: Tables) -> DataFrame:
    # Semi-join the bookings to the batch first to avoid shuffling them when the batch is small.
    join_keys = list(BOOKING_KEY)
    bookings_df = get_bookings(
        tables, "service_date", "client_id", types=CORE_BOOKING_TYPES
    )
    clients_df = tables["client_accounts"].selectExpr(
        "cid AS client_id", "primary_email AS client_email", "lead_agent_1 AS user_id"
    )
    recipients_df = (
        semi_join(bookings_df, cancellations_df, join_keys)
        .join(clients_df, "client_id", "left")
        .join(
            tables["app_users"].selectExpr("user_id", "email AS agent_email"),
            "user_id",
            "left",
        )
    )
    lookup_columns = ("service_date", "client_id", "client_email", "agent_email")
    return cancellations_df.join(recipients_df, join_keys, "left").select(
        *cancellations_df.columns, *lookup_columns
    )
