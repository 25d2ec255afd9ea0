"""Reconstruct historical state from the audit log. Entries without a timestamp are ignored."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from tourledger.functions.payloads import names, payload_values
from tourledger.functions.rules import cast_payload
from tourledger.model.fields import Table
from tourledger.model.tables import HOTEL_BOOKINGS
from tourledger.operators.frames import compute_once
from tourledger.operators.requests import DELETE, INSERT, UPDATE
from tourledger.operators.sequences import (
    previous_non_null,
    next_value,
    over_groups,
    running_sum,
)
from tourledger.plans.audit.activity import LOG_ORDER, RECORD_KEY
from tourledger.sources.files import materialize
from tourledger.sources.store import (
    Location,
    Source,
    StoreSource,
    Tables,
    open_store,
    open_tables,
)

STATUS_HISTORY = "status_history"


def status_field() -> Column:
    """Return the name of the status column in the table that an audit entry refers to."""
    return when(col("table_name") == "air_bookings", "ticket_status").otherwise(
        "status"
    )


def with_row_images(audit_df: DataFrame, *images: str) -> DataFrame:
    """Add the ``old`` and/or ``new`` row images as maps, or null where they cannot be parsed."""
    return compute_once(
        audit_df, {image: payload_values(f"{image}_values") for image in images}
    )


def status_history(
    spark: SparkSession, source: StoreSource, *, output: Location | None = None
) -> DataFrame:
    """Write and return the status history (SCD Type 2) of each booking and invoice.

    A validity period starts with an entry that sets the status and ends with the next such entry
    or the record's deletion. The current period has a null ``valid_to``.
    """
    store = open_store(spark, source, output)
    audit_df = with_row_images(
        store["audit_log"].filter("changed_at IS NOT NULL"), "new"
    )
    kind = col("change_kind")
    sets_status = kind.isin(INSERT, UPDATE) & names("new", status_field())
    transitions_df = audit_df.filter(sets_status | (kind == DELETE)).select(
        *RECORD_KEY,
        *LOG_ORDER,
        kind,
        try_element_at("new", status_field()).alias("status"),
    )
    periods_df = over_groups(
        materialize(transitions_df),
        RECORD_KEY,
        LOG_ORDER,
        version=running_sum((kind != DELETE).cast("int")),
        valid_to=next_value(col("changed_at")),
    )
    history_df = periods_df.filter(kind != DELETE).selectExpr(
        "log_id",
        *RECORD_KEY,
        "int(version) AS version_number",
        "status",
        "changed_at AS valid_from",
        "valid_to",
    )
    return store.replace(STATUS_HISTORY, history_df)


def table_as_of(
    tables: Tables, table: Table, columns: Sequence[str], moment: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the given columns of an audited table.

    Each column takes the old value from the first entry after ``moment`` that includes it, or else
    keeps its current value. This needs only one aggregation over the later entries, instead of
    rolling them back one by one.
    """
    is_later_entry = (col("table_name") == table.name) & (
        col("changed_at") > lit(moment)
    )

    def get_first_old_value(name: str) -> Column:
        old_value = struct(*LOG_ORDER, col("old")[name].alias("text"))
        return F.min(when(names("old", name), old_value)).alias(f"old_{name}")

    def restore_column(name: str) -> Column:
        old_value = cast_payload(col(f"old_{name}.text"), table[name].kind)
        return when(isnull(f"old_{name}"), col(name)).otherwise(old_value).alias(name)

    rollback_df = (
        with_row_images(tables["audit_log"].filter(is_later_entry), "old")
        .groupBy(col("record_id").alias(table.key))
        .agg(
            count("*").alias("entries"),
            min_by("change_kind", struct(*LOG_ORDER)).alias("first_kind"),
            *map(get_first_old_value, columns),
        )
    )
    is_created_later = (col("first_kind") == INSERT) | (col("created_at") > lit(moment))
    return (
        tables[table.name]
        .withColumn("is_stored", lit(True))
        .join(rollback_df, table.key, "full")
        .filter(~is_created_later.eqNullSafe(True))
        .select(
            table.key,
            *map(restore_column, columns),
            coalesce("entries", lit(0)).alias("entries_undone"),
            isnotnull("is_stored").alias("still_stored"),
        )
    )


def stays_as_of(
    spark: SparkSession,
    source: Source,
    *,
    moment: datetime = datetime(2025, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of hotel stays, including those deleted since."""
    foreign_key_cols = ["client_id", "traveler_id"]
    detail_cols = [
        "hotel_name",
        "check_in_date",
        "check_out_date",
        "room_type",
        "gross_total",
        "status",
    ]
    return table_as_of(
        open_tables(spark, source),
        HOTEL_BOOKINGS,
        [*foreign_key_cols, *detail_cols],
        moment,
    )


def audit_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Detect unlogged changes by finding entries whose old value differs from the last logged one.

    A complete log yields no rows, even with late-arriving entries.
    """
    audit_df = open_tables(spark, source)["audit_log"].filter("changed_at IS NOT NULL")
    field = col("field_name")

    def extract_field(image: str) -> Column:
        value = struct("log_id", try_element_at(image, field).alias("value"))
        return when(names(image, field), value).alias(image)

    all_fields = "array_union(nvl(map_keys(old), array()), nvl(map_keys(new), array()))"
    field_changes_df = (
        with_row_images(audit_df, "old", "new")
        .withColumn("field_name", explode(expr(all_fields)))
        .select(
            *RECORD_KEY, field, *LOG_ORDER, extract_field("old"), extract_field("new")
        )
    )
    with_previous_df = over_groups(
        materialize(field_changes_df),
        [*RECORD_KEY, "field_name"],
        LOG_ORDER,
        logged=previous_non_null(col("new")),
    )
    return with_previous_df.filter(
        "old IS NOT NULL AND logged IS NOT NULL AND old.value IS DISTINCT FROM logged.value"
    ).selectExpr(
        "log_id",
        "field_name",
        *RECORD_KEY,
        "logged.log_id AS previous_log_id",
        "logged.value AS logged_value",
        "old.value AS found_value",
    )
