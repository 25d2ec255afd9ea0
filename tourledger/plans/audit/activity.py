"""Summaries of the audit log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    sort_array,
    struct,
)

from tourledger.operators.requests import DELETE, INSERT, UPDATE
from tourledger.sources.store import Source, open_tables

RECORD_KEY = ("table_name", "record_id")
# Entries can arrive late, so log_id alone does not give chronological order.
LOG_ORDER = ("changed_at", "log_id")


def counts_by_kind() -> list[Column]:
    """Return the count aggregates ``inserts``, ``updates`` and ``deletes``."""
    return [
        count_if(col("change_kind") == kind).alias(f"{kind.lower()}s")
        for kind in (INSERT, UPDATE, DELETE)
    ]


def _first_and_last_change() -> list[Column]:
    return [
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
    ]


def audit_activity_by_user(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize changes by user, table and change kind, including entries without a user."""
    tables = open_tables(spark, source)
    group_keys = ("user_id", "table_name", "change_kind")
    activity_df = (
        tables["audit_log"]
        .groupBy(*group_keys)
        .agg(
            count("*").alias("entries"),
            count_distinct("record_id").alias("records_touched"),
            *_first_and_last_change(),
        )
    )
    return activity_df.join(tables["app_users"], "user_id", "left").select(
        *group_keys,
        "email",
        "is_active",
        "entries",
        "records_touched",
        "first_change",
        "last_change",
    )


def audit_activity_by_record(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each record's history in one row: change counts, updated fields and last editor."""
    audit_df = open_tables(spark, source)["audit_log"]
    latest_entry = F.max(struct(*LOG_ORDER, "change_kind", "user_id"))
    activity_df = audit_df.groupBy(*RECORD_KEY).agg(
        *counts_by_kind(),
        count_distinct("user_id").alias("editors"),
        *_first_and_last_change(),
        latest_entry["change_kind"].alias("last_change_kind"),
        latest_entry["user_id"].alias("last_user_id"),
    )
    # The set holds only column names, so its size is bounded by the table's column count.
    updated_fields = array_join(sort_array(collect_set("field")), ",").alias(
        "updated_fields"
    )
    fields_df = (
        audit_df.filter(col("change_kind") == UPDATE)
        .select(*RECORD_KEY, explode("changed_fields").alias("field"))
        .groupBy(*RECORD_KEY)
        .agg(updated_fields)
    )
    return activity_df.join(fields_df, list(RECORD_KEY), "left").fillna(
        {"updated_fields": ""}
    )
