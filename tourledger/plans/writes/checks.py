"""Checks on pending writes, one per constraint type. Retried requests are reported only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    when,
)

from tourledger.functions.payloads import is_id_list, is_json, names
from tourledger.functions.rules import (
    PAYLOAD_PATTERNS,
    cast_payload,
    lookup_enum_value,
    payload_type_violation,
)
from tourledger.functions.text import fold
from tourledger.model.fields import FieldType
from tourledger.model.tables import REQUEST_TABLES
from tourledger.operators.constraints import (
    WHOLE_ROW,
    get_parent_keys,
    unpivot_unique_fields,
)
from tourledger.operators.frames import compute_once, create_literal_df, union_all
from tourledger.operators.lookups import semi_join, lookup_join
from tourledger.operators.requests import (
    INSERT,
    UPDATE,
    filter_requests,
    explode_payload_values,
    with_parsed_payload,
    get_writable_column_rules,
)
from tourledger.sources.files import materialize
from tourledger.sources.store import Source, open_tables

_VIOLATION_KEY = ("request_id", "table_name", "column_name")


def _read_requests(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["write_requests"]


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return writes that would leave a required column null.

    ``reason`` is ``null`` for an explicit null in the payload, and ``omitted`` if an insert omits a
    column that has no default.
    """
    writes = filter_requests(
        _read_requests(spark, source), REQUEST_TABLES, INSERT, UPDATE
    )
    required_rules = get_writable_column_rules(spark).filter("required")
    is_in_payload = names("sent", col("column_name"))
    needs_value = (col("change_kind") == INSERT) & ~col("has_default")
    reason = when(is_in_payload, "null").when(needs_value, "omitted").alias("reason")
    return (
        with_parsed_payload(writes)
        .filter("sent IS NOT NULL")
        .join(broadcast(required_rules), "table_name")
        .filter("sent[column_name] IS NULL")
        .select("request_id", "table_name", "change_kind", "column_name", reason)
        .filter("reason IS NOT NULL")
        .distinct()
    )


def check_value_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return values that do not exactly match one of their column's enum values.

    A value that differs only in case is normalized on write and reported as ``respelled``; any
    other mismatch is a ``violation``.
    """
    enum_rules = get_writable_column_rules(spark).filter("spellings IS NOT NULL")
    return (
        explode_payload_values(_read_requests(spark, source), enum_rules)
        .withColumn("stored_value", lookup_enum_value(col("text"), col("spellings")))
        .filter("stored_value IS DISTINCT FROM text")
        .selectExpr(
            *_VIOLATION_KEY,
            "text AS given_value",
            "if(stored_value IS NULL, 'violation', 'respelled') AS outcome",
            "stored_value",
        )
        .distinct()
    )


def check_types_and_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return values that violate their column's length, type or range constraints."""
    raw_value, kind = col("text"), col("kind")
    violated_rule = coalesce(
        when(length(raw_value) > col("max_length"), "length"),
        *(
            when(
                kind == field_type.value, payload_type_violation(raw_value, field_type)
            )
            for field_type in PAYLOAD_PATTERNS
        ),
    )
    payload_values = explode_payload_values(
        _read_requests(spark, source), get_writable_column_rules(spark)
    )
    return (
        compute_once(payload_values, {"rule": violated_rule})
        .select(*_VIOLATION_KEY, "rule", length(raw_value).alias("value_length"))
        .filter("rule IS NOT NULL")
        .distinct()
    )


def check_json_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return writes whose payload is not a JSON object or contains a malformed ID list."""
    writes = _read_requests(spark, source).filter(
        col("change_kind").isin(INSERT, UPDATE)
    )
    id_list_rules = get_writable_column_rules(spark).filter(
        col("kind") == FieldType.ID_LIST.value
    )
    raw_value = expr("sent[column_name]")
    is_unparseable = isnull("sent")
    violated_rule = (
        when(is_unparseable, "unreadable_payload")
        .when(raw_value.isNull() | is_id_list(raw_value), None)
        .when(is_json(raw_value), "not_id_list")
        .otherwise("invalid_json")
    )
    column_name = when(is_unparseable, WHOLE_ROW).otherwise(col("column_name"))
    return (
        with_parsed_payload(writes)
        .join(broadcast(id_list_rules), "table_name", "left")
        .select(
            "request_id",
            "table_name",
            column_name.alias("column_name"),
            violated_rule.alias("rule"),
        )
        .filter("rule IS NOT NULL")
        .distinct()
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return inserts whose key, email or invoice number duplicates an existing row or insert."""
    tables = open_tables(spark, source)
    inserts = filter_requests(tables["write_requests"], REQUEST_TABLES, INSERT)
    key_columns = create_literal_df(
        spark,
        ((t.name, t.key) for t in REQUEST_TABLES),
        "table_name string, column_name string",
    )
    keyed_inserts = inserts.filter("record_id IS NOT NULL").join(
        broadcast(key_columns), "table_name"
    )
    payload_values = explode_payload_values(
        inserts, get_writable_column_rules(spark).filter("is_unique")
    )
    requested_values = keyed_inserts.select(
        *_VIOLATION_KEY, col("record_id").cast("string").alias("value")
    ).union(payload_values.select(*_VIOLATION_KEY, fold("text")))
    candidates = materialize(requested_values.distinct())

    join_keys = ["table_name", "column_name", "value"]
    existing_values = union_all(
        unpivot_unique_fields(
            tables[t.name],
            [t[t.key], *t.unique_fields],
            lit(t.name).alias("table_name"),
        )
        for t in REQUEST_TABLES
    )
    duplicates = (
        union_all([candidates, semi_join(existing_values, candidates, join_keys)])
        .groupBy(*join_keys)
        .agg(
            count_if(isnull("request_id")).alias("stored_rows"),
            (count("request_id") - 1).alias("other_requests"),
        )
        .filter("stored_rows > 0 OR other_requests > 0")
    )
    return lookup_join(candidates, duplicates, join_keys, "inner").drop("value")


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return writes that reference a user, client or traveler missing from the store."""
    tables = open_tables(spark, source)
    foreign_key_rules = get_writable_column_rules(spark).filter(
        "parent_table IS NOT NULL"
    )
    parent_keys = get_parent_keys(
        tables, (f.parent for table in REQUEST_TABLES for f in table.foreign_keys)
    )
    return (
        explode_payload_values(tables["write_requests"], foreign_key_rules)
        .withColumn("parent_id", cast_payload(col("text"), FieldType.BIGINT))
        .filter("parent_id IS NOT NULL")
        .join(parent_keys, ["parent_table", "parent_id"], "left_anti")
        .selectExpr(*_VIOLATION_KEY, "parent_table", "parent_id AS missing_id")
        .distinct()
    )
