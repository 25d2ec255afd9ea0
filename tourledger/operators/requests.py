"""Parsing and validation of write requests with JSON payloads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_keys,
    monotonically_increasing_id,
    nanvl,
    regexp_replace,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)

from tourledger.functions.payloads import payload_values
from tourledger.functions.rules import (
    rule_violation,
    cast_payload,
    get_enum_mapping,
    to_stored_value,
)
from tourledger.functions.text import sql_string
from tourledger.model.fields import Field, FieldType, Table
from tourledger.model.tables import REQUEST_TABLES, WRITE_REQUESTS
from tourledger.operators.constraints import (
    WHOLE_ROW,
    add_reasons,
    check_foreign_keys,
    build_reasons,
)
from tourledger.operators.frames import compute_once, create_literal_df
from tourledger.sources.store import Tables

CHANGE_KINDS = INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
REQUEST_ORDER = ("requested_at", "request_id")


def filter_requests(
    requests: DataFrame, tables: Sequence[Table], *change_kinds: str
) -> DataFrame:
    """Filter requests by target table and change kind, without deduplicating retries."""
    is_target_table = col("table_name").isin([table.name for table in tables])
    return requests.filter(is_target_table & col("change_kind").isin(*change_kinds))


def build_insert_requests(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Convert a DataFrame with a subset of a table's columns to insert requests, in row order.

    NaN is treated as null, and all-null rows are dropped.
    """
    if unknown_cols := set(df.columns) - set(table.columns):
        raise ValueError(f"{table.name} has no columns {sorted(unknown_cols)}")

    def to_text(name: str, sql_type: str) -> Column:
        if sql_type in ("float", "double"):
            number = nanvl(name, lit(None))
            decimal_str = regexp_replace(
                number.try_cast("decimal(38,6)").cast("string"), r"\.?0+$", ""
            )
            return coalesce(decimal_str, number.cast("string"))
        return (
            to_json(name) if sql_type.startswith("array") else col(name).cast("string")
        )

    text_df = df.select(
        *(to_text(*column).alias(column[0]) for column in df.dtypes)
    ).dropna("all")
    key = col(table.key) if table.key in df.columns else lit(None)
    return text_df.select(
        monotonically_increasing_id().alias("request_id"),
        lit(now).alias("requested_at"),
        lit(None).cast("bigint").alias("user_id"),
        lit(table.name).alias("table_name"),
        lit(INSERT).alias("change_kind"),
        key.cast("bigint").alias("record_id"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("payload"),
    )


def with_parsed_payload(requests: DataFrame) -> DataFrame:
    """Parse the payload into the map column ``sent``, which is null if the payload is malformed."""
    return compute_once(requests, {"sent": payload_values("payload")})


def get_writable_column_rules(spark: SparkSession) -> DataFrame:
    """Return one row of validation rules per writable column."""
    rules = [
        (table.name, field.name, field.kind.value, *_get_field_rules(field))
        for table in REQUEST_TABLES
        for field in table.writable
    ]
    schema = (
        "table_name string, column_name string, kind string, required boolean, "
        "has_default boolean, max_length int, spellings map<string,string>, "
        "parent_table string, is_unique boolean"
    )
    return create_literal_df(spark, rules, schema)


def explode_payload_values(requests: DataFrame, column_rules: DataFrame) -> DataFrame:
    """Explode insert and update payloads into one row per non-null ``text`` value.

    Only columns listed in ``column_rules`` are included. Joining the rules as data lets one pass
    validate all tables, at a cost that scales with payload size rather than table width. Retries
    are kept because it is cheaper to deduplicate the resulting violations.
    """
    parsed = with_parsed_payload(
        filter_requests(requests, REQUEST_TABLES, INSERT, UPDATE)
    )
    exploded = parsed.select("*", explode(map_keys("sent")).alias("column_name"))
    return (
        exploded.join(broadcast(column_rules), ["table_name", "column_name"])
        .withColumn("text", try_element_at("sent", col("column_name")))
        .filter("text IS NOT NULL")
    )


def with_text_columns(requests: DataFrame, table: Table) -> DataFrame:
    """Deduplicate requests and add a text column for each writable field of the table.

    Columns omitted from an insert get their defaults. ``request`` holds the original row.
    """
    original = struct(*WRITE_REQUESTS.columns).alias("request")
    deduplicated = with_parsed_payload(requests.distinct()).select(
        original, *REQUEST_ORDER, "change_kind", "record_id", "sent"
    )
    return deduplicated.selectExpr(
        "*", *(f"{_text_sql(f)} AS {f.name}" for f in table.writable)
    )


def with_typed_columns(
    text_df: DataFrame, table: Table, **extra_cols: Column
) -> DataFrame:
    """Convert the columns from ``with_text_columns`` to stored values, or null if conversion fails.

    ``extra_cols`` are computed from the text columns in the same step.
    """
    typed_cols = {
        field.name: (
            to_stored_value(col(field.name), field)
            if field.values
            else cast_payload(col(field.name), field.kind)
        )
        for field in table.writable
        if field.values or field.kind is not FieldType.TEXT
    }
    values = struct(*(value.alias(name) for name, value in typed_cols.items()))
    computed = compute_once(text_df, {"typed": values, **extra_cols})
    return computed.drop(*typed_cols).select("*", "typed.*").drop("typed")


def validate_table_requests(
    requests: DataFrame, table: Table, tables: Tables
) -> DataFrame:
    """Validate a table's requests, returning one row per request with typed values and violations.

    ``is_sound`` is true for deletes and for parseable requests that violate no column rule.
    ``reasons`` lists the rule violations and any foreign keys with no stored parent (rule
    ``orphaned``). ``named`` lists the payload's columns, distinguishing explicit nulls from
    omitted fields.
    """
    text_df = with_text_columns(requests, table).withColumn("named", map_keys("sent"))
    typed_df = with_typed_columns(text_df, table, reasons=_rule_violations(table))
    validated = typed_df.withColumn("is_sound", size("reasons") == 0).drop("sent")
    if not table.foreign_keys:
        return validated

    fk_cols = {
        f.name: cast_payload(col("sent")[f.name], f.kind) for f in table.foreign_keys
    }
    with_foreign_keys = with_parsed_payload(requests).withColumns(fk_cols)
    orphans = check_foreign_keys(with_foreign_keys, table, tables, ["request_id"])
    return add_reasons(validated, orphans, "request_id")


def get_valid_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that have no rejection reasons."""
    return validated.filter(size("reasons") == 0)


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests in their original form, with their rejection reasons."""
    return validated.filter(size("reasons") > 0).select("request.*", "reasons")


def is_field_set(field: Field) -> Column:
    """Return whether a validated request sets the field; an insert sets every field."""
    return expr(f"change_kind = '{INSERT}' OR array_contains(named, '{field.name}')")


def _get_field_rules(field: Field) -> tuple:
    has_default = field.default is not None
    enum_mapping = get_enum_mapping(field) or None
    return (
        field.required,
        has_default,
        field.max_length,
        enum_mapping,
        field.parent,
        field.unique,
    )


def _text_sql(field: Field) -> str:
    value_sql = f"sent['{field.name}']"
    if field.default is None:
        return value_sql
    is_omitted = (
        f"change_kind = '{INSERT}' AND NOT map_contains_key(sent, '{field.name}')"
    )
    return f"if({is_omitted}, {sql_string(field.default)}, {value_sql})"


def _rule_violations(table: Table) -> Column:
    rules = {}
    for field in table.writable:
        rule = rule_violation(col(field.name), field, is_payload=True)
        if rule is not None:
            rules[field.name] = (
                when(is_field_set(field), rule) if field.required else rule
            )
    is_write = col("change_kind") != DELETE
    parse_error = build_reasons({WHOLE_ROW: when(is_write, "unreadable_payload")})
    return when(is_write & col("sent").isNotNull(), build_reasons(rules)).otherwise(
        parse_error
    )
