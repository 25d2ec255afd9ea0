"""Apply validated write requests to a table, and diff table snapshots.

A database applies requests sequentially. The same final state can be computed with two set-based
rules: a row exists if the last insert or delete targeting it was an insert, and each column holds
the last value written to it. The second is an aggregate, so a hot key with millions of requests is
partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    struct,
    to_json,
    when,
)

from tourledger.model.fields import Field, FieldType, Table
from tourledger.operators.conform import apply_defaults, refresh_updated_at
from tourledger.operators.frames import union_all
from tourledger.operators.lookups import lookup_join
from tourledger.operators.requests import (
    DELETE,
    INSERT,
    REQUEST_ORDER,
    UPDATE,
    is_field_set,
)
from tourledger.operators.sequences import (
    previous_non_null,
    over_groups,
    over_large_groups,
    long_row_number,
)


def with_key_offsets(requests_df: DataFrame) -> DataFrame:
    """Add ``key_offset``: 1, 2, ... per ``table_name`` in request order, without gaps."""
    return over_large_groups(
        requests_df, ["table_name"], REQUEST_ORDER, key_offset=long_row_number()
    )


def with_new_keys(requests_df: DataFrame, max_key: int) -> DataFrame:
    """Assign sequential keys after ``max_key`` to validated requests that have no ``record_id``."""
    unkeyed_df = requests_df.filter("record_id IS NULL").select(
        "*", "request.table_name"
    )
    numbered_df = with_key_offsets(unkeyed_df).withColumn(
        "record_id", col("key_offset") + max_key
    )
    keyed_df = requests_df.filter("record_id IS NOT NULL")
    return keyed_df.unionByName(numbered_df.drop("table_name", "key_offset"))


def check_target_state(
    valid_df: DataFrame, target_df: DataFrame, table: Table
) -> DataFrame:
    """Return a violation for each request that conflicts with its row's state at that point.

    A conflict is an insert of an existing key (``duplicate``), or an update or delete of a missing
    key (``no_such_row``). Only IDs and change kinds go through the window, not payload values.
    """
    is_insert = col("change_kind") == INSERT
    requests_df = valid_df.filter(isnotnull("record_id") | ~is_insert)
    history_df = over_groups(
        requests_df.select("record_id", *REQUEST_ORDER, "change_kind"),
        ["record_id"],
        REQUEST_ORDER,
        left_behind=previous_non_null(when(col("change_kind") != UPDATE, is_insert)),
    )
    target_keys_df = target_df.selectExpr(
        f"{table.key} AS record_id", "true AS is_stored"
    )
    exists = coalesce("left_behind", "is_stored", lit(False))
    rule = when(is_insert & exists, "duplicate").when(
        ~is_insert & ~exists, "no_such_row"
    )
    return (
        lookup_join(history_df, target_keys_df, ["record_id"])
        .select("request_id", lit(table.key).alias("column_name"), rule.alias("rule"))
        .filter("rule IS NOT NULL")
    )


def last_setting(field: Field) -> Column:
    """Aggregate the time, ID and ``value`` of the field's last write as ``set_<column>``."""
    write_struct = expr(f"struct({', '.join(REQUEST_ORDER)}, {field.name} AS value)")
    return F.max(when(is_field_set(field), write_struct)).alias(f"set_{field.name}")


def build_update_columns(table: Table) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies each column's ``last_setting``, if any."""
    names = (field.name for field in table.writable)
    return {
        name: expr(f"if(set_{name} IS NULL, {name}, set_{name}.value)")
        for name in names
    }


def has_changed_values(table: Table) -> Column:
    """Check whether any column's ``last_setting`` differs from its current value."""
    names = (field.name for field in table.writable)
    return expr(
        " OR ".join(f"set_{n} IS NOT NULL AND NOT set_{n}.value <=> {n}" for n in names)
    )


def compute_net_changes(requests_df: DataFrame, table: Table) -> DataFrame:
    """Aggregate requests into one net change per key.

    ``fate`` is the change kind of the key's last insert or delete, ``set_<column>`` is each column's
    ``last_setting``, and ``wavered`` is true if any column was set to multiple distinct values.
    """
    is_update = col("change_kind") == UPDATE
    return requests_df.groupBy(col("record_id").alias(table.key)).agg(
        count("*").alias("requests_applied"),
        max_by("change_kind", when(~is_update, struct(*REQUEST_ORDER))).alias("fate"),
        expr(" OR ".join(map(_has_multiple_values_sql, table.writable))).alias(
            "wavered"
        ),
        *(last_setting(field) for field in table.writable),
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, table: Table, now: datetime
) -> DataFrame:
    """Merge the output of ``compute_net_changes`` into the target table.

    Adds ``requests_applied``, ``was_inserted`` and ``changed``. A row counts as changed if any
    request modified a value, even if a later one reverted it; only changed rows get a new update
    timestamp. Uses a left join rather than a full outer join so that a small change set can be
    broadcast without shuffling the table.
    """
    names = [field.name for field in table.writable]
    retained_df = (
        target_df.join(changes_df, table.key, "left")
        .filter("fate IS NULL")
        .withColumn(
            "changed", col("wavered").eqNullSafe(True) | has_changed_values(table)
        )
        .withColumns(
            {
                **build_update_columns(table),
                **refresh_updated_at(table, col("changed"), now),
            }
        )
        .selectExpr(
            *table.columns, "nvl(requests_applied, 0) AS requests_applied", "changed"
        )
    )
    inserts_df = changes_df.filter(col("fate") == INSERT).selectExpr(
        table.key,
        *(f"set_{name}.value AS {name}" for name in names),
        "requests_applied",
    )
    new_rows_df = apply_defaults(inserts_df, table, now).selectExpr(
        "*", "true AS changed", "true AS was_inserted"
    )
    return retained_df.withColumn("was_inserted", lit(False)).unionByName(new_rows_df)


def build_insert_rows(inserts_df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Convert validated inserts to table rows with a trailing ``request_id`` column."""
    value_cols = (field.name for field in table.writable)
    df = inserts_df.selectExpr(f"record_id AS {table.key}", *value_cols, "request_id")
    return apply_defaults(df, table, now)


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, table: Table
) -> DataFrame:
    """Return one row per key whose writable columns differ between two snapshots of a table.

    Each row has ``record_id``, ``change_kind`` and ``changes``, an array of ``column_name``,
    ``old_value`` and ``new_value`` structs with the values serialized in payload format.
    """

    def build_row_image(df: DataFrame, alias: str) -> DataFrame:
        columns_sql = ", ".join(field.name for field in table.writable)
        return df.selectExpr(
            f"{table.key} AS record_id", f"struct({columns_sql}) AS {alias}"
        )

    def serialize(side: str, field: Field) -> str:
        is_list = field.kind in (FieldType.ID_LIST, FieldType.TEXT_LIST)
        return (
            f"{'to_json' if is_list else 'string'}({side}.{field.name}) AS {side}_value"
        )

    structs_sql = ", ".join(
        f"struct('{field.name}' AS column_name, {serialize('old', field)}, {serialize('new', field)})"
        for field in table.writable
    )
    change_kind = (
        when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    )
    changes = expr(
        f"filter(array({structs_sql}), c -> c.old_value IS DISTINCT FROM c.new_value)"
    )
    return (
        build_row_image(before_df, "old")
        .join(build_row_image(after_df, "new"), "record_id", "full")
        .filter("old IS DISTINCT FROM new")
        .select("record_id", change_kind.alias("change_kind"), changes.alias("changes"))
    )


def build_audit_entries(
    changes_df: DataFrame, table: Table, user_id: int | None
) -> DataFrame:
    """Convert the output of ``diff_snapshots`` to audit entries, without a key or timestamp.

    Secret columns are listed in ``changed_fields``, but their values are not logged.
    """
    secret_cols = [field.name for field in table.fields if field.secret]
    loggable = F.filter(
        "changes", lambda change: ~change["column_name"].isin(secret_cols)
    )

    def build_json_image(side: str, excluded_kind: str) -> Column:
        values = to_json(
            map_from_arrays(loggable["column_name"], loggable[f"{side}_value"])
        )
        return when(col("change_kind") != excluded_kind, values).alias(f"{side}_values")

    return changes_df.select(
        lit(table.name).alias("table_name"),
        "record_id",
        "change_kind",
        lit(user_id).cast("bigint").alias("user_id"),
        col("changes.column_name").alias("changed_fields"),
        build_json_image("old", INSERT),
        build_json_image("new", DELETE),
    )


def count_differences(
    left_df: DataFrame, right_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames, with both counts.

    The comparison is null-safe. A single aggregation replaces ``exceptAll`` in both directions.
    """
    left_count_col, right_count_col = count_cols
    combined_df = union_all(
        [
            left_df.withColumn("_left", lit(True)),
            right_df.withColumn("_left", lit(False)),
        ]
    )
    counts_df = combined_df.groupBy(*left_df.columns).agg(
        count_if("_left").alias(left_count_col),
        count_if(~col("_left")).alias(right_count_col),
    )
    return counts_df.filter(col(left_count_col) != col(right_count_col))


def _has_multiple_values_sql(field: Field) -> str:
    """Build a SQL aggregate that checks if a row's requests set the field to different values."""
    value = f"if(array_contains(named, '{field.name}'), struct({field.name}), NULL)"
    return f"NOT min({value}) <=> max({value})"
