"""Relational schema constraints implemented as DataFrame operations.

Violations identify the row, column and rule but never include the value, which may be sensitive.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    lit,
    sort_array,
    stack,
    struct,
    when,
)

from tourledger.functions.rules import rule_violation
from tourledger.functions.text import fold, string_array
from tourledger.model.fields import Field, FieldType, Table
from tourledger.model.tables import OPTIONAL_TABLES, STORE_TABLES, TABLES
from tourledger.operators.frames import hint_sort_merge_join, union_all
from tourledger.operators.lookups import semi_join, lookup_join
from tourledger.sources.store import Tables

WHOLE_ROW = "*"


def build_reasons(rules: Mapping[str, Column]) -> Column:
    """Build an array of ``(column_name, rule)`` structs, omitting columns whose rule is null."""
    pairs = arrays_zip(string_array(rules), array(*rules.values()))
    reasons = pairs.cast("array<struct<column_name:string,rule:string>>")
    return F.filter(reasons, lambda reason: reason["rule"].isNotNull())


def build_column_reasons(fields: Iterable[Field]) -> Column:
    """Build an array of a row's column rule violations for the given fields."""
    rules = {field.name: rule_violation(col(field.name), field) for field in fields}
    return build_reasons(
        {name: rule for name, rule in rules.items() if rule is not None}
    )


def check_columns(df: DataFrame, table: Table, row_key: Sequence[str]) -> DataFrame:
    """Return one row per value that is missing, too long, not an allowed value or out of range."""
    columns = set(df.columns)
    return df.select(
        *row_key,
        inline(build_column_reasons(f for f in table.fields if f.name in columns)),
    )


def get_parent_keys(tables: Tables, parent_tables: Iterable[str]) -> DataFrame:
    """Return ``parent_table`` and ``parent_id`` for every row of the given parent tables."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS parent_table", f"{TABLES[name].key} AS parent_id"
        )
        for name in sorted(set(parent_tables))
    )


def unpivot_foreign_keys(
    df: DataFrame, table: Table, *id_cols: Column | str
) -> DataFrame:
    """Unpivot non-null foreign keys into ``column_name``, ``parent_table`` and ``parent_id``."""
    columns = set(df.columns)
    args = [
        f"'{f.name}', '{f.parent}', {f.name}"
        for f in table.foreign_keys
        if f.name in columns
    ]
    stack_expr = f"stack({len(args)}, {', '.join(args)}) AS (column_name, parent_table, parent_id)"
    return df.select(*id_cols, expr(stack_expr)).filter("parent_id IS NOT NULL")


def check_foreign_keys(
    df: DataFrame, table: Table, tables: Tables, row_key: Sequence[str]
) -> DataFrame:
    """Return one row per orphaned foreign key, checking all foreign keys in a single join."""
    parent_keys = get_parent_keys(
        tables, (field.parent for field in table.foreign_keys)
    )
    refs = unpivot_foreign_keys(df, table, *row_key)
    # Put the id first: sorting is fastest when the leading join key has high cardinality.
    orphans = refs.join(
        hint_sort_merge_join(parent_keys), ["parent_id", "parent_table"], "left_anti"
    )
    return orphans.selectExpr(*row_key, "column_name", "'orphaned' AS rule")


def unpivot_unique_fields(
    df: DataFrame, fields: Sequence[Field], *id_cols: Column | str
) -> DataFrame:
    """Unpivot the fields' non-null values into ``column_name`` and ``value``, normalizing text."""

    def normalize(field: Field) -> Column:
        return (
            fold(field.name)
            if field.kind is FieldType.TEXT
            else col(field.name).cast("string")
        )

    stack_args = (
        arg for field in fields for arg in (lit(field.name), normalize(field))
    )
    stack_expr = stack(lit(len(fields)), *stack_args).alias("column_name", "value")
    return df.select(*id_cols, stack_expr).filter("value IS NOT NULL")


def check_unique(
    df: DataFrame,
    fields: Sequence[Field],
    order_by: Sequence[str],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return one row per value that already exists in a stored row or an earlier input row.

    ``order_by`` orders the input and must uniquely identify a row. The result contains those
    columns, ``column_name`` and ``rule``.
    """
    keys = ["column_name", "value"]
    incoming = unpivot_unique_fields(df, fields, struct(*order_by).alias("claimant"))
    occurrences = incoming.withColumn("is_stored", lit(False))
    if stored is not None:
        existing = unpivot_unique_fields(stored, fields).withColumn(
            "is_stored", lit(True)
        )
        occurrences = union_all([occurrences, semi_join(existing, incoming, keys)])
    counts = occurrences.groupBy(*keys).agg(
        when(~F.max("is_stored"), F.min("claimant")).alias("owner"),
        count("*").alias("holders"),
    )
    conflicts = lookup_join(
        incoming, hint_sort_merge_join(counts.filter("holders > 1")), keys, "inner"
    )
    duplicates = conflicts.filter("claimant IS DISTINCT FROM owner")
    return duplicates.selectExpr("claimant.*", "column_name", "'duplicate' AS rule")


def add_reasons(df: DataFrame, violations: DataFrame, row_key: str) -> DataFrame:
    """Append violations (``row_key``, ``column_name`` and ``rule``) to each row's ``reasons``."""
    # The set is bounded: a row has at most one distinct violation per table column.
    reasons_agg = sort_array(collect_set(struct("column_name", "rule")))
    new_reasons = violations.groupBy(row_key).agg(reasons_agg.alias("_new"))
    joined = df.join(new_reasons, row_key, "left")
    all_reasons = coalesce(concat("reasons", "_new"), "reasons")
    return joined.withColumn("reasons", all_reasons).drop("_new")


def list_stored_tables(tables: Tables) -> list[Table]:
    """Return the store's required tables and any optional tables that are present."""
    return [
        *STORE_TABLES,
        *(table for table in OPTIONAL_TABLES if table.name in tables),
    ]


def count_referencing_rows(parents: DataFrame, tables: Tables) -> DataFrame:
    """Count references to each ``(parent_table, parent_id)``, by child table and column."""
    join_keys = ["parent_table", "parent_id"]
    refs = union_all(
        unpivot_foreign_keys(
            tables[table.name], table, lit(table.name).alias("child_table")
        )
        for table in list_stored_tables(tables)
        if table.foreign_keys
    )
    return (
        refs.groupBy(
            *join_keys, "child_table", col("column_name").alias("child_column")
        )
        .agg(count("*").alias("blocking_rows"))
        .join(parents, join_keys)
    )
