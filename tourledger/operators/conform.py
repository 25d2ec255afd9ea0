"""Conform DataFrames to a table's schema: types, defaults, generated columns and keys."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tourledger.functions.derived import generated_columns
from tourledger.functions.rules import to_stored_value
from tourledger.functions.text import sql_string
from tourledger.model.fields import WRITE_TIME, Table
from tourledger.sources.store import Tables, read_table


def apply_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add missing table columns with their defaults. Nulls in existing columns are preserved.

    The table's columns come first and in their declared order; other columns follow.
    """
    input_cols = df.columns
    exprs = []
    for field in table.fields:
        default = now.isoformat() if field.default == WRITE_TIME else field.default
        default_sql = (
            f"CAST({sql_string(default) if default else 'NULL'} AS {field.sql_type})"
        )
        exprs.append(
            field.name if field.name in input_cols else f"{default_sql} AS {field.name}"
        )
    return df.selectExpr(
        *exprs, *(f"`{name}`" for name in input_cols if name not in table.columns)
    )


def conform_to_schema(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Cast to the table's types, normalize the spelling of allowed values and add missing columns.

    Values that cannot be converted become null, so validate the rows first.
    """
    dtypes = dict(df.dtypes)
    conversions = {
        field.name: to_stored_value(col(field.name), field)
        for field in table.fields
        if field.name in dtypes
        and (field.values or dtypes[field.name] != field.sql_type)
    }
    return apply_defaults(df.withColumns(conversions), table, now)


def add_generated_column(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's generated column: a full name, a number of nights or a balance."""
    return df.withColumns(generated_columns(table))


def refresh_updated_at(
    table: Table, has_changed: Column, now: datetime
) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that sets the update timestamp to ``now`` on changed rows."""
    return {
        field.name: when(has_changed, lit(now)).otherwise(col(field.name))
        for field in table.fields
        if field.tracks_updates
    }


def get_max_key(
    tables: Tables, table: Table, reserved_df: DataFrame | None = None
) -> int:
    """Return the highest stored or reserved key, with a minimum of 0. New keys start after it."""
    keys_df = read_table(tables, table).select(table.key)
    keys_df = keys_df if reserved_df is None else keys_df.union(reserved_df)
    return keys_df.agg(greatest(F.max(table.key), lit(0))).first()[0]
