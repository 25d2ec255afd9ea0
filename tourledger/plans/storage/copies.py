"""Initialize a store, either empty or as a verified copy of another."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tourledger.model.fields import Table
from tourledger.model.tables import OPTIONAL_TABLES, SIDE_TABLES, STORE_TABLES
from tourledger.operators.constraints import list_stored_tables
from tourledger.operators.frames import run_concurrently, create_literal_df, union_all
from tourledger.sources.files import new_temp_path
from tourledger.sources.store import Location, Source, Store, open_tables, read_table


def create_store(spark: SparkSession, folder: Location) -> Store:
    """Create any tables missing from ``folder`` as empty tables with their declared schemas."""
    store = Store(spark, folder)
    tables = STORE_TABLES + OPTIONAL_TABLES + SIDE_TABLES
    run_concurrently(
        spark, [partial(_create_table_if_not_exists, store, table) for table in tables]
    )
    return store


def _create_table_if_not_exists(store: Store, table: Table) -> None:
    if table.name not in store:
        store.append(
            table.name, create_literal_df(store.spark, [], table.schema), "created"
        )


def copy_store(
    spark: SparkSession, source: Source, *, output: Location | None = None
) -> DataFrame:
    """Copy every table to a new store using its declared schema, and profile the copy.

    Returns the row count, null count and key range for each column, computed from the copy for
    reconciliation against the source. A restart skips tables that were already copied in full.
    """
    tables = open_tables(spark, source)
    target_store = Store(spark, output or new_temp_path(spark, "output"))

    def copy_and_profile(table: Table) -> DataFrame:
        _create_table_if_not_exists(target_store, table)
        target_store.append(
            table.name, read_table(tables, table).selectExpr(*table.columns), "copy"
        )
        return profile_columns(target_store[table.name], table)

    return union_all(
        run_concurrently(
            spark, [partial(copy_and_profile, t) for t in list_stored_tables(tables)]
        )
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return each column's null count, along with the table's row count and key range.

    Extra columns are omitted unless they have at least one non-null value.
    """
    non_null_counts_sql = ", ".join(
        f"'{name}', count({name})" for name in table.columns
    )
    table_stats = df.selectExpr(
        f"map({non_null_counts_sql}) AS filled",
        "count(*) AS row_count",
        f"min({table.key}) AS min_key",
        f"max({table.key}) AS max_key",
    )
    column_stats = table_stats.selectExpr(
        "*", "explode(filled) AS (column_name, non_null)"
    )
    is_extra = col("column_name").isin([field.name for field in table.extras])
    return column_stats.filter(~is_extra | (col("non_null") > 0)).selectExpr(
        f"'{table.name}' AS table_name",
        "column_name",
        "row_count",
        "row_count - non_null AS null_count",
        "min_key",
        "max_key",
    )
