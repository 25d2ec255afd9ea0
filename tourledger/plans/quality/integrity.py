"""Data quality checks for schema constraints and referential integrity of stored rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from tourledger.functions.derived import (
    TABLES_WITH_GENERATED_COLUMNS,
    generated_columns,
)
from tourledger.model.fields import Table
from tourledger.model.tables import SERVICE_TABLES, SERVICES
from tourledger.operators.bookings import BOOKING_KEY, get_bookings
from tourledger.operators.constraints import (
    check_columns,
    count_referencing_rows,
    check_foreign_keys,
    check_unique,
    get_parent_keys,
    list_stored_tables,
)
from tourledger.operators.frames import run_concurrently, union_all
from tourledger.sources.files import materialize
from tourledger.sources.store import Source, Tables, open_tables, read_table


def check_stored_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return all constraint violations in a store that was loaded without validation.

    ``rule`` is required, length, value_list, orphaned or duplicate. Of the rows that share an email
    or invoice number, all but the one with the lowest key are duplicates. Service bookings of an
    unknown type are validated against the constraints common to all four types.
    """
    tables = open_tables(spark, source)
    table_defs = (*list_stored_tables(tables), *SERVICE_TABLES)
    return union_all(
        run_concurrently(
            spark, [partial(_find_violations, tables, t) for t in table_defs]
        )
    )


def _find_violations(tables: Tables, table: Table) -> DataFrame:
    df = read_table(tables, table)
    key_columns = table.identity
    if table is SERVICES:
        is_known_type = col("booking_type").isin(
            [t.booking_type for t in SERVICE_TABLES]
        )
        df = df.filter(~is_known_type.eqNullSafe(True))
    duplicate_keys = df.groupBy(*key_columns).count().filter("count > 1")
    violations = [
        check_columns(df, table, key_columns),
        duplicate_keys.selectExpr(
            *key_columns, f"'{table.key}' AS column_name", "'duplicate' AS rule"
        ),
    ]
    if table.foreign_keys:
        violations.append(check_foreign_keys(df, table, tables, key_columns))
    if table.unique_fields:
        violations.append(check_unique(df, table.unique_fields, key_columns))
    return materialize(union_all(violations)).select(
        lit(table.name).alias("table_name"),
        expr("booking_type" if "booking_type" in key_columns else "string(NULL)").alias(
            "booking_type"
        ),
        col(table.key).alias("record_id"),
        "column_name",
        "rule",
    )


def check_restricted_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Find references that block purging former clients, their travelers and inactive users.

    A row cannot be deleted while a foreign key references it. Referencing rows are counted per
    parent row, child table and column; unlisted parent rows are safe to delete. This check does not
    delete anything.
    """
    tables = open_tables(spark, source)
    return count_referencing_rows(find_rows_to_purge(tables), tables)


def find_rows_to_purge(tables: Tables) -> DataFrame:
    """Return the keys of former clients, their travelers and inactive users.

    Each row is identified by ``parent_table`` and ``parent_id``.
    """
    former_clients = tables["client_accounts"].filter("status = 'Former'")
    purge_candidates = {
        "client_accounts": former_clients,
        "travelers": tables["travelers"].join(
            former_clients, col("client_id") == col("cid"), "left_semi"
        ),
        "app_users": tables["app_users"].filter("NOT is_active"),
    }
    return get_parent_keys(purge_candidates, purge_candidates)


def check_booking_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find booking inconsistencies that schema constraints do not cover.

    Flags a traveler or invoice that belongs to another client, an end date before the start date,
    and an additional traveler missing from the travelers table.
    """
    tables = open_tables(spark, source)
    reference_columns = ("traveler_id", "invoice_id", "additional_travelers")
    bookings = get_bookings(
        tables, "client_id", "service_date", "end_date", *reference_columns
    )

    travelers = tables["travelers"].selectExpr(
        "traveler_id", "client_id AS traveler_client"
    )
    invoices = tables["invoices"].selectExpr(
        "invoice_id", "client_id AS invoice_client"
    )
    checks = {
        "traveler_of_other_client": "traveler_client != client_id",
        "invoice_of_other_client": "invoice_client != client_id",
        "ends_before_start": "end_date < service_date",
    }
    failed_checks = array_compact(
        array(*(when(expr(condition), name) for name, condition in checks.items()))
    )
    joined = bookings.join(travelers, "traveler_id", "left").join(
        invoices, "invoice_id", "left"
    )
    with_unknown_travelers = (
        bookings.withColumn("traveler_id", explode("additional_travelers"))
        .filter("traveler_id IS NOT NULL")
        .join(tables["travelers"], "traveler_id", "left_anti")
        .dropDuplicates(list(BOOKING_KEY))
    )
    return union_all(
        df.select(*BOOKING_KEY, finding.alias("finding"), "client_id", "service_date")
        for df, finding in [
            (joined, explode(failed_checks)),
            (with_unknown_travelers, lit("unknown_additional_traveler")),
        ]
    )


def computed_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the five generated columns (full names, nights, balances) for all applicable rows."""
    tables = open_tables(spark, source)
    column_dfs = []
    for table in TABLES_WITH_GENERATED_COLUMNS:
        for name, value in generated_columns(table).items():
            number_value = value.cast("decimal(11,2)").alias("number_value")
            column_df = read_table(tables, table).select(
                lit(table.name).alias("table_name"),
                col(table.key).alias("record_id"),
                lit(name).alias("column_name"),
                value.alias("text_value") if name == "full_name" else number_value,
            )
            column_dfs.append(column_df)
    return union_all(column_dfs)
