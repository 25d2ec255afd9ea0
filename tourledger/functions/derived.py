"""Derived columns, computed from other columns and never stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, datediff, lit, upper

from tourledger.model.fields import Table
from tourledger.model.tables import (
    DEFAULT_CURRENCY,
    INVOICES,
    ROOM_BLOCKS,
    HOTEL_BOOKINGS,
    TRAVELERS,
    USERS,
)


def label(first: Column | str, separator: str, second: Column | str) -> Column:
    """Concatenate two string columns with a separator, returning null if either is null."""
    return concat(first, lit(separator), second)


def user_display_name() -> Column:
    """Format a user's name as ``First Last``, as used for agents in reports."""
    return label("first_name", " ", "last_name")


def user_full_name() -> Column:
    """Format a user's name as ``First Middle Last``, keeping both spaces without a middle name."""
    return label(
        label("first_name", " ", coalesce("middle_name", lit(""))), " ", "last_name"
    )


def traveler_full_name() -> Column:
    """Format a ticket name as ``LAST/FIRST MIDDLE``. An empty middle name adds a trailing space."""
    middle = coalesce(concat(lit(" "), "middle_name"), lit(""))
    return upper(concat("last_name", lit("/"), "first_name", middle))


def nights(
    check_in: str = "check_in_date", check_out: str = "check_out_date"
) -> Column:
    """Return the number of days from check-in to check-out, which may be zero or negative."""
    return datediff(check_out, check_in)


def balance_due() -> Column:
    """Return the invoice total minus the paid amount, or null if the paid amount is null."""
    return col("total_amount") - col("paid_amount")


def currency() -> Column:
    """Return the row's currency, falling back to the default currency when null."""
    return coalesce("currency", lit(DEFAULT_CURRENCY))


def sum_or_zero(amount: Column | str, sql_type: str = "decimal(20,2)") -> Column:
    """Return the exact sum, or zero if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(sql_type)


_GENERATED_COLUMNS = {
    USERS: ("full_name", user_full_name),
    TRAVELERS: ("full_name", traveler_full_name),
    HOTEL_BOOKINGS: ("number_of_nights", nights),
    ROOM_BLOCKS: ("number_of_nights", lambda: nights("start_date", "end_date")),
    INVOICES: ("balance_due", balance_due),
}
TABLES_WITH_GENERATED_COLUMNS = tuple(_GENERATED_COLUMNS)


def generated_columns(table: Table) -> dict[str, Column]:
    """Return a table's generated columns as a mapping for ``withColumns``."""
    if table not in _GENERATED_COLUMNS:
        return {}
    name, build_expr = _GENERATED_COLUMNS[table]
    return {name: build_expr()}
