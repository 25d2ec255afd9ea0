"""Row filters for the queries that a database would serve from its indexes."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, substring, trunc

from tourledger.functions.text import fold

MONTH_COLUMN = "service_month"


def format_month(date_col: Column | str) -> Column:
    """Format a date as its year and month, such as ``2025-06``."""
    return substring(trunc(date_col, "month").cast("string"), 1, 7)


def filter_date_range(
    df: DataFrame,
    column: str,
    start: date | None,
    end: date | None,
    **id_filters: int | None
) -> DataFrame:
    """Filter to ``start`` through ``end`` inclusive, optionally by client, traveler or agent id.

    As in SQL, a null bound or id matches nothing. Data partitioned by service month is also
    filtered on that column, so partition pruning avoids listing files for other months.
    """
    lower = lit(start).cast("date")
    upper = lit(end).cast("date")
    predicate = col(column).between(lower, upper)
    if column == "service_date" and MONTH_COLUMN in df.columns:
        predicate &= col(MONTH_COLUMN).between(format_month(lower), format_month(upper))
    for name, value in id_filters.items():
        predicate &= col(name) == lit(value).cast("bigint")
    return df.filter(predicate)


def filter_next_days(df: DataFrame, column: str, today: date, days: int) -> DataFrame:
    """Filter to rows from ``today`` through ``days`` days later, inclusive."""
    return filter_date_range(df, column, today, today + timedelta(days))


def filter_by(df: DataFrame, **filters: Collection) -> DataFrame:
    """Filter each named column to the given values, ignoring case and accents in strings."""
    dtypes = dict(df.dtypes)
    for name, values in filters.items():
        values = [values] if isinstance(values, str) else list(values)
        if dtypes[name] == "string":
            df = df.filter(
                fold(name).isin([fold(lit(v).cast("string")) for v in values])
            )
        else:
            df = df.filter(col(name).isin(values))
    return df


def filter_by_user_access(
    df: DataFrame, users: DataFrame, user_id: int | None
) -> DataFrame:
    """Filter to rows whose ``client_id`` the user can access.

    Active admins see all rows, other active users see rows for clients on their access list, and
    anyone else sees none. This is a data filter, not a security boundary.
    """
    user = users.filter(
        (col("user_id") == lit(user_id).cast("bigint")) & col("is_active")
    )
    if not user.filter(col("user_role") == "admin").isEmpty():
        return df
    allowed_clients = user.select(explode("clients_access_to").alias("client_id"))
    return df.join(allowed_clients, "client_id", "left_semi").select(*df.columns)
