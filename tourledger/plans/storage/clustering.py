"""A partitioned, sorted copy of all bookings that replaces database indexes for date queries.

Partitioning by booking type and month enables partition pruning on date ranges. Within a partition,
rows are sorted by client and date, so single-client queries can skip data using Parquet statistics.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tourledger.operators.bookings import TYPES_BY_TABLE, get_bookings
from tourledger.operators.filters import MONTH_COLUMN, filter_date_range, format_month
from tourledger.sources.store import (
    Location,
    Source,
    StoreSource,
    open_store,
    open_tables,
)

CLUSTERED_BOOKINGS = "clustered_bookings"
_PARTITION_COLUMNS = ("booking_type", MONTH_COLUMN)


def write_clustered_bookings(
    spark: SparkSession, source: StoreSource, *, output: Location | None = None
) -> DataFrame:
    """Write all bookings partitioned by type and month, and return per-partition statistics.

    All columns are included. A rerun replaces every partition, including those that no longer have
    any bookings. Bookings with a null date go to the month partition ``none``.
    """
    store = open_store(spark, source, output)
    columns = (name for table in TYPES_BY_TABLE for name in table.columns)
    bookings = get_bookings(store, "service_date", *columns).withColumn(
        MONTH_COLUMN, coalesce(format_month("service_date"), lit("none"))
    )
    # Range-partition on the full sort key to spread a skewed month or client across tasks.
    sort_columns = (*_PARTITION_COLUMNS, "client_id", "service_date", "booking_id")
    sorted_bookings = bookings.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    written_df = store.replace(
        CLUSTERED_BOOKINGS, sorted_bookings, partition_by=_PARTITION_COLUMNS
    )
    return written_df.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("bookings"),
        count_distinct("client_id").alias("distinct_clients"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )


def search_clustered_bookings(
    spark: SparkSession,
    source: Source,
    *,
    start: date,
    end: date,
    client_id: int | None = None
) -> DataFrame:
    """Read bookings in a date range from the clustered table, optionally filtered by client."""
    client_filter = {} if client_id is None else {"client_id": client_id}
    return filter_date_range(
        open_tables(spark, source)[CLUSTERED_BOOKINGS],
        "service_date",
        start,
        end,
        **client_filter
    )
