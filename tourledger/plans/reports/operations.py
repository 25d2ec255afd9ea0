"""Reports for daily travel operations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    datediff,
    inline_outer,
    lit,
    size,
    trunc,
)

from tourledger.clock import TODAY
from tourledger.functions.text import fold
from tourledger.model.tables import SEGMENT_SLOTS
from tourledger.operators.bookings import (
    BOOKING_KEY,
    CORE_BOOKING_TYPES,
    get_bookings,
    explode_passengers,
)
from tourledger.operators.filters import filter_date_range, filter_next_days
from tourledger.operators.lookups import (
    get_traveler_names,
    with_client_and_traveler_names,
    with_user_name,
)
from tourledger.operators.slots import non_empty_slots, numbered_slots
from tourledger.sources.store import Source, Tables, open_tables


def get_upcoming_bookings(
    tables: Tables, today: date, days: int, *extra_columns: str
) -> DataFrame:
    """Return the unsorted ``upcoming_bookings`` rows, with any ``extra_columns`` prepended."""
    display_columns = ("service_date", "details", "confirmation")
    bookings = get_bookings(
        tables,
        *extra_columns,
        *display_columns,
        "client_id",
        "traveler_id",
        types=CORE_BOOKING_TYPES,
    )
    return with_client_and_traveler_names(
        filter_next_days(bookings, "service_date", today, days), tables
    ).select(
        *extra_columns,
        *BOOKING_KEY,
        "service_date",
        "client_name",
        "traveler_name",
        "details",
        "confirmation",
    )


def upcoming_bookings(
    spark: SparkSession, source: Source, *, today: date = TODAY, days: int = 30
) -> DataFrame:
    """Return the flights, hotel stays and rides that start within the next ``days`` days.

    Cancelled bookings are included; stays already in progress are not. Rows are sorted by date and
    then by client name, ignoring case and accents. The result is also registered as the temporary
    view ``upcoming_bookings``.
    """
    bookings = get_upcoming_bookings(open_tables(spark, source), today, days)
    sorted_bookings = bookings.orderBy(
        "service_date", fold("client_name"), *BOOKING_KEY
    )
    sorted_bookings.createOrReplaceTempView("upcoming_bookings")
    return sorted_bookings


def all_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings of all seven types in a common schema, for searches and other reports."""
    party_columns = ("client_id", "traveler_id", "agent_id")
    billing_columns = ("invoice_id", "status", "amount", "currency")
    return get_bookings(
        open_tables(spark, source),
        "service_date",
        "end_date",
        *party_columns,
        *billing_columns,
    )


def agent_workload(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2025, 1, 1),
    end: date = date(2025, 6, 30),
    agent_id: int | None = None,
) -> DataFrame:
    """Count bookings, clients and travelers per agent and week, optionally for a single agent.

    Weeks start on Monday. Bookings without an agent are grouped under a null ``agent_id``.
    """
    tables = open_tables(spark, source)
    bookings = get_bookings(
        tables, "agent_id", "client_id", "traveler_id", "service_date"
    )
    agent_filter = {} if agent_id is None else {"agent_id": agent_id}
    weekly_counts = (
        filter_date_range(bookings, "service_date", start, end, **agent_filter)
        .groupBy("agent_id", trunc("service_date", "week").alias("week_start"))
        .agg(
            count("*").alias("bookings"),
            count_distinct("client_id").alias("distinct_clients"),
            count_distinct("traveler_id").alias("distinct_travelers"),
        )
    )
    return with_user_name(weekly_counts, tables, "agent_id", "agent_name").select(
        "agent_id",
        "week_start",
        "agent_name",
        "bookings",
        "distinct_clients",
        "distinct_travelers",
    )


def flight_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each ticket's four segment slots into one row per flight segment.

    Times have no date or time zone, so no durations or layovers are derived.
    """
    segment_fields = (
        "airline",
        "flight_number",
        "departure_city",
        "departure_time",
        "arrival_city",
        "arrival_time",
    )
    segments = non_empty_slots(
        numbered_slots("segment{slot}_{name}", SEGMENT_SLOTS, segment_fields)
    )
    return (
        open_tables(spark, source)["air_bookings"]
        .select("air_id", "traveler_id", "departure_date", segments.alias("segments"))
        .select("*", size("segments").alias("segment_count"), inline_outer("segments"))
        .filter("slot IS NOT NULL")
        .select(
            "air_id",
            "slot",
            "segment_count",
            "traveler_id",
            "departure_date",
            *segment_fields,
        )
    )


def booking_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """List chauffeur and greeter passengers. Unknown travelers are kept with a null name."""
    tables = open_tables(spark, source)
    columns = ("traveler_id", "additional_travelers", "service_date")
    return (
        explode_passengers(
            get_bookings(tables, *columns, types=["Chauffeur", "Greeter"])
        )
        .join(get_traveler_names(tables), "traveler_id", "left")
        .select(
            *BOOKING_KEY, "traveler_id", "is_primary", "traveler_name", "service_date"
        )
    )


def pending_authorizations(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return confirmed hotel stays whose required card authorization has not been submitted."""
    tables = open_tables(spark, source)
    pending = tables["hotel_transient_bookings"].filter(
        "status = 'Confirmed' AND cca_needed AND cca_submitted_date IS NULL"
    )
    return with_client_and_traveler_names(pending, tables, "left").select(
        "hotel_id",
        "hotel_name",
        "check_in_date",
        datediff("check_in_date", lit(today)).alias("days_to_check_in"),
        "agent_id",
        "client_name",
        "traveler_name",
    )
