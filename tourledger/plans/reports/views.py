"""Spark SQL views over the store's tables and reports."""

from datetime import date

from pyspark.sql import SparkSession

from tourledger.clock import TODAY
from tourledger.model import tables as model
from tourledger.operators.bookings import CORE_BOOKING_TYPES, get_bookings
from tourledger.operators.conform import add_generated_column
from tourledger.operators.constraints import list_stored_tables
from tourledger.plans.reports.clients import client_summary
from tourledger.plans.reports.operations import all_bookings, upcoming_bookings
from tourledger.sources.store import Source, open_tables, read_table

# Views registered in addition to those named after the stored tables.
_ADDITIONAL_VIEWS = {
    "users": model.USERS,
    "clients": model.CLIENTS,
    "hotel_group_bookings": model.ROOM_BLOCKS,
    "rental_car_bookings": model.RENTALS,
    "airport_greeter_bookings": model.GREETERS,
    "other_bookings": model.OTHER_SERVICES,
}

# Column aliases for compatibility with queries that assume one table per booking type.
_COLUMN_ALIASES = {
    model.USERS: {"user_id": "id", "user_role": "role"},
    model.CLIENTS: {"client_name": "name", "client_type": "type"},
    model.TRAVELERS: {"tour_role": "role"},
    model.CHAUFFEUR_BOOKINGS: {"ride_date": "date"},
    model.ROOM_BLOCKS: {
        "booking_id": "group_hotel_id",
        "start_date": "check_in_date",
        "end_date": "check_out_date",
        "commission": "commission_amount",
    },
    model.RENTALS: {
        "booking_id": "rental_car_id",
        "start_date": "pickup_date",
        "end_date": "dropoff_date",
    },
    model.GREETERS: {
        "booking_id": "id",
        "start_date": "date",
        "traveler_id": "primary_traveler_id",
    },
    model.OTHER_SERVICES: {
        "booking_id": "other_booking_id",
        "start_date": "service_date",
        "service_location": "location",
    },
    model.AUDIT_LOG: {"change_kind": "action", "changed_at": "timestamp"},
    model.VENDOR_WEBSITES: {"vendor_name": "name"},
    model.EMAIL_TEMPLATES: {"template_name": "name"},
}

_CLIENT_BOOKINGS_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION
        client_bookings(client BIGINT, first_day DATE, last_day DATE)
    RETURNS TABLE
    RETURN SELECT booking_type AS type, booking_id AS id, service_date AS date, details
        FROM flights_stays_and_rides
        WHERE client_id = client AND service_date BETWEEN first_day AND last_day
"""


def register_views(
    spark: SparkSession, source: Source, *, today: date = TODAY, days: int = 30
) -> None:
    """Register temporary views for every table (with its generated column) and the main reports.

    Each of the four smaller booking types gets its own view. The reports are
    ``upcoming_bookings``, ``client_summary``, ``all_bookings`` and the table function
    ``client_bookings(client, first_day, last_day)``.
    """
    tables = open_tables(spark, source)
    existing_tables = [
        *list_stored_tables(tables),
        *(t for t in model.SIDE_TABLES if t.name in tables),
    ]
    for view_name, table in (
        {t.name: t for t in existing_tables} | _ADDITIONAL_VIEWS
    ).items():
        aliases = (
            f"{column} AS {alias}"
            for column, alias in _COLUMN_ALIASES.get(table, {}).items()
        )
        df = read_table(tables, table).selectExpr(*table.columns, *aliases)
        add_generated_column(df, table).createOrReplaceTempView(view_name)
    upcoming_bookings(spark, tables, today=today, days=days)
    client_summary(spark, tables)
    all_bookings(spark, tables).createOrReplaceTempView("all_bookings")
    core_bookings = get_bookings(
        tables, "client_id", "service_date", "details", types=CORE_BOOKING_TYPES
    )
    core_bookings.createOrReplaceTempView("flights_stays_and_rides")
    spark.sql(_CLIENT_BOOKINGS_FUNCTION)
