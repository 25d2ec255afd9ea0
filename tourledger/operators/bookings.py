"""Normalize the seven booking types, stored in four tables, to a common schema.

Each type has its own key sequence, so ``booking_type`` and ``booking_id`` form a composite key.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnull,
)

from tourledger.model.tables import (
    AIR,
    DEFAULT_CURRENCY,
    CHAUFFEUR_BOOKINGS,
    SERVICES,
    HOTEL_BOOKINGS,
)
from tourledger.operators.frames import union_all
from tourledger.sources.store import Tables

BOOKING_KEY = ("booking_type", "booking_id")
CANCELLED_STATUSES = ("Cancelled", "Voided", "Refunded")

TYPES_BY_TABLE = {
    AIR: ("Air",),
    HOTEL_BOOKINGS: ("Hotel",),
    CHAUFFEUR_BOOKINGS: ("Chauffeur",),
    SERVICES: SERVICES["booking_type"].values,
}
BOOKING_TYPES = tuple(name for names in TYPES_BY_TABLE.values() for name in names)
CORE_BOOKING_TYPES = ("Air", "Hotel", "Chauffeur")

_CURRENCY_OR_DEFAULT_SQL = f"coalesce(currency, '{DEFAULT_CURRENCY}')"

# SQL expressions for the common columns that must be renamed or derived, by table.
_COMMON_COLUMNS = {
    AIR: {
        "booking_type": "'Air'",
        "booking_id": "air_id",
        "service_date": "departure_date",
        "end_date": "CAST(NULL AS DATE)",
        "status": "ticket_status",
        "amount": "ticket_price",
        "currency": f"'{DEFAULT_CURRENCY}'",
        "details": "concat(segment1_departure_city, ' → ', segment1_arrival_city)",
        "confirmation": "airline_confirmation",
    },
    HOTEL_BOOKINGS: {
        "booking_type": "'Hotel'",
        "booking_id": "hotel_id",
        "service_date": "check_in_date",
        "end_date": "check_out_date",
        "amount": "gross_total",
        "currency": _CURRENCY_OR_DEFAULT_SQL,
        "details": "hotel_name",
        "confirmation": "confirmation_number",
    },
    CHAUFFEUR_BOOKINGS: {
        "booking_type": "'Chauffeur'",
        "booking_id": "chauffeur_id",
        "service_date": "ride_date",
        "end_date": "CAST(NULL AS DATE)",
        "traveler_id": "primary_traveler_id",
        "amount": "quoted_rate",
        "currency": f"'{DEFAULT_CURRENCY}'",
        "details": "concat(movement_type, ' - ', vehicle_type)",
        "confirmation": "confirmation_number",
    },
    SERVICES: {
        "service_date": "start_date",
        "amount": "if(booking_type = 'Group Hotel', contracted_rate_total, quoted_rate)",
        "currency": _CURRENCY_OR_DEFAULT_SQL,
        "details": "coalesce(hotel_name, rental_company, greeter_type, service_name)",
        "confirmation": "confirmation_number",
    },
}


def get_bookings(
    tables: Tables, *columns: str, types: Collection[str] = BOOKING_TYPES
) -> DataFrame:
    """Return bookings of the given types with their key and the requested columns.

    Accepts the common columns (``service_date``, ``end_date``, ``traveler_id``, ``status``,
    ``amount``, ``currency``, ``details``, ``confirmation``) and any stored column, which is null
    for types that lack it. Filters on the result are pushed down to each table's scan.
    """
    dfs = []
    for table, table_types in TYPES_BY_TABLE.items():
        selected_types = [name for name in table_types if name in types]
        if not selected_types:
            continue
        df = tables[table.name]
        if len(selected_types) < len(table_types):
            df = df.filter(col("booking_type").isin(selected_types))
        exprs = {**{name: name for name in df.columns}, **_COMMON_COLUMNS[table]}
        selected_cols = (
            name for name in dict.fromkeys((*BOOKING_KEY, *columns)) if name in exprs
        )
        dfs.append(
            df.selectExpr(*(f"{exprs[name]} AS {name}" for name in selected_cols))
        )
    return union_all(dfs).selectExpr(*dict.fromkeys((*BOOKING_KEY, *columns)))


def get_active_bookings(
    tables: Tables, *columns: str, types: Collection[str] = BOOKING_TYPES
) -> DataFrame:
    """Like ``get_bookings``, but exclude ``CANCELLED_STATUSES``. A null status counts as active."""
    df = get_bookings(tables, *columns, "status", types=types)
    active_df = df.filter(isnull("status") | ~col("status").isin(*CANCELLED_STATUSES))
    return active_df if "status" in columns else active_df.drop("status")


def explode_passengers(df: DataFrame) -> DataFrame:
    """Return one row per booking and distinct traveler, with an ``is_primary`` flag."""
    additional_ids = coalesce("additional_travelers", array().cast("array<bigint>"))
    traveler_ids = array_distinct(concat(array("_main"), additional_ids))
    return (
        df.withColumnRenamed("traveler_id", "_main")
        .withColumn("traveler_id", explode(traveler_ids))
        .filter("traveler_id IS NOT NULL")
        .withColumn("is_primary", col("traveler_id").eqNullSafe(col("_main")))
        .drop("_main", "additional_travelers")
    )
