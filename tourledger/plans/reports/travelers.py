"""Traveler reports: itineraries, passports and loyalty programs."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, greatest, inline, lit, when

from tourledger.clock import TODAY
from tourledger.model.tables import LOYALTY_SLOTS, PASSPORT_SLOTS, loyalty_columns
from tourledger.operators.bookings import (
    BOOKING_KEY,
    explode_passengers,
    get_active_bookings,
)
from tourledger.operators.filters import filter_date_range, filter_next_days
from tourledger.operators.lookups import get_traveler_names
from tourledger.operators.sequences import over_groups, long_row_number
from tourledger.operators.slots import non_empty_slots, numbered_slots
from tourledger.sources.store import Source, open_tables

_PASSPORT_EXPIRATION_COLUMNS = [
    f"passport_{slot}_expiration_date" for slot in PASSPORT_SLOTS
]


def traveler_itineraries(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2025, 6, 1),
    end: date = date(2025, 8, 31),
    traveler_id: int | None = None,
) -> DataFrame:
    """Return active bookings in a date range, numbered chronologically per traveler.

    Chauffeur and greeter bookings are listed for every passenger, not just the primary traveler.
    Pass ``traveler_id`` to filter to a single traveler.
    """
    tables = open_tables(spark, source)
    bookings = get_active_bookings(
        tables, "traveler_id", "additional_travelers", "service_date", "end_date"
    )
    items = explode_passengers(filter_date_range(bookings, "service_date", start, end))
    if traveler_id is not None:
        items = items.filter(col("traveler_id") == traveler_id)
    numbered_items = over_groups(
        items, ["traveler_id"], ["service_date", *BOOKING_KEY], item=long_row_number()
    )
    return numbered_items.join(get_traveler_names(tables), "traveler_id").selectExpr(
        "traveler_id",
        "traveler_name",
        "int(item) AS item_number",
        *BOOKING_KEY,
        "service_date",
        "end_date",
        "is_primary",
    )


def loyalty_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each traveler's 22 slots into one row per airline, hotel, rail or car membership."""
    memberships = non_empty_slots(
        (
            {"kind": kind, "slot": slot},
            {"brand": brand_column, "member_number": number_column},
        )
        for kind in LOYALTY_SLOTS
        for slot, (brand_column, number_column) in loyalty_columns(kind).items()
    )
    return open_tables(spark, source)["travelers"].select(
        "traveler_id", inline(memberships)
    )


def expiring_passports(
    spark: SparkSession, source: Source, *, today: date = TODAY, days: int = 180
) -> DataFrame:
    """Return passports expiring within the next ``days`` days, for renewal reminders.

    ``has_other_valid_passport`` is true if the traveler's other passport expires after that period.
    """
    start_date = lit(today)
    end_date = lit(today + timedelta(days))
    # Filter on the stored columns: a predicate on the exploded slots would not be pushed down.
    is_expiring = reduce(
        or_,
        (
            col(name).between(start_date, end_date)
            for name in _PASSPORT_EXPIRATION_COLUMNS
        ),
    )
    filtered_tables = {
        "travelers": open_tables(spark, source)["travelers"].filter(is_expiring)
    }
    slots = numbered_slots(
        "passport_{slot}_{name}", PASSPORT_SLOTS, ["country", "expiration_date"]
    )
    has_other_valid = (greatest(*_PASSPORT_EXPIRATION_COLUMNS) > end_date).alias(
        "has_other_valid_passport"
    )
    passports = get_traveler_names(
        filtered_tables, "client_id", has_other_valid, inline(non_empty_slots(slots))
    )
    return filter_next_days(passports, "expiration_date", today, days).select(
        "traveler_id",
        "slot",
        "client_id",
        "traveler_name",
        "country",
        "expiration_date",
        datediff("expiration_date", lit(today)).alias("days_left"),
        "has_other_valid_passport",
    )


def flights_without_valid_passport(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return upcoming ticketed flights whose traveler has no passport on file valid at departure.

    Domestic flights are included because the data has no country for airports.
    """
    tables = open_tables(spark, source)
    travelers = get_traveler_names(
        tables, greatest(*_PASSPORT_EXPIRATION_COLUMNS).alias("latest_expiration")
    )
    latest_expiration = col("latest_expiration")
    problem = when(latest_expiration.isNull(), "no_passport").when(
        latest_expiration < lit(today), "expired"
    )
    return (
        tables["air_bookings"]
        .filter(
            (col("ticket_status") == "Issued") & (col("departure_date") >= lit(today))
        )
        .join(travelers, "traveler_id")
        .filter(
            latest_expiration.isNull() | (latest_expiration < col("departure_date"))
        )
        .select(
            "air_id",
            "departure_date",
            "client_id",
            "traveler_id",
            "traveler_name",
            latest_expiration,
        )
        .withColumn("problem", problem.otherwise("expires_before_flight"))
    )
