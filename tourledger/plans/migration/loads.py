"""Load jobs for the ten individual export kinds.

Each job appends the accepted records to its target table, quarantines the rejected ones with their
reasons, logs its counts and returns the new rows as written. Names are resolved by exact match,
using the highest id when several rows share a name. All jobs take the options of ``load_export``.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tourledger.clock import NOW
from tourledger.model.exports import LAYOUTS, get_layouts
from tourledger.operators.conform import add_generated_column
from tourledger.operators.staging import deliveries, get_loaded_fields
from tourledger.plans.migration.loader import run_load
from tourledger.sources.export_folder import export_records
from tourledger.sources.store import Location, StoreSource, open_store


def load_export(
    spark: SparkSession,
    source: StoreSource,
    kind: str,
    *,
    exports: Location | None = None,
    output: Location | None = None,
    strict: bool = False,
    trust_kind: bool = False,
    now: datetime = NOW,
) -> DataFrame:
    """Load one export kind and return the new rows with all their columns.

    ``exports`` is a folder of CSV files; if omitted, the source's ``export_records`` are loaded.
    With ``strict``, any invalid record raises ``RejectedInput`` and nothing is written. With
    ``trust_kind``, files are loaded even if their header indicates another kind; use it on a
    folder containing only the files listed in ``held_back_files``.
    """
    store = open_store(spark, source, output)
    records = export_records(spark, store, exports, [kind])
    (batch,) = deliveries(records, get_layouts([kind]))
    if trust_kind:
        trusted_layout = replace(batch.layout, foreign_headers=())
        batch = replace(batch, layout=trusted_layout, label=f"{batch.label}-trusted")
    run_load(store, batch, strict, now)
    table = batch.layout.table
    return add_generated_column(store.read_batch(table.name, batch.label), table)


def load_users(spark: SparkSession, source: StoreSource, **options) -> DataFrame:
    """Create user accounts with a placeholder password.

    A record is rejected if its email duplicates that of an existing user or an earlier record,
    ignoring case and accents.
    """
    return load_export(spark, source, "users", **options).select(
        "source_id",
        "user_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "user_role",
        "is_active",
        "two_factor_enabled",
        "password_hash",
    )


def load_clients(spark: SparkSession, source: StoreSource, **options) -> DataFrame:
    """Load clients, which downstream loads look up by name. Duplicate names are not merged."""
    return load_export(spark, source, "clients", **options).select(
        "source_id",
        "cid",
        "client_name",
        "client_type",
        "status",
        "client_enroll_date",
        "primary_contact",
        "primary_email",
        "primary_phone",
        "net_terms",
        "created_at",
    )


def load_travelers(spark: SparkSession, source: StoreSource, **options) -> DataFrame:
    """Load travelers with contacts, first passport, preferences and loyalty programs.

    Names are trimmed and uppercased; emails are trimmed and lowercased.
    """
    loaded_columns = [field.name for field in get_loaded_fields(LAYOUTS["travelers"])]
    rows = load_export(spark, source, "travelers", **options)
    return rows.selectExpr("source_id", "traveler_id", "full_name", *loaded_columns)


def load_air_bookings(spark: SparkSession, source: StoreSource, **options) -> DataFrame:
    """Load single-segment tickets; the export has no prices.

    Files whose header indicates hotel data are skipped and listed in ``held_back_files``.
    """
    return load_export(spark, source, "air", **options).select(
        "source_id",
        "air_id",
        "departure_date",
        "client_id",
        "traveler_id",
        "agent_id",
        "segment1_airline",
        "segment1_flight_number",
        "segment1_departure_city",
        "segment1_departure_time",
        "segment1_arrival_city",
        "segment1_arrival_time",
        "airline_confirmation",
        "gds_pnr",
        "ticket_number",
        "booked_via",
        "class_of_service",
        "ticket_status",
    )


def load_hotel_transient(
    spark: SparkSession, source: StoreSource, **options
) -> DataFrame:
    """Load individual hotel stays as confirmed, with their card authorization fields."""
    return load_export(spark, source, "hotel_transient", **options).select(
        "source_id",
        "hotel_id",
        "client_id",
        "traveler_id",
        "agent_id",
        "hotel_name",
        "hotel_chain",
        "check_in_date",
        "check_out_date",
        "number_of_nights",
        "room_type",
        "confirmation_number",
        "status",
        "currency",
        "booking_source",
        "cca_needed",
        "cca_submitted_date",
    )


def load_hotel_group(spark: SparkSession, source: StoreSource, **options) -> DataFrame:
    """Load room blocks as contracted. A rate such as ``14%`` is set to null, not rejected."""
    return load_export(spark, source, "hotel_group", **options).select(
        "source_id",
        "booking_id",
        "client_id",
        "agent_id",
        "group_name",
        "hotel_name",
        "start_date",
        "end_date",
        "number_of_nights",
        "contracted_rate_net",
        "contracted_rate_estimated_taxes",
        "contracted_rate_gross",
        "confirmation_number",
        "status",
        "currency",
        "rate_type",
    )


def load_other_bookings(
    spark: SparkSession, source: StoreSource, **options
) -> DataFrame:
    """Load cruises, tours and other services.

    The traveler name is free text, so ``traveler_id`` stays null; ``match_free_text_travelers``
    suggests a match.
    """
    return load_export(spark, source, "other", **options).select(
        "source_id",
        "booking_id",
        "client_id",
        "traveler_id",
        "agent_id",
        "service_type",
        "service_name",
        "vendor",
        "start_date",
        "service_location",
        "description",
        "quoted_rate",
    )


def load_passenger_credits(
    spark: SparkSession, source: StoreSource, **options
) -> DataFrame:
    """Load airline credits as active, assigning each to its traveler's client."""
    return load_export(spark, source, "credits", **options).select(
        "source_id",
        "credit_id",
        "client_id",
        "traveler_id",
        "agent_id",
        "airline",
        "amount",
        "currency",
        "expiration_date",
        "mco_ticket_number",
        "status",
    )


def load_chauffeur_bookings(
    spark: SparkSession, source: StoreSource, **options
) -> DataFrame:
    """Load chauffeur bookings as confirmed, each with its client and primary traveler."""
    return load_export(spark, source, "chauffeur", **options).select(
        "source_id",
        "chauffeur_id",
        "ride_date",
        "client_id",
        "primary_traveler_id",
        "movement_type",
        "vehicle_type",
        "pickup_time",
        "pickup_location",
        "dropoff_location",
        "passenger_count",
        "luggage_count",
        "confirmation_number",
        "status",
        "quoted_rate",
    )


def load_rental_cars(spark: SparkSession, source: StoreSource, **options) -> DataFrame:
    """Load car rentals, rejecting records whose rental company is not an allowed value."""
    return load_export(spark, source, "rental_cars", **options).select(
        "source_id",
        "booking_id",
        "client_id",
        "traveler_id",
        "rental_company",
        "vehicle_type",
        "start_date",
        "pickup_time",
        "end_date",
        "confirmation_number",
        "quoted_rate",
        "commission",
    )
