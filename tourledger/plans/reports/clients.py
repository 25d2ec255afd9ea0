"""Reports on clients: their bookings, cards, accounts, teams and fees."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, inline, lit

from tourledger.clock import TODAY
from tourledger.functions.text import mask_card_number
from tourledger.model.tables import (
    CARD_SLOTS,
    CLIENTS,
    CORPORATE_ACCOUNTS,
    SERVICE_FEES,
    TEAM_SLOTS,
)
from tourledger.operators.bookings import CORE_BOOKING_TYPES, get_bookings
from tourledger.operators.filters import filter_date_range
from tourledger.operators.frames import union_all
from tourledger.operators.lookups import with_user_name
from tourledger.operators.slots import non_empty_slots, numbered_slots
from tourledger.sources.store import Source, open_tables

_CHILD_COUNTS = {
    "total_travelers": "travelers",
    "total_air_bookings": "air_bookings",
    "total_hotel_bookings": "hotel_transient_bookings",
}


def client_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per client with its two agents and its traveler, flight and hotel stay counts.

    Child rows are aggregated before the join to avoid fan-out. The summary is also registered as
    the temporary view ``client_summary``.
    """
    tables = open_tables(spark, source)
    child_records = union_all(
        tables[table].selectExpr("client_id", f"true AS {name}")
        for name, table in _CHILD_COUNTS.items()
    )
    counts = child_records.groupBy(col("client_id").alias("cid")).agg(
        *(count(name).alias(name) for name in _CHILD_COUNTS)
    )
    clients = with_user_name(
        tables[CLIENTS.name], tables, "lead_agent_1", "lead_agent_name"
    )
    clients = with_user_name(clients, tables, "assigned_agent_1", "assigned_agent_name")
    summary = clients.join(counts, "cid", "left").selectExpr(
        "cid",
        "client_name AS name",
        "client_type AS type",
        "status",
        "primary_email",
        "lead_agent_name",
        "assigned_agent_name",
        *(f"coalesce({name}, 0) AS {name}" for name in _CHILD_COUNTS),
    )
    summary.createOrReplaceTempView("client_summary")
    return summary


def client_bookings(
    spark: SparkSession,
    source: Source,
    client_id: int | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Return a client's flights, hotel stays and rides from ``start`` through ``end``, by date."""
    columns = ("client_id", "service_date", "details")
    bookings = get_bookings(
        open_tables(spark, source), *columns, types=CORE_BOOKING_TYPES
    )
    return (
        filter_date_range(bookings, "service_date", start, end, client_id=client_id)
        .selectExpr(
            "booking_type AS type",
            "booking_id AS id",
            "service_date AS date",
            "details",
        )
        .orderBy("date", "type", "id")
    )


def busiest_client_bookings(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Return ``client_bookings`` for the client with the most flights (lowest id on a tie)."""
    flight_counts = (
        open_tables(spark, source)["air_bookings"].groupBy("client_id").count()
    )
    top_client = flight_counts.orderBy(desc("count"), "client_id").first()
    return client_bookings(
        spark, source, top_client and top_client["client_id"], start, end
    )


def masked_payment_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per payment card, with the number masked and the security code omitted."""
    card_fields = [
        c.removeprefix("credit_card_1_")
        for c in CLIENTS.columns
        if c.startswith("credit_card_1_")
    ]
    cards = non_empty_slots(
        numbered_slots("credit_card_{slot}_{name}", CARD_SLOTS, card_fields)
    )
    return (
        open_tables(spark, source)[CLIENTS.name]
        .select("cid", inline(cards))
        .select(
            "cid",
            "slot",
            "nickname",
            col("type").alias("card_type"),
            mask_card_number("number").alias("masked_number"),
            "expiration",
            col("name").alias("holder_name"),
            expr("(security_code != '') IS TRUE").alias("has_security_code"),
        )
    )


def client_corporate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each client's airline, car and ground accounts into one row per account."""
    accounts = non_empty_slots(
        ({"account_group": group, "account_name": column}, {"account_value": column})
        for group, columns in CORPORATE_ACCOUNTS.items()
        for column in columns
    )
    return open_tables(spark, source)[CLIENTS.name].select(
        "cid", "client_name", inline(accounts)
    )


def client_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's team members and roles, flagging roles held by inactive users."""
    tables = open_tables(spark, source)
    roles = non_empty_slots(
        ({"team_role": role, "slot": slot}, {"user_id": f"{role}_{slot}"})
        for role, slots in TEAM_SLOTS.items()
        for slot in slots
    )
    members = tables[CLIENTS.name].select("cid", inline(roles))
    enriched = with_user_name(
        members, tables, "user_id", "user_name", "email", "is_active"
    )
    return enriched.select(
        "cid", "team_role", "slot", "user_id", "user_name", "email", "is_active"
    )


def is_rate_card_effective(as_of_date: Column) -> Column:
    """Check whether a client's rate card is effective on a date. Null bounds are open-ended."""
    is_out_of_range = (as_of_date < col("rates_as_of_date")) | (
        as_of_date > col("rates_expiration_date")
    )
    return ~is_out_of_range.eqNullSafe(True)


def client_fee_schedule(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return one row per client and service fee, flagging whether the rate is effective today."""
    fees = non_empty_slots(
        ({"fee_name": fee}, {"fee_amount": fee}) for fee in SERVICE_FEES
    )
    return open_tables(spark, source)[CLIENTS.name].select(
        "cid",
        inline(fees),
        col("rates_as_of_date").alias("valid_from"),
        col("rates_expiration_date").alias("valid_to"),
        is_rate_card_effective(lit(today)).alias("in_force"),
    )
