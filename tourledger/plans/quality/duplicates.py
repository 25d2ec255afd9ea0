"""Duplicate detection for bookings, hotel nights and travelers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    inline,
    least,
)

from tourledger.functions.text import clean_name, fold
from tourledger.model.tables import PASSPORT_SLOTS, loyalty_columns
from tourledger.operators.bookings import BOOKING_KEY, get_bookings, get_active_bookings
from tourledger.operators.graphs import connected_components
from tourledger.operators.intervals import find_overlapping_pairs
from tourledger.operators.lookups import lookup_join
from tourledger.operators.slots import non_empty_slots
from tourledger.sources.store import Source, open_tables


def find_duplicate_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings that duplicate an earlier one, e.g. after a repeated load or double entry.

    Bookings are duplicates if type, client, traveler, date and code match. The code is the ticket
    number for a flight and otherwise the confirmation number, ignoring case and padding.
    """
    dedup_keys = ["booking_type", "client_id", "traveler_id", "service_date", "code"]
    bookings = get_bookings(
        open_tables(spark, source),
        *dedup_keys[:-1],
        "ticket_number",
        "confirmation_number",
    )
    code = clean_name(coalesce("ticket_number", "confirmation_number"))
    bookings_with_code = bookings.withColumn("code", code).filter("code != ''")
    groups = bookings_with_code.groupBy(*dedup_keys).agg(
        F.min("booking_id").alias("original_booking_id"), count("*").alias("copies")
    )
    return (
        lookup_join(
            bookings_with_code, groups.filter("copies > 1"), dedup_keys, "inner"
        )
        .filter("booking_id > original_booking_id")
        .select(*BOOKING_KEY, "original_booking_id", "client_id", "code", "copies")
    )


def overlapping_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of active hotel stays for the same traveler that share at least one night."""
    columns = ("traveler_id", "service_date", "end_date", "hotel_name")
    stays = get_active_bookings(open_tables(spark, source), *columns, types=["Hotel"])
    pairs = find_overlapping_pairs(
        stays, "traveler_id", "booking_id", "service_date", "end_date"
    )
    overlap_end = least("earlier.end_date", "later.end_date")
    return pairs.select(
        least("earlier.booking_id", "later.booking_id").alias("hotel_id"),
        greatest("earlier.booking_id", "later.booking_id").alias("other_hotel_id"),
        "traveler_id",
        col("later.service_date").alias("first_shared_night"),
        datediff(overlap_end, "later.service_date").alias("shared_nights"),
        (fold("earlier.hotel_name") == fold("later.hotel_name")).alias("same_hotel"),
    )


def traveler_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster traveler records that belong to the same person, across clients.

    Records match on a shared passport, frequent flyer number, or email and date of birth. Matches
    are transitive, and ``person_id`` is the lowest traveler id in each connected component.
    """
    travelers = open_tables(spark, source)["travelers"]
    match_keys = ["kind", "issuer", "number"]
    identifiers = _extract_identifiers(travelers)
    # Linking each traveler to the identifier's lowest id takes n edges; all pairs would take n^2.
    groups = identifiers.groupBy(*match_keys).agg(
        F.min("traveler_id").alias("first"), count("*").alias("n")
    )
    edges = lookup_join(
        identifiers, groups.filter("n > 1"), match_keys, "inner"
    ).select("traveler_id", "first")

    components = connected_components(edges).toDF("traveler_id", "root")
    members = travelers.join(components, "traveler_id", "left").selectExpr(
        "traveler_id", "coalesce(root, traveler_id) AS person_id", "client_id"
    )
    cluster_stats = members.groupBy("person_id").agg(
        count("*").alias("records"),
        count_distinct("client_id").alias("distinct_clients"),
    )
    return lookup_join(members.drop("client_id"), cluster_stats, ["person_id"], "inner")


def _extract_identifiers(travelers: DataFrame) -> DataFrame:
    """Return one row per traveler and identifier with a non-empty issuer and number."""
    column_pairs_by_kind = {
        "passport": [
            (f"passport_{n}_country", f"passport_{n}_number") for n in PASSPORT_SLOTS
        ],
        "flyer": loyalty_columns("air").values(),
        "mailbox": [("primary_email", "string(date_of_birth)")],
    }
    slots = non_empty_slots(
        ({"kind": kind}, {"issuer": issuer, "number": number})
        for kind, pairs in column_pairs_by_kind.items()
        for issuer, number in pairs
    )
    return (
        travelers.select("traveler_id", inline(slots))
        .withColumns({"issuer": clean_name("issuer"), "number": clean_name("number")})
        .filter("issuer != '' AND number != ''")
    )
