"""Searches by reference code and by name. Matching is case- and accent-insensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tourledger.functions.text import fold
from tourledger.operators.bookings import BOOKING_TYPES, get_bookings
from tourledger.operators.cells import get_parsed_records
from tourledger.operators.filters import filter_by
from tourledger.operators.frames import union_all
from tourledger.operators.lookups import get_client_names, get_traveler_names
from tourledger.sources.store import Source, Tables, open_tables

_FLIGHT_CODES = ("airline_confirmation", "ticket_number", "gds_pnr")
_CODE_HEADERS = ("Confirmation Number", "confirmation_number", "PNR")


def find_by_reference_codes(tables: Tables, codes: DataFrame) -> DataFrame:
    """Find the bookings and invoices that match ``codes``, a DataFrame with one string column.

    Flights match on confirmation number, ticket number or record locator, other bookings on
    confirmation number, and invoices on invoice number. One join replaces an index lookup per code.
    """
    record_columns = ["record_type", "record_id", "client_id", "record_date"]
    non_air_types = [name for name in BOOKING_TYPES if name != "Air"]
    invoice_columns = (
        lit("Invoice"),
        "invoice_id",
        "client_id",
        "invoice_date",
        "invoice_number",
    )
    source_dfs = [
        get_bookings(
            tables, "client_id", "service_date", *_FLIGHT_CODES, types=["Air"]
        ),
        get_bookings(
            tables,
            "client_id",
            "service_date",
            "confirmation_number",
            types=non_air_types,
        ),
        tables["invoices"].select(*invoice_columns),
    ]
    renamed_dfs = (
        df.toDF(*record_columns, *df.columns[len(record_columns) :])
        for df in source_dfs
    )
    record_codes = union_all(
        df.unpivot(record_columns, None, "matched_column", "text") for df in renamed_dfs
    )
    search_codes = codes.toDF("code").filter("code != ''").distinct()
    return (
        record_codes.filter("text IS NOT NULL")
        .join(search_codes, fold("text") == fold("code"))
        .select(
            "code",
            "record_type",
            "record_id",
            "matched_column",
            "client_id",
            "record_date",
        )
    )


def find_by_reference(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve free-text reference codes to the bookings and invoices they match.

    The codes are the ticket numbers on credits, the invoice numbers on greeter bookings, and the
    confirmation numbers and record locators in the exports. Use ``find_by_reference_codes`` to
    search for other codes.
    """
    tables = open_tables(spark, source)
    reference_dfs = [
        tables["passenger_credits"].select("mco_ticket_number"),
        tables["service_bookings"].select("invoice_reference"),
        get_parsed_records(tables["export_records"], _CODE_HEADERS).select(
            explode("cells")
        ),
    ]
    return find_by_reference_codes(
        tables, union_all(df.toDF("code") for df in reference_dfs)
    )


def search_travelers(
    spark: SparkSession,
    source: Source,
    *,
    last_names: Sequence[str] = ("ovandrek", "TOLMARITH", "nandrevo"),
    types: Sequence[str] = ("vip", "talent", "crew"),
) -> DataFrame:
    """Return travelers matching one of ``last_names`` and one of ``types``, with their clients.

    ``operators.filters.filter_by`` runs the same search on any table and columns.
    """
    tables = open_tables(spark, source)
    travelers = get_traveler_names(
        tables, "last_name", "type_vip_management_crew", "client_id"
    )
    matches = filter_by(travelers, last_name=last_names, type_vip_management_crew=types)
    return matches.join(get_client_names(tables), "client_id", "left").select(
        "traveler_id",
        "last_name",
        "traveler_name",
        "type_vip_management_crew",
        "client_id",
        "client_name",
    )
