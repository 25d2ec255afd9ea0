"""Mappings from CSV headers to target table columns for each kind of export."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from tourledger.model import tables
from tourledger.model.fields import Table

# Strings that spreadsheet tools write for missing values. Only exact matches count as null.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Headers that indicate hotel data in a file delivered as an air export.
HOTEL_HEADERS = ("Hotel", "Net Rate", "Gross Rate")

# Headers of the columns that contain client or traveler names.
NAME_HEADERS = {"client": ("Client", "Clients", "Client ID"), "traveler": ("Traveler",)}

# Stored for new users until they set a password. Not a valid hash, so it cannot be used to log in.
PLACEHOLDER_PASSWORD_HASH = "temp_password_hash"


class CleaningRule(Enum):
    """The normalization applied to a text value before it is stored."""

    NAME = auto()
    EMAIL = auto()
    CODE = auto()


@dataclass(frozen=True)
class ExportColumn:
    """A source header and its target column. For foreign keys, the source value is a name."""

    header: str
    target: str
    cleaning: CleaningRule | None = None


@dataclass(frozen=True, eq=False)
class ExportLayout:
    """An export's layout. Records with any of the ``foreign_headers`` are quarantined unparsed."""

    kind: str
    table: Table
    columns: tuple[ExportColumn, ...]
    constants: Mapping[str, str] = field(default_factory=dict)
    foreign_headers: tuple[str, ...] = ()

    @property
    def looks_up(self) -> set[str]:
        """The parent tables used to resolve this export's names to foreign keys."""
        return {self.table[column.target].parent for column in self.columns} - {None}

    def requiring(self, *columns: str) -> "ExportLayout":
        """Return a copy of this layout that also rejects records with nulls in ``columns``."""
        return replace(self, table=self.table.requiring(*columns))


def _identity_columns(
    *headers: str, cleaning: CleaningRule | None = None
) -> list[ExportColumn]:
    """Map each header to the target column with the same name in snake_case."""
    return [
        ExportColumn(header, header.lower().replace(" ", "_"), cleaning)
        for header in headers
    ]


def _loyalty_export_columns(kind: str) -> list[ExportColumn]:
    pairs = tables.loyalty_columns(kind).values()
    return _identity_columns(*(column.upper() for pair in pairs for column in pair))


_CLIENT = ExportColumn("Client", "client_id")
_TRAVELER = ExportColumn("Traveler", "traveler_id")

_USERS = ExportLayout(
    "users",
    tables.USERS,
    (
        *_identity_columns("first_name", "last_name"),
        *_identity_columns("email", cleaning=CleaningRule.EMAIL),
        ExportColumn("role", "user_role"),
        *_identity_columns("is_active"),
    ),
    constants={"password_hash": PLACEHOLDER_PASSWORD_HASH},
)

_CLIENTS = ExportLayout(
    "clients",
    tables.CLIENTS,
    (
        ExportColumn("name", "client_name"),
        ExportColumn("type", "client_type"),
        *_identity_columns("status", "client_enroll_date", "primary_contact"),
        *_identity_columns("primary_email", cleaning=CleaningRule.EMAIL),
        *_identity_columns("primary_phone"),
    ),
)

_TRAVELERS = ExportLayout(
    "travelers",
    tables.TRAVELERS,
    (
        ExportColumn("Client ID", "client_id"),
        ExportColumn("FIRSTNAME", "first_name", CleaningRule.NAME),
        ExportColumn("MIDDLENAME", "middle_name", CleaningRule.NAME),
        ExportColumn("LASTNAME", "last_name", CleaningRule.NAME),
        ExportColumn("3DOB", "date_of_birth"),
        *_identity_columns("GENDER", "NATIONALITY"),
        ExportColumn("TYPE", "type_vip_management_crew"),
        ExportColumn("ROLE", "tour_role"),
        *_identity_columns(
            "PRIMARY_EMAIL", "ALTERNATE_EMAIL", cleaning=CleaningRule.EMAIL
        ),
        *_identity_columns(
            "PRIMARY_PHONE", "ALTERNATE_PHONE", "HOME_STREET_ADDRESS", "HOME_CITY"
        ),
        ExportColumn("HOME_STATE", "home_state_region"),
        ExportColumn("HOME_ZIP", "home_zip_postal_code"),
        *_identity_columns("HOME_COUNTRY"),
        *_identity_columns(
            *(f"EMERGENCY_CONTACT_{part}" for part in ("NAME", "RELATIONSHIP", "PHONE"))
        ),
        *_identity_columns("EMERGENCY_CONTACT_EMAIL", cleaning=CleaningRule.EMAIL),
        ExportColumn("3PP", "passport_1_number"),
        *_identity_columns(
            "PASSPORT_1_COUNTRY", "PASSPORT_1_ISSUE_DATE", "PASSPORT_1_EXPIRATION_DATE"
        ),
        *_identity_columns(
            "PASSPORT_1_SCAN",
            "AIR_CLASS_OF_SERVICE",
            "HOTEL_ROOM_TYPE",
            "SEAT_PREFERENCE",
        ),
        *_identity_columns(
            "MEAL_PREFERENCE", "SPECIAL_ASSISTANCE_REQUIRED", "PREFERRED_AIRLINE"
        ),
        *_loyalty_export_columns("air"),
        *_identity_columns("PREFERRED_HOTEL"),
        *_loyalty_export_columns("hotel"),
        *_identity_columns("GLOBAL_ENTRY_TSA_PRE_NEXUS", "NOTES"),
    ),
)

_AIR_BOOKINGS = ExportLayout(
    "air",
    tables.AIR,
    (
        _CLIENT,
        _TRAVELER,
        *_identity_columns("Departure Date"),
        ExportColumn("Airline-1", "segment1_airline", CleaningRule.CODE),
        ExportColumn("Flight #-1", "segment1_flight_number"),
        ExportColumn("Departure Airport", "segment1_departure_city", CleaningRule.CODE),
        ExportColumn("Departure Time", "segment1_departure_time"),
        ExportColumn("Arrival Airport", "segment1_arrival_city", CleaningRule.CODE),
        ExportColumn("Arrival Time", "segment1_arrival_time"),
        ExportColumn("Confirmation Number", "airline_confirmation"),
        ExportColumn("PNR", "gds_pnr"),
        *_identity_columns("Ticket Number"),
    ),
    foreign_headers=HOTEL_HEADERS,
)

_HOTEL_BOOKINGS = ExportLayout(
    "hotel_transient",
    tables.HOTEL_BOOKINGS,
    (
        _CLIENT,
        _TRAVELER,
        *_identity_columns("Hotel Name", "Hotel Chain"),
        ExportColumn("C/I Date", "check_in_date"),
        ExportColumn("C/O Date", "check_out_date"),
        *_identity_columns(
            "Room Type", "Confirmation Number", "CCA Needed", "CCA Submitted Date"
        ),
    ),
)

_ROOM_BLOCKS = ExportLayout(
    "hotel_group",
    tables.ROOM_BLOCKS,
    (
        _CLIENT,
        ExportColumn("Touring Party", "group_name"),
        ExportColumn("Hotel", "hotel_name"),
        ExportColumn("C/I Date", "start_date"),
        ExportColumn("C/O Date", "end_date"),
        ExportColumn("Net Rate", "contracted_rate_net"),
        ExportColumn("Tax Rate", "contracted_rate_estimated_taxes"),
        ExportColumn("Gross Rate", "contracted_rate_gross"),
        *_identity_columns("Confirmation Number"),
    ),
)

_OTHER_SERVICES = ExportLayout(
    "other",
    tables.OTHER_SERVICES,
    (
        ExportColumn("Clients", "client_id"),
        ExportColumn("Type", "service_type"),
        ExportColumn("Details", "service_name"),
        ExportColumn("Supplier", "vendor"),
        ExportColumn("Date", "start_date"),
        ExportColumn("Location", "service_location"),
        ExportColumn("Details", "description"),
        ExportColumn("Total Rate", "quoted_rate"),
    ),
)

# Credit exports have no client column; each credit inherits its traveler's client.
_CREDITS = ExportLayout(
    "credits",
    tables.CREDITS,
    (
        _TRAVELER,
        *_identity_columns("Airline", cleaning=CleaningRule.CODE),
        *_identity_columns("Amount", "Expiration Date"),
        ExportColumn("MCO/Ticket #", "mco_ticket_number"),
    ),
)

_CHAUFFEUR_BOOKINGS = ExportLayout(
    "chauffeur",
    tables.CHAUFFEUR_BOOKINGS,
    (
        _CLIENT,
        ExportColumn("Traveler", "primary_traveler_id"),
        ExportColumn("date", "ride_date"),
        *_identity_columns(
            "movement_type", "vehicle_type", "pickup_time", "pickup_location"
        ),
        *_identity_columns(
            "dropoff_location", "passenger_count", "confirmation_number", "quoted_rate"
        ),
    ),
)

_RENTALS = ExportLayout(
    "rental_cars",
    tables.RENTALS,
    (
        _CLIENT,
        _TRAVELER,
        *_identity_columns("rental_company", "vehicle_type"),
        ExportColumn("pickup_date", "start_date"),
        *_identity_columns("pickup_time"),
        ExportColumn("dropoff_date", "end_date"),
        *_identity_columns("confirmation_number", "quoted_rate", "commission"),
    ),
)

# In load order: parent tables before child tables.
LAYOUTS = {
    layout.kind: layout
    for layout in (
        _USERS,
        _CLIENTS,
        _TRAVELERS,
        _AIR_BOOKINGS,
        _HOTEL_BOOKINGS,
        _ROOM_BLOCKS,
        _OTHER_SERVICES,
        _CREDITS,
        _CHAUFFEUR_BOOKINGS,
        _RENTALS,
    )
}


def get_layouts(kinds: Iterable[str] | None) -> list[ExportLayout]:
    """Return the layouts for ``kinds``, or all layouts if it is None, in load order."""
    requested = set(LAYOUTS if kinds is None else kinds)
    if unknown := requested - set(LAYOUTS):
        raise ValueError(
            f"unknown export kinds {sorted(unknown)}; choose from {list(LAYOUTS)}"
        )
    return [layout for kind, layout in LAYOUTS.items() if kind in requested]
