"""Schemas for the store's tables and its two raw inputs.

Tables are declared in load order: users, clients, travelers, then bookings. Foreign keys only
reference earlier tables.
"""

from dataclasses import replace

from tourledger.model.fields import (
    WRITE_TIME,
    Field,
    FieldType,
    Table,
    bigint,
    choice,
    date_field,
    key,
    foreign_key,
    money,
    text,
)

DEFAULT_CURRENCY = "USD"

# Repeating groups are stored as numbered columns; these ranges give their slot numbers.
CARD_SLOTS = range(1, 4)
PASSPORT_SLOTS = range(1, 3)
SEGMENT_SLOTS = range(1, 5)
TEAM_SLOTS = {
    "lead_agent": range(1, 3),
    "assigned_agent": range(1, 3),
    "coordinator": range(1, 4),
    "finance": range(1, 3),
}
# Loyalty program type -> (column prefix, brand column suffix, slots).
LOYALTY_SLOTS = {
    "air": ("ff", "airline", range(1, 10)),
    "hotel": ("hh", "brand", range(1, 8)),
    "rail": ("rail", "brand", range(1, 2)),
    "car": ("car", "brand", range(1, 6)),
}

# Corporate account columns of the client table, by supplier type.
CORPORATE_ACCOUNTS = {
    "airline": (
        "air_canada_for_business",
        "air_france_klm_bluebiz",
        "alaska_airlines_easybiz",
        "american_airlines_business_extra",
        "ana_biz_all_nippon_airways",
        "asiana_corporate_rewards",
        "british_airways_on_business",
        "cathay_pacific_business_plus",
        "delta_skybonus",
        "emirates_business_rewards",
        "ethiopian_airlines_corporate_bonus_program",
        "etihad_businessconnect",
        "finnair_corporate_program",
        "japan_airlines_jal_business_on_web",
        "jetblue_business_via_bluebiz_air_france_klm",
        "kenya_airways_corporate_loyalty_program",
        "korean_air_kalbiz",
        "lot_polish_airlines_corporate_program",
        "lufthansa_partnerplusbenefit",
        "qantas_business_rewards",
        "qatar_airways_beyond_business",
        "saudia_alfursan_business",
        "sas_credits_scandinavian_airlines",
        "singapore_airlines_highflyer",
        "south_african_airways_voyager_for_corporates",
        "southwest_business_swabiz",
        "united_perksplus",
    ),
    "car": (
        "enterprise_national_contract",
        "enterprise_national_billing_number",
        "avis_budget_awd",
        "avis_budget_billing_number",
        "hertz_dollar_thrifty_contract",
        "hertz_dollar_thrifty_contract_billing_number",
        "sixt_contract",
        "sixt_billing_number",
    ),
    "ground": (
        "preferred_ground_vendor_us",
        "preferred_ground_vendor_eu",
        "preferred_ground_asia",
        "preferred_ground_australia",
        "alpha_priority_account",
        "beat_the_street_account",
        "empire_cls_account",
        "star_transportation_account",
    ),
}

# Service fee columns of the client table.
SERVICE_FEES = (
    "air_domestic_tf",
    "air_international_tf",
    "air_domestic_change_tf",
    "air_international_change_tf",
    "air_domestic_refund",
    "air_international_refund",
    "air_charters",
    "air_miles_award_bookings",
    "hotel_bookings",
    "cca_charge",
    "car_rental_booking",
    "chauffer_booking",
    "rail_ticket",
    "after_hours_emergency_line",
)

# Longer lists of allowed values; short ones are declared inline with their columns.
CLIENT_TYPES = ("Band", "Artist", "Company", "Management", "Individual")
CABINS = ("Economy", "Premium Economy", "Business", "First")
MOVEMENT_TYPES = ("Airport Transfer", "Rider Directed", "Point to Point", "Hourly")
VEHICLE_TYPES = ("Sedan", "SUV", "Van", "Sprinter", "Bus", "Limo")
RENTAL_COMPANIES = (
    "Enterprise",
    "Hertz",
    "Avis",
    "Budget",
    "National",
    "Alamo",
    "Thrifty",
    "Dollar",
    "Sixt",
)
GREETER_TYPES = (
    "Meet & Greet",
    "Fast Track",
    "Lounge Access",
    "VIP Service",
    "Customs Assistance",
)
SERVICE_TYPES = (
    "Disney",
    "Cruise",
    "Tours",
    "Entertainment",
    "Transportation",
    "Other",
)
VENDOR_TYPES = (
    "Airline",
    "Hotel",
    "Car Rental",
    "Vacation Package",
    "Ground Transportation",
    "Other",
)
TEMPLATE_TYPES = (
    "Commission",
    "Rooming List",
    "Confirmation",
    "Reminder",
    "Invoice",
    "Other",
)


def _user_fk(name: str) -> Field:
    return foreign_key(name, "app_users")


def _traveler_fk(name: str = "traveler_id", required: bool = True) -> Field:
    return foreign_key(name, "travelers", required=required)


def _address_fields(prefix: str) -> list[Field]:
    return [
        text(f"{prefix}_country", 100),
        text(f"{prefix}_street_address"),
        text(f"{prefix}_city", 100),
        text(f"{prefix}_state", 100),
        text(f"{prefix}_zip_postal", 20),
    ]


def _contact_fields(prefix: str) -> list[Field]:
    return [text(f"{prefix}_email", 255), text(f"{prefix}_phone", 20)]


def _card_fields(slot: int) -> list[Field]:
    prefix = f"credit_card_{slot}"
    return [
        text(f"{prefix}_nickname", 100),
        choice(f"{prefix}_type", "Visa", "MasterCard", "Amex", "Discover"),
        text(f"{prefix}_number", 255, secret=True),
        text(f"{prefix}_expiration", 10),
        text(f"{prefix}_security_code", 10, secret=True),
        text(f"{prefix}_name", 255),
        *_address_fields(prefix),
        text(f"{prefix}_scan_front", 500),
        text(f"{prefix}_scan_back", 500),
        text(f"{prefix}_id", 100),
    ]


def _passport_fields(slot: int) -> list[Field]:
    prefix = f"passport_{slot}"
    return [
        text(f"{prefix}_number", 50),
        text(f"{prefix}_country", 100),
        date_field(f"{prefix}_issue_date"),
        date_field(f"{prefix}_expiration_date"),
        text(f"{prefix}_scan", 500),
    ]


def _segment_fields(slot: int) -> list[Field]:
    prefix = f"segment{slot}"
    return [
        text(f"{prefix}_airline", 10),
        text(f"{prefix}_flight_number", 10),
        text(f"{prefix}_departure_city", 10),
        Field(f"{prefix}_departure_time", FieldType.TIME),
        text(f"{prefix}_arrival_city", 10),
        Field(f"{prefix}_arrival_time", FieldType.TIME),
    ]


def loyalty_columns(program_type: str) -> dict[int, tuple[str, str]]:
    """Return the brand and number column names for each slot of a loyalty program type."""
    prefix, brand, slots = LOYALTY_SLOTS[program_type]
    return {
        slot: (f"{prefix}{slot}_{brand}", f"{prefix}{slot}_number") for slot in slots
    }


def _loyalty_fields(preference_col: str, program_type: str) -> list[Field]:
    pairs = loyalty_columns(program_type).values()
    return [
        text(preference_col, 100),
        *(text(column, 50) for pair in pairs for column in pair),
    ]


_CLIENT_FK = foreign_key("client_id", "client_accounts", required=True)
_AGENT_FK = _user_fk("agent_id")
_CONFIRMATION = text("confirmation_number", 50)
_CURRENCY = text("currency", 10, default=DEFAULT_CURRENCY)
_IS_ACTIVE = Field("is_active", FieldType.BOOLEAN, default="true")
_CREATED_AT = Field("created_at", FieldType.TIMESTAMP, default=WRITE_TIME)
_UPDATED_AT = Field(
    "updated_at", FieldType.TIMESTAMP, default=WRITE_TIME, tracks_updates=True
)
_BOOKING_ADMIN_FIELDS = (
    bigint("invoice_id"),
    _user_fk("booked_by"),
    _user_fk("inputted_by"),
    text("remarks"),
    _CREATED_AT,
    _UPDATED_AT,
)

USERS = Table(
    "app_users",
    (
        key("user_id"),
        text("first_name", 100, required=True),
        text("middle_name", 100),
        text("last_name", 100, required=True),
        text("email", 255, required=True, unique=True),
        text("password_hash", 255, required=True),
        text("primary_phone", 20),
        text("secondary_phone", 20),
        choice(
            "user_role",
            "admin",
            "agent",
            "client",
            "traveler",
            required=True,
            default="agent",
        ),
        Field("clients_access_to", FieldType.ID_LIST),
        _IS_ACTIVE,
        Field("last_login_at", FieldType.TIMESTAMP),
        _CREATED_AT,
        _UPDATED_AT,
        Field("two_factor_enabled", FieldType.BOOLEAN, default="false"),
        text("reset_token", 255),
    ),
)

CLIENTS = Table(
    "client_accounts",
    (
        key("cid"),
        text("client_name", 255, required=True),
        choice("client_type", *CLIENT_TYPES, default="Band"),
        choice("status", "Active", "Inactive", "Prospect", "Former", default="Active"),
        date_field("client_enroll_date"),
        _user_fk("client_enrolled_by"),
        *_address_fields("company"),
        text("tax_id_ein", 50),
        text("w9", 500),
        text("internal_notes"),
        text("primary_contact", 255),
        *_contact_fields("primary"),
        text("business_manager_contact", 255),
        *_contact_fields("business_manager"),
        *(text(f"additional_email_{slot}", 255) for slot in range(1, 4)),
        text("service_agreement", 500),
        text("cca_agreement", 500),
        *(field for slot in CARD_SLOTS for field in _card_fields(slot)),
        *(
            text(account, 255 if account.startswith("preferred_") else 100)
            for accounts in CORPORATE_ACCOUNTS.values()
            for account in accounts
        ),
        *(
            _user_fk(f"{role}_{slot}")
            for role, slots in TEAM_SLOTS.items()
            for slot in slots
        ),
        date_field("rates_as_of_date"),
        date_field("rates_expiration_date"),
        *(money(fee) for fee in SERVICE_FEES),
        Field("net_terms", FieldType.INT, default="30"),
        Field("cc_payment_fee", FieldType.PERCENT),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

TRAVELERS = Table(
    "travelers",
    (
        key("traveler_id"),
        _CLIENT_FK,
        *(USERS[name] for name in ("first_name", "middle_name", "last_name")),
        date_field("date_of_birth"),
        choice("gender", "M", "F", "Other"),
        text("nationality", 100),
        choice(
            "type_vip_management_crew",
            "VIP",
            "Management",
            "Crew",
            "Talent",
            default="Crew",
        ),
        text("tour_role", 100),
        *_contact_fields("primary"),
        *_contact_fields("alternate"),
        text("home_street_address"),
        text("home_city", 100),
        text("home_state_region", 100),
        text("home_zip_postal_code", 20),
        text("home_country", 100),
        text("emergency_contact_name", 255),
        text("emergency_contact_relationship", 100),
        text("emergency_contact_phone", 20),
        text("emergency_contact_email", 255),
        *(field for slot in PASSPORT_SLOTS for field in _passport_fields(slot)),
        choice("air_class_of_service", *CABINS, default="Economy"),
        text("hotel_room_type", 100),
        text("seat_preference", 100),
        text("meal_preference", 100),
        text("special_assistance_required"),
        *_loyalty_fields("preferred_airline", "air"),
        *_loyalty_fields("preferred_hotel", "hotel"),
        *_loyalty_fields("preferred_rail", "rail"),
        *_loyalty_fields("preferred_car", "car"),
        text("global_entry_tsa_pre_nexus", 100),
        text("notes"),
        replace(_UPDATED_AT, name="last_updated"),
        _user_fk("documented_by"),
        _CREATED_AT,
    ),
)

AIR = Table(
    "air_bookings",
    (
        key("air_id"),
        date_field("departure_date", required=True),
        _CLIENT_FK,
        _traveler_fk(),
        _AGENT_FK,
        *(field for slot in SEGMENT_SLOTS for field in _segment_fields(slot)),
        text("airline_confirmation", 50),
        choice("booked_via", "Sabre", "Online", "Phone", "Other", default="Sabre"),
        text("gds_pnr", 20),
        text("ticket_number", 50),
        choice("class_of_service", "Y", "M", "B", "F", default="Y"),
        text("baggage_allowance", 100),
        date_field("ticketing_date"),
        choice(
            "ticket_status",
            "Issued",
            "Voided",
            "Refunded",
            "Exchanged",
            default="Issued",
        ),
        money("ticket_price"),
        money("ticket_fee"),
        money("commission"),
        bigint("service_order_id"),
        *_BOOKING_ADMIN_FIELDS,
    ),
)

HOTEL_BOOKINGS = Table(
    "hotel_transient_bookings",
    (
        key("hotel_id"),
        _CLIENT_FK,
        _traveler_fk(),
        _AGENT_FK,
        text("hotel_name", 255, required=True),
        text("hotel_chain", 100),
        date_field("check_in_date", required=True),
        date_field("check_out_date", required=True),
        text("room_type", 100),
        money("net_rate_per_night"),
        money("gross_rate_per_night"),
        money("gross_total"),
        _CURRENCY,
        _CONFIRMATION,
        choice(
            "status",
            "Confirmed",
            "Cancelled",
            "No-Show",
            "Completed",
            default="Confirmed",
        ),
        text("loyalty_program", 100),
        choice("booking_source", "Direct", "GDS", "Online", "Phone", default="Direct"),
        text("gds_pnr", 20),
        Field("cca_needed", FieldType.BOOLEAN, default="false"),
        date_field("cca_submitted_date"),
        _user_fk("cca_submitted_by"),
        text("cca_pdf", 500),
        text("final_invoice", 500),
        *_BOOKING_ADMIN_FIELDS,
    ),
)

CHAUFFEUR_BOOKINGS = Table(
    "chauffeur_bookings",
    (
        key("chauffeur_id"),
        date_field("ride_date", required=True),
        _CLIENT_FK,
        _traveler_fk("primary_traveler_id"),
        _AGENT_FK,
        Field("additional_travelers", FieldType.ID_LIST),
        text("vendor", 255),
        choice("movement_type", *MOVEMENT_TYPES, default="Airport Transfer"),
        choice("vehicle_type", *VEHICLE_TYPES, default="Sedan"),
        Field("pickup_time", FieldType.TIME),
        text("pickup_location"),
        text("dropoff_location"),
        Field("passenger_count", FieldType.INT, default="1"),
        Field("luggage_count", FieldType.INT, default="0"),
        text("chauffeur_company", 255),
        _CONFIRMATION,
        text("passenger_contact", 255),
        text("passenger_contact_number", 20),
        choice(
            "status",
            "Confirmed",
            "Cancelled",
            "Completed",
            "No-Show",
            default="Confirmed",
        ),
        money("quoted_rate"),
        *_BOOKING_ADMIN_FIELDS,
    ),
)

_SERVICE_COMMON = (
    key("booking_id"),
    choice(
        "booking_type", "Group Hotel", "Rental Car", "Greeter", "Other", required=True
    ),
    _CLIENT_FK,
    _traveler_fk(required=False),
    _AGENT_FK,
    date_field("start_date"),
    date_field("end_date"),
    _CONFIRMATION,
    money("commission"),
    money("quoted_rate"),
)
_SERVICE_DETAILS = {
    "Group Hotel": (
        text("group_name", 255),
        text("hotel_name", 255),
        text("hotel_chain", 100),
        text("room_block_details"),
        *(
            money(f"contracted_rate_{suffix}")
            for suffix in ("net", "estimated_taxes", "gross", "total")
        ),
        _CURRENCY,
        choice("rate_type", "Net", "Commissionable", "Contract", default="Net"),
        choice(
            "status",
            "Contracted",
            "Confirmed",
            "Cancelled",
            "Completed",
            default="Contracted",
        ),
    ),
    "Rental Car": (
        choice("rental_company", *RENTAL_COMPANIES),
        text("vehicle_type", 100),
        Field("pickup_time", FieldType.TIME),
        text("pickup_location", 255),
        Field("dropoff_time", FieldType.TIME),
        text("dropoff_location", 255),
    ),
    "Greeter": (
        Field("additional_travelers", FieldType.ID_LIST),
        choice("greeter_type", *GREETER_TYPES, default="Meet & Greet"),
        text("airport_code", 10),
        text("invoice_reference", 100),
    ),
    "Other": (
        choice("service_type", *SERVICE_TYPES, default="Other"),
        text("service_name", 255),
        text("vendor", 255),
        text("service_location", 255),
        text("description"),
    ),
}


def _mark_as_extra(*fields: Field) -> tuple[Field, ...]:
    return tuple(replace(field, extra=True) for field in fields)


_SERVICE_EXTRAS = {
    "Group Hotel": _mark_as_extra(
        text("rooming_list_link", 500),
        money("commissionable_rate"),
        *(
            text(f"hotel_{role}_contact_{suffix}", max_length)
            for role in ("sales", "coordinator")
            for suffix, max_length in (("name", 255), ("email", 255), ("phone", 20))
        ),
        text("cca_pdf", 500),
        text("contract_pdf", 500),
        text("hotel_roominglist_pdf", 500),
        text("final_invoice", 500),
    ),
    "Rental Car": _mark_as_extra(
        text("loyalty_program", 100),
        money("base_rate"),
        money("gross_rate"),
        text("final_invoice", 500),
    ),
    "Greeter": _mark_as_extra(
        text("flight_info", 255), text("greeter_details"), money("invoice_total")
    ),
    "Other": _mark_as_extra(text("final_invoice", 500)),
}

# The physical table, with the columns of all four types. Defaults are set per type, not here.
SERVICES = Table(
    "service_bookings",
    (
        *_SERVICE_COMMON,
        *(
            replace(field, default=None)
            for fields in _SERVICE_DETAILS.values()
            for field in fields
        ),
        *_BOOKING_ADMIN_FIELDS,
        *dict.fromkeys(
            field for fields in _SERVICE_EXTRAS.values() for field in fields
        ),
    ),
)


def _build_service_table(booking_type: str, *required: str) -> Table:
    id_field, type_field, *common = _SERVICE_COMMON
    type_field = replace(type_field, values=(booking_type,), default=booking_type)
    fields = (
        id_field,
        type_field,
        *common,
        *_SERVICE_DETAILS[booking_type],
        *_BOOKING_ADMIN_FIELDS,
    )
    fields += _SERVICE_EXTRAS[booking_type]
    return Table(SERVICES.name, fields, booking_type).requiring(*required)


ROOM_BLOCKS = _build_service_table(
    "Group Hotel", "hotel_name", "start_date", "end_date"
)
RENTALS = _build_service_table(
    "Rental Car", "traveler_id", "rental_company", "start_date", "end_date"
)
GREETERS = _build_service_table("Greeter")
OTHER_SERVICES = _build_service_table("Other")
SERVICE_TABLES = (ROOM_BLOCKS, RENTALS, GREETERS, OTHER_SERVICES)

CREDITS = Table(
    "passenger_credits",
    (
        key("credit_id"),
        _CLIENT_FK,
        _traveler_fk(),
        _AGENT_FK,
        text("airline", 50, required=True),
        money("amount", required=True),
        _CURRENCY,
        date_field("expiration_date"),
        text("mco_ticket_number", 50),
        choice("status", "Active", "Used", "Expired", "Cancelled", default="Active"),
        date_field("used_date"),
        bigint("used_for_booking_id"),
        text("notes"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

INVOICES = Table(
    "invoices",
    (
        key("invoice_id"),
        _CLIENT_FK,
        _AGENT_FK,
        text("invoice_number", 50, required=True, unique=True),
        date_field("invoice_date", required=True),
        date_field("due_date"),
        choice(
            "status", "Draft", "Sent", "Paid", "Overdue", "Cancelled", default="Draft"
        ),
        money("subtotal", default="0.00"),
        money("tax_amount", default="0.00"),
        money("total_amount", required=True),
        money("paid_amount", default="0.00"),
        _CURRENCY,
        Field("payment_terms", FieldType.INT, default="30"),
        choice(
            "payment_method", "Credit Card", "Check", "Wire Transfer", "ACH", "Other"
        ),
        date_field("payment_date"),
        text("notes"),
        text("pdf_file_path", 500),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

AUDIT_LOG = Table(
    "audit_log",
    (
        key("log_id"),
        text("table_name", 100, required=True),
        bigint("record_id", required=True),
        choice("change_kind", "INSERT", "UPDATE", "DELETE", required=True),
        _user_fk("user_id"),
        Field("changed_fields", FieldType.TEXT_LIST),
        text("old_values"),
        text("new_values"),
        text("ip_address", 45),
        text("user_agent"),
        Field("changed_at", FieldType.TIMESTAMP, default=WRITE_TIME),
    ),
)

VENDOR_WEBSITES = Table(
    "vendor_websites",
    (
        key("vendor_id"),
        text("vendor_name", 255, required=True),
        choice("vendor_type", *VENDOR_TYPES, required=True),
        text("website_url", 500),
        text("login_username", 255),
        text("login_password", 255, secret=True),
        text("account_number", 100),
        text("notes"),
        _IS_ACTIVE,
        Field("last_login_attempt", FieldType.TIMESTAMP),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

EMAIL_TEMPLATES = Table(
    "email_templates",
    (
        key("template_id"),
        text("template_name", 255, required=True),
        text("subject", 500),
        text("body"),
        choice("template_type", *TEMPLATE_TYPES, default="Other"),
        Field("cc_recipients", FieldType.TEXT_LIST),
        _IS_ACTIVE,
        Field("created_by", FieldType.BIGINT),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

# Pending writes. A retry duplicates the whole row, so request_id is not unique here.
WRITE_REQUESTS = Table(
    "write_requests",
    (
        key("request_id"),
        Field("requested_at", FieldType.TIMESTAMP, required=True),
        bigint("user_id"),
        text("table_name", required=True),
        text("change_kind", required=True),
        bigint("record_id"),
        text("payload"),
    ),
)

# CSV exports, one row per record, each with the header line of its file.
EXPORT_RECORDS = Table(
    "export_records",
    (
        key("source_id"),
        text("file_name", required=True),
        text("export_kind", required=True),
        Field("exported_at", FieldType.TIMESTAMP, required=True),
        text("header_line", required=True),
        text("record_text"),
    ),
)

# Tables required in every store.
STORE_TABLES = (
    USERS,
    CLIENTS,
    TRAVELERS,
    AIR,
    HOTEL_BOOKINGS,
    CHAUFFEUR_BOOKINGS,
    SERVICES,
    CREDITS,
    INVOICES,
    AUDIT_LOG,
)
# Tables that a store may omit.
OPTIONAL_TABLES = (VENDOR_WEBSITES,)
# Auxiliary tables: they are not validated or copied with the store, and never block a delete.
SIDE_TABLES = (EMAIL_TEMPLATES,)
# Tables that write requests may target.
REQUEST_TABLES = (
    USERS,
    CLIENTS,
    TRAVELERS,
    AIR,
    HOTEL_BOOKINGS,
    CHAUFFEUR_BOOKINGS,
    CREDITS,
    INVOICES,
)

TABLES = {
    table.name: table
    for table in (
        *STORE_TABLES,
        *OPTIONAL_TABLES,
        *SIDE_TABLES,
        WRITE_REQUESTS,
        EXPORT_RECORDS,
    )
}
