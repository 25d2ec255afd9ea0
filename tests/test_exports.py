"""Tests for export inspection and loading against hand-written rows. All records are synthetic."""

from decimal import Decimal

from tests.support import day, make_export, make_traveler
from tourledger.plans.exports import inspection, names
from tourledger.plans.migration import loads, migrate

PARTIES = {
    "client_accounts": [{"client_name": "Owls"}, {"client_name": "Kites"}],
    "travelers": [make_traveler("Ana", "Fam", 1), make_traveler("Ana", "Fam", 2)],
}


def test_only_exact_hotel_headers_flag_an_air_file(run):
    records = [
        *make_export("air", "Gross Rate,a,Hotel", None, '"', file_name="a"),
        *make_export("air", "Hotel Name,hotel", "1", file_name="b"),
        *make_export("air", "Hotel", "1", file_name="b"),
        *make_export("other", "Hotel", "1"),
    ]
    assert run(inspection.classify_air_exports, export_records=records) == [
        ("a", True, "Hotel, Gross Rate", "Gross Rate, a, Hotel", 2),
        ("b", False, "", "Hotel Name, hotel", 2),
    ]


def test_reports_unused_missing_and_defaulted_headers(run):
    records = make_export(
        "clients", "primary_phone,Name,status,primary_contact,primary_email", "1"
    )
    columns = ("header_name", "finding", "default_value")
    assert run(inspection.check_export_headers, *columns, export_records=records) == [
        ("Name", "unused", None),
        ("client_enroll_date", "missing_optional", None),
        ("name", "missing_required", None),
        ("type", "defaulted", "Band"),
    ]


def test_profile_distinguishes_empty_cells_from_null_markers(run):
    records = make_export("any", "a,b", "x,NA", "X", "x,", "🎸 ,None", "NA,", "1,2,3")
    assert run(inspection.profile_export_columns, export_records=records) == [
        ("any", "a", 4, 0, 0, 4, 3, 2),
        ("any", "b", 4, 2, 2, 0, 0, None),
    ]


def test_parse_losses_include_unparseable_values_but_not_overflows(run):
    records = make_export(
        "credits", "Amount,Expiration Date", "1e30,3/7/25", "(5),07mar2025", "(5),NA"
    )
    assert run(inspection.export_parse_losses, export_records=records) == [
        ("credits", "Amount", "(5)", "money", 2, 1, 2),
        ("credits", "Expiration Date", "3/7/25", "date", 1, 1, 1),
    ]


def test_duplicate_detection_ignores_column_order_quoting_and_null_format(run):
    records = make_export("air", "a,b", "1,", "1 ,") + make_export(
        "air", "b,a", 'NA,"1"', ",1", file_name="f"
    )
    records += make_export("other", "a", "1")
    assert run(inspection.repeated_export_records, export_records=records) == [
        (3, "air", "f", 1, "air.csv", 2),
        (4, "air", "f", 1, "air.csv", 3),
    ]


def test_reports_unmatched_ambiguous_and_cross_client_names(run):
    records = make_export(
        "air", "Client,Traveler", "Owls,FAM/ANA", "Kites,FAM/ANA", " ówls,"
    )
    assert run(names.unresolved_names, **PARTIES, export_records=records) == [
        ("client", " ówls", 1, 0, None, 1),
        ("traveler", "FAM/ANA", 2, 2, 2, 2),
    ]
    cross_client_matches = run(
        names.resolve_travelers_within_client, **PARTIES, export_records=records
    )
    assert cross_client_matches == [(1, "air", 1, 2, 2, 1, 1)]


def test_agent_emails_ignore_case_and_padding_but_not_accents(run):
    users = [{"email": "A@example.test", "user_role": "client", "is_active": False}]
    records = make_export(
        "air", "Agent Email", " a@EXAMPLE.test", "á@example.test", "NA"
    )
    assert run(
        names.resolve_agents_by_email, app_users=users, export_records=records
    ) == [
        (1, "air", "a@example.test", 1, "client", False),
        (2, "air", "á@example.test", None, None, None),
    ]


def test_room_block_load_nulls_unparseable_rate_and_rejects_overflow(run):
    lines = [
        f"Owls,Grand,6/2/2025,6/1/2025,{rate}" for rate in ('"$1,234.50"', "14%", "1e8")
    ]
    records = make_export(
        "hotel_group", "Client,Hotel,C/I Date,C/O Date,Net Rate", *lines
    )
    columns = (
        "source_id",
        "number_of_nights",
        "contracted_rate_net",
        "status",
        "rate_type",
    )
    assert run(loads.load_hotel_group, *columns, **PARTIES, export_records=records) == [
        (1, -1, Decimal("1234.50"), "Contracted", "Net"),
        (2, -1, None, "Contracted", "Net"),
    ]


def test_credit_uses_client_of_matching_traveler_with_highest_id(run):
    lines = ["FAM/ANA,xq ,-5,007", "FAM/ANA,xq,five,1", "FAM/ANA,,5,1"]
    records = make_export("credits", "Traveler,Airline,Amount,MCO/Ticket #", *lines)
    assert run(loads.load_passenger_credits, **PARTIES, export_records=records) == [
        (1, 1, 2, 2, None, "XQ ", -5, "USD", None, "007", "Active")
    ]


def test_chauffeur_load_applies_defaults_only_for_missing_headers(run):
    lines = [
        "Owls,FAM/ANA,6/1/2025,suv,12:05 am",
        "Owls,FAM/ANA,6/1/2025,,noon",
        "Owls,FAM/ANA",
    ]
    records = make_export(
        "chauffeur", "Client,Traveler,date,vehicle_type,pickup_time", *lines
    )
    columns = (
        "source_id",
        "movement_type",
        "vehicle_type",
        "pickup_time",
        "passenger_count",
    )
    assert run(
        loads.load_chauffeur_bookings, *columns, **PARTIES, export_records=records
    ) == [
        (1, "Airport Transfer", "SUV", "00:05:00", 1),
        (2, "Airport Transfer", None, None, 1),
    ]


def test_rental_load_requires_known_company_but_allows_end_before_start(run):
    lines = [
        f"Owls,FAM/ANA,{company},6/2/2025,6/1/2025"
        for company in ("SIXT", "Rent-a-Wreck")
    ]
    records = make_export(
        "rental_cars", "Client,Traveler,rental_company,pickup_date,dropoff_date", *lines
    )
    columns = ("rental_company", "start_date", "end_date")
    actual = run(loads.load_rental_cars, *columns, **PARTIES, export_records=records)
    assert actual == [("Sixt", day(1), day())]


def test_upcoming_bookings_include_only_migrated_rows_within_window(run):
    departure_dates = ("5/31/2025", "7/1/2025", "7/2/2025")
    records = [
        *make_export("travelers", "Client ID,FIRSTNAME,LASTNAME", "Owls,bo,li"),
        *make_export(
            "air",
            "Client,Traveler,Departure Date",
            *(f"Owls,LI/BO,{date}" for date in departure_dates),
        ),
    ]
    job = migrate.migrate_then_upcoming_bookings
    actual = run(job, **PARTIES, air_bookings=[{}], export_records=records)
    assert actual == [(3, "Air", 3, day(30), "Owls", "LI/BO", None, None)]
