"""Tests for client, traveler and booking reports against hand-written, synthetic rows."""

from decimal import Decimal

from tests.support import day, make_export, make_traveler
from tourledger.plans.reports import access, clients, operations, search, travelers

ANA = [make_traveler("Ana", "Fam")]


def test_access_depends_on_role_active_flag_and_access_list(run):
    tables = {
        "app_users": [
            {"user_role": "admin", "is_active": True},
            {"user_role": "admin", "is_active": None, "clients_access_to": [1, 9]},
            {
                "user_role": "agent",
                "is_active": True,
                "clients_access_to": [2, 2, None, 9],
            },
            {"user_role": "agent", "is_active": True, "clients_access_to": []},
        ],
        "client_accounts": [{}, {}],
        "travelers": ANA,
        "air_bookings": [{"client_id": client_id} for client_id in (1, 2, 9)],
    }
    assert run(access.user_access_review, **tables) == [
        (1, "admin", True, 2, 1, 3, 0),
        (2, "admin", None, 0, 0, 0, 1),
        (3, "agent", True, 1, 0, 2, 1),
        (4, "agent", True, 0, 0, 0, 0),
    ]
    assert run(access.widest_agent_bookings, "booking_id", **tables) == [(2,), (3,)]


def test_busiest_client_tie_is_broken_by_lowest_id(run):
    flights = [
        {"client_id": client_id, "departure_date": day(-152)} for client_id in (2, 1)
    ]
    actual = run(
        clients.busiest_client_bookings, client_accounts=[{}, {}], air_bookings=flights
    )
    assert [row[-4:] for row in actual] == [("Air", 2, day(-152), None)]


def test_masked_cards_show_at_most_four_digits(run):
    client = {
        "credit_card_1_number": "4111-1111 23",
        "credit_card_1_security_code": "000",
        "credit_card_3_number": "1234",
        "credit_card_3_security_code": "",
    }
    columns = ("cid", "slot", "masked_number", "has_security_code")
    client_rows = [client, {"credit_card_2_city": ""}, {}]
    assert run(clients.masked_payment_cards, *columns, client_accounts=client_rows) == [
        (1, 1, "****-**11 23", True),
        (1, 3, "****", False),
        (2, 2, None, False),
    ]


def test_accounts_and_teams_unpivot_non_null_columns(run):
    client = {"delta_skybonus": "007", "sixt_contract": "", "empire_cls_account": "E"}
    tables = {
        "client_accounts": [client | {"lead_agent_2": 1, "coordinator_3": 9}, {}],
        "app_users": [{"first_name": "Bo", "last_name": "Li", "is_active": False}],
    }
    assert run(clients.client_corporate_accounts, **tables) == [
        (1, "x", "airline", "delta_skybonus", "007"),
        (1, "x", "car", "sixt_contract", ""),
        (1, "x", "ground", "empire_cls_account", "E"),
    ]
    assert run(clients.client_teams, **tables) == [
        (1, "coordinator", 3, 9, None, None, None),
        (1, "lead_agent", 2, 1, "Bo Li", "x", False),
    ]


def test_all_booking_types_share_a_common_schema(run):
    rates = {
        "booking_id": 1,
        "contracted_rate_total": Decimal(8),
        "quoted_rate": Decimal(3),
    }
    assert run(
        operations.all_bookings,
        air_bookings=[{"ticket_status": "Voided", "ticket_price": Decimal(5)}],
        hotel_transient_bookings=[{"currency": "EUR", "check_out_date": day(1)}],
        service_bookings=[
            rates | {"booking_type": kind} for kind in ("Group Hotel", "Other")
        ],
    ) == [
        ("Air", 1, day(), None, 1, 1, None, None, "Voided", 5, "USD"),
        ("Group Hotel", 1, None, None, 1, None, None, None, None, 8, "USD"),
        ("Hotel", 1, day(), day(1), 1, 1, None, None, None, None, "EUR"),
        ("Other", 1, None, None, 1, None, None, None, None, 3, "USD"),
    ]


def test_unpivot_preserves_slot_numbers_and_treats_empty_strings_as_populated(run):
    flights = [{"segment2_airline": "", "segment4_arrival_city": "OSL"}, {}]
    columns = ("air_id", "slot", "segment_count", "airline", "arrival_city")
    assert run(operations.flight_segments, *columns, air_bookings=flights) == [
        (1, 2, 2, "", None),
        (1, 4, 2, None, "OSL"),
    ]
    member = {
        "ff9_number": "007",
        "hh7_brand": "",
        "rail1_brand": "R",
        "car5_number": "1",
    }
    assert run(travelers.loyalty_memberships, travelers=[member, {}]) == [
        (1, "air", 9, None, "007"),
        (1, "car", 5, None, "1"),
        (1, "hotel", 7, "", None),
        (1, "rail", 1, "R", None),
    ]


def test_passengers_are_deduplicated_per_booking(run):
    rides = [{"additional_travelers": [9, 1, None, 9]}, {}]
    assert run(
        operations.booking_passengers, travelers=ANA, chauffeur_bookings=rides
    ) == [
        ("Chauffeur", 1, 1, True, "FAM/ANA", day()),
        ("Chauffeur", 1, 9, False, None, day()),
        ("Chauffeur", 2, 1, True, "FAM/ANA", day()),
    ]


def test_authorization_is_pending_until_submitted_date_is_set(run):
    pending = {
        "status": "Confirmed",
        "cca_needed": True,
        "check_in_date": day(-2),
        "cca_pdf": "a",
    }
    stays = [
        pending,
        pending | {"status": None},
        pending | {"cca_needed": None},
        pending | {"cca_submitted_date": day()},
    ]
    actual = run(
        operations.pending_authorizations, travelers=ANA, hotel_transient_bookings=stays
    )
    assert actual == [(1, "x", day(-2), -2, None, None, "FAM/ANA")]


def test_reference_search_matches_full_code_ignoring_case_and_accents(run):
    assert run(
        search.find_by_reference,
        *("code", "record_type", "matched_column"),
        passenger_credits=[{"mco_ticket_number": code} for code in ("áb", "07", "")],
        export_records=make_export("air", "PNR", "AB", "AB", "AB "),
        air_bookings=[
            {"gds_pnr": "Ab", "ticket_number": "7", "airline_confirmation": ""}
        ],
        invoices=[{"invoice_number": "07"}],
    ) == [
        ("07", "Invoice", "invoice_number"),
        ("AB", "Air", "gds_pnr"),
        ("áb", "Air", "gds_pnr"),
    ]


def test_traveler_search_ignores_case_and_accents_but_not_padding(run):
    people = [
        ("Ovándrek", "VIP"),
        ("ovandrek ", "VIP"),
        ("Ñandrevo", None),
        ("TÖLMARITH", "Crew"),
    ]
    traveler_rows = [
        make_traveler("A", name, type_vip_management_crew=kind) for name, kind in people
    ]
    assert run(
        search.search_travelers, "traveler_id", "client_name", travelers=traveler_rows
    ) == [
        (1, None),
        (4, None),
    ]


def test_passports_are_valid_through_expiration_date(run):
    expiration_dates = [
        (day(), day(181)),
        (day(-1), day(180)),
        (day(-1), None),
        (None, None),
    ]
    traveler_rows = [
        {"passport_1_expiration_date": a, "passport_2_expiration_date": b}
        for a, b in expiration_dates
    ]
    columns = ("traveler_id", "slot", "days_left", "has_other_valid_passport")
    actual = run(travelers.expiring_passports, *columns, travelers=traveler_rows)
    assert actual == [(1, 1, 0, True), (2, 2, 180, False)]

    flights = [
        {
            "traveler_id": traveler_id,
            "departure_date": day(offset),
            "ticket_status": "Issued",
        }
        for traveler_id, offset in [(2, 180), (2, 181), (3, 0), (4, 0), (4, -1), (9, 0)]
    ]
    job = travelers.flights_without_valid_passport
    assert run(
        job, "air_id", "problem", travelers=traveler_rows, air_bookings=flights
    ) == [
        (2, "expires_before_flight"),
        (3, "expired"),
        (4, "no_passport"),
    ]
