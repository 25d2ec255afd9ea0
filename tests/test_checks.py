"""Tests for request and stored-row validation, using synthetic data and hand-computed findings."""

from datetime import date
from decimal import Decimal

from tests.support import day, make_traveler, make_request, rows
from tourledger.plans.quality import duplicates, integrity
from tourledger.plans.writes import checks, inserts

RIDES = "chauffeur_bookings"


def test_required_columns_may_be_omitted_only_on_update_or_with_default(run):
    requests = [
        make_request("app_users", "INSERT", first_name="", last_name=None, email="a"),
        make_request("app_users", "UPDATE", 9, user_role=None),
        make_request("app_users", "UPDATE", 9, user_role=None) | {"request_id": 2},
        make_request("app_users", "INSERT") | {"payload": "{"},
        make_request("audit_log", "INSERT"),
    ]
    assert run(checks.check_required_columns, write_requests=requests) == [
        (1, "app_users", "INSERT", "last_name", "null"),
        (1, "app_users", "INSERT", "password_hash", "omitted"),
        (2, "app_users", "UPDATE", "user_role", "null"),
    ]


def test_value_lists_allow_only_case_differences(run):
    requests = [
        make_request("invoices", "UPDATE", 1, status=s)
        for s in ("Paid", "pAID", "Paid ", "", None)
    ]
    requests += [make_request(RIDES, "INSERT", status="Paid", vehicle_type="suv")]
    assert run(checks.check_value_lists, write_requests=requests) == [
        (2, "invoices", "status", "pAID", "respelled", "Paid"),
        (3, "invoices", "status", "Paid ", "violation", None),
        (4, "invoices", "status", "", "violation", None),
        (6, RIDES, "status", "Paid", "violation", None),
        (6, RIDES, "vehicle_type", "suv", "respelled", "SUV"),
    ]


def test_types_and_bounds_with_boundary_values(run):
    columns = (
        "confirmation_number",
        "quoted_rate",
        "luggage_count",
        "ride_date",
        "pickup_time",
    )
    valid = ("🎸" * 50, "99999999.994", "2147483647", "2024-02-29", "23:59:59")
    invalid = ("x" * 50 + " ", "99999999.995", "2147483648", "2025-02-29", "")
    requests = [
        make_request(RIDES, "UPDATE", 1, **dict(zip(columns, v, strict=True)))
        for v in (valid, invalid)
    ]
    assert run(checks.check_types_and_bounds, write_requests=requests) == [
        (2, RIDES, "confirmation_number", "length", 51),
        (2, RIDES, "luggage_count", "range", 10),
        (2, RIDES, "pickup_time", "type", 0),
        (2, RIDES, "quoted_rate", "range", 12),
        (2, RIDES, "ride_date", "type", 10),
    ]


def test_json_values(run):
    json_texts = ["[]", "[1,null]", "1,2]", "[1],2]", "[1,]", "", '["1"]', "[1.0]"]
    requests = [
        make_request(RIDES, "UPDATE", 1, additional_travelers=text)
        for text in json_texts
    ]
    requests += [
        make_request(RIDES, kind, 1) | {"payload": None}
        for kind in ("INSERT", "DELETE")
    ]
    assert run(
        checks.check_json_values, "request_id", "rule", write_requests=requests
    ) == [
        *((request_id, "invalid_json") for request_id in (3, 4, 5, 6)),
        (7, "not_id_list"),
        (8, "not_id_list"),
        (9, "unreadable_payload"),
    ]


def test_unique_keys_ignore_case_accents_and_retried_requests(run):
    requests = [
        make_request("invoices", "INSERT", invoice_number=number)
        for number in ("É1", "e1", "e1 ")
    ]
    requests += [
        requests[2] | {"request_id": 3},
        make_request("invoices", "INSERT", 1) | {"payload": "{"},
    ]
    violations = run(
        checks.check_unique_keys,
        invoices=[{"invoice_number": "E1"}],
        write_requests=requests,
    )
    assert violations == [
        (1, "invoices", "invoice_number", 1, 1),
        (2, "invoices", "invoice_number", 1, 1),
        (5, "invoices", "invoice_id", 1, 0),
    ]


def test_foreign_keys_must_reference_existing_rows(run):
    ride = {
        "client_id": "1",
        "agent_id": "7",
        "booked_by": "x",
        "inputted_by": None,
        "invoice_id": "9",
    }
    requests = [
        make_request("app_users", "INSERT", 7),
        make_request(RIDES, "INSERT", **ride),
    ]
    violations = run(
        checks.check_foreign_keys, client_accounts=[{}], write_requests=requests
    )
    assert violations == [(2, RIDES, "agent_id", "app_users", 7)]


def test_defaults_fill_omitted_columns_only(run):
    payload = {
        "movement_type": None,
        "vehicle_type": "suv",
        "passenger_count": "x",
        "status": "Lost",
    }
    requests = [
        make_request(RIDES, "INSERT"),
        make_request(RIDES, "INSERT", 4, **payload),
    ]
    columns = ("chauffeur_id", *payload, "luggage_count")
    assert run(
        inserts.conform_inserts_with_defaults, *columns, write_requests=requests
    ) == [
        (None, "Airport Transfer", "Sedan", 1, "Confirmed", 0),
        (4, None, "SUV", None, None, 0),
    ]


def test_validates_stored_bookings_of_unknown_type(run):
    yacht_booking = {
        "booking_type": "Yacht",
        "client_id": 9,
        "confirmation_number": "x" * 99,
    }
    tables = {
        "client_accounts": [{}],
        "service_bookings": [yacht_booking, {"booking_type": "Other"}],
    }
    assert run(integrity.check_stored_rows, **tables) == [
        ("service_bookings", "Yacht", 1, "booking_type", "value_list"),
        ("service_bookings", "Yacht", 1, "client_id", "orphaned"),
        ("service_bookings", "Yacht", 1, "confirmation_number", "length"),
    ]


def test_stored_keys_and_unique_values_are_never_broadcast(
    spark, store_of, broadcast_keys
):
    source = store_of(
        client_accounts=[{}],
        invoices=[{"invoice_number": "A"}, {"invoice_number": "a", "client_id": 9}],
    )
    violations_df = integrity.check_stored_rows(spark, source)
    assert broadcast_keys(violations_df) == set()
    assert rows(violations_df) == [
        ("invoices", None, 2, "client_id", "orphaned"),
        ("invoices", None, 2, "invoice_number", "duplicate"),
    ]


def test_deletes_are_restricted_per_column_even_by_other_delete_candidates(run):
    assert run(
        integrity.check_restricted_deletes,
        app_users=[{"is_active": False}, {"is_active": None}],
        client_accounts=[
            {"status": "Former", "finance_1": 1, "finance_2": 1, "lead_agent_1": 2}
        ],
        travelers=[{}, {}],
        email_templates=[{"created_by": 1}],
    ) == [
        ("app_users", 1, "client_accounts", "finance_1", 1),
        ("app_users", 1, "client_accounts", "finance_2", 1),
        ("client_accounts", 1, "travelers", "client_id", 2),
    ]


def test_consistency_comparisons_require_both_values(run):
    assert run(
        integrity.check_booking_consistency,
        *("booking_type", "booking_id", "finding"),
        travelers=[{}],
        invoices=[{}],
        hotel_transient_bookings=[
            {"client_id": 2, "invoice_id": 1, "check_out_date": day(-1)},
            {"client_id": 2, "invoice_id": 9, "traveler_id": 9},
        ],
        chauffeur_bookings=[
            {"additional_travelers": [8, 9]},
            {"additional_travelers": [1, None]},
        ],
    ) == [
        ("Chauffeur", 1, "unknown_additional_traveler"),
        ("Hotel", 1, "ends_before_start"),
        ("Hotel", 1, "invoice_of_other_client"),
        ("Hotel", 1, "traveler_of_other_client"),
    ]


def test_computed_columns_preserve_extra_spaces_and_negative_values(run):
    assert run(
        integrity.computed_columns,
        app_users=[{"first_name": "Ana", "last_name": "Fam"}],
        travelers=[make_traveler("Bo", "Li", middle_name="")],
        hotel_transient_bookings=[{"check_out_date": day(-2)}],
        service_bookings=[{"booking_type": "Group Hotel"}, {"booking_type": "Other"}],
        invoices=[{"paid_amount": Decimal(3)}],
    ) == [
        ("app_users", 1, "full_name", "Ana  Fam", None),
        ("hotel_transient_bookings", 1, "number_of_nights", None, -2),
        ("invoices", 1, "balance_due", None, -2),
        ("service_bookings", 1, "number_of_nights", None, None),
        ("travelers", 1, "full_name", "LI/BO ", None),
    ]


def test_duplicate_bookings_match_on_confirmation_code_and_null_safe_keys(run):
    codes = ["ab", "\tAB ", "ab", " ", " ", None, None]
    bookings = [
        {"booking_type": "Other", "confirmation_number": code} for code in codes
    ]
    assert run(duplicates.find_duplicate_bookings, service_bookings=bookings) == [
        ("Other", 2, 1, 1, "AB", 3),
        ("Other", 3, 1, 1, "AB", 3),
    ]


def test_counts_overlapping_nights_for_stays_of_any_length(run):
    periods = [(day(0), day(2)), (day(2), date.max), (day(1), day(3)), (day(1), day(1))]
    periods += [(day(9000), day(9008)), (day(9000), day(9064))]
    stays = [{"check_in_date": start, "check_out_date": end} for start, end in periods]
    stays[0]["hotel_name"], stays[2]["hotel_name"] = "É", "e"
    assert run(duplicates.overlapping_stays, hotel_transient_bookings=stays) == [
        (1, 3, 1, day(1), 1, True),
        (2, 3, 1, day(2), 1, False),
        (2, 5, 1, day(9000), 8, True),
        (2, 6, 1, day(9000), 64, True),
        (5, 6, 1, day(9000), 8, True),
    ]
