"""Tests for multi-table write jobs and reruns on new input. People and addresses are fictional."""

from decimal import Decimal

import pytest

from tests.support import (
    day,
    make_export,
    moment,
    make_traveler,
    make_request,
    rows,
    values,
)
from tourledger import Store
from tourledger.clock import NOW
from tourledger.model.tables import CLIENTS
from tourledger.operators.protection import decrypt_columns
from tourledger.plans.migration.links import LINKS_TO_REVIEW, write_back_resolved_links
from tourledger.plans.storage.encryption import encrypt_card_columns
from tourledger.plans.writes.batch import QUARANTINE
from tourledger.plans.writes.billing import draft_fee_invoices
from tourledger.plans.writes.merges import apply_invoice_updates, merge_hotel_requests
from tourledger.plans.writes.whole_store import (
    apply_write_requests,
    purge_unblocked_rows,
)

STAYS = "hotel_transient_bookings"
INVOICE = {"client_id": "1", "invoice_date": "2025-05-01", "total_amount": "5"}
STAY = {
    "client_id": "1",
    "traveler_id": "1",
    "check_in_date": "2025-06-01",
    "check_out_date": "2025-06-02",
}


def test_each_request_gets_first_matching_outcome(spark, store_of, output, fail_once):
    cases = [
        (make_request("audit_log", "INSERT"), "unsupported", None, None),
        (make_request("invoices", "MERGE", 1), "unsupported", None, None),
        (
            make_request("invoices", "UPDATE", 1, status="Lost", client_id="9"),
            "unsound",
            None,
            None,
        ),
        (
            make_request("invoices", "UPDATE", 1, invoice_number="N", agent_id="9"),
            "orphaned",
            None,
            None,
        ),
        (
            make_request("invoices", "UPDATE", 2, invoice_number="á-1"),
            "duplicate",
            None,
            None,
        ),
        (
            make_request("invoices", "UPDATE", 1, invoice_number="A-1"),
            "applied",
            1,
            True,
        ),
        (
            make_request("invoices", "INSERT", invoice_number="n", **INVOICE),
            "applied",
            3,
            True,
        ),
        (
            make_request("invoices", "INSERT", invoice_number="N", **INVOICE),
            "duplicate",
            None,
            None,
        ),
        (
            make_request("invoices", "INSERT", 2, invoice_number="M", **INVOICE),
            "ignored",
            None,
            None,
        ),
        (make_request("invoices", "UPDATE", 2, agent_id="2"), "applied", 2, False),
        (make_request("invoices", "DELETE", 2), "applied", 2, False),
        (make_request("invoices", "UPDATE", 2, notes="late"), "ignored", None, None),
        (make_request("client_accounts", "DELETE", 1), "restricted", None, None),
        (make_request("app_users", "DELETE", 2), "restricted", None, None),
        (make_request("app_users", "DELETE", 1), "applied", 1, False),
        (make_request("app_users", "DELETE"), "ignored", None, None),
        (
            make_request("app_users", "UPDATE", 2, email="A@example.test"),
            "duplicate",
            None,
            None,
        ),
        (make_request("app_users", "UPDATE", 2, first_name="Bo"), "applied", 2, True),
    ]
    requests = [request for request, *_ in cases]
    source = store_of(
        app_users=[{"email": "a@example.test"}, {"email": "b@example.test"}],
        client_accounts=[{}],
        invoices=[
            {"invoice_number": "A-1", "updated_at": moment()},
            {"invoice_number": "B"},
        ],
        write_requests=[*requests, {**requests[6], "request_id": 7}],
    )
    fail_once(QUARANTINE)
    with pytest.raises(OSError):
        apply_write_requests(spark, source, output=output)
    result_df = apply_write_requests(spark, source, output=output)
    assert rows(result_df, "request_id", "outcome", "row_id", "row_kept") == [
        (request_id, *expected) for request_id, (_, *expected) in enumerate(cases, 1)
    ]
    store = Store(spark, source, output)
    assert rows(store["invoices"], "invoice_id", "updated_at") == [
        (1, moment()),
        (3, NOW),
    ]
    assert rows(store["app_users"], "user_id", "first_name", "updated_at") == [
        (2, "Bo", NOW)
    ]
    assert store[QUARANTINE].count() == 12


def test_rerun_applies_only_new_requests_and_resumes_failed_run(
    spark, store_of, output, fail_once
):
    def run_merge(*request_ids):
        requests = [
            make_request(STAYS, "INSERT", hotel_name=f"H{n}", **STAY)
            | {"request_id": n}
            for n in request_ids
        ]
        source = store_of(client_accounts=[{}], travelers=[{}], write_requests=requests)
        return rows(
            merge_hotel_requests(spark, source, output=output), "hotel_id", "hotel_name"
        )

    assert run_merge(5) == run_merge(5, 5) == [(1, "H5")]
    fail_once(STAYS)
    with pytest.raises(OSError):
        run_merge(5, 6)
    assert run_merge(5, 6, 6, 2) == [(1, "H5"), (2, "H6"), (3, "H2")]


def test_payload_with_trailing_text_is_quarantined(spark, store_of, output):
    # A synthetic, deliberately malformed payload.
    request = make_request("invoices", "UPDATE", 1) | {
        "payload": '{"status":"Paid"},null] junk'
    }
    source = store_of(invoices=[{"status": "Sent"}], write_requests=[request])
    assert values(apply_invoice_updates(spark, source, output=output), "status") == [
        "Sent"
    ]
    assert values(Store(spark, output)[QUARANTINE], "reasons.rule") == [
        ["unreadable_payload"]
    ]


def test_card_number_decrypts_after_repeated_in_place_encryption(spark, store_of):
    # A dummy card number and key.
    source = store_of(client_accounts=[{"credit_card_1_number": "4111 1111"}])
    key = bytes(32)
    for _ in range(2):
        report_df = encrypt_card_columns(spark, source, key=key, output=source)
        assert rows(report_df, "decrypted_length", "round_trip_ok") == [(9, True)]
    decrypted_df = decrypt_columns(Store(spark, source)[CLIENTS.name], CLIENTS, key)
    assert values(decrypted_df, "credit_card_1_number") == ["4111 1111"]


def test_purge_unblocks_parent_rows_after_deleting_children(spark, store_of, output):
    inactive = {"is_active": False}
    source = store_of(
        app_users=[inactive, inactive, inactive, {"is_active": None}],
        client_accounts=[
            {"status": "Former", "lead_agent_1": 1},
            {"status": "Former", "lead_agent_1": 2, "finance_1": 2},
            {"status": "Active"},
        ],
        travelers=[{"documented_by": 1}, {"client_id": 2}, {"client_id": 3}],
        chauffeur_bookings=[
            {"client_id": 3, "primary_traveler_id": 2, "additional_travelers": [1]}
        ],
        audit_log=[{"user_id": 2}],
        email_templates=[{"created_by": 3}],
    )
    blocked = [
        ("app_users", 2, "blocked", 2),
        ("client_accounts", 2, "blocked", 1),
        ("travelers", 2, "blocked", 1),
    ]
    deleted_keys = [
        ("app_users", 1),
        ("app_users", 3),
        ("client_accounts", 1),
        ("travelers", 1),
    ]
    deleted = [(*key, "deleted", 0) for key in deleted_keys]
    assert rows(purge_unblocked_rows(spark, source, output=output)) == sorted(
        blocked + deleted
    )
    assert rows(purge_unblocked_rows(spark, source, output=output)) == blocked
    assert values(Store(spark, source, output)["app_users"], "user_id") == [2, 4]


@pytest.mark.parametrize("stopped_before", ["air_bookings", "invoices"])
def test_fees_are_billed_once_with_new_invoice_ids_and_numbers(
    spark, store_of, output, fail_once, stopped_before
):
    def make_flight(client_id, fee, **columns):
        fee = fee and Decimal(fee)
        return {
            "client_id": client_id,
            "departure_date": day(-1),
            "ticket_fee": fee,
            **columns,
        }

    source = store_of(
        client_accounts=[
            {"car_rental_booking": Decimal(7)},
            {"net_terms": 2**31 - 1},
            {},
            {},
        ],
        air_bookings=[
            *(make_flight(1, fee) for fee in ("10", "-2.5", None)),
            make_flight(1, "99", invoice_id=40),
            make_flight(2, "1"),
            make_flight(3, "0"),
            *[make_flight(4, "99999999")] * 2,
            make_flight(5, "1"),
        ],
        service_bookings=[
            {"booking_id": 1, "booking_type": booking_type, "start_date": day(-1)}
            for booking_type in ("Rental Car", "Other")
        ],
        invoices=[{"invoice_number": "fée-41"}],
    )
    fail_once(stopped_before)
    with pytest.raises(OSError):
        draft_fee_invoices(spark, source, output=output)
    store = Store(spark, source, output)
    assert store["invoices"].count() == 1
    assert rows(draft_fee_invoices(spark, source, output=output)) == [
        (1, 41, "FEE-41R", day(), day(30), 30, "Draft", "USD", Decimal("14.50"), 3),
        (2, 42, "FEE-42", day(), None, 2**31 - 1, "Draft", "USD", Decimal(1), 1),
    ]
    assert draft_fee_invoices(spark, source, output=output).isEmpty()
    flights = rows(store["air_bookings"], "air_id", "invoice_id", "updated_at")
    assert flights[:4] == [(1, 41, NOW), (2, 41, NOW), (3, None, None), (4, 40, None)]
    services = rows(store["service_bookings"], "booking_type", "invoice_id")
    assert services == [("Other", None), ("Rental Car", 41)]


def test_resolved_links_update_only_migrated_rows(spark, store_of, output):
    air_lines = [
        "Owls,FAM/ANA,6/2/2025, NEW@example.test",
        "Kites,FAM/ANA,6/2/2025,no@example.test",
    ]
    source = store_of(
        client_accounts=[{"client_name": "Owls"}, {"client_name": "Kites"}],
        travelers=[make_traveler("Ana", "Fam", 1), make_traveler("Ana", "Fam", 2)],
        air_bookings=[{"traveler_id": 2}],
        export_records=[
            *make_export("users", "first_name,last_name,email", "A,A,new@example.test"),
            *make_export(
                "travelers",
                "Client ID,FIRSTNAME,LASTNAME,Agent Email",
                "Owls,bo,li,new@example.test",
            ),
            *make_export(
                "air", "Client,Traveler,Departure Date,Agent Email", *air_lines
            ),
            *make_export("other", "Clients,NAME", "Owls,Bo Li", "Kites,Bo Li"),
        ],
    )
    store = Store(spark, source, output)
    for now in (NOW, moment(9999)):
        assert rows(
            write_back_resolved_links(spark, source, output=output, now=now)
        ) == [
            (2, "travelers", "new@example.test", "none", None, None),
            (3, "air", "new@example.test", "corrected", 1, None),
            (4, "air", None, "none", 2, None),
            (5, "other", None, "filled", None, 2),
            (6, "other", None, "none", None, None),
        ]
    flights = rows(
        store["air_bookings"], "air_id", "traveler_id", "agent_id", "updated_at"
    )
    assert flights == [(1, 2, None, None), (2, 1, 1, NOW), (3, 2, None, NOW)]
    assert rows(store[LINKS_TO_REVIEW], "source_id", "problem") == [
        (4, "unknown_agent_email"),
        (6, "doubtful_traveler_name"),
    ]
