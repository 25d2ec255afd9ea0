"""Tests for finance and credit reports against hand-calculated totals."""

from decimal import Decimal

from tests.support import day
from tourledger.plans.reports import clients, credits, finance


def test_commission_includes_voided_negative_and_unassigned_bookings(run):
    flights = [
        {"agent_id": 1, "commission": Decimal(5), "ticket_status": "Voided"},
        {"agent_id": 1, "commission": Decimal("-1.25")},
        {"agent_id": 1},
    ]
    services = [
        {"booking_type": booking_type, "commission": Decimal(2), "currency": "EUR"}
        for booking_type in ("Group Hotel", "Other")
    ]
    users = [{"first_name": "Ana", "last_name": "Fam"}]
    assert run(
        finance.commission_summary,
        app_users=users,
        air_bookings=flights,
        service_bookings=services,
    ) == [
        (None, "Group Hotel", "EUR", None, 1, 2),
        (1, "Air", "USD", "Ana Fam", 2, Decimal("3.75")),
    ]


def test_overdue_invoices_are_determined_by_due_date_not_status(run):
    invoices = [
        {"status": "Overdue", "due_date": day(), "paid_amount": Decimal(0)},
        {
            "status": "Sent",
            "due_date": day(-1),
            "paid_amount": Decimal(4),
            "currency": "USD",
        },
        {"status": "Sent", "due_date": day(-5)},
        {"status": "Overdue", "currency": "EUR"},
        {"status": "Draft", "due_date": day(-9)},
    ]
    assert run(finance.open_invoices, invoices=invoices) == [
        (1, "EUR", 1, 0, 1, 0, 0, None),
        (1, "USD", 3, 2, 1, -2, -3, day(-5)),
    ]


def test_booking_is_invoiced_if_its_invoice_exists_regardless_of_status(run):
    assert run(
        finance.invoice_links,
        invoices=[{"client_id": 2, "status": "Cancelled", "invoice_number": "A"}],
        air_bookings=[{"invoice_id": 1}, {"invoice_id": 9}, {}],
        service_bookings=[{"booking_type": "Greeter"}],
    ) == [
        ("Air", 1, 1, 1, "invoiced", "A", "Cancelled"),
        ("Air", 2, 1, 9, "missing_invoice", None, None),
        ("Air", 3, 1, None, "uninvoiced", None, None),
    ]


def test_fees_apply_on_rate_card_start_and_end_dates(run):
    rate_card = {
        "hotel_bookings": Decimal(3),
        "rates_as_of_date": day(-4),
        "rates_expiration_date": day(-2),
    }
    past_flight = {"departure_date": day(-1), "ticket_fee": Decimal(7), "client_id": 9}
    assert run(
        finance.unbilled_service_fees,
        client_accounts=[rate_card],
        hotel_transient_bookings=[
            {"check_in_date": day(offset)} for offset in (-5, -4, -2, -1, 0)
        ],
        air_bookings=[
            past_flight,
            past_flight | {"invoice_id": 1},
            past_flight | {"ticket_status": "Refunded"},
        ],
        chauffeur_bookings=[{"ride_date": day(-3)}],
    ) == [
        (1, "Chauffeur", 1, 1, 0, day(-3)),
        (1, "Hotel", 4, 2, 6, day(-5)),
        (9, "Air", 1, 0, 7, day(-1)),
    ]


def test_rollup_distinguishes_null_year_from_subtotal(run):
    assert run(
        finance.client_spend_rollup,
        air_bookings=[{"ticket_price": Decimal(5)}, {"ticket_status": "Voided"}],
        service_bookings=[{"booking_type": "Other"}],
    ) == [
        (0, "USD", 1, None, "Other", 1, 0, 0),
        (0, "USD", 1, 2025, "Air", 1, 1, 5),
        (1, "USD", 1, None, None, 1, 0, 0),
        (1, "USD", 1, 2025, None, 1, 1, 5),
        (2, "USD", 1, None, None, 2, 1, 5),
        (3, "USD", None, None, None, 2, 1, 5),
    ]


def test_rate_card_is_in_force_through_expiration_date(run):
    periods = [(None, None), (day(), day()), (None, day(-1)), (day(1), day(-1))]
    rate_cards = [
        {
            "rail_ticket": Decimal(0),
            "rates_as_of_date": start,
            "rates_expiration_date": end,
        }
        for start, end in periods
    ]
    actual = run(
        clients.client_fee_schedule,
        "cid",
        "fee_amount",
        "in_force",
        client_accounts=rate_cards,
    )
    assert actual == [(1, 0, True), (2, 0, True), (3, 0, False), (4, 0, False)]


def test_credit_is_usable_through_expiration_date(run):
    active_credit = {"status": "Active", "airline": "xq"}
    credit_rows = [
        active_credit | {"expiration_date": expiry} for expiry in (day(), day(-1), None)
    ]
    credit_rows += [
        active_credit | {"airline": "XQ "},
        active_credit | {"status": "Used"},
    ]
    assert run(credits.credit_balances, passenger_credits=credit_rows) == [
        (1, "XQ", "USD", 2, 2, 1, 1, day()),
        (1, "XQ ", "USD", 1, 1, 0, 0, None),
    ]


def test_credit_matches_earliest_issued_flight_before_expiry(run):
    issued_flight = {"ticket_status": "Issued", "segment1_airline": "Xq"}
    flights = [
        issued_flight | {"departure_date": day(offset)} for offset in (-1, 3, 2, 2)
    ]
    flights += [issued_flight | {"ticket_status": None}]
    expiries = (day(2), None, day(), day(-1))
    credit_rows = [
        {"status": "Active", "airline": "xQ", "expiration_date": expiry}
        for expiry in expiries
    ]
    assert run(
        credits.credits_for_upcoming_flights,
        *("credit_id", "fitting_flights", "air_id"),
        air_bookings=flights,
        passenger_credits=credit_rows,
    ) == [(1, 2, 3), (2, 3, 3), (3, 0, None)]


def test_exchange_chains_use_shortest_path_and_handle_cycles(run):
    edges = [
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 2),
        (3, 4),
        (1, 3),
        (5, 6),
        (6, 5),
        (4, 4),
        (4, 99),
    ]
    used_credits = [
        {"status": "Used", "mco_ticket_number": str(src), "used_for_booking_id": dst}
        for src, dst in edges
    ]
    assert run(
        credits.ticket_exchange_chains,
        air_bookings=[{"ticket_number": str(number)} for number in range(1, 7)],
        passenger_credits=used_credits,
    ) == [(1, 2, 1, False, day()), (1, 3, 1, False, day()), (1, 4, 2, True, day())]
