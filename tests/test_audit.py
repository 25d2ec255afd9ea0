"""Tests for audit log reports against hand-computed histories."""

from tests.support import make_audit_entry, moment
from tourledger.plans.audit import activity, history

STAYS = "hotel_transient_bookings"
# Offset from the test entries' base timestamp to the as-of timestamp that stays are restored to.
RESTORE_OFFSET_MINUTES = -46 * 24 * 60


def test_activity_counts_entries_with_null_user_or_timestamp(run):
    log = [
        make_audit_entry("invoices", "UPDATE", 1, minutes, user_id=1)
        for minutes in (5, None, 2)
    ]
    log += [make_audit_entry("invoices", "UPDATE", 2, None)]
    assert run(
        activity.audit_activity_by_user, audit_log=log, app_users=[{"is_active": True}]
    ) == [
        (None, "invoices", "UPDATE", None, None, 1, 1, None, None),
        (1, "invoices", "UPDATE", "x", True, 3, 1, moment(2), moment(5)),
    ]


def test_latest_entry_is_chosen_by_timestamp_then_log_id(run):
    log = [
        make_audit_entry(
            "invoices", "UPDATE", at=3, user_id=1, changed_fields=["b", None, "a"]
        ),
        make_audit_entry("invoices", "DELETE", at=3, changed_fields=["c"]),
        make_audit_entry(
            "invoices", "UPDATE", at=None, user_id=2, changed_fields=["a", "Z"]
        ),
    ]
    assert run(activity.audit_activity_by_record, audit_log=log) == [
        ("invoices", 1, 0, 2, 1, 2, moment(3), moment(3), "DELETE", None, "Z,a,b")
    ]


def test_status_interval_ends_at_next_status_or_delete(run):
    log = [
        make_audit_entry("air_bookings", "UPDATE", at=2, new={"ticket_status": None}),
        make_audit_entry(
            "air_bookings", "INSERT", at=1, new={"ticket_status": "Issued"}
        ),
        make_audit_entry("air_bookings", "UPDATE", at=1, new={"status": "ignored"}),
        make_audit_entry("air_bookings", "DELETE", at=2),
        make_audit_entry(
            "air_bookings", "UPDATE", at=None, new={"ticket_status": "Voided"}
        ),
        make_audit_entry("invoices", "UPDATE", at=1, new={"status": "Paid"}),
    ]
    assert run(history.status_history, audit_log=log) == [
        (1, "air_bookings", 1, 2, None, moment(2), moment(2)),
        (2, "air_bookings", 1, 1, "Issued", moment(1), moment(2)),
        (6, "invoices", 1, 1, "Paid", moment(1), None),
    ]


def test_rolls_back_only_entries_after_as_of_timestamp(run):
    log = [
        make_audit_entry(
            STAYS, "UPDATE", 1, RESTORE_OFFSET_MINUTES, old={"hotel_name": "too early"}
        ),
        make_audit_entry(
            STAYS, "UPDATE", 1, 9, old={"hotel_name": "second", "room_type": None}
        ),
        make_audit_entry(
            STAYS, "UPDATE", 1, RESTORE_OFFSET_MINUTES + 1, old={"hotel_name": "first"}
        ),
        make_audit_entry(STAYS, "INSERT", 2),
        make_audit_entry(STAYS, "DELETE", 9, old={"hotel_name": "gone"}),
    ]
    assert run(
        history.stays_as_of,
        *("hotel_id", "hotel_name", "room_type", "entries_undone", "still_stored"),
        audit_log=log,
        hotel_transient_bookings=[
            {"room_type": "Suite"},
            {},
            {"created_at": moment()},
            {},
        ],
    ) == [
        (1, "first", None, 2, True),
        (4, "x", None, 0, True),
        (9, "gone", None, 1, False),
    ]


def test_reports_gap_when_old_value_differs_from_last_logged_value(run):
    log = [
        make_audit_entry(
            "invoices",
            "UPDATE",
            at=2,
            old={"a": None, "b": "1", "c": "x", "d": "unseen"},
        ),
        make_audit_entry(
            "invoices", "UPDATE", at=1, new={"a": None, "b": None, "c": "X"}
        ),
        make_audit_entry("invoices", "UPDATE", at=None, new={"b": "1"}),
    ]
    assert run(history.audit_gaps, audit_log=log) == [
        (1, "b", "invoices", 1, 2, None, "1"),
        (1, "c", "invoices", 1, 2, "X", "x"),
    ]
