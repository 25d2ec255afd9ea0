"""Tests for applying write requests, including comparisons with a sequential replay."""

import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    moment,
    records,
    make_request,
    rows,
    values,
)
from tourledger import Store
from tourledger.clock import NOW
from tourledger.errors import RejectedInput
from tourledger.model.tables import (
    CLIENTS,
    GREETERS,
    HOTEL_BOOKINGS,
    TRAVELERS,
    VENDOR_WEBSITES,
)
from tourledger.operators.changes import build_audit_entries, diff_snapshots
from tourledger.operators.frames import create_literal_df
from tourledger.operators.sequences import HOT_GROUP_ROWS_CONF
from tourledger.plans.writes.batch import QUARANTINE, WriteBatch
from tourledger.plans.writes.inserts import (
    assign_keys,
    checked_append_invoices,
    insert_rows,
)
from tourledger.plans.writes.merges import (
    apply_invoice_updates,
    audit_snapshot_changes,
    merge_hotel_requests,
    merge_requests,
)
from tourledger.sources.store import read_table
from tourledger.sqltext import load_sql

PARENT_TABLES = {"client_accounts": [{}], "travelers": [{}], "app_users": [{}]}
INVALID = object()
# For each column, maps the raw values used in random requests to their expected parsed values.
STAY_TEXTS = {
    "client_id": {"1": 1, "01": 1},
    "traveler_id": {"1": 1},
    "hotel_name": {"Grand": "Grand", "": ""},
    "check_in_date": {"2025-06-01": date(2025, 6, 1)},
    "check_out_date": {"2025-06-03": date(2025, 6, 3), "2025-05-30": date(2025, 5, 30)},
    "agent_id": {"1": 1, None: None, "77": INVALID},
    "status": {
        "no-show": "No-Show",
        "Completed": "Completed",
        None: None,
        "Gone": INVALID,
    },
    "gross_total": {
        "5": Decimal("5.00"),
        "1.005": Decimal("1.01"),
        None: None,
        "$5": INVALID,
    },
    "cca_needed": {"true": True, None: None},
}
STAY_DEFAULTS = {
    "currency": "USD",
    "status": "Confirmed",
    "booking_source": "Direct",
    "cca_needed": False,
}
STAY_COLUMNS = [field.name for field in HOTEL_BOOKINGS.writable]


def random_requests(seed):
    rng = random.Random(seed)
    requests = []
    for request_id in range(500):
        change_kind = rng.choice(
            ["INSERT", "INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]
        )
        payload = {
            name: rng.choice(list(choices))
            for name, choices in STAY_TEXTS.items()
            if rng.random()
            < (
                0.98
                if change_kind == "INSERT" and HOTEL_BOOKINGS[name].required
                else 0.3
            )
        }
        key = rng.choice(
            [None, 1, 1, rng.randrange(45), rng.randrange(45), rng.randrange(45)]
        )
        request = make_request(
            HOTEL_BOOKINGS.name,
            change_kind,
            key,
            rng.randrange(40),
            **({} if change_kind == "DELETE" else payload),
        )
        requests.append({**request, "request_id": request_id})
    return requests + rng.sample(requests, 50)


def request_sort_key(request):
    """Return a sort key that orders requests by time and ID, with keyless inserts last."""
    is_keyless = request["change_kind"] == "INSERT" and request["record_id"] is None
    return is_keyless, request["requested_at"], request["request_id"]


def replay_requests(existing_rows, requests):
    """Apply requests sequentially; return stays by key, their origins and rejected request IDs."""
    stays = {
        row["hotel_id"]: {name: row[name] for name in STAY_COLUMNS}
        for row in existing_rows
    }
    origins = dict.fromkeys(stays, "stored")
    rejected_ids = []
    next_key = 1 + max(
        [
            *stays,
            *(r["record_id"] or 0 for r in requests if r["change_kind"] == "INSERT"),
        ]
    )
    for _, request in sorted(
        {request_sort_key(request): request for request in requests}.items()
    ):
        key = request["record_id"]
        change_kind = request["change_kind"]
        parsed_payload = {
            name: STAY_TEXTS[name][text]
            for name, text in json.loads(request["payload"]).items()
        }
        is_missing_required = change_kind == "INSERT" and any(
            f.required and f.name not in parsed_payload for f in HOTEL_BOOKINGS.writable
        )
        if (
            is_missing_required
            or INVALID in parsed_payload.values()
            or (key in stays) == (change_kind == "INSERT")
        ):
            rejected_ids.append(request["request_id"])
        elif change_kind == "DELETE":
            del stays[key], origins[key]
        elif change_kind == "UPDATE":
            stays[key] |= parsed_payload
            origins[key] = origins[key].replace("stored", "updated")
        else:
            if key is None:
                key, next_key = next_key, next_key + 1
            stays[key], origins[key] = (
                dict.fromkeys(STAY_COLUMNS) | STAY_DEFAULTS | parsed_payload,
                "inserted",
            )
    return stays, origins, sorted(rejected_ids)


@pytest.mark.parametrize("hot_rows", ["5", "100000"], ids=["sliced", "plain"])
def test_merge_matches_sequential_replay_and_is_idempotent(
    spark, configure, store_of, output, hot_rows
):
    configure(
        {
            HOT_GROUP_ROWS_CONF: hot_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    requests = random_requests(hot_rows)
    source = store_of(
        **PARENT_TABLES,
        hotel_transient_bookings=[{"remarks": "old"}] * 30,
        write_requests=requests,
    )
    stays, origins, rejected_ids = replay_requests(
        records(Store(spark, source)[HOTEL_BOOKINGS.name]), requests
    )
    store = Store(spark, source, output)
    for _ in range(2):
        merged_df = merge_hotel_requests(spark, source, output=output)
        assert rows(merged_df, "hotel_id", "origin") == sorted(origins.items())
        written_rows = rows(store[HOTEL_BOOKINGS.name], "hotel_id", *STAY_COLUMNS)
        assert written_rows == [(key, *stays[key].values()) for key in sorted(stays)]
        assert values(store[QUARANTINE], "request_id") == rejected_ids


def test_request_cannot_target_key_generated_in_same_batch(spark, store_of):
    payload = {name: next(iter(choices)) for name, choices in STAY_TEXTS.items()}
    requests = [
        make_request(HOTEL_BOOKINGS.name, "INSERT", **payload),
        make_request(HOTEL_BOOKINGS.name, "DELETE", 1, at=5),
    ]
    source = store_of(**PARENT_TABLES, write_requests=requests)
    merged_df = merge_hotel_requests(spark, source)
    assert rows(merged_df, "hotel_id", "origin") == [(1, "inserted")]
    assert_matches_sql(merged_df, source, load_sql("merge_hotel_requests"))


def test_audit_entries_match_snapshot_diff(spark, store_of, output):
    requests = random_requests(7)
    source = store_of(
        **PARENT_TABLES,
        hotel_transient_bookings=[{}] * 30,
        write_requests=requests,
        audit_log=[{"log_id": 70}],
    )
    existing_rows = records(Store(spark, source)[HOTEL_BOOKINGS.name])
    before = replay_requests(existing_rows, [])[0]
    after = replay_requests(existing_rows, requests)[0]

    def serialize_field(stays, key, name):
        value = stays.get(key, {}).get(name)
        return (
            json.dumps(value)
            if isinstance(value, bool)
            else value if value is None else str(value)
        )

    expected = sorted(
        (
            key,
            "DELETE" if key not in after else "UPDATE" if key in before else "INSERT",
            name,
            *old_and_new,
        )
        for key in before | after
        for name in STAY_COLUMNS
        if len(
            set(
                old_and_new := (
                    serialize_field(before, key, name),
                    serialize_field(after, key, name),
                )
            )
        )
        == 2
    )
    assert (
        rows(audit_snapshot_changes(spark, source, output=output, user_id=1))
        == expected
    )

    entries = records(Store(spark, source, output)["audit_log"].filter("log_id != 70"))
    logged_changes = [
        (
            e["record_id"],
            e["change_kind"],
            name,
            *(
                json.loads(e[column] or "{}").get(name)
                for column in ("old_values", "new_values")
            ),
        )
        for e in entries
        for name in e["changed_fields"]
    ]
    assert sorted(logged_changes) == expected
    assert sorted(e["log_id"] for e in entries) == list(
        range(71, 71 + len({row[0] for row in expected}))
    )
    assert {(e["user_id"], e["changed_at"]) for e in entries} == {(1, NOW)}


def test_audit_entries_list_sensitive_column_but_omit_its_value(spark, store_of):
    # A dummy card number.
    changed_row = {"credit_card_1_number": "0000 1111", "status": "Former"}
    before_df, after_df = (
        Store(spark, store_of(client_accounts=[row]))[CLIENTS.name]
        for row in ({}, changed_row)
    )
    (entry,) = records(
        build_audit_entries(diff_snapshots(before_df, after_df, CLIENTS), CLIENTS, None)
    )
    assert entry["changed_fields"] == ["status", "credit_card_1_number"]
    assert (entry["old_values"], entry["new_values"]) == (
        '{"status":null}',
        '{"status":"Former"}',
    )


def test_merge_rejects_table_with_child_tables(spark, store_of):
    with pytest.raises(ValueError, match="travelers"):
        store = Store(spark, store_of())
        merge_requests(
            WriteBatch(store, TRAVELERS, store["write_requests"], "label"), NOW
        )


def test_updated_at_advances_only_when_a_value_changes(spark, store_of, output):
    existing_row = {
        "status": "Sent",
        "paid_amount": Decimal(0),
        "notes": "kept",
        "updated_at": moment(),
    }
    requests = [
        make_request("invoices", "UPDATE", 1, status="SENT", paid_amount="0.001"),
        make_request("invoices", "UPDATE", 2, at=2, status="Sent"),
        make_request("invoices", "UPDATE", 2, at=1, status="Paid"),
        make_request("invoices", "UPDATE", 3, paid_amount=None),
        make_request("invoices", "UPDATE", 4, status="Paid", client_id="77"),
        make_request("invoices", "UPDATE", 9, status="Paid"),
    ]
    source = store_of(
        **PARENT_TABLES, invoices=[existing_row] * 4, write_requests=requests
    )
    updated_df = apply_invoice_updates(spark, source, output=output)
    actual = rows(
        updated_df,
        "invoice_id",
        "status",
        "balance_due",
        "requests_applied",
        "updated_at",
    )
    assert actual == [
        (1, "Sent", 1, 1, moment()),
        (2, "Sent", 1, 2, NOW),
        (3, "Sent", None, 1, NOW),
        (4, "Sent", 1, 0, moment()),
    ]
    store = Store(spark, output)
    assert values(store["invoices"], "notes") == ["kept"] * 4
    assert rows(store[QUARANTINE].selectExpr("request_id", "inline(reasons)")) == [
        (5, "client_id", "orphaned"),
        (6, "invoice_id", "no_such_row"),
    ]


def test_append_invoices_enforces_unique_keys_and_numbers(
    spark, store_of, output, fail_once
):
    def make_insert(invoice_number, key=None, **overrides):
        payload = {
            "client_id": "1",
            "invoice_date": "2025-05-01",
            "total_amount": "10",
            **overrides,
        }
        return make_request(
            "invoices", "INSERT", key, invoice_number=invoice_number, **payload
        )

    requests = [
        make_insert("b", 50, total_amount="ten"),
        make_insert("b", client_id="77"),
        make_insert("B"),
        make_insert("b", 20),
        make_insert("c", 20),
        make_insert("Á"),
        make_insert("a ", 30, paid_amount=None),
    ]
    source = store_of(
        **PARENT_TABLES, invoices=[{"invoice_number": "a"}], write_requests=requests
    )
    with pytest.raises(RejectedInput, match="5 inserts"):
        checked_append_invoices(spark, source, output=output, strict=True)
    assert not Path(output).exists()

    fail_once(QUARANTINE)
    with pytest.raises(OSError):
        checked_append_invoices(spark, source, output=output)
    result_df = checked_append_invoices(spark, source, output=output)
    assert rows(result_df, "request_id", "outcome", "invoice_id", "balance_due") == [
        (1, "unsound", None, None),
        (2, "orphaned", None, None),
        (3, "appended", 51, 10),
        *((request_id, "duplicate", None, None) for request_id in (4, 5, 6)),
        (7, "appended", 30, None),
    ]
    store = Store(spark, source, output)
    assert values(store["invoices"], "invoice_id") == [1, 30, 51]
    assert values(store[QUARANTINE], "request_id") == [1, 2, 4, 5, 6]


@pytest.mark.parametrize("tasks", ["1", "13"])
def test_assigned_keys_are_independent_of_partition_count(
    spark, configure, store_of, tasks
):
    configure(
        {
            "spark.sql.shuffle.partitions": tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    requests = [make_request("travelers", "INSERT", at=-i) for i in range(200)]
    source = store_of(travelers=[{"traveler_id": -5}], write_requests=requests)
    assert rows(assign_keys(spark, source), "request_id", "assigned_key") == [
        (request_id, 201 - request_id) for request_id in range(1, 201)
    ]


def test_insert_rows_enforces_table_constraints_on_any_dataframe(
    spark, store_of, output
):
    existing_rows = [
        {"booking_id": 4, "booking_type": "Greeter"},
        {"booking_id": 70, "booking_type": "Other"},
    ]
    store = Store(
        spark, store_of(**PARENT_TABLES, service_bookings=existing_rows), output
    )
    nan = float("nan")
    input_df = create_literal_df(
        spark,
        [
            (1.0, "fast track", 1e7, [1, None]),
            (nan, None, nan, None),
            (1.0, None, nan, None),
            (2.0, None, 0.0, None),
        ],
        "client_id double, greeter_type string, quoted_rate double, "
        "additional_travelers array<bigint>",
    )
    with pytest.raises(RejectedInput):
        insert_rows(store, GREETERS, input_df)
    assert values(insert_rows(store, GREETERS, input_df, strict=False), "outcome") == [
        "appended",
        "appended",
        "orphaned",
    ]
    actual = rows(
        read_table(store, GREETERS).filter("booking_id > 4"),
        "booking_id",
        *input_df.columns,
        "created_at",
    )
    assert actual == [
        (5, 1, "Fast Track", 10_000_000, [1, None], NOW),
        (6, 1, None, None, None, NOW),
    ]


def test_insert_rows_supports_table_without_foreign_keys_and_rejects_unknown_columns(
    spark, store_of
):
    store = Store(spark, store_of(vendor_websites=[]))
    input_df = create_literal_df(
        spark, [("Sky", "AIRLINE")], "vendor_name string, vendor_type string"
    )
    insert_rows(store, VENDOR_WEBSITES, input_df)
    assert rows(store["vendor_websites"], "vendor_id", "vendor_type", "is_active") == [
        (1, "Airline", True)
    ]
    with pytest.raises(ValueError, match="colour"):
        insert_rows(
            store, VENDOR_WEBSITES, input_df.withColumnRenamed("vendor_type", "colour")
        )
