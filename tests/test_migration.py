"""Tests for load and migration output, failure handling and restarts. All people are fictional."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import day, make_export, moment, make_traveler, records, rows, values
from tourledger import Store
from tourledger.clock import NOW
from tourledger.errors import RejectedInput
from tourledger.plans.migration import loads
from tourledger.plans.migration.files import (
    RECORDS_TO_REPAIR,
    export_quarantine,
    load_files_all_or_nothing,
    quarantine_export_records,
)
from tourledger.plans.migration.loader import POSTPONED_FILES, LOAD_LOG, QUARANTINE
from tourledger.plans.migration.migrate import migrate_all_exports
from tourledger.plans.migration.reconcile import reconcile_credits
from tourledger.plans.migration.tickets import upsert_air_exports
from tourledger.plans.reports.operations import upcoming_bookings
from tourledger.plans.storage.copies import create_store

PARTIES = {
    "client_accounts": [
        {"cid": 4, "client_name": "Owls"},
        {"cid": 9, "client_name": "Owls"},
    ],
    "travelers": [make_traveler("Ana", "Fam", 9), make_traveler("ana", "fam", 4)],
}
AIR_HEADER = "Client,Traveler,Departure Date,Airline-1,Ticket Number"
GOOD_TICKET = "Owls,FAM/ANA,6/2/2025, xq,007"
AIR_RECORDS = [
    *make_export(
        "air",
        AIR_HEADER,
        GOOD_TICKET,
        "owls,FAM/ANA,soon,xq,8",
        ",NA",
        '"cut',
        GOOD_TICKET,
    ),
    *make_export("air", "Client,Net Rate", "Owls,5", file_name="rooms.csv"),
]


def test_load_appends_quarantines_postpones_and_logs(spark, store_of, output):
    source = store_of(
        **PARTIES, air_bookings=[{"air_id": 40}], export_records=AIR_RECORDS
    )
    loaded_df = loads.load_air_bookings(spark, source, output=output)
    columns = (
        "air_id",
        "client_id",
        "traveler_id",
        "segment1_airline",
        "ticket_number",
        "booked_via",
    )
    assert rows(loaded_df, *columns) == [
        (key, 9, 2, " XQ", "007", "Sabre") for key in (41, 45)
    ]

    store = Store(spark, source, output)
    assert rows(store["air_bookings"], "air_id", "created_at") == [
        (40, None),
        (41, NOW),
        (45, NOW),
    ]
    assert rows(
        store[QUARANTINE].selectExpr("record_text", "header_line", "inline(reasons)")
    ) == [
        ('"cut', AIR_HEADER, "*", "malformed"),
        ("owls,FAM/ANA,soon,xq,8", AIR_HEADER, "client_id", "required"),
        ("owls,FAM/ANA,soon,xq,8", AIR_HEADER, "departure_date", "required"),
    ]
    assert rows(store[POSTPONED_FILES]) == [("rooms.csv", "air", 1)]
    assert rows(store[LOAD_LOG]) == [("air", 4, "loaded", 6, 1, 1, 2, 2, None, NOW)]


def test_strict_load_writes_nothing_if_any_record_is_invalid(spark, store_of, output):
    with pytest.raises(RejectedInput, match="2 of 6"):
        source = store_of(**PARTIES, export_records=AIR_RECORDS)
        loads.load_air_bookings(spark, source, output=output, strict=True)
    assert not Path(output).exists()
    valid_source = store_of(
        **PARTIES, export_records=make_export("air", AIR_HEADER, GOOD_TICKET, "")
    )
    assert loads.load_air_bookings(spark, valid_source, strict=True).count() == 1


def test_trust_kind_loads_postponed_file(spark, store_of, output):
    source = store_of(
        **PARTIES,
        export_records=make_export("air", f"{AIR_HEADER},Net Rate", GOOD_TICKET),
    )
    assert loads.load_air_bookings(spark, source, output=output).isEmpty()
    assert (
        loads.load_air_bookings(spark, source, output=output, trust_kind=True).count()
        == 1
    )


def test_missing_column_gets_default_but_empty_value_stays_null(spark, store_of):
    export_records = [
        *make_export(
            "travelers", "Client ID,FIRSTNAME,LASTNAME,GENDER", "Owls,\tbo ,li,f"
        ),
        *make_export(
            "travelers", "TYPE,LASTNAME,MIDDLENAME,FIRSTNAME,Client ID", ",Li, ,Cy,Owls"
        ),
    ]
    loaded_df = loads.load_travelers(
        spark, store_of(**PARTIES, export_records=export_records)
    )
    assert rows(loaded_df, "full_name", "gender", "type_vip_management_crew") == [
        ("LI/BO", "F", "Crew"),
        ("LI/CY ", None, None),
    ]


def test_deduplicates_users_by_email_keeping_first_valid_record(spark, store_of):
    lines = [
        "A,,bo@example.test",
        "B,B, BÖ@example.test",
        "C,C,bo@example.test",
        "D,D,ana@example.test",
    ]
    source = store_of(
        app_users=[{"email": "Ána@example.test"}],
        export_records=make_export("users", "first_name,last_name,email", *lines),
    )
    actual = rows(
        loads.load_users(spark, source), "full_name", "email", "user_role", "is_active"
    )
    assert actual == [("B  B", "bö@example.test", "agent", True)]


def test_service_booking_ids_are_assigned_per_booking_type(spark, store_of):
    existing_bookings = [
        {"booking_id": 3, "booking_type": "Other"},
        {"booking_id": 90, "booking_type": "Greeter"},
    ]
    export_records = make_export(
        "other", "Clients,Details,Total Rate", "Owls,Boat,14%", "Owls,Yacht,1e9"
    )
    loaded_df = loads.load_other_bookings(
        spark,
        store_of(
            **PARTIES, service_bookings=existing_bookings, export_records=export_records
        ),
    )
    actual = rows(
        loaded_df,
        "booking_id",
        "service_name",
        "description",
        "service_type",
        "quoted_rate",
    )
    assert actual == [(4, "Boat", "Boat", "Other", None)]


def test_end_to_end_from_csv_files_to_upcoming_bookings(spark, tmp_path, output):
    files = {
        "clients.csv": 'name\r\n"Kites,\r\nLtd"\r\n',
        "travelers.csv": 'Client ID,FIRSTNAME,LASTNAME\n"Kites,\r\nLtd",bo,li\n',
        "hotel_transient-june.csv": "Hotel Name,C/I Date,C/O Date,Traveler,Client\n"
        'Grand,"June 3, 2025",6/5/2025,LI/BO,"Kites,\r\nLtd"\n',
        "credits.csv": "Traveler,Airline,Amount\nLI/BO,xq,$12\n",
    }
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for name, content in files.items():
        (exports_dir / name).write_bytes(content.encode())

    store = create_store(spark, output)
    report_df = migrate_all_exports(spark, output, exports=exports_dir, output=output)
    assert [row["rows_after"] for row in records(report_df)] == [
        0,
        1,
        1,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
    ]
    assert values(store[LOAD_LOG], "status") == ["loaded"] * 4 + ["missing"] * 6
    assert rows(upcoming_bookings(spark, output)) == [
        ("Hotel", 1, day(2), "Kites,\r\nLtd", "LI/BO", "Grand", None)
    ]
    assert reconcile_credits(spark, output, exports=exports_dir).isEmpty()


@pytest.mark.parametrize("stopped_before", ["app_users", QUARANTINE, LOAD_LOG])
def test_restarted_migration_does_not_duplicate_records(
    spark, store_of, output, fail_once, stopped_before
):
    lines = ["A,A,a@example.test", "B,,b@example.test", ",,"]
    user_records = make_export("users", "first_name,last_name,email", *lines)
    source = store_of(**PARTIES, export_records=user_records + AIR_RECORDS)
    options = {"output": output, "kinds": ["air", "users"]}
    store = Store(spark, source, output)

    fail_once(stopped_before)
    stored_count = int(stopped_before == LOAD_LOG)
    failed_run_rows = rows(migrate_all_exports(spark, source, **options))
    assert failed_run_rows[1] == (
        "users",
        1,
        3,
        0,
        1,
        2 - stored_count,
        stored_count,
        stored_count,
    )
    assert rows(store[LOAD_LOG], "export_kind", "status") == [
        ("air", "loaded"),
        ("users", "failed"),
    ]

    report_df = migrate_all_exports(spark, source, **options)
    assert rows(report_df) == [
        ("air", 4, 6, 1, 1, 2, 2, 2),
        ("users", 1, 3, 0, 1, 1, 1, 1),
    ]
    assert store[QUARANTINE].count() == 3


def test_rerun_loads_only_new_records_from_added_or_appended_files(
    spark, store_of, output
):
    def run_migration(*files):
        source = store_of(export_records=[record for file in files for record in file])
        return rows(
            migrate_all_exports(spark, source, output=output, kinds=["clients"])
        )

    initial_file = make_export(
        "clients", "name,type", "Owls,Band", "Owls,Band", "Larks,choir"
    )
    assert run_migration(initial_file) == [("clients", 2, 3, 0, 0, 1, 2, 2)]
    late_file = make_export("clients", "name,type", "Owls,Band", file_name="late.csv")
    appended_file = [*initial_file, *make_export("clients", "name,type", "Kites,Band")]
    assert run_migration(late_file, appended_file) == [("clients", 2, 5, 0, 0, 1, 4, 4)]
    store = Store(spark, output)
    assert values(store["client_accounts"], "client_name") == [
        "Kites",
        "Owls",
        "Owls",
        "Owls",
    ]
    assert values(store[QUARANTINE], "record_text") == ["Larks,choir"]


def test_parent_failure_postpones_dependent_loads_until_rerun(
    spark, store_of, output, fail_once
):
    export_records = [
        *make_export("users", "first_name,last_name,email", "A,A,a@example.test"),
        *make_export("clients", "name", "Owls"),
        *make_export("travelers", "Client ID,FIRSTNAME,LASTNAME", "Owls,Ana,Fam"),
        *make_export("credits", "Traveler,Airline,Amount", "FAM/ANA,XQ,5"),
    ]
    source = store_of(export_records=export_records)
    options = {"output": output, "kinds": ["users", "clients", "travelers", "credits"]}
    fail_once("client_accounts")
    migrate_all_exports(spark, source, **options)
    statuses = rows(Store(spark, output)[LOAD_LOG], "load_order", "status")
    assert statuses == [
        (1, "loaded"),
        (2, "failed"),
        (3, "postponed"),
        (8, "postponed"),
    ]
    assert values(migrate_all_exports(spark, source, **options), "rows_after") == [
        1,
        1,
        1,
        1,
    ]


def test_invalid_record_rolls_back_only_its_own_file(
    spark, store_of, output, fail_once
):
    export_records = [
        *AIR_RECORDS,
        *make_export("air", "Client,Net Rate", ",", file_name="rooms.csv"),
        *make_export(
            "air", AIR_HEADER, GOOD_TICKET, None, GOOD_TICKET, file_name="good.csv"
        ),
        *make_export("air", AIR_HEADER, ",,", file_name="blank.csv"),
        *make_export("air", AIR_HEADER, GOOD_TICKET, file_name="mixed.csv"),
        *make_export("credits", AIR_HEADER, GOOD_TICKET, file_name="mixed.csv"),
        *make_export("credits", "Traveler,Airline,Amount", "FAM/ANA,XQ,5"),
    ]
    source = store_of(**PARTIES, export_records=export_records)
    store = Store(spark, source, output)
    fail_once("air_bookings")
    failed_run_df = load_files_all_or_nothing(
        spark, source, output=output, kinds=["air", "credits"]
    )
    valid_files_df = failed_run_df.filter("file_name IN ('credits.csv', 'mixed.csv')")
    assert rows(valid_files_df, "file_name", "outcome", "rows_written") == [
        ("credits.csv", "committed", 1),
        ("mixed.csv", "rolled_back", 0),
    ]
    assert (store["air_bookings"].count(), store["passenger_credits"].count()) == (0, 1)

    for _ in range(2):
        assert rows(
            load_files_all_or_nothing(spark, source, output=output, kinds=["air"])
        ) == [
            ("air.csv", "air", "rolled_back", 5, 1, 2, 2, 0),
            ("blank.csv", "air", "empty", 1, 1, 0, None, 0),
            ("good.csv", "air", "committed", 3, 1, 0, None, 2),
            ("mixed.csv", "air", "committed", 2, 0, 0, None, 2),
            ("rooms.csv", "air", "mislabelled", 2, 1, 0, None, 0),
        ]
    assert store["air_bookings"].count() == 4


def test_rerun_on_changed_folder_writes_only_new_and_repaired_files(
    spark, store_of, output
):
    def load_files(**files):
        export_records = [
            row
            for name, text in files.items()
            for row in make_export("air", AIR_HEADER, text, file_name=name)
        ]
        source = store_of(**PARTIES, export_records=export_records)
        return values(
            load_files_all_or_nothing(spark, source, output=output, kinds=["air"]),
            "rows_written",
        )

    assert load_files(a=GOOD_TICKET + "a", b='"cut', c=GOOD_TICKET + "c") == [0, 1, 1]
    Store(spark, output).compact("air_bookings")
    assert load_files(
        a=GOOD_TICKET + "a", b=GOOD_TICKET + "b", c=GOOD_TICKET + "d"
    ) == [1, 1, 1]
    actual = rows(Store(spark, output)["air_bookings"], "ticket_number", "air_id")
    assert actual == [("007a", 1), ("007b", 5), ("007c", 3), ("007d", 6)]


def test_quarantine_writes_invalid_records_without_loading(spark, store_of, output):
    source = store_of(
        export_records=make_export(
            "credits", "Traveler,Airline,Amount", "NO/ONE,xq,1e9"
        )
    )
    violations_df = quarantine_export_records(
        spark, source, output=output, kinds=["credits"]
    )
    assert rows(violations_df, "column_name", "rule") == [
        ("amount", "range"),
        ("client_id", "required"),
        ("traveler_id", "required"),
    ]
    assert values(Store(spark, output)[RECORDS_TO_REPAIR], "record_text") == [
        "NO/ONE,xq,1e9"
    ]
    assert [path.name for path in Path(output).iterdir()] == [RECORDS_TO_REPAIR]


def test_quarantined_records_can_be_exported_repaired_and_reloaded(
    spark, store_of, tmp_path
):
    source = store_of(
        export_records=make_export("clients", "name,type", "Kites,band", "Larks,choir")
    )
    loads.load_clients(spark, source, output=source)
    repairs_dir = tmp_path / "repairs"
    assert rows(export_quarantine(spark, source, repairs_dir)) == [
        ("clients", "clients.csv", 1)
    ]
    (part_file,) = repairs_dir.rglob("part-*")
    part_file.write_text(part_file.read_text().replace("choir", "Artist"))
    loads.load_clients(spark, source, exports=repairs_dir, output=source)
    assert values(Store(spark, source)["client_accounts"], "client_type") == [
        "Artist",
        "Band",
    ]


def test_ticket_upsert_applies_updates_and_is_idempotent(spark, store_of, output):
    base_booking = {
        "client_id": 9,
        "traveler_id": 2,
        "departure_date": day(1),
        "updated_at": moment(),
    }
    existing_bookings = [
        {
            **base_booking,
            "ticket_number": "1",
            "segment1_airline": "OLD",
            "ticket_price": Decimal(5),
        },
        {**base_booking, "ticket_number": "2", "segment1_airline": "KEPT"},
        base_booking,
    ]
    latest_lines = [
        f"Owls,FAM/ANA,6/2/2025,{suffix}"
        for suffix in ("late,1", ",2", "new,3", "none,")
    ]
    export_records = [
        *make_export("air", AIR_HEADER, *latest_lines, exported_at=moment(5)),
        *make_export("air", AIR_HEADER, "Owls,FAM/ANA,6/2/2025,early,1"),
    ]
    source = store_of(
        **PARTIES, air_bookings=existing_bookings, export_records=export_records
    )
    store = Store(spark, source, output)
    for expected_outcomes in (
        ["inserted", "unchanged", "untouched", "updated"],
        ["unchanged"] * 3 + ["untouched"],
    ):
        assert (
            values(upsert_air_exports(spark, source, output=output), "outcome")
            == expected_outcomes
        )
        actual = rows(
            store["air_bookings"],
            "air_id",
            "segment1_airline",
            "ticket_price",
            "updated_at",
        )
        assert actual == [
            (1, "LATE", 5, NOW),
            (2, "KEPT", None, moment()),
            (3, None, None, moment()),
            (6, "NEW", None, NOW),
        ]
    assert rows(store[QUARANTINE].selectExpr("inline(reasons)")) == [
        ("ticket_number", "required")
    ]
