"""Tests for link write-back: table scans and edge-case rows. People and records are synthetic."""

import re

from tests.support import make_export, make_traveler, get_physical_plan, rows, values
from tourledger import Store
from tourledger.plans.migration.links import LINKS_TO_REVIEW, write_back_resolved_links

AGENT = "agent@example.test"
AIR = "Client,Traveler,Departure Date,Agent Email"
FLIGHT = f"Owls,FAM/ANA,6/2/2025,{AGENT}"
STORED_TABLES = {
    "app_users": [{"email": AGENT}],
    "client_accounts": [{"client_name": "Owls"}, {"client_name": "Kites"}],
    "travelers": [make_traveler("Ana", "Fam", 1), make_traveler("Ana", "Fam", 2)],
    "air_bookings": [{"traveler_id": 2}],
    "service_bookings": [{"booking_type": "Greeter"}],
}
SERVICE_EXPORTS = [
    *make_export("other", "Clients,NAME", "Owls,Ana Fam"),
    *make_export(
        "hotel_group",
        "Client,Touring Party,Hotel,C/I Date,C/O Date,Agent Email",
        f"Owls,Crew,Inn,6/2/2025,6/3/2025,{AGENT}",
    ),
]


def find_table_scans(table, plans):
    """Return a table's distinct scans, as a plan repeats any that can prune a join's other side."""
    return set(re.findall(rf"FileScan .*/{table}\.parquet.*", "\n".join(plans)))


def test_each_table_is_scanned_once_with_min_migrated_key_pushdown(
    spark, store_of, written_plans
):
    source = store_of(
        **STORED_TABLES,
        export_records=[*make_export("air", AIR, FLIGHT), *SERVICE_EXPORTS],
    )
    result_df = write_back_resolved_links(spark, source)
    for plans in (written_plans, [get_physical_plan(result_df)]):
        (air_scan,) = find_table_scans("air_bookings", plans)
        assert "GreaterThanOrEqual(air_id,2)" in air_scan
        (service_scan,) = find_table_scans("service_bookings", plans)
        assert "GreaterThanOrEqual(booking_id,1)" in service_scan


def test_exports_are_scanned_once_then_partition_pruned_by_kind(
    spark, store_of, written_plans
):
    source = store_of(
        **STORED_TABLES,
        export_records=[*make_export("air", AIR, FLIGHT), *SERVICE_EXPORTS],
    )
    write_back_resolved_links(spark, source)
    assert len(find_table_scans("export_records", written_plans)) == 1
    partition_filter = r"PartitionFilters: \[[^]]*export_kind#\d+ = air\)"
    load_plan, update_plan = (
        plan for plan in written_plans if re.search(partition_filter, plan)
    )
    assert "record_text" in load_plan and "new_agent_id" in update_plan


def test_client_name_index_is_reused_across_loads(spark, store_of, written_plans):
    new_client_records = [
        *make_export("clients", "name", "Larks"),
        *make_export("air", AIR, "Larks,FAM/ANA,6/2/2025"),
    ]
    source = store_of(
        **STORED_TABLES, export_records=[*new_client_records, *SERVICE_EXPORTS]
    )
    result_df = write_back_resolved_links(spark, source)
    assert len(find_table_scans("client_accounts", written_plans)) == 1
    assert values(result_df, "export_kind") == ["air", "hotel_group", "other"]


def test_handles_malformed_records_and_keys_shared_across_service_types(
    spark, store_of, output
):
    source = store_of(
        **STORED_TABLES,
        export_records=[
            *SERVICE_EXPORTS,
            *make_export("air", AIR, FLIGHT, FLIGHT, source_id=3),
            *make_export("air", AIR, None, "", '"broken', "Kites,FAM/ANA,6/2/2025,"),
            *make_export("air", None, FLIGHT),
            *make_export(None, AIR, FLIGHT),
            *make_export("", AIR, FLIGHT),
            *make_export("a/b=" * 100, AIR, FLIGHT),
        ],
    )
    store = Store(spark, source, output)
    assert rows(write_back_resolved_links(spark, source, output=output)) == [
        (1, "other", None, "filled", 1, None),
        (2, "hotel_group", AGENT, "none", None, None),
        (3, "air", AGENT, "corrected", 1, None),
        (3, "air", AGENT, "corrected", 1, None),
        (8, "air", None, "none", 2, None),
    ]
    columns = ("booking_type", "booking_id", "agent_id", "traveler_id")
    assert rows(store["service_bookings"], *columns) == [
        ("Greeter", 1, None, None),
        ("Group Hotel", 1, 1, None),
        ("Other", 1, None, 1),
    ]


def test_empty_exports_produce_no_links(spark, store_of, output):
    source = store_of(**STORED_TABLES)
    store = Store(spark, source, output)
    assert not rows(write_back_resolved_links(spark, source, output=output))
    assert not rows(store[LINKS_TO_REVIEW])
    assert rows(store["air_bookings"], "air_id", "traveler_id", "agent_id") == [
        (1, 2, None)
    ]
