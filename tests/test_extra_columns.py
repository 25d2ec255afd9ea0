"""Tests for optional service booking columns that may be missing from a store's files."""

from decimal import Decimal

import pytest

from tests.support import day, rows, values
from tourledger import Store
from tourledger.model.tables import RENTALS, ROOM_BLOCKS, SERVICE_TABLES, SERVICES
from tourledger.operators.frames import create_literal_df
from tourledger.plans.storage.copies import profile_columns
from tourledger.plans.writes.inserts import insert_rows
from tourledger.sources.store import read_table


def test_extra_column_counts_per_booking_type():
    extra_counts = {table.booking_type: len(table.extras) for table in SERVICE_TABLES}
    assert extra_counts == {
        "Group Hotel": 12,
        "Rental Car": 4,
        "Greeter": 3,
        "Other": 1,
    }
    assert len(SERVICES.columns) == len(SERVICES.fields)


def test_populated_extra_columns_are_validated_stored_and_profiled(spark, store_of):
    existing_bookings = [{"booking_type": "Group Hotel"}]
    store = Store(
        spark, store_of(client_accounts=[{}], service_bookings=existing_bookings)
    )
    new_df = create_literal_df(
        spark,
        [(1, "Inn", day(), day(), phone, "99.995") for phone in ("1" * 20, "1" * 21)],
        "client_id bigint, hotel_name string, start_date date, end_date date, "
        "hotel_sales_contact_phone string, commissionable_rate string",
    )
    insert_rows(store, ROOM_BLOCKS, new_df, strict=False)
    store.compact(SERVICES.name)
    assert rows(store[SERVICES.name], "booking_id", *new_df.columns[-2:]) == [
        (1, None, None),
        (2, "1" * 20, Decimal("100.00")),
    ]
    profiled_columns = set(
        values(profile_columns(store[SERVICES.name], SERVICES), "column_name")
    )
    assert profiled_columns & {field.name for field in SERVICES.extras} == set(
        new_df.columns[-2:]
    )
    with pytest.raises(ValueError, match="commissionable_rate"):
        insert_rows(store, RENTALS, new_df.select("commissionable_rate"))


def test_missing_extra_columns_are_added_as_typed_nulls(spark, store_of):
    folder = store_of(service_bookings=[{"booking_type": "Rental Car"}])
    tables = {SERVICES.name: spark.read.parquet(f"{folder}/{SERVICES.name}.parquet")}
    rentals_df = read_table(tables, RENTALS)
    assert "base_rate" not in tables[SERVICES.name].columns
    assert ("base_rate", "decimal(10,2)") in rentals_df.dtypes
    assert values(rentals_df, "base_rate") == [None]
